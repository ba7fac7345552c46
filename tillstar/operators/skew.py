"""Detect hot keys, which account for a large share of a table, so that their rows can be salted.

Adaptive query execution (AQE) splits a partition by its compressed size. That works for a busy seller or a huge
order, but duplicate rows compress to almost nothing and would stay in one task. Jobs that must preserve duplicates
therefore detect hot keys first. Detection only affects partitioning, never a job's results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum row count of a hot key, regardless of table size. Such a key is expected to appear 50 times in the sample.
HOT_ROWS = 20_000
_EXPECTED_SIGHTINGS, _NEEDED_SHARE = 50, 0.6
# Caps the keys collected to the driver. Any key ranked below this limit has less than 0.025% of the rows.
MAX_HOT_KEYS = 4096


@dataclass(frozen=True)
class HotKeys:
    """Hot value combinations of ``columns`` and their hashes. Falsy when empty."""

    columns: tuple[str, ...] = ()
    values: tuple[tuple, ...] = ()
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.values)

    def without_nulls(self) -> "HotKeys":
        """Drop keys that contain nulls, since they cannot match in a join."""
        non_null_keys = [
            (key, key_hash)
            for key, key_hash in zip(self.values, self.hashes)
            if None not in key
        ]
        return HotKeys(self.columns, *zip(*non_null_keys))

    def contain_row(self) -> Column:
        """Return a null-safe predicate for whether a row has a hot key. It never evaluates to null."""
        return F.xxhash64(*self.columns).isin(*self.hashes) if self else F.lit(False)

    def salt(self, spark: SparkSession) -> Column:
        """Salt hot-key rows by input partition ID. Unlike a random salt, this is stable across task retries."""
        return F.when(
            self.contain_row(), F.spark_partition_id() % _salt_count(spark)
        ).otherwise(0)

    def all_salts(self, spark: SparkSession) -> Column:
        """Return an array of all possible :meth:`salt` values for the row's key."""
        return F.sequence(
            F.lit(0), F.when(self.contain_row(), _salt_count(spark) - 1).otherwise(0)
        )


NO_HOT_KEYS = HotKeys()


def detect_hot_keys(df: DataFrame, column: str, within: Sequence[str] = ()) -> HotKeys:
    """Find the most frequent values of ``column`` in a 1-in-400 row sample.

    ``within`` lists additional columns to include in the key, such as the export date.
    """
    columns = (column, *within)
    fraction = min(_EXPECTED_SIGHTINGS / HOT_ROWS, 1.0)
    key_counts = df.select(*columns).sample(fraction, seed=0).groupBy(*columns).count()
    hot_key_counts = key_counts.filter(
        F.col("count") >= HOT_ROWS * fraction * _NEEDED_SHARE
    ).orderBy(F.desc("count"))
    top_keys = hot_key_counts.select(*columns, F.xxhash64(*columns)).take(MAX_HOT_KEYS)
    return HotKeys(
        columns, tuple(row[:-1] for row in top_keys), tuple(row[-1] for row in top_keys)
    )


def _salt_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
