"""Operators for versioned records: deduplication, change detection, new-key detection and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join, bloom_filtered_join
from tillstar.operators.skew import NO_HOT_KEYS, HotKeys
from tillstar.session import written

UNSEEN = "unseen"
_MIN_DAY_SENTINEL = -(2**31)


def get_latest_records(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return the latest record per key by ``order_col``. Partial aggregation deduplicates before the shuffle."""
    latest_values = [
        F.max_by(name, order_col).alias(name)
        for name in df.columns
        if name not in (*key, order_col)
    ]
    return df.groupBy(*key).agg(*latest_values, F.max(order_col).alias(order_col))


def with_previous_version(
    df: DataFrame, key: Sequence[str], order_col: str
) -> DataFrame:
    """Return each distinct row with its ``copies`` count, the key's ``previous`` row and a ``changed`` flag.

    ``previous`` is a struct; it and ``changed`` are null for a key's first row. Rows are deduplicated first,
    so each window holds one row per version, regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in (*key, order_col)]
    previous = F.lag(F.struct(order_col, *value_cols)).over(
        Window.partitionBy(*key).orderBy(order_col)
    )
    previous_values = F.struct(
        *[F.col("previous")[name].alias(name) for name in value_cols]
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("previous", previous)
        .withColumn(
            "changed",
            F.when(
                F.col("previous").isNotNull(), previous_values != F.struct(*value_cols)
            ),
        )
    )


def mark_unseen(
    df: DataFrame,
    key: str,
    loaded: DataFrame | None,
    date_col: str | None,
    hot_keys: HotKeys,
    screen: bool = False,
) -> DataFrame:
    """Add an ``unseen`` flag: true if the row's non-null key appears neither in ``loaded`` nor on an earlier date.

    Equivalent to loading one ``date_col`` value at a time and anti-joining against all earlier data, but in a
    single pass. Keys are deduplicated before the shuffle, and only previously seen keys are joined back
    to ``df``. That join is salted for ``hot_keys``, and AQE can split any other skewed partitions.
    With ``screen``, keys seen on multiple dates are computed eagerly, and a Bloom filter lets other rows skip the join.
    """
    if loaded is None and date_col is None:
        return df.withColumn(UNSEEN, F.lit(True))
    if date_col is None:
        seen_keys = loaded.select(key).distinct().withColumn(UNSEEN, F.lit(False))
        return skew_join(df, seen_keys, key, hot=hot_keys).withColumn(
            UNSEEN, F.isnull(UNSEEN)
        )
    arrival_day = F.unix_date(date_col)
    key_arrivals = df.select(key, arrival_day.alias("arrival"))
    if loaded is not None:
        key_arrivals = key_arrivals.union(loaded.select(key, F.lit(_MIN_DAY_SENTINEL)))
    resent_keys = (
        key_arrivals.groupBy(key)
        .agg(F.min("arrival").alias("_first"), F.max("arrival").alias("_last"))
        .filter(F.col("_first") < F.col("_last"))
        .drop("_last")
    )
    is_unseen = arrival_day == F.coalesce("_first", arrival_day)
    joined_df = (
        bloom_filtered_join(df, written(resent_keys), key, hot=hot_keys)
        if screen
        else skew_join(df, resent_keys, key, hot=hot_keys)
    )
    return joined_df.withColumn(UNSEEN, is_unseen).drop("_first")


def filter_unseen_rows(
    df: DataFrame, key: str, loaded: DataFrame | None, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Anti-join ``df`` against ``loaded``, preserving duplicates. Tolerates heavy duplication on both sides."""
    return mark_unseen(df, key, loaded, None, hot_keys).filter(UNSEEN).drop(UNSEEN)


def upsert(
    target: DataFrame, updates: DataFrame, key: Sequence[str], **merge_exprs: Column
) -> DataFrame:
    """Return ``target`` with matched rows replaced by their ``updates`` and unmatched updates inserted.

    ``merge_exprs`` overrides individual columns of matched rows with expressions over ``old.*`` and ``new.*``.
    As with SQL MERGE, the job fails if ``updates`` contains duplicate keys.
    """
    value_cols = [name for name in target.columns if name not in key]
    duplicate_key_error = F.raise_error(
        F.concat(F.lit("The updates hold a key twice: "), F.to_json(F.struct(*key)))
    )
    new_df = updates.groupBy(*key).agg(
        F.when(F.count("*") > 1, duplicate_key_error)
        .otherwise(F.first(F.struct(*value_cols)))
        .alias("new")
    )
    old_df = target.select(*key, F.struct(*value_cols).alias("old"))
    merged_row = F.struct(
        *[merge_exprs.get(name, F.col("new")[name]).alias(name) for name in value_cols]
    )
    is_matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    row = F.when(is_matched, merged_row).otherwise(F.coalesce("new", "old"))
    return old_df.join(new_df, list(key), "full").select(
        *[name if name in key else row[name].alias(name) for name in target.columns]
    )
