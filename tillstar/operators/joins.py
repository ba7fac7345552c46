"""Skew-aware joins and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.bloom import (
    BROADCAST_WORDS,
    build_bloom_filter,
    with_maybe_seen,
    estimate_num_words,
)
from tillstar.operators.skew import NO_HOT_KEYS, HotKeys

_SPREAD = "_spread"
_SHARE = "_share"
_FOUND = "_found"


def skew_join(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join a large ``df`` to a ``dimension``, splitting hot or null keys in ``df`` across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from the join's own
    shuffles. A dimension that was just grouped by the join key is already partitioned by it, so a plain join
    would send the hot key to a single task. An extra join column forces new shuffles: a hash of the key, or a
    salt if ``hot`` keys are known. Spark can still broadcast either side if it is small enough.
    """
    join_keys = [join_key] if isinstance(join_key, str) else list(join_key)
    if hot:
        left = df.withColumn(_SPREAD, hot.salt(df.sparkSession))
        right = dimension.withColumn(_SPREAD, F.explode(hot.all_salts(df.sparkSession)))
    else:
        left, right = (
            side.withColumn(_SPREAD, F.xxhash64(*join_keys)) for side in (df, dimension)
        )
    joined = left.join(right, [_SPREAD, *join_keys], how)
    left_cols = df.columns
    return joined.select(
        *left_cols,
        *[name for name in joined.columns if name not in (*left_cols, _SPREAD)]
    )


def bloom_filtered_join(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    how: str = "left",
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Run a ``left``, ``left_semi`` or ``left_anti`` :func:`skew_join`, optimised for a low match rate in ``df``.

    Only rows that pass a Bloom filter on the dimension's keys are joined; the rest are never shuffled. Both sides
    are read more than once, so they should be cheap to read. ``join_key`` must have the same type on both sides.
    """
    num_words = min(estimate_num_words(dimension.count()), BROADCAST_WORDS)
    flagged_df = with_maybe_seen(
        df,
        [join_key],
        F.broadcast(build_bloom_filter(dimension, [join_key], num_words)),
        num_words,
    )
    candidate_df, unmatched_df = (
        flagged_df.filter(F.col("maybe_seen") == passed).drop("maybe_seen")
        for passed in (True, False)
    )
    joined = skew_join(candidate_df, dimension, join_key, how, hot)
    return joined if how == "left_semi" else union_all([joined, unmatched_df])


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Left join two DataFrames, using salting to handle key skew on either side.

    For each hot key in ``right``, its rows are salted and the ``left`` rows are replicated for every salt. The key
    is known to have matches, so replicas that hit an empty salt bucket are dropped rather than padded with nulls.
    """
    salted_keys = hot_right.without_nulls()
    if not salted_keys:
        return skew_join(left, right, join_keys, hot=hot_left)
    salted_right = right.withColumns(
        {_SHARE: salted_keys.salt(right.sparkSession), _FOUND: F.lit(True)}
    )
    replicated_left = left.withColumn(
        _SHARE, F.explode(salted_keys.all_salts(right.sparkSession))
    )
    joined = skew_join(
        replicated_left, salted_right.hint("merge"), [*join_keys, _SHARE], hot=hot_left
    )
    return joined.filter(F.col(_FOUND) | ~salted_keys.contain_row()).drop(
        _SHARE, _FOUND
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
