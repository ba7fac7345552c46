"""Shared helpers for the ML jobs: the time-based train/test split and shipping lane features."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.times import truncate_to_day
from tillstar.marts.grains import get_seller_states
from tillstar.operators.joins import skew_join
from tillstar.sources.raw import RawTables

CUTOFF = date(2023, 10, 1)
SEED = 7
SHIPPING_LANE_FEATURES = ("customer_state", "seller_state", "reach")
# Small enough to use the single-pass least-squares solver.
NUM_HASHED_FEATURES = 1024


def before(timestamp_col: str, cutoff: date) -> Column:
    """Return whether a row is dated before ``cutoff`` and can therefore be used for training."""
    return truncate_to_day(timestamp_col) < F.lit(cutoff)


def get_single_class_probability(train_df: DataFrame) -> float | None:
    """Return a constant positive-class probability when there are too few classes to train a model.

    The result is the ``label`` itself if only one class occurs, 0.5 if there are no labels, and None if both occur.
    """
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate is None:
        return 0.5
    return positive_rate if positive_rate in (0, 1) else None


def with_shipping_lane(df: DataFrame, raw: RawTables) -> DataFrame:
    """Add ``seller_state`` and ``reach`` (local, interstate or unknown), given ``seller_id`` and ``customer_state``."""
    is_local = F.col("seller_state") == F.col("customer_state")
    lane_type = (
        F.when(is_local, "local").when(~is_local, "interstate").otherwise("unknown")
    )
    return skew_join(df, get_seller_states(raw), "seller_id").withColumn(
        "reach", lane_type
    )
