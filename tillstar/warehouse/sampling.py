"""Build a small, referentially consistent sample of the raw tables for development."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import in_hash_sample
from tillstar.operators.joins import skew_join, union_all
from tillstar.operators.skew import detect_hot_keys
from tillstar.session import run_concurrently
from tillstar.sources.declared import ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema

_ROW_COUNT_SOURCES = {
    "order_rows": ORDERS,
    "line_rows": ORDER_ITEMS,
    "payment_rows": PAYMENTS,
    "review_rows": REVIEWS,
}


def order_sample_with_children(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    sixteenths: int = 1,
) -> DataFrame:
    """Write a sample of orders with all their items, payments and reviews, and return row counts per order.

    About ``sixteenths`` / 16 of the orders are sampled by a hash of ``order_id``, so new data never removes an
    order from the sample, and each table can be filtered before the join.
    """
    raw = RawTables.open(spark, raw_dir)
    target = Schema(spark, target_dir)
    is_sampled = in_hash_sample("order_id", sixteenths)
    order_ids_df = raw[ORDERS].filter(is_sampled).select("order_id").distinct()

    def write_sample(count_col: str) -> DataFrame:
        source = _ROW_COUNT_SOURCES[count_col]
        sample_df = raw[source].filter(is_sampled)
        if source is not ORDERS:
            sample_df = skew_join(
                sample_df,
                order_ids_df,
                "order_id",
                "left_semi",
                detect_hot_keys(sample_df, "order_id"),
            )
        return target.store(source.raw_name, sample_df).select(
            "order_id", F.lit(1).alias(count_col)
        )

    combined_df = union_all(run_concurrently(spark, write_sample, _ROW_COUNT_SOURCES))
    return combined_df.groupBy("order_id").agg(
        *[F.count(name).alias(name) for name in _ROW_COUNT_SOURCES]
    )
