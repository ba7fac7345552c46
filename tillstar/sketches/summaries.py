"""Approximate queries using mergeable sketches, where exact results would require every distinct value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.times import truncate_to_month
from tillstar.marts.grains import BUYER_ID, PURCHASED_AT, buyer_purchases
from tillstar.operators.bloom import (
    build_bloom_filter,
    with_maybe_seen,
    estimate_num_words,
)
from tillstar.operators.joins import skew_join
from tillstar.sources.declared import EXPORT_DATE, ORDER_ITEMS, ORDERS
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema

# 2**14 registers per HyperLogLog sketch, for a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many values keeps the count error below 0.1% of all rows.
MAX_TRACKED_VALUES = 3000
HEAVY_HITTER_THRESHOLD = 0.004
HEAVY_HITTER_COLUMNS = ("seller_id", "product_id", "order_id")
_MERGE_GROUPS = 256


def approx_distinct_buyers(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store one HLL sketch per month and estimate monthly, trailing three-month and cumulative distinct buyers."""
    sketches_df = (
        buyer_purchases(RawTables.open(spark, raw_dir))
        .groupBy(truncate_to_month(PURCHASED_AT).alias("purchase_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg(BUYER_ID, HLL_PRECISION).alias("buyers"),
        )
    )
    return estimate_trailing_buyers(
        Schema(spark, target_dir).store("monthly_buyer_sketches", sketches_df)
    )


def estimate_trailing_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers by merging stored sketches (one row per month), without rescanning the orders."""
    month_window = Window.orderBy(
        F.year("purchase_month") * 12 + F.month("purchase_month")
    )
    period_sketches = {
        "buyers_month": F.col("buyers"),
        "buyers_3_months": F.hll_union_agg("buyers").over(
            month_window.rangeBetween(-2, 0)
        ),
        "buyers_to_date": F.hll_union_agg("buyers").over(month_window),
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name)
        for name, sketch in period_sketches.items()
    ]
    return sketches_df.select("purchase_month", "order_count", *estimates)


def approx_price_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each seller's exact price range and approximate p50, p90 and p99, with at most 0.1% rank error.

    The sketch stores doubles, so each estimate is mapped back to the seller's original decimal price.
    """
    prices_df = (
        RawTables.open(spark, raw_dir)
        .current(ORDER_ITEMS, "seller_id", "price")
        .select("seller_id", "price")
        .dropna()
    )
    price_double = F.col("price").cast("double")
    estimates = F.percentile_approx(
        price_double, list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    ).alias("estimates")
    quantiles = [
        F.min(F.when(price_double == F.col("estimates")[index], F.col("price"))).alias(
            name
        )
        for index, name in enumerate(PRICE_QUANTILES)
    ]
    exact_aggs = [
        F.count("*").alias("line_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]
    joined_df = skew_join(
        prices_df, prices_df.groupBy("seller_id").agg(estimates), "seller_id"
    )
    return joined_df.groupBy("seller_id").agg(*exact_aggs, *quantiles)


def approx_heavy_hitters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find the most frequent sellers, products and orders in raw order items, in one scan without shuffling them.

    Includes every value with at least 0.5% of the rows and none with less than 0.3%. Per-task sketches are merged
    in two stages so that no single task receives all of them.
    """
    order_items_df = RawTables.open(spark, raw_dir)[ORDER_ITEMS].withColumn(
        "merge_group", F.spark_partition_id() % _MERGE_GROUPS
    )
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    top_k = F.lit(round(2 / HEAVY_HITTER_THRESHOLD))
    partial_df = order_items_df.groupBy("merge_group").agg(
        F.count("*").alias("rows"),
        *[
            F.call_function("approx_top_k_accumulate", F.col(name), max_tracked).alias(
                name
            )
            for name in HEAVY_HITTER_COLUMNS
        ],
    )
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        *[
            F.call_function("approx_top_k_combine", F.col(name), max_tracked).alias(
                name
            )
            for name in HEAVY_HITTER_COLUMNS
        ],
    )
    frequent_values = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return (
        merged_df.unpivot(
            "total_rows", list(HEAVY_HITTER_COLUMNS), "column_name", "sketch"
        )
        .select(
            "column_name",
            frequent_values.alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") >= F.col("total_rows") * HEAVY_HITTER_THRESHOLD)
        )
    )


def approx_new_key_screen(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Check the latest export's orders against a stored Bloom filter of all earlier rows.

    If ``maybe_seen`` is false, the order is definitely new or changed and needs no history lookup.
    """
    raw = RawTables.open(spark, raw_dir)
    columns = ORDERS.schema.names
    export_counts = sorted(raw[ORDERS].groupBy(EXPORT_DATE).count().collect())
    latest_export = [export_date.isoformat() for export_date, _ in export_counts[-1:]]
    num_words = estimate_num_words(
        sum(row_count for _, row_count in export_counts[:-1])
    )
    bloom_filter = build_bloom_filter(
        raw.without(latest_export)[ORDERS], columns, num_words
    )
    stored_filter = Schema(spark, target_dir).store(
        "seen_orders_filter", bloom_filter, words=num_words
    )
    return with_maybe_seen(
        raw.only(latest_export)[ORDERS].distinct(), columns, stored_filter, num_words
    ).select("order_id", "maybe_seen")
