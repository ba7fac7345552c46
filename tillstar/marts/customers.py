"""Customer reports. A buyer is a unique account, which may have orders under several address records."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import safe_divide, total
from tillstar.functions.times import truncate_to_day, truncate_to_month
from tillstar.marts.grains import (
    BUYER_ID,
    PURCHASED_AT,
    buyer_purchases,
    aggregate_order_items,
)
from tillstar.operators.ordered import exact_quantiles, with_previous_row
from tillstar.session import checkpoint
from tillstar.sources.raw import RawTables

RFM_SCORE_BINS = 5


def buyer_figures(raw: RawTables) -> DataFrame:
    """Return ``recency_days`` (relative to the latest purchase overall), ``order_count`` and ``spend`` per buyer."""
    buyers = checkpoint(
        buyer_purchases(raw)
        .join(aggregate_order_items(raw), "order_id", "left")
        .groupBy(BUYER_ID)
        .agg(
            F.max(truncate_to_day(PURCHASED_AT)).alias("last_day"),
            F.count("*").alias("order_count"),
            total("price_total").alias("spend"),
        )
    )
    as_of_day = buyers.agg(F.max(F.unix_date("last_day"))).first()[0] or 0
    return buyers.select(
        BUYER_ID,
        (as_of_day - F.unix_date("last_day")).alias("recency_days"),
        "order_count",
        "spend",
    )


def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM). Ties get equal scores.

    A score increases by one for each full 20% of buyers that rank strictly lower. This equals the number of
    exact quintile boundaries the buyer exceeds, so comparing against twelve boundaries avoids three global sorts.
    """
    buyers = buyer_figures(RawTables.open(spark, raw_dir))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("spend"),
    }
    quintiles = {
        f"bound_{i}": Fraction(i, RFM_SCORE_BINS) for i in range(1, RFM_SCORE_BINS)
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    scores = dict.fromkeys(metrics, F.lit(1))
    for bounds in exact_quantiles(unpivoted, "score", "merit", quintiles).collect():
        scores[bounds.score] += sum(
            (metrics[bounds.score] > bounds[name]).cast("int") for name in quintiles
        )
    return buyers.withColumns(scores)


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort of new buyers that orders in each subsequent month.

    Orders are pre-aggregated by buyer and month, so the partitions of both windows hold one row per month.
    """
    cohort_month = F.min("month").over(Window.partitionBy(BUYER_ID))
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        buyer_purchases(RawTables.open(spark, raw_dir))
        .groupBy(BUYER_ID, truncate_to_month(PURCHASED_AT).alias("month"))
        .count()
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_buyers"), F.sum("count").alias("order_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention", safe_divide(F.col("active_buyers"), F.col("cohort_size"))
        )
    )


def customer_address_moves(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count address record changes between a buyer's consecutive orders, by previous and new state."""
    orders = buyer_purchases(RawTables.open(spark, raw_dir))
    return (
        with_previous_row(
            orders,
            [BUYER_ID],
            [PURCHASED_AT, "order_id"],
            ["customer_id", "customer_state"],
        )
        .filter(F.col("previous.customer_id") != F.col("customer_id"))
        .groupBy(
            F.col("previous.customer_state").alias("from_state"),
            F.col("customer_state").alias("to_state"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct(BUYER_ID).alias("buyer_count"),
        )
    )
