"""Fulfilment reports: delivery times, the order funnel, the backlog and review scores by delay."""

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import safe_divide
from tillstar.functions.times import (
    truncate_to_day,
    days_between,
    truncate_to_month,
    seconds_between,
)
from tillstar.marts.grains import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
    get_purchases_with_customer,
    get_purchases,
    aggregate_order_ratings,
    get_seller_states,
)
from tillstar.operators.intervals import count_active_intervals
from tillstar.operators.joins import skew_join
from tillstar.operators.ordered import histogram_quantile
from tillstar.session import checkpoint
from tillstar.sources.declared import ORDER_ITEMS, ORDERS
from tillstar.sources.raw import RawTables

# Order stages in sequence, each mapped to the timestamp column that records when it was reached.
STAGES = {
    "purchased": PURCHASED_AT,
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": DELIVERED_AT,
}
ABANDONED_STATUSES = ("canceled", "unavailable")


def delivery_by_lane(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute delivery days and late order counts per shipping lane (seller state to customer state).

    The exact median and 90th percentile come from a histogram with one row per lane and number of days.
    """
    raw = RawTables.open(spark, raw_dir)
    lane_keys = ("seller_state", "customer_state")
    lines = skew_join(
        raw.current(ORDER_ITEMS, "seller_id"), get_seller_states(raw), "seller_id"
    )
    origins = lines.select("order_id", "seller_state").distinct()
    histogram = (
        get_purchases_with_customer(raw, DELIVERED_AT, ESTIMATED_DELIVERY_DATE)
        .dropna(subset=DELIVERED_AT)
        .join(origins, "order_id")
        .groupBy(*lane_keys, days_between(PURCHASED_AT, DELIVERED_AT).alias("days"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(days_between(ESTIMATED_DELIVERY_DATE, DELIVERED_AT) > 0).alias(
                "late"
            ),
        )
        .withColumn(
            "reached",
            F.sum("orders").over(Window.partitionBy(*lane_keys).orderBy("days")),
        )
        .withColumn("lane_orders", F.sum("orders").over(Window.partitionBy(*lane_keys)))
    )
    cumulative_orders = F.col("reached")
    lane_orders = F.col("lane_orders")
    return histogram.groupBy(*lane_keys).agg(
        F.sum("orders").alias("order_count"),
        safe_divide(F.sum(F.col("days") * F.col("orders")), F.sum("orders")).alias(
            "mean_days"
        ),
        histogram_quantile(
            Fraction(1, 2), "days", cumulative_orders, lane_orders
        ).alias("median_days"),
        histogram_quantile(
            Fraction(9, 10), "days", cumulative_orders, lane_orders
        ).alias("p90_days"),
        F.sum("late").alias("late_count"),
    )


def order_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute order counts and mean hours since the previous stage, per purchase month and stage.

    An order counts towards a stage only if it passed through all earlier stages in sequence.
    """
    reached_stage = F.lit(True)
    stage_metrics = {"purchased": (F.count("*"), F.lit(None).cast("double"))}
    for previous_stage, stage in pairwise(STAGES):
        reached_stage &= F.col(STAGES[stage]) >= F.col(STAGES[previous_stage])
        hours = (
            seconds_between(STAGES[previous_stage], STAGES[stage]).cast("double") / 3600
        )
        stage_metrics[stage] = (
            F.count_if(reached_stage),
            F.avg(F.when(reached_stage, hours)),
        )
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            order_count.alias("order_count"),
            safe_divide(order_count, F.count("*")).alias("reached_share"),
            mean_hours.alias("mean_hours"),
        )
        for stage, (order_count, mean_hours) in stage_metrics.items()
    ]
    return (
        get_purchases(RawTables.open(spark, raw_dir), *list(STAGES.values())[1:])
        .groupBy(truncate_to_month(PURCHASED_AT).alias("purchase_month"))
        .agg(F.array(*stage_structs).alias("stages"))
        .select("purchase_month", F.inline("stages"))
    )


def open_orders_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count undelivered orders, and the overdue ones among them, per customer state at the end of each day."""
    is_abandoned = F.coalesce(
        F.lower("order_status").isin(*ABANDONED_STATUSES), F.lit(False)
    )
    orders = checkpoint(
        get_purchases_with_customer(
            RawTables.open(spark, raw_dir),
            "order_status",
            DELIVERED_AT,
            ESTIMATED_DELIVERY_DATE,
        )
        .filter(~is_abandoned)
        .select(
            "customer_state",
            *[
                truncate_to_day(name).alias(name)
                for name in (PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_DATE)
            ]
        )
    )
    purchase_date = F.col(PURCHASED_AT)
    delivery_date = F.col(DELIVERED_AT)
    estimated_date = F.col(ESTIMATED_DELIVERY_DATE)
    overdue_from = F.when(
        estimated_date.isNotNull(),
        F.greatest(purchase_date, F.date_add(estimated_date, 1)),
    )
    intervals = {
        "open_count": (purchase_date, delivery_date),
        "overdue_count": (overdue_from, delivery_date),
    }
    calendar = orders.agg(
        F.sequence(F.min(purchase_date), F.max(purchase_date))
    ).scalar()
    return count_active_intervals(
        orders, "customer_state", intervals, calendar
    ).withColumnRenamed("day", "backlog_date")


def review_score_by_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate ratings by days from estimated to actual delivery (negative if early, null if either is missing)."""
    raw = RawTables.open(spark, raw_dir)
    rating_count = F.sum("rating_count")
    return (
        aggregate_order_ratings(raw)
        .join(raw.current(ORDERS, ESTIMATED_DELIVERY_DATE, DELIVERED_AT), "order_id")
        .groupBy(
            days_between(ESTIMATED_DELIVERY_DATE, DELIVERED_AT).alias("delay_days")
        )
        .agg(
            rating_count.alias("review_count"),
            F.count("*").alias("order_count"),
            safe_divide(F.sum("score_total"), rating_count).alias("mean_score"),
            safe_divide(F.sum("low_count"), rating_count).alias("low_share"),
        )
    )
