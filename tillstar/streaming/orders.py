"""Streaming aggregations over orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.times import truncate_to_hour, truncate_to_month
from tillstar.marts.grains import PURCHASED_AT
from tillstar.operators.joins import skew_join
from tillstar.session import written
from tillstar.sources.declared import CUSTOMERS, EXPORT_DATE, ORDERS
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema
from tillstar.streaming.ledger import ChangelogTable
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    maintain_running_totals,
    read_raw_stream,
    run_stream_to_table,
)
from tillstar.streaming.state import deduplicate_stream, update_key_histories

SESSION_GAP = timedelta(minutes=30)
_SESSION_SCHEMA = "customer_id string, session_start timestamp_ntz, last_purchase timestamp_ntz, purchase_count long"


def stream_hourly_orders(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return distinct order counts by purchase hour and customer state.

    Customer states are joined per batch, because a join inside a stateful stream cannot split a hot ``customer_id``.
    """
    customer_states_df = RawTables.open(spark, raw_dir).current(
        CUSTOMERS, "customer_state"
    )
    orders_stream = (
        read_raw_stream(spark, raw_dir, ORDERS, trigger)
        .filter(F.col(PURCHASED_AT).isNotNull())
        .select(
            "order_id",
            truncate_to_hour(PURCHASED_AT).alias("hour_start"),
            "customer_id",
        )
    )
    target = Schema(spark, target_dir)

    def compute_order_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        histories_df = update_key_histories(
            batch_df,
            batch_id,
            ["order_id", "hour_start"],
            target.table("hourly_order_addresses"),
        )
        return (
            skew_join(
                histories_df.select("order_id", "hour_start", F.inline("history")),
                customer_states_df,
                "customer_id",
            )
            .groupBy(
                "order_id",
                "hour_start",
                F.upper("customer_state").alias("customer_state"),
            )
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .select("hour_start", "customer_state", F.lit(1).alias("order_count"))
        )

    table = target.table("hourly_orders")
    return maintain_running_totals(
        table,
        deduplicate_stream(orders_stream),
        trigger,
        ["hour_start", "customer_state"],
        compute_order_deltas,
    )


def stream_order_state(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return order counts by purchase month and current status.

    Each order in a batch decrements the group of its latest export before the batch and increments the group
    of its latest export after it. For stale or duplicate rows, the two cancel out.
    """
    group_columns = {
        "purchase_month": truncate_to_month(PURCHASED_AT),
        "order_status": F.lower("order_status"),
    }
    status_stream = (
        read_raw_stream(spark, raw_dir, ORDERS, trigger)
        .withColumns(group_columns)
        .select("order_id", EXPORT_DATE, *group_columns)
    )
    target = Schema(spark, target_dir)

    def compute_status_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        histories_df = update_key_histories(
            batch_df, batch_id, ORDERS.key, target.table("order_states")
        )
        decrement = F.array_max(
            F.filter("history", lambda state: ~state.is_new)
        ).withField("order_count", F.lit(-1))
        increment = F.array_max("history").withField("order_count", F.lit(1))
        return histories_df.select(
            F.inline(F.array_compact(F.array(decrement, increment)))
        ).select(*group_columns, "order_count")

    def drop_empty_groups(counts_df: DataFrame) -> DataFrame:
        return counts_df.filter(F.col("order_count") > 0)

    return maintain_running_totals(
        target.table("order_state_counts"),
        deduplicate_stream(status_stream),
        trigger,
        list(group_columns),
        compute_status_deltas,
        drop_empty_groups,
    )


def stream_purchase_sessions(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize orders per ``customer_id`` with a maximum gap of 30 minutes, and return the sessions.

    Without a watermark, ``session_window`` would rewrite every session in every batch. Here a batch updates
    only the sessions of customer IDs with new purchases, and retracts sessions that a late purchase merges.
    """
    changelog = ChangelogTable(
        Schema(spark, target_dir).table("purchase_sessions"), _SESSION_SCHEMA
    )
    purchases_stream = (
        read_raw_stream(spark, raw_dir, ORDERS, trigger)
        .select("customer_id", "order_id", PURCHASED_AT)
        .dropna()
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df = written(build_partial_sessions(batch_df))
        before_df = changelog.read(
            among=partial_sessions_df.select("customer_id").distinct()
        )
        changelog.commit(
            changelog.changes(
                before_df, merge_sessions(partial_sessions_df.unionByName(before_df))
            ),
            batch_id,
        )

    run_stream_to_table(
        changelog.table, deduplicate_stream(purchases_stream), commit_batch, trigger
    )
    return changelog.read()


def build_partial_sessions(purchases_df: DataFrame) -> DataFrame:
    """Pre-aggregate by tumbling windows of ``SESSION_GAP``, since purchases in one window always share a session."""
    return (
        purchases_df.groupBy(
            "customer_id",
            F.window(PURCHASED_AT, f"{SESSION_GAP.total_seconds():.0f} seconds"),
        )
        .agg(
            F.min(PURCHASED_AT).alias("session_start"),
            F.max(PURCHASED_AT).alias("last_purchase"),
            F.count("*").alias("purchase_count"),
        )
        .drop("window")
    )


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge full and partial sessions at most ``SESSION_GAP`` apart. The time range bounds the rows per customer ID."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    session_expiry = F.max("last_purchase").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(SESSION_GAP)
    return (
        sessions_df.withColumn("opens", F.col("session_start") > session_expiry)
        .withColumn("session_no", F.count_if("opens").over(customer_window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_purchase").alias("last_purchase"),
            F.sum("purchase_count").alias("purchase_count"),
        )
        .drop("session_no")
    )
