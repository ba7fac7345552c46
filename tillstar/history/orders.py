"""Order history across exports: current state, version history and point-in-time snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.times import truncate_to_day, truncate_to_month
from tillstar.operators.bloom import bloom_prefilter
from tillstar.operators.intervals import count_active_intervals
from tillstar.operators.versions import upsert, with_previous_version
from tillstar.session import written
from tillstar.sources.declared import EXPORT_DATE, ORDERS
from tillstar.sources.raw import (
    RawTables,
    plan_backfill_batches,
    get_pending_exports,
    get_ingested_exports,
    merge_signatures,
)
from tillstar.sources.tables import Schema, Table


def orders_upsert(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert pending exports into ``current_orders``, which holds one row per order.

    Each order takes all values from its latest export, including nulls. A late-arriving older export only
    moves ``first_export`` earlier, and a changed export is merged again. The table is partitioned by month of
    ``first_export``, and a merge rewrites only the partitions that contain or receive an upserted order.
    """
    raw = RawTables.open(spark, raw_dir)
    table = Schema(spark, target_dir).table("current_orders")
    latest = F.when(
        F.col("new.last_export") >= F.col("old.last_export"), F.col("new")
    ).otherwise(F.col("old"))
    when_matched = {name: latest[name] for name in (*ORDERS.values, "last_export")}
    when_matched["first_export"] = F.least("old.first_export", "new.first_export")

    source_signatures = raw.signatures(ORDERS)
    if source_signatures and not get_ingested_exports(table):
        table.start_over()
    for exports in plan_backfill_batches(
        get_pending_exports(source_signatures, table), table
    ):
        updates = (
            raw.only(exports)[ORDERS]
            .groupBy("order_id")
            .agg(
                *[F.max_by(name, EXPORT_DATE).alias(name) for name in ORDERS.values],
                F.min(EXPORT_DATE).alias("first_export"),
                F.max(EXPORT_DATE).alias("last_export"),
            )
        )
        months, orders = [], updates
        if table.exists:
            updates = written(updates)
            months = _get_affected_months(table, updates)
            orders = upsert(table.read(months), updates, ORDERS.key, **when_matched)
        by_month = orders.withColumn("month", truncate_to_month("first_export"))
        table.replace_partitions(
            table.stage(by_month, "month"),
            months,
            signatures=merge_signatures(table, source_signatures, exports),
        )
    return table.read()


def _get_affected_months(table: Table, updates: DataFrame) -> list[str]:
    existing = table.read().select(
        "order_id", F.col("first_export").alias("stored_export")
    )
    candidates = (
        bloom_prefilter(existing, updates, ORDERS.key) if table.is_large else existing
    )
    joined = updates.join(candidates, "order_id", "left")
    partition_dates = F.array(
        F.least("first_export", "stored_export"),
        F.coalesce("stored_export", "first_export"),
    )
    months = (
        joined.select(F.explode(partition_dates).alias("day"))
        .select(truncate_to_month("day"))
        .distinct()
    )
    return [month.isoformat() for (month,) in months.collect()]


def order_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of orders, with validity intervals based on export dates.

    Unlike in ``dim_orders``, reverting to earlier values creates a new version.
    """
    order_window = Window.partitionBy("order_id").orderBy(EXPORT_DATE)
    return (
        _load_orders_with_previous(spark, raw_dir)
        .filter(F.coalesce("changed", F.lit(True)))
        .select(
            *ORDERS.schema.names,
            F.row_number().over(order_window).alias("version_no"),
            F.col(EXPORT_DATE).alias("valid_from"),
            F.lead(EXPORT_DATE).over(order_window).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def order_column_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build an audit log with one row per order, export and changed column, with old and new values as strings."""
    change_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("previous")[EXPORT_DATE].alias("previous_export"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in ORDERS.values
    ]
    return (
        _load_orders_with_previous(spark, raw_dir)
        .filter("changed")
        .select("order_id", EXPORT_DATE, F.inline(F.array(*change_structs)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def order_status_as_of_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count total and overdue orders per status as of each export date.

    A row is valid until its order's next export, which avoids forward-filling orders into exports that omit them.
    """
    raw = RawTables.open(spark, raw_dir)
    is_undelivered = F.col("order_delivered_customer_date").isNull()
    overdue_from = F.when(
        is_undelivered, F.date_add(truncate_to_day("order_estimated_delivery_date"), 1)
    )
    states = (
        raw[ORDERS]
        .withColumns(
            {"order_status": F.lower("order_status"), "overdue_from": overdue_from}
        )
        .select("order_id", EXPORT_DATE, "order_status", "overdue_from")
        .distinct()
        .withColumn(
            "until",
            F.lead(EXPORT_DATE).over(
                Window.partitionBy("order_id").orderBy(EXPORT_DATE)
            ),
        )
    )
    known_overdue_from = F.when(
        F.col("overdue_from").isNotNull(), F.greatest(EXPORT_DATE, "overdue_from")
    )
    intervals = {
        "order_count": (F.col(EXPORT_DATE), F.col("until")),
        "overdue_count": (known_overdue_from, F.col("until")),
    }
    export_dates = raw[ORDERS].agg(F.collect_set(EXPORT_DATE)).scalar()
    return (
        count_active_intervals(states, "order_status", intervals, export_dates)
        .filter(F.col("order_count") > 0)
        .select(F.col("day").alias("as_of"), "order_status", *intervals)
    )


def _load_orders_with_previous(spark: SparkSession, raw_dir: str) -> DataFrame:
    return with_previous_version(
        RawTables.open(spark, raw_dir)[ORDERS], ORDERS.key, EXPORT_DATE
    )
