"""Streaming versions of the batch loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.ingest.validation import read_typed_records
from tillstar.operators.joins import skew_join, union_all
from tillstar.operators.versions import filter_unseen_rows
from tillstar.session import create_empty_df, written
from tillstar.sources.declared import EXPORT_DATE, ORDER_ITEMS, ORDERS
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema
from tillstar.streaming.ledger import ChangelogTable
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_batch_committed,
    read_landing_stream,
    read_raw_stream,
    run_stream_to_table,
)
from tillstar.warehouse.models import FACT_ORDER_PAYMENTS

MAX_JOIN_DELAY_DAYS = 180
_ORDER_ITEM_COLUMNS = (*ORDER_ITEMS.key, EXPORT_DATE, "price")
_ORDER_COLUMNS = ("order_id", EXPORT_DATE, "customer_id")
_SEEN_ORDER_SCHEMA = "order_id string, export_date date, customer_id string"
_MATCHED_ITEM_SCHEMA = "order_id string, order_item_id long, export_date date, price decimal(18,2), order_export date, customer_id string"


def stream_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append typed rows from newly landed order files to ``landed_orders`` exactly once, and return the table."""
    table = Schema(spark, raw_dir).table("landed_orders")
    landing_stream, open_batch = read_landing_stream(spark, landing_dir, trigger)

    def read_orders(batch_df: DataFrame) -> DataFrame:
        return read_typed_records(open_batch(batch_df), ORDERS)

    run_stream_to_table(
        table,
        landing_stream,
        lambda batch_df, batch_id: table.append(
            read_orders(batch_df), batch_id=batch_id
        ),
        trigger,
    )
    return (
        table.read()
        if table.exists
        else read_orders(create_empty_df(spark, landing_stream.schema))
    )


def stream_fact_payments(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each payment version to the payments fact table once, and return the table.

    Rows are deduplicated against the fact table itself, so the stream can take over from a batch load.
    """
    model = FACT_ORDER_PAYMENTS
    table = Schema(spark, target_dir).table(model.name)
    payments_stream = model.derive(
        RawTables(lambda source: read_raw_stream(spark, raw_dir, source, trigger))
    ).drop(EXPORT_DATE)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_df = batch_df.dropDuplicates([model.key])
        table.append(
            filter_unseen_rows(
                versions_df, model.key, table.keys_like(versions_df, model.key)
            ),
            batch_id=batch_id,
        )

    run_stream_to_table(table, payments_stream, commit_batch, trigger)
    return (
        table.read() if table.exists else create_empty_df(spark, payments_stream.schema)
    )


def stream_lines_with_orders(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join order items to their orders as they arrive, and return one row per item and export.

    A stream-stream outer join would need a watermark and could not retract a match when a better one arrives.
    Instead, each batch recomputes the matches for the orders it affects and commits the difference.
    """
    target = Schema(spark, target_dir)
    orders_changelog = ChangelogTable(
        target.table("streamed_orders"), _SEEN_ORDER_SCHEMA
    )
    matches_changelog = ChangelogTable(
        target.table("lines_with_orders"), _MATCHED_ITEM_SCHEMA
    )
    combined_stream = union_all(
        [
            read_raw_stream(spark, raw_dir, ORDER_ITEMS, trigger).select(
                *_ORDER_ITEM_COLUMNS
            ),
            read_raw_stream(spark, raw_dir, ORDERS, trigger).select(*_ORDER_COLUMNS),
        ]
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_order = F.col("order_item_id").isNull()
        if not is_batch_committed(orders_changelog.table, batch_id):
            orders_changelog.commit(
                orders_changelog.additions(
                    batch_df.filter(is_order).select(*_ORDER_COLUMNS).distinct()
                ),
                batch_id,
            )
        affected_ids_df = written(batch_df.select("order_id").distinct())
        before_df = matches_changelog.read(among=affected_ids_df)
        items_df = (
            batch_df.filter(~is_order)
            .select(*_ORDER_ITEM_COLUMNS)
            .union(before_df.select(*_ORDER_ITEM_COLUMNS))
            .distinct()
        )
        after_df = match_items_to_orders(
            items_df, orders_changelog.read(among=affected_ids_df)
        )
        matches_changelog.commit(
            matches_changelog.changes(before_df, after_df), batch_id
        )

    run_stream_to_table(matches_changelog.table, combined_stream, commit_batch, trigger)
    return matches_changelog.read()


def match_items_to_orders(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Add ``order_export`` and ``customer_id`` from the earliest export of each item's order in the join window.

    The collected array has one entry per export of an order, regardless of duplicate rows.
    """
    order_exports_df = orders_df.groupBy("order_id").agg(
        F.collect_set(F.struct(EXPORT_DATE, "customer_id")).alias("sightings")
    )
    earliest_match = F.array_min(
        F.filter(
            "sightings",
            lambda export: F.datediff(export[EXPORT_DATE], EXPORT_DATE).between(
                0, MAX_JOIN_DELAY_DAYS
            ),
        )
    )
    return skew_join(items_df, order_exports_df, "order_id").select(
        *items_df.columns,
        earliest_match[EXPORT_DATE].alias("order_export"),
        earliest_match.customer_id.alias("customer_id")
    )
