"""A summary table of sales per day and seller, updated incrementally from each export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import total
from tillstar.functions.times import truncate_to_day, truncate_to_month
from tillstar.marts.grains import PURCHASED_AT, purchased_lines
from tillstar.operators.joins import skew_join, union_all
from tillstar.session import checkpoint, written
from tillstar.sources.declared import EXPORT_DATE, ORDER_ITEMS, ORDERS, Source
from tillstar.sources.raw import (
    RawTables,
    plan_backfill_batches,
    get_pending_exports,
    get_ingested_exports,
    merge_signatures,
)
from tillstar.sources.tables import Batch, Schema, Table

_INPUT_COLUMNS = {
    ORDERS: (PURCHASED_AT,),
    ORDER_ITEMS: ("seller_id", "price", "freight_value"),
}
_GROUP_KEYS = ("purchase_date", "seller_id")
_MEASURES = ("order_count", "line_count", "revenue", "freight")


def daily_sales_refresh(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally apply pending exports to ``daily_seller_sales`` and return the table.

    Only orders that appear in an export are reaggregated, and only monthly partitions with changed measures
    are rewritten. The result equals a full aggregation of all current orders and lines. If an ingested export
    has changed, its previous rows are unavailable, so the full aggregation is diffed against the table instead.
    """
    raw = RawTables.open(spark, raw_dir)
    table = Schema(spark, target_dir).table("daily_seller_sales")
    source_signatures = raw.signatures(ORDERS, ORDER_ITEMS)
    pending = get_pending_exports(source_signatures, table)
    has_redelivery = not get_ingested_exports(table).keys().isdisjoint(pending)
    for exports in (
        [pending] if has_redelivery else plan_backfill_batches(pending, table)
    ):
        ingested = list(get_ingested_exports(table))
        signatures = merge_signatures(table, source_signatures, exports)
        if not ingested:
            table.replace(
                _staged(table, daily_seller_sales(raw.only(exports))),
                signatures=signatures,
            )
            continue
        if has_redelivery:
            delta = checkpoint(
                _subtract_summaries(daily_seller_sales(raw), table.read())
            )
        else:
            delta = checkpoint(compute_sales_delta(raw, ingested, exports))
        months = [
            month.isoformat()
            for (month,) in delta.select(truncate_to_month("purchase_date"))
            .distinct()
            .collect()
        ]
        updated = _sum_summaries(table.read(months), delta).filter(
            F.col("line_count") > 0
        )
        table.replace_partitions(_staged(table, updated), months, signatures=signatures)
    return table.read()


def daily_seller_sales(raw: RawTables) -> DataFrame:
    """Aggregate order count, line count, revenue and freight by purchase date and seller."""
    return (
        purchased_lines(raw, *_INPUT_COLUMNS[ORDER_ITEMS])
        .groupBy(truncate_to_day(PURCHASED_AT).alias("purchase_date"), "seller_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("line_count"),
            total("price").alias("revenue"),
            total("freight_value").alias("freight"),
        )
    )


def compute_sales_delta(
    raw: RawTables, ingested: Sequence[str], pending: Sequence[str]
) -> DataFrame:
    """Compute the per-group delta from applying the ``pending`` exports to the summary of the ``ingested`` ones.

    Every measure, including the distinct order count, is additive over orders. The delta is therefore the
    summary of the affected orders after the pending exports, minus their summary before.
    """
    order_ids = written(
        union_all(
            raw.only(pending)[source].select("order_id") for source in _INPUT_COLUMNS
        ).distinct()
    )

    def get_affected_rows(source: Source) -> DataFrame:
        df = raw[source].select(*source.key, *_INPUT_COLUMNS[source], EXPORT_DATE)
        return written(skew_join(df, order_ids, "order_id", "left_semi"))

    affected = RawTables(get_affected_rows)
    return _subtract_summaries(
        daily_seller_sales(affected.only([*ingested, *pending])),
        daily_seller_sales(affected.only(ingested)),
    )


def _subtract_summaries(after: DataFrame, before: DataFrame) -> DataFrame:
    delta = _sum_summaries(
        after, before.withColumns({name: -F.col(name) for name in _MEASURES})
    )
    return delta.filter(F.greatest(*[F.col(name) != 0 for name in _MEASURES]))


def _sum_summaries(*summaries: DataFrame) -> DataFrame:
    return (
        union_all(summaries)
        .groupBy(*_GROUP_KEYS)
        .agg(*[F.sum(name).alias(name) for name in _MEASURES])
    )


def _staged(table: Table, summary: DataFrame) -> Batch:
    by_month = summary.withColumn("month", truncate_to_month("purchase_date")).hint(
        "rebalance", "month"
    )
    return table.stage(by_month, partition_by="month")
