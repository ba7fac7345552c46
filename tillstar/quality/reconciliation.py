"""Reconcile the incremental tables with the current state of the source data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import fingerprint
from tillstar.functions.measures import MONEY_TOTAL_TYPE, zero_if_null, total
from tillstar.operators.joins import union_all
from tillstar.quality.star_schema import load_star_tables
from tillstar.sources.raw import RawTables
from tillstar.warehouse.models import (
    FACT_ORDER_ITEMS,
    FACT_ORDER_PAYMENTS,
    MODELS,
    Model,
)

_AMOUNT_COLUMNS = {FACT_ORDER_ITEMS: "price", FACT_ORDER_PAYMENTS: "payment_value"}


def warehouse_reconciliation(
    spark: SparkSession, raw_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Break down the row count and amount differences between each incremental table and its current source.

    These tables keep all versions and duplicates. ``part`` classifies each stored row as current, superseded (by
    a correction), late_order_double (differs from another row only in its customer) or repeat. The missing
    category covers current source rows that are absent from the table. ``amount`` sums price or payment value.
    """
    raw = RawTables.open(spark, raw_dir)
    tables = load_star_tables(
        spark, raw_dir, star_dir, [model for model in MODELS if model.incremental]
    )
    return union_all(
        _reconcile_model(model, stored_df, raw) for model, stored_df in tables.items()
    )


def _reconcile_model(model: Model, stored_df: DataFrame, raw: RawTables) -> DataFrame:
    """Compare stored and current rows by aggregating their union, which is null-safe and deduplicates map-side."""
    current_df = raw.current(
        model.source,
        *[name for name in model.source.values if name in stored_df.columns]
    )
    amount = F.col(_AMOUNT_COLUMNS[model]) if model in _AMOUNT_COLUMNS else F.lit(0)
    versions = (
        union_all([stored_df, current_df])
        .select(
            model.key,
            fingerprint(*current_df.columns).alias("version"),
            amount.alias("amount"),
        )
        .groupBy("version.high", "version.low", "amount")
        .agg(
            F.count(model.key).alias("rows"),
            F.count_distinct(model.key).alias("keys"),
            F.bool_or(F.isnull(model.key)).alias("is_current"),
        )
    )
    row_count = F.col("rows")
    is_current = F.col("is_current")
    # A version can only have multiple keys if the model includes a column joined from another table.
    key_count = F.col("keys") if model.borrowed else F.least(row_count, F.lit(1))
    category_counts = {
        "current": (is_current & (row_count > 0)).cast("long"),
        "superseded": (~is_current).cast("long"),
        "late_order_double": F.greatest(key_count - 1, F.lit(0)),
        "repeat": row_count - key_count,
        "missing": (row_count == 0).cast("long"),
    }
    metrics = [
        F.struct(
            F.lit(category).alias("part"),
            zero_if_null(F.sum(count)).alias("row_count"),
            _sum_amount(model, count).alias("amount"),
        )
        for category, count in category_counts.items()
    ]
    return versions.agg(F.array(*metrics).alias("parts")).select(
        F.lit(model.name).alias("model"), F.inline("parts")
    )


def _sum_amount(model: Model, count: Column) -> Column:
    return (
        total(count * F.col("amount"))
        if model in _AMOUNT_COLUMNS
        else F.lit(None).cast(MONEY_TOTAL_TYPE)
    )
