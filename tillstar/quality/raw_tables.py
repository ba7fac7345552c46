"""Data quality tests and profiles of the raw tables, to catch a bad export before it is modelled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import zero_if_null
from tillstar.functions.times import seconds_between
from tillstar.operators.checks import not_mostly_null
from tillstar.operators.joins import union_all
from tillstar.sources.declared import (
    CUSTOMERS,
    EXPORT_DATE,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SOURCES,
    TRANSLATIONS,
    Source,
)
from tillstar.sources.raw import RawTables

# (child, parent) tables of each foreign key. The child column has the same name as the parent's key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ORDER_ITEMS, ORDERS),
    (PAYMENTS, ORDERS),
    (REVIEWS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (ORDER_ITEMS, SELLERS),
    (PRODUCTS, TRANSLATIONS),
)

# Maps each rule name to two timestamp columns in their expected chronological order.
SEQUENCE_RULES = {
    "approved_before_purchase": ("order_purchase_timestamp", "order_approved_at"),
    "carrier_before_approval": ("order_approved_at", "order_delivered_carrier_date"),
    "delivered_before_carrier": (
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
}


def dq_not_mostly_null(
    spark: SparkSession, raw_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Report each raw column's null rate, failing the columns that exceed ``threshold``."""
    raw = RawTables.open(spark, raw_dir)
    return union_all(
        _with_source_table(source, not_mostly_null(raw[source], threshold))
        for source in SOURCES
    )


def dq_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count rows with null or orphaned foreign keys, which the models accept silently."""
    raw = RawTables.open(spark, raw_dir)
    return union_all(
        count_foreign_key_violations(raw[child], raw[parent], parent.key[0]).select(
            F.lit(child.raw_name).alias("child_table"), "*"
        )
        for child, parent in FOREIGN_KEYS
    )


def count_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return one row of counts for a foreign key. Aggregating a union of both sides combines hot keys map-side."""
    child_keys = child_df.select(
        column, F.lit(1).alias("rows"), F.lit(False).alias("known")
    )
    key_counts = (
        child_keys.union(parent_df.select(column, F.lit(0), F.lit(True)))
        .groupBy(column)
        .agg(F.sum("rows").alias("rows"), F.max("known").alias("known"))
    )
    is_orphan = F.col(column).isNotNull() & ~F.col("known")
    return key_counts.agg(
        F.lit(column).alias("column_name"),
        zero_if_null(F.sum("rows")).alias("child_rows"),
        zero_if_null(F.sum(F.when(F.col(column).isNull(), F.col("rows")))).alias(
            "null_rows"
        ),
        zero_if_null(F.sum(F.when(is_orphan, F.col("rows")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )


def dq_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile every column of the orders, order items and payments tables per export."""
    raw = RawTables.open(spark, raw_dir)
    return union_all(
        _with_source_table(source, profile_columns(raw[source], EXPORT_DATE))
        for source in (ORDERS, ORDER_ITEMS, PAYMENTS)
    )


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Compute null count, exact distinct count, min, max and mode of all other columns per group, in one scan.

    Values are unpivoted into one field per data type, so that they keep their native sort order and only
    the few reported values are cast to strings.
    """
    column_types = {name: dtype for name, dtype in df.dtypes if name != group_col}
    type_fields = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(column_types.values()))
    }

    def to_struct(index: int, name: str) -> Column:
        typed_values = [
            (F.col(name) if dtype == column_types[name] else F.lit(None))
            .cast(dtype)
            .alias(type_fields[dtype])
            for dtype in type_fields
        ]
        return F.struct(
            F.lit(index).alias("column_no"),
            F.col(name).isNotNull().alias("filled"),
            *typed_values,
        )

    def to_string(value: Column) -> Column:
        return F.coalesce(
            *[value[field].cast("string") for field in type_fields.values()]
        )

    value = F.when(F.col("filled"), F.struct(*type_fields.values()))
    mode = F.min(
        F.when(
            F.col("filled"),
            F.struct((-F.col("count")).alias("rarity"), *type_fields.values()),
        )
    )
    return (
        df.select(
            group_col,
            F.inline(
                F.array(
                    *[to_struct(index, name) for index, name in enumerate(column_types)]
                )
            ),
        )
        .groupBy(group_col, "column_no", "filled", *type_fields.values())
        .count()
        .groupBy("column_no", group_col)
        .agg(
            F.get(F.lit(list(column_types)), "column_no").alias("column_name"),
            zero_if_null(F.sum(F.when(~F.col("filled"), F.col("count")))).alias(
                "null_count"
            ),
            F.count_if("filled").alias("distinct_count"),
            to_string(F.min(value)).alias("min_value"),
            to_string(F.max(value)).alias("max_value"),
            to_string(mode).alias("top_value"),
            zero_if_null(-mode.rarity).alias("top_count"),
        )
        .drop("column_no")
    )


def dq_order_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of sequence, or that are marked delivered without a delivery date."""
    violations = [
        F.when(
            F.col(later_col) < F.col(earlier_col),
            _violation_struct(rule, F.floor(seconds_between(later_col, earlier_col))),
        )
        for rule, (earlier_col, later_col) in SEQUENCE_RULES.items()
    ]
    missing_delivery_date = (F.lower("order_status") == "delivered") & F.col(
        "order_delivered_customer_date"
    ).isNull()
    violations.append(
        F.when(
            missing_delivery_date,
            _violation_struct("delivered_without_date", F.lit(None)),
        )
    )
    orders = RawTables.open(spark, raw_dir).current(ORDERS, *ORDERS.values)
    return orders.select("order_id", F.inline(F.array(*violations))).dropna(
        subset="broken_rule"
    )


def _violation_struct(rule: str, seconds_early: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("broken_rule"),
        seconds_early.cast("long").alias("seconds_early"),
    )


def _with_source_table(source: Source, report: DataFrame) -> DataFrame:
    return report.select(F.lit(source.raw_name).alias("source_table"), "*")
