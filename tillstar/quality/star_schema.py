"""Data quality tests declared on the star schema, and reports of the rows that fail them.

If ``star_dir`` is set, these jobs validate the tables stored there. Otherwise they derive the models from the raw
tables without writing them, as a dry run of the tests for a build.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.checks import repeated_values, run_checks
from tillstar.operators.joins import union_all
from tillstar.session import run_concurrently
from tillstar.sources.declared import ORDER_ITEMS
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema
from tillstar.warehouse.models import (
    DIM_CUSTOMER_ADDRESS,
    DIM_SELLER,
    FACT_ORDER_ITEMS,
    MODELS,
    Model,
)

TEST_RESULT_SCHEMA = (
    "model string, test_name string, column_name string, failures long, status string"
)


def run_declared_tests(tables: Mapping[Model, DataFrame]) -> DataFrame:
    """Run each model's declared tests against its DataFrame and return the results."""
    checks = {model.name: model.checks(df.columns) for model, df in tables.items()}
    return run_checks({model.name: df for model, df in tables.items()}, checks)


def dq_declared_tests(
    spark: SparkSession, raw_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Run the 36 declared tests and count the failures of each."""
    return run_declared_tests(load_star_tables(spark, raw_dir, star_dir)).drop(
        "counted_rows", "counted_values"
    )


def dq_not_null_failures(
    spark: SparkSession, raw_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return one row per null in a required column, with the failing row's surrogate key and source ID."""

    def find_null_failures(model: Model, df: DataFrame) -> DataFrame:
        null_columns = [
            F.when(F.isnull(name), name) for name in (model.key, *model.required)
        ]
        return df.filter(F.coalesce(*null_columns).isNotNull()).select(
            F.lit(model.name).alias("model"),
            F.explode(F.array_compact(F.array(*null_columns))).alias("column_name"),
            F.col(model.key).alias("surrogate_key"),
            F.col(model.source_id).alias("source_id"),
        )

    return union_all(
        find_null_failures(model, df)
        for model, df in load_star_tables(spark, raw_dir, star_dir).items()
    )


def dq_unique_failures(
    spark: SparkSession, raw_dir: str, star_dir: str | None = None
) -> DataFrame:
    """List duplicate values in the key and ID columns that must be unique."""
    return union_all(
        repeated_values(df, column).select(F.lit(model.name).alias("model"), "*")
        for model, df in load_star_tables(spark, raw_dir, star_dir).items()
        for column in (model.key, *model.unique)
    )


def dq_unique_combination_failures(
    spark: SparkSession, raw_dir: str, star_dir: str | None = None
) -> DataFrame:
    """List duplicate order items in the fact table.

    A single distinct key means that an export duplicated the row. Multiple keys, with rows missing a customer,
    mean that the item was loaded before its order arrived and again with it, which ``late_order_repair`` fixes.
    """
    [order_items_df] = load_star_tables(
        spark, raw_dir, star_dir, [FACT_ORDER_ITEMS]
    ).values()
    return (
        order_items_df.groupBy(*ORDER_ITEMS.schema.names)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(FACT_ORDER_ITEMS.key).alias("distinct_keys"),
            F.count_if(F.isnull("customer_id")).alias("rows_without_customer"),
        )
        .filter(F.col("row_count") > 1)
    )


def dq_surrogate_key_collisions(
    spark: SparkSession, raw_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Find different addresses that share a surrogate key because a value contains the key's separator."""

    def find_collisions(model: Model, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(
                F.lit(model.name).alias("model"),
                F.col(model.key).alias("surrogate_key"),
            )
            .agg(F.count("*").alias("variant_count"), F.sum("count").alias("row_count"))
            .filter(F.col("variant_count") > 1)
        )

    tables = load_star_tables(
        spark, raw_dir, star_dir, [DIM_CUSTOMER_ADDRESS, DIM_SELLER]
    )
    return union_all(find_collisions(model, df) for model, df in tables.items())


def load_star_tables(
    spark: SparkSession,
    raw_dir: str,
    star_dir: str | None,
    models: Sequence[Model] = MODELS,
) -> dict[Model, DataFrame]:
    """Return a DataFrame per model, read from ``star_dir`` if set and otherwise derived from the raw tables."""
    if star_dir:
        star_schema = Schema(spark, star_dir)
        return {model: star_schema.table(model.name).read() for model in models}
    raw = RawTables.open(spark, raw_dir)
    return dict(
        zip(models, run_concurrently(spark, lambda model: model.rows(raw), models))
    )
