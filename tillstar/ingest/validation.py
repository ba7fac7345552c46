"""Typed reads of single tables, and quarantine of records that fail schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillstar.session import checkpoint
from tillstar.sources.declared import ORDER_ITEMS, REVIEWS, Source
from tillstar.sources.landing import Landing, field_text, open_landing, parse_fields
from tillstar.sources.tables import Schema


def csv_reviews_typed_read(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed reviews with their file paths, preserving commas, quotes and line breaks in quoted comments."""
    return read_typed_records(open_landing(spark, landing_dir), REVIEWS)


def csv_items_quarantine(
    spark: SparkSession, landing_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load valid order lines, quarantine invalid ones and return every record with its validation status."""
    return load_with_quarantine(
        open_landing(spark, landing_dir), ORDER_ITEMS, Schema(spark, target_dir)
    )


def read_typed_records(landing: Landing, source: Source) -> DataFrame:
    """Read one table's data records as ``path`` plus the declared columns, matched by header name."""
    return landing.records([source.landed_name]).select(
        "path", *parse_fields(source.schema)
    )


def validate_records(landing: Landing, source: Source) -> DataFrame:
    """Return typed records with a ``verdict``: field_count, bad_value, missing_key or ok, whichever applies first.

    Invalid records also retain their file's ``header`` and their raw ``fields``.
    """
    parse_failures = [
        (field_text(field.name) != "") & F.col(field.name).isNull()
        for field in source.schema
        if field.dataType != StringType()
    ]
    validation_status = (
        F.when(F.array_size("fields") != F.array_size("header"), "field_count")
        .when(
            F.array_contains(F.array(F.lit(False), *parse_failures), True), "bad_value"
        )
        .when(
            F.array_contains(
                F.array(*[F.col(name).isNull() for name in source.key]), True
            ),
            "missing_key",
        )
        .otherwise("ok")
    )
    diagnostic_cols = {
        name: F.when(F.col("verdict") != "ok", F.col(name))
        for name in ("header", "fields")
    }
    return (
        landing.records([source.landed_name])
        .select("path", *parse_fields(source.schema), "header", "fields")
        .withColumn("verdict", validation_status)
        .withColumns(diagnostic_cols)
    )


def load_with_quarantine(landing: Landing, source: Source, target: Schema) -> DataFrame:
    """Overwrite ``raw_<name>`` with the valid records and ``quarantine_<name>`` with the invalid ones."""
    validated_df = checkpoint(validate_records(landing, source))
    is_valid = F.col("verdict") == "ok"
    rejected_df = target.store(
        f"quarantine_{source.name}", validated_df.filter(~is_valid)
    )
    loaded_df = target.store(
        source.raw_name,
        validated_df.filter(is_valid).select("path", *source.schema.names),
    )
    return loaded_df.withColumn("verdict", F.lit("ok")).unionByName(
        rejected_df.drop("header", "fields")
    )
