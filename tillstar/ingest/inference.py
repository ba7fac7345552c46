"""Schema inference for landed tables that have no declared schema."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillstar.functions.csv_text import parse_value
from tillstar.sources.landing import Landing, open_landing

# Candidate types in order of precedence. A column gets the first type that can parse all its values.
TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_MAX_NUMERIC_RANK = list(TYPES).index("double")
# Fast path: classifies most IDs and names as strings without trying to parse them as every type.
_STRING_ONLY_PATTERN = r"\A(?!(?i:true|false)\z)[-+\d .:]*+."


def csv_inferred_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Infer each file's schema independently and count the files per column and inferred type.

    A column with multiple result rows would change type between loads, which would also change its surrogate keys.
    """
    return (
        _infer_field_types(open_landing(spark, landing_dir))
        .groupBy("table_name", "column_name", "path")
        .agg(_common_type().alias("inferred_type"))
        .groupBy("table_name", "column_name", "inferred_type")
        .agg(F.count("*").alias("file_count"))
    )


def infer_schemas(
    landing: Landing, table_names: Collection[str]
) -> dict[str, StructType]:
    """Infer a merged schema for each named table, covering the columns and types of all its files."""
    schemas = {name: StructType() for name in table_names}
    if schemas:
        columns = (
            _infer_field_types(landing, table_names)
            .groupBy("table_name", "column_name")
            .agg(F.min("position").alias("position"), _common_type().alias("type"))
        )
        for column in sorted(
            columns.collect(), key=lambda row: (row.position, row.column_name)
        ):
            schemas[column.table_name].add(column.column_name, TYPES[column.type])
    return schemas


def _infer_field_types(
    landing: Landing, table_names: Collection[str] | None = None
) -> DataFrame:
    """Return one row per field with the ``rank`` of the first type that parses it, or null if the field is empty.

    Each header is added as a record without values, so that header-only files still contribute their columns.
    """
    headers = (
        landing.headers
        if table_names is None
        else landing.headers.filter(F.col("table_name").isin(*table_names))
    )
    text = F.get("fields", "position")
    type_ranks = [
        F.when(parse_value(text, dtype).isNotNull(), rank)
        for rank, dtype in enumerate(TYPES.values())
    ]
    rank = F.when(text.rlike(_STRING_ONLY_PATTERN), len(TYPES) - 1).otherwise(
        F.coalesce(*type_ranks)
    )
    return (
        landing.records(table_names)
        .unionByName(headers, allowMissingColumns=True)
        .select(
            "path",
            "table_name",
            "fields",
            F.posexplode("header").alias("position", "column_name"),
        )
        .select("path", "table_name", "position", "column_name", rank.alias("rank"))
    )


def _common_type() -> Column:
    """Resolve a group's common type: numeric types are widened, and any other mix falls back to string."""
    min_rank, max_rank = F.min("rank"), F.max("rank")
    widest_type = F.get(F.array(*map(F.lit, TYPES)), max_rank)
    return F.when(
        (max_rank <= _MAX_NUMERIC_RANK) | (min_rank == max_rank), widest_type
    ).otherwise("string")
