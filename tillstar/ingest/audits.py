"""Pre-load checks for landed files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.session import checkpoint
from tillstar.sources.declared import LANDED_SOURCES
from tillstar.sources.landing import open_landing


def csv_header_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Detect schema drift by comparing each file's header with its table's declared columns.

    ``status`` is the first match among undeclared, empty, changed, reordered and ok. Changed files also
    report their missing and extra columns.
    """
    header = F.col("header")
    declared = F.coalesce(
        *[
            F.when(F.col("table_name") == name, F.lit(source.schema.names))
            for name, source in LANDED_SOURCES.items()
        ]
    )

    def array_diff(left: Column, right: Column) -> Column:
        return F.coalesce(F.sort_array(F.array_except(left, right)), F.array())

    status = (
        F.when(declared.isNull(), "undeclared")
        .when(header.isNull(), "empty")
        .when(
            F.array_size("missing_columns") + F.array_size("extra_columns") > 0,
            "changed",
        )
        .when(header != declared, "reordered")
        .otherwise("ok")
    )
    return (
        open_landing(spark, landing_dir)
        .headers.withColumns(
            {
                "missing_columns": array_diff(declared, header),
                "extra_columns": array_diff(header, declared),
            }
        )
        .select(
            "path",
            "table_name",
            status.alias("status"),
            "missing_columns",
            "extra_columns",
        )
    )


def csv_duplicate_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List files that duplicate an earlier upload for the same table and would load its rows twice.

    File contents are hashed map-side, so only the digests are shuffled.
    """
    files = checkpoint(open_landing(spark, landing_dir).digests)
    dedup_keys = ["table_name", "size_bytes", "digest"]
    originals = (
        files.groupBy(*dedup_keys)
        .agg(
            F.min(F.struct("modified_at", "path")).path.alias("original_path"),
            F.count("*").alias("copy_count"),
        )
        .filter(F.col("copy_count") > 1)
    )
    return (
        skew_join(files, originals, dedup_keys, "inner")
        .filter(F.col("path") != F.col("original_path"))
        .select("path", "table_name", "original_path", "size_bytes", "copy_count")
    )
