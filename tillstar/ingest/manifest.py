"""The ingest manifest, which lists the source files of an export."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.ordered import with_running_totals
from tillstar.session import checkpoint
from tillstar.sources.landing import (
    SOURCE_PREFIX,
    Landing,
    NoSourceFilesError,
    open_landing,
)
from tillstar.sources.tables import Schema

log = logging.getLogger(__name__)


def raw_ingest_manifest(
    spark: SparkSession, landing_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return a manifest of an export's CSV files and their target tables."""
    return record_manifest(open_landing(spark, landing_dir), Schema(spark, target_dir))


def record_manifest(landing: Landing, target: Schema) -> DataFrame:
    """Write ``ingest_manifest``: one row per source file, numbered in path order, with the export's totals."""
    files = checkpoint(
        landing.files.select("path", "file_name", "table_name", "size_bytes")
    )
    total_files, total_bytes = files.agg(F.count("*"), F.sum("size_bytes")).first()
    if not total_files:
        raise NoSourceFilesError()
    log.info("Found %d files with %d bytes in all", total_files, total_bytes)
    manifest = with_running_totals(files, [], ["path"], {"file_no": F.lit(1)}).select(
        *files.columns,
        (F.col("path") == F.concat(F.lit(SOURCE_PREFIX), "file_name")).alias(
            "top_level"
        ),
        "file_no",
        F.lit(total_files).cast("long").alias("total_files"),
        F.lit(total_bytes).cast("long").alias("total_bytes"),
    )
    return target.store("ingest_manifest", manifest)
