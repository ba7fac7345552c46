"""Snapshot diff between two full exports, including deletes, which loads do not capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import union_all
from tillstar.session import run_concurrently, written
from tillstar.sources.declared import SOURCES, Source
from tillstar.sources.landing import Landing, open_landing, parse_fields
from tillstar.sources.tables import Schema

LATER_EXPORT_FILE = "landing_files_later.parquet"
REMOVED = "removed"
ADDED = "added"
UNCHANGED = "unchanged"


def landed_export_diff(
    spark: SparkSession,
    landing_dir: str,
    later_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """List the keys that were inserted, updated or deleted between two landed exports.

    Compares the distinct rows of each key, so duplicates, row order and file boundaries do not matter. Changed
    rows are written to ``changed_<table>`` with ``change`` set to removed or added. The later export is read from
    ``later_dir``, which defaults to ``landing_files_later.parquet`` under ``landing_dir``.
    """
    paths = [landing_dir, resolve_later_export_path(landing_dir, later_dir)]
    old, new = run_concurrently(
        spark, lambda path: open_landing(spark, path).shelved(), paths
    )
    target = Schema(spark, target_dir)

    def write_table_diff(source: Source) -> DataFrame:
        diff_df = written(compare_rows(old, new, source))
        target.store(
            f"changed_{source.name}", diff_df.filter(F.col("change") != UNCHANGED)
        )
        key_cols = [F.col(name).cast("string") for name in source.key]
        return diff_df.select(
            F.lit(source.landed_name).alias("table_name"),
            F.array(*key_cols).alias("key"),
            "change",
        )

    all_diffs = union_all(run_concurrently(spark, write_table_diff, SOURCES))
    change = F.col("change")
    change_type = F.when(F.every(change == ADDED), "inserted").when(
        F.every(change == REMOVED), "deleted"
    )
    return (
        all_diffs.groupBy(
            "table_name", F.get("key", 0).alias("key_1"), F.get("key", 1).alias("key_2")
        )
        .agg(
            change_type.otherwise("updated").alias("change_type"),
            F.count_if(change == REMOVED).alias("rows_removed"),
            F.count_if(change == ADDED).alias("rows_added"),
        )
        .filter(F.col("rows_removed") + F.col("rows_added") > 0)
    )


def compare_rows(old: Landing, new: Landing, source: Source) -> DataFrame:
    """Return a table's distinct rows across both exports, with ``change`` set to removed, added or unchanged."""
    combined_df = union_all(
        landing.records([source.landed_name]).select(
            *parse_fields(source.schema), F.lit(is_new).alias("is_new")
        )
        for landing, is_new in ((old, False), (new, True))
    )
    change = (
        F.when(F.every("is_new"), ADDED)
        .when(F.some("is_new"), UNCHANGED)
        .otherwise(REMOVED)
    )
    return combined_df.groupBy(*source.schema.names).agg(change.alias("change"))


def resolve_later_export_path(landing_dir: str, later_dir: str | None) -> str:
    """Return ``later_dir`` if given, otherwise the later export's default path under ``landing_dir``."""
    return later_dir or f"{landing_dir}/{LATER_EXPORT_FILE}"
