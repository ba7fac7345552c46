"""Loading landed CSV files into one raw table per table name."""

import logging
import re
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.ingest.inference import infer_schemas
from tillstar.session import Result, run_concurrently, write_and_count, create_local_df
from tillstar.sources.connector import Sink
from tillstar.sources.declared import LANDED_SOURCES
from tillstar.sources.landing import Landing, open_landing, parse_fields
from tillstar.sources.tables import Schema

log = logging.getLogger(__name__)

SOURCE_PATH = "_source_path"


def raw_load(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str | None = None,
    infer_types: bool = False,
    sink: Sink | None = None,
) -> DataFrame:
    """Overwrite each raw table with all records from its landed files, and report the row counts.

    The eight known tables use their declared schemas unless ``infer_types`` is set. All other schemas
    are inferred. Tables are written to ``raw_dir``, or to ``sink`` if one is given.
    """
    landing = open_landing(spark, landing_dir).shelved()
    if sink is None:
        return load_raw_tables(landing, Schema(spark, raw_dir), infer_types)
    stored = load_into_sink(spark, landing, sink, infer_types)
    return _build_load_report(
        spark, landing, {name: row_count for name, (_, row_count) in stored.items()}
    )


def load_raw_tables(
    landing: Landing, target: Schema, infer_types: bool = False
) -> DataFrame:
    """Stage all raw tables before replacing any, so a failed write leaves the previous export in place."""
    tables = {name: target.table(raw_table_name(name)) for name in landing.file_counts}
    staged = _write_tables(
        target.spark, landing, lambda name, df: tables[name].stage(df), infer_types
    )
    for name, (batch, _) in staged.items():
        tables[name].replace(batch)
    return _build_load_report(
        target.spark,
        landing,
        {name: row_count for name, (_, row_count) in staged.items()},
    )


def load_into_sink(
    spark: SparkSession, landing: Landing, sink: Sink, infer_types: bool = False
) -> dict[str, tuple[DataFrame, int]]:
    """Overwrite each table in ``sink`` independently, and return its stored DataFrame and written row count."""
    return _write_tables(
        spark,
        landing,
        lambda name, df: sink.store(raw_table_name(name), df),
        infer_types,
    )


def _write_tables(
    spark: SparkSession,
    landing: Landing,
    write: Callable[[str, DataFrame], Result],
    infer_types: bool,
) -> dict[str, tuple[Result, int]]:
    schemas = resolve_table_schemas(landing, landing.file_counts, infer_types)

    def write_table(name: str) -> tuple[Result, int]:
        df = parse_with_source_path(landing.records([name]), schemas[name])
        result, row_count = write_and_count(
            partial(write, name), df.drop(SOURCE_PATH) if schemas[name].fields else df
        )
        log.info("Wrote %d rows of %s", row_count, name)
        return result, row_count

    return dict(
        zip(
            landing.file_counts,
            run_concurrently(spark, write_table, landing.file_counts),
        )
    )


def _build_load_report(
    spark: SparkSession, landing: Landing, row_counts: dict[str, int]
) -> DataFrame:
    report = [
        (name, name in LANDED_SOURCES, landing.file_counts[name], count)
        for name, count in row_counts.items()
    ]
    return create_local_df(
        spark,
        report,
        "table_name string, declared boolean, file_count long, row_count long",
    )


def resolve_table_schemas(
    landing: Landing, table_names: Collection[str], infer_types: bool = False
) -> dict[str, StructType]:
    """Return each table's declared schema, or an inferred one if it has none or ``infer_types`` is set."""
    declared = (
        {}
        if infer_types
        else {name: source.schema for name, source in LANDED_SOURCES.items()}
    )
    return declared | infer_schemas(
        landing, [name for name in table_names if name not in declared]
    )


def parse_with_source_path(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse records using ``schema`` and add each record's source file path."""
    return records.select(*parse_fields(schema), F.col("path").alias(SOURCE_PATH))


def raw_table_name(table_name: str) -> str:
    """Map e.g. ``ORDERS`` to ``raw_orders``. Names come from file names, so special characters are hex-escaped."""
    return (
        "raw_"
        + re.sub(
            r"[^A-Z0-9_]", lambda match: f"-{ord(match.group()):x}-", table_name
        ).lower()
    )
