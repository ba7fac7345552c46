"""Archiving full exports to the raw history and writing them to a sink."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.functions.keys import signature
from tillstar.functions.measures import zero_if_null
from tillstar.ingest.load import load_into_sink
from tillstar.operators.joins import union_all
from tillstar.session import (
    run_concurrently,
    write_and_count,
    create_local_df,
    create_empty_df,
)
from tillstar.sources.connector import Sink
from tillstar.sources.declared import (
    DATED_SOURCES,
    EXPORT_DATE,
    LANDED_SOURCES,
    REVIEWS,
    SOURCES,
    Source,
)
from tillstar.sources.landing import open_landing, parse_fields
from tillstar.sources.raw import RawTables, Signatures, get_ingested_exports
from tillstar.sources.tables import Batch, Schema

log = logging.getLogger(__name__)

_CHECK_SCHEMA = "table_name string, column_name string, row_count long, null_count long, checksum decimal(38,0)"


def raw_export_archive(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str | None = None,
    export_date: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Archive a landed export to the raw history used by reports, and return the stored row count per table.

    Orders, lines, payments and reviews are partitioned by ``export_date``, which defaults to the last upload date.
    If that date already holds different rows, ``FileExistsError`` is raised before any table changes, unless
    ``replace`` is set. The other four tables keep only their latest snapshot.
    """
    landing = open_landing(spark, landing_dir).shelved()
    history = Schema(spark, raw_dir)
    landing.require(source.landed_name for source in SOURCES)
    day = (
        date.fromisoformat(export_date)
        if export_date
        else landing.files.agg(F.max("modified_at")).first()[0].date()
    )
    export = day.isoformat()
    tables = {source: history.table(source.raw_name) for source in SOURCES}

    def read_source(source: Source) -> DataFrame:
        return landing.records([source.landed_name]).select(
            *parse_fields(source.schema)
        )

    def stage_source(source: Source) -> tuple[Batch, Signatures]:
        dated_df = read_source(source).withColumns(
            {EXPORT_DATE: F.lit(day), "export": F.lit(export)}
        )
        batch = tables[source].stage(dated_df, partition_by="export")
        df = tables[source].read_batch(batch)
        signatures = get_ingested_exports(tables[source]) | {
            export: df.agg(signature(*df.columns)).first()[0]
        }
        return batch, {name: sig for name, sig in signatures.items() if sig}

    staged = dict(
        zip(DATED_SOURCES, run_concurrently(spark, stage_source, DATED_SOURCES))
    )
    changed = [
        source
        for source, (_, signatures) in staged.items()
        if signatures != get_ingested_exports(tables[source])
    ]
    if not replace and any(
        export in get_ingested_exports(tables[source]) for source in changed
    ):
        raise FileExistsError(
            f"Another export is archived under {export}. Choose another date, or ask to replace it."
        )

    def archive_source(source: Source) -> tuple:
        table = tables[source]
        if source.dated and (source in changed or not table.exists):
            table.replace_partitions(
                staged[source][0], [export], signatures=staged[source][1]
            )
        elif not source.dated and export >= table.note.get("export", ""):
            table.replace(read_source(source), export=export)
        return (
            source.raw_name,
            day,
            table.read([export] if source.dated else None).count(),
        )

    return create_local_df(
        spark,
        run_concurrently(spark, archive_source, SOURCES),
        "source_table string, export_date date, row_count long",
    )


def external_warehouse_load(
    spark: SparkSession, landing_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Overwrite each landed table in ``sink``, read it back and report reconciliation metrics per declared column.

    ``checksum`` sums the first 32 bits of the MD5 of each value cast to string, so any warehouse can reproduce it.
    """
    stored = load_into_sink(
        spark, open_landing(spark, landing_dir).shelved(), sink or Schema(spark)
    )
    reports = [
        _compute_column_checks(stored[name][0], source)
        for name, source in LANDED_SOURCES.items()
        if name in stored
    ]
    return union_all([create_empty_df(spark, _CHECK_SCHEMA), *reports])


def _compute_column_checks(df: DataFrame, source: Source) -> DataFrame:
    def build_metrics(field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        hashed = F.conv(F.substring(F.md5(value.cast("string")), 1, 8), 16, 10).cast(
            "decimal(28,0)"
        )
        return F.struct(
            F.lit(field.name),
            F.count("*"),
            F.count_if(value.isNull()),
            zero_if_null(F.sum(hashed)),
        )

    report = df.agg(F.array(*map(build_metrics, source.schema)).alias("columns"))
    return report.select(F.lit(source.landed_name), F.inline("columns")).toDF(
        *StructType.fromDDL(_CHECK_SCHEMA).names
    )


def raw_table_overwrite(
    spark: SparkSession, raw_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Overwrite the reviews table in ``sink`` with each export in turn and return its final contents."""
    return replay_exports(
        RawTables.open(spark, raw_dir), REVIEWS, sink or Schema(spark)
    )[0]


def replay_exports(
    raw: RawTables, source: Source, sink: Sink
) -> tuple[DataFrame, dict[str, int]]:
    """Overwrite the source's table in ``sink`` with each export in turn.

    Returns the final table as read back from the sink, and the number of rows written per export.
    """
    exports = raw.export_dates(source)
    overwrite = partial(sink.store, source.raw_name)
    stored_df = None if exports else overwrite(raw[source].drop(EXPORT_DATE))
    row_counts = {}
    for export in exports:
        stored_df, row_counts[export] = write_and_count(
            overwrite, raw.only([export])[source].drop(EXPORT_DATE)
        )
        log.info(
            "Wrote %d rows of export %s to %s",
            row_counts[export],
            export,
            source.raw_name,
        )
    return stored_df, row_counts
