"""Access to the raw tables and the current shop state derived from them."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import signature
from tillstar.operators.joins import union_all
from tillstar.operators.skew import HotKeys, detect_hot_keys
from tillstar.operators.versions import get_latest_records
from tillstar.sources.declared import EXPORT_DATE, Source
from tillstar.sources.files import Folder
from tillstar.sources.tables import Table

EXPORTS_PER_COMMIT = 64
_FILE_METADATA_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)

Signatures = dict[str, str]


class RawTables:
    """The raw tables as DataFrames. Exports are identified by their ISO date."""

    def __init__(
        self,
        read: Callable[[Source], DataFrame],
        get_signatures: Callable[[Source], Signatures] = lambda _: {},
    ):
        """``get_signatures`` supplies a table's export signatures when that is cheaper than hashing all rows."""
        self._read, self._hot_orders = cache(read), cache(self._find_hot_orders)
        self._signatures = cache(
            lambda source: get_signatures(source)
            or _compute_export_signatures(self[source])
        )

    @classmethod
    def open(cls, spark: SparkSession, raw_dir: str) -> "RawTables":
        """Open a directory of plain ``raw_<name>.parquet`` datasets or of tables ingested by this library."""
        folder = Folder(spark, raw_dir)

        def read(source: Source) -> DataFrame:
            if folder.holds(f"{source.raw_name}.parquet"):
                return spark.read.schema(source.raw_schema).parquet(
                    f"{folder.path}/{source.raw_name}.parquet"
                )
            return Table(spark, f"{folder.path}/{source.raw_name}").read()

        def get_signatures(source: Source) -> Signatures:
            if folder.holds(f"{source.raw_name}.parquet"):
                return (
                    {}
                    if folder.is_file(f"{source.raw_name}.parquet")
                    else _compute_export_signatures(
                        read(source), _FILE_METADATA_COLUMNS
                    )
                )
            return get_ingested_exports(
                Table(spark, f"{folder.path}/{source.raw_name}")
            )

        return cls(read, get_signatures)

    def __getitem__(self, source: Source) -> DataFrame:
        """Return the raw rows of every export, including duplicates."""
        return self._read(source)

    def current(self, source: Source, *columns: str) -> DataFrame:
        """Return the deduplicated key and ``columns``, using each key's latest export for dated tables.

        A single, newly loaded export may have conflicting rows for a key. The row that sorts highest is kept.
        """
        if not source.dated:
            return self[source].select(*source.key, *columns).distinct()
        if not get_export_columns(self[source]):
            max_per_key_df = (
                self[source]
                .groupBy(*source.key)
                .agg(F.max(F.struct(*source.values)).alias("row"))
            )
            return max_per_key_df.select(
                *source.key, *[f"row.{name}" for name in columns]
            )
        df = self[source].select(*source.key, *columns, EXPORT_DATE)
        return get_latest_records(df, source.key, EXPORT_DATE).drop(EXPORT_DATE)

    def export_dates(self, *sources: Source) -> list[str]:
        """Return the export dates in the given tables, oldest first. There is at most one export per calendar day."""
        dates_df = union_all(
            self[source].select(EXPORT_DATE) for source in sources
        ).distinct()
        return sorted(row[EXPORT_DATE].isoformat() for row in dates_df.collect())

    def signatures(self, *sources: Source) -> Signatures:
        """Return a signature for each export of the given tables, oldest first, to detect redeliveries.

        Archived exports have a stored digest of their rows. Plain datasets use each export's file names, sizes and
        modification times instead, so only the date column is read. A single-file dataset contains all exports and
        its metadata changes with each one, so its rows are hashed.
        """
        table_signatures = [self._signatures(source) for source in sources]
        return {
            export: "/".join(sigs.get(export, "") for sigs in table_signatures)
            for export in sorted(set().union(*table_signatures))
        }

    def hot_orders(self, source: Source) -> HotKeys:
        """Return the order IDs that are hot keys within a single export of a dated table."""
        return self._hot_orders(source)

    def only(self, exports: Collection[str]) -> "RawTables":
        """Return the tables filtered to the given exports. The filter is pushed down to the file scans."""
        filtered_tables = self._where(
            is_in_exports(exports), lambda export: export in exports
        )
        filtered_tables._hot_orders = self._hot_orders
        return filtered_tables

    def without(self, exports: Collection[str]) -> "RawTables":
        """Return the tables with the given exports excluded."""
        return self._where(
            ~is_in_exports(exports), lambda export: export not in exports
        )

    def _find_hot_orders(self, source: Source) -> HotKeys:
        return detect_hot_keys(
            self[source], "order_id", within=get_export_columns(self[source])
        )

    def _where(
        self, row_filter: Column, export_filter: Callable[[str], bool]
    ) -> "RawTables":
        """Filter exports, preserving their signatures so that a later full load does not reingest them."""

        def get_signatures(source: Source) -> Signatures:
            return {
                export: sig
                for export, sig in self._signatures(source).items()
                if export_filter(export)
            }

        return RawTables(
            lambda source: (
                self[source].filter(row_filter) if source.dated else self[source]
            ),
            get_signatures,
        )


def get_ingested_exports(table: Table) -> Signatures:
    """Return the exports ingested into a table, with their signatures at ingestion time."""
    return table.note.get("signatures", {})


def get_pending_exports(
    source_signatures: Mapping[str, str], table: Table
) -> list[str]:
    """Return the source exports that are new to ``table`` or have changed since ingestion."""
    ingested = get_ingested_exports(table)
    return [
        export
        for export in source_signatures
        if ingested.get(export) != source_signatures[export]
    ]


def merge_signatures(
    table: Table, source_signatures: Mapping[str, str], exports: Iterable[str]
) -> Signatures:
    """Return the updated ``signatures`` metadata to commit with the rows of ``exports``."""
    return get_ingested_exports(table) | {
        export: source_signatures[export] for export in exports
    }


def plan_backfill_batches(pending: Sequence[str], table: Table) -> list[list[str]]:
    """Group pending exports, oldest first, into one batch per commit to ``table``.

    The backlog is loaded in multi-export batches. The latest export is committed separately, so a bad new
    delivery does not discard backfill progress. A missing table gets one batch even if there are no exports.
    """
    if not pending:
        return [] if table.exists else [[]]
    *backlog, latest = pending
    offsets = range(0, len(backlog), EXPORTS_PER_COMMIT)
    return [
        *(backlog[offset : offset + EXPORTS_PER_COMMIT] for offset in offsets),
        [latest],
    ]


def is_in_exports(exports: Iterable[str]) -> Column:
    """Return a predicate that matches rows from the given exports."""
    return F.col(EXPORT_DATE).isin([F.lit(export).cast("date") for export in exports])


def get_export_columns(df: DataFrame) -> list[str]:
    """Return ``["export_date"]`` if the column exists, else ``[]``. A single, newly loaded export lacks it."""
    return [EXPORT_DATE] if EXPORT_DATE in df.columns else []


def _compute_export_signatures(
    df: DataFrame, columns: Sequence[str] = ()
) -> Signatures:
    signatures_df = df.groupBy(EXPORT_DATE).agg(signature(*columns or df.columns))
    return {
        export_date.isoformat(): sig for export_date, sig in signatures_df.collect()
    }
