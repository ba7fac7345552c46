"""A resumable raw load for exports that are too large to reload from scratch after a failure."""

import uuid
from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.measures import zero_if_null
from tillstar.ingest.load import (
    SOURCE_PATH,
    raw_table_name,
    resolve_table_schemas,
    parse_with_source_path,
)
from tillstar.operators.joins import union_all
from tillstar.session import run_concurrently, create_local_df, create_empty_df, written
from tillstar.sources.landing import Landing, open_landing
from tillstar.sources.tables import Batch, Schema, Table


class ResumableLoad:
    """Appends landed files to the raw tables in chunks (``portion``), loading each file exactly once.

    A chunk's rows are staged and its files are logged in ``loaded_files`` under a new commit ID. Each table then
    commits its rows and that ID atomically. A log entry is valid only if its table has the ID, so the load
    can safely fail at any point: files are either committed and logged, or invisible to readers and retried.
    """

    def __init__(self, landing: Landing, target: Schema):
        """``landing`` must come from ``Landing.shelved``. A restart may use a different number of chunks."""
        self._landing, self._spark = landing, target.spark
        self._tables = {
            name: target.table(raw_table_name(name)) for name in landing.file_counts
        }
        self._record = target.table("loaded_files")

    def run(self, stop_after: int | None = None) -> None:
        """Load uncommitted files, processing at most ``stop_after`` chunks if given."""
        attempt = self._record.note.get("attempt", 0) + 1
        files = self._landing.files.select("path", "table_name", "portion")
        files = written(
            files.join(self.committed_files().select("path", "attempt"), "path", "left")
        )
        is_pending = F.isnull("attempt")
        pending_chunks = defaultdict(dict)
        chunk_status = files.groupBy("portion", "table_name").agg(
            F.bool_or(is_pending), F.bool_and(is_pending)
        )
        for chunk_id, table_name, any_pending, all_pending in chunk_status.collect():
            if any_pending:
                pending_chunks[chunk_id][table_name] = all_pending
        for chunk_id in sorted(pending_chunks)[:stop_after]:
            pending_files = files.filter(is_pending & (F.col("portion") == chunk_id))
            batches = self._stage(
                self._landing.portion(chunk_id), pending_files, pending_chunks[chunk_id]
            )
            self._commit(batches, pending_files, attempt)

    def committed_files(self) -> DataFrame:
        """Return each loaded file's ``path``, ``table_name``, ``rows_loaded`` and the ``attempt`` that committed it."""
        if not self._record.exists:
            return create_empty_df(
                self._spark,
                "path string, table_name string, rows_loaded long, attempt int",
            )
        table_commits = [
            (name, commit)
            for name, table in self._tables.items()
            for commit in _get_commits(table)
        ]
        commits_df = create_local_df(
            self._spark, table_commits, "table_name string, commit_id string"
        )
        entries = self._record.read().join(
            commits_df, ["table_name", "commit_id"], "left_semi"
        )
        return entries.select("path", "table_name", "rows_loaded", "attempt")

    @cached_property
    def _schemas(self) -> dict[str, StructType]:
        return resolve_table_schemas(self._landing, self._tables)

    def _stage(
        self, chunk: Landing, files: DataFrame, all_pending_by_table: dict[str, bool]
    ) -> dict[str, Batch]:
        """Stage the rows of ``files``, skipping the file filter for tables whose files in the chunk are all pending."""
        schemas = self._schemas

        def stage_table(name: str) -> Batch:
            records = chunk.records(
                [name], among=None if all_pending_by_table[name] else files
            )
            return self._tables[name].stage(
                parse_with_source_path(records, schemas[name])
            )

        return dict(
            zip(
                all_pending_by_table,
                run_concurrently(self._spark, stage_table, all_pending_by_table),
            )
        )

    def _commit(
        self, batches: dict[str, Batch], files: DataFrame, attempt: int
    ) -> None:
        commit_id = uuid.uuid4().hex
        staged = union_all(
            self._tables[name].read_batch(batch).select(SOURCE_PATH)
            for name, batch in batches.items()
        )
        row_counts = staged.groupBy(F.col(SOURCE_PATH).alias("path")).count()
        entries = files.join(row_counts, "path", "left").select(
            "path",
            "table_name",
            zero_if_null("count").alias("rows_loaded"),
            F.lit(attempt).alias("attempt"),
            F.lit(commit_id).alias("commit_id"),
        )
        self._record.append(entries, attempt=attempt)
        for name, batch in batches.items():
            table = self._tables[name]
            table.append(batch, commits=[*_get_commits(table), commit_id])


def raw_load_restart(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str | None = None,
    portions: int = 2,
    rehearse: bool = True,
) -> DataFrame:
    """Load uncommitted landed files in ``portions`` chunks and return one row per committed file.

    ``rehearse`` simulates crash recovery: the load stops halfway, then resumes from its persisted state.
    """
    landing = open_landing(spark, landing_dir).shelved(portions)
    target = Schema(spark, raw_dir)
    if rehearse:
        ResumableLoad(landing, target).run(stop_after=portions // 2)
    load = ResumableLoad(landing, target)
    load.run()
    return load.committed_files()


def _get_commits(table: Table) -> list[str]:
    return table.note.get("commits", [])
