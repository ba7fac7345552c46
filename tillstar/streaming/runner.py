"""Read raw tables as streams and write streams to tables with exactly-once semantics.

Exports can resend or correct rows arbitrarily late, so no stream sets a watermark. State is kept in
RocksDB or in persisted tables, never only on an executor's heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tillstar.functions.measures import zero_if_null
from tillstar.session import create_empty_df
from tillstar.sources.declared import Source
from tillstar.sources.files import Folder, literal_pattern
from tillstar.sources.landing import (
    PACKED_NAME,
    PACKED_SCHEMA,
    SOURCE_PREFIX,
    FolderLanding,
    Landing,
    PackedLanding,
    open_landing,
)
from tillstar.sources.tables import Table

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_EXTRA_DIR_LEVELS = 2


@dataclass(frozen=True)
class TriggerConfig:
    """Streaming trigger settings. By default, a query processes all available files in one batch and stops.

    With an ``interval`` such as ``"1 minute"``, it runs until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_raw_stream(
    spark: SparkSession, raw_dir: str, source: Source, trigger: TriggerConfig
) -> DataFrame:
    """Stream the ``raw_<name>.parquet`` file or growing directory, falling back to the archived table.

    For an archived table, the stream sees only the exports committed before it started.
    """
    if Folder(spark, raw_dir).holds(f"{source.raw_name}.parquet"):
        return _read_parquet_stream(
            spark, raw_dir, source.raw_name, source.raw_schema, trigger
        )
    table = Table(spark, f"{raw_dir}/{source.raw_name}")
    return (
        _create_stream_reader(spark, trigger)
        .schema(table.read().schema)
        .parquet(table.files_pattern, recursiveFileLookup=True)
    )


def read_landing_stream(
    spark: SparkSession, landing_dir: str, trigger: TriggerConfig
) -> tuple[DataFrame, Callable[[DataFrame], Landing]]:
    """Return a stream of landed files and a function that opens a micro-batch as a ``Landing``.

    For unpacked files, only metadata is streamed, so each file can be split across tasks when its batch is read.
    """
    landing = open_landing(spark, landing_dir)
    if not isinstance(landing, FolderLanding):
        return (
            _read_parquet_stream(
                spark, landing_dir, PACKED_NAME, PACKED_SCHEMA, trigger
            ),
            PackedLanding.of,
        )

    # Spark skips directories starting with _ or . unless a glob matches them explicitly.
    depth = (
        max((file.path.count("/") for file in landing.listed), default=0)
        + _EXTRA_DIR_LEVELS
    )
    globs = [
        SOURCE_PREFIX.rstrip("/"),
        *[f"{SOURCE_PREFIX}{'*/' * level}[_.]*" for level in range(depth)],
    ]
    reader = (
        _create_stream_reader(spark, trigger)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    root = landing.folder.address
    files_stream = reader.load(f"{literal_pattern(root)}/{{{','.join(globs)}}}").select(
        F.substr("path", F.lit(len(root) + 2)),
        "length",
        F.unix_millis("modificationTime"),
    )
    return files_stream, lambda batch_df: FolderLanding.of(
        spark, landing.folder, batch_df.collect()
    )


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> None:
    """Start the streaming query, or resume it from its checkpoint, and block until it terminates."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with _use_state_store_settings(spark):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger_options)
            .start()
        )
    query.awaitTermination()


def run_stream_to_table(
    table: Table,
    stream: DataFrame,
    commit_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
) -> None:
    """Run ``stream`` with ``commit_batch(batch_df, batch_id)``, whose last step must record ``batch_id`` in ``table``.

    Spark replays a batch if the query stopped before checkpointing its commit. A batch already in the table
    goes to the noop sink, so that the state store is still updated.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            # AQE is disabled in a stateful stream's session. The union rebinds the batch to the caller's session.
            commit_batch(
                create_empty_df(table.spark, batch_df.schema).union(batch_df), batch_id
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_once)
    run(table.spark, writer, f"{table.path}/_checkpoint", trigger)


def maintain_running_totals(
    table: Table,
    stream: DataFrame,
    trigger: TriggerConfig,
    group_by: Sequence[str],
    compute_deltas: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
    finish: Callable[[DataFrame], DataFrame] = lambda totals_df: totals_df,
) -> DataFrame:
    """Add each batch's deltas to the per-group totals in ``table``, and return the table when the stream stops.

    ``finish`` post-processes the totals, e.g. to add derived columns. Every batch rewrites the table, so use
    this only when the number of groups is bounded by the time range.
    """

    def compute_totals(batch_df: DataFrame, batch_id: int = -1) -> DataFrame:
        entries_df = compute_deltas(batch_df, batch_id)
        if table.exists:
            entries_df = entries_df.union(table.read().select(*entries_df.columns))
        sum_exprs = [
            zero_if_null(F.sum(name)).alias(name)
            for name in entries_df.columns
            if name not in group_by
        ]
        return finish(entries_df.groupBy(*group_by).agg(*sum_exprs))

    run_stream_to_table(
        table,
        stream,
        lambda batch_df, batch_id: table.replace(
            compute_totals(batch_df, batch_id), batch_id=batch_id
        ),
        trigger,
    )
    return (
        table.read()
        if table.exists
        else compute_totals(create_empty_df(table.spark, stream.schema))
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this micro-batch has already been committed to the table."""
    return batch_id <= table.note.get("batch_id", -1)


def _create_stream_reader(
    spark: SparkSession, trigger: TriggerConfig
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", trigger.files_per_batch)
        if trigger.files_per_batch
        else reader
    )


def _read_parquet_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str,
    trigger: TriggerConfig,
) -> DataFrame:
    basename = f"{name}.parquet"
    # Spark can stream a single file only if its path is a glob pattern.
    pattern = f"{{{basename}}}" if Folder(spark, folder).is_file(basename) else basename
    return (
        _create_stream_reader(spark, trigger)
        .schema(schema)
        .parquet(f"{folder}/{pattern}")
    )


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults, which a query copies at startup. User settings take precedence."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
