"""Versioned tables with atomic commits.

Spark writes each batch to a new folder. A small versioned manifest then lists the folders that make up
the table, along with metadata (``note``) in which the job records what it has loaded. A failed job leaves
only an unreferenced folder. Data files are never moved or deleted, which also suits object stores.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.bloom import bloom_prefilter
from tillstar.operators.joins import union_all
from tillstar.session import new_temp_path, create_empty_df
from tillstar.sources.files import Folder

_POINTERS = "_versions"
_DATA = "data"
_VIEWS = "_views"
FOLDER = "_folder"
LARGE_TABLE_BYTES = 2**29
MOST_APPENDED_FOLDERS = 64


@dataclass(frozen=True)
class StorageFormat:
    """A Spark data source format and its read/write options."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = StorageFormat()


@dataclass(frozen=True)
class Batch:
    """A set of written data folders, relative to the table path, and their read schema."""

    folders: tuple[str, ...]
    schema: StructType

    def without(self, column: str) -> "Batch":
        """Return a batch over the same files with ``column`` dropped from the read schema."""
        return Batch(
            self.folders,
            StructType([f for f in self.schema.fields if f.name != column]),
        )


class Table:
    """A snapshot of a table taken when it is opened, plus the commits made through this instance.

    A commit raises ``FileExistsError`` if a concurrent writer has committed first.
    """

    def __init__(
        self, spark: SparkSession, path: str, storage: StorageFormat = PARQUET
    ):
        self.spark, self.storage = spark, storage
        self._folder = Folder(spark, path)
        self._size_of = cache(self._folder.size_bytes)
        self.path = self._folder.path
        self.version = 0
        self.start_over()
        manifests = [
            name for name in self._folder.names(_POINTERS) if name.endswith(".json")
        ]
        if manifests:
            self._adopt(self._folder.read_text(f"{_POINTERS}/{manifests[-1]}"))

    def start_over(self) -> None:
        """Reset this instance as if the table did not exist. Other readers see its data until the next commit."""
        self.exists, self.content, self.note = False, Batch((), StructType()), {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruning a partitioned table to the given partition values."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.path}")
        folders = [
            f
            for f in self.content.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        return self.read_batch(Batch(tuple(folders), self.content.schema))

    def read_by_folder(self) -> DataFrame:
        """Read the table with each row's source folder in the ``FOLDER`` column."""
        return union_all(
            self.read_batch(Batch((folder,), self.content.schema)).withColumn(
                FOLDER, F.lit(folder)
            )
            for folder in self.content.folders
        )

    def folders_of(self, df: DataFrame) -> Batch:
        """Return the folders containing the rows of ``df``, which must come from :meth:`read_by_folder`."""
        return Batch(
            tuple(folder for (folder,) in df.select(FOLDER).distinct().collect()),
            self.content.schema,
        )

    def keys_like(self, df: DataFrame, key: str) -> DataFrame | None:
        """Return a superset of the stored keys that occur in ``df``, or None if the table does not exist.

        Large tables are Bloom-filtered during the scan, so the shuffle scales with the incoming data.
        """
        if not self.exists:
            return None
        keys_df = self.read().select(key)
        return bloom_prefilter(keys_df, df, [key]) if self.is_large else keys_df

    @property
    def is_large(self) -> bool:
        """Whether :meth:`keys_like` applies a Bloom filter, which costs an extra pass over its input."""
        return any(
            size > LARGE_TABLE_BYTES
            for size in accumulate(map(self._size_of, self.content.folders))
        )

    def has_room_for(self, num_folders: int) -> bool:
        """Return whether adding ``num_folders`` keeps the table below the compaction threshold of :meth:`append`."""
        return len(self.content.folders) + num_folders < MOST_APPENDED_FOLDERS

    @property
    def files_pattern(self) -> str:
        """A glob pattern matching all folders of the current version."""
        return f"{self.path}/{{{','.join(self.content.folders)}}}"

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read a staged or committed batch."""
        if not batch.folders:
            return create_empty_df(self.spark, batch.schema)
        reader = self.spark.read.format(self.storage.format).options(
            **self.storage.options
        )
        return reader.schema(batch.schema).load(
            [f"{self.path}/{folder}" for folder in batch.folders]
        )

    def stage(self, df: DataFrame, partition_by: str | None = None) -> Batch:
        """Write ``df`` without committing. ``partition_by`` names subfolders and is dropped from the read schema."""
        folder = f"{_DATA}/{uuid.uuid4().hex}"
        writer = df.write.format(self.storage.format).options(**self.storage.options)
        writer.save(f"{self.path}/{folder}", partitionBy=partition_by)
        if partition_by is None:
            return Batch((folder,), df.schema)
        partitions = [
            f"{folder}/{name}" for name in self._folder.names(folder) if "=" in name
        ]
        return Batch(tuple(partitions or [folder]), df.schema).without(partition_by)

    def replace(self, data: DataFrame | Batch, **note) -> None:
        """Overwrite the table with ``data``, merging ``note`` into its metadata in the same commit."""
        self._publish(self._staged(data), (), note)

    def append(self, data: DataFrame | Batch, **note) -> None:
        """Append ``data``, creating the table if needed. At the folder limit, the smaller half are compacted."""
        retained_folders = self.content.folders
        unpartitioned_folders = [
            folder for folder in retained_folders if "=" not in folder
        ]
        if len(unpartitioned_folders) >= MOST_APPENDED_FOLDERS:
            small_folders = tuple(
                sorted(unpartitioned_folders, key=self._size_of)[
                    : len(unpartitioned_folders) // 2 + 1
                ]
            )
            compacted = self.stage(
                self.read_batch(Batch(small_folders, self.content.schema))
            )
            retained_folders = (
                *[folder for folder in retained_folders if folder not in small_folders],
                *compacted.folders,
            )
        self._publish(self._staged(data), retained_folders, note)

    def replace_partitions(
        self, batch: Batch, partitions: Collection[str], **note
    ) -> None:
        """Overwrite the given partitions with ``batch``, dropping those for which it has no rows."""
        retained_folders = tuple(
            folder
            for folder in self.content.folders
            if _parse_partition_value(folder) not in partitions
        )
        self._publish(batch, retained_folders, note)

    def replace_folders(self, old_batch: Batch, df: DataFrame, **note) -> None:
        """Replace the folders of ``old_batch`` with ``df`` without rewriting any other folders."""
        retained_folders = tuple(
            folder for folder in self.content.folders if folder not in old_batch.folders
        )
        self._publish(self.stage(df), retained_folders, note)

    def register(self, database: str) -> None:
        """Register the table as a catalog view in ``database``. Every later commit, by any job, refreshes the view."""
        if database not in self._folder.names(_VIEWS):
            Folder(self.spark, f"{self.path}/{_VIEWS}/{database}").create()
        self._renew_view(database)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes, for a retention job to delete while no other job runs."""
        referenced = {folder.split("/")[1] for folder in self.content.folders}
        orphaned_batches = [
            f"{_DATA}/{name}"
            for name in self._folder.names(_DATA)
            if name not in referenced
        ]
        partitioned_batches = {
            folder.rpartition("/")[0]
            for folder in self.content.folders
            if "=" in folder
        }
        partitions = {
            f"{batch}/{name}"
            for batch in partitioned_batches
            for name in self._folder.names(batch)
            if "=" in name
        }
        return [
            f"{self.path}/{folder}"
            for folder in [
                *orphaned_batches,
                *sorted(partitions - set(self.content.folders)),
            ]
        ]

    def _staged(self, data: DataFrame | Batch) -> Batch:
        return data if isinstance(data, Batch) else self.stage(data)

    def _publish(
        self, batch: Batch, retained_folders: tuple[str, ...], note: Mapping
    ) -> None:
        table_schema = self.content.schema.simpleString()
        batch_schema = batch.schema.simpleString()
        if retained_folders and batch_schema != table_schema:
            raise ValueError(
                f"{self.path} holds {table_schema}, but the new rows are {batch_schema}"
            )
        manifest_json = json.dumps(
            {
                "version": self.version + 1,
                "folders": [*retained_folders, *batch.folders],
                "schema": batch.schema.jsonValue(),
                "note": {**self.note, **note},
            }
        )
        self._folder.add_text(
            f"{_POINTERS}/{self.version + 1:010d}.json", manifest_json
        )
        self._adopt(manifest_json)
        for database in self._folder.names(_VIEWS):
            self._renew_view(database)

    def _renew_view(self, database: str) -> None:
        name = self.path.rpartition("/")[2]
        columns = ", ".join(map(_quote_identifier, self.content.schema.names))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name(database, name)} "
            f"AS SELECT {columns} FROM {self.storage.format}.{_quote_identifier(self.files_pattern)}"
        )

    def _adopt(self, manifest_json: str) -> None:
        manifest = json.loads(manifest_json)
        self.exists, self.version, self.note = (
            True,
            manifest["version"],
            manifest["note"],
        )
        self.content = Batch(
            tuple(manifest["folders"]), StructType.fromJson(manifest["schema"])
        )


class Schema:
    """A directory of tables, created if missing. Defaults to a new directory under the shared temp folder."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        storage: StorageFormat = PARQUET,
    ):
        self.spark, self.storage = spark, storage
        self._folder = Folder(spark, location or new_temp_path(spark))
        self._folder.create()
        self.path = self._folder.path

    def table(self, name: str) -> Table:
        """Open the named table, which need not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", self.storage)

    def table_names(self) -> list[str]:
        """List the committed tables in alphabetical order."""
        return [name for name in self._folder.names() if self.table(name).exists]

    def store(self, name: str, df: DataFrame, **note) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df, **note)
        return table.read()

    def register(self, database: str) -> None:
        """Register every table as an automatically refreshed catalog view, for SQL and dashboard users."""
        for name in self.table_names():
            self.table(name).register(database)


def view_name(database: str, table_name: str) -> str:
    """Return the quoted, database-qualified view name of a registered table."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table_name)}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
