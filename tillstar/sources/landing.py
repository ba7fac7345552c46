"""The landing area: the CSV files of one export, at any depth under ``raw/``.

It is either a directory of files or, when exports arrive as many small objects, the Parquet dataset
``landing_files.parquet`` with one row per object.
"""

from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import datetime, timedelta
from functools import cache, cached_property
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillstar.functions.csv_text import (
    has_unclosed_quote,
    parse_header,
    parse_value,
    split_fields,
    split_records,
)
from tillstar.operators.joins import union_all
from tillstar.session import new_temp_path, create_local_df, create_empty_df, written
from tillstar.sources.csv_files import (
    compute_content_digests,
    parse_multiline_records,
    summarize_files,
    read_single_line_records,
    read_lines,
)
from tillstar.sources.files import Folder, literal_pattern

PACKED_NAME = "landing_files"
PACKED_SCHEMA = "path string, modified_at timestamp_ntz, content string"
SOURCE_PREFIX, SOURCE_SUFFIX = "raw/", ".csv"
_HEADER_SCHEMA = "path string, table_name string, header array<string>"


class NoSourceFilesError(FileNotFoundError):
    """Raised when the landing area has no source files, or none for a required table."""

    def __init__(self, table_names: Collection[str] = ()):
        tables_clause = f" for {', '.join(table_names)}" if table_names else ""
        super().__init__(
            f"There is no {SOURCE_SUFFIX} file{tables_clause} under {SOURCE_PREFIX} in the landing area"
        )


class Landing(ABC):
    """Base class for reading a landing area's source files and their records."""

    @property
    @abstractmethod
    def files(self) -> DataFrame:
        """``path``, ``file_name``, ``table_name``, ``modified_at`` and ``size_bytes`` per file."""

    @property
    @abstractmethod
    def digests(self) -> DataFrame:
        """Non-empty :attr:`files` with a content ``digest``. Files with a unique table and size may be omitted."""

    @property
    @abstractmethod
    def headers(self) -> DataFrame:
        """``path``, ``table_name`` and the lowercased ``header`` column names (null if missing) per file."""

    @abstractmethod
    def records(
        self, table_names: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return ``path``, ``table_name``, ``header`` and ``fields`` per data record.

        Files are filtered by ``table_names`` and by the paths in ``among``, if provided.
        """

    @abstractmethod
    def shelved(self, num_buckets: int = 1) -> "Landing":
        """Hash-partition the files into buckets so that reading one table or bucket does not scan the others."""

    @abstractmethod
    def portion(self, bucket_id: int) -> "Landing":
        """Return one bucket of a :meth:`shelved` landing area, selected by the ``portion`` column of ``files``."""

    @cached_property
    def file_counts(self) -> dict[str, int]:
        """The number of files per table name. Raises :class:`NoSourceFilesError` if there are no source files."""
        counts = dict(sorted(self.files.groupBy("table_name").count().collect()))
        if not counts:
            raise NoSourceFilesError()
        return counts

    def require(self, table_names: Iterable[str]) -> None:
        """Raise :class:`NoSourceFilesError` if any of the tables has no source file."""
        missing_tables = [name for name in table_names if name not in self.file_counts]
        if missing_tables:
            raise NoSourceFilesError(missing_tables)


class PackedLanding(Landing):
    """A landing area stored as a table with one row per file."""

    def __init__(self, files_df: DataFrame):
        self._files = files_df

    @classmethod
    def of(cls, objects_df: DataFrame) -> "PackedLanding":
        """Create a landing area from the source files in a DataFrame of ``path``, ``modified_at`` and ``content``."""
        path = F.col("path")
        source_files_df = objects_df.filter(
            path.startswith(SOURCE_PREFIX) & path.endswith(SOURCE_SUFFIX)
        )
        return cls(
            source_files_df.withColumns(
                {
                    **_derive_name_columns(path),
                    "size_bytes": F.octet_length("content").cast("long"),
                }
            )
        )

    @property
    def files(self) -> DataFrame:
        return self._files

    @property
    def digests(self) -> DataFrame:
        return (
            self.files.filter(F.col("size_bytes") > 0)
            .withColumn("digest", F.sha2("content", 256))
            .drop("content")
        )

    @property
    def headers(self) -> DataFrame:
        return self.files.select(
            "path", "table_name", parse_header(F.col("content")).alias("header")
        )

    def records(
        self, table_names: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        return (
            _filter_files(self.files, table_names, among)
            .withColumn("header", parse_header(F.col("content")))
            .select(
                "path",
                "table_name",
                "header",
                F.posexplode(split_records(F.col("content"))),
            )
            .filter(F.col("pos") > 0)
            .select(
                "path",
                "table_name",
                "header",
                split_fields(F.col("col")).alias("fields"),
            )
        )

    def shelved(self, num_buckets: int = 1) -> Landing:
        # The prefix keeps an empty table name from being read back as a null partition value.
        partition_columns = {
            "portion": _hash_bucket(F.col("path"), num_buckets),
            "table_name": F.concat(F.lit("T"), "table_name"),
        }
        partitioned_df = written(
            self.files.withColumns(partition_columns),
            partition_by=list(partition_columns),
        )
        return PackedLanding(
            partitioned_df.withColumn("table_name", F.substr("table_name", F.lit(2)))
        )

    def portion(self, bucket_id: int) -> Landing:
        return PackedLanding(self.files.filter(F.col("portion") == bucket_id))


class LandedFile(NamedTuple):
    """Metadata for a source file in a landing directory."""

    path: str
    file_name: str
    table_name: str
    modified_at: datetime
    size_bytes: int
    portion: int = 0


class FolderLanding(Landing):
    """A landing area with files of any size on a file system or object store. Large files are split across tasks.

    The directory is listed once. An initial scan detects each requested file's header and whether it is plain
    CSV. Files with the same layout are then read together, which avoids joining records to their headers.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, files: Sequence[LandedFile]
    ):
        self._spark = spark
        self.folder = folder
        self.listed = files

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        folder: Folder,
        entries: Iterable[tuple[str, int, int]],
    ) -> "FolderLanding":
        """Create a landing area from the source files in ``entries``, as yielded by :meth:`Folder.walk`."""
        files = []
        for path, size, mtime_ms in entries:
            if path.endswith(SOURCE_SUFFIX):
                name = path.rpartition("/")[2]
                modified_at = datetime(1970, 1, 1) + timedelta(milliseconds=mtime_ms)
                files.append(
                    LandedFile(
                        path,
                        name,
                        name.replace(SOURCE_SUFFIX, "").upper(),
                        modified_at,
                        size,
                    )
                )
        return cls(spark, folder, files)

    @cached_property
    def files(self) -> DataFrame:
        schema_ddl = "path string, file_name string, table_name string, modified_at timestamp_ntz, size_bytes long"
        return create_local_df(self._spark, self.listed, f"{schema_ddl}, portion int")

    @property
    def digests(self) -> DataFrame:
        size_counts = Counter(
            (file.table_name, file.size_bytes) for file in self.listed
        )
        duplicate_candidates = [
            file
            for file in self.listed
            if file.size_bytes and size_counts[file.table_name, file.size_bytes] > 1
        ]
        if not duplicate_candidates:
            return self.files.limit(0).withColumn("digest", F.lit(""))
        return self.files.join(
            self._read(
                duplicate_candidates,
                lambda patterns: compute_content_digests(self._lines(patterns)),
            ),
            "path",
        )

    @property
    def headers(self) -> DataFrame:
        header_by_file = {
            file: header
            for (header, _), files in self._layouts(self.listed).items()
            for file in files
        }
        rows = [
            (file.path, file.table_name, header_by_file.get(file))
            for file in self.listed
        ]
        return create_local_df(self._spark, rows, _HEADER_SCHEMA)

    def records(
        self, table_names: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        selected_files = [
            file
            for file in self.listed
            if table_names is None or file.table_name in table_names
        ]
        if among is not None:
            paths = {path for (path,) in among.select("path").collect()}
            selected_files = [file for file in selected_files if file.path in paths]
        record_dfs = [
            self._records(files, *layout)
            for layout, files in self._layouts(selected_files).items()
        ]
        return union_all(
            record_dfs
            or [create_empty_df(self._spark, f"{_HEADER_SCHEMA}, fields array<string>")]
        )

    def shelved(self, num_buckets: int = 1) -> Landing:
        bucketed_files = [
            file._replace(portion=crc32(file.path.encode()) % num_buckets)
            for file in self.listed
        ]
        return FolderLanding(self._spark, self.folder, bucketed_files)

    def portion(self, bucket_id: int) -> Landing:
        return FolderLanding(
            self._spark,
            self.folder,
            [file for file in self.listed if file.portion == bucket_id],
        )

    def _layouts(
        self, files: Sequence[LandedFile]
    ) -> dict[tuple[tuple[str, ...], bool], list[LandedFile]]:
        """Group files by header and by whether they are plain CSV, skipping files without a header."""
        non_empty_files = {file.path: file for file in files if file.size_bytes}
        layouts = defaultdict(list)
        multiline_header_files = []
        if non_empty_files:
            first_line = F.col("first")
            summaries_df = self._read(
                non_empty_files.values(),
                lambda patterns: summarize_files(self._lines(patterns)),
            ).dropna()
            headers_df = summaries_df.select(
                "path",
                parse_header(F.concat(first_line, F.lit("\n"))),
                "plain",
                has_unclosed_quote(first_line),
            )
            for path, header, is_plain, has_multiline_header in sorted(
                headers_df.collect()
            ):
                (
                    multiline_header_files
                    if has_multiline_header
                    else layouts[tuple(header), is_plain]
                ).append(non_empty_files[path])
        if multiline_header_files:
            records_df = self._read(
                multiline_header_files,
                lambda patterns: parse_multiline_records(self._lines(patterns)),
            )
            lowercase_fields = F.transform("fields", lambda name: F.lower(name))
            for path, header in (
                records_df.filter("is_header")
                .select("path", lowercase_fields)
                .collect()
            ):
                layouts[tuple(header), False].append(non_empty_files[path])
        return layouts

    def _records(
        self, files: Sequence[LandedFile], header: tuple[str, ...], is_plain: bool
    ) -> DataFrame:
        def read_records(patterns: list[str]) -> DataFrame:
            if is_plain:
                return read_single_line_records(self._spark.read, patterns, len(header))
            return parse_multiline_records(self._lines(patterns)).filter(
                ~F.col("is_header")
            )

        table_name = _derive_name_columns(F.col("path"))["table_name"].alias(
            "table_name"
        )
        return self._read(files, read_records).select(
            "path", table_name, F.lit(list(header)).alias("header"), "fields"
        )

    def _lines(self, patterns: list[str]) -> DataFrame:
        return read_lines(self._spark.read, patterns)

    def _read(
        self, files: Iterable[LandedFile], read_fn: Callable[[list[str]], DataFrame]
    ) -> DataFrame:
        """Read the files with ``read_fn`` and replace the ``address`` column with each file's relative ``path``.

        Spark skips files whose names start with ``_`` or ``.``, so those are read from temporary copies.
        """
        root = self.folder.address
        locations = []
        temp_dir = None
        for file in files:
            if file.file_name.startswith(("_", ".")):
                temp_dir = temp_dir or Folder(self._spark, new_temp_path(self._spark))
                self.folder.copy(file.path, temp_dir, f"{file.path}/copy")
                locations.append(f"{temp_dir.address}/{file.path}/copy")
            else:
                locations.append(f"{root}/{file.path}")
        decoded_uri = F.url_decode(F.replace("address", F.lit("+"), F.lit("%2B")))
        path = F.substr(decoded_uri, F.lit(len(root) + 2))
        if temp_dir:
            original_path = F.regexp_replace(
                F.substr(decoded_uri, F.lit(len(temp_dir.address) + 2)), r"/copy\z", ""
            )
            path = F.when(
                decoded_uri.startswith(temp_dir.address), original_path
            ).otherwise(path)
        return (
            read_fn(list(map(literal_pattern, locations)))
            .withColumn("path", path)
            .drop("address")
        )


def open_landing(spark: SparkSession, location: str) -> Landing:
    """Open the packed Parquet dataset at or inside ``location``, falling back to the files under its ``raw/``."""
    folder = Folder(spark, location)
    packed_path = (
        f"{folder.path}/{PACKED_NAME}.parquet"
        if folder.holds(f"{PACKED_NAME}.parquet")
        else folder.path
    )
    if packed_path.endswith(".parquet"):
        return PackedLanding.of(spark.read.schema(PACKED_SCHEMA).parquet(packed_path))
    if not folder.holds(SOURCE_PREFIX):
        raise NoSourceFilesError()
    return FolderLanding.of(spark, folder, folder.walk(SOURCE_PREFIX))


def field_text(name: str) -> Column:
    """Return a record's raw value for column ``name``, or null if it is missing from the header or record."""
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def parse_fields(schema: StructType) -> list[Column]:
    """Parse a record's fields into the order and types of ``schema``. An invalid value does not affect the others."""
    return [_parse_field(field.name, field.dataType) for field in schema]


@cache
def _parse_field(name: str, data_type: DataType) -> Column:
    return parse_value(field_text(name), data_type).alias(name)


def _derive_name_columns(path: Column) -> dict[str, Column]:
    file_name = F.substring_index(path, "/", -1)
    return {
        "file_name": file_name,
        "table_name": F.upper(F.replace(file_name, F.lit(SOURCE_SUFFIX), F.lit(""))),
    }


def _hash_bucket(path: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(path), F.lit(num_buckets))


def _filter_files(
    files_df: DataFrame,
    table_names: Collection[str] | None,
    among: DataFrame | None = None,
) -> DataFrame:
    if table_names is not None:
        files_df = files_df.filter(F.col("table_name").isin(*table_names))
    return (
        files_df
        if among is None
        else files_df.join(among.select("path"), "path", "left_semi")
    )
