"""Helpers for comparing Spark results with DuckDB and writing small test datasets."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.sources.declared import SOURCES, Source
from tillstar.sql_text import definitions

TABLES = (*[source.raw_name for source in SOURCES], "landing_files")


def get_dataset_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in ``folder``."""
    conn = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return conn


def run_reference_query(query_name: str, folder: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``folder``."""
    return pa.table(connect_duckdb(folder).sql(definitions()[query_name]))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples. The sort ignores float values so rounding errors cannot affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = (
        zip(*[column.to_pylist() for column in table.columns])
        if isinstance(table, pa.Table)
        else map(tuple, table)
    )
    return sorted(
        rows,
        key=lambda row: [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ],
    )


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates. For an Arrow table, also compare column names and types."""
    table = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert table.schema.names == expected.schema.names
        assert table.schema.types == expected.schema.types
    actual_rows = to_sorted_rows(table)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def build_raw_table(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the source's raw schema. Values may be strings; missing values become null."""
    schema, rows = to_arrow_schema(source.raw_schema), list(rows)
    string_columns = {
        name: [None if row.get(name) is None else str(row[name]) for row in rows]
        for name in schema.names
    }
    return pa.table(
        {name: pa.array(values, pa.string()) for name, values in string_columns.items()}
    ).cast(schema)


def write_raw_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all eight raw tables, leaving any unspecified table empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            build_raw_table(source, tables.pop(source.name, [])),
            folder / f"{source.raw_name}.parquet",
        )
    assert not tables
    return str(folder)


def build_landing_table(files: Mapping[str, str]) -> pa.Table:
    modified_times = pa.array([datetime(2024, 1, 5)] * len(files), pa.timestamp("us"))
    paths, contents = (
        pa.array(list(values), pa.string()) for values in (files, files.values())
    )
    return pa.table({"path": paths, "modified_at": modified_times, "content": contents})


def write_packed(folder: Path, files: Mapping[str, str]) -> str:
    """Write a landing area as one Parquet table."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_landing_table(files), folder / "landing_files.parquet")
    return str(folder)


def write_loose(folder: Path, files: Mapping[str, str]) -> str:
    """Write a landing area as individual files."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())
    return str(folder)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-15)
    return value == other
