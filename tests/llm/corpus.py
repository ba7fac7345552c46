"""Synthetic text generators and reference implementations shared by the operator tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import connect_duckdb, get_dataset_path
from tillstar.session import create_local_df
from tillstar.sql_text import definitions

SAMPLE_SCALE = "sf0.01"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_words(seed: int, length: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(length)]


def replace_random_words(words: list[str], seed: int, n_replacements: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), n_replacements)
    return [
        f"edit{seed}x{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def create_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one whose name requires quoting."""
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in (*column_names, "_added", "_spread", "odd.name")
        }
    )


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(get_dataset_path(SAMPLE_SCALE)) / f"{table_name}.parquet"
    )
    return list(zip(*[arrow_table[column].to_pylist() for column in columns]))


def run_reference_query_on_sample(table_name: str, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against one sample table."""
    conn = connect_duckdb(get_dataset_path(SAMPLE_SCALE))
    conn.read_parquet(
        f"{get_dataset_path(SAMPLE_SCALE)}/{table_name}.parquet"
    ).create_view(table_name)
    return pa.table(conn.sql(definitions()[query_name]))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def uses_python_worker(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
