"""Running numpy code on bounded pieces of a DataFrame, and adding results to a caller's rows.

Added columns replace those of the same name. The caller's other columns pass through whatever they are called.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.words import find_run_starts

Values = TypeVar("Values", pa.Array, pa.RecordBatch)

CHUNK_BYTES = 2**20
_GROUPS_PER_BATCH = 64


def iter_chunks(values: Values, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Values]:
    """Consecutive non-empty slices of at most ``chunk_bytes``. A larger row is a slice by itself."""
    if len(values) > 1 and values.nbytes > chunk_bytes:
        middle = len(values) // 2
        yield from iter_chunks(values[:middle], chunk_bytes)
        yield from iter_chunks(values[middle:], chunk_bytes)
    elif len(values):
        yield values


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``columns``, for each of which ``compute`` returns one array per chunk of ``source``."""
    schema = StructType.fromDDL(columns)
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield _batch(compute(chunk), fields).to_struct_array()

    # Left deterministic, the function would be run again for every filter on its result.
    function = F.arrow_udf(run, schema).asNondeterministic()
    name = unused_column_name(rows)
    return _unpack_struct(rows.withColumn(name, function(source)), name, schema.names)


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """The rows that ``compute`` makes of each chunk, which it returns as one array per column."""
    fields = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _batch(compute(chunk), fields)
            for batch in batches
            for chunk in iter_chunks(batch, chunk_bytes)
        )

    return rows.mapInArrow(run, columns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch], Sequence],
    columns: str,
) -> DataFrame:
    """Like :func:`map_chunks` for each group of non-null integer ``keys``, whose size the caller has bounded.

    Unlike ``applyInArrow``, this moves many small groups to Python in one batch.
    """
    fields = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _batch(compute(group), fields) for group in _rebatch_by_group(batches, keys)
        )
        while some := list(islice(results, _GROUPS_PER_BATCH)):
            yield pa.concat_batches(some)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, columns)


def left_join_lookup(
    rows: DataFrame, found: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the other columns of ``found``, which has one row per key; null without a match.

    Both sides get shuffles of their own, so adaptive execution can split a hot key of ``rows``.
    """
    name = unused_column_name(rows)
    same_key = [F.col(key) == F.col(name)[key] for key in keys]
    joined = rows.join(found.select(F.struct("*").alias(name)), same_key, "left")
    return _unpack_struct(
        joined, name, [column for column in found.columns if column not in keys]
    )


def unused_column_name(rows: DataFrame) -> str:
    """A column name that ``rows`` does not have."""
    name = "_added"
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def _unpack_struct(rows: DataFrame, struct: str, fields: Iterable[str]) -> DataFrame:
    return rows.withColumns({field: F.col(struct)[field] for field in fields}).drop(
        struct
    )


def _batch(arrays: Sequence, fields: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(values, field.type)
            for values, field in zip(arrays, fields, strict=True)
        ],
        fields,
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def pieces() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*find_run_starts(*columns).tolist(), len(batch)]
            ):
                yield [column[start] for column in columns], batch[start:end]

    for _, group in groupby(pieces(), key=itemgetter(0)):
        yield pa.concat_batches([piece for _, piece in group])
