"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) sized to its input.

The sketch is split into shards, and each shard into blocks of ``DEPTH`` rows of 64 counters. A key increments
one counter in each row of one block. Its estimate is the minimum of those counters, so it is never too low.
Each task builds sparse sketches of its partition, which store a frequent key only once. These are summed per
shard, and one equi-join on the block looks up the estimates. No collect or broadcast is required.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import map_groups
from tillstar.llm.words import find_run_starts

DEPTH = 3
# At this load factor, the false-positive rate for unique keys is about 1 in 400.
KEYS_PER_BLOCK = 8
# Key address layout, from high to low bits: shard, block within the shard, counter index for each row.
_COUNTER_BITS, _BLOCK_BITS = 6, 13
_BLOCK_SHIFT = DEPTH * _COUNTER_BITS
_SHARD_SHIFT = _BLOCK_SHIFT + _BLOCK_BITS
_WIDTH, _BLOCKS = 2**_COUNTER_BITS, 2**_BLOCK_BITS
_BATCHES_PER_SKETCH = 200


def filter_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key``, a non-null 64-bit hash, is estimated to occur at least twice.

    There are no false negatives. ``df`` is read three times, so it should be materialised first.
    """
    n_shards = df.count() // (_BLOCKS * KEYS_PER_BLOCK) + 1
    address = F.pmod(key, F.lit(n_shards << _SHARD_SHIFT))
    partials_df = df.select(address).mapInArrow(
        _build_partition_sketches, "shard long, cells array<int>, counts array<byte>"
    )
    sketch_df = map_groups(
        partials_df, ["shard"], _merge_shard_sketches, "block long, twice array<long>"
    )
    counter_indices = [
        F.shiftright(address, row * _COUNTER_BITS) % _WIDTH for row in range(DEPTH)
    ]
    duplicate_bits = [
        F.getbit(sketch_df.twice[row], index.cast("int"))
        for row, index in enumerate(counter_indices)
    ]
    joined_df = df.join(
        sketch_df, F.shiftright(address, _BLOCK_SHIFT) == sketch_df.block
    )
    return joined_df.filter(F.least(*duplicate_bits) == 1).select(df["*"])


def _build_partition_sketches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sparse cell counts per shard. Counts are capped at two, enough to detect duplicates."""
    while batch_group := list(islice(batches, _BATCHES_PER_SKETCH)):
        addresses, counts = np.unique(
            np.concatenate([batch[0] for batch in batch_group]), return_counts=True
        )
        shards, cells = np.divmod(addresses, 2**_SHARD_SHIFT)
        starts = find_run_starts(shards)
        offsets = np.append(starts, len(shards)).astype(np.int32)
        yield pa.record_batch(
            {
                "shard": shards[starts],
                "cells": pa.ListArray.from_arrays(offsets, cells.astype(np.int32)),
                "counts": pa.ListArray.from_arrays(
                    offsets, np.minimum(counts, 2).astype(np.int8)
                ),
            }
        )


def _merge_shard_sketches(parts: pa.RecordBatch) -> tuple:
    """Merge a shard's partial sketches into bitmasks of counters >= 2, dropping blocks that cannot hold duplicates."""
    cells, counts = (parts[name].flatten().to_numpy() for name in ("cells", "counts"))
    duplicate_bits = np.empty((_BLOCKS, DEPTH), np.int64)
    for row in range(DEPTH):
        counter_indices = (cells >> _BLOCK_SHIFT) * _WIDTH + (
            cells >> row * _COUNTER_BITS
        ) % _WIDTH
        totals = np.bincount(counter_indices, counts, _BLOCKS * _WIDTH)
        duplicate_bits[:, row] = np.packbits(totals >= 2, bitorder="little").view("<i8")
    blocks = np.flatnonzero(duplicate_bits.all(axis=1))
    masks = pa.FixedSizeListArray.from_arrays(duplicate_bits[blocks].ravel(), DEPTH)
    return parts["shard"][0].as_py() * _BLOCKS + blocks, masks
