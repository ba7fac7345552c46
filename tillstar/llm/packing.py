"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Only documents longer than the maximum sequence length are split. The resulting segments are hash-partitioned into
shards of bounded size, each with a representative length distribution, and each shard is packed independently.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import map_groups
from tillstar.operators.joins import union_all
from tillstar.session import written

SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 4096
_PLACEMENT_SCHEMA = "doc_id long, start long, n_tokens long, sequence_id long, capacity long, offset long"


def pack_sequences(
    documents: DataFrame,
    capacities: Iterable[int] | Mapping[int, float] = SEQUENCE_LENGTHS,
) -> DataFrame:
    """Assign each token of ``documents`` (``doc_id``, ``n_tokens``) to one sequence and return one row per segment.

    Each row places ``n_tokens`` tokens of ``doc_id``, beginning at ``start``, at ``offset`` in sequence
    ``sequence_id`` of length ``capacity``. ``capacities`` may map each allowed length to a cost; otherwise the cost
    of a sequence is its length.

    A document with a null ID, or a null or non-positive token count, gets one row with 0 tokens and a null
    placement. Duplicate rows are packed once. Ties in length are broken by ID, so the result does not depend on
    partitioning. Other columns are ignored, and empty input yields empty output.
    """
    costs = (
        dict(capacities)
        if isinstance(capacities, Mapping)
        else {length: length for length in capacities}
    )
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    max_length = max(costs)
    doc_lengths = written(
        documents.select(
            F.col("doc_id").cast("long"), F.col("n_tokens").cast("long")
        ).distinct()
    )
    is_packable = F.col("doc_id").isNotNull() & (F.col("n_tokens") > 0).eqNullSafe(True)
    starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(max_length))
    segments = (
        doc_lengths.filter(is_packable)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "n_tokens", F.least(F.col("n_tokens") - F.col("start"), F.lit(max_length))
        )
    )
    num_shards = segments.count() // PIECES_PER_SHARD + 1

    def pack_shard(shard: pa.RecordBatch) -> tuple:
        ordered = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("start", "ascending"),
            ]
        )
        bin_ids, offsets, bin_capacities = map(
            np.array, pack_best_fit(ordered["n_tokens"].to_pylist(), costs)
        )
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        return (
            ordered["doc_id"],
            ordered["start"],
            ordered["n_tokens"],
            sequence_ids,
            bin_capacities[bin_ids],
            offsets,
        )

    sharded = segments.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_shards))
    )
    skipped_docs = doc_lengths.filter(~is_packable).withColumn("n_tokens", F.lit(0))
    return union_all(
        [map_groups(sharded, ["shard"], pack_shard, _PLACEMENT_SCHEMA), skipped_docs]
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin ID and offset, and each bin's capacity. ``lengths`` must be in descending order.

    Each item goes into the open bin where it leaves the least free space, regardless of capacity. If none fits, a
    new bin is opened with the capacity that has the lowest cost per token when filled with the upcoming items.
    Finally, each bin is resized to the cheapest capacity that fits its actual load.
    """
    prefix_sums = [0, *accumulate(lengths)]
    bin_ids = []
    offsets = []
    bin_loads = []
    open_bins = []

    def cost_per_token(capacity: int, index: int) -> tuple[float, int]:
        packed_tokens = (
            prefix_sums[bisect_right(prefix_sums, prefix_sums[index] + capacity) - 1]
            - prefix_sums[index]
        )
        return costs[capacity] / packed_tokens, -capacity

    for index, length in enumerate(lengths):
        best_fit_index = bisect_left(open_bins, (length,))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = -min(
                cost_per_token(capacity, index)
                for capacity in costs
                if capacity >= length
            )[1]
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return (
        bin_ids,
        offsets,
        [
            min((cost, size) for size, cost in costs.items() if size >= load)[1]
            for load in bin_loads
        ],
    )


def fill_sequences(
    placements: DataFrame, documents: DataFrame, padding_id: int = 0
) -> DataFrame:
    """Build each sequence's padded ``token_ids``, ``doc_ids`` and ``offsets`` from the documents' ``token_ids``."""
    tokens = documents.select("doc_id", "token_ids").dropDuplicates(["doc_id"])
    segment_tokens = F.slice("token_ids", F.col("start") + 1, F.col("n_tokens")).alias(
        "token_ids"
    )
    sequences = (
        placements.dropna(subset="sequence_id")
        .join(tokens, "doc_id")
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", segment_tokens))
            ).alias("pieces")
        )
        .withColumn("held", F.flatten("pieces.token_ids"))
    )
    padding = F.array_repeat(
        F.lit(padding_id), (F.col("capacity") - F.size("held")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat("held", padding).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
