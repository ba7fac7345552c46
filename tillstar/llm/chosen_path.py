"""Search trees for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node uses its hash to sample ``1 / threshold`` signature positions on average, and has one child for each
MinHash token that its members have at those positions. A pair at the threshold therefore shares one child in
expectation, while less similar pairs are gradually pruned. A node's id is the hash of its path.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.frames import map_chunks
from tillstar.llm.shingles import SIGNATURE_TOKENS
from tillstar.llm.words import combine, mix_hash64, concat_ranges, utf8_bytes

LEVELS_PER_PASS = 3
PASSES = 3
# Fraction of the false-negative budget allocated to the signature prefilter.
_PREFILTER_MISS_SHARE = 0.01


@dataclass(frozen=True)
class Forest:
    """Independent search trees. Pairs in a leaf with at least ``least_agreement`` matching tokens are candidates."""

    threshold: float
    trees: int
    least_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "Forest":
        """Return the smallest forest that achieves ``recall`` for pairs at the threshold, even at full depth."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        match_counts = np.arange(SIGNATURE_TOKENS + 1)
        coefficients = np.array(
            [math.comb(SIGNATURE_TOKENS, k) for k in match_counts], float
        )
        match_pmf = (
            coefficients
            * threshold**match_counts
            * (1 - threshold) ** (SIGNATURE_TOKENS - match_counts)
        )
        min_matches = int(
            np.searchsorted(np.cumsum(match_pmf), (1 - recall) * _PREFILTER_MISS_SHARE)
        )

        n_branches, extra_branch_prob = divmod(1 / threshold, 1)
        survival_prob = (match_counts >= min_matches).astype(float)
        for _ in range(LEVELS_PER_PASS * PASSES):
            miss_prob = 1 - survival_prob * match_counts / SIGNATURE_TOKENS
            survival_prob = 1 - miss_prob**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        n_trees = next(
            n for n in count(1) if match_pmf @ (1 - survival_prob) ** n <= 1 - recall
        )
        return cls(threshold, n_trees, min_matches)

    def descend(
        self, nodes: np.ndarray, row_indices: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each (node, signature row index) pair by ``LEVELS_PER_PASS`` tree levels."""
        for _ in range(LEVELS_PER_PASS):
            branch_counts = (
                1 / self.threshold + (mix_hash64(nodes) >> 32) / 2**32
            ).astype(np.int64)
            branches = combine(
                np.repeat(nodes, branch_counts),
                concat_ranges(1, branch_counts).astype(np.uint64),
            )
            row_indices = np.repeat(row_indices, branch_counts)
            nodes = combine(
                branches, signatures[row_indices, branches % SIGNATURE_TOKENS]
            )
        return nodes, row_indices

    def candidates(self, signatures: np.ndarray) -> np.ndarray:
        """Compare all signatures in a leaf and return a boolean matrix of the candidate pairs to verify."""
        return (
            np.array(
                [(signatures == row).sum(axis=1, dtype=np.uint8) for row in signatures]
            )
            >= self.least_agreement
        )


def expand_nodes(members_df: DataFrame, forest: Forest) -> DataFrame:
    """Return every ``node`` each ``doc_id`` reaches in one pass. Without a ``node`` column, start from all roots."""

    def expand_chunk(chunk: pa.RecordBatch) -> tuple:
        row_indices = np.arange(len(chunk))
        if "node" in chunk.schema.names:
            nodes = chunk["node"].to_numpy().view(np.uint64)
        else:
            roots = mix_hash64(np.arange(1, forest.trees + 1, dtype=np.uint64))
            nodes = np.tile(roots, len(chunk))
            row_indices = np.repeat(row_indices, forest.trees)
        nodes, row_indices = forest.descend(
            nodes, row_indices, to_signature_matrix(chunk)
        )
        return nodes.view(np.int64), chunk["doc_id"].take(row_indices)

    return map_chunks(members_df, expand_chunk, "node long, doc_id long")


def to_signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the ``signature`` column to a matrix with one signature per row."""
    return utf8_bytes(batch["signature"])[0].view("<u2").reshape(-1, SIGNATURE_TOKENS)
