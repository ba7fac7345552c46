"""Word shingle sets, MinHash signatures, and exact pairwise intersection sizes for small groups of sets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.words import (
    TokenizedTexts,
    mix_hash64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_run_starts,
    rolling_hash,
    sum_segments,
)

SIGNATURE_TOKENS = 128
_MATRIX_CELLS = 2**22


class ShingleSets:
    """The distinct shingles of ``shingle_size`` words in each ASCII-lowercased text, stored as 64-bit hashes.

    A shorter text yields a single shingle of all its words. A text with no words yields an empty set.
    """

    def __init__(self, texts: pa.Array, shingle_size: int):
        words = TokenizedTexts(pc.ascii_lower(texts))
        starts = counts_to_offsets(words.counts + shingle_size - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(
            words.counts - shingle_size + 1, np.minimum(words.counts, 1)
        )
        shingles = rolling_hash(padded, shingle_size)[
            concat_ranges(starts[:-1], counts)
        ]
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        unique_indices = find_run_starts(shingles, counts_to_segment_ids(counts))
        self.shingles = shingles[unique_indices]
        self.offsets = np.searchsorted(unique_indices, counts_to_offsets(counts))
        self.sizes = np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        halves = [
            sum_segments(values, self.offsets)
            for values in (self.shingles, mix_hash64(self.shingles))
        ]
        return [row.tobytes() for row in np.stack(halves, axis=1)]

    def signatures(self) -> list[bytes]:
        """Return 16-bit MinHash values per set. Two sets' per-value match probability is their Jaccard similarity."""
        hashes = (self.shingles >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        multipliers = (
            mix_hash64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.zeros((len(self.sizes), SIGNATURE_TOKENS), np.uint64)
        for position, multiplier in enumerate(multipliers):
            min_hashes[non_empty, position] = np.minimum.reduceat(
                hashes * multiplier, self.offsets[non_empty]
            )
        return [row.tobytes() for row in mix_hash64(min_hashes).astype("<u2")]

    def overlaps(self) -> np.ndarray:
        """Compute pairwise intersection sizes from blockwise products of the incidence matrix of shared shingles."""
        n_sets = len(self.sizes)
        order = np.argsort(self.shingles)
        doc_freqs = np.diff(find_run_starts(self.shingles[order]), append=len(order))
        rows = counts_to_segment_ids(self.sizes)[order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        columns = counts_to_segment_ids(doc_freqs[doc_freqs > 1])
        overlaps = np.zeros((n_sets, n_sets), np.int64)
        for start, end in pairwise(
            [*find_run_starts(columns // (_MATRIX_CELLS // n_sets)), len(columns)]
        ):
            block_columns = columns[start:end] - columns[start]
            incidence = np.zeros((n_sets, block_columns[-1] + 1), np.float32)
            incidence[rows[start:end], block_columns] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps
