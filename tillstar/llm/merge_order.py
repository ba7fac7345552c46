"""Determine which pieces of a byte-pair encoding (BPE) vocabulary can be adjacent.

BPE starts from characters and repeatedly merges the adjacent pair that forms the highest-scoring piece, taking the
leftmost on ties. A sequence of pieces is a valid BPE output if and only if every adjacent pair, encoded in
isolation, yields the same two pieces: the first merge across a boundary would also happen without the surrounding
text. A left-to-right search therefore needs only a pairwise check, which replays both pieces' merges side by side.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np

_PAIR_SHIFT = 32


class MergeOrder(NamedTuple):
    """The merge stages that build each piece from its characters. ``first_stages`` maps piece IDs to their first stage.

    Each stage stores its leftmost and rightmost symbols and the score of the next merge (``-inf`` for the last stage).
    ``pairs`` holds the sorted symbol pairs that form a piece. ``unfinished`` flags pieces that merging never produces.
    """

    first_stages: np.ndarray
    left_edges: np.ndarray
    right_edges: np.ndarray
    next_scores: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray
    unfinished: np.ndarray

    @classmethod
    def of(
        cls, scores: Mapping[str, float], vocab: Mapping[bytes, int]
    ) -> "MergeOrder":
        """Build the merge tables from piece scores and IDs.

        ``vocab`` must assign zero-based IDs and cover all scored pieces. ID 0 and unscored pieces never merge.
        """
        piece_to_id = {piece: vocab[piece.encode()] for piece in scores}
        first_stages = np.zeros(len(vocab), np.intp)
        unfinished = np.zeros(len(vocab), bool)
        stages = [(0, 0, -inf)]
        pair_scores = {len(vocab) << _PAIR_SHIFT: -inf}
        for piece, piece_id in piece_to_id.items():
            first_stages[piece_id] = len(stages)
            for symbols, score in _iter_merge_steps(piece, scores):
                stages.append(
                    (
                        piece_to_id.get(symbols[0], 0),
                        piece_to_id.get(symbols[-1], 0),
                        score,
                    )
                )
            unfinished[piece_id] = len(symbols) > 1
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in scores and right in scores:
                    pair_scores[
                        piece_to_id[left] << _PAIR_SHIFT | piece_to_id[right]
                    ] = scores[piece]
        columns = (*zip(*stages), *zip(*sorted(pair_scores.items())))
        return cls(first_stages, *map(np.array, columns), unfinished)

    def keeps_border(self, left_id: int, right_id: int) -> bool:
        """Return whether both pieces finish merging without any merge across their boundary."""
        left = self.first_stages[left_id]
        right = self.first_stages[right_id]
        while True:
            pair = self.right_edges[left] << _PAIR_SHIFT | self.left_edges[right]
            index = bisect_left(self.pairs, pair)
            cross_score = self.pair_scores[index]
            left_score = self.next_scores[left]
            right_score = self.next_scores[right]
            if self.pairs[index] == pair and left_score < cross_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            left, right = (
                (left + 1, right) if left_score >= right_score else (left, right + 1)
            )

    def keeps_borders(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorized version of :meth:`keeps_border`. Each distinct pair is evaluated once."""
        unique_pairs, inverse = np.unique(
            left_ids.astype(np.int64) << _PAIR_SHIFT | right_ids, return_inverse=True
        )
        is_valid = np.ones(len(unique_pairs), bool)
        pending = np.arange(len(unique_pairs))
        left, right = (
            self.first_stages[piece_ids]
            for piece_ids in np.divmod(unique_pairs, 1 << _PAIR_SHIFT)
        )
        while len(pending):
            pairs = self.right_edges[left] << _PAIR_SHIFT | self.left_edges[right]
            indices = np.searchsorted(self.pairs, pairs)
            cross_score = self.pair_scores[indices]
            left_score = self.next_scores[left]
            right_score = self.next_scores[right]
            merges_across = (
                (self.pairs[indices] == pairs)
                & (cross_score > left_score)
                & (cross_score >= right_score)
            )
            is_valid[pending[merges_across]] = False
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -inf)
            left_first = left_score >= right_score
            pending = pending[is_active]
            left = (left + left_first)[is_active]
            right = (right + ~left_first)[is_active]
        return is_valid[inverse]


def _iter_merge_steps(
    piece: str, scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the symbols before each merge with that merge's score, then the final symbols with ``-inf``."""
    symbols = list(piece)
    while True:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-inf)
        yield symbols, best_score
        if best_score == -inf:
            return
        index = pair_scores.index(best_score)
        symbols = [
            *symbols[:index],
            symbols[index] + symbols[index + 1],
            *symbols[index + 2 :],
        ]
