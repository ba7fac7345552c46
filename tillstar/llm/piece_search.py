"""Viterbi segmentation of byte strings into scored pieces, using an Aho-Corasick automaton.

After each byte, the automaton's state and output links identify exactly the pieces ending at that offset. Each
candidate's score is its piece score plus the best score at its start offset, so a single pass finds the optimal
segmentation. Strings are processed as a vectorized batch, one byte per step; the longest few finish in a scalar loop.

With a BPE vocabulary, a candidate is valid only if it can follow the best piece ending at its start offset, as
determined by :mod:`tillstar.llm.merge_order`. The result is then identical to applying the BPE merges.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np

from tillstar.llm.merge_order import MergeOrder
from tillstar.llm.words import find_run_starts

# With this many strings or fewer, a scalar loop is faster than a vectorized step.
FEW_STRINGS = 32
_BORDER_CACHE_SIZE = 2**16


class PieceAutomaton:
    """Aho-Corasick automaton over ``pieces``, which maps bytes to (id, score) and must include every single byte.

    Each state is a piece prefix; state 0 is the empty prefix. The transition table ``moves`` has failure links
    precomputed and needs 256 entries per state, about 30 MB for 32,000 pieces. Pass ``merge_scores`` for BPE models.
    """

    def __init__(
        self,
        pieces: Mapping[bytes, tuple[int, float]],
        merge_scores: Mapping[str, float] | None = None,
    ):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        self.lengths = np.array([len(prefix) for prefix in states])
        self.ids, self.scores = map(
            np.array, zip(*(pieces.get(prefix, (0, 0.0)) for prefix in states))
        )
        is_piece = np.array([prefix in pieces for prefix in states])
        parents = np.array([states[prefix[:-1]] for prefix in states])
        last_bytes = np.array([prefix[-1] if prefix else 0 for prefix in states])

        self.moves = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        # Per state, the longest piece matching a suffix and the longest matching a proper suffix; 0 if none.
        self.longest, self.output_links = np.zeros((2, len(states)), np.intp)
        failure_links = np.zeros(len(states), np.intp)
        for start, end in pairwise([*find_run_starts(self.lengths)[1:], len(states)]):
            level = np.arange(start, end)
            failure_links[level] = self.moves[
                failure_links[parents[level]], last_bytes[level]
            ]
            self.moves[parents[level], last_bytes[level]] = level
            self.moves[level] = self.moves[failure_links[level]]
            self.output_links[level] = self.longest[failure_links[level]]
            self.longest[level] = np.where(
                is_piece[level], level, self.output_links[level]
            )

        # Byte pairs that occur within some piece. Any other pair is a boundary in every segmentation.
        self.adjacent = np.zeros((256, 256), bool)
        self.adjacent[
            last_bytes[parents][self.lengths > 1], last_bytes[self.lengths > 1]
        ] = True

        self.merge_tables = ()
        if merge_scores:
            merge_order = MergeOrder.of(merge_scores, states)
            self.merge_tables, self.scores = tuple(merge_order), np.where(
                merge_order.unfinished, -inf, self.scores
            )

    def tables(self) -> dict[str, np.ndarray | tuple]:
        """Return the automaton as plain arrays that executors can unpickle without this package."""
        return vars(self)

    @classmethod
    def from_tables(cls, tables: Mapping[str, np.ndarray | tuple]) -> "PieceAutomaton":
        """Rebuild an automaton from the output of :meth:`tables`."""
        automaton = cls.__new__(cls)
        vars(automaton).update(tables)
        return automaton

    def best_splits(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Optimally segment each non-empty string in ``data``, returning flat token ids and per-string offsets.

        Ties are broken in favor of the longer final piece.
        """
        backpointers = self._winners(data, bounds)
        is_end = np.zeros(len(data) + 1, bool)
        starts, ends = bounds[:-1], bounds[1:]
        while len(ends):
            is_end[ends] = True
            ends = ends - self.lengths[backpointers[ends]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        ends = np.flatnonzero(is_end)
        return self.ids[backpointers[ends]], np.searchsorted(ends, bounds, "right")

    def _winners(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return Viterbi backpointers: the state of the last piece in the best segmentation ending at each offset."""
        sizes = np.diff(bounds)
        lanes = np.argsort(-sizes, kind="stable")
        starts = bounds[lanes]
        states = np.zeros(len(lanes), np.intp)
        # Each string needs one score per byte, plus an initial score of 0.
        best_scores = np.zeros(len(data) + len(lanes))
        score_offsets = starts + lanes
        backpointers = np.zeros(len(data) + 1, np.int32)
        merge_order = self.merge_tables and MergeOrder(*self.merge_tables)
        for step, n_active in enumerate(
            len(lanes) - np.cumsum(np.bincount(sizes))[:-1], 1
        ):
            if n_active <= FEW_STRINGS:
                for lane, state in zip(lanes[:n_active], states.tolist()):
                    start, end = bounds[lane : lane + 2]
                    self._finish(
                        data[start:end],
                        step,
                        state,
                        best_scores[start + lane :],
                        backpointers[start:],
                    )
                break
            ends = starts[:n_active] + step
            slots = score_offsets[:n_active] + step
            states = self.moves[states[:n_active], data[ends - 1]]
            best_piece = np.zeros(n_active, np.intp)
            score = np.full(n_active, -inf)
            lane = np.arange(n_active)
            piece = self.longest[states]
            while len(matched := np.flatnonzero(piece)):
                lane, piece = lane[matched], piece[matched]
                candidate_score = (
                    best_scores[slots[lane] - self.lengths[piece]] + self.scores[piece]
                )
                improved = np.flatnonzero(candidate_score > score[lane])
                if merge_order:
                    lengths = self.lengths[piece[improved]]
                    prev_pieces = np.where(
                        lengths < step, backpointers[ends[lane[improved]] - lengths], 0
                    )
                    improved = improved[
                        merge_order.keeps_borders(prev_pieces, piece[improved])
                    ]
                score[lane[improved]], best_piece[lane[improved]] = (
                    candidate_score[improved],
                    piece[improved],
                )
                piece = self.output_links[piece]
            best_scores[slots], backpointers[ends] = score, best_piece
        return backpointers

    def _finish(
        self,
        string: np.ndarray,
        step: int,
        state: int,
        best_scores: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        """Run one string's remaining steps, updating ``best_scores`` and ``backpointers`` by offset in that string."""
        (
            transitions,
            longest,
            output_links,
            lengths,
            scores,
            best_scores,
            backpointers,
        ) = map(
            memoryview,
            (
                self.moves,
                self.longest,
                self.output_links,
                self.lengths,
                self.scores,
                best_scores,
                backpointers,
            ),
        )
        merge_order = self.merge_tables and MergeOrder(
            *map(memoryview, self.merge_tables)
        )
        is_valid_boundary = merge_order and lru_cache(_BORDER_CACHE_SIZE)(
            merge_order.keeps_border
        )
        for end, byte in enumerate(string[step - 1 :].tobytes(), step):
            state = transitions[state, byte]
            best_piece, score, piece = 0, -inf, longest[state]
            while piece:
                start = end - lengths[piece]
                candidate_score = best_scores[start] + scores[piece]
                if candidate_score > score and (
                    not merge_order
                    or not start
                    or is_valid_boundary(backpointers[start], piece)
                ):
                    score, best_piece = candidate_score, piece
                piece = output_links[piece]
            best_scores[end], backpointers[end] = score, best_piece
