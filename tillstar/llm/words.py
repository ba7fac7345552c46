"""Vectorized word tokenization and hashing for batches of text, without allocating a Python object per word.

A word is a maximal run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TokenizedTexts:
    """A batch of whitespace-tokenized texts, with words indexed across the batch. Null texts have no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` spans words ``offsets[t]:offsets[t + 1]``
    and bytes ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = utf8_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte blocks."""
        block_counts = (self.ends - self.starts + 7) // 8
        block_starts = np.repeat(self.starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining_bytes = (np.repeat(self.ends, block_counts) - block_starts).astype(
            np.uint64
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[block_starts]
        trimmed_blocks = blocks << (64 - 8 * np.minimum(remaining_bytes, 8))
        salt = mix_hash64(np.array([seed + 1], np.uint64)) | 1
        return sum_segments(
            mix_hash64(trimmed_blocks + remaining_bytes * salt),
            counts_to_offsets(block_counts),
        )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs."""
    return mix_hash64(first * _GOLDEN + second)


def rolling_hash(values: np.ndarray, window_size: int, merge_fn=combine) -> np.ndarray:
    """Reduce each sliding window with ``merge_fn`` (a hash by default), doubling the covered span on each pass."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = merge_fn(values[:-step], values[step:])
        span = span + step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to a segment id for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)
