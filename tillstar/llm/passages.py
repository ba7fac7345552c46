"""Remove passages that already appear in an earlier document, using a count-min sketch as a prefilter.

The first pass counts all sliding word windows in the sketch. Each window is keyed by its minimizer: the minimum
hash of its n-grams of half the window length. Identical windows have identical keys, so counts are never
underestimated. Adjacent windows usually share a key, so about a dozen are shuffled as a single run.

The second pass groups only the candidate duplicate windows, by 128-bit fingerprints of all their words. A single
aggregation finds each group's first document, so even a widely shared passage does not become a hot key.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.count_min import filter_duplicate_candidates
from tillstar.llm.frames import (
    map_chunks,
    unused_column_name,
    with_computed_columns,
    left_join_lookup,
)
from tillstar.llm.words import (
    TokenizedTexts,
    mix_hash64,
    counts_to_segment_ids,
    concat_ranges,
    find_run_starts,
    rolling_hash,
)
from tillstar.operators.bloom import (
    BROADCAST_WORDS,
    build_bloom_filter,
    with_maybe_seen,
)
from tillstar.operators.joins import union_all
from tillstar.session import written

_ADDED_COLUMNS_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(documents: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove from ``text`` every window of words that also appears in a document with a smaller ``doc_id``.

    Windows are matched against the original input, without normalizing words. Each word is removed with its trailing
    whitespace, and the rest of the text is preserved. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open
    ranges of removed word indices), overwriting columns with the same names. Other columns pass through.

    Every row is returned, even if all of its text is removed. Null, empty and short texts are unchanged, and long
    texts are searched in full. Rows with a null ID are excluded from matching. Repeats within a document are kept,
    so duplicate rows, which share an ID, do not affect each other. Empty input yields empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    rows = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        _passthrough_struct(documents),
    )
    runs = written(
        _find_window_runs(
            rows.dropna(subset="doc_id").select("doc_id", "text"), window_words
        )
    )
    candidate_runs = written(
        filter_duplicate_candidates(runs, "key")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "length")).alias("runs"))
    )

    # A fixed-size Bloom filter lets most documents with no candidate windows bypass the shuffles.
    bloom = F.broadcast(build_bloom_filter(candidate_runs, ["doc_id"], BROADCAST_WORDS))
    flagged_rows = with_maybe_seen(rows, ["doc_id"], bloom, BROADCAST_WORDS)
    candidate_docs = left_join_lookup(
        flagged_rows.filter("maybe_seen"), candidate_runs, ["doc_id"]
    )
    windows = _hash_candidate_windows(
        candidate_docs.select("doc_id", "text", "runs"), window_words
    )
    first_occurrences = windows.groupBy("high", "low").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_seen_hashes = first_occurrences.groupBy("doc_id").agg(
        F.collect_list("low").alias("claimed")
    )
    annotated_rows = union_all(
        [
            left_join_lookup(candidate_docs, first_seen_hashes, ["doc_id"]),
            flagged_rows.filter("NOT maybe_seen"),
        ]
    )

    temp_col = unused_column_name(documents)
    restored_rows = annotated_rows.select(
        "others.*", F.struct("text", "runs", "claimed").alias(temp_col)
    )
    return with_computed_columns(
        restored_rows,
        F.col(temp_col),
        lambda chunk: _remove_duplicate_windows(chunk, window_words),
        _ADDED_COLUMNS_SCHEMA,
    ).drop(temp_col)


def _passthrough_struct(documents: DataFrame) -> Column:
    """Pack the input row into a struct column, with a null placeholder for ``text``."""
    return (
        F.struct(documents["*"])
        .withField("text", F.lit(None).cast("string"))
        .alias("others")
    )


def _find_window_runs(texts: DataFrame, window_words: int) -> DataFrame:
    """Return each document's maximal runs of consecutive windows that share a minimizer ``key``."""
    ngram_size = (window_words + 1) // 2

    def find_runs(chunk: pa.RecordBatch) -> tuple:
        words = TokenizedTexts(chunk["text"])
        window_counts = np.maximum(words.counts - window_words + 1, 0)
        text_indices = counts_to_segment_ids(window_counts)
        starts = concat_ranges(0, window_counts)
        minimizers = rolling_hash(
            rolling_hash(words.hashes(), ngram_size),
            window_words - ngram_size + 1,
            np.minimum,
        )
        keys = minimizers[words.offsets[text_indices] + starts]
        run_starts = find_run_starts(keys, text_indices)
        lengths = np.diff(run_starts, append=len(keys))
        return (
            chunk["doc_id"].take(text_indices[run_starts]),
            starts[run_starts],
            lengths,
            mix_hash64(keys[run_starts]).view(np.int64),
        )

    return map_chunks(texts, find_runs, "doc_id long, start int, length int, key long")


def _hash_candidate_windows(candidate_docs: DataFrame, window_words: int) -> DataFrame:
    def hash_windows(chunk: pa.RecordBatch) -> tuple:
        words = TokenizedTexts(chunk["text"])
        starts = _get_candidate_starts(words, chunk["runs"], window_words)
        doc_ids = chunk["doc_id"].take(
            np.searchsorted(words.offsets, starts, "right") - 1
        )
        return doc_ids, *(
            _compute_fingerprints(words, window_words, seed)[starts] for seed in (0, 1)
        )

    return map_chunks(candidate_docs, hash_windows, "doc_id long, low long, high long")


def _compute_fingerprints(
    words: TokenizedTexts, window_words: int, seed: int = 0
) -> np.ndarray:
    return rolling_hash(words.hashes(seed), window_words).view(np.int64)


def _get_candidate_starts(
    words: TokenizedTexts, runs: pa.ListArray, window_words: int
) -> np.ndarray:
    """Return the starting word index of every window in ``runs``, in ascending order."""
    text_indices = counts_to_segment_ids(
        pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    starts, lengths = (field.to_numpy() for field in runs.flatten().flatten())
    clipped_lengths = np.clip(
        words.counts[text_indices] - window_words + 1 - starts, 0, lengths
    )
    return np.sort(concat_ranges(words.offsets[text_indices] + starts, clipped_lengths))


def _remove_duplicate_windows(chunk: pa.StructArray, window_words: int) -> tuple:
    """Remove each document's candidate windows, except those that first occur in it (listed in ``claimed``)."""
    texts, runs, first_seen_hashes = chunk.flatten()
    words = TokenizedTexts(texts)
    starts = _get_candidate_starts(words, runs, window_words)
    fingerprints = (
        _compute_fingerprints(words, window_words)[starts] if len(starts) else starts
    )
    bounds = np.searchsorted(starts, words.offsets)
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in range(len(chunk))]
    for row in np.flatnonzero(np.diff(bounds)):
        row_slice = slice(bounds[row], bounds[row + 1])
        dup_starts = starts[row_slice][
            ~np.isin(
                fingerprints[row_slice],
                first_seen_hashes[row : row + 1].flatten().to_numpy(),
                kind="sort",
            )
        ]
        if len(dup_starts):
            gaps = np.flatnonzero(np.diff(dup_starts) > window_words)
            span_starts = dup_starts[np.append(0, gaps + 1)]
            span_ends = dup_starts[np.append(gaps, -1)] + window_words
            cleaned_texts[row] = _remove_spans(words, row, span_starts, span_ends)
            spans[row] = list(
                zip(
                    (span_starts - words.offsets[row]).tolist(),
                    (span_ends - words.offsets[row]).tolist(),
                )
            )
    removed_counts = [
        sum(end - start for start, end in row_spans) for row_spans in spans
    ]
    return (
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        words.counts,
        removed_counts,
        spans,
    )


def _remove_spans(
    words: TokenizedTexts, row: int, span_starts: np.ndarray, span_ends: np.ndarray
) -> bytes:
    text_end = words.bounds[row + 1]
    resume_offsets = [
        words.starts[end] if end < words.offsets[row + 1] else text_end
        for end in span_ends
    ]
    retained_ranges = zip(
        [words.bounds[row], *resume_offsets], [*words.starts[span_starts], text_end]
    )
    return b"".join(words.data[start:end].tobytes() for start, end in retained_ranges)
