"""Text quality scoring with an additive model over language-agnostic features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.additive_model import AdditiveModel, fit_additive_model
from tillstar.llm.frames import with_computed_columns
from tillstar.llm.training import stratified_sample
from tillstar.llm.words import (
    TokenizedTexts,
    counts_to_segment_ids,
    rolling_hash,
    sum_segments,
)
from tillstar.operators.bloom import bloom_prefilter

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbols": b"#$%&*+<=>@^_`~",
    "separators": b"/\\|[]{}",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = np.array(
    [
        [*(byte in members for members in _BYTE_CLASSES.values()), True].index(True)
        for byte in range(256)
    ],
    np.uint8,
)
# The order matches the feature indices in the model's lookup tables.
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
    "finished_lines",
)
_TEXT_BITS = 24


def fit_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    sample_size: int = 20_000,
    n_interactions: int = 8,
    n_rounds: int = 60,
) -> AdditiveModel:
    """Fit a classifier for the 0/1 ``quality`` label on the full ``text`` of at most ``sample_size`` documents.

    Classes are sampled equally, then reweighted to their true proportions. Null labels and labels with no matching
    document are ignored. The model has ``n_interactions`` pairwise terms and ``n_rounds`` trees per lookup table.
    """
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )

    def with_features(sampled_df: DataFrame) -> DataFrame:
        candidates_df = bloom_prefilter(texts_df, sampled_df, ["doc_id"])
        return with_computed_columns(
            candidates_df,
            F.col("text"),
            _extract_feature_lists,
            "measures array<double>",
        ).join(sampled_df, "doc_id")

    examples_df = labels_df.select(
        F.col("doc_id").cast("long"), (F.col("quality") > 0).cast("int").alias("label")
    )
    sample, label_counts = stratified_sample(examples_df, sample_size, with_features)
    features = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    labels = sample["label"].to_numpy()
    weights = (
        np.array([label_counts.get(0, 0), label_counts.get(1, 0)])[labels]
        / np.bincount(labels)[labels]
    )
    return fit_additive_model(
        features,
        labels,
        weights * len(labels) / max(weights.sum(), 1),
        n_interactions,
        n_rounds,
    )


def score_quality(documents_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, and ``predicted`` (1 if score >= 0.5, else 0).

    Null text is scored as empty text, with all features 0. An untrained model scores 0.5. Each score depends only
    on the row's text, regardless of length, so duplicates get identical results and empty input gives empty output.
    Existing columns with the same names are overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple:
        scores = model.probabilities(extract_text_features(texts))
        return scores, (scores >= 0.5).astype(np.int32)

    return with_computed_columns(
        documents_df,
        F.col("text").cast("string"),
        score_batch,
        "score double, predicted int",
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute :data:`FEATURE_NAMES` for each text. Non-log features are fractions of its bytes, words or lines."""
    words, n_texts = TokenizedTexts(texts), len(texts)
    sizes = np.diff(words.bounds)
    n_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        counts_to_segment_ids(sizes) * n_classes + _CLASS_OF_BYTE[words.data],
        minlength=n_texts * n_classes,
    )
    hashes = words.hashes()
    text_indices = counts_to_segment_ids(words.counts)
    word_lengths = words.ends - words.starts

    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_offsets = np.union1d(words.offsets, line_starts)
    line_text_indices = text_indices[line_offsets[:-1]]
    line_counts = np.bincount(line_text_indices, minlength=n_texts)
    has_terminal_punct = np.isin(
        words.data[words.ends[line_offsets[1:] - 1] - 1], list(b'.!?"')
    )

    def ratio_per_text(indices: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=n_texts) / np.maximum(totals, 1)

    is_consecutive_repeat = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigram_mask = text_indices[2:] == text_indices[:-2]
    return np.column_stack(
        [
            class_counts.reshape(n_texts, n_classes)[:, :-1]
            / np.maximum(sizes, 1)[:, None],
            np.log1p(words.counts),
            np.log1p(
                sum_segments(word_lengths, words.offsets) / np.maximum(words.counts, 1)
            ),
            np.log1p(ratio_per_text(text_indices, line_counts)),
            ratio_per_text(text_indices[word_lengths <= 3], words.counts),
            ratio_per_text(text_indices[1:][is_consecutive_repeat], words.counts),
            ratio_per_text(
                _find_repeat_text_indices(hashes, text_indices), words.counts
            ),
            ratio_per_text(
                _find_repeat_text_indices(
                    rolling_hash(hashes, 3)[trigram_mask],
                    text_indices[2:][trigram_mask],
                ),
                words.counts,
            ),
            ratio_per_text(
                _find_repeat_text_indices(
                    sum_segments(hashes, line_offsets), line_text_indices
                ),
                line_counts,
            ),
            ratio_per_text(line_text_indices[has_terminal_punct], line_counts),
        ]
    )


def _extract_feature_lists(texts: pa.Array) -> tuple:
    return (
        pa.FixedSizeListArray.from_arrays(
            extract_text_features(texts).ravel(), len(FEATURE_NAMES)
        ),
    )


def _find_repeat_text_indices(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the text index of each hash already seen in the same text, using one sort on a (text, hash) key."""
    keys = np.sort(
        text_indices.astype(np.uint64) << (64 - _TEXT_BITS) | hashes >> _TEXT_BITS
    )
    return text_indices[1:][keys[1:] == keys[:-1]]
