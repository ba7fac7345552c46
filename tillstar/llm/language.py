"""Language identification with a byte-level bidirectional RNN (based on Kocmi and Bojar, 2017).

Each text is processed in full, in consecutive windows of the length used in training. The network predicts
language probabilities for every byte, and these are mean-pooled per document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import with_computed_columns
from tillstar.llm.gru import PADDING, Network, predict_position_probabilities, train
from tillstar.llm.training import stratified_sample
from tillstar.llm.words import counts_to_segment_ids, concat_ranges, utf8_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 64
_EXCERPTS_PER_DOCUMENT = 8
_WINDOWS_PER_BATCH = 768
_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """A trained network and its language labels in class order. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: Network | None = None


def fit_language_model(
    documents: DataFrame,
    sample_size: int = 8000,
    hidden_units: int = 12,
    steps: int = 300,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using eight windows each from up to ``sample_size`` documents.

    Rows with no language label or no letters are ignored. More languages need more ``hidden_units`` and ``steps``.
    """
    examples = documents.select(
        "doc_id",
        F.col("text").cast("string"),
        F.col("lang").cast("string").alias("label"),
    )
    sample, _ = stratified_sample(examples, sample_size, _with_excerpts)
    if not len(sample):
        return LanguageModel()
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    windows, excerpt_indices = _split_into_windows(
        sample["excerpts"].combine_chunks().flatten()
    )
    network = train(
        windows.T,
        labels[excerpt_indices // _EXCERPTS_PER_DOCUMENT],
        hidden_units,
        steps,
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and ``score``, its pooled probability.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model is
    untrained. Ties go to the language that sorts first. Each prediction depends only on the row's text, regardless
    of length, so duplicate rows get the same result and empty input yields empty output. Existing columns with the
    same names are overwritten.
    """
    language_codes = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> tuple:
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if model.languages and has_letter.any():
            probabilities = pooled_probabilities(
                model.network, texts.filter(has_letter)
            )
            predictions[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return language_codes[predictions], scores

    return with_computed_columns(
        documents,
        F.col("text").cast("string"),
        predict_batch,
        "lang_pred string, score double",
    )


def pooled_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Return the class probabilities of each non-empty text, averaged over its bytes."""
    windows, text_indices = _split_into_windows(texts)
    window_sums = [
        predict_position_probabilities(
            network, windows[start : start + _WINDOWS_PER_BATCH].T
        ).sum(axis=1)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH)
    ]
    totals = np.stack(
        [
            np.bincount(text_indices, weights)
            for weights in np.concatenate(window_sums, axis=1)
        ],
        axis=1,
    )
    return totals / totals.sum(axis=1, keepdims=True)


def _with_excerpts(examples: DataFrame) -> DataFrame:
    """Drop texts with no letters and add ``excerpts``, byte windows sampled at hash-based offsets."""
    text_bytes = F.col("text").cast("binary")
    num_offsets = F.greatest(F.length(text_bytes) - WINDOW_BYTES + 1, F.lit(1))
    starts = [
        F.pmod(F.hash("text", F.lit(seed)), num_offsets) + 1
        for seed in range(_EXCERPTS_PER_DOCUMENT)
    ]
    excerpts = F.array(
        *[F.substring(text_bytes, start, WINDOW_BYTES) for start in starts]
    )
    return examples.filter(F.col("text").rlike(_LETTER)).withColumn(
        "excerpts", excerpts
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (window, time) byte matrix and each window's text index. The last window of each text is padded."""
    text_bytes, byte_offsets = utf8_bytes(texts)
    window_counts = -(-np.diff(byte_offsets) // WINDOW_BYTES)
    text_indices = counts_to_segment_ids(window_counts)
    remaining_bytes = np.diff(byte_offsets)[
        text_indices
    ] - WINDOW_BYTES * concat_ranges(0, window_counts)
    windows = np.full((len(text_indices), WINDOW_BYTES), PADDING, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = text_bytes
    return windows, text_indices
