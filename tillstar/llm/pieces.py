"""Encode text to SentencePiece token ids and decode it back.

Unigram models use the segmentation with the highest total piece score; BPE models use the one produced by their
merges. Text is not normalized, a literal space marker (U+2581) is not treated as a space, and user-defined symbols
take no precedence. The round trip is therefore lossless for any vocabulary with byte fallback.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstar.llm.frames import with_computed_columns
from tillstar.llm.piece_search import PieceAutomaton
from tillstar.llm.words import counts_to_offsets, concat_ranges, utf8_bytes

# SentencePiece's space marker, unknown-token text, and unknown-token penalty relative to the lowest piece score.
_SPACE_SIGN = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_CONTINUATION_BYTES = range(0x80, 0xC0)
_NO_ID = -1
# Use large chunks: words repeat often, and each distinct word is tokenized only once per chunk.
_CHUNK_BYTES = 4 * 2**20


class Vocabulary(NamedTuple):
    """Tokenizer vocabulary: ``pieces`` maps matchable byte strings to (id, score); ``surfaces`` maps ids to bytes.

    BPE scores are merge priorities and are not additive. They are stored in ``merge_scores``, and only unknown
    characters then have a nonzero score in ``pieces``.
    """

    pieces: dict[bytes, tuple[int, float]]
    surfaces: list[bytes]
    unknown_id: int
    leading_space: bool
    merge_scores: dict[str, float] | None = None


def read_vocabulary(model_file: str) -> Vocabulary:
    """Load pieces and scores from a SentencePiece model file on the driver."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces, surfaces, byte_ids = {}, [], {}
    for token_id in range(len(model)):
        token = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            surfaces.append(bytes.fromhex(token[3:5]))
            byte_ids[surfaces[-1][0]] = token_id
        elif model.is_control(token_id) or model.is_unknown(token_id):
            surfaces.append(
                _UNKNOWN_TEXT.encode() if model.is_unknown(token_id) else b""
            )
        else:
            surfaces.append(token.replace(_SPACE_SIGN, " ").encode())
            if not model.is_unused(token_id):
                pieces[surfaces[-1]] = token_id, model.get_score(token_id)

    merge_scores = None
    if not _is_unigram(model):
        merge_scores = {piece.decode(): score for piece, (_, score) in pieces.items()}
        pieces = {piece: (token_id, 0.0) for piece, (token_id, _) in pieces.items()}

    # Penalize each unknown character only once, on its leading byte.
    penalty = min(score for _, score in pieces.values()) - _UNKNOWN_PENALTY
    for byte in range(256):
        fallback_id, score = (
            (_NO_ID, 0.0) if byte in _CONTINUATION_BYTES else (model.unk_id(), penalty)
        )
        pieces.setdefault(bytes([byte]), (byte_ids.get(byte, fallback_id), score))
    return Vocabulary(
        pieces,
        surfaces,
        model.unk_id(),
        model.normalize("a").startswith(_SPACE_SIGN),
        merge_scores,
    )


def encode_texts(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column. Null text yields null; empty text yields an empty array.

    Out-of-vocabulary characters fall back to byte pieces, or to a single unknown id if there are none. Ties go to
    the segmentation with the longer final piece, or to the leftmost BPE merge. Rows are encoded independently, so
    duplicates get identical results and empty input gives empty output. Overwrites any existing ``token_ids``.
    """
    encode = _make_encoder(documents_df.sparkSession, vocabulary)
    text = F.col("text").cast("string")
    return with_computed_columns(
        documents_df,
        text,
        lambda texts: (encode(texts),),
        "token_ids array<int>",
        _CHUNK_BYTES,
    )


def encode_and_verify(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like :func:`encode_texts`, but also add ``round_trip``: true if decoding restores the text or it is null.

    Encoding and decoding share one Python worker, which uses less memory than a separate :func:`decode_tokens` step.
    """
    encode = _make_encoder(documents_df.sparkSession, vocabulary)
    decode = _make_decoder(vocabulary)

    def verify_round_trip(texts: pa.Array) -> tuple:
        token_lists = encode(texts)
        return token_lists, pc.equal(decode(token_lists), texts).fill_null(True)

    output_schema = "token_ids array<int>, round_trip boolean"
    return with_computed_columns(
        documents_df,
        F.col("text").cast("string"),
        verify_round_trip,
        output_schema,
        _CHUNK_BYTES,
    )


def count_tokens(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens :func:`encode_texts` would produce, or 0 for null text."""
    automaton_bc = _broadcast_automaton(documents_df.sparkSession, vocabulary)
    leading_space = vocabulary.leading_space

    def count_batch(texts: pa.Array) -> tuple:
        _, _, counts, text_offsets = _tokenize_segments(
            automaton_bc, texts, leading_space
        )
        return (np.diff(counts_to_offsets(counts)[text_offsets]),)

    return with_computed_columns(
        documents_df,
        F.col("text").cast("string"),
        count_batch,
        "n_tokens long",
        _CHUNK_BYTES,
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null arrays yield null; empty arrays yield an empty string.

    Control ids are skipped, null and unknown ids decode to the unknown-token text, and invalid UTF-8 is replaced
    with U+FFFD. Overwrites any existing ``decoded`` column.
    """
    decode = _make_decoder(vocabulary)
    return with_computed_columns(
        df,
        F.col("token_ids").cast("array<int>"),
        lambda batch: (decode(batch),),
        "decoded string",
    )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Probe for n-best encoding, which only unigram models support; SentencePiece does not expose the model type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _broadcast_automaton(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the automaton to avoid copying it in every task closure. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(
        PieceAutomaton(vocabulary.pieces, vocabulary.merge_scores).tables()
    )


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.ListArray]:
    automaton_bc = _broadcast_automaton(spark, vocabulary)
    leading_space = vocabulary.leading_space

    def encode(texts: pa.Array) -> pa.ListArray:
        ids, starts, counts, text_offsets = _tokenize_segments(
            automaton_bc, texts, leading_space
        )
        offsets = counts_to_offsets(counts)[text_offsets].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, ids[concat_ranges(starts, counts)], mask=texts.is_null()
        )

    return encode


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
    unknown_id = vocabulary.unknown_id
    prefix = b" " * vocabulary.leading_space

    def decode(token_lists: pa.ListArray) -> pa.Array:
        ids = token_lists.flatten().fill_null(unknown_id).to_numpy()
        data, bounds = utf8_bytes(
            surfaces.take(np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id))
        )
        split_offsets = bounds[
            counts_to_offsets(
                pc.list_value_length(token_lists).fill_null(0).to_numpy()
            )[1:-1]
        ]
        texts = [
            part.tobytes().removeprefix(prefix).decode(errors="replace")
            for part in np.split(data, split_offsets)
        ]
        return pc.if_else(token_lists.is_valid(), texts, None)

    return decode


def _tokenize_segments(
    automaton_bc: Broadcast, texts: pa.Array, leading_space: bool
) -> tuple[np.ndarray, ...]:
    """Split texts at boundaries no piece can span (at least between words) and tokenize each distinct segment once.

    Returns the flat token ids, each segment's start index and token count, and the per-text segment offsets.
    """
    automaton = PieceAutomaton.from_tables(automaton_bc.value)
    data, bounds = utf8_bytes(texts)
    if leading_space:
        non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][non_empty], ord(" "))
        bounds = bounds + counts_to_offsets(non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~automaton.adjacent[data[:-1], data[1:]]
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(segment_bounds), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(segment_bounds) - 1, buffers
    ).dictionary_encode()

    ids, offsets = automaton.best_splits(*utf8_bytes(segments.dictionary))
    offsets = counts_to_offsets(ids != _NO_ID)[offsets]
    dict_indices = segments.indices.to_numpy()
    valid_ids = ids[ids != _NO_ID].astype(np.int32)
    return (
        valid_ids,
        offsets[dict_indices],
        np.diff(offsets)[dict_indices],
        np.searchsorted(segment_bounds, bounds),
    )
