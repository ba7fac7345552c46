import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    SAMPLE_SCALE,
    read_sample_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import get_dataset_path
from tillstar.llm import piece_search
from tillstar.llm.piece_search import PieceAutomaton
from tillstar.llm.pieces import (
    Vocabulary,
    count_tokens,
    decode_tokens,
    encode_and_verify,
    encode_texts,
)
from tillstar.llm.queries import PIECE_MODEL, load_corpus_vocabulary, document_tokens
from tillstar.llm.words import utf8_bytes
from tillstar.session import create_local_df

# Appending these bytes to a serialized SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory) -> str:
    """Write a unigram model with the same pieces, rescoring spaces to avoid float32 precision loss in SentencePiece."""
    model_bytes = Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()
    path = tmp_path_factory.mktemp("model") / "m"
    path.write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -32_000))
        + UNIGRAM_MODEL_OVERRIDE
    )
    return str(path)


@pytest.fixture(scope="module")
def unigram(unigram_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=unigram_file)


@pytest.fixture(scope="module")
def byte_pair() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def apply_bpe_merges(text: str, merge_scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while positions := [
        pos
        for pos in range(len(symbols) - 1)
        if "".join(symbols[pos : pos + 2]) in merge_scores
    ]:
        pos = max(
            positions, key=lambda pos: merge_scores["".join(symbols[pos : pos + 2])]
        )
        symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
    return symbols


def reference_encode(text: str, vocabulary: Vocabulary) -> list[int]:
    if not vocabulary.merge_scores:
        return brute_force_encode(text.encode(), vocabulary.pieces)
    symbols = [
        symbol.encode() for symbol in apply_bpe_merges(text, vocabulary.merge_scores)
    ]
    piece_groups = [
        [symbol] if symbol in vocabulary.pieces else [bytes([byte]) for byte in symbol]
        for symbol in symbols
    ]
    return [vocabulary.pieces[piece][0] for group in piece_groups for piece in group]


def brute_force_encode(
    text: bytes, pieces: dict[bytes, tuple[int, float]]
) -> list[int]:
    best_paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (best_paths[start], pieces[text[start:end]])
            for start in range(end)
            if text[start:end] in pieces
        ]
        (prefix_score, prefix_ids), (piece_id, piece_score) = max(
            candidates, key=lambda candidate: candidate[0][0] + candidate[1][1]
        )
        best_paths.append((prefix_score + piece_score, [*prefix_ids, piece_id]))
    return best_paths[-1][1]


@pytest.mark.parametrize("few", [0, piece_search.FEW_STRINGS, 200])
@pytest.mark.parametrize("seed", range(8))
def test_automaton_finds_best_segmentation_with_overlapping_and_tied_pieces(
    monkeypatch, seed, few
):
    monkeypatch.setattr(piece_search, "FEW_STRINGS", few)
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes(rng.choices(b"ab\0", k=n % 5 + 2)) for n in range(40)
    ]
    pieces = {
        token: (token_id, -rng.randrange(1, 5)) for token_id, token in enumerate(tokens)
    }
    texts = [bytes(rng.choices(b"aab\0c", k=rng.randrange(1, 40))) for _ in range(200)]
    token_ids, offsets = PieceAutomaton(pieces).best_splits(
        *utf8_bytes(pa.array(texts))
    )
    assert pa.LargeListArray.from_arrays(offsets, token_ids).to_pylist() == [
        brute_force_encode(text, pieces) for text in texts
    ]


@pytest.mark.parametrize("few", [0, piece_search.FEW_STRINGS, 200])
@pytest.mark.parametrize("seed", range(8))
def test_automaton_matches_bpe_with_tied_and_unordered_merges(monkeypatch, seed, few):
    monkeypatch.setattr(piece_search, "FEW_STRINGS", few)
    rng = random.Random(seed)
    tokens = [*"abc", *("".join(rng.choices("aabc", k=n % 4 + 2)) for n in range(120))]
    merge_scores = {token: -rng.randrange(2 + 3 * seed) for token in tokens}
    pieces = {bytes([byte]): (-1, -1.0) for byte in range(256)}
    pieces |= {token.encode(): (tokens.index(token), 0.0) for token in tokens}
    texts = [
        "".join(rng.choices("aaaabbcc?", k=rng.randrange(1, 60))) for _ in range(200)
    ]
    token_ids, offsets = PieceAutomaton(pieces, merge_scores).best_splits(
        *utf8_bytes(pa.array(texts))
    )
    expected = [
        [pieces[symbol.encode()][0] for symbol in apply_bpe_merges(text, merge_scores)]
        for text in texts
    ]
    assert pa.LargeListArray.from_arrays(offsets, token_ids).to_pylist() == expected


def test_bpe_encoding_matches_sentencepiece_on_repeated_chars_and_random_pieces(
    spark, vocabulary, byte_pair
):
    rng = random.Random(0)
    fragments = [*vocabulary.merge_scores, *"🦩\n\t" * 300]
    texts = [f"{char * length}x" for char in " -=.aé\n" for length in range(70)] + list(
        vocabulary.merge_scores
    )
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    texts += [" " * 5000, "".join(rng.choices("aeinrst", k=50_000))]
    encoded_rows = encode_texts(
        create_texts_df(spark, enumerate(texts)), vocabulary
    ).collect()
    assert [row.token_ids for row in encoded_rows] == byte_pair.encode(texts)


def test_unigram_encoding_matches_sentencepiece_on_sample_lines(
    spark, unigram_file, unigram
):
    lines = [
        line
        for (text,) in read_sample_rows("documents", "text")
        for line in text.split("\n")
    ] + ["漢字 🦩  x"]
    encoded_rows = encode_texts(
        create_texts_df(spark, enumerate(lines)), load_corpus_vocabulary(unigram_file)
    ).collect()
    assert [row.token_ids for row in encoded_rows] == unigram.encode(lines)


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, unigram, byte_pair):
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    result = document_tokens(spark, get_dataset_path(SAMPLE_SCALE)).collect()
    assert {row.doc_id: unigram.decode(row.token_ids) for row in result} == texts
    assert {row.doc_id: row.token_ids for row in result} == {
        doc_id: byte_pair.encode(texts[doc_id]) for doc_id in texts
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in result)


@pytest.mark.parametrize("as_unigram", [False, True])
def test_edge_case_texts_round_trip(spark, unigram_file, as_unigram):
    vocabulary = load_corpus_vocabulary(unigram_file if as_unigram else None)
    short_texts = [
        " ",
        "  two  spaces ",
        "\r\n\t\0",
        "a▁b",
        "<s></s><0x41>",
        "🦩 é́ 漢字 \U0010ffff",
        "same",
        "same",
    ]
    texts = [*short_texts, None, "", "long text, " * 200_000, "a" * 1_000_000]
    df = with_conflicting_columns(
        create_texts_df(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result = decode_tokens(
        encode_texts(count_tokens(df, vocabulary), vocabulary), vocabulary
    ).collect()
    assert [row.decoded for row in result] == texts and result[0]["_added"] == "theirs"
    assert [row.token_ids for row in result[:10]] == [
        *(reference_encode(f" {text}", vocabulary) for text in short_texts),
        None,
        [],
    ]
    assert all(row.n_tokens == len(row.token_ids or []) for row in result)


def test_encode_and_verify_flags_round_trip_failures(spark, vocabulary):
    vocab_without_tab = vocabulary._replace(
        pieces=vocabulary.pieces | {b"\t": (vocabulary.unknown_id, -1.0)}
    )
    df = with_conflicting_columns(
        create_texts_df(spark, enumerate(["a b", "a b", "a\tb", "", None])),
        "token_ids",
        "round_trip",
    )
    verified_rows = encode_and_verify(df, vocab_without_tab).collect()
    assert [row.round_trip for row in verified_rows] == [True, True, False, True, True]
    assert [row.token_ids for row in verified_rows] == [
        row.token_ids for row in encode_texts(df, vocab_without_tab).collect()
    ]
    assert encode_and_verify(df.limit(0), vocabulary).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, vocabulary, unigram):
    word_id = unigram.piece_to_id("▁word")
    invalid_byte_id = unigram.piece_to_id("<0xFF>")
    sequences = [
        [unigram.bos_id(), word_id, unigram.eos_id()],
        [word_id, None],
        [word_id, -1],
        [word_id, 10**6],
        [invalid_byte_id],
    ]
    decoded_df = decode_tokens(
        create_local_df(
            spark, [(token_ids,) for token_ids in sequences], "token_ids array<long>"
        ),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "word",
        *["word ⁇ "] * 3,
        "�",
    ]


def test_empty_input_and_null_or_empty_text(spark, vocabulary):
    for rows in ([], [(1, None)], [(1, "")]):
        decoded_df = decode_tokens(
            encode_texts(create_texts_df(spark, rows), vocabulary), vocabulary
        )
        assert [(row.doc_id, row.decoded) for row in decoded_df.collect()] == rows
