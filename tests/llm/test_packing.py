import random
from collections import defaultdict

import pytest

from tests.llm.corpus import SAMPLE_SCALE, with_conflicting_columns
from tests.support import assert_rows_equal, get_dataset_path
from tillstar.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    fill_sequences,
    pack_sequences,
)
from tillstar.llm.queries import document_tokens, packed_documents
from tillstar.session import create_local_df

TOKEN_COUNTS_SCHEMA = "doc_id long, n_tokens long"


def assert_tightly_packed(placements: list, doc_lengths: dict[int, int]) -> None:
    tokens_per_sequence = defaultdict(int)
    tokens_per_doc = defaultdict(int)
    capacities = {}
    for placement in sorted(placements, key=lambda placement: placement.offset):
        assert placement.offset == tokens_per_sequence[placement.sequence_id]
        assert placement.capacity == capacities.setdefault(
            placement.sequence_id, placement.capacity
        )
        tokens_per_sequence[placement.sequence_id] += placement.n_tokens
    for placement in sorted(placements, key=lambda placement: placement.start):
        assert (
            placement.start == tokens_per_doc[placement.doc_id]
            and placement.start % max(SEQUENCE_LENGTHS) == 0
        )
        tokens_per_doc[placement.doc_id] += placement.n_tokens
    assert tokens_per_doc == doc_lengths
    assert capacities == {
        sequence_id: min(size for size in SEQUENCE_LENGTHS if size >= n_tokens)
        for sequence_id, n_tokens in tokens_per_sequence.items()
    }
    assert (
        sum(tokens_per_sequence.values()) >= 0.99 * sum(capacities.values())
        and len(set(capacities.values())) > 1
    )


def test_best_fit_picks_bin_with_least_remaining_capacity():
    assert pack_best_fit([7, 4, 4, 2], {10: 10}) == (
        [0, 1, 1, 1],
        [0, 0, 4, 8],
        [10, 10],
    )


def test_new_bin_uses_size_with_lowest_cost_per_token():
    assert pack_best_fit([5, 5, 5], {6: 6, 16: 16})[2] == [16]
    assert pack_best_fit([6, 6, 6], {6: 6, 16: 16})[2] == [6, 6, 6]
    assert pack_best_fit([5, 5, 5], {6: 6, 16: 30})[2] == [6, 6, 6]


def test_bin_shrinks_when_expected_items_are_packed_elsewhere():
    assert pack_best_fit([13, 5, 3], {6: 6, 8: 8, 16: 16}) == (
        [0, 1, 0],
        [0, 0, 13],
        [16, 6],
    )


def test_packs_all_tokens_of_sample_corpus(spark):
    doc_lengths = dict(
        document_tokens(spark, get_dataset_path(SAMPLE_SCALE))
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert_tightly_packed(
        packed_documents(spark, get_dataset_path(SAMPLE_SCALE)).collect(), doc_lengths
    )


def test_packing_is_independent_of_partitioning_with_many_shards_and_tied_lengths(
    spark,
):
    rng = random.Random(0)
    doc_lengths = {
        n: 700 if n % 3 == 0 else 1 + int(rng.lognormvariate(6.3, 1.2))
        for n in range(20_000)
    } | {-1: 10**7}
    df = create_local_df(spark, doc_lengths.items(), TOKEN_COUNTS_SCHEMA)
    placements = pack_sequences(df).collect()
    assert_tightly_packed(placements, doc_lengths)
    assert_rows_equal(pack_sequences(df.repartition(3)), placements)


def test_packs_and_fills_sequences_for_edge_case_rows(spark):
    rows = [(1, 10), (1, 10), (2, 1), (3, None), (4, 0), (5, -2), (None, 3)]
    placements_df = pack_sequences(
        with_conflicting_columns(
            create_local_df(spark, rows, TOKEN_COUNTS_SCHEMA), "start", "shard"
        ),
        [4, 8],
    )
    expected_placements = [(1, 0, 8, 0, 8, 0), (1, 8, 2, 1, 4, 0), (2, 0, 1, 1, 4, 2)]
    assert_rows_equal(
        placements_df,
        expected_placements
        + [(doc_id, None, 0, None, None, None) for doc_id in (3, 4, 5, None)],
    )
    token_rows = [(1, list(range(10)))] * 2 + [(2, [77]), (3, None)]
    tokens_df = create_local_df(spark, token_rows, "doc_id long, token_ids array<int>")
    expected_sequences = [
        (0, list(range(8)), [1], [0]),
        (1, [8, 9, 77, -1], [1, 2], [0, 2]),
    ]
    assert_rows_equal(
        fill_sequences(placements_df, tokens_df, padding_id=-1), expected_sequences
    )


def test_accepts_empty_input_and_rejects_empty_sequence_lengths(spark):
    assert (
        pack_sequences(create_local_df(spark, [], TOKEN_COUNTS_SCHEMA)).collect() == []
    )
    with pytest.raises(ValueError):
        pack_sequences(create_local_df(spark, [], TOKEN_COUNTS_SCHEMA), [])
