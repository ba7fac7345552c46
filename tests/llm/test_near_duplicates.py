from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SAMPLE_SCALE,
    find_connected_components,
    replace_random_words,
    generate_words,
    read_sample_rows,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_dataset_path
from tillstar.llm import near_duplicates
from tillstar.llm.chosen_path import PASSES, Forest, to_signature_matrix
from tillstar.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillstar.llm.queries import near_duplicate_documents
from tillstar.llm.shingles import ShingleSets
from tillstar.llm.words import mix_hash64


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_groups(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = {
        doc_id: set(map(hash, shingle_set(text, shingle_size)))
        for doc_id, text in rows
        if doc_id is not None
    }

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = len(left & right) if len(left) < 2 * len(right) < 4 * len(left) else 0
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    components = find_connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if is_near_duplicate(*map(shingle_sets.get, pair))
        ],
    )
    return [
        (
            doc_id,
            len(shingle_set(text, shingle_size)),
            components.get(doc_id),
            components.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


def test_sample_corpus_groups_match_brute_force(spark):
    expected = brute_force_groups(
        read_sample_rows("documents", "doc_id", "text"), 3, Fraction(85, 100)
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_rows_equal(
        near_duplicate_documents(spark, get_dataset_path(SAMPLE_SCALE)), expected
    )


def test_edge_case_rows_threshold_ties_and_transitive_matches(spark):
    base_words = generate_words(1, 104)
    long_doc_words = generate_words(2, 150_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Two Words",
        "two\twords ",
        "two",
        "Él",
        "él",
        "a\xa0b",
        "a b",
    ]
    texts += [
        " ".join(words)
        for words in (
            base_words,
            base_words[:84],
            base_words[21:],
            long_doc_words,
            replace_random_words(long_doc_words, 3, 40),
        )
    ]
    texts += [
        " ".join(generate_words(4, 400)[start : start + 100])
        for start in range(0, 300, 8)
    ]
    rows = [
        *enumerate(texts),
        (11, texts[11]),
        (None, texts[11]),
        (None, None),
        (-(2**63), "two"),
    ]
    df = with_conflicting_columns(
        create_texts_df(spark, rows), "node", "kept", "digest", "weight", "group"
    )
    expected = brute_force_groups(rows, 5, Fraction(4, 5))
    assert [component for _, _, component, _ in expected[11:16]] == [11, 11, 13, 14, 14]
    assert_rows_equal(near_duplicate_groups(df), expected)


def test_different_texts_with_same_id_each_get_one_row(spark):
    first_text, second_text = (
        " ".join([prefix, *generate_words(seed, 104)])
        for seed, prefix in enumerate("ab")
    )
    rows = [(2, first_text), (2, second_text), (1, f"{second_text} more"), (3, "other")]
    expected = [
        (1, 102, 1, True),
        (2, 101, 1, False),
        (2, 101, 1, False),
        (3, 1, 3, True),
    ]
    assert_rows_equal(near_duplicate_groups(create_texts_df(spark, rows)), expected)


def test_clusters_near_threshold_match_brute_force_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    base_words = generate_words(5, 200)
    rows = [
        (doc_id, " ".join(replace_random_words(base_words, doc_id, 1 + doc_id % 7)))
        for doc_id in range(420)
    ]
    expected = brute_force_groups(rows, 3, Fraction(85, 100))
    assert 50 < sum(is_kept for *_, is_kept in expected) < 300
    assert_rows_equal(
        near_duplicate_groups(create_texts_df(spark, rows), 3, 0.85), expected
    )


def test_large_near_duplicate_group_has_bounded_shuffle_volume(spark, monkeypatch):
    group_sizes = []
    original_confirm = near_duplicates._confirmed

    def confirm_spy(groups_df, *args):
        group_sizes.extend(
            size for _, size in groups_df.distinct().groupBy("group").count().collect()
        )
        return original_confirm(groups_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_spy)
    base_words = generate_words(6, 200)
    rows = [
        (doc_id, " ".join(replace_random_words(base_words, doc_id, doc_id % 2)))
        for doc_id in range(12_000)
    ]
    assert_rows_equal(
        near_duplicate_groups(create_texts_df(spark, rows))
        .groupBy("component_id")
        .count(),
        [(0, 12_000)],
    )
    assert (
        sum(group_sizes) < 3 * len({text for _, text in rows})
        and max(group_sizes) < 2 * near_duplicates.BLOCK_DOCUMENTS
    )


@pytest.mark.parametrize("filter_words", [near_duplicates.BROADCAST_WORDS, 1])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(near_duplicates, "BROADCAST_WORDS", filter_words)
    retained_rows = [
        (1, "a b"),
        (3, "c"),
        (None, "a b"),
        (None, "d"),
        (None, "d"),
        (4, None),
        (5, "f"),
    ]
    duplicate_rows = [
        (1, "a b"),
        (2, "A B"),
        (4, None),
        (5, "e"),
        (5, None),
        *((doc_id, "c") for doc_id in range(10, 200)),
    ]
    df = with_conflicting_columns(
        create_texts_df(spark, duplicate_rows + retained_rows),
        "kept",
        "row",
        "maybe_seen",
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows_equal(
        deduplicated_df, [(*row, *["theirs"] * 6) for row in retained_rows]
    )


def test_empty_input(spark):
    assert near_duplicate_groups(create_texts_df(spark, [])).count() == 0


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_forest_meets_target_recall_at_max_depth_for_pairs_at_threshold(recall):
    forest = Forest.for_recall(0.8, recall)
    n_found = 0
    for seed in range(600):
        words = generate_words(seed, 100)
        shingle_sets = ShingleSets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])]), 1
        )
        signatures = to_signature_matrix(
            pa.record_batch({"signature": shingle_sets.signatures()})
        )
        roots = mix_hash64(np.arange(forest.trees, dtype=np.uint64) + 1000 * seed + 1)
        nodes = np.tile(roots, 2)
        members = np.repeat([0, 1], forest.trees)
        for _ in range(PASSES):
            nodes, members = forest.descend(nodes, members, signatures)
        n_found += (
            bool(set(nodes[members == 0]) & set(nodes[members == 1]))
            and forest.candidates(signatures)[0, 1]
        )
    assert n_found / 600 >= recall - 3 * (recall * (1 - recall) / 600) ** 0.5
