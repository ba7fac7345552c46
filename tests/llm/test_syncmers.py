import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    replace_random_words,
    generate_words,
    uses_python_worker,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillstar.llm.syncmers import (
    find_aligned_matches,
    extract_anchors,
    fingerprint,
    fingerprint_text,
    jaccard_similarity,
)
from tillstar.session import create_local_df


def collect_anchors(spark, words: list[str], *sizes: int) -> list[tuple[int, int]]:
    anchors = (
        create_texts_df(spark, [(0, " ".join(words))])
        .select(extract_anchors(F.col("text"), *sizes))
        .first()[0]
    )
    return list(map(tuple, anchors))


@pytest.mark.parametrize("k, s", [(7, 2), (8, 3), (5, 1), (3, 2)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    words = [word[:2] for word in generate_words(k, 400)]
    smers_df = create_local_df(
        spark,
        [(words[i : i + s],) for i in range(len(words) - s + 1)],
        "run array<string>",
    )
    smer_hashes = [
        hash_value for (hash_value,) in smers_df.select(F.xxhash64("run")).collect()
    ]
    starts = range(len(words) - k + 1)
    expected = [
        i
        for i in starts
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    anchors = collect_anchors(spark, words, k, s)
    assert [position for position, _ in anchors] == expected
    assert len({hash_value for _, hash_value in anchors}) == len(
        {tuple(words[i : i + k]) for i in expected}
    )


def test_anchors_cover_long_text_and_are_context_independent(spark):
    words = generate_words(1, 100_000)
    anchors = collect_anchors(spark, words)
    positions = [-1, *(position for position, _ in anchors), len(words) - 6]
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= 5
    )
    assert len(anchors) == pytest.approx(len(words) / 3, rel=0.02)
    passage_anchors = [
        (position - 500, hash_value)
        for position, hash_value in anchors
        if 500 <= position <= 600 - 7
    ]
    assert collect_anchors(spark, words[500:600]) == passage_anchors


def test_similarity_decreases_with_edits_and_handles_edge_cases(spark):
    base_words = generate_words(2, 600)
    pairs = [
        (" ".join(base_words), " ".join(replace_random_words(base_words, 1, n_edits)))
        for n_edits in (0, 3, 30, 600)
    ]
    pairs += [
        (None, ""),
        (" \n", None),
        ("", "word"),
        ("two  words", "two words"),
        ("two words", "words two"),
    ]
    fingerprints = [fingerprint(F.col(name)) for name in "ab"]
    result_df = create_local_df(spark, pairs, "a string, b string").select(
        jaccard_similarity(*fingerprints), *map(fingerprint_text, fingerprints)
    )
    rows = result_df.collect()
    similarities = [row[0] for row in rows]
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.85
        > similarities[2]
        > 0.4
        > similarities[3]
        == 0
    )
    assert similarities[4:] == [1, 1, 0, 1, 0]
    assert all((left == right) == (similarity == 1) for similarity, left, right in rows)


def test_matches_align_passage_to_its_first_document(spark):
    passage = generate_words(3, 80)
    rows = [
        (doc_id, " ".join([*generate_words(10 + doc_id, 20 + doc_id), *passage, "end"]))
        for doc_id in range(200)
    ]
    rows += [
        rows[5],
        (None, rows[0][1]),
        (300, None),
        (301, ""),
        (302, " ".join(generate_words(4, 90))),
    ]
    matches_df = find_aligned_matches(
        with_conflicting_columns(
            create_texts_df(spark, rows), "hash", "position", "first"
        )
    )
    offset = F.col("start") - F.col("source_start")
    covers_passage = (F.col("end") - F.col("start")).between(73, 81) & (
        F.col("n_anchors") < 45
    )
    assert_rows_equal(
        matches_df.select("doc_id", "source_id", offset, covers_passage),
        [(n, 0, n, True) for n in range(1, 200)],
    )
    assert not uses_python_worker(matches_df)


def test_empty_input_produces_no_matches(spark):
    assert find_aligned_matches(create_texts_df(spark, [])).collect() == []
