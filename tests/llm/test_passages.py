import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SAMPLE_SCALE,
    generate_words,
    run_reference_query_on_sample,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_dataset_path
from tillstar.llm.count_min import filter_duplicate_candidates
from tillstar.llm.passages import remove_repeated_passages
from tillstar.llm.queries import repeated_passage_removal


def brute_force_deduplicate(rows: list[tuple], width: int) -> dict[int, list[str]]:
    """Return each document's words after removing passages that occur in an earlier document."""
    seen_windows, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(width)
        }
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen_windows.update(windows)
    return retained_words


def assert_matches_brute_force(spark, rows: list[tuple], width: int) -> None:
    expected = brute_force_deduplicate(rows, width)
    result = remove_repeated_passages(create_texts_df(spark, rows), width).collect()
    assert {row.doc_id: split_words(row.text) for row in result} == expected
    assert all(
        row.n_words - row.n_removed == len(expected[row.doc_id]) for row in result
    )


def test_sample_corpus_matches_reference_query(spark):
    expected = run_reference_query_on_sample("documents", "repeated_passage_removal")
    assert sum(expected["n_removed"].to_pylist()) > 10_000
    assert_rows_equal(
        repeated_passage_removal(spark, get_dataset_path(SAMPLE_SCALE)), expected
    )


@pytest.mark.parametrize("width", [1, 7])
def test_small_vocabulary_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    fragments = ["a ", "A\n", "ü\t ", "a-rather-long-word-indeed "]
    rows = [
        (i * 7 % 300, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for i in range(300)
    ]
    assert_matches_brute_force(spark, rows, width)


def test_frequent_passage_long_text_and_passage_shorter_than_window(spark):
    passage = generate_words(-1, 50)
    long_doc_words = generate_words(-2, 200_000)
    texts = [
        [
            *generate_words(n + 9, n % 40),
            *passage[n % 3 :],
            *generate_words(n + 9000, 20),
        ]
        for n in range(1500)
    ]
    texts += [
        long_doc_words[150_000:150_060],
        long_doc_words,
        [*long_doc_words[-55:], "end"],
    ]
    assert_matches_brute_force(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)], 50
    )


def test_edge_case_rows_preserve_whitespace_and_extra_columns(spark):
    unchanged_rows = [
        (1, "a b c  a b c\n"),
        (1, "a b c  a b c\n"),
        (None, "a b c"),
        (4, None),
        (5, ""),
        (6, " a b "),
    ]
    rows = [*unchanged_rows, (2, " x\n\na b\tc y  z"), (3, "a b c"), (3, "a b c")]
    conflicting_columns = ("runs", "claimed", "others", "maybe_seen", "N_WORDS")
    result = remove_repeated_passages(
        with_conflicting_columns(create_texts_df(spark, rows), *conflicting_columns), 3
    )
    expected = [(*row, len(split_words(row[1])), 0, "[]") for row in unchanged_rows]
    expected += [(2, " x\n\ny  z", 6, 3, "[{1, 4}]"), *[(3, "", 3, 3, "[{0, 3}]")] * 2]
    spans = F.col("removed_spans").cast("string")
    actual_df = result.select(
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        spans,
        *conflicting_columns[:4],
        "`odd.name`",
    )
    assert_rows_equal(actual_df, [(*row, *["theirs"] * 5) for row in expected])


def test_empty_input(spark):
    assert remove_repeated_passages(create_texts_df(spark, [])).collect() == []


def test_count_min_sketch_keeps_all_duplicate_keys_with_few_false_positives(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 300 == 1, row_id % 300_000)
        .otherwise(row_id)
    )
    df = spark.range(600_000, numPartitions=7).withColumn("key", F.xxhash64(key))
    is_duplicate = (row_id % 3 == 0) | (row_id % 300 == 1)
    candidate_counts = dict(
        filter_duplicate_candidates(df, "key").groupBy(is_duplicate).count().collect()
    )
    assert candidate_counts[True] == 202_000 and candidate_counts[False] < 1000
