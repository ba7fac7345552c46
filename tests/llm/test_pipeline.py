import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    SAMPLE_SCALE,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_dataset_path
from tillstar.llm.queries import read_corpus_table
from tillstar.session import create_local_df, written

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL, COPY, NEAR_COPY, BORROWER, JUNK, LONG = range(10**6, 10**6 + 6)


@pytest.fixture(scope="module")
def planted() -> dict[int, str]:
    """Return synthetic documents: junk, and high-quality English text with words reversed to avoid corpus overlap."""
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_sample_rows("labels", "doc_id", "quality")
        if quality
    }
    sample_rows = read_sample_rows("documents", "doc_id", "lang", "text")
    texts = {
        text
        for doc_id, lang, text in sample_rows
        if doc_id in high_quality_ids and lang == "en" and len(text) > 2500
    }
    reversed_texts = [
        "\n".join(" ".join(line.split()[::-1]) + "." for line in text.split("\n"))
        for text in sorted(texts)
    ]
    original = reversed_texts[0]
    other = reversed_texts[-1]
    return {
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"Changed {original}",
        BORROWER: f"{other}\n{' '.join(split_words(original)[100:170])}",
        JUNK: "Again " * 400,
        LONG: "\n".join(reversed_texts[5:12]),
    }


def test_each_stage_transforms_previous_stage_output(spark, planted):
    synthetic_df = create_local_df(
        spark,
        [(doc_id, text, "en", "test", len(text)) for doc_id, text in planted.items()],
        DOCUMENTS_SCHEMA,
    )
    docs_df = read_corpus_table(
        spark, get_dataset_path(SAMPLE_SCALE), "documents"
    ).unionByName(synthetic_df)
    snapshots = [{row.doc_id: row for row in docs_df.collect()}]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == synthetic_df.columns
        docs_df = written(stage(spark, docs_df, get_dataset_path(SAMPLE_SCALE)))
        snapshots.append({row.doc_id: row for row in docs_df.collect()})
    raw, quality_filtered, language_filtered, deduplicated, trimmed, packed = snapshots

    assert planted.keys() - quality_filtered.keys() == {JUNK} and len(
        quality_filtered
    ) > 0.8 * len(raw)
    assert len(language_filtered) > 0.99 * len(quality_filtered)
    assert planted.keys() & deduplicated.keys() == {ORIGINAL, BORROWER, LONG}
    assert (
        deduplicated.items()
        <= language_filtered.items()
        <= quality_filtered.items()
        <= raw.items()
    )
    assert (
        trimmed[ORIGINAL] == raw[ORIGINAL]
        and split_words(trimmed[BORROWER].text) == split_words(planted[BORROWER])[:-70]
    )
    assert all(row.n_chars == len(row.text) for row in trimmed.values())
    assert packed.keys() == trimmed.keys() == deduplicated.keys()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, planted, name, stage
):
    valid_row = (1, planted[ORIGINAL], "en", None, None)
    rows = [
        valid_row,
        valid_row,
        (None, planted[LONG] * 30, None, "s", 0),
        (2, None, "en", "s", None),
        (4, "", None, None, 0),
    ]
    rows += [(doc_id, "123 456", "en", "s", 7) for doc_id in (5, 6)] + [
        (7, "of the", "en", "s", 6),
        (None,) * 5,
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "n_words",
        "n_tokens",
        "document",
    )
    result = stage(spark, docs_df, get_dataset_path(SAMPLE_SCALE)).collect()
    assert 1 in {row.doc_id for row in result}
    if name == "language_id":
        assert {row.doc_id for row in result} == {1, 7, None}
    if name != "best_fit_packing":
        assert set(result) <= set(docs_df.collect())


def test_empty_tables_produce_no_rows(spark, tmp_path):
    for table in ("documents", "labels"):
        read_corpus_table(spark, get_dataset_path(SAMPLE_SCALE), table).filter(
            F.lit(False)
        ).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
