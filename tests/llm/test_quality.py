import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SAMPLE_SCALE,
    generate_words,
    read_sample_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path
from tillstar.llm.additive_model import fit_additive_model
from tillstar.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tillstar.llm.queries import read_corpus_table, document_quality
from tillstar.llm.training import held_out
from tillstar.session import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    result_df = document_quality(spark, get_dataset_path(SAMPLE_SCALE))
    true_labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    label_pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in result_df.collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in label_pairs
                    if true_label == label
                ]
            )
            >= 0.9
        )

    flipped_label = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df, docs_df = (
        read_corpus_table(spark, get_dataset_path(SAMPLE_SCALE), name)
        for name in ("labels", "documents")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(document_quality(spark, str(tmp_path)), result_df)


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], np.ones(3000), n_pairs, 60)
        for n_pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (4,), (1, 3)]


def test_text_features_are_independent_of_other_rows_in_batch():
    text = "Go go go go!\n\nGo go go go!\nend 42"
    features = extract_text_features(pa.array(["go go", None, text, "", "42 42"]))
    assert (
        np.array_equal(features[2], extract_text_features(pa.array([text]))[0])
        and not features[[1, 3]].any()
    )
    expected = {"digits": 2 / 33, "log_words": math.log(11), "repeated_words": 0.5}
    expected |= {
        "stuttered_words": 0.2,
        "repeated_phrases": 0.2,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {
        name: features[2, FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_scores_edge_case_rows_and_long_text_with_misleading_prefix(spark):
    # Synthetic low-quality documents repeat a single word.
    rows = [
        (
            n,
            " ".join(
                generate_words(n, 30 + n) if n % 4 else generate_words(n, 1) * (30 + n)
            ),
        )
        for n in range(120)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(120)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
        (200, 1),
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, [*rows, rows[0], (None, "x"), (200, None)]),
        "label",
        "measures",
    )
    model = fit_quality_model(
        docs_df,
        with_conflicting_columns(create_local_df(spark, labels, LABELS_SCHEMA), "text"),
    )
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, rows[1][1]),
        (3, rows[1][1]),
        (None, rows[1][1] + " w123456" * 300_000),
    ]
    scored = (
        score_quality(
            with_conflicting_columns(create_texts_df(spark, edge_case_rows), "score"),
            model,
        )
        .drop("text")
        .collect()
    )
    assert 0 <= scored[0].score == scored[1].score <= 1 and scored[2] == scored[3]
    assert [row.predicted for row in scored[2:]] == [1, 1, 0] and scored[0][
        "odd.name"
    ] == "theirs"


def test_score_is_one_half_without_training_data(spark):
    model = fit_quality_model(
        create_texts_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_quality(create_texts_df(spark, [(1, None)]), model), [(1, None, 0.5, 1)]
    )
    assert score_quality(create_texts_df(spark, []), model).collect() == []
