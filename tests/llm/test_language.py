import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SAMPLE_SCALE,
    read_sample_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path
from tillstar.llm.gru import (
    PADDING,
    Network,
    compute_gradients,
    init_network,
    predict_position_probabilities,
)
from tillstar.llm.language import fit_language_model, identify_languages
from tillstar.llm.queries import document_languages
from tillstar.llm.training import stratified_sample
from tillstar.session import create_local_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def network() -> Network:
    return Network(
        *(
            weights.astype(float)
            for weights in init_network(4, 3, np.random.default_rng(0))
        )
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(5, size=(9, 6))
    labels = rng.integers(3, size=6)
    symbols[5:, 2] = PADDING

    def compute_loss(weights: Network) -> float:
        return -np.log(
            predict_position_probabilities(weights, symbols)[labels, :, np.arange(6)].T[
                symbols != PADDING
            ]
        ).mean()

    for name, gradient in compute_gradients(network, symbols, labels)._asdict().items():
        delta = 1e-6 * rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding(network):
    def predict_middle(*symbols: int) -> np.ndarray:
        return predict_position_probabilities(network, np.array(symbols)[:, None])[
            :, 1, 0
        ]

    assert np.allclose(
        predict_middle(1, 2, 3), predict_middle(1, 2, 3, PADDING, PADDING)
    )
    assert not np.allclose(
        predict_middle(1, 2, 3), predict_middle(9, 2, 3)
    ) and not np.allclose(predict_middle(1, 2, 3), predict_middle(1, 2, 9))


def test_identifies_language_of_held_out_documents(spark):
    true_labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    result = document_languages(spark, get_dataset_path(SAMPLE_SCALE)).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
    ]
    assert (
        len(result) == len(true_labels)
        and 0.25 < len(is_correct) / len(true_labels) < 0.42
    )
    assert np.mean(is_correct) >= 0.97 and all(0 <= row.score <= 1 for row in result)


def test_edge_case_rows_and_long_text_with_misleading_prefix(spark):
    # Two synthetic languages.
    examples = [
        (1, "aba baab " * 20, "ab"),
        (1, "aba baab " * 20, "ab"),
        (None, "xyü yx", "xy"),
    ]
    examples += [(3, None, "none"), (4, "123", "digits"), (5, "aba", None)]
    model = fit_language_model(
        with_conflicting_columns(
            create_local_df(spark, examples, LABELLED_SCHEMA), "label"
        ),
        steps=40,
    )
    assert model.languages == ("ab", "xy")
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 ½ €!", "und"),
        ("üxy", "xy"),
        ("üxy", "xy"),
    ]
    expected += [("aba baab " * 50_000 + "xyü yx " * 150_000, "xy")]
    df = with_conflicting_columns(
        create_texts_df(spark, [(None, text) for text, _ in expected]), "SCORE"
    )
    result = identify_languages(df, model).select(
        "text", "lang_pred", F.col("score") > 0, "_added"
    )
    assert_rows_equal(
        result,
        [(text, language, language != "und", "theirs") for text, language in expected],
    )


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(create_texts_df(spark, [(1, "word")]), model),
        [(1, "word", "und", 0.0)],
    )
    assert identify_languages(create_texts_df(spark, []), model).collect() == []


def test_stratified_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    examples_df = spark.range(50_000).select(
        F.col("id").alias("doc_id"), (F.col("id") < 20).alias("label")
    )
    (sample, label_counts), (repartitioned_sample, _) = (
        stratified_sample(examples_df.repartition(n), 200, lambda df: df)
        for n in (1, 5)
    )
    assert label_counts == {True: 20, False: 49_980} and sample.equals(
        repartitioned_sample
    )
    assert 80 < len(sample) <= 200 and sum(sample["label"].to_pylist()) == 20
