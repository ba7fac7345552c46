"""Evaluate models on held-out sample data and check that they handle edge-case and empty tables."""

import math
import shutil
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_dataset_path,
    run_reference_query,
    write_raw_tables,
)
from tillstar.ml.buyers import customer_segments, product_suggestions
from tillstar.ml.catalogue import category_demand_forecast, missing_category_prediction
from tillstar.ml.logistics import freight_estimate, late_delivery_risk
from tillstar.ml.reviews import review_comment_sentiment, review_comment_topics
from tillstar.session import write_and_count
from tillstar.sql_text import definitions

CUTOFF = datetime(2023, 10, 1)


@pytest.fixture(params=["sample", "odd_shop", "empty_shop"])
def shop(request) -> str:
    return (
        get_dataset_path("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def has_signal(dataset_path: str) -> bool:
    return dataset_path == get_dataset_path("sf0.1")


def run_query(dataset_path: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB, replacing each ``{name}`` placeholder with the named statement as a subquery."""
    return (
        connect_duckdb(dataset_path)
        .sql(
            sql.format_map({name: f"({text})" for name, text in definitions().items()})
        )
        .fetchall()
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def copy_dataset_with_change(
    dataset_path: str, target_dir, table: str, replace_expr: str
) -> str:
    shutil.copytree(dataset_path, target_dir, dirs_exist_ok=True)
    connect_duckdb(dataset_path).execute(
        f"COPY (SELECT * REPLACE ({replace_expr}) FROM {table}) TO '{target_dir}/{table}.parquet'"
    )
    return str(target_dir)


def test_late_delivery_risk(spark, shop):
    result_df = late_delivery_risk(spark, shop)
    labels_sql = """
        SELECT order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
        FROM {current_orders} WHERE order_purchase_timestamp >= '2023-10-01' AND late IS NOT NULL"""
    assert_rows_equal(result_df.drop("risk"), run_query(shop, labels_sql))
    pdf = result_df.toPandas()
    assert pdf.risk.between(0, 1).all()
    if has_signal(shop):
        assert area_under_roc(pdf.is_late, pdf.risk) >= 0.66
        assert abs(pdf.risk.mean() - pdf.is_late.mean()) < 0.04


def test_risk_scoring_works_after_write_and_count_in_same_session(spark, odd_shop):
    assert write_and_count(lambda df: df.collect(), spark.range(3))[1] == 3
    assert len({row.risk for row in late_delivery_risk(spark, odd_shop).collect()}) > 1


def test_freight_estimate(spark, shop):
    result_df = freight_estimate(spark, shop)
    charged_lines_sql = (
        "FROM {purchased_lines} WHERE freight_value > 0 AND order_purchase_timestamp"
    )
    expected = run_query(
        shop,
        f"SELECT order_id, order_item_id, freight_value {charged_lines_sql} >= '2023-10-01'",
    )
    assert_rows_equal(result_df.drop("predicted_freight"), expected)
    pdf = result_df.toPandas()
    assert pdf.predicted_freight.between(0, math.inf, inclusive="left").all()
    if has_signal(shop):
        [(median,)] = run_query(
            shop,
            f"SELECT median(freight_value::DOUBLE) {charged_lines_sql} < '2023-10-01'",
        )
        actual = pdf.freight_value.astype(float)
        assert (actual - pdf.predicted_freight).abs().mean() <= 0.6 * (
            actual - median
        ).abs().mean()


def test_freight_estimate_has_no_target_leakage(spark, odd_shop, tmp_path):
    estimates_df = freight_estimate(spark, odd_shop).drop("freight_value")
    scored_order_ids = [row.order_id for row in estimates_df.collect()]
    replace_expr = f"if(order_id IN {scored_order_ids}, freight_value * 7, freight_value)::DECIMAL(18, 2) AS freight_value"
    inflated_freight_path = copy_dataset_with_change(
        odd_shop, tmp_path, "raw_order_items", replace_expr
    )
    assert_rows_equal(
        freight_estimate(spark, inflated_freight_path).drop("freight_value"),
        estimates_df,
    )


def test_review_sentiment(spark, shop):
    result_df = review_comment_sentiment(spark, shop)
    labels_sql = """
        SELECT review_id, order_id, review_score <= 2 FROM {current_reviews}
        WHERE review_score BETWEEN 1 AND 5 AND review_comment_message <> '' AND review_creation_date >= '2023-10-01'"""
    assert_rows_equal(result_df.drop("low_probability"), run_query(shop, labels_sql))
    pdf = result_df.toPandas()
    assert pdf.low_probability.between(0, 1).all()
    if has_signal(shop):
        assert area_under_roc(pdf.is_low, pdf.low_probability) >= 0.85


def test_sentiment_is_case_insensitive(spark, odd_shop, tmp_path):
    replace_expr = "upper(review_comment_message) AS review_comment_message"
    uppercased_path = copy_dataset_with_change(
        odd_shop, tmp_path, "raw_order_reviews", replace_expr
    )
    assert_rows_equal(
        review_comment_sentiment(spark, uppercased_path),
        review_comment_sentiment(spark, odd_shop),
    )


def test_category_prediction(spark, shop):
    result_df = missing_category_prediction(spark, shop)
    products_sql = "SELECT product_id, product_category_name AS category FROM {current_products} WHERE"
    scoring_filter = "(category IS NULL OR md5(product_id) < '3')"
    assert_rows_equal(
        result_df.drop("predicted_category"),
        run_query(shop, f"{products_sql} {scoring_filter}"),
    )
    pdf = result_df.toPandas()
    train_counts = Counter(
        category
        for _, category in run_query(shop, f"{products_sql} NOT {scoring_filter}")
    )
    assert set(pdf.predicted_category) <= set(train_counts)
    if has_signal(shop):
        held_out, [(majority_class, _)] = pdf.dropna(), train_counts.most_common(1)
        accuracy = (held_out.actual_category == held_out.predicted_category).mean()
        assert accuracy >= (held_out.actual_category == majority_class).mean() + 0.4


def test_customer_segments(spark, shop):
    result_df = customer_segments(spark, shop)
    assert_rows_equal(
        result_df.drop("segment"), run_reference_query("buyer_figures", shop)
    )
    pdf = result_df.toPandas()
    assert pdf.segment.between(0, 4).all()
    if has_signal(shop):
        features = np.log1p(
            pdf[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
        )
        features = (features - features.mean()) / features.std(ddof=0)
        within_cluster_variance = (
            ((features - features.groupby(pdf.segment).transform("mean")) ** 2)
            .to_numpy()
            .mean()
        )
        assert pdf.segment.nunique() == 5 and within_cluster_variance <= 0.4


def test_product_suggestions(spark, shop):
    purchases = run_query(
        shop,
        """SELECT DISTINCT customer_unique_id, product_id, order_purchase_timestamp < '2023-10-01'
           FROM {current_lines} JOIN {buyer_purchases} USING (order_id) WHERE product_id IS NOT NULL""",
    )
    popularity = Counter(product for _, product, is_train in purchases if is_train)
    suggestions = defaultdict(dict)
    for buyer, rank, product in product_suggestions(spark, shop).collect():
        suggestions[buyer][product] = rank
    assert set(suggestions) == {buyer for buyer, _, is_train in purchases if is_train}
    for ranks in suggestions.values():
        assert sorted(ranks.values()) == list(range(1, min(10, len(popularity)) + 1))
        assert ranks.keys() <= popularity.keys()
    if has_signal(shop):
        held_out = [
            (buyer, product)
            for buyer, product, is_train in purchases
            if not is_train and buyer in suggestions
        ]
        bestsellers = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )[:10]
        hits = {buyer for buyer, product in held_out if product in suggestions[buyer]}
        assert len(hits) >= 0.95 * len(
            {buyer for buyer, product in held_out if product in bestsellers}
        )
        assert (
            len({product for ranks in suggestions.values() for product in ranks}) >= 100
        )


def test_suggestions_are_ranked_exactly_without_shuffle_after_explode(
    spark, tmp_path, capsys
):
    baskets = {
        "many": "abcdef",
        "few": "ab",
        "one": "a",
        "rare": "g",
        "mixed": "ah",
        "tied": "bcd",
        "same": "a",
    }
    export = {"export_date": "2024-01-01"}
    dataset_path = write_raw_tables(
        tmp_path,
        customers=[
            {"customer_id": buyer, "customer_unique_id": buyer} for buyer in baskets
        ],
        orders=[
            {
                "order_id": b,
                "customer_id": b,
                "order_purchase_timestamp": "2023-01-01",
                **export,
            }
            for b in baskets
        ],
        order_items=[
            {
                "order_id": buyer,
                "order_item_id": item_id,
                "product_id": product,
                **export,
            }
            for buyer, basket in baskets.items()
            for item_id, product in enumerate(basket)
        ],
    )
    popularity = Counter("".join(baskets.values()))
    expected = []
    for buyer, basket in baskets.items():
        ranked = sorted(
            popularity,
            key=lambda product: (
                -popularity[product] * (4 if product in basket else 1),
                product,
            ),
        )
        expected += [
            (buyer, rank, product) for rank, product in enumerate(ranked[:3], 1)
        ]
    suggestions_df = product_suggestions(spark, dataset_path, top=3, tastes=1)
    suggestions_df.explain()
    plan_after_explode = capsys.readouterr().out.partition("Generate")[0]
    assert not any(
        operator in plan_after_explode for operator in ("Exchange", "Aggregate", "Sort")
    )
    assert_rows_equal(suggestions_df, expected)


def test_demand_forecast(spark, shop):
    sales_sql = """
        SELECT product_category_name AS category, date_trunc('week', order_purchase_timestamp)::DATE
        FROM {purchased_lines} JOIN {current_products} USING (product_id) WHERE category IS NOT NULL"""
    units = Counter(run_query(shop, sales_sql))
    last_train_week, *forecast_weeks = [
        CUTOFF.date() + timedelta(days=1 + 7 * offset) for offset in range(-1, 4)
    ]
    categories = {category for category, week in units if week <= last_train_week}
    result_df = category_demand_forecast(spark, shop)
    assert_rows_equal(
        result_df.drop("forecast_units"),
        [(c, week, units[c, week]) for c in categories for week in forecast_weeks],
    )
    rows = result_df.collect()
    assert all(0 <= row.forecast_units < math.inf for row in rows)
    if has_signal(shop):
        naive_error = sum(
            abs(actual - units[category, last_train_week])
            for category, _, actual, _ in rows
        )
        assert (
            sum(abs(actual - forecast) for _, _, actual, forecast in rows)
            <= 0.9 * naive_error
        )


def test_topics_cover_every_comment_with_tokens(spark, shop):
    comment_count_sql = r"""
        SELECT count(*) FROM {current_reviews}
        WHERE regexp_matches(concat(review_comment_title, review_comment_message), '[\pL\pN\p{{So}}]')"""
    assert [
        (sum(row.review_count for row in review_comment_topics(spark, shop).collect()),)
    ] == run_query(shop, comment_count_sql)


def test_topic_model_recovers_known_topics(spark, tmp_path):
    # The comments are synthetic.
    terms_by_score = {
        1: "late courier lost waiting delay parcel tracking week",
        5: "lovely fabric soft colour fits warm gift neat",
    }
    rng = np.random.default_rng(2)
    reviews = [
        {
            "review_id": i,
            "order_id": i,
            "review_score": score,
            "review_comment_message": "the "
            + " ".join(rng.choice(terms_by_score[score].split(), 5)),
            "export_date": "2023-01-01",
        }
        for i, score in enumerate([1, 5] * 150)
    ]
    topics = review_comment_topics(
        spark, write_raw_tables(tmp_path, order_reviews=reviews), topics=2
    ).collect()
    assert {row.mean_score: set(row.top_terms) for row in topics} == {
        s: set(t.split()) for s, t in terms_by_score.items()
    }


def make_one_word_reviews(review_ids: range, creation_date: str) -> list[dict]:
    """Build synthetic reviews, each with a single word unique to its ID. Even IDs get a low score."""
    common_fields = {
        "order_id": creation_date,
        "review_creation_date": creation_date,
        "export_date": "2024-01-01",
    }
    return [
        {
            "review_id": n,
            "review_score": 1 + n % 2 * 4,
            "review_comment_message": f"word{n}",
            **common_fields,
        }
        for n in review_ids
    ]


def test_text_models_use_rare_terms_in_large_vocabulary(spark, tmp_path):
    reviews = make_one_word_reviews(
        range(30_000), "2023-01-01"
    ) + make_one_word_reviews(range(0, 30_000, 7), "2023-12-01")
    dataset_path = write_raw_tables(tmp_path, order_reviews=reviews)
    topic_sizes = [
        row.review_count
        for row in review_comment_topics(spark, dataset_path, passes=3).collect()
    ]
    assert sum(topic_sizes) == len(reviews) and max(topic_sizes) < 1.5 * min(
        topic_sizes
    )
    assert all(
        (row.low_probability > 0.6) == row.is_low
        for row in review_comment_sentiment(spark, dataset_path).collect()
    )


def test_slow_second_seller_increases_late_delivery_risk(spark, tmp_path):
    train_orders = [("2023-01", [seller]) for seller in ("quick", "slow") * 30]
    scoring_orders = [
        ("2023-11", sellers) for sellers in (["quick"], ["quick", "slow"], ["slow"])
    ]
    orders, order_items = [], []
    for order_id, (month, sellers) in enumerate(train_orders + scoring_orders):
        common_fields = {"order_id": order_id, "export_date": "2024-01-01"}
        days = {
            "purchase_timestamp": 1,
            "estimated_delivery_date": 10,
            "delivered_customer_date": 3,
        }
        days["delivered_customer_date"] += 20 * ("slow" in sellers)
        orders.append(
            {f"order_{name}": f"{month}-{day:02d}" for name, day in days.items()}
            | common_fields
        )
        order_items += [
            {"order_item_id": item_id, "seller_id": seller, **common_fields}
            for item_id, seller in enumerate(sellers)
        ]
    result_df = late_delivery_risk(
        spark, write_raw_tables(tmp_path, orders=orders, order_items=order_items)
    )
    quick_risk, mixed_risk, slow_risk = (
        row.risk for row in result_df.orderBy("order_id").collect()
    )
    assert quick_risk < 0.1 and mixed_risk == slow_risk > 0.9
