"""Reports stay exact and avoid quadratic work when several tables are skewed on the same key."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    settings,
    run_reference_query,
    write_raw_tables,
)
from tillstar.jobs import jobs
from tillstar.marts.sellers import seller_rating_at_purchase
from tillstar.operators import skew
from tillstar.operators.joins import salted_left_join
from tillstar.operators.skew import detect_hot_keys

START = datetime(2023, 1, 1)
EXPORT = {"export_date": "2024-01-01"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
}


def order(order_id, minute: int | None) -> dict:
    purchased_at = None if minute is None else START + timedelta(minutes=minute)
    return {"order_id": order_id, "order_purchase_timestamp": purchased_at, **EXPORT}


def lines(order_id, sellers) -> list[dict]:
    return [
        {"order_id": order_id, "order_item_id": n, "seller_id": seller, **EXPORT}
        for n, seller in enumerate(sellers)
    ]


def make_review(order_id, review_id: int, minute: int, score: int) -> dict:
    answer = {
        "review_score": score,
        "review_answer_timestamp": START + timedelta(minutes=minute),
    }
    return {"review_id": review_id, "order_id": order_id, **answer, **EXPORT}


def test_seller_ratings_are_exact_for_varying_seller_and_review_counts(spark, tmp_path):
    rng = random.Random(8)
    sellers = [*range(25), *[0] * 25]
    sizes = [(30, 90), (20, 25), (1, 40), (12, 12), *[(2, 1), (1, 0), (3, 2)] * 20]
    dataset_path = write_raw_tables(
        tmp_path,
        orders=[
            order(order_id, None if order_id % 7 == 1 else rng.randrange(60))
            for order_id in range(len(sizes) - 3)
        ],
        order_items=[
            row
            for order_id, (count, _) in enumerate(sizes)
            for row in lines(order_id, rng.choices(sellers, k=count))
        ],
        order_reviews=[
            make_review(order_id, review_id, rng.randrange(60), rng.randrange(7))
            for order_id, (_, count) in enumerate(sizes)
            for review_id in range(count)
        ],
    )
    assert_rows_equal(
        seller_rating_at_purchase(spark, dataset_path),
        run_reference_query("seller_rating_at_purchase", dataset_path),
    )


def test_order_with_many_sellers_and_reviews_avoids_join_explosion(spark, tmp_path):
    size = 40_000
    dataset_path = write_raw_tables(
        tmp_path,
        orders=[order("huge", size // 2)],
        order_items=lines("huge", range(size)),
        order_reviews=[make_review("huge", i, i, 4) for i in range(size)],
    )
    rating_counts_df = (
        seller_rating_at_purchase(spark, dataset_path)
        .groupBy("prior_reviews", "prior_mean_score")
        .count()
    )
    assert_rows_equal(rating_counts_df, [(size // 2, 4.0, size)])


def test_salted_join_spreads_hot_keys_from_either_side_across_partitions(spark):
    def make_skewed_df(hot_key: int, value_column: str):
        row_id = F.col("id")
        key = F.when(row_id % 3 == 0, hot_key).when(row_id % 3 == 1, row_id)
        return spark.range(0, 90_000, 1, 16).select(
            key.alias("k"), (key % 5).alias(value_column)
        )

    left_df = make_skewed_df(1, "a")
    right_df = make_skewed_df(4, "b").filter("k IS NULL OR k < 80000")
    left_hot_keys = detect_hot_keys(left_df, "k")
    right_hot_keys = detect_hot_keys(right_df, "k")
    assert set(right_hot_keys.values) == {(4,), (None,)}
    with settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        joined_df = salted_left_join(
            left_df, right_df, ["k"], left_hot_keys, right_hot_keys
        )
        assert_rows_equal(joined_df, left_df.join(right_df, "k", "left"))
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 15_000
        )


@pytest.mark.parametrize(
    "name",
    ["warehouse_build_restart", "late_order_repair", "order_sample_with_children"],
)
def test_salting_does_not_change_results(spark, odd_shop, monkeypatch, name):
    monkeypatch.setattr(skew, "HOT_ROWS", 2)
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(
            jobs()[name](spark, odd_shop), run_reference_query(name, odd_shop)
        )


def test_detects_per_export_hot_keys_with_small_share_of_total_rows(spark):
    df = spark.range(30_000_000).selectExpr(
        "if(id % 25 = 0, -1, id) AS k", "id DIV 750000 AS export"
    )
    assert set(detect_hot_keys(df, "k", within=["export"]).values) == {
        (-1, export) for export in range(40)
    }
