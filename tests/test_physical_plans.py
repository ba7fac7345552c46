"""Check that physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    settings,
    write_loose,
    write_raw_tables,
)
from tillstar.jobs import jobs
from tillstar.operators.joins import skew_join, bloom_filtered_join
from tillstar.operators.versions import filter_unseen_rows
from tillstar.session import written
from tillstar.sources.declared import ORDER_ITEMS, ORDERS
from tillstar.sources.landing import open_landing
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema
from tillstar.warehouse.models import DIM_ORDERS, DIM_PRODUCTS, FACT_ORDER_ITEMS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def raw(spark) -> RawTables:
    return RawTables.open(spark, get_dataset_path("sf0.01"))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_skew_join_splits_hot_key_where_plain_join_cannot(spark, plan_of):
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(hex(id))"
    )
    dim_df = spark.range(500).groupBy((F.col("id") % 400).alias("k")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        for joined_df, expect_split in (
            (fact_df.join(dim_df, "k", "left"), False),
            (skew_join(fact_df, dim_df, "k"), True),
        ):
            assert len(joined_df.collect()) == 90_000
            assert ("skew=true" in plan_of(joined_df)) == expect_split


def test_incremental_load_scans_one_export_and_only_target_keys(spark, raw, plan_of):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(
            filter_unseen_rows(
                raw.only(["2024-01-01"])[ORDERS], "order_id", loaded=raw[ORDER_ITEMS]
            )
        )
    assert "Broadcast" not in plan
    assert "EqualTo(export_date,2024-01-01)" in plan
    assert re.findall(r"raw_order_items.parquet]\n(?:.*\n)?ReadSchema: (.*)", plan) == [
        "struct<order_id:string>"
    ]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("words", [1, 2**22])
def test_bloom_filtered_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr("tillstar.operators.joins.BROADCAST_WORDS", words)
    fact_df = spark.range(3000).selectExpr("nullif(id % 1500, 7) AS k")
    dim_df = spark.range(120).selectExpr("nullif(id % 100 * 20, 40) AS k", "id AS v")
    assert_rows_equal(
        bloom_filtered_join(fact_df, dim_df, "k", how), fact_df.join(dim_df, "k", how)
    )


def test_backfill_does_not_shuffle_rows_without_duplicates(spark, tmp_path):
    exports = {"2023-01-01": range(500), "2023-02-01": range(490, 1000)}
    dataset_path = write_raw_tables(
        tmp_path,
        orders=[
            {"order_id": n, "export_date": day} for day in exports for n in exports[day]
        ],
    )
    with settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        candidates_df = DIM_ORDERS.offered(
            RawTables.open(spark, dataset_path), Schema(spark).table("orders")
        )
        partition_counts = (
            candidates_df.groupBy(F.spark_partition_id())
            .agg(F.count_if("unseen"))
            .collect()
        )
    new_row_counts = [count for _, count in partition_counts]
    assert sum(new_row_counts) == 1000 and max(new_row_counts) > 950


def test_null_category_filter_is_pushed_down(raw, plan_of):
    assert (
        "raw_products.parquet]\nPushedFilters: [IsNotNull(product_category_name)]"
        in plan_of(DIM_PRODUCTS.rows(raw))
    )


def test_loading_one_table_prunes_partitions_of_other_tables(spark, plan_of):
    plan = plan_of(
        open_landing(spark, get_dataset_path("sf0.001")).shelved().records(["ORDERS"])
    )
    assert re.search(r"PartitionFilters: .*ORDERS", plan)


@pytest.mark.parametrize("comment", ['"a, ""b"""', '5" nail', '"a\nb"'])
def test_large_file_is_split_regardless_of_quoting(spark, tmp_path, plan_of, comment):
    content = "review_id,review_comment_message\n" + "".join(
        f"{review_id},{comment}\n" for review_id in range(9000)
    )
    location = write_loose(
        tmp_path, {"raw/order_reviews.csv": content, "raw/other.csv": content * 5}
    )
    small_partitions_conf = {
        "spark.sql.files.maxPartitionBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partitions_conf):
        records_df = open_landing(spark, location).records(["ORDER_REVIEWS"])
        assert_rows_equal(
            records_df.select(F.col("fields")[0].cast("int")), zip(range(9000))
        )
        assert (
            records_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1500
        )
        assert ("Exchange" in plan_of(records_df)) == (comment != '"a, ""b"""')


def test_load_into_large_table_joins_and_hashes_order_items_once(
    spark, raw, plan_of, monkeypatch, tmp_path
):
    table = Schema(spark, str(tmp_path)).table("fact")
    table.replace(FACT_ORDER_ITEMS.derive(raw).limit(5))
    plans = []
    monkeypatch.setattr("tillstar.sources.tables.LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(
        "tillstar.warehouse.models.written",
        lambda df: plans.append(plan_of(df)) or written(df),
    )
    with settings(spark, NO_BROADCAST):
        plans.append(plan_of(FACT_ORDER_ITEMS.offered(raw, table, one_export=True)))
    for fragment in ("md5(", "raw_orders.parquet]", "raw_order_items.parquet]"):
        assert [plan.count(fragment) for plan in plans] == [1, 0]


@pytest.mark.parametrize(
    "name, unread",
    [
        ("anomaly_payment_mismatch", "seller_id|payment_type"),
        ("daily_sales_trend", "seller_id|freight_value"),
        ("dq_declared_tests", "review_comment"),
        ("dq_order_timeline", "customer_id"),
        ("order_summary", "review_comment|product_id"),
        ("sales_cube", "customer_city|seller_id"),
        ("seller_scorecard", "review_comment|product_id"),
    ],
)
def test_reports_prune_columns_and_avoid_unscalable_operators(
    spark, plan_of, name, unread
):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(jobs()[name](spark, get_dataset_path("sf0.01")))
    assert not re.search(f"ReadSchema: .*({unread})", plan)
    assert not re.search("Broadcast|Cartesian|Python", plan)
