from collections import Counter, defaultdict

import pytest

from tests.support import connect_duckdb, get_dataset_path, run_reference_query
from tillstar.sketches.summaries import (
    HEAVY_HITTER_COLUMNS,
    approx_distinct_buyers,
    approx_heavy_hitters,
    approx_new_key_screen,
    approx_price_quantiles,
)


@pytest.fixture(params=["sample", "odd_shop", "empty_shop"])
def shop(request) -> str:
    return (
        get_dataset_path("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_distinct_buyers_are_within_five_percent(spark, shop):
    buyers = defaultdict(list)
    for order in run_reference_query("buyer_purchases", shop).to_pylist():
        purchased_at = order["order_purchase_timestamp"]
        buyers[purchased_at.year * 12 + purchased_at.month].append(
            order["customer_unique_id"]
        )
    rows = approx_distinct_buyers(spark, shop).collect()
    assert len(rows) == len(buyers)
    for row in rows:
        month = row.purchase_month.year * 12 + row.purchase_month.month
        assert row.order_count == len(buyers[month])
        for estimate, window_months in (
            (row.buyers_month, 1),
            (row.buyers_3_months, 3),
            (row.buyers_to_date, month),
        ):
            exact = len(
                {
                    buyer
                    for m in buyers
                    if month - window_months < m <= month
                    for buyer in buyers[m]
                }
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, shop):
    prices = defaultdict(list)
    for item in (
        run_reference_query("current_lines", shop)
        .select(["seller_id", "price"])
        .drop_null()
        .to_pylist()
    ):
        prices[item["seller_id"]].append(item["price"])
    rows = approx_price_quantiles(spark, shop).collect()
    assert len(rows) == len(prices)
    for row in rows:
        seller_prices = sorted(prices[row.seller_id])
        assert (row.line_count, row.min_price, row.max_price) == (
            len(seller_prices),
            seller_prices[0],
            seller_prices[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target_rank, tolerance = (
                quantile * len(seller_prices),
                0.01 * len(seller_prices) + 1,
            )
            assert estimate in [
                price
                for rank, price in enumerate(seller_prices, 1)
                if abs(rank - target_rank) <= tolerance
            ]


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(spark, shop):
    rows = approx_heavy_hitters(spark, shop).collect()
    for column in HEAVY_HITTER_COLUMNS:
        counts = Counter(
            value
            for (value,) in connect_duckdb(shop)
            .sql(f"SELECT {column} FROM raw_order_items")
            .fetchall()
        )
        total, heavy_hitters = counts.total(), {
            row.key_value: row for row in rows if row.column_name == column
        }
        assert {value for value, count in counts.items() if count >= 0.005 * total} - {
            None
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert value is not None and counts[value] >= 0.003 * total
            assert (
                row.total_rows == total
                and abs(row.estimated_rows - counts[value]) <= 0.001 * total
            )


def test_new_key_screen_has_no_false_negatives_and_few_false_positives(spark, shop):
    orders = connect_duckdb(shop).sql("SELECT * FROM raw_orders").fetchall()
    latest_export = max((row[-1] for row in orders), default=None)
    earlier_rows = {row[:-1] for row in orders if row[-1] != latest_export}
    seen = {
        row[0]: row[:-1] in earlier_rows for row in orders if row[-1] == latest_export
    }
    rows = approx_new_key_screen(spark, shop).collect()
    assert sorted(row.order_id for row in rows) == sorted(seen)
    assert all(row.maybe_seen for row in rows if seen[row.order_id])
    false_positive_flags = [row.maybe_seen for row in rows if not seen[row.order_id]]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 2
