import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest

from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_dataset_path,
    to_sorted_rows,
    settings,
    run_reference_query,
)
from tillstar.graphs.accounts import linked_customer_accounts
from tillstar.graphs.products import (
    frequent_category_sets,
    product_centrality,
    product_families,
)
from tillstar.operators.baskets import Baskets
from tillstar.operators.components import connected_components
from tillstar.session import create_local_df


@pytest.fixture(params=["sample", "odd_shop", "empty_shop"])
def shop(request) -> str:
    return (
        get_dataset_path("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def flood_fill(nodes, edges) -> list[tuple]:
    neighbours, labels = defaultdict(set), {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for start in sorted(nodes):
        if start not in labels:
            visited, frontier = set(), {start}
            while frontier:
                visited |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in neighbours[node]
                } - visited
            labels |= dict.fromkeys(visited, (start, len(visited)))
    return [(node, *label) for node, label in labels.items()]


def reference_page_rank(weights: dict[tuple, int], iterations: int) -> dict:
    out_weights = Counter()
    for (node, _), weight in weights.items():
        out_weights[node] += weight
    scores = {node: 1 / len(out_weights) for node in out_weights}
    for _ in range(iterations):
        previous_scores = scores
        scores = {node: 0.15 / len(out_weights) for node in out_weights}
        for (source, target), weight in weights.items():
            scores[target] += (
                0.85 * previous_scores[source] * weight / out_weights[source]
            )
    return scores


def test_product_families(spark, shop):
    products = set(
        run_reference_query("basket_members", shop)["product_id"].to_pylist()
    )
    edges = [
        (a, b)
        for a, b, order_count in to_sorted_rows(
            run_reference_query("joint_purchases", shop)
        )
        if order_count > 1
    ]
    assert_rows_equal(product_families(spark, shop), flood_fill(products, edges))


def test_product_centrality(spark, shop):
    weights = {
        (a, b): order_count
        for a, b, order_count in to_sorted_rows(
            run_reference_query("joint_purchases", shop)
        )
    }
    degrees = Counter(product for product, _ in weights)
    expected = [
        (product, degrees[product], score)
        for product, score in reference_page_rank(weights, 15).items()
    ]
    assert_rows_equal(product_centrality(spark, shop), expected)


def test_linked_accounts(spark, shop):
    accounts = {
        account
        for (account,) in connect_duckdb(shop)
        .sql("SELECT customer_unique_id FROM raw_customers")
        .fetchall()
    }
    authors_by_review = defaultdict(list)
    for review, account in to_sorted_rows(run_reference_query("review_authors", shop)):
        authors_by_review[review].append(account)
    edges = [
        pair
        for authors in authors_by_review.values()
        for pair in combinations(authors, 2)
    ]
    assert_rows_equal(
        linked_customer_accounts(spark, shop), flood_fill(accounts - {None}, edges)
    )


def test_frequent_category_sets(spark, shop):
    baskets = run_reference_query("category_baskets", shop)["categories"].to_pylist()
    expected = []

    def extend_itemset(itemset: list[str], matching_baskets: list[list[str]]) -> None:
        if len(matching_baskets) >= 3 and len(matching_baskets) * 1000 >= len(baskets):
            if len(itemset) > 1:
                expected.append(
                    (
                        itemset,
                        len(itemset),
                        len(matching_baskets),
                        len(matching_baskets) / len(baskets),
                    )
                )
            for category in {
                name
                for basket in matching_baskets
                for name in basket
                if not itemset or name > itemset[-1]
            }:
                extend_itemset(
                    [*itemset, category],
                    [basket for basket in matching_baskets if category in basket],
                )

    extend_itemset([], baskets)
    assert_rows_equal(frequent_category_sets(spark, shop), expected)


@pytest.mark.parametrize("wide", [1, 4, 100])
def test_results_are_independent_of_wide_basket_threshold(spark, wide):
    rng = random.Random(wide)
    basket_items = [
        rng.sample(range(70), size)
        for size in [45, 30, 30, 12, 9, 5, 5, *[3, 2, 1] * 12]
    ]
    members = [
        (f"b{basket}", f"i{item}")
        for basket, items in enumerate(basket_items)
        for item in items
    ]
    weights = Counter(
        (f"i{a}", f"i{b}") for items in basket_items for a, b in permutations(items, 2)
    )
    baskets = Baskets(
        create_local_df(spark, members, "basket string, item string"), wide
    )
    assert_rows_equal(
        baskets.repeated_pairs(),
        [(a, b, count) for (a, b), count in weights.items() if a < b and count > 1],
    )
    items = {item for _, item in members}
    repeated_pairs = [pair for pair, count in weights.items() if count > 1]
    assert sorted(flood_fill(items, baskets.repeated_links().collect())) == sorted(
        flood_fill(items, repeated_pairs)
    )
    assert_rows_equal(
        baskets.neighbour_counts(), Counter(item for item, _ in weights).items()
    )
    assert_rows_equal(
        baskets.page_rank(2, 0.85), reference_page_rank(weights, 2).items()
    )


def test_large_basket_avoids_pair_explosion(spark):
    size = 200_000
    members_df = (
        spark.range(size)
        .selectExpr("'huge' basket", "id item")
        .union(spark.range(3).selectExpr("'small'", "id"))
    )
    baskets = Baskets(members_df)
    assert_rows_equal(baskets.repeated_pairs(), [(0, 1, 2), (0, 2, 2), (1, 2, 2)])
    assert_rows_equal(
        baskets.neighbour_counts().groupBy("neighbour_count").count(),
        [(size - 1, size)],
    )


def test_overlapping_large_baskets_avoid_pair_explosion(spark):
    size = 100_000
    members_df = spark.range(size).selectExpr(
        "explode(array(-1, -2, id DIV 2)) basket", "id item"
    )
    baskets = Baskets(
        members_df.union(spark.range(size, size + 5).selectExpr("-1", "id"))
    )
    assert_rows_equal(
        baskets.neighbour_counts().groupBy("neighbour_count").count(),
        [(size + 4, size + 5)],
    )
    edges_df = baskets.repeated_links()
    assert edges_df.count() <= 2 * size
    assert_rows_equal(
        connected_components(spark.range(size + 5), edges_df).groupBy("size").count(),
        [(size, size), (1, 5)],
    )


def test_connected_components_merge_long_chains_and_hubs_across_partitions(spark):
    rng = random.Random(5)
    nodes = [f"n{i:04d}" for i in range(1500)]
    shuffled = rng.sample(nodes[300:700], 400)
    edges = [
        *pairwise(nodes[:300]),
        *pairwise(shuffled),
        *[(nodes[999], leaf) for leaf in nodes[700:1000]],
    ]
    edges += [
        (rng.choice(nodes[1000:]), rng.choice(nodes[1000:])) for _ in range(250)
    ] * 2
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        edges_df = create_local_df(spark, edges, "a string, b string").repartition(16)
        assert_rows_equal(
            connected_components(
                create_local_df(spark, zip(nodes), "id string"), edges_df
            ),
            flood_fill(nodes, edges),
        )
