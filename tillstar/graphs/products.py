"""Market basket analysis of products and categories. A basket is the set of products in one order."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import safe_divide
from tillstar.marts.grains import CATEGORY, with_category
from tillstar.operators.baskets import Baskets
from tillstar.operators.components import connected_components
from tillstar.operators.joins import skew_join
from tillstar.session import checkpoint
from tillstar.sources.declared import ORDER_ITEMS
from tillstar.sources.raw import RawTables


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift, for cross-selling."""
    basket_items = _load_basket_items(spark, raw_dir)
    order_counts = basket_items.groupBy("item").count()
    pairs = (
        Baskets(basket_items)
        .repeated_pairs()
        .toDF("product_a", "product_b", "pair_orders")
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = safe_divide(F.col("pair_orders"), F.col("orders_a"))
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * safe_divide(basket_count, F.col("orders_b")),
        }
    )


def product_families(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group sold products into families: connected components of pairs that co-occur in at least two orders."""
    basket_items = _load_basket_items(spark, raw_dir)
    edges = Baskets(basket_items).repeated_links()
    return connected_components(basket_items.select("item").distinct(), edges).toDF(
        "product_id", "family_id", "family_size"
    )


def product_centrality(
    spark: SparkSession, raw_dir: str, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute each product's weighted PageRank and degree in the co-purchase graph."""
    baskets = Baskets(_load_basket_items(spark, raw_dir))
    centrality = baskets.neighbour_counts().join(
        baskets.page_rank(iterations, damping), "item"
    )
    return centrality.withColumnRenamed("item", "product_id")


def frequent_category_sets(
    spark: SparkSession, raw_dir: str, min_orders: int = 3, min_per_thousand: int = 1
) -> DataFrame:
    """Find frequent itemsets of two or more categories that meet both the absolute and per-thousand minimum support.

    Basket size is bounded by the number of categories in the catalog, however many line items an order has.
    """
    raw = RawTables.open(spark, raw_dir)
    baskets = checkpoint(
        with_category(raw.current(ORDER_ITEMS, "product_id"), raw)
        .filter(F.col(CATEGORY).isNotNull())
        .groupBy("order_id")
        .agg(F.collect_set(CATEGORY).alias("items"))
        .select("items")
    )
    is_multi_category = F.array_size("items") > 1
    basket_count, multi_category_count = baskets.agg(
        F.count("*"), F.count_if(is_multi_category)
    ).first()
    min_count = max(min_orders, math.ceil(basket_count * min_per_thousand / 1000))
    # FP-growth uses ceil(minSupport * row count), so subtracting 0.5 gives a threshold of exactly min_count.
    model = FPGrowth(
        minSupport=min((min_count - 0.5) / max(multi_category_count, 1), 1.0)
    ).fit(baskets.filter(is_multi_category))
    return model.freqItemsets.filter(
        is_multi_category & (F.col("freq") >= min_count)
    ).select(
        F.sort_array("items").alias("categories"),
        F.array_size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        safe_divide(F.col("freq"), F.lit(basket_count)).alias("support"),
    )


def _load_basket_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    order_items = RawTables.open(spark, raw_dir).current(ORDER_ITEMS, "product_id")
    return checkpoint(
        order_items.select("order_id", "product_id")
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )
