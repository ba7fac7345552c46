"""Seller reports. A review counts once for each seller that has a line in its order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import zero_if_null, safe_divide, is_valid_score, total
from tillstar.marts.grains import PURCHASED_AT, get_purchases, aggregate_order_ratings
from tillstar.operators.joins import skew_join, union_all
from tillstar.operators.ordered import with_running_totals
from tillstar.session import written
from tillstar.sources.declared import ORDER_ITEMS, ORDERS, REVIEWS
from tillstar.sources.raw import RawTables

# Ratings are always replicated to an order's sellers if the order has at most this many.
MAX_REPLICATED_RATINGS = 8


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each seller's sales, canceled orders, share of lines handed to the carrier late, and mean rating."""
    raw = RawTables.open(spark, raw_dir)
    orders = (
        raw.current(ORDERS, "order_status", "order_delivered_carrier_date")
        .join(aggregate_order_ratings(raw), "order_id", "full")
        .withColumn("canceled", F.lower("order_status") == "canceled")
    )
    lines = raw.current(
        ORDER_ITEMS, "seller_id", "price", "shipping_limit_date"
    ).dropna(subset="seller_id")
    is_late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = (
        skew_join(lines, orders, "order_id")
        .groupBy("seller_id", "order_id", "canceled", "rating_count", "score_total")
        .agg(
            F.count("*").alias("lines"),
            F.sum("price").alias("price"),
            F.count(is_late).alias("timed_lines"),
            F.count_if(is_late).alias("late_lines"),
        )
    )
    return per_order.groupBy("seller_id").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("order_count"),
        total("price").alias("revenue"),
        F.count_if("canceled").alias("canceled_orders"),
        safe_divide(F.sum("late_lines"), F.sum("timed_lines")).alias(
            "late_handover_share"
        ),
        zero_if_null(F.sum("rating_count")).alias("review_count"),
        safe_divide(F.sum("score_total"), F.sum("rating_count")).alias("mean_score"),
    )


def seller_rating_at_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each seller's point-in-time rating for each order, from reviews answered before the purchase.

    Running totals over timelines of sale and rating events avoid joining each sale to all earlier
    reviews, and a large seller's timeline is distributed across many tasks.
    """
    raw = RawTables.open(spark, raw_dir)
    order_sellers = (
        raw.current(ORDER_ITEMS, "seller_id")
        .select("order_id", "seller_id")
        .dropna()
        .distinct()
    )
    sales = written(
        skew_join(
            order_sellers,
            get_purchases(raw).withColumnRenamed(PURCHASED_AT, "at"),
            "order_id",
        )
    )
    ratings = written(
        raw.current(REVIEWS, "review_score", "review_answer_timestamp")
        .filter(is_valid_score() & F.col("review_answer_timestamp").isNotNull())
        .groupBy("order_id", F.col("review_answer_timestamp").alias("at"))
        .agg(F.count("*").alias("ratings"), F.sum("review_score").alias("score"))
    )
    events = _build_timelines(sales, ratings).withColumn(
        "is_rating", F.col("ratings").isNotNull()
    )
    increments = {
        "prior_reviews": zero_if_null("ratings"),
        "prior_score": zero_if_null("score"),
    }
    return (
        with_running_totals(
            events,
            ["timeline"],
            ["at", "is_rating", "order_id", "seller_id"],
            increments,
        )
        .filter(~F.col("is_rating"))
        .groupBy("order_id", "seller_id", F.col("at").alias(PURCHASED_AT))
        .agg(
            F.sum("prior_reviews").alias("prior_reviews"),
            safe_divide(F.sum("prior_score"), F.sum("prior_reviews")).alias(
                "prior_mean_score"
            ),
        )
    )


def _build_timelines(sales: DataFrame, ratings: DataFrame) -> DataFrame:
    """Assign ``timeline`` keys so that every timestamped sale shares exactly one with each rating of its seller.

    By default, an order's ratings are replicated to its sellers' timelines. For an order with many sellers
    and many ratings, that would produce a large cross product. In that case the smaller side is replicated: if
    a seller has fewer sales than the order has ratings, its sales are copied to a timeline keyed by the order.
    """
    skewed_orders = (
        ratings.groupBy("order_id")
        .agg(F.count("*").alias("rated"))
        .filter(F.col("rated") > MAX_REPLICATED_RATINGS)
    )
    sales_counts = sales.groupBy("seller_id").agg(F.count("at").alias("sold"))
    order_keyed_pairs = written(
        skew_join(
            skew_join(sales, skewed_orders, "order_id", "inner"),
            sales_counts,
            "seller_id",
        )
        .filter(F.col("sold") < F.col("rated"))
        .select("order_id", "seller_id")
    )
    seller_key = F.concat(F.lit("seller "), "seller_id")
    order_key = F.concat(F.lit("order "), "order_id")
    dated_sales = sales.dropna(subset="at")
    seller_keyed_pairs = skew_join(
        sales.drop("at"), order_keyed_pairs, ["order_id", "seller_id"], "left_anti"
    )
    orders_with_timeline = order_keyed_pairs.select("order_id").distinct()
    return union_all(
        [
            dated_sales.withColumn("timeline", seller_key),
            skew_join(ratings, seller_keyed_pairs, "order_id", "inner").withColumn(
                "timeline", seller_key
            ),
            skew_join(
                dated_sales,
                order_keyed_pairs.select("seller_id", order_key.alias("timeline")),
                "seller_id",
                "inner",
            ),
            skew_join(
                ratings, orders_with_timeline, "order_id", "left_semi"
            ).withColumn("timeline", order_key),
        ]
    )
