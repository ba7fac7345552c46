"""Known anomalies in the source data. They are reported here and deliberately kept in the warehouse."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import zero_if_null, total
from tillstar.ingest.load import load_raw_tables
from tillstar.marts.grains import aggregate_order_items, aggregate_order_payments
from tillstar.operators.joins import skew_join, union_all
from tillstar.operators.ordered import exact_quantiles
from tillstar.session import checkpoint, create_empty_df
from tillstar.sources.declared import (
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    TRANSLATIONS,
    Source,
)
from tillstar.sources.landing import open_landing
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema
from tillstar.warehouse.models import MANUAL_TRANSLATIONS


def anomaly_multi_review_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report orders with multiple reviews, and how the score changed from the first review to the last."""
    reviews = RawTables.open(spark, raw_dir).current(
        REVIEWS, "review_score", "review_answer_timestamp"
    )
    scored_review = F.when(
        F.col("review_score").isNotNull(),
        F.struct("review_answer_timestamp", "review_id", "review_score"),
    )
    return (
        reviews.groupBy("order_id")
        .agg(
            F.count("*").alias("review_count"),
            F.min("review_score").alias("min_score"),
            F.max("review_score").alias("max_score"),
            F.min(scored_review).review_score.alias("first_score"),
            F.max(scored_review).review_score.alias("last_score"),
        )
        .filter(F.col("review_count") > 1)
        .withColumn("score_changed", ~F.col("min_score").eqNullSafe(F.col("max_score")))
    )


def anomaly_payment_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report orders whose payment and item price totals differ, and whether freight explains the difference."""
    raw = RawTables.open(spark, raw_dir)
    difference = F.col("paid_total") - F.col("price_total")
    return (
        aggregate_order_payments(raw)
        .join(aggregate_order_items(raw), "order_id")
        .filter(difference != 0)
        .select(
            "order_id",
            "paid_total",
            "price_total",
            "freight_total",
            difference.alias("difference"),
            (difference == F.col("freight_total")).alias("explained_by_freight"),
        )
    )


def landed_export_anomalies(
    spark: SparkSession, landing_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Load a landed export, and report orders with multiple reviews or mismatched payment and price totals.

    A single export has no history to identify the current row for a key, so all distinct rows are included.
    """
    landing = open_landing(spark, landing_dir).shelved()
    target = Schema(spark, raw_dir)
    load_raw_tables(landing, target)
    metrics = {
        REVIEWS: {
            "review_count": F.count("*"),
            "min_score": F.min("review_score"),
            "max_score": F.max("review_score"),
        },
        ORDER_ITEMS: {
            "price_total": total("price"),
            "freight_total": total("freight_value"),
        },
        PAYMENTS: {"paid_total": total("payment_value")},
    }

    def aggregate_by_order(source: Source) -> DataFrame:
        has_files = source.landed_name in landing.file_counts
        df = (
            target.table(source.raw_name).read()
            if has_files
            else create_empty_df(spark, source.schema)
        )
        agg_exprs = [metric.alias(name) for name, metric in metrics[source].items()]
        return (
            df.dropna(subset="order_id").distinct().groupBy("order_id").agg(*agg_exprs)
        )

    order_metrics = union_all(map(aggregate_by_order, metrics))
    is_mismatch = (F.col("paid_total") != F.col("price_total")).eqNullSafe(True)
    return (
        order_metrics.groupBy("order_id")
        .agg(*[F.max(name).alias(name) for name in order_metrics.columns[1:]])
        .fillna({"review_count": 0})
        .withColumns(
            {"multi_review": F.col("review_count") > 1, "payment_mismatch": is_mismatch}
        )
        .filter(F.col("multi_review") | F.col("payment_mismatch"))
    )


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the categories without an English translation, with the affected product count and revenue."""
    raw = RawTables.open(spark, raw_dir)
    category_col = "product_category_name"
    products = raw.current(PRODUCTS, category_col).filter(
        ~F.col(category_col).isin(*MANUAL_TRANSLATIONS)
    )
    sales = (
        raw.current(ORDER_ITEMS, "product_id", "price")
        .groupBy("product_id")
        .agg(F.count("*").alias("lines"), F.sum("price").alias("price"))
    )
    return (
        products.join(raw[TRANSLATIONS].dropna(), category_col, "left_anti")
        .join(sales, "product_id", "left")
        .groupBy(category_col)
        .agg(
            F.count("*").alias("product_count"),
            zero_if_null(F.sum("lines")).alias("line_count"),
            total("price").alias("revenue"),
        )
    )


def price_outliers(
    spark: SparkSession, raw_dir: str, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Flag order lines priced more than ``factor`` times above or below their product's exact median price.

    Products with fewer than ``min_lines`` priced lines, or without a positive median, have no baseline and are skipped.
    """
    order_lines = checkpoint(
        RawTables.open(spark, raw_dir)
        .current(ORDER_ITEMS, "product_id", "price")
        .dropna()
    )
    medians = (
        exact_quantiles(
            order_lines, "product_id", "price", {"median_price": Fraction(1, 2)}
        )
        .select(
            "product_id", "median_price", F.col("value_count").alias("product_lines")
        )
        .filter((F.col("product_lines") >= min_lines) & (F.col("median_price") > 0))
    )
    price = F.col("price")
    median = F.col("median_price")
    return skew_join(order_lines, medians, "product_id", "inner").filter(
        (price > median * factor) | (price * factor < median)
    )
