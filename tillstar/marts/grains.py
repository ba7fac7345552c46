"""Current orders, order lines and buyers at the grains shared by several reports.

Facts are aggregated to one row per order before they are joined. This prevents join fan-out and
reduces skew from very large orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import is_low_score, is_valid_score, total
from tillstar.operators.joins import skew_join
from tillstar.sources.declared import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from tillstar.sources.raw import RawTables

PURCHASED_AT = "order_purchase_timestamp"
ESTIMATED_DELIVERY_DATE = "order_estimated_delivery_date"
DELIVERED_AT = "order_delivered_customer_date"
BUYER_ID = "customer_unique_id"
CATEGORY = "product_category_name"


def get_purchases(raw: RawTables, *columns: str) -> DataFrame:
    """Return the order ID, purchase timestamp and ``columns`` of orders with a non-null purchase timestamp."""
    return raw.current(ORDERS, PURCHASED_AT, *columns).dropna(subset=PURCHASED_AT)


def get_purchases_with_customer(raw: RawTables, *columns: str) -> DataFrame:
    """Return :func:`get_purchases` with ``customer_id``, the buyer ID and the upper-cased state, null where unknown."""
    addresses = raw.current(CUSTOMERS, BUYER_ID, "customer_state").withColumn(
        "customer_state", F.upper("customer_state")
    )
    return skew_join(
        get_purchases(raw, "customer_id", *columns), addresses, "customer_id"
    )


def buyer_purchases(raw: RawTables) -> DataFrame:
    """Return the rows of :func:`get_purchases_with_customer` with a non-null buyer ID."""
    return get_purchases_with_customer(raw).filter(F.col(BUYER_ID).isNotNull())


def purchased_lines(raw: RawTables, *columns: str) -> DataFrame:
    """Return the key, ``columns`` and purchase timestamp of each line whose order is in :func:`get_purchases`."""
    return skew_join(
        raw.current(ORDER_ITEMS, *columns), get_purchases(raw), "order_id", "inner"
    )


def get_seller_states(raw: RawTables) -> DataFrame:
    """Return one upper-cased state per seller, taking the minimum if the manually maintained table has several."""
    return (
        raw[SELLERS]
        .groupBy("seller_id")
        .agg(F.min(F.upper("seller_state")).alias("seller_state"))
    )


def with_category(df: DataFrame, raw: RawTables) -> DataFrame:
    """Add the untranslated category of each row's ``product_id``, null if the product is unknown."""
    return skew_join(df, raw.current(PRODUCTS, CATEGORY), "product_id")


def aggregate_order_categories(raw: RawTables) -> DataFrame:
    """Compute ``line_count`` and ``revenue`` per order and category."""
    return (
        with_category(raw.current(ORDER_ITEMS, "product_id", "price"), raw)
        .groupBy("order_id", CATEGORY)
        .agg(F.count("*").alias("line_count"), F.sum("price").alias("revenue"))
    )


def aggregate_order_items(raw: RawTables) -> DataFrame:
    """Aggregate order lines to one row per order. Spark prunes the aggregates that a report does not use."""
    return (
        raw.current(ORDER_ITEMS, "seller_id", "price", "freight_value")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("seller_id").alias("seller_count"),
            total("price").alias("price_total"),
            total("freight_value").alias("freight_total"),
        )
    )


def aggregate_order_payments(raw: RawTables) -> DataFrame:
    """Aggregate payments to one row per order. The main payment is the largest; ties go to the first in sequence."""
    sort_key = F.struct("payment_value", -F.col("payment_sequential").cast("long"))
    return (
        raw.current(PAYMENTS, "payment_type", "payment_value")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            total("payment_value").alias("paid_total"),
            F.max_by("payment_type", sort_key).alias("main_payment_type"),
        )
    )


def aggregate_order_ratings(raw: RawTables) -> DataFrame:
    """Aggregate valid ratings to one row per order, with the rating count, low score count and score total."""
    return (
        raw.current(REVIEWS, "review_score")
        .filter(is_valid_score())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.count_if(is_low_score()).alias("low_count"),
            F.sum("review_score").alias("score_total"),
        )
    )
