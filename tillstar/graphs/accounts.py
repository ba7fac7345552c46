"""Identity resolution for customer accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.marts.grains import BUYER_ID
from tillstar.operators.components import connected_components
from tillstar.operators.joins import skew_join
from tillstar.session import checkpoint
from tillstar.sources.declared import CUSTOMERS, ORDERS, REVIEWS
from tillstar.sources.raw import RawTables


def linked_customer_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group accounts into connected components, linking accounts whose orders share a review.

    Each account is linked only to the minimum account ID for the review, which yields the same
    components as linking every pair of accounts.
    """
    raw = RawTables.open(spark, raw_dir)
    customers = raw.current(CUSTOMERS, BUYER_ID).dropna()
    review_keys = raw[REVIEWS].select(*REVIEWS.key)
    shared_reviews = (
        review_keys.groupBy("review_id")
        .agg((F.min("order_id") < F.max("order_id")).alias("shared"))
        .filter("shared")
    )
    shared_review_keys = skew_join(
        review_keys, shared_reviews, "review_id", "left_semi"
    )
    review_orders = skew_join(
        shared_review_keys, raw.current(ORDERS, "customer_id"), "order_id", "inner"
    )
    authors = checkpoint(
        skew_join(review_orders, customers, "customer_id", "inner")
        .select("review_id", BUYER_ID)
        .distinct()
    )
    min_authors = authors.groupBy("review_id").agg(
        F.min(BUYER_ID).alias("first_author")
    )
    edges = skew_join(authors, min_authors, "review_id").select(
        BUYER_ID, "first_author"
    )
    accounts = raw[CUSTOMERS].select(BUYER_ID).dropna().distinct()
    return connected_components(accounts, edges).toDF(
        BUYER_ID, "person_id", "account_count"
    )
