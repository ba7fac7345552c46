"""Sales reports: the dashboard extract, the order summary, trends and the cube."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import zero_if_null, safe_divide, is_valid_score, total
from tillstar.functions.times import truncate_to_day, truncate_to_month
from tillstar.marts.grains import (
    BUYER_ID,
    CATEGORY,
    PURCHASED_AT,
    aggregate_order_categories,
    aggregate_order_items,
    get_purchases_with_customer,
    aggregate_order_payments,
    get_purchases,
)
from tillstar.operators.joins import skew_join
from tillstar.sources.declared import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
)
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema
from tillstar.warehouse.models import translate_category

YOY_LAG_DAYS = 364


def sales_line_extract(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard extract: one row per current order line, with order, buyer, seller and category.

    If the manually maintained tables have several states per seller or names per category, the minimum is used.
    """
    raw = RawTables.open(spark, raw_dir)
    orders = skew_join(
        raw.current(ORDERS, "order_status", PURCHASED_AT, "customer_id"),
        raw.current(CUSTOMERS, BUYER_ID, "customer_state"),
        "customer_id",
    )
    orders = orders.withColumnRenamed(
        "customer_id", "customer_address_id"
    ).withColumnRenamed(BUYER_ID, "customer_id")
    sellers = (
        raw[SELLERS]
        .groupBy("seller_id")
        .agg(F.min("seller_state").alias("seller_state"))
    )
    translations = (
        raw[TRANSLATIONS]
        .groupBy(CATEGORY)
        .agg(F.min("product_category_name_english").alias("english"))
    )
    products = skew_join(
        raw.current(PRODUCTS, CATEGORY), translations, CATEGORY
    ).select("product_id", translate_category(CATEGORY, "english").alias("category"))
    lines = raw.current(
        ORDER_ITEMS, "product_id", "seller_id", "price", "freight_value"
    )
    # Join orders last: their columns are the widest, and this keeps them out of further shuffles.
    joined = skew_join(
        skew_join(skew_join(lines, sellers, "seller_id"), products, "product_id"),
        orders,
        "order_id",
    )
    extract = joined.select(
        *lines.columns, *orders.columns[1:], "seller_state", "category"
    )
    return Schema(spark, target_dir).store("sales_line_extract", extract)


def order_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row per order with the totals of its lines, payments and reviews."""
    raw = RawTables.open(spark, raw_dir)
    reviews = (
        raw.current(REVIEWS, "review_score")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("review_count"),
            F.avg(F.when(is_valid_score(), F.col("review_score"))).alias("mean_score"),
        )
    )
    summary = raw.current(ORDERS, "order_status")
    for totals in (aggregate_order_items(raw), aggregate_order_payments(raw), reviews):
        summary = summary.join(totals, "order_id", "left")
    return summary.withColumns(
        {
            name: zero_if_null(name)
            for name in summary.columns
            if name.endswith(("_count", "_total"))
        }
    )


def daily_sales_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute orders and revenue for every calendar day, with rolling 7-day, cumulative and prior-year revenue.

    The windows run after the aggregation, over one row per day.
    """
    raw = RawTables.open(spark, raw_dir)
    daily_sales = (
        get_purchases(raw)
        .join(aggregate_order_items(raw), "order_id", "left")
        .groupBy(truncate_to_day(PURCHASED_AT).alias("day"))
        .agg(F.count("*").alias("order_count"), total("price_total").alias("revenue"))
        .withColumn(
            "quiet_until",
            F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"),
        )
    )
    has_sales = F.col("purchase_date") == F.col("day")
    gap_filled = daily_sales.withColumn(
        "purchase_date", F.explode(F.sequence("day", "quiet_until"))
    ).select(
        "purchase_date",
        *[
            zero_if_null(F.when(has_sales, F.col(name))).alias(name)
            for name in ("order_count", "revenue")
        ]
    )
    day_window = Window.orderBy("purchase_date")
    return gap_filled.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(day_window.rowsBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(day_window),
            "revenue_year_ago": F.lag("revenue", YOY_LAG_DAYS).over(day_window),
        }
    )


def monthly_category_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute revenue per month and category, with its share of the monthly total and month-over-month growth."""
    raw = RawTables.open(spark, raw_dir)
    month_window = Window.partitionBy(CATEGORY).orderBy("purchase_month")
    sold_last_month = F.lag("purchase_month").over(month_window) == F.add_months(
        "purchase_month", -1
    )
    revenue = F.col("revenue")
    previous_revenue = F.when(sold_last_month, F.lag("revenue").over(month_window))
    return (
        aggregate_order_categories(raw)
        .join(get_purchases(raw), "order_id")
        .groupBy(truncate_to_month(PURCHASED_AT).alias("purchase_month"), CATEGORY)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("line_count").alias("line_count"),
            total("revenue").alias("revenue"),
        )
        .withColumn(
            "month_share",
            safe_divide(
                revenue, F.sum(revenue).over(Window.partitionBy("purchase_month"))
            ),
        )
        .withColumn("growth", safe_divide(revenue - previous_revenue, previous_revenue))
    )


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate orders, buyers, lines and revenue by year, state and category, with all subtotals and exact counts.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for state and 1 for category. Distinct
    counts in a cube would expand each line to 24 rows, so lines are pre-aggregated by order and category instead.
    Since an order has one year and one state, order counts are then additive, and only buyers need a second
    aggregation.
    """
    raw = RawTables.open(spark, raw_dir)
    dimensions = ("purchase_year", "customer_state", CATEGORY)
    is_first_category = (
        F.row_number().over(Window.partitionBy("order_id").orderBy(CATEGORY)) == 1
    )
    sales = (
        aggregate_order_categories(raw)
        .withColumn("first_category", is_first_category)
        .join(get_purchases_with_customer(raw), "order_id")
        .withColumn("purchase_year", F.year(PURCHASED_AT))
    )
    grouping_sets = [
        (*keys, BUYER_ID)
        for size in range(len(dimensions) + 1)
        for keys in combinations(dimensions, size)
    ]
    per_buyer = sales.groupingSets(grouping_sets, *dimensions, BUYER_ID).agg(
        F.shiftright(F.grouping_id(), 1).cast("int").alias("total_level"),
        F.when(F.grouping(CATEGORY) == 1, F.count_if("first_category"))
        .otherwise(F.count("*"))
        .alias("orders"),
        F.sum("line_count").alias("lines"),
        F.sum("revenue").alias("spend"),
    )
    return per_buyer.groupBy("total_level", *dimensions).agg(
        F.sum("orders").alias("order_count"),
        F.count(BUYER_ID).alias("buyer_count"),
        F.sum("lines").alias("line_count"),
        total("spend").alias("revenue"),
    )
