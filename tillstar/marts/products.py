"""Product reports: revenue rankings and ABC classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import safe_divide, total
from tillstar.marts.grains import CATEGORY
from tillstar.operators.ordered import with_running_totals
from tillstar.sources.declared import ORDER_ITEMS, PRODUCTS
from tillstar.sources.raw import RawTables

CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def top_products_per_category(
    spark: SparkSession, raw_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category. Each task keeps only its local top rows for the ranking."""
    raw = RawTables.open(spark, raw_dir)
    sales = (
        raw.current(ORDER_ITEMS, "product_id", "seller_id", "price")
        .groupBy("product_id")
        .agg(
            total("price").alias("revenue"),
            F.count("*").alias("line_count"),
            F.count_distinct("seller_id").alias("seller_count"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(CATEGORY).orderBy(F.desc("revenue"), "product_id")
    )
    return (
        sales.join(raw.current(PRODUCTS, CATEGORY).dropna(), "product_id")
        .select(CATEGORY, rank.alias("revenue_rank"), *sales.columns)
        .filter(F.col("revenue_rank") <= top)
    )


def product_revenue_pareto(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank products by revenue: class A covers the first 80% of cumulative revenue, B up to 95%, and C the rest."""
    products = (
        RawTables.open(spark, raw_dir)
        .current(ORDER_ITEMS, "product_id", "price")
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(total("price").alias("revenue"))
        .filter(F.col("revenue") > 0)
        .withColumn("highest_first", -F.col("revenue"))
    )
    increments = {"revenue_rank": F.lit(1), "earned": F.col("revenue")}
    ranked = with_running_totals(
        products, [], ["highest_first", "product_id"], increments
    )
    total_revenue = F.col("overall")
    prior_revenue_x100 = (F.col("earned") - F.col("revenue")) * 100
    return ranked.withColumn("overall", ranked.agg(F.sum("revenue")).scalar()).select(
        "product_id",
        "revenue",
        "revenue_rank",
        safe_divide(F.col("earned"), total_revenue).alias("cumulative_share"),
        F.when(prior_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(prior_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
