"""Change detection between consecutive exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import fingerprint
from tillstar.operators.joins import skew_join, union_all
from tillstar.operators.versions import with_previous_version
from tillstar.sources.declared import (
    DATED_SOURCES,
    EXPORT_DATE,
    ORDER_ITEMS,
    ORDERS,
    REVIEWS,
    Source,
)
from tillstar.sources.raw import RawTables


def export_change_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count new, changed, unchanged and duplicate rows per table and export."""
    raw = RawTables.open(spark, raw_dir)

    def detect_changes(source: Source) -> DataFrame:
        hashed_df = raw[source].withColumn("values", fingerprint(*source.values))
        df = with_previous_version(
            hashed_df.select(*source.key, EXPORT_DATE, "values.*"),
            source.key,
            EXPORT_DATE,
        )
        return df.select(
            F.lit(source.raw_name).alias("source_table"),
            EXPORT_DATE,
            "copies",
            "changed",
        )

    return (
        union_all(map(detect_changes, DATED_SOURCES))
        .groupBy("source_table", EXPORT_DATE)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_if(F.col("changed").isNull()).alias("new_keys"),
            F.count_if(F.col("changed")).alias("changed_keys"),
            F.count_if(~F.col("changed")).alias("unchanged_keys"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )


def review_score_edits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count review edits by old and new score, with the mean number of days until an export shows the edit."""
    scores = RawTables.open(spark, raw_dir)[REVIEWS].select(
        *REVIEWS.key, EXPORT_DATE, "review_score"
    )
    return (
        with_previous_version(scores, REVIEWS.key, EXPORT_DATE)
        .filter("changed")
        .groupBy(
            F.col("previous.review_score").alias("old_score"),
            F.col("review_score").alias("new_score"),
        )
        .agg(
            F.count("*").alias("edit_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg(F.datediff(EXPORT_DATE, F.col("previous")[EXPORT_DATE])).alias(
                "mean_days"
            ),
        )
    )


def late_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List order lines first exported without their parent order, and the days until that order arrived.

    ``resent`` is true if any export contains both, in which case the line appears twice in the line fact table.
    The collected arrays have one entry per export, regardless of how many rows or duplicates a key has.
    """
    raw = RawTables.open(spark, raw_dir)
    lines = (
        raw[ORDER_ITEMS]
        .groupBy(*ORDER_ITEMS.key)
        .agg(F.collect_set(EXPORT_DATE).alias("line_exports"))
    )
    orders = (
        raw[ORDERS]
        .groupBy("order_id")
        .agg(F.collect_set(F.struct(EXPORT_DATE, "customer_id")).alias("sightings"))
    )
    first_export = F.array_min("line_exports")
    order_exports = F.coalesce(F.col("sightings")[EXPORT_DATE], F.array())
    resolved = F.array_min(
        F.filter("sightings", lambda order: order[EXPORT_DATE] > first_export)
    )
    return (
        skew_join(lines, orders, "order_id")
        .filter(~F.array_contains(order_exports, first_export))
        .select(
            *ORDER_ITEMS.key,
            first_export.alias("first_export"),
            resolved[EXPORT_DATE].alias("resolved_export"),
            F.datediff(resolved[EXPORT_DATE], first_export).alias("wait_days"),
            resolved.customer_id.alias("customer_id"),
            F.arrays_overlap("line_exports", order_exports).alias("resent"),
        )
    )
