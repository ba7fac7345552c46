"""Streaming monitors for data quality and customer satisfaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    pass_or_fail,
    safe_divide,
    is_low_score,
    is_valid_score,
)
from tillstar.operators.joins import union_all
from tillstar.sources.declared import EXPORT_DATE, ORDER_ITEMS, REVIEWS
from tillstar.sources.tables import Schema
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    maintain_running_totals,
    read_raw_stream,
)
from tillstar.streaming.state import deduplicate_stream

_NULL_COUNT_COLUMNS = {
    "null_product_rows": "product_id",
    "null_seller_rows": "seller_id",
    "null_price_rows": "price",
}
_ANSWERED_AT = "review_answer_timestamp"


def stream_quality_monitor(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a report per order item export, failing those with duplicate keys or a mostly null column.

    To count duplicates, every row adds 1 and the first occurrence of each key subtracts 1.
    """
    items_stream = read_raw_stream(spark, raw_dir, ORDER_ITEMS, trigger)
    row_deltas = items_stream.select(
        EXPORT_DATE,
        F.lit(1).alias("row_count"),
        F.lit(1).alias("repeated_rows"),
        *[
            F.col(column).isNull().cast("int").alias(name)
            for name, column in _NULL_COUNT_COLUMNS.items()
        ],
    )
    key_deltas = deduplicate_stream(
        items_stream.select(EXPORT_DATE, *ORDER_ITEMS.key)
    ).select(EXPORT_DATE, F.lit(-1).alias("repeated_rows"))

    def with_status(report_df: DataFrame) -> DataFrame:
        is_mostly_null = F.greatest(*_NULL_COUNT_COLUMNS) * 2 > F.col("row_count")
        return report_df.withColumn(
            "status", pass_or_fail((F.col("repeated_rows") > 0) | is_mostly_null)
        )

    table = Schema(spark, target_dir).table("line_quality")
    return maintain_running_totals(
        table,
        union_all([row_deltas, key_deltas]),
        trigger,
        [EXPORT_DATE],
        finish=with_status,
    )


def stream_review_score_windows(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return metrics for deduplicated ratings over seven-day sliding windows starting at midnight."""
    ratings_stream = deduplicate_stream(
        read_raw_stream(spark, raw_dir, REVIEWS, trigger)
        .filter(is_valid_score() & F.col(_ANSWERED_AT).isNotNull())
        .select(*REVIEWS.key, "review_score", _ANSWERED_AT)
    )

    def assign_windows(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn(
            "window", F.window(_ANSWERED_AT, "7 days", "1 day")
        ).select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.lit(1).alias("rating_count"),
            is_low_score().cast("int").alias("low_count"),
            F.col("review_score").alias("score_total"),
        )

    def with_mean_score(windows_df: DataFrame) -> DataFrame:
        return windows_df.withColumn(
            "mean_score", safe_divide(F.col("score_total"), F.col("rating_count"))
        )

    table = Schema(spark, target_dir).table("review_score_windows")
    return maintain_running_totals(
        table,
        ratings_stream,
        trigger,
        ["window_start", "window_end"],
        assign_windows,
        with_mean_score,
    ).drop("score_total")
