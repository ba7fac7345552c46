"""Accepted-value and volume checks for incoming exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    BEST_SCORE,
    WORST_SCORE,
    zero_if_null,
    pass_or_fail,
    safe_divide,
)
from tillstar.operators.checks import check_accepted_values
from tillstar.operators.joins import union_all
from tillstar.session import checkpoint
from tillstar.sources.declared import (
    CUSTOMERS,
    DATED_SOURCES,
    EXPORT_DATE,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
)
from tillstar.sources.raw import RawTables

_ZIP_PREFIX = r"RLIKE r'^[0-9]{5}\z'"
_STATE = r"RLIKE r'^[A-Z]{2}\z'"
# Accepted values per source column, as SQL predicate fragments that follow the column name.
DOMAINS = {
    CUSTOMERS: {"customer_zip_code_prefix": _ZIP_PREFIX, "customer_state": _STATE},
    SELLERS: {"seller_zip_code_prefix": _ZIP_PREFIX, "seller_state": _STATE},
    ORDERS: {
        "order_status": "IN ('created', 'approved', 'invoiced', 'shipped', 'delivered', 'canceled', 'unavailable')"
    },
    ORDER_ITEMS: {"price": "> 0", "freight_value": ">= 0"},
    PAYMENTS: {
        "payment_type": "IN ('credit_card', 'bank_slip', 'wallet', 'debit_card', 'voucher')",
        "payment_installments": "> 0",
        "payment_value": "> 0",
    },
    REVIEWS: {"review_score": f"BETWEEN {WORST_SCORE} AND {BEST_SCORE}"},
}


def dq_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count raw values outside their column's domain, such as unknown statuses or zips missing a leading zero.

    These values pass the null and uniqueness tests, and each spelling gets its own surrogate key.
    """
    raw = RawTables.open(spark, raw_dir)
    return union_all(
        check_accepted_values(raw[source], domains).select(
            F.lit(source.raw_name).alias("source_table"), "*"
        )
        for source, domains in DOMAINS.items()
    )


def dq_export_volume(
    spark: SparkSession, raw_dir: str, factor: float = 4.0
) -> DataFrame:
    """Detect truncated, missing and oversized exports from each table's new keys per day covered.

    Exports arrive at irregular intervals and resend old rows, so row counts are a poor signal. A table fails if
    an export has no new keys for it, or ``factor`` times more or fewer per day than the median of the other
    exports. Without a baseline, as for the first export, the status is ``unchecked``.
    """
    raw = RawTables.open(spark, raw_dir)
    new_key_counts = checkpoint(
        union_all(
            raw[source]
            .groupBy(*source.key)
            .agg(F.min(EXPORT_DATE).alias(EXPORT_DATE))
            .select(F.lit(source.raw_name).alias("source_table"), EXPORT_DATE)
            for source in DATED_SOURCES
        )
        .groupBy("source_table", EXPORT_DATE)
        .count()
    )
    exports = union_all(
        raw[source].select(EXPORT_DATE) for source in DATED_SOURCES
    ).distinct()
    expected_exports = exports.withColumn(
        "source_table", F.explode(F.lit([source.raw_name for source in DATED_SOURCES]))
    )
    export_window = Window.partitionBy("source_table").orderBy(EXPORT_DATE)
    new_keys = F.col("new_keys")
    daily_rate = F.col("new_keys_per_day")
    change_ratio = F.col("change")
    rates = F.collect_list(
        F.when(daily_rate > 0, F.struct(daily_rate.alias("rate"), EXPORT_DATE))
    )
    other_rates = F.filter(
        F.sort_array("rates"), lambda entry: entry[EXPORT_DATE] != F.col(EXPORT_DATE)
    )["rate"]
    median = (
        sum(
            F.get(other_rates, F.shiftright(F.array_size(other_rates) - offset, 1))
            for offset in (0, 1)
        )
        / 2
    )
    is_failed = (new_keys == 0) | ~change_ratio.between(1 / factor, factor)
    return (
        expected_exports.join(new_key_counts, ["source_table", EXPORT_DATE], "left")
        .select("source_table", EXPORT_DATE, zero_if_null("count").alias("new_keys"))
        .withColumn(
            "days_covered",
            F.datediff(EXPORT_DATE, F.lag(EXPORT_DATE).over(export_window)),
        )
        .withColumn("new_keys_per_day", safe_divide(new_keys, F.col("days_covered")))
        .withColumn("rates", rates.over(Window.partitionBy("source_table")))
        .withColumn("change", safe_divide(daily_rate, median))
        .withColumn(
            "status",
            F.when(is_failed.isNull(), "unchecked").otherwise(pass_or_fail(is_failed)),
        )
        .drop("rates")
    )
