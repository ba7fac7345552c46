"""Payment reports: payment type mix and reconciliation of billed and paid amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import safe_divide, total
from tillstar.functions.times import truncate_to_month
from tillstar.marts.grains import (
    PURCHASED_AT,
    aggregate_order_items,
    aggregate_order_payments,
    get_purchases,
)
from tillstar.operators.joins import skew_join
from tillstar.sources.declared import ORDERS, PAYMENTS
from tillstar.sources.raw import RawTables


def payment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each payment type's share of the amount paid and its mean installments, per purchase month.

    Payments with no matching order or no purchase timestamp are grouped under a null month.
    """
    raw = RawTables.open(spark, raw_dir)
    installments = F.col("payment_installments")
    paid_total = total("payment_value")
    return (
        skew_join(
            raw.current(PAYMENTS, *PAYMENTS.values), get_purchases(raw), "order_id"
        )
        .withColumns(
            {
                "purchase_month": truncate_to_month(PURCHASED_AT),
                "payment_type": F.lower("payment_type"),
            }
        )
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            paid_total.alias("paid_total"),
            safe_divide(
                paid_total, F.sum(paid_total).over(Window.partitionBy("purchase_month"))
            ).alias("month_share"),
            F.avg(F.when(installments >= 1, installments)).alias("mean_installments"),
        )
    )


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile billed and paid amounts by month and outcome. Each order line and payment is counted exactly once."""
    raw = RawTables.open(spark, raw_dir)
    billed = F.col("price_total") + F.col("freight_total")
    paid = F.col("paid_total")
    outcome = (
        F.when(billed.isNull() & paid.isNull(), "empty")
        .when(billed.isNull(), "no_lines")
        .when(paid.isNull(), "no_payments")
        .when(paid == billed, "balanced")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    return (
        raw.current(ORDERS, PURCHASED_AT)
        .join(aggregate_order_items(raw), "order_id", "full")
        .join(aggregate_order_payments(raw), "order_id", "full")
        .groupBy(
            truncate_to_month(PURCHASED_AT).alias("purchase_month"),
            outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("order_count"),
            total(billed).alias("billed_total"),
            total(paid).alias("paid_total"),
        )
    )
