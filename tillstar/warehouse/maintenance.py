"""Maintenance jobs for the order items fact table. Each job commits a new table version atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import surrogate_key
from tillstar.functions.measures import total
from tillstar.functions.times import truncate_to_month
from tillstar.operators.joins import skew_join, union_all
from tillstar.operators.skew import NO_HOT_KEYS, detect_hot_keys
from tillstar.operators.versions import filter_unseen_rows
from tillstar.session import written
from tillstar.sources.declared import ORDERS
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import FOLDER, Schema, Table
from tillstar.warehouse.materialize import materialize
from tillstar.warehouse.models import FACT_ORDER_ITEMS, ORDER_ITEM_FACT_COLUMNS


def late_order_repair(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load ``fact_order_items``, backfill customers from late-arriving orders, and return the full table."""
    raw = RawTables.open(spark, raw_dir)
    table = materialize(FACT_ORDER_ITEMS, raw, Schema(spark, target_dir))
    backfill_customers(table, raw.current(ORDERS, "customer_id"))
    return table.read()


def backfill_customers(fact_table: Table, orders_df: DataFrame) -> None:
    """Fill null ``customer_id`` values from the matching orders and recompute those rows' surrogate keys.

    A backfilled row is dropped if its new key already exists in the table. Only the affected folders are
    rewritten, and nothing is committed if there are none.
    """
    key = FACT_ORDER_ITEMS.key
    has_customer = F.col("customer_id").isNotNull()
    missing_customer_df = (
        fact_table.read_by_folder().filter(~has_customer).drop("customer_id")
    )
    hot_orders = detect_hot_keys(missing_customer_df, "order_id")
    joined_df = written(
        skew_join(missing_customer_df, orders_df, "order_id", hot=hot_orders)
    )
    affected_batch = fact_table.folders_of(joined_df.filter(has_customer))
    if not affected_batch.folders:
        return
    backfilled_df = (
        joined_df.filter(has_customer)
        .drop(FOLDER)
        .withColumn(key, surrogate_key(*ORDER_ITEM_FACT_COLUMNS))
    )
    new_rows_df = filter_unseen_rows(
        backfilled_df,
        key,
        fact_table.keys_like(backfilled_df, key),
        detect_hot_keys(backfilled_df, key) if hot_orders else NO_HOT_KEYS,
    )
    unmatched_df = joined_df.filter(
        ~has_customer & F.col(FOLDER).isin(*affected_batch.folders)
    ).drop(FOLDER)
    fact_table.replace_folders(
        affected_batch,
        union_all(
            [
                fact_table.read_batch(affected_batch).filter(has_customer),
                unmatched_df,
                new_rows_df,
            ]
        ),
    )


def line_table_compaction(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load ``fact_order_items``, compact it into one partition per shipping month, and return partition stats."""
    table = materialize(
        FACT_ORDER_ITEMS, RawTables.open(spark, raw_dir), Schema(spark, target_dir)
    )
    compact_by_month(table, "shipping_limit_date", FACT_ORDER_ITEMS.key)
    file_id = F.xxhash64("_metadata.file_path").alias("file_id")
    return (
        table.read()
        .select(
            truncate_to_month("shipping_limit_date").alias("ship_month"),
            FACT_ORDER_ITEMS.key,
            "price",
            file_id,
        )
        .groupBy("ship_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(FACT_ORDER_ITEMS.key).alias("distinct_keys"),
            total("price").alias("price_total"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )


def compact_by_month(table: Table, timestamp_col: str, key: str) -> None:
    """Rewrite a table partitioned by month. The rebalance hint merges small files and splits large partitions."""
    df = table.read()
    salted_df = df.withColumns(
        {
            "month": truncate_to_month(timestamp_col),
            "salt": detect_hot_keys(df, key).salt(table.spark),
        }
    )
    table.replace(
        table.stage(
            salted_df.hint("rebalance", "month", "salt").drop("salt"),
            partition_by="month",
        )
    )
