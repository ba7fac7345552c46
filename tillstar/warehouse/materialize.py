"""Model materialization: full rebuilds, and incremental loads that append only rows with new keys."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.versions import UNSEEN
from tillstar.sources.declared import EXPORT_DATE
from tillstar.sources.raw import (
    RawTables,
    plan_backfill_batches,
    get_export_columns,
    is_in_exports,
    get_pending_exports,
    merge_signatures,
)
from tillstar.sources.tables import Schema, Table
from tillstar.warehouse import models
from tillstar.warehouse.models import Model


def materialize(
    model: Model, raw: RawTables, target: Schema, full_refresh: bool = False
) -> Table:
    """Bring the model's table in ``target`` up to date with the raw tables.

    An export that has changed since it was loaded is reprocessed, and raw tables without export dates are treated
    as a single new export. With ``full_refresh``, an incremental table is rebuilt from scratch in one batch, which
    is required after a schema change. A full refresh also reloads rolled-back exports.
    """
    table = target.table(model.name)
    if full_refresh:
        table.start_over()
    if not model.incremental:
        table.replace(model.derive(raw))
    elif get_export_columns(raw[model.source]):
        signatures = raw.signatures(model.source, *model.joined)
        source_signatures = raw.signatures(model.source)
        eligible_signatures = {
            export: signatures[export]
            for export in source_signatures
            if export not in get_rolled_back_exports(table)
        }
        pending_exports = get_pending_exports(eligible_signatures, table)
        pending_raw = raw.without(signatures.keys() - pending_exports)
        for batch_exports in (
            [pending_exports]
            if full_refresh
            else plan_backfill_batches(pending_exports, table)
        ):
            _load_exports(
                model,
                pending_raw,
                batch_exports,
                table,
                merge_signatures(table, eligible_signatures, batch_exports),
            )
    else:
        table.append(model.offered(raw, table).filter(UNSEEN).drop(UNSEEN))
    return table


def get_load_stats(table: Table) -> dict[str, dict[str, int]]:
    """Return ``batch_rows`` and ``rows_added`` for each export loaded into an incremental table."""
    return table.note.get("exports", {})


def get_rolled_back_exports(table: Table) -> list[str]:
    """Return the rolled-back exports, which incremental loads skip."""
    return table.note.get("withdrawn", [])


def _load_exports(
    model: Model,
    raw: RawTables,
    exports: list[str],
    table: Table,
    signatures: dict[str, str],
) -> None:
    """Append the exports' new rows and commit them atomically with their load stats.

    Rows are counted in the write stage, where Spark counts a retried task only once. If the table's folder limit
    allows, each export is written to its own folder, so that rolling one back does not rewrite the others.
    """
    candidates_df = model.offered(raw.only(exports), table, one_export=len(exports) < 2)
    observation = Observation()
    observed_df = candidates_df.observe(
        observation, F.array(*map(_aggregate_load_stats, exports)).alias("figures")
    )
    new_rows_df = observed_df.filter(UNSEEN).drop(UNSEEN)
    partition_by_export = len(exports) > 1 and table.has_room_for(len(exports))
    batch = (
        table.stage(new_rows_df, partition_by=EXPORT_DATE)
        if partition_by_export
        else table.stage(new_rows_df.drop(EXPORT_DATE))
    )
    load_stats = dict(get_load_stats(table))
    for export, (batch_rows, rows_added) in zip(exports, observation.get["figures"]):
        previous_rows_added = (
            load_stats[export]["rows_added"] if export in load_stats else 0
        )
        load_stats[export] = {
            "batch_rows": batch_rows,
            "rows_added": previous_rows_added + rows_added,
        }
    table.append(batch, exports=load_stats, signatures=signatures)


def _aggregate_load_stats(export: str) -> Column:
    in_export = is_in_exports([export])
    return F.struct(
        F.count_if(in_export).alias("batch_rows"),
        F.count_if(in_export & F.col(UNSEEN)).alias("rows_added"),
    )


def _build_model(
    model: Model, spark: SparkSession, raw_dir: str, target_dir: str | None
) -> DataFrame:
    return materialize(
        model, RawTables.open(spark, raw_dir), Schema(spark, target_dir)
    ).read()


def dim_customers(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension, which maps each customer account to its address records."""
    return _build_model(models.DIM_CUSTOMERS, spark, raw_dir, target_dir)


def dim_customer_address(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the address dimension: zip prefix, city and state of every address record."""
    return _build_model(models.DIM_CUSTOMER_ADDRESS, spark, raw_dir, target_dir)


def dim_seller(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the seller dimension. Duplicate and null IDs are kept so that data quality checks report them."""
    return _build_model(models.DIM_SELLER, spark, raw_dir, target_dir)


def dim_products(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension with English category names, excluding products with a null category."""
    return _build_model(models.DIM_PRODUCTS, spark, raw_dir, target_dir)


def dim_orders(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load new exports into the order dimension. Unchanged orders are skipped; changed orders get a new version."""
    return _build_model(models.DIM_ORDERS, spark, raw_dir, target_dir)


def fact_order_items(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load new exports into the order items fact table, enriching each item with its order's ``customer_id``."""
    return _build_model(models.FACT_ORDER_ITEMS, spark, raw_dir, target_dir)


def fact_order_payments(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load new exports into the payments fact table, appending corrected payments as new versions."""
    return _build_model(models.FACT_ORDER_PAYMENTS, spark, raw_dir, target_dir)


def fact_order_reviews(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load new exports into the reviews fact table. An edited score adds a row; an edited comment does not."""
    return _build_model(models.FACT_ORDER_REVIEWS, spark, raw_dir, target_dir)
