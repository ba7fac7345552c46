"""Roll back a bad export from the incremental tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join, bloom_filtered_join
from tillstar.session import run_concurrently, create_local_df, written
from tillstar.sources.declared import DATED_SOURCES, EXPORT_DATE
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import FOLDER, Schema, Table
from tillstar.warehouse.materialize import (
    get_load_stats,
    materialize,
    get_rolled_back_exports,
)
from tillstar.warehouse.models import MODELS, Model

_ROLLBACK_REPORT_SCHEMA = (
    "model string, withdrawn_export date, rows_before long, rows_removed long, rows_restored long, "
    "rows_after long, distinct_keys long"
)


def export_rollback(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    export_date: str | None = None,
) -> DataFrame:
    """Load the incremental tables, then roll back one export, by default the second most recent.

    Afterwards each table matches a load of all the other exports, and later loads skip the rolled-back export.
    The raw tables are not modified. The rollback is atomic per table and idempotent.
    """
    raw = RawTables.open(spark, raw_dir)
    target = Schema(spark, target_dir)
    export = export_date or next(iter(raw.export_dates(*DATED_SOURCES)[-2:]), None)
    rollback_date = export and date.fromisoformat(export)

    def roll_back(model: Model) -> tuple:
        table = materialize(model, raw, target)
        rows_before = table.read().count()
        rows_restored = (
            roll_back_model_export(model, raw, table, rollback_date.isoformat())
            if rollback_date
            else 0
        )
        # Convert the hex keys to binary to halve their size in the shuffle.
        rows_after, distinct_keys = (
            table.read().agg(F.count("*"), F.count_distinct(F.unhex(model.key))).first()
        )
        return (
            model.name,
            rollback_date,
            rows_before,
            rows_before + rows_restored - rows_after,
            rows_restored,
            rows_after,
            distinct_keys,
        )

    incremental_models = [model for model in MODELS if model.incremental]
    return create_local_df(
        spark,
        run_concurrently(spark, roll_back, incremental_models),
        _ROLLBACK_REPORT_SCHEMA,
    )


def roll_back_model_export(
    model: Model, raw: RawTables, table: Table, export: str
) -> int:
    """Remove the keys first seen in ``export``, and restore each from the next export that contains it.

    Only the orders in the export are recomputed, and only the folders containing a removed key are
    rewritten. All other rows are filtered out before any shuffle. Returns the number of rows restored.
    """
    if export in get_rolled_back_exports(table):
        return 0
    load_stats = {
        export_date: dict(stats)
        for export_date, stats in get_load_stats(table).items()
        if export_date != export
    }
    order_ids_df = written(
        raw.only([export])[model.source].select("order_id").distinct()
    )
    loaded_raw = raw.only([*load_stats, export])
    affected_raw = RawTables(
        lambda source: bloom_filtered_join(
            loaded_raw[source], order_ids_df, "order_id", "left_semi"
        )
    )
    candidates_df = written(model.derive(affected_raw))

    export_date = F.col(EXPORT_DATE)
    rollback_date = F.lit(export).cast("date")
    later_export_date = F.when(export_date > rollback_date, export_date)
    key_dates_df = candidates_df.groupBy(model.key).agg(
        F.min(export_date).alias("first"), F.min(later_export_date).alias("next")
    )
    removed_df = written(
        key_dates_df.filter(F.col("first") == rollback_date).select(
            model.key, F.col("next").alias(EXPORT_DATE)
        )
    )
    restored_df = written(
        skew_join(candidates_df, removed_df, [model.key, EXPORT_DATE], "left_semi")
    )
    restored_counts = dict(
        restored_df.groupBy(export_date.cast("string")).count().collect()
    )
    for later_export, count in restored_counts.items():
        load_stats[later_export]["rows_added"] += count

    removed_keys_df = removed_df.select(model.key)
    existing_keys_df = table.read_by_folder().select(model.key, FOLDER)
    affected_batch = table.folders_of(
        bloom_filtered_join(existing_keys_df, removed_keys_df, model.key, "left_semi")
    )
    retained_df = bloom_filtered_join(
        table.read_batch(affected_batch), removed_keys_df, model.key, "left_anti"
    )
    replacement_df = retained_df.unionByName(restored_df.drop(EXPORT_DATE))
    table.replace_folders(
        affected_batch,
        replacement_df,
        exports=load_stats,
        withdrawn=sorted([*get_rolled_back_exports(table), export]),
    )
    return sum(restored_counts.values())
