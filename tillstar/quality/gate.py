"""Write-audit-publish (WAP): a batch is published to its table only after it passes its tests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import zero_if_null
from tillstar.operators.versions import UNSEEN
from tillstar.session import create_local_df
from tillstar.sources.declared import EXPORT_DATE
from tillstar.sources.raw import RawTables, get_pending_exports, merge_signatures
from tillstar.sources.tables import Batch, Schema, Table
from tillstar.warehouse.models import FACT_ORDER_PAYMENTS, Model

_AUDIT_SCHEMA = "export_date date, candidate_rows long, failing_keys long, published boolean, table_rows long"


def dq_audit_before_publish(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each payments export only if its new rows have unique keys; return the audit result per export."""
    return get_audit_log(
        audit_and_publish(
            FACT_ORDER_PAYMENTS,
            RawTables.open(spark, raw_dir),
            Schema(spark, target_dir),
        )
    )


def audit_and_publish(model: Model, raw: RawTables, target: Schema) -> Table:
    """Audit pending exports and append them to ``published_<model>``, quarantining failures in ``rejected_<model>``.

    Exports are processed sequentially, since a rejection changes which rows of the next export are new. If an
    export has changed since its audit, its rows that are still new are audited again.
    """
    published = target.table(f"published_{model.name}")
    rejected = target.table(f"rejected_{model.name}")
    audits = dict(published.note.get("audits", {}))
    signatures = raw.signatures(model.source, *model.joined)
    pending_exports = get_pending_exports(signatures, published)
    pending_raw = raw.without(signatures.keys() - pending_exports)
    for export in pending_exports:
        incoming_df = model.offered(
            pending_raw.only([export]), published, one_export=True
        )
        batch = published.stage(incoming_df.filter(UNSEEN).drop(UNSEEN))
        staged_df = published.read_batch(batch)
        audit_result = (
            staged_df.groupBy(model.key)
            .count()
            .agg(
                zero_if_null(F.sum("count")).alias("candidate_rows"),
                F.count_if(F.col("count") > 1).alias("failing_keys"),
            )
            .first()
        )
        if audit_result.failing_keys:
            rejected_batch = rejected.stage(
                staged_df.withColumn("export", F.lit(export)), partition_by="export"
            )
            rejected.replace_partitions(rejected_batch, [export])
            batch = Batch((), batch.schema)
        elif audits.get(export, {}).get("failing_keys"):
            rejected.replace_partitions(Batch((), batch.schema), [export])
        prior_published_rows = audits.get(export, {}).get("published_rows", 0)
        audits[export] = {
            "candidate_rows": prior_published_rows + audit_result.candidate_rows,
            "failing_keys": audit_result.failing_keys,
            "published_rows": prior_published_rows
            + (0 if audit_result.failing_keys else audit_result.candidate_rows),
        }
        processed_signatures = merge_signatures(published, signatures, [export])
        published.append(
            batch.without(EXPORT_DATE), audits=audits, signatures=processed_signatures
        )
    return published


def get_audit_log(published: Table) -> DataFrame:
    """Return one row per audited export, with the cumulative row count of the published table."""
    entries, table_rows = [], 0
    for export, audit in sorted(published.note.get("audits", {}).items()):
        passed = audit["failing_keys"] == 0
        table_rows += audit["published_rows"]
        entries.append(
            (
                date.fromisoformat(export),
                audit["candidate_rows"],
                audit["failing_keys"],
                passed,
                table_rows,
            )
        )
    return create_local_df(published.spark, entries, _AUDIT_SCHEMA)
