"""State across micro-batches, maintained by aggregations in Spark's state store.

``dropDuplicates`` and stateful Python functions shuffle every row, so all duplicates of a row land in one
task. An aggregation combines them before the shuffle. To identify a batch's new rows, rows are tagged with
``current_timestamp``: in a stream this is the batch start time, which Spark logs and reuses on replay.
In update mode, a batch then emits only the keys it touched, regardless of the total state size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import written
from tillstar.sources.tables import Table
from tillstar.streaming.ledger import ChangelogTable
from tillstar.streaming.runner import is_batch_committed

_BATCH = "_batch"


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it."""
    return (
        stream.withColumn(_BATCH, F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min(_BATCH) == F.max(_BATCH)).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def update_key_histories(
    batch_df: DataFrame, batch_id: int, key_columns: Sequence[str], state_table: Table
) -> DataFrame:
    """Store a batch from :func:`deduplicate_stream` and return the ``history`` of values for each of its keys.

    ``is_new`` marks this batch's entries. Each row is stored in ``state_table`` once, however often it is
    resent, so a history has one entry per version of its key.
    """
    entries_df = written(batch_df.withColumn(_BATCH, F.lit(batch_id).cast("long")))
    changelog = ChangelogTable(state_table, entries_df.schema.toDDL())
    if not is_batch_committed(state_table, batch_id):
        changelog.commit(changelog.additions(entries_df), batch_id)
    value_columns = [name for name in batch_df.columns if name not in key_columns]
    history_entry = F.struct(
        *value_columns, (F.col(_BATCH) == batch_id).alias("is_new")
    )
    return (
        changelog.read(among=entries_df.select(*key_columns).distinct())
        .groupBy(*key_columns)
        .agg(F.collect_list(history_entry).alias("history"))
    )
