"""Changelog storage for streaming results that late data can revise. Each batch writes only its changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.joins import skew_join
from tillstar.session import create_empty_df
from tillstar.sources.tables import Table

WEIGHT = "weight"
BATCHES_PER_COMPACTION = 32


class ChangelogTable:
    """A table of distinct rows, stored as changelog entries with weight +1 for an insert and -1 for a retraction."""

    def __init__(self, table: Table, schema_ddl: str):
        self.table = table
        self._schema = StructType.fromDDL(schema_ddl)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to the distinct keys in ``among``.

        If ``among`` is file-backed, Spark can tell when it is small and avoid shuffling the changelog.
        """
        if not self.table.exists:
            return create_empty_df(self.table.spark, self._schema)
        entries_df = self.table.read()
        if among is not None:
            entries_df = skew_join(entries_df, among, among.columns, "left_semi")
        is_compacted = len(self.table.content.folders) == 1
        return (entries_df if is_compacted else consolidate_entries(entries_df)).drop(
            WEIGHT
        )

    def additions(self, df: DataFrame) -> DataFrame:
        """Return insert entries for ``df``, whose rows must be distinct. A reinserted row is still read only once."""
        return df.select(*self._schema.names, F.lit(1).cast("long").alias(WEIGHT))

    def changes(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Return the inserts and retractions that turn ``before_df``, as returned by :meth:`read`, into ``after_df``."""
        inserts_df = self.additions(after_df)
        return (
            consolidate_entries(
                inserts_df.unionByName(before_df.withColumn(WEIGHT, F.lit(-1)))
            )
            if self.table.exists
            else inserts_df
        )

    def commit(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, periodically compacting the changelog to drop entries that cancel out."""
        if len(self.table.content.folders) < BATCHES_PER_COMPACTION:
            self.table.append(changes_df, batch_id=batch_id)
        else:
            self.table.replace(
                consolidate_entries(self.table.read().unionByName(changes_df)),
                batch_id=batch_id,
            )


def consolidate_entries(entries_df: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop those with a net weight of zero."""
    net_weights_df = entries_df.groupBy(*entries_df.drop(WEIGHT).columns).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    return net_weights_df.filter(F.col(WEIGHT) != 0)
