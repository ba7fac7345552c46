"""External warehouse tables accessed through JDBC or any other Spark connector."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.tables import Schema, StorageFormat


@dataclass(frozen=True)
class Connector:
    """An external sink. ``storage`` holds the format and connection options; ``table_option`` is the table name key."""

    spark: SparkSession
    storage: StorageFormat
    table_option: str = "dbtable"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        options = {**self.storage.options, self.table_option: name}
        df.write.format(self.storage.format).options(**options).mode("overwrite").save()
        return self.spark.read.format(self.storage.format).options(**options).load()


Sink = Schema | Connector
