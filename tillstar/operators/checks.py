"""Data quality checks: not null, unique, unique combination, not mostly null and accepted values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import fingerprint
from tillstar.functions.measures import zero_if_null, pass_or_fail, safe_divide
from tillstar.operators.joins import union_all
from tillstar.session import create_local_df

NOT_NULL = "not_null"
UNIQUE = "unique"
UNIQUE_COMBINATION = "unique_combination"
NOT_MOSTLY_NULL = "not_mostly_null"


@dataclass(frozen=True)
class Check:
    """A data quality check on one or more columns of a table, run by :func:`run_checks`."""

    kind: str
    columns: tuple[str, ...]

    @property
    def column_name(self) -> str:
        """The column name shown in reports, or ``*`` for a combination of columns."""
        return "*" if self.kind == UNIQUE_COMBINATION else self.columns[0]

    def counted_value(self) -> Column:
        """Return the fingerprint to count rows by, or null for rows that this check ignores."""
        digest = fingerprint(*self.columns)
        if self.kind == NOT_NULL:
            return F.when(F.isnull(self.column_name), digest)
        if self.kind == UNIQUE:
            return F.when(F.isnotnull(self.column_name), digest)
        return digest


def not_null(column: str) -> Check:
    """Create a check that counts one failure per row in which the column is null."""
    return Check(NOT_NULL, (column,))


def unique(column: str) -> Check:
    """Create a check that counts one failure per duplicated non-null value."""
    return Check(UNIQUE, (column,))


def unique_combination(*columns: str) -> Check:
    """Create a check that counts one failure per duplicated combination of values, treating nulls as equal."""
    return Check(UNIQUE_COMBINATION, columns)


def run_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per check with its ``failures``, ``status`` and number of rows and distinct values counted.

    All checks run together, using one scan per table and a single large shuffle.
    """
    check_metadata, fingerprint_dfs = [], []
    for table_name, df in tables.items():
        fingerprints = df.select(
            F.posexplode(
                F.array(*[check.counted_value() for check in checks[table_name]])
            )
        ).dropna()
        fingerprint_dfs.append(
            fingerprints.select(
                (F.col("pos") + len(check_metadata)).alias("check_no"), "col.*"
            )
        )
        check_metadata += [
            (table_name, check.kind, check.column_name) for check in checks[table_name]
        ]
    metrics = (
        union_all(fingerprint_dfs)
        .groupBy("check_no", "high", "low")
        .count()
        .groupBy("check_no")
        .agg(
            F.sum("count").alias("counted_rows"),
            F.count("*").alias("counted_values"),
            F.count_if(F.col("count") > 1).alias("repeated_values"),
        )
    )
    metadata_df = create_local_df(
        metrics.sparkSession,
        [(check_no, *check) for check_no, check in enumerate(check_metadata)],
        "check_no int, model string, test_name string, column_name string",
    )
    failures = F.when(F.col("test_name") == NOT_NULL, F.col("counted_rows")).otherwise(
        F.col("repeated_values")
    )
    return metadata_df.join(metrics, "check_no", "left").select(
        "model",
        "test_name",
        "column_name",
        zero_if_null(failures).alias("failures"),
        pass_or_fail(failures > 0).alias("status"),
        zero_if_null("counted_rows").alias("counted_rows"),
        zero_if_null("counted_values").alias("counted_values"),
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated values that fail the column's :func:`unique` check, each with its ``row_count``."""
    return (
        df.dropna(subset=column)
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "row_count",
        )
    )


def not_mostly_null(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one result per column, failing if its null rate exceeds ``threshold``. An empty table passes."""
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for name in df.columns
    ]
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*null_counts).alias("nulls"))
        .select("row_count", F.inline("nulls"))
        .select("column_name", "row_count", "null_count")
        .withColumn("null_share", safe_divide(F.col("null_count"), F.col("row_count")))
        .withColumn("status", pass_or_fail(F.col("null_share") > threshold))
    )


def check_accepted_values(df: DataFrame, constraints: Mapping[str, str]) -> DataFrame:
    """For each column in ``constraints``, count the non-null values for which ``<column> <constraint>`` is false.

    The smallest invalid value is reported as ``example``.
    """

    def build_metrics(name: str) -> Column:
        invalid_value = F.when(~F.expr(f"{name} {constraints[name]}"), F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("checked_rows"),
            F.count(invalid_value).alias("failures"),
            F.min(invalid_value).cast("string").alias("example"),
        )

    report = df.agg(F.array(*map(build_metrics, constraints)).alias("columns")).select(
        F.inline("columns")
    )
    return report.withColumn("status", pass_or_fail(F.col("failures") > 0))
