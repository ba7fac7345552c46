"""Transformation pipeline: build the star schema, test it, and verify that all its tables exist."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.checks import NOT_MOSTLY_NULL, UNIQUE, not_mostly_null
from tillstar.operators.joins import union_all
from tillstar.quality.star_schema import TEST_RESULT_SCHEMA, run_declared_tests
from tillstar.session import run_concurrently, create_local_df
from tillstar.sources.connector import Sink
from tillstar.sources.declared import DATED_SOURCES
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema, Table
from tillstar.warehouse.materialize import get_load_stats, materialize
from tillstar.warehouse.models import MODELS, Model, select_models

log = logging.getLogger(__name__)

# A null rate cannot exceed 1.0, so the null test is skipped at this threshold.
NULL_TEST_DISABLED = 1.0
_BUILD_REPORT_SCHEMA = (
    "model string, materialization string, row_count long, distinct_keys long, "
    "test_count long, failed_tests long, status string"
)
_VERIFY_REPORT_SCHEMA = "table_name string, present boolean, row_count long"
_LOAD_HISTORY_SCHEMA = "model string, export_date date, batch_rows long, rows_added long, rows_skipped long, table_rows long"


class RunFailedError(RuntimeError):
    """Raised when tests fail or tables are missing. The run's writes are not rolled back."""

    def __init__(self, problems: Sequence[str], report: DataFrame):
        super().__init__("; ".join(problems))
        self.report = report


@dataclass(frozen=True)
class StepResult:
    """A step's report, and the problems that mark the run as failed."""

    report: DataFrame
    problems: Sequence[str]

    def conclude(self, strict: bool = False) -> DataFrame:
        """Log the run status and return the report. With ``strict``, a failed run raises instead."""
        if not self.problems:
            log.info("The run succeeded")
            return self.report
        log.error("The run failed: %s", "; ".join(self.problems))
        if strict:
            raise RunFailedError(self.problems, self.report)
        return self.report


def warehouse_build(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    select: str = "dim,fact",
    full_refresh: bool = False,
    strict: bool = False,
    null_threshold: float = NULL_TEST_DISABLED,
    database: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Build the selected models from the raw tables, test them, and report each table's size and test status.

    With ``full_refresh`` the incremental tables are loaded from scratch; with ``strict`` a failed test raises.
    A ``null_threshold`` below 1 adds a null-rate test for every column. The tables can also be registered
    as views in a catalog ``database``, which reflect all later changes, and copied to a ``sink``.
    """
    raw = RawTables.open(spark, raw_dir)
    target = Schema(spark, target_dir)
    models = select_models(select)
    build_result = build_and_test(raw, target, models, full_refresh, null_threshold)
    publish_models(target, models, database, sink)
    return build_result.conclude(strict)


def verify_output_tables(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str | None = None,
    select: str = "dim",
    strict: bool = False,
) -> DataFrame:
    """Build only the selected models, then report which of the eight tables exist and count their rows."""
    target = Schema(spark, target_dir)
    build_models(RawTables.open(spark, raw_dir), target, select_models(select))
    return verify_tables(target).conclude(strict)


def warehouse_build_restart(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: interrupt the latest export's load between tables, retry, and return the load history."""
    raw = RawTables.open(spark, raw_dir)
    target = Schema(spark, target_dir)
    incremental_models = [model for model in MODELS if model.incremental]
    latest_export = raw.export_dates(*DATED_SOURCES)[-1:]
    build_models(raw.without(latest_export), target, incremental_models)
    build_models(raw, target, incremental_models[: len(incremental_models) // 2])
    build_models(raw, target, incremental_models)
    return get_load_history(target)


def build_models(
    raw: RawTables,
    target: Schema,
    models: Sequence[Model] = MODELS,
    full_refresh: bool = False,
) -> list[Table]:
    """Build the models concurrently. They depend only on raw tables, never on each other."""
    return run_concurrently(
        target.spark,
        lambda model: materialize(model, raw, target, full_refresh),
        models,
    )


def build_and_test(
    raw: RawTables,
    target: Schema,
    models: Sequence[Model] = MODELS,
    full_refresh: bool = False,
    null_threshold: float = NULL_TEST_DISABLED,
) -> StepResult:
    """Build the models, test the written tables, and store each result in the ``test_results`` table."""
    tables = {
        model: table.read()
        for model, table in zip(models, build_models(raw, target, models, full_refresh))
    }
    tests = [run_declared_tests(tables)]
    if null_threshold < NULL_TEST_DISABLED:
        tests += [
            _run_null_tests(model, df, null_threshold) for model, df in tables.items()
        ]
    results = sorted(union_all(tests).collect())
    problems = [
        f"{result.model} has {result.failures} failures of {result.test_name}({result.column_name})"
        for result in results
        if result.failures
    ]
    target.store(
        "test_results",
        create_local_df(target.spark, results, TEST_RESULT_SCHEMA).coalesce(1),
        failed=bool(problems),
    )
    summaries = [
        _summarize_test_results(
            model, [result for result in results if result.model == model.name]
        )
        for model in models
    ]
    return StepResult(
        create_local_df(target.spark, summaries, _BUILD_REPORT_SCHEMA), problems
    )


def publish_models(
    target: Schema, models: Sequence[Model], database: str | None, sink: Sink | None
) -> None:
    """Register the tables in a catalog ``database`` and copy the models to a ``sink``. Both are optional."""
    if database:
        target.register(database)
    if sink:
        run_concurrently(
            target.spark,
            lambda model: sink.store(model.name, target.table(model.name).read()),
            models,
        )


def verify_tables(target: Schema) -> StepResult:
    """Check that ``target`` contains the eight expected tables, ignoring case and any extra tables."""
    existing_tables = {name.upper(): name for name in target.table_names()}
    expected_tables = sorted(model.name.upper() for model in MODELS)

    def describe_table(name: str) -> tuple:
        return (
            name,
            name in existing_tables,
            (
                target.table(existing_tables[name]).read().count()
                if name in existing_tables
                else None
            ),
        )

    report = create_local_df(
        target.spark,
        run_concurrently(target.spark, describe_table, expected_tables),
        _VERIFY_REPORT_SCHEMA,
    )
    return StepResult(
        report,
        [
            f"{name} is missing"
            for name in expected_tables
            if name not in existing_tables
        ],
    )


def get_load_history(target: Schema) -> DataFrame:
    """Return the batch, added, skipped and cumulative row counts for each incremental table and export."""
    history = []
    for model in MODELS:
        table_rows = 0
        for export, stats in sorted(get_load_stats(target.table(model.name)).items()):
            batch_rows = stats["batch_rows"]
            rows_added = stats["rows_added"]
            table_rows += rows_added
            history.append(
                (
                    model.name,
                    date.fromisoformat(export),
                    batch_rows,
                    rows_added,
                    batch_rows - rows_added,
                    table_rows,
                )
            )
    return create_local_df(target.spark, history, _LOAD_HISTORY_SCHEMA)


def _run_null_tests(model: Model, df: DataFrame, threshold: float) -> DataFrame:
    failures = F.when(F.col("status") == "fail", F.col("null_count")).otherwise(0)
    results = not_mostly_null(df, threshold).select(
        "column_name", failures.alias("failures"), "status"
    )
    return results.withColumns(
        {"model": F.lit(model.name), "test_name": F.lit(NOT_MOSTLY_NULL)}
    )


def _summarize_test_results(model: Model, results: Sequence[Row]) -> tuple:
    """Build a model's report row. Keys are never null, so the uniqueness test's row and key counts can be reused."""
    uniqueness = next(
        result
        for result in results
        if (result.test_name, result.column_name) == (UNIQUE, model.key)
    )
    failed_tests = sum(result.failures > 0 for result in results)
    materialization = "incremental" if model.incremental else "table"
    return (
        model.name,
        materialization,
        uniqueness.counted_rows,
        uniqueness.counted_values,
        len(results),
        failed_tests,
        "fail" if failed_tests else "pass",
    )
