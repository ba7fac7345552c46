"""End-to-end pipeline, from landed CSV files to the tested star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.ingest.comparison import resolve_later_export_path
from tillstar.ingest.load import load_raw_tables
from tillstar.ingest.manifest import record_manifest
from tillstar.operators.checks import NOT_MOSTLY_NULL
from tillstar.plans.build import (
    NULL_TEST_DISABLED,
    StepResult,
    build_and_test,
    publish_models,
    verify_tables,
)
from tillstar.session import run_concurrently, new_temp_path, create_local_df
from tillstar.sources.connector import Sink
from tillstar.sources.declared import LANDED_SOURCES
from tillstar.sources.landing import open_landing
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema, view_name
from tillstar.warehouse.models import MODELS, Model

_PUBLISH_REPORT_SCHEMA = (
    "run_no int, model string, row_count long, distinct_keys long, new_keys long, failed_tests long, "
    "max_null_share double, status string"
)


def warehouse_end_to_end(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
    sink: Sink | None = None,
    strict: bool = False,
    null_threshold: float = NULL_TEST_DISABLED,
) -> DataFrame:
    """Load one landed export into the raw tables, build and test the star schema, and verify its tables.

    The raw tables and the manifest go to ``<warehouse_dir>/raw`` and the models to ``<warehouse_dir>/star``.
    The models can also be registered as views in a catalog ``database`` and copied to a ``sink``. Rerunning
    on the same files is idempotent; running on the next export adds its new and changed rows.
    """
    landing = open_landing(spark, landing_dir).shelved()
    landing.require(LANDED_SOURCES)
    warehouse_dir = warehouse_dir or new_temp_path(spark)
    raw = Schema(spark, f"{warehouse_dir}/raw")
    star = Schema(spark, f"{warehouse_dir}/star")

    run_concurrently(
        spark, lambda step: step(landing, raw), [record_manifest, load_raw_tables]
    )
    build_result = build_and_test(
        RawTables.open(spark, raw.path), star, null_threshold=null_threshold
    )
    verify_result = verify_tables(star)
    publish_models(star, MODELS, database, sink)

    report = build_result.report.drop("materialization", "test_count")
    return StepResult(
        report, [*build_result.problems, *verify_result.problems]
    ).conclude(strict)


def warehouse_publish(
    spark: SparkSession,
    landing_dir: str,
    later_dir: str | None = None,
    warehouse_dir: str | None = None,
    database: str = "star",
    null_threshold: float = 0.5,
) -> DataFrame:
    """Load two successive exports into one warehouse, and report on the views in ``database`` after each run.

    ``failed_tests`` counts the declared tests only, while ``status`` also fails above the ``null_threshold``.
    Failing tables stay readable. The later export is read from ``later_dir``, which defaults to
    ``landing_files_later.parquet`` next to the first export.
    """
    warehouse_dir = warehouse_dir or new_temp_path(spark)
    report = []
    for run_no, export_path in enumerate(
        [landing_dir, resolve_later_export_path(landing_dir, later_dir)], 1
    ):
        report += [
            (run_no, *row)
            for row in _describe_published_models(
                spark, export_path, warehouse_dir, database, null_threshold
            )
        ]
    return create_local_df(spark, report, _PUBLISH_REPORT_SCHEMA)


def _describe_published_models(
    spark: SparkSession,
    export_path: str,
    warehouse_dir: str,
    database: str,
    null_threshold: float,
) -> list[tuple]:
    star = Schema(spark, f"{warehouse_dir}/star")
    previous_tables = {model: star.table(model.name) for model in MODELS}
    run_report = warehouse_end_to_end(
        spark, export_path, warehouse_dir, database, null_threshold=null_threshold
    )
    statuses = dict(run_report.select("model", "status").collect())
    declared_results = (
        star.table("test_results").read().filter(F.col("test_name") != NOT_MOSTLY_NULL)
    )
    failed_test_counts = dict(
        declared_results.groupBy("model")
        .agg(F.count_if(F.col("failures") > 0))
        .collect()
    )

    def describe_model(model: Model) -> tuple:
        df = spark.table(view_name(database, model.name))
        null_rates = [F.avg(F.isnull(name).cast("int")) for name in df.columns]
        row_count, distinct_keys, max_null_rate = df.agg(
            F.count("*"), F.count_distinct(model.key), F.greatest(*null_rates)
        ).first()
        previous = previous_tables[model]
        new_keys = (
            df.select(model.key).subtract(previous.read().select(model.key)).count()
            if previous.exists
            else distinct_keys
        )
        return (
            model.name,
            row_count,
            distinct_keys,
            new_keys,
            failed_test_counts[model.name],
            max_null_rate,
            statuses[model.name],
        )

    return run_concurrently(spark, describe_model, MODELS)
