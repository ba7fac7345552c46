import hashlib
import zlib
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_shop import EXPORT_DATES, generate_edge_case_tables
from tests.plain_csv import CLEAN_FILES, EDGE_CASE_FILES, read_landed_files, parse_table
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    build_raw_table,
    to_sorted_rows,
    run_reference_query,
    write_loose,
    write_packed,
    write_raw_tables,
)
from tillstar.cli import main
from tillstar.functions.keys import NULL_MARKER, surrogate_key
from tillstar.history.daily_sales import daily_sales_refresh
from tillstar.history.orders import orders_upsert
from tillstar.jobs import jobs
from tillstar.operators.checks import NOT_NULL, UNIQUE, Check
from tillstar.plans.build import (
    RunFailedError,
    get_load_history,
    verify_output_tables,
    warehouse_build,
    warehouse_build_restart,
)
from tillstar.plans.end_to_end import warehouse_end_to_end, warehouse_publish
from tillstar.quality.gate import dq_audit_before_publish
from tillstar.quality.reconciliation import warehouse_reconciliation
from tillstar.sources.declared import ORDERS, SOURCES
from tillstar.sources.landing import NoSourceFilesError
from tillstar.sources.raw import RawTables, get_pending_exports
from tillstar.sources.tables import Schema
from tillstar.warehouse.maintenance import late_order_repair, line_table_compaction
from tillstar.warehouse.materialize import fact_order_items
from tillstar.warehouse.models import MODELS, select_models
from tillstar.warehouse.rollback import export_rollback


def write_dataset_with_exports(folder: Path, exports: list[str]) -> str:
    included_dates = [*exports, None]
    tables = {
        name: [row for row in rows if row.get("export_date") in included_dates]
        for name, rows in generate_edge_case_tables().items()
    }
    return write_raw_tables(folder, **tables)


def write_single_export(folder: Path, files: dict[str, str]) -> str:
    """Parse the landed files without Spark and write the expected raw tables as a single export."""
    tables = {
        source.name: [
            {**dict(zip(source.schema.names, row[1:])), "export_date": "2024-01-01"}
            for row in parse_table(files, source.landed_name, source.schema)
        ]
        for source in SOURCES
    }
    return write_raw_tables(folder, **tables)


def check_fails(check: Check, columns: dict[str, tuple]) -> bool:
    values = list(zip(*[columns[name] for name in check.columns]))
    if check.kind == NOT_NULL:
        return (None,) in values
    checked_values = [
        value for value in values if check.kind != UNIQUE or value != (None,)
    ]
    return len(set(checked_values)) < len(checked_values)


def test_surrogate_key_hashes_canonical_string(spark):
    df = spark.sql(
        "SELECT 'é' a, '' b, CAST(NULL AS INT) c, CAST(12345678.9 AS DECIMAL(18,2)) d, CAST(0 AS DECIMAL(18,2)) e, "
        "TIMESTAMP_NTZ'2023-03-12 02:30:00.120' f, TIMESTAMP_NTZ'2023-03-12 00:00:00' g"
    )
    text = (
        f"é--{NULL_MARKER}-12345678.90-0.00-2023-03-12 02:30:00.12-2023-03-12 00:00:00"
    )
    assert_rows_equal(
        df.select(surrogate_key(*df.columns)),
        [(hashlib.md5(text.encode()).hexdigest(),)],
    )


@pytest.mark.parametrize(
    "name", ["dim_orders", "fact_order_items", "orders_upsert", "daily_sales_refresh"]
)
def test_incremental_load_matches_full_load(spark, tmp_path, name):
    target = str(tmp_path / "target")
    for count in range(len(EXPORT_DATES) + 1):
        raw_dir = write_dataset_with_exports(
            tmp_path / str(count), EXPORT_DATES[:count]
        )
        assert_rows_equal(
            jobs()[name](spark, raw_dir, target), run_reference_query(name, raw_dir)
        )
    files = sorted(Path(target).rglob("*"))
    assert_rows_equal(
        jobs()[name](spark, raw_dir, target), run_reference_query(name, raw_dir)
    )
    assert sorted(Path(target).rglob("*")) == files


@pytest.mark.parametrize(
    "name, table",
    [
        ("orders_upsert", "current_orders"),
        ("daily_sales_refresh", "daily_seller_sales"),
    ],
)
def test_merge_is_atomic_and_loads_late_arriving_exports(
    spark, odd_shop, tmp_path, crash, name, table
):
    target = str(tmp_path / "target")
    partial_dir = write_dataset_with_exports(tmp_path / "gapped", EXPORT_DATES[1::2])
    jobs()[name](spark, partial_dir, target)
    crash(table)
    with pytest.raises(OSError):
        jobs()[name](spark, odd_shop, target)
    assert_rows_equal(
        Schema(spark, target).table(table).read(),
        run_reference_query(name, partial_dir),
    )
    assert_rows_equal(
        jobs()[name](spark, odd_shop, target), run_reference_query(name, odd_shop)
    )


@pytest.mark.parametrize("name", ["dim_orders", "fact_order_items"])
def test_prefiltering_existing_keys_does_not_change_results(
    spark, odd_shop, monkeypatch, name
):
    monkeypatch.setattr("tillstar.sources.tables.LARGE_TABLE_BYTES", 0)
    assert_rows_equal(
        jobs()[name](spark, odd_shop), run_reference_query(name, odd_shop)
    )


@pytest.mark.parametrize(
    "name",
    ["warehouse_build", "fact_order_items", "orders_upsert", "daily_sales_refresh"],
)
def test_rerun_picks_up_rows_added_to_loaded_export(spark, odd_shop, tmp_path, name):
    def is_late(row: dict) -> bool:
        return (
            row.get("export_date") == EXPORT_DATES[-1]
            and zlib.crc32(str(row["order_id"]).encode()) % 2
        )

    target = str(tmp_path / "target")
    partial_tables = {
        table: [row for row in rows if not is_late(row)]
        for table, rows in generate_edge_case_tables().items()
    }
    before = to_sorted_rows(
        jobs()[name](
            spark, write_raw_tables(tmp_path / "partly", **partial_tables), target
        )
    )
    assert before != to_sorted_rows(run_reference_query(name, odd_shop))
    assert_rows_equal(
        jobs()[name](spark, odd_shop, target), run_reference_query(name, odd_shop)
    )


@pytest.mark.parametrize("layout", ["one file", "one file per export"])
def test_correction_with_same_row_count_reloads_only_that_export(
    spark, tmp_path, layout
):
    raw_dir = tmp_path / "shop"
    target = Schema(spark, str(tmp_path / "target"))
    rows_by_date = {}

    def write_export(day: str, order_id: str, status: str) -> None:
        rows_by_date[day] = {
            "order_id": order_id,
            "order_status": status,
            "export_date": day,
        }
        name, rows = (
            ("", rows_by_date.values())
            if layout == "one file"
            else (f"{day}.parquet", [rows_by_date[day]])
        )
        file = raw_dir / "raw_orders.parquet" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(build_raw_table(ORDERS, rows), file)

    def load_statuses(name: str):
        return jobs()[name](spark, str(raw_dir), target.path).select(
            "order_id", "order_status"
        )

    write_export("2023-01-05", "a", "created")
    write_export("2023-02-05", "b", "created")
    for name in ("dim_orders", "orders_upsert"):
        assert_rows_equal(load_statuses(name), [("a", "created"), ("b", "created")])
    write_export("2023-01-05", "a", "shipped")
    source_signatures = RawTables.open(spark, str(raw_dir)).signatures(ORDERS)
    assert get_pending_exports(source_signatures, target.table("dim_orders")) == [
        "2023-01-05"
    ]
    assert_rows_equal(
        load_statuses("dim_orders"),
        [("a", "created"), ("a", "shipped"), ("b", "created")],
    )
    assert_rows_equal(
        load_statuses("orders_upsert"), [("a", "shipped"), ("b", "created")]
    )


def test_extended_or_corrected_export_is_reaudited(spark, tmp_path):
    def run_audit(**exports: str):
        days = {"first": "2023-01-01", "second": "2023-02-01"}
        rows = [
            {"order_id": order_id, "export_date": days[name]}
            for name in exports
            for order_id in exports[name]
        ]
        raw_dir = write_raw_tables(
            tmp_path / "-".join(exports.values()), order_payments=rows
        )
        return dq_audit_before_publish(spark, raw_dir, str(tmp_path / "target")).drop(
            "export_date"
        )

    assert_rows_equal(
        run_audit(first="a", second="cc"), [(1, 0, True, 1), (2, 1, False, 1)]
    )
    assert_rows_equal(
        run_audit(first="ab", second="c"), [(2, 0, True, 2), (1, 0, True, 3)]
    )
    assert (
        Schema(spark, str(tmp_path / "target"))
        .table("rejected_fact_order_payments")
        .read()
        .isEmpty()
    )


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    exports = {"2023-01-05": "a", "2023-02-05": "bc", "2023-03-05": "bd"}
    rows = [
        {"order_id": order_id, "export_date": day}
        for day in exports
        for order_id in exports[day]
    ]
    before = orders_upsert(
        spark,
        write_raw_tables(tmp_path / "1", orders=rows[:3]),
        str(tmp_path / "target"),
    )
    after = orders_upsert(
        spark, write_raw_tables(tmp_path / "2", orders=rows), str(tmp_path / "target")
    )
    assert_rows_equal(after, run_reference_query("orders_upsert", str(tmp_path / "2")))
    assert [
        "month=2023-01-01" in path
        for path in set(before.inputFiles()) & set(after.inputFiles())
    ] == [True]


def test_rebuild_updates_views_and_checks_null_threshold(spark, odd_shop, tmp_path):
    target = (tmp_path / "target").as_uri()
    partial_dir = write_dataset_with_exports(tmp_path / "shorter", EXPORT_DATES[:2])
    warehouse_build(spark, partial_dir, target, select="dim_orders", database="live")
    with pytest.raises(RunFailedError, match=r"not_mostly_null\(order_approved_at\)"):
        warehouse_build(
            spark,
            odd_shop,
            target,
            select="dim_orders",
            strict=True,
            null_threshold=0.0,
        )
    assert_rows_equal(
        spark.table("live.dim_orders"), run_reference_query("dim_orders", odd_shop)
    )
    assert (
        spark.table("live.test_results").filter("test_name = 'not_mostly_null'").count()
        == 9
    )


def test_rollback_matches_build_without_export_and_is_idempotent(
    spark, odd_shop, tmp_path, crash
):
    target = str(tmp_path / "target")
    bad_export = EXPORT_DATES[-2]
    remaining_dir = write_dataset_with_exports(
        tmp_path / "others", [export for export in EXPORT_DATES if export != bad_export]
    )
    before_bad_dir, with_bad_dir = (
        write_dataset_with_exports(tmp_path / str(end), EXPORT_DATES[:end])
        for end in (-2, -1)
    )
    names = [model.name for model in MODELS if model.incremental]
    expected = []
    for name in names:
        before, after, before_bad, with_bad = (
            run_reference_query(name, raw_dir)
            for raw_dir in (odd_shop, remaining_dir, before_bad_dir, with_bad_dir)
        )
        removed_count = len(with_bad) - len(before_bad)
        counts = (
            len(before),
            removed_count,
            len(after) - len(before) + removed_count,
            len(after),
            len(after[0].unique()),
        )
        expected.append((name, date.fromisoformat(bad_export), *counts))
    assert all(row[3] for row in expected) and any(row[4] for row in expected)

    assert_rows_equal(export_rollback(spark, odd_shop, target), expected)
    versions = [Schema(spark, target).table(name).version for name in names]
    export_rollback(spark, odd_shop, target, bad_export)
    assert [Schema(spark, target).table(name).version for name in names] == versions
    for name in names:
        assert_rows_equal(
            Schema(spark, target).table(name).read(),
            run_reference_query(name, remaining_dir),
        )
    crash("dim_orders")
    with pytest.raises(OSError):
        export_rollback(spark, odd_shop, target, EXPORT_DATES[0])
    assert_rows_equal(
        Schema(spark, target).table("dim_orders").read(),
        run_reference_query("dim_orders", remaining_dir),
    )


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    def make_order(order_id, purchased_at, export_date):
        return {
            "order_id": order_id,
            "order_purchase_timestamp": purchased_at,
            "export_date": export_date,
        }

    lines = [
        {
            "order_id": order_id,
            "order_item_id": 1,
            "price": 5,
            "export_date": "2023-04-01",
        }
        for order_id in "ab"
    ]
    orders = [
        make_order("a", "2023-01-10", "2023-04-01"),
        make_order("b", "2023-02-10", "2023-04-01"),
    ]
    target = str(tmp_path / "target")
    before = daily_sales_refresh(
        spark,
        write_raw_tables(tmp_path / "1", orders=orders, order_items=lines),
        target,
    )
    orders += [
        make_order("a", "2023-01-10", "2023-05-01"),
        make_order("b", "2023-03-10", "2023-05-01"),
    ]
    after = daily_sales_refresh(
        spark,
        write_raw_tables(tmp_path / "2", orders=orders, order_items=lines),
        target,
    )
    assert [str(row[0]) for row in to_sorted_rows(after)] == [
        "2023-01-10",
        "2023-03-10",
    ]
    assert [
        "month=2023-01-01" in path
        for path in set(before.inputFiles()) & set(after.inputFiles())
    ] == [True]


def test_retry_completes_build_that_crashed_between_tables(
    spark, odd_shop, tmp_path, crash
):
    crash("fact_order_items", skip=1)
    with pytest.raises(OSError):
        warehouse_build(spark, odd_shop, str(tmp_path))
    assert (
        get_load_history(Schema(spark, str(tmp_path))).count()
        == 4 * len(EXPORT_DATES) - 1
    )
    assert_rows_equal(
        warehouse_build(spark, odd_shop, str(tmp_path)),
        run_reference_query("warehouse_build", odd_shop),
    )
    assert_rows_equal(
        get_load_history(Schema(spark, str(tmp_path))),
        run_reference_query("warehouse_build_restart", odd_shop),
    )


def test_restart_with_directory_sources_loads_each_export_once(
    spark, odd_shop, tmp_path
):
    raw_dir = tmp_path / "shop"
    target = Schema(spark, str(tmp_path / "target"))
    for file in Path(odd_shop).glob("*.parquet"):
        (raw_dir / file.name).mkdir(parents=True)
        (raw_dir / file.name / "part.parquet").write_bytes(file.read_bytes())
    assert_rows_equal(
        warehouse_build_restart(spark, str(raw_dir), target.path),
        run_reference_query("warehouse_build_restart", odd_shop),
    )
    assert [target.table(name).version for name in target.table_names()] == [3] * 4


def test_strict_build_raises_on_failed_checks_but_keeps_tables(
    spark, odd_shop, tmp_path
):
    with pytest.raises(RunFailedError, match="dim_seller"):
        warehouse_build(
            spark, odd_shop, str(tmp_path), select="dim_seller", strict=True
        )
    target = Schema(spark, str(tmp_path))
    assert target.table_names() == ["dim_seller", "test_results"]
    assert target.table("test_results").note["failed"]
    assert target.table("test_results").read().count() == 5


def test_full_refresh_drops_removed_exports_only_on_success(
    spark, odd_shop, tmp_path, crash
):
    target = str(tmp_path / "target")
    partial_dir = write_dataset_with_exports(tmp_path / "shorter", EXPORT_DATES[:2])
    warehouse_build(spark, odd_shop, target, select="dim_orders")
    crash("dim_orders")
    with pytest.raises(OSError):
        warehouse_build(
            spark, partial_dir, target, select="dim_orders", full_refresh=True
        )
    assert_rows_equal(
        Schema(spark, target).table("dim_orders").read(),
        run_reference_query("dim_orders", odd_shop),
    )
    warehouse_build(spark, partial_dir, target, select="dim_orders", full_refresh=True)
    assert_rows_equal(
        Schema(spark, target).table("dim_orders").read(),
        run_reference_query("dim_orders", partial_dir),
    )


def test_reconciliation_reports_rows_missing_from_stale_warehouse(spark, tmp_path):
    def make_payment(value, export_date):
        return {
            "order_id": "o",
            "payment_sequential": 1,
            "payment_value": value,
            "export_date": export_date,
        }

    loaded_payments = [make_payment(10, "2023-01-01")] * 2
    star_dir = str(tmp_path / "star")
    warehouse_build(
        spark,
        write_raw_tables(tmp_path / "1", order_payments=loaded_payments),
        star_dir,
        select="dim_orders,fact",
    )
    corrected_dir = write_raw_tables(
        tmp_path / "2",
        order_payments=[*loaded_payments, make_payment(12, "2023-02-01")],
    )
    report = (
        warehouse_reconciliation(spark, corrected_dir, star_dir)
        .filter("row_count > 0")
        .drop("model")
    )
    assert_rows_equal(
        report, [("superseded", 1, 10), ("repeat", 1, 10), ("missing", 1, 12)]
    )


def test_verification_reports_missing_tables(spark, empty_shop, tmp_path):
    for name in ("FACT_ORDER_ITEMS", "something_else"):
        Schema(spark, str(tmp_path)).store(name, spark.range(0))
    with pytest.raises(
        RunFailedError,
        match="^FACT_ORDER_PAYMENTS is missing; FACT_ORDER_REVIEWS is missing$",
    ):
        verify_output_tables(spark, empty_shop, str(tmp_path), strict=True)


def test_rejects_unknown_model_selector():
    with pytest.raises(ValueError, match="dims"):
        select_models("fact, dims")


def test_late_order_repair_is_idempotent(spark, odd_shop, tmp_path):
    for _ in range(2):
        assert_rows_equal(
            late_order_repair(spark, odd_shop, str(tmp_path)),
            run_reference_query("late_order_repair", odd_shop),
        )


def write_dataset_with_late_order(folder: Path) -> str:
    """Write a dataset where order b arrives one export after its line item and orders x and y never arrive."""
    item_exports = {"2023-01-05": "abx", "2023-02-05": "cy"}
    order_exports = {"2023-01-05": "a", "2023-02-05": "bc"}
    return write_raw_tables(
        folder,
        order_items=[
            {"order_id": key, "order_item_id": 1, "export_date": day}
            for day in item_exports
            for key in item_exports[day]
        ],
        orders=[
            {"order_id": key, "customer_id": key, "export_date": day}
            for day in order_exports
            for key in order_exports[day]
        ],
    )


@pytest.mark.parametrize("large_from", [0, 2**29])
def test_repair_rewrites_only_affected_folders(
    spark, tmp_path, crash, monkeypatch, large_from
):
    monkeypatch.setattr("tillstar.sources.tables.LARGE_TABLE_BYTES", large_from)
    raw_dir = write_dataset_with_late_order(tmp_path / "shop")
    target = Schema(spark, str(tmp_path / "target"))
    original_df = fact_order_items(spark, raw_dir, target.path)
    older_folder, newer_folder = target.table("fact_order_items").content.folders
    crash("fact_order_items")
    with pytest.raises(OSError):
        late_order_repair(spark, raw_dir, target.path)
    assert_rows_equal(target.table("fact_order_items").read(), original_df)
    for _ in range(2):
        repaired_df = late_order_repair(spark, raw_dir, target.path).select(
            "order_id", "customer_id"
        )
        assert_rows_equal(
            repaired_df, [("a", "a"), ("b", "b"), ("c", "c"), ("x", None), ("y", None)]
        )
        table = target.table("fact_order_items")
        assert (
            table.version == 3
            and newer_folder in table.content.folders
            and older_folder not in table.content.folders
        )


@pytest.mark.parametrize("large_from", [0, 2**29])
def test_rollback_preserves_folders_of_other_exports(
    spark, tmp_path, monkeypatch, large_from
):
    monkeypatch.setattr("tillstar.sources.tables.LARGE_TABLE_BYTES", large_from)
    raw_dir = write_dataset_with_late_order(tmp_path / "shop")
    target = Schema(spark, str(tmp_path / "target"))
    fact_order_items(spark, raw_dir, target.path)
    older_folder, newer_folder = target.table("fact_order_items").content.folders
    export_rollback(spark, raw_dir, target.path, "2023-02-05")
    table = target.table("fact_order_items")
    assert_rows_equal(table.read().select("order_id"), zip("abx"))
    assert (
        older_folder in table.content.folders
        and newer_folder not in table.content.folders
    )


@pytest.mark.parametrize("most_folders, untouched", [(64, "abce"), (3, "e")])
def test_rollback_after_backfill_preserves_unaffected_folders(
    spark, tmp_path, monkeypatch, most_folders, untouched
):
    monkeypatch.setattr("tillstar.sources.tables.MOST_APPENDED_FOLDERS", most_folders)
    exports = {
        "2023-01-05": "ab",
        "2023-02-05": "bc",
        "2023-03-05": "adx",
        "2023-04-05": "de",
    }
    orders = [
        {"order_id": order_id, "export_date": day}
        for day in exports
        for order_id in exports[day]
    ]
    raw_dir = write_raw_tables(tmp_path / "shop", orders=orders)
    target = Schema(spark, str(tmp_path / "target"))
    original_files = set(jobs()["dim_orders"](spark, raw_dir, target.path).inputFiles())
    folders = set(target.table("dim_orders").content.folders)
    export_rollback(spark, raw_dir, target.path)
    table = target.table("dim_orders")
    assert_rows_equal(table.read().select("order_id"), zip("abcde"))
    assert_rows_equal(
        spark.read.parquet(*original_files & set(table.read().inputFiles())).select(
            "order_id"
        ),
        zip(untouched),
    )
    assert table.unused_folders() == [
        f"{table.path}/{folder}" for folder in folders - set(table.content.folders)
    ]


def test_compaction_preserves_rows_and_is_atomic(spark, odd_shop, tmp_path, crash):
    expected = run_reference_query("fact_order_items", odd_shop)
    fact_order_items(spark, odd_shop, str(tmp_path))
    crash("fact_order_items")
    with pytest.raises(OSError):
        line_table_compaction(spark, odd_shop, str(tmp_path))
    for _ in range(2):
        assert_rows_equal(
            Schema(spark, str(tmp_path)).table("fact_order_items").read(), expected
        )
        report = line_table_compaction(spark, odd_shop, str(tmp_path))
        assert_rows_equal(
            report.drop("file_count"),
            run_reference_query("lines_per_ship_month", odd_shop),
        )
        assert {row.file_count for row in report.collect()} == {1}
    assert (
        len(Schema(spark, str(tmp_path)).table("fact_order_items").content.folders)
        == report.count()
    )


@pytest.mark.parametrize("shop", ["sample", "made up"])
def test_publishes_only_batches_without_duplicate_keys(spark, tmp_path, shop):
    exports = {
        "2023-01-01": "aa",
        "2023-02-01": "ab",
        "2023-03-01": "bbc",
        "2023-04-01": "ddec",
        "2023-05-01": "c",
    }
    payments = [
        {"order_id": order_id, "payment_sequential": 1, "export_date": day}
        for day in exports
        for order_id in exports[day]
    ]
    raw_dir = (
        get_dataset_path("sf0.01")
        if shop == "sample"
        else write_raw_tables(tmp_path / "raw", order_payments=payments)
    )

    source_rows = run_reference_query("keyed_payments", raw_dir).to_pylist()
    published, rejected, expected = set(), [], []
    for export in sorted({row["export_date"] for row in source_rows}):
        keys = [
            row["order_payment_sk"]
            for row in source_rows
            if row["export_date"] == export
        ]
        candidates = [key for key in keys if key not in published]
        duplicate_count = sum(count > 1 for count in Counter(candidates).values())
        published.update([] if duplicate_count else candidates)
        rejected += [(key, export) for key in candidates if duplicate_count]
        expected.append(
            (
                export,
                len(candidates),
                duplicate_count,
                not duplicate_count,
                len(published),
            )
        )

    target = Schema(spark, str(tmp_path / "target"))
    for _ in range(2):
        assert_rows_equal(
            dq_audit_before_publish(spark, raw_dir, target.path), expected
        )
    assert_rows_equal(
        target.table("published_fact_order_payments").read().select("order_payment_sk"),
        zip(published),
    )
    assert_rows_equal(
        target.table("rejected_fact_order_payments")
        .read()
        .select("order_payment_sk", "export_date"),
        rejected,
    )


@pytest.mark.parametrize("area", ["sample", "odd folder"])
def test_end_to_end_builds_star_schema_and_is_idempotent(spark, tmp_path, area):
    files = (
        read_landed_files(get_dataset_path("sf0.01"))
        if area == "sample"
        else EDGE_CASE_FILES
    )
    location = (
        get_dataset_path("sf0.01")
        if area == "sample"
        else f"file://{write_loose(tmp_path / 'landing', files)}"
    )
    export = write_single_export(tmp_path / "export", files)
    warehouse = (tmp_path / "warehouse").as_uri()
    expected = run_reference_query("warehouse_build", export).drop_columns(
        ["materialization", "test_count"]
    )
    for _ in range(2):
        assert_rows_equal(warehouse_end_to_end(spark, location, warehouse), expected)
    for model in MODELS:
        assert_rows_equal(
            Schema(spark, f"{warehouse}/star").table(model.name).read(),
            run_reference_query(model.name, export),
        )
    assert "ingest_manifest" in Schema(spark, f"{warehouse}/raw").table_names()


def test_publish_reports_table_metrics_after_each_export(spark, tmp_path):
    names = ("landing_files", "landing_files_later")
    exports = [
        write_single_export(
            tmp_path / name, read_landed_files(get_dataset_path("sf0.01"), name)
        )
        for name in names
    ]
    expected = []
    for model in MODELS:
        rows = []
        for run_no, export in enumerate(exports, 1):
            existing_keys, reference = {row[0] for row in rows}, run_reference_query(
                model.name, export
            )
            retained_rows, retained_keys = (
                (rows, existing_keys) if model.incremental else ([], ())
            )
            rows = retained_rows + [
                row for row in to_sorted_rows(reference) if row[0] not in retained_keys
            ]
            columns = dict(zip(reference.column_names, zip(*rows)))
            failed_checks = sum(
                check_fails(check, columns) for check in model.checks(columns)
            )
            keys = set(columns[model.key])
            max_null_ratio = max(
                values.count(None) for values in columns.values()
            ) / len(rows)
            status = "fail" if failed_checks or max_null_ratio > 0.5 else "pass"
            expected.append(
                (
                    run_no,
                    model.name,
                    len(rows),
                    len(keys),
                    len(keys - existing_keys),
                    failed_checks,
                    max_null_ratio,
                    status,
                )
            )
    assert_rows_equal(warehouse_publish(spark, get_dataset_path("sf0.01")), expected)


def test_missing_source_files_fail_run_before_any_write(spark, tmp_path):
    files = {
        path: content for path, content in CLEAN_FILES.items() if "sellers" not in path
    }
    with pytest.raises(NoSourceFilesError, match="SELLERS"):
        warehouse_end_to_end(
            spark, write_packed(tmp_path, files), str(tmp_path / "warehouse")
        )
    assert not (tmp_path / "warehouse").exists()


def test_cli_loads_successive_exports_and_reports_failure(spark, tmp_path, capsys):
    def run_cli(name: str, orders: str) -> int:
        landing = write_packed(
            tmp_path / name,
            CLEAN_FILES | {"raw/orders.csv": f"order_id,order_status\n{orders}"},
        )
        target_args = [
            "--warehouse-dir",
            str(tmp_path / "warehouse"),
            "--database",
            "nightly",
        ]
        return main(
            [
                "warehouse_end_to_end",
                landing,
                *target_args,
                "--sink-dir",
                str(tmp_path / "copy"),
            ]
        )

    assert run_cli("first", "o1,created\no2,created\n") == 0
    assert run_cli("second", "o1,created\no2,shipped\no3,created\no3,created\n") == 1
    assert "fail|" in capsys.readouterr().out
    versions = spark.sql("SELECT order_id, count(*) FROM nightly.dim_orders GROUP BY 1")
    assert_rows_equal(versions, [("o1", 1), ("o2", 2), ("o3", 2)])
    assert len(Schema(spark, str(tmp_path / "copy")).table_names()) == len(MODELS)


@pytest.mark.parametrize(
    "job, complaint", [("raw_load", "no .csv file"), ("order_funnel", "no table at")]
)
def test_cli_reports_missing_input(spark, tmp_path, caplog, job, complaint):
    assert main([job, str(tmp_path)]) == 2
    assert complaint in caplog.text
