import random
from collections import Counter
from datetime import date, datetime

import pytest

from tests.plain_csv import (
    CLEAN_FILES,
    EDGE_CASE_FILES,
    read_landed_files,
    parse,
    parse_source_files,
    parse_record,
    parse_table,
)
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    to_sorted_rows,
    settings,
    run_reference_query,
    write_loose,
    write_packed,
)
from tillstar.ingest.audits import csv_duplicate_files, csv_header_drift
from tillstar.ingest.exports import raw_export_archive, replay_exports
from tillstar.ingest.inference import csv_inferred_types
from tillstar.ingest.load import SOURCE_PATH, raw_load, raw_table_name
from tillstar.ingest.manifest import raw_ingest_manifest
from tillstar.ingest.resumable import ResumableLoad, raw_load_restart
from tillstar.ingest.validation import csv_items_quarantine, csv_reviews_typed_read
from tillstar.sources.declared import LANDED_SOURCES, ORDER_ITEMS, ORDERS, REVIEWS
from tillstar.sources.landing import NoSourceFilesError, open_landing
from tillstar.sources.raw import RawTables
from tillstar.sources.tables import Schema, StorageFormat
from tillstar.warehouse.materialize import dim_orders

TYPE_NAMES = ("int", "bigint", "double", "date", "timestamp", "boolean", "string")


@pytest.fixture(
    scope="module",
    params=["sample packed", "sample folder", "odd packed", "odd folder"],
)
def landing(request, tmp_path_factory) -> tuple[str, dict[str, str]]:
    """Create a landing area and return its location and its file contents by path."""
    files = (
        read_landed_files(get_dataset_path("sf0.01"))
        if request.param.startswith("sample")
        else EDGE_CASE_FILES
    )
    write = write_packed if request.param.endswith("packed") else write_loose
    return write(tmp_path_factory.mktemp("landing") / "landing area", files), files


def test_raw_load_writes_every_record_with_declared_types(spark, landing, tmp_path):
    location, files = landing
    report_df = raw_load(spark, location, str(tmp_path))

    file_counts, row_counts = Counter(), Counter()
    for _, name, _, records in parse_source_files(files):
        file_counts[name] += 1
        row_counts[name] += len(records)
    expected = [
        (name, name in LANDED_SOURCES, count, row_counts[name])
        for name, count in file_counts.items()
    ]
    assert_rows_equal(report_df, expected)
    raw = RawTables.open(spark, str(tmp_path))
    for name, source in LANDED_SOURCES.items():
        assert raw[source].schema == source.schema
        assert_rows_equal(
            raw[source], [row[1:] for row in parse_table(files, name, source.schema)]
        )


def test_typed_read_preserves_review_text(spark, landing):
    location, files = landing
    assert_rows_equal(
        csv_reviews_typed_read(spark, location),
        parse_table(files, "ORDER_REVIEWS", REVIEWS.schema),
    )


def test_invalid_records_are_quarantined_with_original_fields(spark, landing, tmp_path):
    location, files = landing

    def validate_record(header, record):
        raw_fields = dict(zip(header, record))
        values = parse_record(header, record, ORDER_ITEMS.schema)
        if len(header) != len(record):
            return "field_count"
        if any(
            raw_fields.get(name) and value is None
            for name, value in zip(ORDER_ITEMS.schema.names, values)
        ):
            return "bad_value"
        return "missing_key" if None in values[:2] else "ok"

    validated = [
        (
            path,
            parse_record(header, record, ORDER_ITEMS.schema),
            record,
            validate_record(header, record),
        )
        for path, name, header, records in parse_source_files(files)
        if name == "ORDER_ITEMS"
        for record in records
    ]
    result_df = csv_items_quarantine(spark, location, str(tmp_path))
    assert_rows_equal(
        result_df, [(path, *values, status) for path, values, _, status in validated]
    )
    quarantine_df = Schema(spark, str(tmp_path)).table("quarantine_order_items").read()
    rejected = [
        (path, record, status)
        for path, _, record, status in validated
        if status != "ok"
    ]
    assert_rows_equal(quarantine_df.select("path", "fields", "verdict"), rejected)


def test_types_are_inferred_per_file(spark, landing):
    location, files = landing
    type_counts = Counter()
    for _, table_name, header, records in parse_source_files(files):
        for position, name in enumerate(header or []):
            raw_values = [
                record[position]
                for record in records
                if position < len(record) and record[position]
            ]
            compatible_types = [
                dtype
                for dtype in TYPE_NAMES
                if all(parse(value, dtype) is not None for value in raw_values)
            ]
            type_counts[
                table_name, name, compatible_types[0] if raw_values else "string"
            ] += 1
    assert_rows_equal(
        csv_inferred_types(spark, location),
        [(*key, count) for key, count in type_counts.items()],
    )


def test_header_drift(spark, landing):
    location, files = landing

    def classify_drift(table_name, header):
        if table_name not in LANDED_SOURCES or header is None:
            return "empty" if table_name in LANDED_SOURCES else "undeclared", [], []
        declared = LANDED_SOURCES[table_name].schema.names
        missing = sorted(set(declared) - set(header))
        extra = sorted(set(header) - set(declared))
        return (
            (
                "changed"
                if missing or extra
                else "ok" if header == declared else "reordered"
            ),
            missing,
            extra,
        )

    expected = [
        (path, name, *classify_drift(name, header))
        for path, name, header, _ in parse_source_files(files)
    ]
    assert_rows_equal(csv_header_drift(spark, location), expected)


def test_manifest_lists_source_files_in_order(spark, landing):
    location, files = landing
    entries = sorted(
        (path, name, len(files[path].encode()))
        for path, name, _, _ in parse_source_files(files)
    )
    manifest_df = raw_ingest_manifest(spark, location).select(
        "path", "table_name", "size_bytes", "file_no"
    )
    assert_rows_equal(
        manifest_df, [(*entry, file_no) for file_no, entry in enumerate(entries, 1)]
    )


def test_restart_accounts_for_every_file(spark, landing):
    location, files = landing
    report_df = raw_load_restart(spark, location)
    assert_rows_equal(
        report_df.drop("attempt"),
        [
            (path, name, len(records))
            for path, name, _, records in parse_source_files(files)
        ],
    )
    assert {row.attempt for row in report_df.collect()} == {1, 2}


@pytest.mark.parametrize("failing_table", ["loaded_files", "raw_order_items"])
def test_crashed_load_resumes_without_losing_or_duplicating_rows(
    spark, tmp_path, crash, failing_table
):
    files = read_landed_files(get_dataset_path("sf0.01"))
    target = Schema(spark, str(tmp_path))
    landing_area = open_landing(spark, get_dataset_path("sf0.01"))
    crash(failing_table, skip=1)
    with pytest.raises(OSError):
        ResumableLoad(landing_area.shelved(2), target).run()

    restarted_load = ResumableLoad(landing_area.shelved(1), target)
    committed_files_df = restarted_load.committed_files().filter(
        "table_name = 'ORDER_ITEMS' AND rows_loaded > 0"
    )
    visible_counts_df = (
        target.table("raw_order_items").read().groupBy(SOURCE_PATH).count()
    )
    assert_rows_equal(
        visible_counts_df, committed_files_df.select("path", "rows_loaded")
    )

    restarted_load.run()
    version = target.table("raw_order_items").version
    ResumableLoad(landing_area.shelved(16), target).run()
    items_table = target.table("raw_order_items")
    assert items_table.version == version
    assert_rows_equal(
        items_table.read().select(SOURCE_PATH, *ORDER_ITEMS.schema.names),
        parse_table(files, "ORDER_ITEMS", ORDER_ITEMS.schema),
    )


@pytest.mark.parametrize("write", [write_packed, write_loose])
@pytest.mark.parametrize("job", [raw_ingest_manifest, raw_load, raw_load_restart])
def test_raises_when_no_source_files_are_found(spark, tmp_path, write, job):
    with pytest.raises(NoSourceFilesError):
        job(spark, write(tmp_path, {"raw/orders.CSV": "order_id\no1\n"}))


def test_failed_load_leaves_existing_tables_unchanged(spark, tmp_path):
    first_location = write_packed(
        tmp_path / "first", {"raw/orders.csv": "order_id\no1\n"}
    )
    files = {"raw/orders.csv": "order_id\no2\n", "raw/sellers.csv": "seller_id\ns\n"}
    second_location = write_packed(tmp_path / "second", files)
    raw_load(spark, first_location, str(tmp_path / "raw"))
    (tmp_path / "raw" / "raw_sellers").write_text(
        "a file where the table's folder should be"
    )
    with pytest.raises(Exception, match="raw_sellers"):
        raw_load(spark, second_location, str(tmp_path / "raw"))
    assert_rows_equal(
        RawTables.open(spark, str(tmp_path / "raw"))[ORDERS].select("order_id"),
        [("o1",)],
    )


def test_undeclared_table_schema_is_inferred_across_all_files(spark, tmp_path):
    raw_load(
        spark,
        write_packed(tmp_path, EDGE_CASE_FILES),
        str(tmp_path / "raw"),
        infer_types=True,
    )
    target = Schema(spark, str(tmp_path / "raw"))
    cards_df = target.table(raw_table_name("GIFT CARDS")).read()
    assert dict(cards_df.dtypes) == {
        "card no.": "bigint",
        "worth": "double",
        "active": "boolean",
        "huge": "double",
        "until": "date",
        "at": "timestamp_ntz",
        "note": "string",
        "mixed": "string",
    }
    assert_rows_equal(
        cards_df.select("`card no.`", "active", "at"),
        [
            (3_000_000_000, True, datetime(2023, 1, 31, 10)),
            (7, False, None),
            (None, None, None),
        ],
    )
    assert_rows_equal(
        target.table("raw_customers").read().select("customer_zip_code_prefix"),
        [(1310,), (None,)],
    )


@pytest.mark.parametrize("write", [write_packed, write_loose])
def test_duplicate_files_require_same_table_and_identical_bytes(spark, tmp_path, write):
    lines = [f"{i}\n" for i in range(1000, 4000)]
    content = "".join(lines)
    swapped = "".join([*lines[:-2], lines[-1], lines[-2]])
    files = {f"raw/{folder}/orders.csv": content for folder in "abc"}
    files |= {
        "raw/d/orders.csv": swapped,
        "raw/sellers.csv": content,
        "raw/e/x.csv": "",
        "raw/f/x.csv": "",
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        duplicates_df = csv_duplicate_files(
            spark, write(tmp_path, files | {"raw/g/orders.csv": content[:-1]})
        )
    assert_rows_equal(
        duplicates_df,
        [
            (f"raw/{folder}/orders.csv", "ORDERS", "raw/a/orders.csv", 15_000, 3)
            for folder in "bc"
        ],
    )


def test_csv_parsing_is_independent_of_split_boundaries(spark, tmp_path):
    # Synthetic records with quotes, commas and newlines that could be mistaken for field or record delimiters.
    rng = random.Random(4)
    values = [
        "",
        "plain",
        '5" nail',
        '"a,b"',
        '"\n"',
        '"a\r\n\n""b"",\n""c"',
        '""',
        '"\n,"',
        '"' + "x\n" * 300 + '"',
    ]
    line_endings = rng.choices(["\n", "\r\n\n"], k=400)
    records = [
        ",".join(rng.choices(values, [9] * 8 + [1], k=3)) + ending
        for ending in line_endings
    ]
    files = {"raw/order_reviews.csv": "\n" * 600 + "a,b,c\n" + "".join(records)}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "250"}):
        result_df = (
            open_landing(spark, write_loose(tmp_path, files)).records().select("fields")
        )
        assert_rows_equal(result_df, zip(next(parse_source_files(files))[3]))


def test_archived_exports_provide_history_for_reports(spark, tmp_path):
    history_path = str(tmp_path / "history")

    def archive_export(export_date: str, orders_csv: str, replace: bool = False):
        files = CLEAN_FILES | {"raw/orders.csv": f"order_id,order_status\n{orders_csv}"}
        return raw_export_archive(
            spark,
            write_packed(tmp_path / orders_csv.strip()[-7:], files),
            history_path,
            export_date,
            replace,
        )

    def read_stored_orders() -> list[tuple]:
        return to_sorted_rows(
            dim_orders(spark, history_path, str(tmp_path / "star")).select(
                "order_id", "order_status"
            )
        )

    archive_export("2023-01-01", "o1,created\no2,created\n")
    for _ in range(2):
        archive_export("2023-02-01", "o1,wrong\n")
    with pytest.raises(FileExistsError, match="2023-02-01"):
        archive_export("2023-02-01", "o1,shipped\n")
    assert read_stored_orders() == [
        ("o1", "created"),
        ("o1", "wrong"),
        ("o2", "created"),
    ]
    report_df = archive_export("2023-02-01", "o1,shipped\n", replace=True)
    assert ("o1", "shipped") in read_stored_orders()
    assert ("raw_orders", date(2023, 2, 1), 1) in to_sorted_rows(report_df)
    raw = RawTables.open(spark, history_path)
    assert raw[ORDERS].count() == 3
    assert_rows_equal(
        raw.current(ORDERS, "order_status"), [("o1", "shipped"), ("o2", "created")]
    )


@pytest.mark.parametrize(
    "storage",
    [
        StorageFormat("orc"),
        StorageFormat(
            "json",
            {
                "compression": "gzip",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            },
        ),
    ],
)
def test_replay_exports_uses_configured_storage_format(
    spark, odd_shop, tmp_path, storage
):
    raw = RawTables.open(spark, odd_shop)
    stored_df, row_counts = replay_exports(
        raw, REVIEWS, Schema(spark, str(tmp_path), storage)
    )
    assert_rows_equal(stored_df, run_reference_query("raw_table_overwrite", odd_shop))
    assert all(f".{storage.format}" in path for path in stored_df.inputFiles())
    assert row_counts == Counter(
        row.export_date.isoformat()
        for row in raw[REVIEWS].select("export_date").collect()
    )
