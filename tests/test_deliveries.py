"""Test reports on delivered exports against injected errors and expected results computed without Spark."""

import hashlib
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.plain_csv import CLEAN_FILES, EDGE_CASE_FILES, read_landed_files, parse_table
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    write_loose,
    write_packed,
    write_raw_tables,
)
from tillstar.ingest.comparison import landed_export_diff
from tillstar.ingest.exports import external_warehouse_load
from tillstar.ingest.load import raw_load
from tillstar.quality.anomalies import (
    anomaly_multi_review_orders,
    anomaly_payment_mismatch,
    landed_export_anomalies,
)
from tillstar.quality.deliveries import dq_accepted_values, dq_export_volume
from tillstar.sketches.summaries import approx_price_quantiles
from tillstar.sources.declared import ORDER_ITEMS, PAYMENTS, REVIEWS, SOURCES, Source
from tillstar.sources.tables import Schema, StorageFormat


def group_rows_by_key(
    files: dict[str, str], source: Source, key_columns: tuple[str, ...]
) -> dict[tuple, set]:
    """Group the distinct rows of a landed table by ``key_columns``."""
    groups = defaultdict(set)
    for _, *row in parse_table(files, source.landed_name, source.schema):
        groups[tuple(row[source.schema.names.index(name)] for name in key_columns)].add(
            tuple(row)
        )
    return groups


def test_volume_check_fails_truncated_export_and_passes_next_export(spark, tmp_path):
    row_counts = {1: 100, 2: 2, 3: 100, 4: 100}
    orders = [
        {"order_id": (day, n), "export_date": f"2023-01-0{day}"}
        for day in row_counts
        for n in range(row_counts[day])
    ]
    report_df = dq_export_volume(
        spark, write_raw_tables(tmp_path, orders=orders)
    ).filter("source_table = 'raw_orders'")
    assert [row.status for row in report_df.orderBy("export_date").collect()] == [
        "unchecked",
        "fail",
        "pass",
        "pass",
    ]


def test_accepted_values_check_counts_invalid_values(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path,
        orders=[
            {"order_status": status} for status in ("shipped", "SHIPPED", "lost", None)
        ],
        customers=[
            {"customer_zip_code_prefix": prefix, "customer_state": "VQ"}
            for prefix in ("01310", "1310")
        ],
        order_items=[{"price": 0, "freight_value": 0}],
        order_reviews=[{"review_score": score} for score in (0, 1, 5, 10)],
    )
    failures_df = (
        dq_accepted_values(spark, data_dir)
        .filter("status = 'fail'")
        .drop("source_table", "status")
    )
    expected = [
        ("order_status", 3, 2, "SHIPPED"),
        ("customer_zip_code_prefix", 2, 1, "1310"),
    ]
    assert_rows_equal(
        failures_df, [*expected, ("price", 1, 1, "0.00"), ("review_score", 4, 2, "0")]
    )


def test_price_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    price = Decimal("1234567890123456.78")
    order_item = {
        "order_id": "o",
        "order_item_id": 1,
        "seller_id": "s",
        "price": price,
        "export_date": "2023-01-01",
    }
    assert_rows_equal(
        approx_price_quantiles(
            spark, write_raw_tables(tmp_path, order_items=[order_item])
        ),
        [("s", 1, *[price] * 5)],
    )


@pytest.mark.parametrize("area", ["sample", "odd"])
def test_sink_counts_and_checksums_match_source(spark, tmp_path, area):
    files = (
        read_landed_files(get_dataset_path("sf0.01"))
        if area == "sample"
        else EDGE_CASE_FILES
    )

    def compute_checksum(value) -> int:
        text = f"{value:.2f}" if isinstance(value, Decimal) else str(value)
        return (
            0 if value is None else int(hashlib.md5(text.encode()).hexdigest()[:8], 16)
        )

    expected = []
    for source in SOURCES:
        rows = parse_table(files, source.landed_name, source.schema)
        for column_index, name in enumerate(source.schema.names, 1):
            values = [row[column_index] for row in rows]
            expected.append(
                (
                    source.landed_name,
                    name,
                    len(rows),
                    values.count(None),
                    sum(map(compute_checksum, values)),
                )
            )
    sink = Schema(spark, (tmp_path / "sink").as_uri(), StorageFormat("orc"))
    sink.store("raw_orders", spark.range(3))
    assert_rows_equal(
        external_warehouse_load(spark, write_packed(tmp_path, files), sink), expected
    )
    assert len(sink.table_names()) > len(SOURCES)


def test_anomaly_reports_run_on_raw_load_output(spark, tmp_path):
    files = {
        "raw/order_items.csv": "order_id,order_item_id,price,freight_value\no1,1,10,2\no1,1,10,2\n",
        "raw/order_payments.csv": "order_id,payment_sequential,payment_value\no1,1,12\n",
        "raw/order_reviews.csv": "review_id,order_id,review_score\nr1,o1,1\nr2,o1,4\n",
    }
    sink = Schema(spark, str(tmp_path / "raw"))
    assert_rows_equal(
        raw_load(spark, write_loose(tmp_path / "in", files), sink=sink).select(
            "row_count"
        ),
        zip([2, 1, 2]),
    )
    assert_rows_equal(
        anomaly_payment_mismatch(spark, sink.path), [("o1", 12, 10, 2, 2, True)]
    )
    assert_rows_equal(
        anomaly_multi_review_orders(spark, sink.path), [("o1", 2, 1, 4, 1, 4, True)]
    )


def test_landed_export_anomalies_match_reference(spark):
    files = read_landed_files(get_dataset_path("sf0.01"))
    reviews, order_items, payments = (
        group_rows_by_key(files, source, ("order_id",))
        for source in (REVIEWS, ORDER_ITEMS, PAYMENTS)
    )

    def sum_column(rows: set, column_index: int) -> Decimal | None:
        return sum(row[column_index] or 0 for row in rows) if rows else None

    expected = []
    for order_key in {*reviews, *order_items, *payments} - {(None,)}:
        scores = [row[2] for row in reviews[order_key] if row[2] is not None] or [None]
        price = sum_column(order_items[order_key], -2)
        freight = sum_column(order_items[order_key], -1)
        paid = sum_column(payments[order_key], -1)
        flags = len(reviews[order_key]) > 1, None not in (price, paid) and price != paid
        expected += [
            (
                *order_key,
                len(reviews[order_key]),
                min(scores),
                max(scores),
                price,
                freight,
                paid,
                *flags,
            )
        ] * any(flags)
    assert_rows_equal(
        landed_export_anomalies(spark, get_dataset_path("sf0.01")), expected
    )


def test_export_diff_matches_reference(spark, tmp_path):
    exports = [
        read_landed_files(get_dataset_path("sf0.01"), name)
        for name in ("landing_files", "landing_files_later")
    ]
    diff_df = landed_export_diff(
        spark, get_dataset_path("sf0.01"), target_dir=str(tmp_path)
    )
    expected = []
    for source in SOURCES:
        (old, new), changed_rows = (
            group_rows_by_key(files, source, source.key) for files in exports
        ), []
        for key in [key for key in {*old, *new} if old[key] != new[key]]:
            key_strings = [
                None if value is None else str(value) for value in (*key, None)[:2]
            ]
            change_type = (
                "inserted" if not old[key] else "updated" if new[key] else "deleted"
            )
            removed, added = old[key] - new[key], new[key] - old[key]
            expected.append(
                (
                    source.landed_name,
                    *key_strings,
                    change_type,
                    len(removed),
                    len(added),
                )
            )
            changed_rows += [(*row, "removed") for row in removed] + [
                (*row, "added") for row in added
            ]
        assert_rows_equal(
            Schema(spark, str(tmp_path)).table(f"changed_{source.name}").read(),
            changed_rows,
        )
    assert_rows_equal(diff_df, expected)


def test_export_diff_compares_only_values_and_treats_missing_table_as_empty(
    spark, tmp_path
):
    old_files = CLEAN_FILES | {
        "raw/orders.csv": "order_id,order_status\na,x\nb,y\n,z\n"
    }
    new_files = old_files | {
        "raw/more/orders.csv": "order_status,order_id\ny,b\ny,b\nZ,\n"
    }
    del new_files["raw/sellers.csv"]
    diff_df = landed_export_diff(
        spark,
        write_packed(tmp_path / "old", old_files),
        write_loose(tmp_path / "new", new_files),
    )
    assert_rows_equal(
        diff_df,
        [
            ("ORDERS", None, None, "updated", 0, 1),
            ("SELLERS", "id", None, "deleted", 1, 0),
        ],
    )
