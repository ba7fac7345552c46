"""Streaming jobs match their reference SQL regardless of arrival order, batching and restarts."""

import os
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.plain_csv import CLEAN_FILES, EDGE_CASE_FILES, read_landed_files, parse_table
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    build_landing_table,
    build_raw_table,
    run_reference_query,
    write_loose,
    write_packed,
)
from tillstar.ingest.exports import raw_export_archive
from tillstar.jobs import jobs
from tillstar.sources.declared import DATED_SOURCES, ORDERS
from tillstar.sources.tables import Schema
from tillstar.streaming import ledger
from tillstar.streaming.loads import stream_csv_ingest, stream_fact_payments
from tillstar.streaming.orders import stream_order_state, stream_purchase_sessions
from tillstar.streaming.runner import STATE_STORE_SETTINGS, TriggerConfig

# Maps each job to the last table it publishes.
OUTPUT_TABLES = {
    "stream_fact_payments": "fact_order_payments",
    "stream_hourly_orders": "hourly_orders",
    "stream_lines_with_orders": "lines_with_orders",
    "stream_order_state": "order_state_counts",
    "stream_purchase_sessions": "purchase_sessions",
    "stream_quality_monitor": "line_quality",
    "stream_review_score_windows": "review_score_windows",
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_part_file(
    base_dir: Path, table_name: str, part_index: int, table: pa.Table
) -> None:
    (base_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, base_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet"
    )


def take_shuffled_third(table: pa.Table, part_index: int) -> pa.Table:
    return table.take(
        random.Random(1).sample(range(table.num_rows), table.num_rows)[part_index::3]
    )


@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_handles_out_of_order_data_and_crashes_before_and_after_publishing(
    spark, odd_shop, tmp_path, crash, name
):
    input_dir = tmp_path / "inbox"
    target_path = str(tmp_path / "target")

    def write_input_batch(part_index: int) -> None:
        for source in DATED_SOURCES:
            table = pq.read_table(f"{odd_shop}/{source.raw_name}.parquet")
            write_part_file(
                input_dir,
                source.raw_name,
                part_index,
                take_shuffled_third(table, part_index),
            )

    def run_job():
        return jobs()[name](spark, str(input_dir), target_path, ONE_FILE_PER_BATCH)

    write_input_batch(0)
    shutil.copy(f"{odd_shop}/raw_customers.parquet", input_dir)
    assert_rows_equal(run_job(), run_reference_query(name, str(input_dir)))
    write_input_batch(1)
    write_input_batch(2)
    for published in (False, True):
        crash(OUTPUT_TABLES[name], published=published)
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            run_job()
    assert_rows_equal(run_job(), run_reference_query(name, odd_shop))
    assert not any(spark.conf.get(setting, None) for setting in STATE_STORE_SETTINGS)


def test_csv_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    files = read_landed_files(get_dataset_path("sf0.01")) | EDGE_CASE_FILES
    for part_index in (0, 1, 2, 2):
        write_part_file(
            tmp_path / "inbox",
            "landing_files",
            part_index,
            take_shuffled_third(build_landing_table(files), part_index),
        )
        orders_df = stream_csv_ingest(
            spark, str(tmp_path / "inbox"), str(tmp_path / "raw")
        )
    assert_rows_equal(orders_df, parse_table(files, "ORDERS", ORDERS.schema))


def test_csv_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    backdated_files = {
        "raw/old/Orders.csv": 'ORDER_STATUS,order_id\r\n"two\r\nlines",o9\r\n'
    }
    stream_csv_ingest(
        spark, write_loose(tmp_path / "inbox", EDGE_CASE_FILES), str(tmp_path / "raw")
    )
    os.utime(
        Path(write_loose(tmp_path / "inbox", backdated_files), *backdated_files),
        (10**9, 10**9),
    )
    orders_df = stream_csv_ingest(spark, str(tmp_path / "inbox"), str(tmp_path / "raw"))
    assert_rows_equal(
        orders_df,
        parse_table(EDGE_CASE_FILES | backdated_files, "ORDERS", ORDERS.schema),
    )


def test_late_purchase_merges_sessions_and_compaction_drops_retracted_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "BATCHES_PER_COMPACTION", 2)
    counts = []
    for i, time in enumerate(["10:00:00", "11:00:00", "10:30:00"]):
        order = {
            "order_id": i,
            "customer_id": "c",
            "order_purchase_timestamp": f"2023-01-01 {time}",
        }
        write_part_file(
            tmp_path / "inbox", ORDERS.raw_name, i, build_raw_table(ORDERS, [order])
        )
        sessions_df = stream_purchase_sessions(
            spark, str(tmp_path / "inbox"), str(tmp_path / "target")
        )
        counts.append([row.purchase_count for row in sessions_df.collect()])
    assert counts == [[1], [1, 1], [3]]
    assert (
        Schema(spark, str(tmp_path / "target"))
        .table("purchase_sessions")
        .read()
        .count()
        == 1
    )


def test_stream_picks_up_newly_archived_exports(spark, tmp_path):
    history_path = str(tmp_path / "history")
    target_path = str(tmp_path / "target")
    for export_date, order_ids in {"2023-01-01": "a\nb", "2023-02-01": "b\nc"}.items():
        files = CLEAN_FILES | {"raw/order_payments.csv": f"order_id\n{order_ids}"}
        raw_export_archive(
            spark,
            write_packed(tmp_path / export_date, files),
            history_path,
            export_date,
        )
        payments_df = stream_fact_payments(spark, history_path, target_path)
    assert_rows_equal(payments_df.select("order_id"), zip("abc"))


def test_order_state_deduplicates_redelivered_rows(spark, tmp_path):
    order = {"order_id": "o", "order_status": "created", "export_date": "2023-01-01"}
    for part_index in range(3):
        write_part_file(
            tmp_path / "inbox",
            ORDERS.raw_name,
            part_index,
            build_raw_table(ORDERS, [order] * 2),
        )
    counts_df = stream_order_state(
        spark, str(tmp_path / "inbox"), str(tmp_path / "target"), ONE_FILE_PER_BATCH
    )
    assert_rows_equal(counts_df, [(None, "created", 1)])
    assert (
        Schema(spark, str(tmp_path / "target")).table("order_states").read().count()
        == 1
    )
