import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.support import assert_rows_equal
from tillstar.session import new_temp_path, get_checkpoint_dir
from tillstar.sources.connector import Connector
from tillstar.sources.tables import Schema, StorageFormat, Table


@pytest.fixture
def schema(spark, tmp_path) -> Schema:
    return Schema(spark, str(tmp_path / "not there yet"))


def test_replace_and_append_persist_across_table_instances(spark, schema):
    schema.table("t").replace(spark.range(5), first=1)
    schema.table("t").replace(spark.range(2))
    schema.table("t").append(spark.range(1), second=2)
    table = schema.table("t")
    assert_rows_equal(table.read(), [(0,), (0,), (1,)])
    assert table.note == {"first": 1, "second": 2}
    assert len(table.unused_folders()) == 1


def test_appends_cap_folder_count_without_rewriting_large_folder(
    spark, schema, monkeypatch
):
    monkeypatch.setattr("tillstar.sources.tables.MOST_APPENDED_FOLDERS", 4)
    table = schema.table("t")
    table.append(spark.range(10, 10_000))
    large_folder = table.content.folders[0]
    for i in range(10):
        table.append(spark.range(i, i + 1))
        assert len(table.content.folders) <= 4 and large_folder in table.content.folders
    assert_rows_equal(table.read(), spark.range(10_000))


def test_staged_rows_are_invisible_until_published(spark, schema):
    table = schema.table("t")
    batch = table.stage(spark.range(3))
    assert schema.table_names() == []
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(batch)
    assert schema.table_names() == ["t"]


def test_failed_write_leaves_table_unchanged(spark, schema):
    table = schema.table("t")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(table.read().select((1 / (F.col("id") - 2)).alias("id")))
    assert_rows_equal(schema.table("t").read(), spark.range(3))


def test_append_rejects_schema_mismatch(spark, schema):
    schema.table("t").append(spark.range(1))
    with pytest.raises(ValueError, match="extra"):
        schema.table("t").append(spark.range(1).withColumn("extra", F.lit(1)))


def test_second_concurrent_writer_fails(spark, schema):
    first_writer = schema.table("t")
    second_writer = schema.table("t")
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(2))
    assert schema.table("t").read().count() == 1


def test_replaces_only_specified_partitions(spark, schema):
    def stage_partitioned(table: Table, df):
        return table.stage(df.withColumn("part", F.col("id") % 3), partition_by="part")

    table = schema.table("t")
    table.replace(stage_partitioned(table, spark.range(6)))
    untouched_files = table.read(["0"]).inputFiles()
    table.replace_partitions(stage_partitioned(table, spark.range(10, 11)), ["1", "2"])
    assert_rows_equal(table.read(), [(0,), (3,), (10,)])
    assert table.read(["0"]).inputFiles() == untouched_files


@pytest.mark.parametrize(
    "rows_per_word, most_strays", [(4, 0.007), (12, 0.14), (1000, 1)]
)
def test_bloom_filter_keeps_all_matches_and_bounds_false_positives(
    spark, schema, monkeypatch, rows_per_word, most_strays
):
    monkeypatch.setattr("tillstar.sources.tables.LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(
        "tillstar.operators.bloom.BROADCAST_WORDS", 12_000 // rows_per_word
    )
    schema.store("t", spark.range(106_000))
    candidate_keys = schema.table("t").keys_like(spark.range(-6000, 6000), "id")
    assert candidate_keys.filter("id < 6000").count() == 6000
    assert candidate_keys.filter("id >= 6000").count() <= most_strays * 100_000


def test_registered_views_return_current_rows(spark, schema):
    schema.table("t").replace(spark.range(9))
    schema.table("t").replace(spark.range(1))
    schema.table("t").append(spark.range(2))
    schema.table("empty").replace(spark.range(0))
    schema.register("shop")
    assert_rows_equal(spark.sql("SELECT * FROM shop.t"), [(0,), (0,), (1,)])
    assert spark.table("shop.empty").isEmpty()


def test_connector_passes_options_and_overwrites(spark, tmp_path):
    class Shelf(DataSource, DataSourceReader, DataSourceWriter):
        """Fake external warehouse that stores one file per table."""

        def schema(self):
            return "id long"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            assert overwrite
            return self

        def read(self, partition):
            return map(
                tuple,
                json.loads(
                    Path(self.options["url"], self.options["dbtable"]).read_text()
                ),
            )

        def write(self, rows):
            Path(self.options["url"], self.options["dbtable"]).write_text(
                json.dumps(list(rows))
            )
            return WriterCommitMessage()

    spark.dataSource.register(Shelf)
    sink = Connector(spark, StorageFormat("Shelf", {"url": str(tmp_path)}))
    sink.store("t", spark.range(5).coalesce(1))
    assert_rows_equal(sink.store("t", spark.range(2).coalesce(1)), [(0,), (1,)])


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert new_temp_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
