"""Tests for output directories, catalog tables, snapshot tables and the shared work directory."""

import dataclasses
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, raise_error
from pyspark.sql.types import StructType

from quayside.scratch import (
    discarding_intermediates,
    materialize,
    materialize_and_clean_up,
    unique_work_folder,
)
from quayside.sinks.catalog import CatalogTable, SchemaConflictError, ensure_schema
from quayside.sinks.files import overwrite_and_reload
from quayside.sinks.snapshots import SnapshotTable
from tests.helpers import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path) -> CatalogTable:
    schema_name = f"schema_{uuid.uuid4().hex}"
    ensure_schema(spark, schema_name, str(tmp_path), "It's for a test")
    return CatalogTable(spark, schema_name, "things")


def test_overwrite_replaces_output_with_requested_file_count(spark, tmp_path):
    overwrite_and_reload(spark.range(100), str(tmp_path), "json", files=3)
    assert len(list(tmp_path.glob("*.json"))) == 3
    assert_rows_equal(
        overwrite_and_reload(spark.range(2), str(tmp_path), "json", files=1),
        [(0,), (1,)],
    )
    assert len(list(tmp_path.glob("*.json"))) == 1


def test_overwrite_refuses_to_replace_unrelated_files(spark, tmp_path):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep me")
    for path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            overwrite_and_reload(spark.range(1), str(path))
    assert notes_file.read_text() == "keep me"


@pytest.mark.parametrize(
    "name", ["part-list.txt", "2022/a.csv", "a=b.csv", "day=1/notes.txt", ".hidden"]
)
def test_unrelated_file_in_job_output_blocks_overwrite_and_recreate(
    spark, tmp_path, table, name
):
    table.overwrite(spark.range(3))
    unregistered_table = dataclasses.replace(table, table_name="forgotten")
    spark.range(3).write.parquet(str(tmp_path / "forgotten"))
    for target in (table, unregistered_table):
        (unrelated_file := tmp_path / target.table_name / name).parent.mkdir(
            exist_ok=True
        )
        unrelated_file.write_text("keep me")
        paths_before = set(tmp_path.rglob("*"))
        with pytest.raises(FileExistsError):
            target.overwrite(spark.range(1))
        with pytest.raises(FileExistsError):
            target.recreate(spark.range(1).schema)
        with pytest.raises(FileExistsError):
            overwrite_and_reload(spark.range(1), str(tmp_path / target.table_name))
        assert set(tmp_path.rglob("*")) == paths_before


def test_csv_output_preserves_whitespace_quotes_and_line_breaks(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, ' a "b",\r\nc\\ '), (2, None)], "id int, note string"
    )
    assert_rows_equal(overwrite_and_reload(df, str(tmp_path), "csv"), df)


def test_ensure_schema_leaves_existing_schema_unchanged(spark, table):
    ensure_schema(spark, table.schema_name, comment="another")
    assert spark.catalog.getDatabase(table.schema_name).description == "It's for a test"


def test_ensure_schema_rejects_conflicting_location(spark, tmp_path, table):
    ensure_schema(spark, table.schema_name, f"{tmp_path.as_uri()}/")
    with pytest.raises(ValueError, match="name another schema"):
        ensure_schema(spark, table.schema_name, str(tmp_path / "elsewhere"))


def test_table_location_defaults_to_warehouse_dir(spark):
    ensure_schema(spark, "at_home")
    table = CatalogTable(spark, "at_home", "numbers")
    table.overwrite(spark.range(1))
    assert (
        table.location()
        == f"{spark.conf.get('spark.sql.warehouse.dir')}/at_home.db/numbers"
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_replaces_rows_and_merges_columns_by_name(spark, table, file_format):
    table = dataclasses.replace(table, file_format=file_format)
    table.overwrite(
        spark.createDataFrame([(1, "old", "x")], "id int, name string, Location string")
    )
    for _ in range(2):
        table.overwrite(
            spark.createDataFrame(
                [("y", "new", 2)], "`odd.name` string, NAME string, id int"
            )
        )
    assert spark.catalog.getTable(table.name).tableType == "MANAGED"
    assert (
        table.read().columns
        == table.read_by_path().columns
        == ["id", "name", "Location", "odd.name"]
    )
    assert_rows_equal(table.read_by_path(), [(2, "new", None, "y")])


def test_type_conflict_leaves_table_intact(spark, table):
    table.overwrite(spark.createDataFrame([(1,)], "id int"))
    with pytest.raises(SchemaConflictError, match="id is int"):
        table.overwrite(spark.createDataFrame([("x", "1")], "extra string, id string"))
    assert_rows_equal(table.read(), [(1,)])


def test_failed_overwrite_preserves_table_and_self_overwrite_succeeds(
    spark, tmp_path, table
):
    table.overwrite(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            table.read().withColumn("extra", raise_error("stopped").cast("int"))
        )
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    table.overwrite(table.read().filter("id > 0").withColumn("twice", col("id") * 2))
    assert_rows_equal(table.read(), [(1, 2), (2, 4)])
    assert [folder.name for folder in tmp_path.iterdir()] == ["things"]


def test_overwrite_preserves_columns_after_interrupted_table_swap(spark, table):
    table.overwrite(spark.range(3))
    spark.sql(
        f"ALTER TABLE {table.name} RENAME TO {table.schema_name}.things__replaced"
    )
    table.overwrite(spark.createDataFrame([("a",)], "name string"))
    assert_rows_equal(table.read(), [(None, "a")])


@pytest.mark.parametrize(
    "before", ["nothing", "table", "view", "forgotten folder", "empty folder"]
)
def test_recreate_yields_empty_managed_table_regardless_of_prior_state(
    spark, tmp_path, table, before
):
    if before == "table":
        table.overwrite(spark.range(3))
    elif before == "view":
        spark.sql(f"CREATE VIEW {table.name} AS SELECT 1 AS id")
    elif before == "forgotten folder":
        spark.range(3).write.parquet(str(tmp_path / "things"))
    elif before == "empty folder":
        (tmp_path / "things").mkdir()
    table.recreate(StructType.fromDDL("name string"))
    assert spark.catalog.getTable(table.name).tableType == "MANAGED"
    assert table.read().columns == ["name"]
    assert table.read().isEmpty()


def test_overwrite_preserves_columns_from_previous_session(spark, tmp_path, table):
    spark.range(3).write.parquet(str(tmp_path / "things"))
    table.overwrite(spark.createDataFrame([("a",)], "name string"))
    assert_rows_equal(table.read_by_path(), [(None, "a")])
    assert spark.catalog.getTable(table.name).tableType == "MANAGED"


def test_upsert_replaces_all_rows_with_matching_key(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(
        spark.createDataFrame(
            [("a", 1), ("b", 1), ("c", 2), ("c", 2), ("d", None)], "v string, k int"
        )
    )
    table.upsert(spark.createDataFrame([(None, 1), ("e", 3)], "v string, k int"), "k")
    unchanged_rows = [("c", 2, "kept"), ("c", 2, "kept"), ("d", None, "kept")]
    assert_rows_equal(
        table.read(), [*unchanged_rows, (None, 1, "updated"), ("e", 3, "inserted")]
    )


def test_failed_snapshot_replace_preserves_rows_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().filter(assert_true(col("id") < 2, "stopped").isNull())
        )
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    table.replace(table.read().filter("id > 0"))
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(5), "test").inputFiles()
    )


def test_only_intermediates_created_inside_context_are_deleted(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(5), "earlier")
    with discarding_intermediates(spark):
        materialize(existing_df, "passing")
        report_df = overwrite_and_reload(
            existing_df, unique_work_folder(spark, "report")
        )
        assert list(checkpoint_dir.glob("passing-*"))
    assert not list(checkpoint_dir.glob("passing-*"))
    assert existing_df.count() == report_df.count() == 5


def test_result_is_readable_after_intermediate_cleanup(spark):
    result_df = materialize_and_clean_up(
        spark, lambda: materialize(spark.range(5), "step").filter("id > 2"), "result"
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("step-*"))
    assert_rows_equal(result_df, [(3,), (4,)])


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        unique_work_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
