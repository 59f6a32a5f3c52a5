"""Tests for table storage and scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from farebook.operators.ordering import number_rows
from farebook.sources.files import Folder
from farebook.sources.scratch import materialize, scratch_path, scratch_scope
from farebook.sources.table import SchemaConflict, Table
from tests.support import assert_same_rows, list_data_files, day, fail_after

MONDAY = day("2024-01-01")
TUESDAY = day("2024-01-02")
DATED_SCHEMA = "id int, day date"


def test_reading_missing_table_raises(new_table):
    with pytest.raises(FileNotFoundError, match="no table"):
        new_table().read()


def test_redeclaring_table_preserves_rows_and_schema(new_table, frame):
    table = new_table()
    table.declare("id int")
    assert table.read().isEmpty()
    table.append(frame("id int", (1,)))
    table.declare("other string")
    assert_same_rows(table.read(), [(1,)])


def test_new_columns_are_null_in_existing_rows(new_table, frame):
    table = new_table(partition_by="day")
    table.append(frame("day date, id int", (MONDAY, 1)))
    table.append(frame("tip string, day date", ("2.50", None)))
    assert table.read().columns == ["day", "id", "tip"]
    assert_same_rows(table.read(), [(MONDAY, 1, None), (None, None, "2.50")])


def test_append_rejects_column_type_change(new_table, frame):
    table = new_table()
    table.append(frame("code string", ("01",)))
    with pytest.raises(SchemaConflict, match="code"):
        table.append(frame("code int", (1,)))
    assert_same_rows(table.read(), [("01",)])


def test_replace_can_read_from_target_table(new_table, frame):
    table = new_table()
    table.replace(frame("id int", (1,), (2,)))
    table.replace(table.read().selectExpr("id * 10 AS tens"))
    assert_same_rows(table.read().select("tens"), [(10,), (20,)])


def test_failed_replace_leaves_table_unchanged(new_table, frame):
    table = new_table()
    table.replace(frame("id int", (1,), (2,)))
    with pytest.raises(PySparkException):
        table.replace(table.read().filter(F.isnull(F.assert_true(F.col("id") < 2))))
    assert_same_rows(table.read(), [(1,), (2,)])
    table.replace(frame("id int", (3,)))
    assert_same_rows(table.read(), [(3,)])


def test_append_ignores_uncommitted_files_from_killed_write(new_table, frame):
    table = new_table()
    table.declare("id int")
    # Simulate the output of a finished task whose application was killed before the job commit.
    orphaned_dir = Path(table.path, "_temporary/0/task_202401010000_0001_m_000000")
    orphaned_dir.mkdir(parents=True)
    pq.write_table(frame("id int", (1,)).toArrow(), orphaned_dir / "part-00000.parquet")
    table.append(frame("id int", (1,)))
    assert_same_rows(table.read(), [(1,)])


def test_partitions_can_be_replaced_emptied_and_appended_to(new_table, frame):
    table = new_table(partition_by="day")
    table.replace(frame(DATED_SCHEMA, (1, MONDAY), (2, TUESDAY), (3, None)))
    files = list_data_files(table.path)
    table.replace_partitions(
        table.read().filter("id = 2").replace(2, 4), [TUESDAY, None]
    )
    assert_same_rows(table.read(), [(1, MONDAY), (4, TUESDAY)])
    assert [file.parent.name for file in list_data_files(table.path) - files] == [
        f"day={TUESDAY}"
    ]
    assert [file.parent.name for file in list_data_files(table.path) & files] == [
        f"day={MONDAY}"
    ]

    table.append(frame(DATED_SCHEMA, (5, MONDAY), (6, TUESDAY), (7, None)))
    table.replace_partitions(frame(DATED_SCHEMA, (8, TUESDAY)), [TUESDAY])
    assert_same_rows(table.read(), [(1, MONDAY), (5, MONDAY), (7, None), (8, TUESDAY)])


def test_failed_partition_replace_is_not_visible_to_readers(new_table, frame):
    table = new_table(partition_by="day")
    table.replace(frame(DATED_SCHEMA, (1, MONDAY), (2, TUESDAY)))
    with fail_after(DataFrameWriter, "parquet"), pytest.raises(OSError):
        table.replace_partitions(frame(DATED_SCHEMA, (3, MONDAY)), [MONDAY])
    assert_same_rows(table.read(), [(1, MONDAY), (2, TUESDAY)])
    table.replace_partitions(frame(DATED_SCHEMA, (4, TUESDAY)), [TUESDAY])
    assert_same_rows(table.read(), [(1, MONDAY), (4, TUESDAY)])


def test_external_parquet_readers_see_only_current_rows(new_table, frame):
    table = new_table(partition_by="day")
    table.replace(frame(DATED_SCHEMA, (0, MONDAY)))
    table.replace(frame(DATED_SCHEMA, (1, MONDAY), (2, TUESDAY)))
    table.replace_partitions(frame(DATED_SCHEMA, (3, MONDAY)), [MONDAY])
    arrow_dataset = ds.dataset(list(map(str, list_data_files(table.path))))
    assert sorted(arrow_dataset.to_table()["id"].to_pylist()) == [2, 3]
    assert_same_rows(table.spark.read.parquet(table.path), [(3, MONDAY), (2, TUESDAY)])


@pytest.mark.parametrize("moves", [1, 2, 3, 4])
def test_interrupted_swap_is_completed_on_next_access(
    new_table, frame, monkeypatch, moves
):
    table = new_table(partition_by="day")
    move = Folder.move_to
    moves_left = iter(range(moves))
    table.replace(frame(DATED_SCHEMA, (1, MONDAY), (2, TUESDAY)))

    def move_or_fail(folder, path):
        if next(moves_left, None) is None:
            raise OSError("stopped for the test")
        move(folder, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", move_or_fail)
        table.replace_partitions(frame(DATED_SCHEMA, (3, MONDAY)), [MONDAY, TUESDAY])
    assert_same_rows(new_table().read(), [(3, MONDAY)])


def test_remove_rows_rewrites_only_affected_files(new_table, frame):
    table = new_table()
    table.append(frame("id int", (1,)))
    unaffected_files = list_data_files(table.path)
    table.append(frame("id int", (2,), (3,), (None,)).coalesce(1))
    table.remove_rows(F.col("id") == 2)
    assert_same_rows(table.read(), [(1,), (3,), (None,)])
    assert unaffected_files < list_data_files(table.path)


def test_plain_parquet_directory_can_be_used_as_table(new_table, frame):
    table = new_table()
    frame(DATED_SCHEMA, (1, MONDAY)).write.parquet(table.path, partitionBy="day")
    table.append(frame(DATED_SCHEMA, (2, TUESDAY)))
    assert_same_rows(table.read(), [(1, MONDAY), (2, TUESDAY)])


def test_deleting_superseded_directories_leaves_only_current_data(
    new_table, frame, tmp_path
):
    table = new_table(partition_by="day")
    table.replace(frame(DATED_SCHEMA, (0, MONDAY)))
    table.replace(frame(DATED_SCHEMA, (1, MONDAY), (2, TUESDAY), (3, None)))
    with fail_after(DataFrameWriter, "parquet"), pytest.raises(OSError):
        table.replace_partitions(frame(DATED_SCHEMA, (4, MONDAY)), [MONDAY])
    table.replace_partitions(
        frame(DATED_SCHEMA, (5, TUESDAY), (6, None)), [TUESDAY, None]
    )
    table.replace_partitions(frame(DATED_SCHEMA, (7, TUESDAY)), [TUESDAY])

    for folder in table.superseded():
        shutil.rmtree(folder)
    assert_same_rows(table.read(), [(1, MONDAY), (7, TUESDAY), (6, None)])
    assert len(list_data_files(str(tmp_path))) == 3 and table.superseded() == []


def test_note_returns_latest_value_and_is_cleared_on_replace(new_table, frame):
    table = new_table()
    table.replace(frame("id int", (1,)))
    table.leave_note({"batch": 1})
    table.leave_note({"batch": 2})
    assert table.note() == {"batch": 2}
    table.replace(table.read())
    assert table.note() == {}


def test_sql_queries_reflect_writes_to_registered_table(spark, frame, tmp_path):
    table = Table(spark, f"{tmp_path}/it's here", catalog_name="default.followed")
    table.declare("id int")
    table.register()
    table.append(frame("id int", (1,)))
    assert_same_rows(spark.sql("SELECT * FROM followed"), [(1,)])
    table.append(frame("id int", (2,)))
    assert_same_rows(spark.sql("SELECT * FROM followed"), [(1,), (2,)])
    table.replace(frame("id int", (3,)))
    assert_same_rows(spark.sql("SELECT * FROM followed"), [(3,)])
    table.append(frame("tip string", ("1.50",)))
    assert_same_rows(spark.sql("SELECT * FROM followed"), [(3, None), (None, "1.50")])


def test_catalog_lists_only_non_empty_partitions(spark, frame, tmp_path):
    table = Table(spark, f"{tmp_path}/dated", "day", catalog_name="default.dated")
    table.append(frame(DATED_SCHEMA, (1, MONDAY), (2, TUESDAY)))
    Table(spark, table.path).replace_partitions(
        frame(DATED_SCHEMA, (3, None)), [TUESDAY, None]
    )
    assert_same_rows(table.read(), [(1, MONDAY), (3, None)])
    assert spark.sql("SHOW PARTITIONS dated").count() == 2


def test_catalog_name_conflict_raises_and_preserves_existing_table(
    spark, frame, tmp_path
):
    frame("id int", (1,)).write.saveAsTable("theirs")
    conflicting_table = Table(spark, f"{tmp_path}/ours", catalog_name="default.theirs")
    with pytest.raises(ValueError, match="taken"):
        conflicting_table.append(frame("id int", (2,)))
    assert_same_rows(spark.table("theirs"), [(1,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(root.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_files_created_in_scope(spark, new_table):
    existing_df = materialize(spark.range(2))
    table = new_table()
    with pytest.raises(OSError), scratch_scope(spark):
        with scratch_scope(spark):
            inner_df = materialize(existing_df)
        outer_df = materialize(existing_df)
        table.replace(outer_df)
        raise OSError("stopped for the test")
    temp_files = inner_df.inputFiles() + outer_df.inputFiles()
    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
    assert_same_rows(table.read(), materialize(existing_df))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_task_retries_do_not_lose_or_duplicate_rows(spark, new_table):
    @F.udf("bigint")
    def fail_first_attempt(value):
        if value % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped for the test")
        return value

    df = spark.range(0, 1000, numPartitions=2).select(
        fail_first_attempt("id").alias("id")
    )
    table = new_table()
    table.append(df)
    assert_same_rows(table.read(), spark.range(1000))
    assert_same_rows(
        number_rows(df, "n", start=0), [(value, value) for value in range(1000)]
    )
