"""Tests for file compaction and storage layout evaluation."""

import re
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebook import jobs
from farebook.jobs.storage.layouts import LAYOUTS, LOOKUP_COLUMNS
from farebook.operators.layout import (
    CompactionMismatch,
    compact,
    compact_fragmented_days,
    compute_file_ranges,
    estimate_lookup_cost,
    estimate_file_ranges,
    value_ranks,
    with_z_order,
)
from farebook.sources.table import Table
from tests.support import assert_same_rows, list_data_files, day, executed_plan


def make_skewed_rows(spark, date_expr, row_count, files):
    """Generate one day of rows, with a third skewed to a single unit."""
    return spark.range(0, row_count, numPartitions=files).selectExpr(
        f"date({date_expr}) AS day",
        "if(id % 3 = 0, 50, id % 100) AS unit",
        "md5(string(id)) AS id",
    )


def test_compaction_scales_file_count_to_partition_size(spark, new_table):
    table = new_table(partition_by="day")
    small = make_skewed_rows(spark, "NULL", 50, files=5)
    fragmented = make_skewed_rows(spark, "'2024-01-01'", 20_000, files=60)
    oversized = make_skewed_rows(spark, "'2024-01-02'", 20_000, files=2)
    table.append(small.union(fragmented).union(oversized), arranged=True)
    original_rows = table.read().collect()

    counts = {
        stats.day: stats
        for stats in compact(table, ["unit", "id"], target_bytes=100_000)
    }

    assert_same_rows(table.read(), original_rows)
    assert counts[None][1:] == (5, 1)
    assert 4 <= counts[day("2024-01-01")].after <= 15
    assert counts[day("2024-01-02")].after <= 2
    compacted_files = list_data_files(table.path)
    files = sorted(
        file for file in compacted_files if file.parent.name == "day=2024-01-01"
    )
    units_per_file = [pq.ParquetFile(file).read()["unit"].to_pylist() for file in files]
    units_in_file_order = [unit for file_units in units_per_file for unit in file_units]
    assert units_in_file_order == sorted(units_in_file_order)
    assert sum(50 in file_units for file_units in units_per_file) > 1


def test_compaction_is_not_committed_on_row_mismatch(spark, new_table, monkeypatch):
    table = new_table(partition_by="day")
    table.replace(make_skewed_rows(spark, "'2024-01-01'", 10, files=2))
    files_before = list_data_files(table.path)
    replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda self, df, **kwargs: replace(self, df.replace(50, 51), **kwargs),
    )
    with pytest.raises(CompactionMismatch):
        compact(table, ["unit", "id"])
    assert list_data_files(table.path) == files_before


def test_compaction_preserves_table_metadata(spark, new_table):
    table = new_table(partition_by="day")
    table.replace(make_skewed_rows(spark, "'2024-01-01'", 10, files=2))
    table.leave_note({"batch": 7})
    compact(table, ["unit", "id"])
    assert table.note() == {"batch": 7}


def test_incremental_compaction_rewrites_only_fragmented_partitions(spark, new_table):
    table = new_table(partition_by="day")
    undated = make_skewed_rows(spark, "NULL", 50, files=5)
    single_file = make_skewed_rows(spark, "'2024-01-01'", 50, files=1)
    oversized = make_skewed_rows(spark, "'2024-01-02'", 20_000, files=2)
    fragmented = make_skewed_rows(spark, "'2024-01-03'", 20_000, files=60)
    table.append(
        undated.union(single_file).union(oversized).union(fragmented), arranged=True
    )
    original_rows = table.read().collect()
    files_before = list_data_files(table.path)

    counts = {
        s.day: s[1:] for s in compact_fragmented_days(table, ["unit", "id"], 100_000)
    }

    assert_same_rows(table.read(), original_rows)
    assert counts.pop(day("2024-01-03"))[1] <= 15
    assert counts == {
        None: (5, 1),
        day("2024-01-01"): (1, 1),
        day("2024-01-02"): (2, 2),
    }
    new_files = list_data_files(table.path) - files_before
    rewritten_partitions = {file.parent.name for file in new_files}
    assert rewritten_partitions == {"day=__HIVE_DEFAULT_PARTITION__", "day=2024-01-03"}
    compact_fragmented_days(table, ["unit", "id"], 100_000)
    assert list_data_files(table.path) - files_before == new_files


def test_incremental_compaction_is_not_committed_on_row_mismatch(
    spark, new_table, monkeypatch
):
    table = new_table(partition_by="day")
    df = make_skewed_rows(spark, "'2024-01-01'", 10, files=2)
    table.append(df, arranged=True)
    original_replace_partitions = Table.replace_partitions

    def replace_with_corrupted_rows(self, df, partitions, **kwargs):
        original_replace_partitions(self, df.replace(50, 51), partitions, **kwargs)

    monkeypatch.setattr(Table, "replace_partitions", replace_with_corrupted_rows)
    with pytest.raises(CompactionMismatch):
        compact_fragmented_days(table, ["unit", "id"])
    assert_same_rows(table.read(), df)


def test_z_order_sorts_cells_by_quadrant(spark):
    grid = spark.range(16).selectExpr("id % 4 AS x", "string(id div 4) AS y")
    ranks = {name: value_ranks(grid, name) for name in ("x", "y")}
    cells = with_z_order(grid, ranks, "z").orderBy("z").collect()
    quadrants = [(cell.x // 2, int(cell.y) // 2) for cell in cells]
    assert quadrants == 4 * [(0, 0)] + 4 * [(1, 0)] + 4 * [(0, 1)] + 4 * [(1, 1)]


def test_lookup_cost_estimate_matches_brute_force(new_table, frame):
    table = new_table()
    for values in (["a", "b", "m"], ["c", "z", None], ["m"], [None]):
        table.append(frame("key string", *((value,) for value in values)).coalesce(1))
    df = table.read()
    ranges = compute_file_ranges(df, ["key"]).withColumn("layout", F.lit("any"))
    cost = estimate_lookup_cost(
        ranges, "key", value_ranks(df, "key"), by="layout"
    ).first()

    keys_by_file = {
        file: pq.ParquetFile(file).read()["key"].drop_null().to_pylist()
        for file in list_data_files(table.path)
    }
    files_per_lookup = [
        [
            file
            for file, keys in keys_by_file.items()
            if keys and min(keys) <= value <= max(keys)
        ]
        for value in "abcmz"
    ]
    assert cost.table_files == 4
    assert cost.mean_files_read == pytest.approx(mean(map(len, files_per_lookup)))
    bytes_per_lookup = [
        sum(file.stat().st_size for file in files) for files in files_per_lookup
    ]
    assert cost.mean_bytes_read == pytest.approx(mean(bytes_per_lookup))


def test_estimated_file_ranges_are_contiguous_without_sorting(spark):
    df = spark.range(1_000).selectExpr(
        "id * 7 % 1000 AS key", "repeat('x', 100) AS wide"
    )
    ranges = estimate_file_ranges(df, ["key"], ["key"], files=4, row_bytes=10)
    files = sorted((*row.key, row.file_size) for row in ranges.collect())
    assert [low for low, _, _ in files] == [0, *(high + 1 for _, high, _ in files[:-1])]
    assert len(files) == 4 and all(
        size == 10 * (high - low + 1) for low, high, size in files
    )
    assert not re.search("Sort |wide", executed_plan(ranges))


def test_layout_clustered_by_lookup_column_ranks_first(spark, data_dirs):
    costs = jobs.trip_layout_evaluation(spark, data_dirs["sample"]).collect()
    assert len(costs) == len(LAYOUTS) * len(LOOKUP_COLUMNS)
    assert {row.lookup_column: row.layout for row in costs if row.layout_rank == 1} == {
        "event_date": "date_partitions_by_unit",
        "unit_code": "by_unit_then_date",
        "trip_uuid": "by_trip_id",
    }
    z_order_costs = {
        row.lookup_column: row.share_read for row in costs if "z_order" in row.layout
    }
    assert z_order_costs["event_date"] < 0.6 and z_order_costs["unit_code"] < 0.6


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_layout_evaluation_handles_edge_case_data(spark, data_dirs, data):
    costs = jobs.trip_layout_evaluation(spark, data_dirs[data]).collect()
    assert bool(costs) == (data == "awkward")
    assert all(
        0 < row.share_read <= 1 and row.mean_files_read >= 0.999 for row in costs
    )
