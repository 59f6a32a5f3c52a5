"""Test distributed row numbering and lag/lead against standard window functions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from farebook.operators.ordering import allocate_ranges, number_rows, with_lag_and_lead
from tests.support import assert_same_rows, executed_plan


def test_row_numbers_follow_sort_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(1000).selectExpr("id * 7 % 1000 AS id"), "n", ["id"], 5
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df, [(value, value + 5) for value in range(1000)])


def test_row_numbers_are_consecutive_with_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).filter("id BETWEEN 25 AND 34 OR id = 80")
    assert sorted(row.n for row in number_rows(df, "n").collect()) == list(range(1, 12))


def test_variable_size_ranges_are_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(200).selectExpr("id * 7 % 200 AS id")
    size = F.col("id") % 5
    ranges_df = allocate_ranges(df, "first", ["id"], size, start=10)
    assert len(ranges_df.inputFiles()) > 1 and "SinglePartition" not in executed_plan(
        ranges_df
    )
    running_total = F.sum(size).over(Window.orderBy("id"))
    assert_same_rows(ranges_df, df.withColumn("first", 10 + running_total - size))


def test_lag_and_lead_cross_block_boundaries_but_not_keys(spark):
    df = spark.range(60).selectExpr("if(id % 3 = 0, id % 4, NULL) AS key", "id")
    window = Window.partitionBy("key").orderBy("id")
    value = F.struct("id")
    assert_same_rows(
        with_lag_and_lead(df, ["key"], ["id"], ["id"], block_rows=4),
        df.select("*", F.lag(value).over(window), F.lead(value).over(window)),
    )
