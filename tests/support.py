"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import AbstractContextManager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from farebook.jobs.statements import OPEN_COLUMNS, job_statements, with_views
from farebook.sources.inputs import INPUT_SCHEMAS
from farebook.sources.landing import Landing

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples in which NaN values compare equal."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB against the input tables and shared views."""
    with connect(data_dir) as connection:
        return connection.execute(with_views(sql)).fetchall()


def assert_matches_sql(job_name: str, result_df: DataFrame, data_dir: str) -> None:
    """Check a job's column names, types and rows against its SQL statement."""
    actual_df = result_df.drop(*OPEN_COLUMNS.get(job_name, ()))
    with connect(data_dir) as connection:
        cursor = connection.execute(job_statements()[job_name])
        sql_types = [
            (column[0], str(column[1]).lower()) for column in cursor.description
        ]
        expected = cursor.fetchall()
    expected_types = [
        (column, _SPARK_TYPE_NAMES.get(dtype, dtype)) for column, dtype in sql_types
    ]
    assert actual_df.dtypes == expected_types, f"{actual_df.dtypes} != {expected_types}"
    assert_same_rows(actual_df, expected)


def write_inputs(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, ddl in INPUT_SCHEMAS.items():
        fields = (column.replace("`", "").split() for column in ddl.split(", "))
        schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
        table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def list_data_files(directory: str) -> set[Path]:
    """List the Parquet files under a local directory, to detect whether a step wrote any."""
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def write_landing_file(landing: Landing, name: str, *lines: str) -> None:
    """Write a text file to a local landing directory."""
    path = Path(landing.path.removeprefix("file:"), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def fail_after(target: object, method_name: str) -> AbstractContextManager:
    """Return a context manager that patches a method to run and then raise, simulating a crash."""
    original = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("stopped for the test")

    return mock.patch.object(target, method_name, call_then_fail)


def run_with_shuffle_loss(spark, action) -> int:
    """Run ``action``, unregistering each shuffle's map output once to simulate its loss.

    Returns the number of shuffles that Spark had to recompute.
    """
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    next_shuffle_id = sc.newShuffleId() + 1
    tracked = set()
    lost = set()
    recomputed = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.005).not_done:
            while tracker.containsShuffle(next_shuffle_id):
                tracked.add(next_shuffle_id)
                next_shuffle_id += 1
            for shuffle_id in filter(tracker.getNumAvailableOutputs, tracked):
                if shuffle_id in lost:
                    recomputed.add(shuffle_id)
                else:
                    lost.add(shuffle_id)
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
            tracked -= recomputed
    future.result()
    return len(recomputed)
