"""Schemas and readers for the jobs' input tables.

A data directory contains one ``<name>.parquet`` per table. A warehouse root can also be used as a
data directory for the tables that the pipeline stores there.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebook.model import (
    COST_CENTER_FIELDS,
    LEDGER_FIELDS,
    PLAN_FIELDS,
    STAFF_FIELDS,
    TRIP_FIELDS,
    UNIT_FIELDS,
    UNIT_VERSION_FIELDS,
    to_ddl,
)
from farebook.sources.files import Folder
from farebook.sources.table import Table

_INGESTED_AT_DDL = "ingested_at timestamp_ntz"
_LINEAGE_DDL = f"{_INGESTED_AT_DDL}, source_file string"
_FILE_LINES_SCHEMA = (
    "source_file string, line_no bigint, line_text string, arrived_at timestamp_ntz"
)

INPUT_SCHEMAS = {
    "daily_trips": f"record_id bigint, {to_ddl(TRIP_FIELDS)}, {_LINEAGE_DDL}",
    "unit_snapshots": f"record_id bigint, {to_ddl(UNIT_FIELDS)}, {_LINEAGE_DDL}",
    "trip_file_lines": _FILE_LINES_SCHEMA,
    "unit_file_lines": _FILE_LINES_SCHEMA,
    "unit_versions": to_ddl(UNIT_VERSION_FIELDS),
    "employee_snapshots": f"record_id bigint, {to_ddl(STAFF_FIELDS)}, {_INGESTED_AT_DDL}",
    "cost_center_snapshots": f"record_id bigint, {to_ddl(COST_CENTER_FIELDS)}, {_INGESTED_AT_DDL}",
    "processed_snapshots": to_ddl(LEDGER_FIELDS),
    "reported_anomalies": "anomaly_date date, kind string, remark string",
    "planned_unit_changes": f"record_id bigint, {to_ddl(PLAN_FIELDS)}",
}

_WAREHOUSE_PATHS = {
    "daily_trips": "bronze/daily_trips",
    "unit_snapshots": "bronze/dim_unit_snapshots",
    "employee_snapshots": "bronze/dim_employee_snapshots",
    "cost_center_snapshots": "bronze/dim_cost_center_snapshots",
    "unit_versions": "gold/dim_unit",
    "processed_snapshots": "control/processed_snapshots",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. A missing warehouse table reads as empty."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    if name in _WAREHOUSE_PATHS:
        table = Table(spark, f"{data_dir}/{_WAREHOUSE_PATHS[name]}")
        if table.exists():
            return table.read().select(*schema.names)
    is_warehouse_input = (
        name in _WAREHOUSE_PATHS or INPUT_SCHEMAS[name] == _FILE_LINES_SCHEMA
    )
    if is_warehouse_input and Folder(spark, data_dir).names("{landing,bronze}"):
        return create_small_dataframe(spark, [], INPUT_SCHEMAS[name])
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. run stats) whose size the optimizer knows."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
