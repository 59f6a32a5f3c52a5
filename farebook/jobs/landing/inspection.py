"""Pre-ingestion checks on trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.jobs.common import read_trip_files
from farebook.model import TRIP_FIELDS
from farebook.operators.csv_audits import header_drift, infer_types, malformed_lines
from farebook.plans.warehouse import Warehouse


def trip_schema_inference(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    text_columns: tuple[str, ...] = ("unit_code",),
) -> DataFrame:
    """Infer the schema of the trip files and save it for later ingestion runs.

    ``text_columns`` are codes that stay strings regardless of the inferred type. ``zero_padded``
    flags other columns that need this override, as a numeric type would strip their leading zeros.
    """
    inferred = infer_types(read_trip_files(spark, data_dir)).replace(
        "timestamp_ntz", "timestamp", subset=["inferred_type"]
    )
    is_text = F.col("column_name").isin(list(text_columns))
    final_type = (
        F.when(is_text, "string").otherwise(F.col("inferred_type")).alias("final_type")
    )
    schema_table = Warehouse(spark, warehouse_dir).trip_schema
    schema_table.replace(
        inferred.select(
            "column_name", "value_count", "inferred_type", final_type, "zero_padded"
        )
    )
    return schema_table.read()


def trip_header_drift(
    spark: SparkSession, data_dir: str, unloaded_only: bool = False
) -> DataFrame:
    """Compare each trip file's header with the expected header and count its data lines.

    A reader that maps fields by position would silently swap values if columns were reordered.
    Added and missing columns are listed so that they can be reported upstream.
    """
    return header_drift(
        read_trip_files(spark, data_dir, unloaded_only), list(TRIP_FIELDS)
    )


def malformed_trip_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    unloaded_only: bool = False,
) -> DataFrame:
    """Quarantine trip lines that do not match their header or types, with raw text and reason.

    Ingestion sets malformed fields to null without failing. ``bronze.malformed_trip_lines``
    retains the details needed to request a redelivery.
    """
    quarantine = Warehouse(spark, warehouse_dir).table("bronze.malformed_trip_lines")
    files = read_trip_files(spark, data_dir, unloaded_only)
    quarantine.replace(malformed_lines(files, TRIP_FIELDS))
    return quarantine.read()
