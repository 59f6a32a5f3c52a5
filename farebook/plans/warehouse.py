"""Directory layout and table definitions for a warehouse."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebook.model import (
    COST_CENTER_FIELDS,
    COST_CENTERS,
    LEDGER_FIELDS,
    STAFF,
    STAFF_FIELDS,
    UNIT_FIELDS,
    UNIT_VERSION_FIELDS,
    UNITS,
    Dimension,
    to_ddl,
)
from farebook.plans.feed import SnapshotFeed
from farebook.plans.ledger import Ledger
from farebook.sources.files import Folder
from farebook.sources.landing import Landing
from farebook.sources.scratch import scratch_path
from farebook.sources.table import Table, TableMetadata

LAYERS = ("bronze", "silver", "gold", "control")
_METADATA_TABLE = "table_notes"

# Tables in the core pipeline, from landed trips and units to the fact table.
CORE_TABLES = (
    "bronze.daily_trips",
    "bronze.dim_unit_snapshots",
    "silver.daily_trips",
    "silver.dim_unit",
    "gold.dim_unit",
    "gold.fact_trips",
    "control.processed_snapshots",
)

# Tables with a predefined schema. All others derive their schema from the data.
FIXED_TABLE_SCHEMAS = {
    "silver.dim_unit": {**UNIT_FIELDS, "ingested_at": "timestamp_ntz"},
    "gold.dim_unit": UNIT_VERSION_FIELDS,
    "control.processed_snapshots": LEDGER_FIELDS,
}


class Warehouse:
    """All pipeline state, stored under ``root`` or, by default, in a new scratch directory.

    Every table is an external Parquet table in a database named ``<name>_<layer>``. In a session
    without a metastore, tables are re-registered by ``setup`` or lazily on first read.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, root or scratch_path(spark, "warehouse")).uri
        self.name = (
            name or f"farebook_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(f"{self.name!r} cannot be part of a database name")

        self.trip_landing = Landing(spark, f"{self.root}/landing/trips")
        self.bronze_trips = self.table("bronze.daily_trips")
        self.silver_trips = self.table("silver.daily_trips", partition_by="event_date")
        self.keyless_trips = self.table("silver.keyless_trips")
        self.fact_trips = self.table("gold.fact_trips", partition_by="event_date")
        self.trip_schema = self.table("control.trip_schema")
        self.ledger = Ledger(self.table("control.processed_snapshots"))
        self.units = self._feed(UNITS, UNIT_FIELDS, "units")
        self.staff = self._feed(STAFF, STAFF_FIELDS, "staff")
        self.cost_centers = self._feed(COST_CENTERS, COST_CENTER_FIELDS, "cost_centers")
        self.feeds = {
            feed.dimension: feed for feed in (self.units, self.staff, self.cost_centers)
        }

    def is_refined(self) -> bool:
        """Return whether the fact table exists, meaning silver and gold are ready for reporting."""
        return self.fact_trips.exists()

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL, resolving each ``{layer.table}`` placeholder to the table's current data.

        Escape literal braces by doubling them.
        """
        try:
            return self.spark.sql(
                statement, **{layer: _Layer(self, layer) for layer in LAYERS}
            )
        except KeyError as exc:
            raise FileNotFoundError(f"there is no layer {exc} in {self.root}") from exc

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table named ``<layer>.<table>``."""
        path = f"{self.root}/{name.replace('.', '/')}"
        metadata_path = f"{self.root}/control/{_METADATA_TABLE}/table_name={name}"
        return Table(
            self.spark, path, partition_by, f"{self.name}_{name}", metadata_path
        )

    def tables(self) -> dict[str, Table]:
        """Return all existing tables by name, in layer order, including those created by jobs."""
        names = (
            f"{layer}.{name}"
            for layer in LAYERS
            for name in Folder(self.spark, f"{self.root}/{layer}").names("[^_.]*")
            if name not in ("progress", _METADATA_TABLE)
        )
        return {name: table for name in names if (table := self.table(name)).exists()}

    def progress(self, stream_name: str, *targets: Table) -> str:
        """Return the checkpoint location for a stream that writes to ``targets``.

        If a target is dropped, the stream gets a new checkpoint and reprocesses its source. It
        would otherwise resume from the old offsets and leave the table empty.
        """
        path = f"{self.root}/control/progress/{stream_name}"
        generation = int(max(Folder(self.spark, path).names("[0-9]*"), default=0))
        if not all(target.exists() for target in targets):
            generation += 1
            Folder(self.spark, f"{path}/{generation:06}").create()
        return f"{path}/{generation:06}"

    def setup(self) -> None:
        """Create missing databases, directories and fixed-schema tables; register all tables."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name}_{layer} LOCATION {{folder}}",
                folder=f"{self.root}/{layer}",
            )
        self.trip_landing.create()
        self.units.landing.create()
        Folder(self.spark, f"{self.root}/control/progress").create()
        self.declare_tables()
        for table in self.tables().values():
            table.register()

    def table_notes(self) -> DataFrame:
        """Read all table metadata entries recorded by writers, each with its ``serial`` number."""
        schema = to_ddl(dict.fromkeys([*TableMetadata._fields, "table_name"], "string"))
        metadata = self.spark.read.json(
            f"{self.root}/control/{_METADATA_TABLE}", schema
        )
        return metadata.selectExpr(
            "*", "int(split_part(_metadata.file_name, '.', 1)) AS serial"
        )

    def declare_tables(self) -> None:
        """Create missing fixed-schema tables without registering them in the catalog."""
        for name, fields in FIXED_TABLE_SCHEMAS.items():
            self.table(name).declare(to_ddl(fields))

    def _feed(
        self, dimension: Dimension, fields: dict[str, str], landing_dir: str
    ) -> SnapshotFeed:
        name = dimension.source.removeprefix("silver.")
        return SnapshotFeed(
            dimension,
            fields,
            landing=Landing(self.spark, f"{self.root}/landing/{landing_dir}"),
            bronze=self.table(f"bronze.{name}_snapshots"),
            silver=self.table(f"silver.{name}"),
            gold=self.table(f"gold.{name}"),
            ledger=self.ledger,
        )


@dataclass(frozen=True)
class _Layer:
    """Expose a layer's tables as lazy attributes, so a query opens only those it references."""

    _warehouse: Warehouse
    _layer: str

    def __getattr__(self, name: str) -> DataFrame:
        if (self._layer, name) == ("control", _METADATA_TABLE):
            return self._warehouse.table_notes()
        return self._warehouse.table(f"{self._layer}.{name}").read()
