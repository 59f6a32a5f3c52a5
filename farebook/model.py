"""The ride data model: feed schemas and the dimensions built from them."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Dimension:
    """A dimension delivered as full snapshots, with a ``snapshot_date`` on each row.

    Attributes:
        source: The source name used to track applied snapshots in the ledger.
        keys: The business key columns.
        attributes: The tracked columns. A change to any of them creates a new version.
        surrogate_key: The column that uniquely identifies each stored version.
        nullable_attributes: Whether rows with null attributes are accepted.
    """

    source: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    surrogate_key: str
    nullable_attributes: bool = False

    @property
    def grain(self) -> tuple[str, ...]:
        """The columns that uniquely identify a snapshot row."""
        return (*self.keys, "snapshot_date")

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that must be non-null for a snapshot row to be kept."""
        if self.nullable_attributes:
            return self.grain
        return (*self.keys, *self.attributes, "snapshot_date")


UNITS = Dimension(
    source="silver.dim_unit",
    keys=("unit_code",),
    attributes=("unit_name", "region", "cost_center"),
    surrogate_key="sk_unit",
)
STAFF = Dimension(
    source="silver.dim_employee",
    keys=("employee_id",),
    attributes=("home_unit_code", "job_grade", "manager_id"),
    surrogate_key="sk_employee",
    nullable_attributes=True,
)
COST_CENTERS = Dimension(
    source="silver.dim_cost_center",
    keys=("cost_center",),
    attributes=("division", "parent_cost_center"),
    surrogate_key="sk_cost_center",
    nullable_attributes=True,
)

# Standard trip file schema. Codes are strings to preserve leading zeros.
TRIP_FIELDS = {
    "trip_uuid": "string",
    "request_date": "date",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "employee_id": "string",
    "cost_center": "string",
    "unit_code": "string",
    "pickup_city": "string",
    "dropoff_city": "string",
    "distance_km": "double",
    "duration_min": "int",
    "fare_value": "double",
    "currency": "string",
    "payment_status": "string",
    "vehicle_type": "string",
}
TRIP_KEY = ("trip_uuid",)
TRIP_ATTRIBUTES = tuple(name for name in TRIP_FIELDS if name not in TRIP_KEY)

# Schemas of the extracts, with columns in file order.
UNIT_FIELDS = {
    "unit_code": "string",
    "unit_name": "string",
    "region": "string",
    "cost_center": "string",
    "snapshot_date": "date",
}
STAFF_FIELDS = {
    "employee_id": "string",
    "home_unit_code": "string",
    "job_grade": "string",
    "manager_id": "string",
    "snapshot_date": "date",
}
COST_CENTER_FIELDS = {
    "cost_center": "string",
    "division": "string",
    "parent_cost_center": "string",
    "snapshot_date": "date",
}

# Schema of the SCD Type 2 unit dimension table.
UNIT_VERSION_FIELDS = {
    "sk_unit": "bigint",
    "unit_code": "string",
    "unit_name": "string",
    "region": "string",
    "cost_center": "string",
    "content_hash": "string",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}

# Schema of the ledger that tracks applied snapshots.
LEDGER_FIELDS = {
    "snapshot_date": "date",
    "source_table": "string",
    "processed_at": "timestamp_ntz",
}

# Schema of the manually maintained list of planned unit changes.
PLAN_FIELDS = {
    "unit_code": "string",
    "effective_date": "date",
    "attribute_name": "string",
    "new_value": "string",
}

# Sort key that puts duplicate bronze records in ingestion order.
RECORD_ORDER = ("ingested_at", "record_id")

# Defaults for jobs that take a period: the inclusive date range in which daily trip files are
# expected, and the start date of the open accounting period.
FIRST_FILE_DAY = date(2023, 12, 1)
LAST_FILE_DAY = date(2024, 3, 7)
OPEN_PERIOD_START = date(2024, 2, 1)


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
