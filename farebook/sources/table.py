"""Plain Parquet tables that can be read by path or by name through the Spark catalog."""

import hashlib
import json
from collections.abc import Callable, Collection
from datetime import date
from threading import RLock
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakValueDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebook.sources.files import Folder, create_append_writer, parquet_codec
from farebook.sources.scratch import scratch_path
from farebook.sources.staging import Staging

Validator = Callable[[DataFrame], None]

# Spark's placeholder for null in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Locks keyed by table path, which block other threads while files or catalog entries are updated.
_LOCKS = WeakValueDictionary()


class SchemaConflict(ValueError):
    """Raised when an incoming column's type differs from its type in the table schema."""


class TableMetadata(NamedTuple):
    """Table state persisted between runs as one row of a JSON control table.

    ``columns`` stores the schema so that sessions without a metastore can skip schema merging.
    ``generation`` changes when rows are removed or derived data is invalidated.
    """

    columns: str
    partition_by: str | None
    generation: str
    progress: str = "{}"


class Table:
    """A Parquet table at ``path``, optionally partitioned by a date or integer column.

    If ``catalog_name`` is set, it is registered as an external table and read through the catalog.
    The table folder contains only current data. Overwrites are staged next to it, so they can read
    from the table and be validated before they become visible. Concurrent writers are unsupported.

    Writes rebalance by the partition column unless ``arranged`` marks the input as already balanced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        catalog_name: str | None = None,
        metadata_path: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.catalog_name = catalog_name
        self._staging = Staging(spark, path)
        self._notes_path = metadata_path or f"{self._staging.path}/notes"
        self._registered = None
        self._lock = _LOCKS.setdefault(path, RLock())

    @classmethod
    def scratch(
        cls, spark: SparkSession, prefix: str, partition_by: str | None = None
    ) -> "Table":
        """Return a new table in the shared scratch space."""
        return cls(spark, f"{scratch_path(spark, prefix)}/rows", partition_by)

    def exists(self) -> bool:
        """Return whether the table has been declared or written to."""
        return self._last_note() is not None

    def has_files(self) -> bool:
        """Return whether the table has data files. False guarantees that it is empty."""
        return self.exists() and bool(Folder(self.spark, self.path).names("[^_.]*"))

    @property
    def schema(self) -> StructType:
        """The schema, with columns in the order added. SQL lists the partition column last."""
        return _schema_of(self._required_note())

    def read(self) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self._open(self.spark.read)

    def read_stream(self) -> DataFrame:
        """Read the rows appended to the table as a streaming DataFrame."""
        return self._open(self.spark.readStream)

    def declare(self, schema: StructType | str) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if not self.exists():
            self._create(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition column, for writing with already balanced data."""
        return _rebalance(df, self.partition_by, arranged=False)

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append ``df``, creating the table if needed. New columns are null in existing rows."""
        metadata = self._widen(df.schema)
        self._write(
            _rebalance(df, metadata.partition_by, arranged),
            self.path,
            metadata.partition_by,
        )
        self._register(metadata)

    def replace(
        self,
        df: DataFrame,
        arranged: bool = False,
        check: Validator | None = None,
        same_rows: bool = False,
    ) -> None:
        """Overwrite the table's data and schema, aborting if ``check`` raises on the staged data.

        Saved progress is reset unless ``same_rows`` indicates that only the file layout changes.
        """
        existing = self._last_note()
        metadata = self._first_note(df.schema)
        if existing:
            metadata = metadata._replace(
                partition_by=self.partition_by or existing.partition_by,
                progress=existing.progress if same_rows else metadata.progress,
            )
        self._swap(
            self._stage(df, metadata, arranged, check),
            [""] if existing else [],
            [""],
            metadata,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[date | int | None],
        arranged: bool = False,
        check: Validator | None = None,
        same_rows: bool = False,
        extended: Collection[date | int | None] = (),
    ) -> None:
        """Overwrite ``partitions`` and append to the ``extended`` partitions in a single commit.

        Every row of ``df`` must belong to one of these partitions; all others are left untouched.
        A partition in ``partitions`` that has no rows in ``df`` is dropped.
        """
        metadata = self._widen(df.schema)
        if partitions or extended:
            partition_dirs = _partition_folder_names(metadata, partitions)
            existing_dirs = partition_dirs.intersection(
                Folder(self.spark, self.path).names()
            )
            staged_path = self._stage(df, metadata, arranged, check)
            appended_files = {
                f"{folder}/{file}"
                for folder in _partition_folder_names(metadata, extended)
                for file in Folder(self.spark, f"{staged_path}/{folder}").names(
                    "part-*"
                )
            }
            # Reload the metadata, since the validator may have updated it.
            metadata, preserves_rows = (
                self._required_note(),
                same_rows or not partitions,
            )
            self._swap(
                staged_path,
                existing_dirs,
                partition_dirs | appended_files,
                metadata if preserves_rows else _with_new_generation(metadata),
            )

    def remove_rows(self, condition: Column) -> None:
        """Delete matching rows from an unpartitioned table, rewriting only the affected files."""
        existing_df = self.read()
        file_name_col = F.col("_metadata.file_name")
        affected_files_df = (
            existing_df.filter(condition).select(file_name_col).distinct()
        )
        if file_names := [name for (name,) in affected_files_df.collect()]:
            metadata = self._required_note()
            retained_df = existing_df.filter(
                file_name_col.isin(file_names) & ~condition.eqNullSafe(True)
            )
            staged_path = self._stage(retained_df, metadata, arranged=True)
            self._swap(
                staged_path,
                file_names,
                Folder(self.spark, staged_path).names("part-*"),
                _with_new_generation(metadata),
            )

    def register(self) -> None:
        """Sync the catalog's schema, partitions and cached file listing with the table folder."""
        self._register(self._required_note())

    def note(self) -> dict:
        """Return the writer's last saved progress, or an empty dict if there is none."""
        metadata = self._last_note()
        return json.loads(metadata.progress) if metadata else {}

    def leave_note(self, progress: dict) -> None:
        """Save the writer's progress for the next run. Overwriting the table resets it."""
        self._save(self._required_note()._replace(progress=json.dumps(progress)))

    def derived_path(self, name: str) -> str:
        """Return a path for derived data. The path changes whenever rows are removed."""
        return f"{self._staging.path}/derived-{self._required_note().generation}/{name}"

    def outdate_derived(self) -> None:
        """Start a new generation, marking every existing ``derived_path`` as ``superseded``."""
        self._save(_with_new_generation(self._required_note()))

    def superseded(self) -> list[str]:
        """List the backup, staged and derived data folders that are no longer in use."""
        derived_dirs = Folder(self.spark, self._staging.path).names("derived-*")
        stale_dirs = set(derived_dirs) - {f"derived-{self._required_note().generation}"}
        return self._staging.leftovers() + [
            f"{self._staging.path}/{name}" for name in stale_dirs
        ]

    def _open(self, reader) -> DataFrame:
        metadata = self._required_note()
        self._register(metadata)
        schema = _schema_of(metadata)
        if self.catalog_name:
            return reader.table(self.catalog_name).to(schema)
        return reader.schema(schema).parquet(self.path).to(schema)

    def _write(self, df: DataFrame, location: str, partition_by: str | None) -> None:
        codec = parquet_codec(self.spark)
        create_append_writer(df).parquet(
            location, partitionBy=partition_by, compression=codec
        )

    def _stage(
        self,
        df: DataFrame,
        metadata: TableMetadata,
        arranged: bool,
        check: Validator | None = None,
    ) -> str:
        location = self._staging.new_location()
        self._write(
            _rebalance(df, metadata.partition_by, arranged),
            location,
            metadata.partition_by,
        )
        if check:
            check(
                self.spark.read.schema(df.schema).parquet(location).select(*df.columns)
            )
        return location

    def _swap(
        self,
        staged_path: str,
        to_remove: Collection[str],
        to_add: Collection[str],
        metadata: TableMetadata,
    ) -> None:
        with self._lock:
            self._staging.commit_to(staged_path, to_remove, to_add, metadata._asdict())
            self._finish_swap()
        self._register(metadata)

    def _finish_swap(self) -> None:
        with self._lock:
            self._staging.finish(lambda fields: self._save(TableMetadata(**fields)))

    def _widen(self, incoming_schema: StructType) -> TableMetadata:
        """Create the table, or evolve its schema to include new columns in ``incoming_schema``."""
        metadata = self._last_note() or self._create(incoming_schema)
        existing_schema = _schema_of(metadata)
        if new_fields := _new_fields(existing_schema, incoming_schema):
            metadata = metadata._replace(
                columns=StructType([*existing_schema, *new_fields]).json()
            )
            self._save(metadata)
        return metadata

    def _create(self, schema: StructType) -> TableMetadata:
        metadata = self._first_note(schema)
        self._save(metadata)
        Folder(self.spark, self.path).create()
        return metadata

    def _register(self, metadata: TableMetadata) -> None:
        if not self.catalog_name:
            return
        with self._lock:
            cached_columns, cached_entries = self._registered or (None, None)
            entries = Folder(self.spark, self.path).names()
            if cached_columns != metadata.columns:
                self._create_in_catalog(metadata)
            is_stale = (cached_columns, cached_entries) != (metadata.columns, entries)
            if is_stale and metadata.partition_by:
                self.spark.sql(f"REPAIR TABLE {self.catalog_name} SYNC PARTITIONS")
            elif is_stale or metadata.partition_by:
                self.spark.catalog.refreshTable(self.catalog_name)
            self._registered = metadata.columns, entries

    def _create_in_catalog(self, metadata: TableMetadata) -> None:
        spark = self.spark
        name = self.catalog_name
        location = Folder(self.spark, self.path).uri
        owner_tag = f"farebook {_short_hash(location)}"
        comment = (
            f"{owner_tag} {_short_hash(f'{metadata.columns} {metadata.partition_by}')}"
        )
        if spark.catalog.tableExists(name):
            existing = spark.catalog.getTable(name)
            if existing.description == comment:
                return
            if existing.tableType != "EXTERNAL" or not (
                existing.description or ""
            ).startswith(owner_tag):
                raise ValueError(f"the name {name} is taken by another table")
            # Dropping an external table removes only the catalog entry, not the data files.
            spark.sql(f"DROP TABLE {name}")
        database = name.partition(".")[0]
        parent_path = location.rpartition("/")[0]
        if not spark.catalog.databaseExists(database):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{at}}",
                at=parent_path,
            )
        partition_clause = (
            f"PARTITIONED BY ({metadata.partition_by})" if metadata.partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({_schema_of(metadata).toDDL()}) USING parquet {partition_clause} "
            f"COMMENT '{comment}' LOCATION {{at}}",
            at=location,
        )

    def _first_note(self, schema: StructType) -> TableMetadata:
        return TableMetadata(
            schema.toNullable().json(), self.partition_by, uuid4().hex[:12]
        )

    def _last_note(self) -> TableMetadata | None:
        """Finish any pending swap, then load the latest metadata or infer it from the data files."""
        self._finish_swap()
        table_dir = Folder(self.spark, self.path)
        metadata_dir = Folder(self.spark, self._notes_path)
        if not table_dir.exists():
            return None
        if file_names := metadata_dir.names("*.json"):
            return TableMetadata(**json.loads(metadata_dir.read_text(file_names[-1])))
        if not table_dir.names("[^_.]*"):
            return None
        schema = self.spark.read.parquet(self.path, mergeSchema=True).schema
        partition_by = next(
            (name.partition("=")[0] for name in table_dir.names("*=*")), None
        )
        return TableMetadata(schema.json(), partition_by, "adopted")

    def _required_note(self) -> TableMetadata:
        if metadata := self._last_note():
            return metadata
        raise FileNotFoundError(f"there is no table at {self.path}")

    def _save(self, metadata: TableMetadata) -> None:
        metadata_dir = Folder(self.spark, self._notes_path)
        last_version = max(metadata_dir.names("*.json"), default="0").removesuffix(
            ".json"
        )
        metadata_dir.write_text(
            f"{int(last_version) + 1:08}.json", json.dumps(metadata._asdict())
        )


def _rebalance(df: DataFrame, partition_by: str | None, arranged: bool) -> DataFrame:
    """Rebalance by the partition column to avoid small files; AQE splits oversized partitions."""
    return df.hint("rebalance", partition_by) if partition_by and not arranged else df


def _partition_folder_names(
    metadata: TableMetadata, values: Collection[date | int | None]
) -> set[str]:
    path_values = (_NULL_PARTITION if value is None else value for value in values)
    return {f"{metadata.partition_by}={value}" for value in path_values}


def _schema_of(metadata: TableMetadata) -> StructType:
    return StructType.fromJson(json.loads(metadata.columns))


def _with_new_generation(metadata: TableMetadata) -> TableMetadata:
    return metadata._replace(generation=uuid4().hex[:12])


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _new_fields(existing_schema: StructType, incoming_schema: StructType) -> list:
    """Return the fields found only in ``incoming_schema``, raising on any type mismatch."""
    existing_types = {field.name: field.dataType for field in existing_schema}
    fields = incoming_schema.toNullable()
    for field in fields:
        if field.dataType != existing_types.get(field.name, field.dataType):
            raise SchemaConflict(
                f"column {field.name} is stored as {existing_types[field.name].simpleString()} "
                f"but arrives as {field.dataType.simpleString()}"
            )
    return [field for field in fields if field.name not in existing_types]
