"""A bucketed key index for looking up large batches in a much larger table."""

import hashlib
from collections.abc import Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.model import to_ddl
from farebook.sources.files import Folder
from farebook.sources.table import Table
from farebook.streaming.runner import drain

# Maximum number of batch keys that a single task should hold in memory.
BATCH_KEYS_PER_BUCKET = 2_000_000

# Maximum number of stored keys per bucket when the index is built.
STORED_KEYS_PER_BUCKET = 20_000_000

# Every append adds a file to each bucket, so the index is rebuilt after this many appends.
MOST_APPENDS = 64

# Spark's default limit.
_MAX_BUCKETS = 100_000


class KeyIndex:
    """A bucketed index on the ``keys`` of an append-mostly table.

    A plain join shuffles the whole table for every batch. With the index, each stored key is
    shuffled once into its bucket, and lookups shuffle only the batch. The index streams from the
    table's files, so it stays complete regardless of the writer or any intervening failures.

    The index is rebuilt, with a bucket count based on the table's current size, when rows are
    deleted, when it needs more than twice as many buckets, or after ``MOST_APPENDS`` appends.
    """

    def __init__(self, table: Table, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)

    @property
    def _path(self) -> str:
        return self.table.derived_path(f"index-{'-'.join(self.keys)}")

    @property
    def _name(self) -> str:
        return f"default.farebook_keys_{hashlib.sha256(self._path.encode()).hexdigest()[:16]}"

    def matches(self, batch: DataFrame, batch_rows: int, stored_rows: int) -> DataFrame:
        """Return the stored keys whose hash occurs in ``batch``; false positives are possible.

        ``batch_rows`` is an upper bound on the batch size. ``stored_rows`` is the table row count.
        """
        num_buckets = self._open(self._buckets_for(batch_rows, stored_rows))
        self._catch_up(num_buckets)
        batch_hashes = self._hashed(batch).select("key_hash")
        # A shuffle hash join avoids sorting the index, but each batch partition must fit in memory.
        fits_in_memory = batch_rows <= num_buckets * BATCH_KEYS_PER_BUCKET
        batch_hashes = batch_hashes.distinct().hint(
            "shuffle_hash" if fits_in_memory else "merge"
        )
        stored_keys = self.table.spark.table(self._name)
        return stored_keys.join(batch_hashes, "key_hash", "left_semi").select(
            *self.keys
        )

    def _buckets_for(self, batch_rows: int, stored_rows: int) -> int:
        """Return the bucket count for a new index, with headroom for larger batches."""
        num_buckets = max(
            ceil(2 * batch_rows / BATCH_KEYS_PER_BUCKET),
            ceil(stored_rows / STORED_KEYS_PER_BUCKET),
            int(self.table.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return min(num_buckets, _MAX_BUCKETS)

    def _open(self, target_buckets: int) -> int:
        """Initialize the index if missing, undersized or fragmented; return its bucket count."""
        folder = Folder(self.table.spark, self._path)
        if folder.names("buckets"):
            num_buckets = int(folder.read_text("buckets"))
            if (
                target_buckets <= 2 * num_buckets
                and len(folder.names("append-*")) < MOST_APPENDS
            ):
                return num_buckets
            self.table.outdate_derived()
        Folder(self.table.spark, self._path).write_text("buckets", str(target_buckets))
        return target_buckets

    def _catch_up(self, num_buckets: int) -> None:
        spark = self.table.spark
        new_keys = self._hashed(self.table.read_stream())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({to_ddl(dict(new_keys.dtypes))}) USING parquet "
            f"CLUSTERED BY (key_hash) INTO {num_buckets} BUCKETS LOCATION {{folder}}",
            folder=Folder(spark, f"{self._path}/keys").uri,
        )

        def append_batch(keys: DataFrame, _batch_id: int) -> None:
            keys.repartition(num_buckets, "key_hash").write.insertInto(self._name)
            Folder(spark, self._path).write_text(f"append-{uuid4().hex}", "")

        drain(new_keys, f"{self._path}/progress", append_batch)
        spark.catalog.refreshTable(self._name)

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.select(F.xxhash64(*self.keys).alias("key_hash"), *self.keys)
