"""Write and read WARC archives through a table of payload chunks.

The chunk table has one row per ``record_id`` and ``chunk_no``, and each row repeats its record's
``header``. Python tasks buffer a bounded batch of chunks rather than whole records, so a payload
can be far larger than worker memory.
"""

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farebook.llm import warc_format
from farebook.llm.tasks import one_file_per_task, ship_package
from farebook.operators.joins import splittable_join
from farebook.sources.files import Folder
from farebook.sources.scratch import materialize

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 256 * 1024 * 1024
MIN_REVISIT_BYTES = 1_000

_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_ROWS = 2_000
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n"
_MANIFEST_SCHEMA = "path string, records long, bytes long"


def build_capture_records(
    captures: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Convert ``capture_id``, ``url`` and ``body`` to ``record_id``, ``header`` and ``payload``.

    Bodies of at least ``min_revisit_bytes`` are deduplicated: the capture with the highest ID
    becomes the response, and the rest become revisits without a payload. A null body is treated as
    empty, a null URL defaults to ``about:blank`` and a null ID sorts lowest. Duplicate rows produce
    duplicate records. The record date is ``fetched_at`` if available, or else the time of this
    call. Other columns are ignored, and empty input produces no records.
    """
    payload = F.coalesce(F.col("body").cast("binary"), F.lit(b""))
    now = F.lit(datetime.now(timezone.utc))
    fetched_at = (
        F.col("fetched_at").try_cast("timestamp")
        if "fetched_at" in captures.columns
        else now
    )
    capture_key = F.struct(
        "capture_id",
        F.coalesce(F.col("url"), F.lit("about:blank")).alias("url"),
        F.coalesce(fetched_at, now).alias("date"),
    )
    # Deduplicate on SHA-256, since the SHA-1 stored in archives is open to collision attacks.
    content_hash = F.sha2(payload, 256).alias("content")
    hashed = captures.select(
        capture_key.alias("own"), payload.alias("payload"), content_hash
    )
    originals = materialize(
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("own").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = F.coalesce(F.col("own") != F.col("original"), F.lit(False))
    header = F.struct(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("own.capture_id").cast("string").alias("capture_id"),
        "own.url",
        "own.date",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.lit("application/http;msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).alias("http_head"),
    )
    return splittable_join(hashed, originals, ["content"]).select(
        _record_id("own").alias("record_id"),
        header.alias("header"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each ``payload`` into rows of ``data``. An empty payload produces one empty chunk."""
    last_chunk_no = F.expr(f"int(greatest(length(payload) - 1, 0) div {chunk_bytes})")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        "record_id",
        "chunk_no",
        "header",
        F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes).alias(
            "data"
        ),
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Stream a chunk table to ``.warc.gz`` files in a new shared folder and return the manifest.

    A record's chunks must be contiguous and ordered within one partition, as produced by
    ``chunk_records`` and ``read_chunks``. Each task attempt writes its own files, and the manifest
    that Spark commits under ``_manifest`` lists only the files from successful attempts.
    """
    spark = chunks.sparkSession
    ship_package(spark)
    target = Folder(spark, folder)
    target.create()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, 64) for batch in batches for i in range(0, len(batch), 64)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        for archive in warc_format.write_files(rows, uri, archive_bytes):
            yield pa.RecordBatch.from_pylist([archive])

    projected = chunks.select("record_id", "chunk_no", "header", "data")
    projected.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{uri}/_manifest/archives"
    )
    return list_archives(spark, uri)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``path`` and ``bytes`` from the manifest, or else by listing files."""
    manifest_path = f"{folder}/_manifest/archives"
    if Folder(spark, manifest_path).exists():
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path", F.col("length").alias("bytes"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the archives in a ``path`` column into a chunk table.

    Each row includes the payload's running size (``bytes_so_far``) and hex SHA-1
    (``digest_so_far``), so the row flagged ``is_last`` describes the whole payload. The status line
    and HTTP headers are in ``header.http_head``. A truncated or malformed archive fails the job
    with an error naming the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in warc_format.read_file(path, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"])
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, warc_format.CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, warc_format.CHUNK_SCHEMA)

    paths = one_file_per_task(archives.select("path").dropna())
    return paths.mapInArrow(read_partition, from_arrow_schema(warc_format.CHUNK_SCHEMA))


def describe_captures(chunks: DataFrame) -> DataFrame:
    """Return one summary row per response or revisit in the output of ``read_chunks``.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload. For a revisit,
    they come from the capture in ``refers_to`` and are null if it is missing from the archives.
    ``is_intact`` indicates whether the computed digest matches the declared digest.
    """
    records = materialize(
        chunks.filter(
            "is_last AND header.record_type IN ('response', 'revisit')"
        ).select("record_id", "header", "chunk_no", "bytes_so_far", "digest_so_far")
    )
    stored_stats = F.struct("bytes_so_far", "digest_so_far", "header.capture_id")
    is_revisit = F.col("header.record_type") == "revisit"
    responses = (
        records.filter(~is_revisit)
        .groupBy(F.col("record_id").alias("holder"))
        .agg(F.max(stored_stats).alias("referred"))
    )
    join_key = F.when(is_revisit, F.col("header.refers_to")).otherwise(
        F.col("record_id")
    )
    payload_stats = F.when(is_revisit, F.col("referred")).otherwise(stored_stats)
    return splittable_join(
        records.withColumn("holder", join_key), responses, ["holder"]
    ).select(
        "header.capture_id",
        payload_stats["bytes_so_far"].alias("payload_bytes"),
        payload_stats["digest_so_far"].alias("payload_digest"),
        "header.record_type",
        F.when(is_revisit, payload_stats["capture_id"]).alias("refers_to"),
        "record_id",
        "header.url",
        (F.col("chunk_no") + 1).alias("chunks"),
        (payload_stats["digest_so_far"] == F.col("header.payload_digest")).alias(
            "is_intact"
        ),
    )


def _record_id(capture_col: str) -> Column:
    """Build a name-based UUID for a capture, so its ID is stable across task retries."""
    hex_digest = F.md5(F.concat(F.to_json(F.col(capture_col)), "content"))
    uuid_regex = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_regex, "urn:uuid:$1-$2-3$3-8$4-$5")
