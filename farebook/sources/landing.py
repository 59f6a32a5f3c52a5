"""Landing directories for incoming CSV files and files replayed from an archive."""

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.functions.parsing import split_fields
from farebook.functions.text import is_blank
from farebook.operators.days import DailyChecksums, compute_day_checksums
from farebook.operators.joins import splittable_join
from farebook.session import run_concurrently
from farebook.sources.csv_files import CsvFiles
from farebook.sources.files import Folder, create_append_writer
from farebook.sources.scratch import materialize
from farebook.sources.table import Table

LINES_PER_CHUNK = 1_000_000

# Load a backlog in micro-batches of this size, so a failure only requires reprocessing one batch.
BATCH_BYTES = 2**40

_CHUNKS_PER_TASK = 4
_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


class Landing:
    """A landing directory of CSV files with headers, read recursively.

    An incoming file is identified by its path and uses its modification time as its arrival time.
    A replayed file keeps its archived name and arrival time through a manifest in the directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifest = Table(spark, f"{path}/_manifest/pieces")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return Folder(self.spark, self.path).exists()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        Folder(self.spark, self.path).create()

    def replay(
        self, archive: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
    ) -> None:
        """Write rows of ``source_file``, ``line_no``, ``line_text`` and ``arrived_at`` as files.

        Large files are split into chunks that each repeat the header, so no single task has to
        write an entire file.
        """
        chunk_no = F.expr(f"line_no div {lines_per_piece}")
        id_cols = [
            F.lit(uuid4().hex),
            "source_file",
            F.col("arrived_at").cast("string"),
            chunk_no,
        ]
        lines = archive.withColumn("piece", F.md5(F.concat_ws("/", *id_cols)))
        chunks = materialize(_plan_chunks(lines))
        entries = chunks.select("piece", "source_file", "arrived_at", "first_line_no")
        _, num_chunks = run_concurrently(
            self.spark, lambda: self._manifest.append(entries), chunks.count
        )
        repeated_headers = chunks.dropna(subset="repeated_header").selectExpr(
            "piece", "first_line_no AS line_no", "repeated_header AS line_text"
        )
        # Set the partition count explicitly, or Spark would coalesce many small files into one task.
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism, num_chunks // _CHUNKS_PER_TASK
        )
        output_lines = (
            lines.select("piece", "line_no", "line_text")
            .unionByName(repeated_headers)
            .repartition(num_tasks, "piece")
            .sortWithinPartitions("piece", "line_no")
            .drop("line_no")
        )
        create_append_writer(output_lines).partitionBy("piece").text(self.path)

    def stream_lines(self) -> DataFrame:
        """Stream the lines of unprocessed files. Use ``files_of`` to parse each micro-batch.

        Batches are ordered by file modification time, which does not reflect the arrival time of
        replayed files. The batch size limit is therefore disabled if any files were replayed.
        """
        # By default, Spark skips new files that are over a week older than the newest file.
        reader = self.spark.readStream.options(**_TEXT_OPTIONS, maxFileAge="36500d")
        if not self._manifest.exists():
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        return _lines_with_file_metadata(reader.text(self.path))

    def files_of(self, batch: DataFrame) -> CsvFiles:
        """Convert a micro-batch from ``stream_lines`` into ``CsvFiles``.

        A batch's input splits are planned once, so line positions are stable across scans.
        """
        return self._described(_with_positions(batch))

    def read_files(self, modified_since: date = date.min) -> CsvFiles:
        """Read the current files, without opening those last modified before ``modified_since``."""
        text = self.spark.read.options(**_TEXT_OPTIONS).text(self.path)
        recent = text.filter(
            f"date(_metadata.file_modification_time) >= DATE '{modified_since}'"
        )
        # Materialize, since input splits can change between scans if executors are added or removed.
        return self._described(
            materialize(_with_positions(_lines_with_file_metadata(recent)))
        )

    def read_unloaded(self, loaded: DataFrame) -> CsvFiles:
        """Read the files that do not appear in the ``source_file`` column of ``loaded``.

        Files last modified on a day before the oldest pending file are not opened.
        """
        loaded_files = materialize(loaded.select("source_file").distinct())
        listing = self._with_origin(self._listing().select(*_file_metadata_columns()))
        pending_files = splittable_join(
            listing, loaded_files, ["source_file"], "left_anti"
        )
        (earliest_date,) = pending_files.agg(F.min(F.to_date("modified_at"))).first()
        files = self.read_files(earliest_date or date.max)
        return CsvFiles(
            files.lines, files.stretches.join(loaded_files, "source_file", "left_anti")
        )

    def digest(self) -> DailyChecksums:
        """Compute a checksum of the file listing per modification date, without opening files."""
        listing = (
            self._listing()
            .drop("content")
            .withColumn("day", F.to_date("modificationTime"))
        )
        return compute_day_checksums(listing, "day")

    def _listing(self) -> DataFrame:
        return self.spark.read.load(self.path, "binaryFile", recursiveFileLookup="true")

    def _described(self, lines: DataFrame) -> CsvFiles:
        """Detect headers and assign line numbers using one summary row per file block."""
        non_blank_position = F.when(~is_blank("line_text"), F.col("position"))
        blocks = lines.groupBy("file_path", "modified_at", "block_start").agg(
            F.count("*").alias("line_count"),
            F.min("position").alias("first_position"),
            F.min(non_blank_position).alias("first_filled"),
            F.min_by("line_text", non_blank_position).alias("first_text"),
        )
        window = Window.partitionBy("file_path")
        lines_before = F.sum("line_count").over(window.orderBy("block_start")) - F.col(
            "line_count"
        )
        line_offset = F.col("first_line_no") + lines_before - F.col("first_position")
        # Every line carries this join key, so hash the long file path to keep it compact.
        join_key = F.struct(
            F.xxhash64("file_path"), "modified_at", "block_start"
        ).alias("stretch")
        line_ranges = (
            self._with_origin(blocks)
            .withColumn("line_shift", line_offset)
            .withColumn("filled_line_no", F.col("first_filled") + F.col("line_shift"))
            .withColumn("header", F.min_by("first_text", "filled_line_no").over(window))
            .select(
                join_key,
                "source_file",
                "arrived_at",
                "line_shift",
                F.expr("first_position + line_shift").alias("first_line"),
                F.expr("first_position + line_shift + line_count - 1").alias(
                    "last_line"
                ),
                F.min("filled_line_no").over(window).alias("header_line_no"),
                split_fields(F.col("header")).alias("header"),
            )
        )
        return CsvFiles.numbered(
            lines.select(join_key, "position", "line_text"), line_ranges
        )

    def _with_origin(self, df: DataFrame) -> DataFrame:
        """Add ``source_file``, ``arrived_at`` and ``first_line_no`` for each file path."""
        origin = F.struct(
            F.col("file_path").alias("source_file"),
            F.col("modified_at").cast("timestamp_ntz").alias("arrived_at"),
            F.lit(1).cast("bigint").alias("first_line_no"),
        )
        if self._manifest.exists():
            archived = F.struct("source_file", "arrived_at", "first_line_no").alias(
                "archived"
            )
            manifest = self._manifest.read().select("piece", archived)
            chunk_id = F.substring_index(
                F.substring_index("file_path", "/piece=", -1), "/", 1
            )
            df = splittable_join(df.withColumn("piece", chunk_id), manifest, ["piece"])
            origin = F.coalesce("archived", origin)
        return df.withColumn("origin", origin).select("*", "origin.*")


def with_file_arrival(archive: DataFrame) -> DataFrame:
    """Set ``arrived_at`` on each archived line to the earliest value for its file."""
    arrivals = archive.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    return splittable_join(
        archive.drop("arrived_at"), materialize(arrivals), ["source_file"]
    )


def _plan_chunks(lines: DataFrame) -> DataFrame:
    """Return one row per chunk, with the header to prepend if the chunk does not contain it."""
    non_blank_line_no = F.when(~is_blank("line_text"), F.col("line_no"))
    chunks = lines.groupBy("piece", "source_file", "arrived_at").agg(
        F.min("line_no").alias("first_line_no"),
        F.min(non_blank_line_no).alias("first_filled"),
        F.min_by("line_text", non_blank_line_no).alias("first_text"),
    )
    window = Window.partitionBy("source_file")
    needs_header = F.col("first_filled") > F.min("first_filled").over(window)
    header = F.when(needs_header, F.min_by("first_text", "first_filled").over(window))
    return chunks.withColumn("repeated_header", header).withColumn(
        "first_line_no",
        F.col("first_line_no") - F.isnotnull("repeated_header").cast("int"),
    )


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
    ]


def _lines_with_file_metadata(df: DataFrame) -> DataFrame:
    # Trimming decodes the whole line, so only trim lines that end with a carriage return.
    line = F.expr(r"if(endswith(value, '\r'), trim(TRAILING '\r' FROM value), value)")
    return df.select(line.alias("line_text"), *_file_metadata_columns())


def _with_positions(df: DataFrame) -> DataFrame:
    """Add a ``position`` column that is consecutive within each file block."""
    return df.withColumn("position", F.monotonically_increasing_id())
