"""Store a tokenized corpus as bit-packed shards sorted by document id, with a manifest."""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebook.llm.bit_packing import (
    BLOCK_IDS,
    ShardReader,
    ShardWriter,
    required_bit_width,
)
from farebook.llm.encoding import ID_TYPE, encode_documents
from farebook.llm.tasks import (
    bounded_slices,
    create_file,
    id_type,
    one_file_per_task,
    open_file,
    ship_package,
    select_texts,
)
from farebook.operators.ordering import allocate_ranges
from farebook.sources.files import Folder
from farebook.sources.scratch import materialize

SHARD_TOKENS = 1 << 27

_IDS_PER_BATCH = 1 << 21


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new folder on shared storage.

    ``tokenizer`` is a JSON definition for the ``tokenizers`` library. Documents are sorted by
    ascending ``doc_id``, nulls first, with ties broken by text hash. Duplicate rows are preserved,
    and null texts are treated as empty. A shard is closed once it reaches ``shard_tokens``, always
    at a document boundary. Other columns are ignored, and empty input produces an empty store.

    Each task attempt writes its own files. The ``_manifest/shards`` table is committed last. It
    lists the shards from successful attempts, each with its starting token offset in the corpus.
    """
    spark = docs.sparkSession
    bit_width = required_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) + 1
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer)
    target = Folder(spark, folder)
    target.create()
    uri = target.uri

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode_documents(batches, tokenizer_broadcast.value, end_id)
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"{TaskContext.get().partitionId():010}-{shard_index:06}-{uuid4().hex}.tokens"
            with create_file(f"{uri}/{name}") as file:
                writer = ShardWriter(file, bit_width, block_ids)
                for encoded_batch in chain([first_batch], encoded_batches):
                    writer.add(*encoded_batch)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "shard": [name],
                    "first_doc_id": first_batch[0][:1],
                    "n_tokens": [writer.n_tokens],
                }
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    shards = materialize(
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_shards, f"shard string, first_doc_id {id_type(docs)}, n_tokens long"
        )
    )
    manifest = allocate_ranges(shards, "start", ["shard"], F.col("n_tokens"), start=0)
    manifest.write.parquet(f"{uri}/_manifest/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``shard``, ``offset`` and ``ids``.

    ``start`` is the document's token offset in the corpus and ``offset`` is its token offset in
    the shard. ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    uri = Folder(spark, folder).uri
    manifest = spark.read.parquet(f"{uri}/_manifest/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{uri}/{entry['shard']}") as file:
                yield from _documents(ShardReader(file), entry["shard"], entry["start"])

    schema = (
        f"doc_id {id_type(manifest, 'first_doc_id')}, start long, n_tokens long, "
        "shard string, offset long, ids binary"
    )
    return one_file_per_task(manifest.select("shard", "start")).mapInArrow(
        read_shards, schema
    )


def read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read the ``ids`` for each distinct ``shard``, ``offset`` and ``length``, by random access.

    Ranges are clipped to the shard's bounds. Rows with a null in any of these columns are dropped.
    """
    ship_package(ranges.sparkSession)
    uri = Folder(ranges.sparkSession, folder).uri

    def read_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                batch["length"].to_numpy().clip(0), _IDS_PER_BATCH
            ):
                ids = []
                for name, rows in groupby(
                    batch[row_slice].to_pylist(), itemgetter("shard")
                ):
                    with open_file(f"{uri}/{name}") as file:
                        reader = ShardReader(file)
                        ids += [
                            reader.read(row["offset"], row["length"]).tobytes()
                            for row in rows
                        ]
                yield batch[row_slice].append_column("ids", pa.array(ids, pa.binary()))

    requested = ranges.selectExpr(
        "shard", "bigint(offset) AS offset", "bigint(length) AS length"
    )
    sorted_ranges = (
        requested.dropna().distinct().sortWithinPartitions("shard", "offset")
    )
    return sorted_ranges.mapInArrow(
        read_ids, "shard string, offset long, length long, ids binary"
    )


def _documents(
    reader: ShardReader, shard_name: str, shard_start: int
) -> Iterator[pa.RecordBatch]:
    documents = reader.documents()
    token_counts = documents["n_tokens"].to_numpy()
    offsets = np.cumsum(token_counts) - token_counts
    for row_slice in bounded_slices(token_counts, _IDS_PER_BATCH):
        ids = reader.read(
            int(offsets[row_slice.start]), int(token_counts[row_slice].sum())
        )
        byte_offsets = (
            np.append(0, np.cumsum(token_counts[row_slice])) * ID_TYPE.itemsize
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        encoded_docs = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        )
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"][row_slice],
                "start": shard_start + offsets[row_slice],
                "n_tokens": token_counts[row_slice],
                "shard": pa.repeat(shard_name, len(encoded_docs)),
                "offset": offsets[row_slice],
                "ids": encoded_docs.cast(pa.binary()),
            }
        )
