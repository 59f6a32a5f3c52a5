"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of a sequence is in size class k, and a sequence of
class k holds exactly k such pieces. Size classes and tasks are independent, so each task packs its
partition in a single pass with one open sequence per class, and no token ids are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebook.llm.encoding import ID_TYPE, encode_documents
from farebook.llm.tasks import id_type, select_texts

CAPACITY = 2_048
NUM_SIZE_CLASSES = 12
MAX_SLACK = 0.02

_IDS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """Contiguous token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after ``length`` ids, copying the head so it does not retain the source buffer."""
        head = self._replace(ids=self.ids[:length].copy())
        return head, self._replace(
            start=self.start + len(head.ids), ids=self.ids[length:]
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = CAPACITY,
    classes: int = NUM_SIZE_CLASSES,
    max_slack: float = MAX_SLACK,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them with ``harmonic_bins``.

    Returns one row per sequence, with a unique ``sequence_id``, ``size_class``, ``n_tokens``,
    unpadded ``ids`` as little-endian unsigned 32-bit integers, and ``pieces``. Null texts are
    treated as empty, and rows with null or duplicate ids are packed normally. The output is
    deterministic for a given partitioning of ``docs``, and retrying a task affects no other task.
    Long texts span multiple sequences. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or classes < 1:
        raise ValueError("capacity and classes must be at least 1")
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = StructType.fromDDL(
        "size_class int, n_tokens long, ids binary, pieces array<struct<"
        f"doc_id: {id_type(docs)}, start: long, length: long, doc_tokens: long, offset: long>>"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            Piece(doc_id, len(token_ids), 0, token_ids)
            for doc_ids, ids, counts in encode_documents(
                batches, definition.value, end_id
            )
            for doc_id, token_ids in zip(
                doc_ids.to_pylist(), np.split(ids, np.cumsum(counts))
            )
        )
        bins = harmonic_bins(documents, capacity, classes, max_slack)
        while rows := [
            _row(*sequence) for sequence in islice(bins, _IDS_PER_BATCH // capacity + 1)
        ]:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    sequences = select_texts(docs).mapInArrow(pack_partition, schema)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def pad_sequences(
    sequences: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Pad each sequence's ``ids`` to ``capacity``, unless its token count is a power of two."""
    length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
    pad = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "ids", F.rpad("ids", length.cast("int") * ID_TYPE.itemsize, pad)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its ``ids`` and its sequence's length, including padding."""
    width = ID_TYPE.itemsize
    piece_token_ids = F.expr(
        f"substring(ids, int(offset * {width} + 1), int(length * {width}))"
    )
    length = F.expr(f"length(ids) div {width}").alias("sequence_length")
    pieces = sequences.select(
        F.inline("pieces"), "sequence_id", "size_class", length, "ids"
    )
    return pieces.withColumn("ids", piece_token_ids)


def harmonic_bins(
    documents: Iterable[Piece], capacity: int, classes: int, max_slack: float
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the size class and pieces of each packed sequence.

    A piece that would leave more than the fraction ``max_slack`` of its slot empty is split so that
    its head exactly fills a slot of the next class. With ``max_slack=1``, this only splits pieces
    longer than a sequence. The last class concatenates all smaller pieces, followed by any left in
    the other classes' open bins, so that only the final sequence may be short.
    """
    open_bins = {size_class: [] for size_class in range(1, classes + 1)}
    free_capacity = capacity

    def close_bin(size_class: int) -> tuple[int, list[Piece]]:
        pieces, open_bins[size_class] = open_bins[size_class], []
        return size_class, pieces

    def pack_into_last_class(remainder: Piece) -> Iterator[tuple[int, list[Piece]]]:
        nonlocal free_capacity
        while len(remainder.ids):
            piece, remainder = remainder.cut(free_capacity)
            open_bins[classes].append(piece)
            free_capacity -= len(piece.ids)
            if not free_capacity:
                free_capacity = capacity
                yield close_bin(classes)

    for remainder in documents:
        while len(remainder.ids):
            size_class = capacity // len(remainder.ids)
            if not size_class or len(remainder.ids) < (1 - max_slack) * (
                capacity // size_class
            ):
                size_class += 1
            if size_class >= classes:
                yield from pack_into_last_class(remainder)
                break
            piece, remainder = remainder.cut(capacity // size_class)
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield close_bin(size_class)
    for size_class in range(1, classes):
        for piece in open_bins[size_class]:
            yield from pack_into_last_class(piece)
    if open_bins[classes]:
        yield close_bin(classes)


def _row(size_class: int, pieces: list[Piece]) -> tuple:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return size_class, offset, b"".join(piece.ids for piece in pieces), piece_metadata
