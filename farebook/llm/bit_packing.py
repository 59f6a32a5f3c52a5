"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

The file starts with byte-aligned blocks, each with a fixed number of ids packed least significant
bit first. These are followed by the block byte offsets, an Arrow stream with the ``doc_id`` and
``n_tokens`` of each document, and a trailer that points to both. All numbers are little-endian.
"""

import struct

import numpy as np
import pyarrow as pa

from farebook.llm.encoding import ID_TYPE

BLOCK_IDS = 8_192

_MAGIC = b"FBTOKS01"
# Bits per id, ids per block, id count, block index offset, document index offset, magic bytes.
_TRAILER = struct.Struct("<IIQQQ8s")


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids using ``bits`` bits per id, up to 32."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit {bits} bits")
    # Eight ids fill exactly ``bits`` bytes, so every eighth id has the same shift and stride.
    lanes = (
        np.append(ids, np.zeros(-len(ids) % 8, ids.dtype)).astype("<u8").reshape(-1, 8)
    )
    packed = np.zeros((len(lanes), bits + 8), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0] |= (
            lanes[:, lane] << shift
        )
    return packed[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from the output of ``pack``."""
    lanes = np.empty((-(-count // 8), 8), ID_TYPE)
    padded = bytes(packed) + bytes(bits + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(lanes), "<u8", padded, byte_offset, (bits,))
        lanes[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return lanes.ravel()[:count]


class ShardWriter:
    """Appends documents to an open file, buffering less than one block of ids."""

    def __init__(self, file: pa.NativeFile, bits: int, block_ids: int = BLOCK_IDS):
        self.n_tokens = 0
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._held = np.empty(0, ID_TYPE)
        self._offsets = [0]
        self._documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        # Copy the ids: a slice would keep its entire source batch, including texts, in memory.
        doc_ids_copy = pa.concat_arrays([doc_ids])
        self._documents.append(
            pa.record_batch({"doc_id": doc_ids_copy, "n_tokens": counts})
        )
        self.n_tokens += len(ids)
        self._held = np.concatenate([self._held, ids])
        while len(self._held) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the block offsets, document index and trailer."""
        if len(self._held):
            self._write_block()
        self._file.write(np.array(self._offsets, "<u8").tobytes())
        documents_offset = self._file.tell()
        with pa.ipc.new_stream(self._file, self._documents[0].schema) as stream:
            stream.write_batch(pa.concat_batches(self._documents))
        sizes = (self._bits, self._block_ids, self.n_tokens)
        self._file.write(
            _TRAILER.pack(*sizes, self._offsets[-1], documents_offset, _MAGIC)
        )

    def _write_block(self) -> None:
        block = pack(self._held[: self._block_ids], self._bits)
        self._file.write(block)
        self._offsets.append(self._offsets[-1] + len(block))
        self._held = self._held[self._block_ids :]


class ShardReader:
    """Provides random access to the token ids in an open file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._trailer_at = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(0, self._trailer_at))
        if self._trailer_at < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        (
            self.bits,
            self._block_ids,
            self.n_tokens,
            block_index_offset,
            self._documents_at,
            _,
        ) = _TRAILER.unpack(trailer)
        offsets = file.read_at(
            self._documents_at - block_index_offset, block_index_offset
        )
        self._offsets = np.frombuffer(offsets, "<u8").tolist()

    def documents(self) -> pa.RecordBatch:
        """Return the ``doc_id`` and ``n_tokens`` of each document, in file order."""
        stream = self._file.read_at(
            self._trailer_at - self._documents_at, self._documents_at
        )
        return pa.ipc.open_stream(stream).read_next_batch()

    def read(self, offset: int, length: int) -> np.ndarray:
        """Return a range of ids, clipped to the file's bounds. Only overlapping blocks are read."""
        start = max(offset, 0)
        end = min(offset + length, self.n_tokens)
        if start >= end:
            return np.empty(0, ID_TYPE)
        first_block = start // self._block_ids
        last_block = (end - 1) // self._block_ids
        base = self._offsets[first_block]
        packed = memoryview(
            self._file.read_at(self._offsets[last_block + 1] - base, base)
        )
        blocks = [
            unpack(
                packed[self._offsets[block] - base : self._offsets[block + 1] - base],
                self.bits,
                min(self._block_ids, self.n_tokens - block * self._block_ids),
            )
            for block in range(first_block, last_block + 1)
        ]
        skipped_tokens = first_block * self._block_ids
        return np.concatenate(blocks)[start - skipped_tokens : end - skipped_tokens]
