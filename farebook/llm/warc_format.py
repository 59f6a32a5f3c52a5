"""Streaming reader and writer for WARC 1.1 (ISO 28500) files with one gzip member per record."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa

from farebook.llm.tasks import create_file, open_file

HEADER_TYPE = pa.struct(
    {
        "record_type": pa.string(),
        "capture_id": pa.string(),
        "url": pa.string(),
        "date": pa.timestamp("us", "UTC"),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "content_type": pa.string(),
        "http_head": pa.string(),
    }
)
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "header": HEADER_TYPE,
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_MAX_LINE_BYTES = 1 << 24
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


def write_files(
    chunks: Iterable[dict], folder: str, archive_bytes: int
) -> Iterator[dict]:
    """Write chunk rows, rolling over at ``archive_bytes``, and yield a manifest entry per file."""
    chunks = iter(chunks)
    for file_first_chunk in chunks:
        path = f"{folder}/{uuid4().hex}.warc.gz"
        with create_file(path) as file:
            for record_count, first_chunk in enumerate(
                chain([file_first_chunk], chunks), 1
            ):
                _write_record(file, first_chunk, chunks)
                if file.tell() >= archive_bytes:
                    break
            size = file.tell()
        yield {"path": path, "records": record_count, "bytes": size}


def read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows for every record in an uncompressed or gzipped archive."""
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError("a record does not start with its version")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{path} is not a complete WARC archive: {error!r}"
            ) from error


def _write_record(
    file: pa.NativeFile, first_chunk: dict, chunks: Iterator[dict]
) -> None:
    """Write the record starting at ``first_chunk``, consuming the rest of it from ``chunks``."""
    record_id = first_chunk["record_id"]
    header = first_chunk["header"]
    remaining_bytes = (
        0 if header["record_type"] == "revisit" else header["payload_bytes"]
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=zlib.MAX_WBITS + 16)
    file.write(
        compressor.compress(_build_record_header(record_id, header, remaining_bytes))
    )
    for chunk_no, chunk in enumerate(chain([first_chunk], chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (record_id, chunk_no):
            break
        file.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        if remaining_bytes == 0:
            file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
    raise ValueError(f"the chunks of {record_id} are incomplete or out of order")


def _build_record_header(record_id: str, header: dict, stored_bytes: int) -> bytes:
    """Serialize the WARC and HTTP headers that precede a record's payload."""
    http_head = (header["http_head"] or "").encode("latin-1")
    date = (header["date"] or datetime.now()).astimezone(timezone.utc)
    url = header["url"]
    digest = header["payload_digest"]
    refers_to = header["refers_to"]
    fields = {
        "WARC-Type": header["record_type"],
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date.isoformat().replace("+00:00", "Z"),
        "WARC-Target-URI": url
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Capture-ID": header["capture_id"] and quote(header["capture_id"]),
        "WARC-Payload-Digest": digest and _format_sha1_digest(digest),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": (
            _REVISIT_PROFILE if header["record_type"] == "revisit" else None
        ),
        "Content-Type": header["content_type"],
        "Content-Length": len(http_head) + stored_bytes,
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http_head


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _read_fields(stream)
    size = int(fields["content-length"])
    if size < 0:
        raise ValueError("a record has a negative length")
    http_head = bytearray()
    if fields.get("content-type", "").startswith("application/http"):
        while line := stream.readline(min(size, _MAX_LINE_BYTES) - len(http_head)):
            http_head += line
            if line in (b"\r\n", b"\n"):
                break
    size -= len(http_head)
    capture_id = fields.get("warc-capture-id")
    header = {
        "record_type": fields["warc-type"],
        "capture_id": capture_id and unquote(capture_id),
        "url": fields.get("warc-target-uri"),
        "date": datetime.fromisoformat(fields["warc-date"].replace("Z", "+00:00")),
        "payload_bytes": size,
        "payload_digest": _parse_sha1_digest(fields.get("warc-payload-digest", "")),
        "refers_to": fields.get("warc-refers-to"),
        "content_type": fields.get("content-type"),
        "http_head": http_head.decode("latin-1"),
    }
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise EOFError("a record is cut short")
        digest.update(data)
        bytes_read += read_size
        yield {
            "record_id": fields["warc-record-id"],
            "chunk_no": chunk_no,
            "header": header,
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
            "is_last": bytes_read == size,
        }
        if bytes_read == size:
            return


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line, stripping angle brackets around URIs."""
    fields, name = {}, ""
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip(
        "\r\n"
    ):
        if line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip("<> \t\r\n")
    return fields


def _format_sha1_digest(hex_digest: str) -> str:
    return f"sha1:{base64.b32encode(bytes.fromhex(hex_digest)).decode()}"


def _parse_sha1_digest(digest_field: str) -> str | None:
    algorithm, _, value = digest_field.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
