"""Tests that chunked WARC writes and reads round-trip losslessly. All captures are synthetic."""

import gzip
import hashlib
import tracemalloc
from itertools import groupby

import pytest

from farebook.llm import warc, warc_format
from farebook.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tests.llm.corpus import make_text, run_duckdb_query
from tests.support import assert_same_rows

CAPTURE_SCHEMA = "capture_id long, url string, body string, header string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
THIRD_PARTY_RECORD = (
    b"WARC/1.0\r\nWARC-Type: response\r\nwarc-record-id: <urn:uuid:1>\r\n"
    b"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: <http://example.com/>\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: 35\r\n\r\n"
    b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello\r\n\r\n"
)


def sha1(content):
    return hashlib.sha1(content).hexdigest()


def test_edge_case_captures_round_trip(spark, frame, tmp_path):
    # Capture ID, URL, body, and the original capture's ID for revisit records.
    cases = [
        (9, "http://a.example/", "é" * 500, 10),
        (10, "http://b.example/", "é" * 500, None),
        (10, "http://b.example/", "é" * 500, None),
        (None, "http://c.example/", "é" * 500, 10),
        (1, "http://a.example/ a\r\nWARC-Type: x", "x" * 999, None),
        (2, None, "x" * 999, None),
        (3, "", None, None),
        (4, "http://a.example/ü", "", None),
        (-5, "http://a.example/", RECORD_LIKE_PAYLOAD + make_text(1, 30_000), None),
    ]
    captures_df = frame(
        CAPTURE_SCHEMA, *((*case[:3], "clash") for case in cases)
    ).repartition(2)
    archive_dir = tmp_path / "our 100% archives"
    records_df = warc.chunk_records(
        warc.build_capture_records(captures_df), chunk_bytes=333
    )
    warc.write_archives(records_df, str(archive_dir), archive_bytes=700)
    # Simulate a partial file left by a task attempt whose executor was lost.
    (archive_dir / "lost.warc.gz").write_bytes(b"half an archive")
    archives_df = warc.list_archives(spark, str(archive_dir))
    chunks_df = warc.read_chunks(archives_df, chunk_bytes=500)
    assert archives_df.count() > 2

    expected, payloads = [], {}
    for capture_id, _, body, original_id in cases:
        id_str = capture_id and str(capture_id)
        payload = (body or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                id_str,
                len(payload),
                sha1(payload),
                record_type,
                original_id and str(original_id),
                True,
            )
        )
        payloads[id_str] = b"" if original_id else payload
    assert_same_rows(
        warc.describe_captures(chunks_df).drop("record_id", "url", "chunks"), expected
    )

    rows = chunks_df.distinct().orderBy("record_id", "chunk_no").collect()
    for header, record_chunks in groupby(rows, lambda row: row.header):
        assembled = b""
        for chunk in record_chunks:
            assembled += chunk.data
            assert len(chunk.data) <= 500
            assert (chunk.bytes_so_far, chunk.digest_so_far) == (
                len(assembled),
                sha1(assembled),
            )
        assert assembled == payloads[header.capture_id]


def test_reads_and_rewrites_third_party_archives(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(THIRD_PARTY_RECORD)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_RECORD) * 2)
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=2
    )
    copied_df = warc.read_chunks(warc.write_archives(chunks_df, f"{tmp_path}/copy"))
    summary_df = warc.describe_captures(copied_df).select("url", "payload_digest")
    assert_same_rows(summary_df, 3 * [("http://example.com/", sha1(b"hello"))])
    assert copied_df.first().header.http_head == "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"


def make_chunk_rows(num_chunks, chunk_bytes):
    header = dict.fromkeys(warc_format.HEADER_TYPE.names)
    header |= {"record_type": "response", "payload_bytes": num_chunks * chunk_bytes}
    for i in range(num_chunks):
        yield {
            "record_id": "urn:uuid:1",
            "chunk_no": i,
            "header": header,
            "data": bytes(chunk_bytes),
        }


def test_streams_large_record_with_bounded_memory(tmp_path):
    tracemalloc.start()
    [archive] = warc_format.write_files(
        make_chunk_rows(1_000, 65_536), str(tmp_path), 10**9
    )
    bytes_read = sum(
        len(row["data"]) for row in warc_format.read_file(archive["path"], 65_536)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 1_000 * 65_536 and peak_memory < bytes_read / 16


def test_rejects_missing_chunks_and_truncated_files(tmp_path):
    first, _, last = make_chunk_rows(3, 10)
    with pytest.raises(ValueError, match="incomplete"):
        list(warc_format.write_files([first, last], str(tmp_path), 10**9))
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_RECORD[:-6])
    with pytest.raises(ValueError, match="cut.warc"):
        list(warc_format.read_file(f"{tmp_path}/cut.warc", 100))


def test_empty_input_writes_no_archives(frame, tmp_path):
    chunks_df = warc.chunk_records(warc.build_capture_records(frame(CAPTURE_SCHEMA)))
    archives_df = warc.write_archives(chunks_df, str(tmp_path))
    assert (
        archives_df.isEmpty()
        and warc.describe_captures(warc.read_chunks(archives_df)).isEmpty()
    )


def test_job_matches_reference_sql(spark, data_dirs):
    expected = run_duckdb_query(data_dirs["sample"], "pages", ARCHIVED_PAGES_SQL)
    assert_same_rows(archived_pages(spark, data_dirs["sample"]), expected)
