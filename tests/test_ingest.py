"""Test ingestion of landed and replayed CSV files. All file contents are synthetic."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farebook.operators.csv_audits import header_drift, malformed_lines
from farebook.sources.csv_files import LINE_ORDER
from farebook.sources.inputs import INPUT_SCHEMAS
from farebook.sources.landing import Landing
from farebook.sources.table import Table
from farebook.streaming.ingest import Inference, ingest_csv
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    write_landing_file,
    fail_after,
    moment,
)


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, f"{tmp_path}/landing")


@pytest.fixture
def bronze(new_table):
    return new_table("bronze")


@pytest.fixture
def ingest(landing, bronze, tmp_path):
    def run(progress="progress", **options):
        ingest_csv(
            landing, bronze, f"{tmp_path}/{progress}", {"code": "string"}, **options
        )
        return bronze.read()

    return run


def test_each_run_reads_only_new_files_and_maps_columns_by_name(
    landing, bronze, ingest
):
    assert ingest().isEmpty()
    write_landing_file(landing, "one.csv", "code,fare", "01,5", "01,5")
    ingest()
    initial_files = list_data_files(bronze.path)
    ingest()
    assert list_data_files(bronze.path) == initial_files

    write_landing_file(
        landing, "resend/one.csv", "", "tip,fare,code", "1,6,02", "", "2,7"
    )
    rows = (
        ingest().orderBy("record_id").select("code", "fare", "tip", "line_no").collect()
    )
    assert rows == [
        ("01", "5", None, 2),
        ("01", "5", None, 3),
        ("02", "6", "1", 3),
        (None, "7", "2", 5),
    ]
    assert initial_files <= list_data_files(bronze.path)


def test_file_is_loaded_regardless_of_age(landing, ingest):
    write_landing_file(landing, "new.csv", "code", "01")
    ingest()
    write_landing_file(landing, "old.csv", "code", "02")
    os.utime(Path(landing.path, "old.csv"), (86400, 86400))
    assert ingest().count() == 2


def test_type_inference_preserves_declared_types_and_leading_zeros(landing, ingest):
    write_landing_file(
        landing, "one.csv", "code,zip,km,seats,day", "1001,0420,1.5,4,2024-01-01"
    )
    ingest(inference=Inference())
    write_landing_file(landing, "two.csv", "code,seats", "1002,many")
    df = ingest(inference=Inference()).select("code", "zip", "km", "seats", "day")
    assert_same_rows(
        df,
        [("1001", "0420", 1.5, 4, day("2024-01-01")), ("1002", None, None, None, None)],
    )


def test_values_not_matching_inferred_type_are_rescued(landing, ingest):
    inference = Inference(text_columns=["project"], keep_zeros=False)
    write_landing_file(landing, "one.csv", "project,seats,fields", "1,04,1.5")
    ingest(inference=inference)
    write_landing_file(landing, "two.csv", "project,seats,fields", "x,+4,2", "y,,a lot")
    assert_same_rows(
        ingest().selectExpr(
            "project", "seats", "fields", "inline_outer(rescued_values)"
        ),
        [
            ("1", 4, 1.5, None, None),
            ("x", None, 2, "seats", "+4"),
            ("y", None, None, "fields", "a lot"),
        ],
    )


def test_file_with_thousands_of_new_columns_loads_alongside_other_files(
    landing, ingest
):
    columns = [f"extra_{i}" for i in range(2_001)]
    write_landing_file(landing, "good.csv", "code", "01")
    write_landing_file(
        landing, "wide.csv", ",".join(["code", *columns]), ",".join(["02", *columns])
    )
    assert_same_rows(
        ingest().select("code", "extra_2000"), [("01", None), ("02", "extra_2000")]
    )


def test_lines_of_headerless_file_are_rescued(landing, ingest):
    write_landing_file(landing, "headless.csv", "01,5", "02,6")
    assert_same_rows(ingest().select("code", "rescued_line"), [(None, "02,6")])


def test_header_collisions_do_not_overwrite_lineage_or_data_columns(landing, ingest):
    write_landing_file(landing, "one.csv", "code,CODE,source_file,record_id", "a,b,c,d")
    row = ingest().first()
    assert (row.code, row.record_id) == ("a", 2) and row.source_file.endswith(
        "/one.csv"
    )
    assert {"b", "c", "d"} <= set(row)


def test_ingest_handles_crlf_bom_and_gzip(landing, ingest):
    landing.create()
    Path(landing.path, "one.csv").write_bytes(b"\xef\xbb\xbfcode\r\n01\r\n\r\n")
    Path(landing.path, "two.csv.gz").write_bytes(gzip.compress(b"code\n02"))
    Path(landing.path, "empty.csv").touch()
    assert_same_rows(ingest().select("code"), [("01",), ("02",)])


def test_file_split_across_partitions_preserves_header_and_line_order(
    landing, ingest, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    write_landing_file(
        landing, "long.csv", "code", *(f"{line_no:09}" for line_no in range(2, 1001))
    )
    assert landing.read_files().stretches.count() > 5
    rows = ingest().orderBy("record_id").collect()
    assert [(int(row.code), row.line_no) for row in rows] == [
        (n, n) for n in range(2, 1001)
    ]


def test_failure_after_append_creates_no_duplicates_on_retry(landing, ingest):
    write_landing_file(landing, "one.csv", "code", "01", "01")
    with fail_after(Table, "append"), pytest.raises(StreamingQueryException):
        ingest()
    write_landing_file(landing, "two.csv", "code", "02")
    assert_same_rows(ingest().select("code"), [("01",), ("01",), ("02",)])


def test_partial_append_is_completed_on_retry(landing, ingest, monkeypatch):
    original_append = Table.append

    def append_partially_then_fail(table, df):
        original_append(table, df.filter("line_no = 2"))
        raise OSError("stopped for the test")

    write_landing_file(landing, "one.csv", "code", "01", "01", "02")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_partially_then_fail)
        ingest()
    assert_same_rows(ingest().select("code"), [("01",), ("01",), ("02",)])


@pytest.mark.parametrize("rewritten", [False, True])
def test_checkpoint_loss_creates_no_duplicates(landing, bronze, ingest, rewritten):
    write_landing_file(landing, "one.csv", "code", "01")
    ingest()
    if rewritten:
        bronze.replace(bronze.read())
    write_landing_file(landing, "two.csv", "code", "02")
    df = ingest(progress="afresh")
    assert_same_rows(df.select("code"), [("01",), ("02",)])
    assert df.select("record_id").distinct().count() == 2


def test_backlog_loads_in_batches_oldest_first_and_once_despite_checkpoint_loss(
    landing, ingest, monkeypatch
):
    monkeypatch.setattr("farebook.sources.landing.BATCH_BYTES", 1)
    for hour, code in enumerate(["03", "01", "02"], start=1):
        write_landing_file(landing, f"{code}.csv", "code", code)
        os.utime(Path(landing.path, f"{code}.csv"), (hour * 3600, hour * 3600))
    rows = ingest().orderBy("record_id").collect()
    assert [row.code for row in rows] == ["03", "01", "02"]
    assert rows[0].ingested_at < rows[1].ingested_at < rows[2].ingested_at
    assert_same_rows(ingest(progress="afresh"), rows)


def test_newest_file_is_loaded_without_scanning_bronze(landing, bronze, ingest):
    write_landing_file(landing, "one.csv", "code", "01")
    ingest()
    [existing_file] = list_data_files(bronze.path)
    # Deliberately corrupt the file so that any attempt to read it fails.
    existing_file.write_text("not a Parquet file")
    write_landing_file(landing, "two.csv", "code", "02")
    ingest()
    assert len(list_data_files(bronze.path)) == 2


def test_malformed_lines_are_rescued(landing, bronze, tmp_path):
    bad_lines = ["03,four", "04", "05,4,surplus"]
    write_landing_file(landing, "one.csv", "code,seats", "01,4", "02,", *bad_lines)
    write_landing_file(landing, "two.csv", "code", "06")
    ingest_csv(
        landing, bronze, f"{tmp_path}/progress", {"code": "string", "seats": "int"}
    )
    assert bronze.read().count() == 6
    assert_same_rows(bronze.read().select("rescued_line").dropna(), zip(bad_lines))


def test_chunked_replay_of_archived_file_preserves_lines_and_lineage(landing, frame):
    arrived_at = moment("2024-01-02 05:00")
    lines = ["code", *(f"{n:02}" for n in range(2, 26))]
    archive = [
        ("in/long.csv", n, line, arrived_at) for n, line in enumerate(lines, start=1)
    ]
    landing.replay(
        frame(INPUT_SCHEMAS["trip_file_lines"], *archive), lines_per_piece=10
    )

    assert len(list(Path(landing.path).glob("piece=*"))) == 3
    columns = ["source_file", "line_no", "line_text", "arrived_at"]
    assert_same_rows(landing.read_files().records().select(*columns), archive[1:])
    parsed_df = (
        landing.read_files().by_position({"code": "string"}).orderBy(*LINE_ORDER)
    )
    assert [row.code for row in parsed_df.collect()] == lines[1:]


def test_landing_files_can_be_audited_before_loading(landing):
    write_landing_file(
        landing, "one.csv", "seats,code,tip", "4,01,", "", "four,02,", "4"
    )
    files = landing.read_files()
    drift_df = header_drift(files, ["code", "day", "seats"]).drop("source_file")
    assert_same_rows(drift_df, [("tip", "day", True, 3)])
    assert_same_rows(
        malformed_lines(files, {"seats": "int"}).drop("source_file"),
        [(4, "four,02,", "bad_value", "seats"), (5, "4", "too_few_fields", None)],
    )


def test_read_unloaded_does_not_open_loaded_files_from_earlier_days(landing, ingest):
    write_landing_file(landing, "loaded today.csv", "code", "01")
    old_file = Path(landing.path, "old.csv.gz")
    old_file.write_bytes(gzip.compress(b"code\n02"))
    bronze_df = ingest()
    # Deliberately corrupt the file so that any attempt to read it fails.
    old_file.write_text("not compressed")
    os.utime(old_file, (86400, 86400))
    write_landing_file(landing, "waiting.csv", "code", "03")
    assert_same_rows(
        landing.read_unloaded(bronze_df).records().select("line_text"), [("03",)]
    )
