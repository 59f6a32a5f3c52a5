"""Test incremental loading of extracts from a landing directory. All extracts are synthetic."""

import os
from pathlib import Path

import pytest

from farebook.plans.warehouse import Warehouse
from farebook.sources.table import Table
from tests.support import assert_same_rows, write_landing_file, fail_after, moment


@pytest.fixture
def units(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).units


def write_unit_extract(units, filename, modified_at, code, date="2024-01-01"):
    """Write a single-unit extract to the landing directory and set its modification time."""
    write_landing_file(
        units.landing,
        filename,
        ",".join(units.fields),
        f"{code},Mill Lane,Valley,IT,{date}",
    )
    mtime = moment(modified_at).timestamp()
    os.utime(Path(units.landing.path.removeprefix("file:"), filename), (mtime, mtime))


def loaded_codes(units):
    return sorted(row.unit_code for row in units.bronze.read().collect())


def test_old_files_are_not_read_again(units):
    write_unit_extract(units, "old.csv", "2024-01-01 12:00", "01")
    units.load()
    # Name, size and mtime are unchanged, so the new code appears only if the file is reread.
    write_unit_extract(units, "old.csv", "2024-01-01 12:00", "99")
    units.load()
    write_unit_extract(units, "new.csv", "2024-01-08 12:00", "02")
    units.load()
    assert loaded_codes(units) == ["01", "02"]


def test_skipped_files_are_not_opened(units):
    # The file has a .gz extension but is not compressed, so any attempt to read it would fail.
    write_unit_extract(units, "old.csv.gz", "2024-01-01 12:00", "01")
    write_unit_extract(units, "new.csv", "2024-01-08 12:00", "02")
    df = units.landing.read_files(moment("2024-01-05").date()).by_position(units.fields)
    assert_same_rows(df.select("unit_code"), [("02",)])


def test_backdated_and_overwritten_files_are_loaded(units):
    write_unit_extract(units, "first.csv", "2024-01-08 12:00", "01")
    units.load()
    write_unit_extract(units, "moved in.csv", "2023-06-01 12:00", "02")
    units.load()
    write_unit_extract(units, "first.csv", "2024-01-08 12:01", "03")
    units.load()
    assert loaded_codes(units) == ["01", "02", "03"]


def test_rows_with_null_date_are_deduplicated(units):
    write_unit_extract(units, "first.csv", "2024-01-01 12:00", "01", date="soon")
    units.load()
    write_unit_extract(units, "again.csv", "2024-01-08 12:00", "01", date="")
    units.load()
    assert loaded_codes(units) == ["01"]


def test_load_recovers_from_failure_and_truncated_bronze_table(units):
    write_unit_extract(units, "first.csv", "2024-01-01 12:00", "01")
    with fail_after(Table, "append"), pytest.raises(OSError):
        units.load()
    units.load()
    assert loaded_codes(units) == ["01"]
    units.bronze.replace(units.bronze.read().limit(0))
    units.load()
    assert loaded_codes(units) == ["01"]
