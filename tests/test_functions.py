"""Test column expressions. All malformed input is synthetic."""

import csv
import io
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebook.functions.dates import file_date, is_in_dates, period_conditions
from farebook.functions.money import as_money, money_total
from farebook.functions.parsing import parse, split_fields
from farebook.functions.rows import row_hash
from tests.support import day, moment


@pytest.fixture(scope="module")
def evaluate(frame):
    def apply(column_fn, data_type, values):
        df = frame(f"value {data_type}", *((value,) for value in values))
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return apply


@given(st.lists(st.lists(st.text('a ,"\\$é', max_size=6), min_size=1), min_size=20))
@example([['"' * 50_000, "x," * 50_000]])
def test_split_fields_round_trips_standard_csv_quoting(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert evaluate(split_fields, "string", buffer.getvalue().splitlines()) == records


def test_split_fields_tolerates_malformed_quotes(evaluate):
    lines = ['a,"cut, short', 'a,b"c,d', '"a"b,c', 'a,"']
    assert evaluate(split_fields, "string", lines) == [
        next(csv.reader([x])) for x in lines
    ]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        ("int", {"-7": -7, "007": 7}, ["1.0", " 1", "1\n", "2147483648", "٣"]),
        ("double", {"1.50": 1.5, "-3": -3.0}, ["1,5", "NaN", "1e3", "1d", "."]),
        ("date", {"2024-02-29": day("2024-02-29")}, ["2023-02-29", "2024", "2024-1-1"]),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": moment("2024-03-10 02:30")},
            ["2024-03-10", "2024-03-10 24:00:00", "2024-03-10 02:30:00Z"],
        ),
        ("string", {" 01": " 01", " ": " "}, []),
    ],
)
def test_parse_accepts_only_exact_formats(evaluate, kind, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, "", None])}
    assert evaluate(lambda col: parse(col, kind), "string", expected) == list(
        expected.values()
    )


def test_as_money_rounds_half_away_from_zero_and_nulls_non_finite_values(evaluate):
    amounts = [1.005, -2.675, 0.004, float("nan"), float("inf"), None]
    expected = [Decimal("1.01"), Decimal("-2.68"), Decimal("0.00"), None, None, None]
    assert evaluate(as_money, "double", amounts) == expected


def test_money_total_sums_finite_amounts_or_returns_null_on_overflow(frame):
    groups = [
        [1e16, 5.0],
        [1e16, -1e16, 5.0],
        [1e300, -1e200, 5.0],
        [float("inf"), 5.0],
    ]
    fares = [
        (group_id, fare) for group_id, group in enumerate(groups) for fare in group
    ]
    df = frame("id int, fare double", *fares)
    totals_df = df.groupBy("id").agg(money_total(as_money(F.col("fare"))))
    assert dict(totals_df.collect()) == {0: None, 1: 5, 2: None, 3: 5}


def test_file_date_requires_valid_date_directly_before_extension(evaluate):
    invalid_paths = [
        "t-2024_02_30.csv",
        "2024_01_01.csv/t.csv",
        "t-2024_01_01.csv.gz",
        "t.csv",
        "",
    ]
    actual = evaluate(
        file_date, "string", ["a/2023_01_01/t-2024_02_29.csv", *invalid_paths]
    )
    assert actual == [day("2024-02-29")] + len(invalid_paths) * [None]


def test_each_timestamp_matches_exactly_one_period(evaluate):
    timestamps = [
        moment("2023-12-31 23:59:59.999999"),
        moment("2024-01-01"),
        moment("2024-02-01"),
    ]
    conditions = F.array(
        period_conditions("value", [day("2024-01-01"), day("2024-02-01")])
    )
    actual = evaluate(lambda _: conditions, "timestamp_ntz", timestamps)
    assert actual == [[True, False, False], [False, True, False], [False, False, True]]


def test_is_in_dates_handles_null_and_empty_list(frame):
    df = frame("day date", (day("0001-01-01"),), (day("2024-01-01"),), (None,))
    assert df.filter(is_in_dates("day", [None, day("0001-01-01")])).count() == 2
    assert df.filter(is_in_dates("day", [])).count() == 0


def test_row_hash_changes_when_value_moves_between_columns(frame):
    df = frame("a string, b string", ("x", None), (None, "x"))
    assert df.select(row_hash(["a", "b"])).distinct().count() == 2
