"""Small input tables full of edge cases. All values, including malformed text, are synthetic.

Values are sampled from short lists, so duplicate keys, timestamp ties and boundaries are common.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from farebook.model import TRIP_FIELDS, UNIT_FIELDS

NAN, INFINITY = float("nan"), float("inf")

UNIT_CODES = [
    "001",
    "001",
    "001",
    "01",
    "002",
    "003",
    "0",
    "",
    " ",
    "é",
    "\U0001f695",
    "～",
]
UNMATCHED_CODES = ["1", " 002 ", "2", "000", "9" * 30, None]
UNIT_NAMES = [
    "Café",
    "Café",
    "Café",
    "Café",
    "CAFÉ ",
    "a||b",
    "a",
    'Yard "B", rear',
    "",
    None,
]
REGIONS = ["north"] * 8 + ["b||north", " ", None]
COST_CENTERS = ["C1", "C1", "C1", "C2", "C3", "C4", "c1", "", None]
EMPLOYEES = [f"E{number}" for number in range(12)] + ["", "\U0001f695", "～", None]
FARES = [
    1.005,
    2.675,
    -1.005,
    10.0,
    12.5,
    30.25,
    0.0,
    -0.0,
    0.004,
    NAN,
    INFINITY,
    -INFINITY,
    None,
]
STATUSES = [
    "approved",
    " Approved ",
    "CANCELLED",
    "cancelled",
    "pending",
    "\tpending",
    "",
    None,
]

DAYS = [
    date(2022, 12, 31),
    date(2023, 12, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 2, 29),
    date(2024, 3, 10),
]
SENTINEL_DAYS = [date.min, date(1582, 10, 10), date(1969, 12, 31), date.max]
LOAD_TIMES = [
    datetime(2023, 12, 2, 5),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 2, 23, 59, 59, 999999),
    datetime(2024, 1, 3),
    datetime(2024, 1, 10),
    datetime(2024, 1, 15),
    datetime(2024, 2, 1),
    datetime(2024, 2, 3),
    datetime(2024, 3, 10, 2, 30),
]
SECONDS_OF_DAY = [
    0,
    119.5,
    120,
    240,
    240.000001,
    361,
    9000,
    10920,
    85499,
    85500,
    86340,
    86399,
]
FILE_NAMES = [f"in/trips-{day:%Y_%m_%d}.csv" for day in DAYS] + [
    "in/resend/trips-2024_01_01.csv",
    "in/2024_01_05.csv/by hand.csv",
    "in/trips-2024_02_30.csv",
    "in/trips-2024_01_06.CSV",
    "../ü %41=*/" + "x" * 300 + "-2024_01_07.csv",
    "_hidden.csv",
    "",
]

TRIP_HEADERS = [
    list(TRIP_FIELDS),
    list(reversed(TRIP_FIELDS)),
    [*TRIP_FIELDS, "tip_value"],
    [
        "project",
        "trip_uuid",
        "",
        "unit_code",
        "unit_code",
        "pickup_datetime",
        "Unit_Code",
    ],
    [
        "trip_uuid",
        "source_file",
        "event_date",
        "a.b `c`, d",
        "_route",
        "line_no",
        "fare_value",
    ],
    [
        "trip_uuid",
        "missing_columns",
        "fields",
        "header",
        "record_id",
        "count",
        "select",
        "x1",
    ],
]
EDGE_CASE_NUMBERS = [
    "n/a",
    " 1",
    "1e3",
    "19,73",
    "NaN",
    "99999999999",
    "1234567890",
    "+5",
    "5.",
]
EDGE_CASE_TIMES = [
    "2024-02-30",
    "2024-1-1",
    "2024-01-01T00:00:00",
    "0000-00-00",
    "2024-01-01 25:00:00",
]
EDGE_CASE_STRINGS = [*EDGE_CASE_NUMBERS, *EDGE_CASE_TIMES, "\\", ""]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate every input table as a list of rows, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def make_ingested_rows(count: int, make_row) -> list[dict]:
        record_ids = rng.sample(range(-5, 2 * count), count)
        rows = [
            {**make_row(), "record_id": n, "ingested_at": choice(LOAD_TIMES)}
            for n in record_ids
        ]
        return rows + rng.choices(rows, k=count // 6)

    def make_unit() -> dict:
        return {
            "unit_code": choice([*UNIT_CODES, None]),
            "unit_name": choice(UNIT_NAMES),
            "region": choice(REGIONS),
            "cost_center": choice(COST_CENTERS),
            "snapshot_date": choice(
                [*DAYS[1:], *DAYS[1:], choice(SENTINEL_DAYS), None]
            ),
            "source_file": choice(FILE_NAMES),
        }

    def make_employee() -> dict:
        return {
            "employee_id": choice(EMPLOYEES),
            "home_unit_code": choice([*UNIT_CODES, "unknown", None]),
            "job_grade": choice(["G1", "G1", None]),
            "manager_id": choice([*EMPLOYEES, "outsider"]),
            "snapshot_date": choice([*DAYS, None]),
        }

    def make_cost_center() -> dict:
        return {
            "cost_center": choice(COST_CENTERS),
            "division": choice(["D1", "D2", None]),
            "parent_cost_center": choice([*COST_CENTERS, "unlisted"]),
            "snapshot_date": choice([*DAYS[3:], None]),
        }

    def make_unit_version(surrogate_key: int) -> dict:
        return {
            **make_unit(),
            "sk_unit": surrogate_key,
            "content_hash": choice(["stale", None]),
            "valid_from": choice([*DAYS[:5], None]),
            "valid_to": choice([*DAYS, date.max, None, None]),
            "is_current": choice([True, False, False, None]),
        }

    source_tables = ["silver.dim_unit", "silver.dim_employee", "SILVER.DIM_UNIT", None]
    anomaly_kinds = ["missing_file", " Duplicates", "DAY_CUT ", "day cut", None]
    return {
        "daily_trips": make_ingested_rows(400, lambda: _make_trip(rng)),
        "unit_snapshots": make_ingested_rows(110, make_unit),
        "employee_snapshots": make_ingested_rows(60, make_employee),
        "cost_center_snapshots": make_ingested_rows(20, make_cost_center),
        "unit_versions": [
            make_unit_version(key) for key in rng.sample(range(-5, 500), 40)
        ],
        "processed_snapshots": 2
        * [
            {
                "snapshot_date": choice([*DAYS, None]),
                "source_table": source_table,
                "processed_at": choice([*LOAD_TIMES, None]),
            }
            for source_table in 3 * source_tables
        ],
        "reported_anomalies": [
            {"anomaly_date": choice([*DAYS, None]), "kind": choice(anomaly_kinds)}
            for _ in range(30)
        ],
        "trip_file_lines": _make_files(rng, TRIP_HEADERS, lambda: _make_trip(rng)),
        "unit_file_lines": _make_files(rng, [list(UNIT_FIELDS)], make_unit),
    }


def _make_trip(rng: Random) -> dict:
    choice = rng.choice

    def make_timestamp() -> datetime | None:
        midnight = datetime.combine(
            choice(5 * DAYS + SENTINEL_DAYS), datetime.min.time()
        )
        return choice(
            9 * [midnight + timedelta(seconds=choice(SECONDS_OF_DAY))] + [None]
        )

    return {
        "trip_uuid": choice(
            12 * [f"t{rng.randrange(250)}"] + ["T1", "t1 ", "", " ", None]
        ),
        "request_date": choice([DAYS[1], None]),
        "pickup_datetime": make_timestamp(),
        "dropoff_datetime": make_timestamp(),
        "employee_id": choice(EMPLOYEES),
        "cost_center": choice(COST_CENTERS),
        "unit_code": choice(2 * UNIT_CODES + UNMATCHED_CODES),
        "pickup_city": choice(
            ["Aldport", "\U0001f695" * 9, 'gate "B", ' * 2000, "  ", None]
        ),
        "dropoff_city": choice(["Aldport", "back\\slash", '"', None]),
        "distance_km": choice(FARES),
        "duration_min": choice([5, 30, 0, -1, None]),
        "fare_value": choice(FARES),
        "currency": None,
        "payment_status": choice(STATUSES),
        "vehicle_type": choice(["van", "VAN ", "sedan", None]),
        "source_file": choice(FILE_NAMES),
    }


def _make_files(rng: Random, headers: list[list[str]], make_row) -> list[dict]:
    """Generate archived CSV lines with numbering gaps and blank, duplicate or malformed rows."""
    choice = rng.choice
    archive_rows = []
    for file_index, file_name in enumerate(FILE_NAMES):
        header = headers[file_index % len(headers)]
        lines = choice([[], [], [""], ["  ", ""]]) + [_csv_line(header)]
        for _ in range(0 if file_index == 1 else 20):
            row = make_row()
            values = [
                row.get(column, choice(["007", "1.50", None])) for column in header
            ]
            line = _csv_line(
                [choice(15 * [value] + [choice(EDGE_CASE_STRINGS)]) for value in values]
            )
            truncated_line = line[: rng.randrange(len(line) + 1)]
            bad_lines = [
                truncated_line,
                line + ",",
                "",
                " ",
                lines[-1],
                _csv_line(header),
            ]
            lines.append(choice(12 * [line] + bad_lines))
        arrived_at = choice(LOAD_TIMES)
        archive_rows += [
            {
                "source_file": file_name,
                "line_no": 3 * line_index + 1,
                "line_text": text,
                "arrived_at": choice(30 * [arrived_at] + [choice(LOAD_TIMES)]),
            }
            for line_index, text in enumerate(lines)
        ]
    archive_rows.append(
        {
            "source_file": "blank.csv",
            "line_no": 1,
            "line_text": "",
            "arrived_at": LOAD_TIMES[0],
        }
    )
    rng.shuffle(archive_rows)
    return archive_rows


def _csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()
