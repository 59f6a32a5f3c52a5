"""Synthetic company dataset, small enough to compute every report by hand.

Unit 01 moves from SALES to LEGAL on 8 January, but that snapshot arrives late, in February.
Unit 03 is missing from later snapshots. Trip a is duplicated, b arrives late and is later
corrected, c duplicates b without the unit code's leading zero, and d predates all unit snapshots.
"""

from tests.support import day, moment

_CONVERTERS = {
    "record_id": int,
    "sk_unit": int,
    "fare_value": float,
    "is_current": lambda text: text == "True",
    **dict.fromkeys(["pickup_datetime", "ingested_at", "processed_at"], moment),
    **dict.fromkeys(["snapshot_date", "valid_from", "valid_to"], day),
    **dict.fromkeys(["anomaly_date", "effective_date"], day),
}
_SITE = {"unit_name": "Site", "region": "North"}


def parse_text_table(table: str) -> list[list[str | None]]:
    """Parse a whitespace-delimited table into rows, treating '-' as null."""
    lines = table.strip().splitlines()
    return [[None if cell == "-" else cell for cell in line.split()] for line in lines]


def _rows(table: str, **defaults) -> list[dict]:
    columns, *rows = parse_text_table(table)
    return [
        defaults
        | {
            key: cell and _CONVERTERS.get(key, str)(cell)
            for key, cell in zip(columns, row)
        }
        for row in rows
    ]


def _file(name: str, arrived_at: str, *lines: str) -> list[dict]:
    metadata = {"source_file": name, "arrived_at": moment(arrived_at)}
    return [
        {**metadata, "line_no": i, "line_text": text} for i, text in enumerate(lines, 1)
    ]


TABLES = {
    "daily_trips": _rows(
        """
record_id trip_uuid pickup_datetime unit_code fare_value payment_status employee_id \
source_file ingested_at
1 a 2023-12-27T09:00 01 10 approved  e1 2023_12_27.csv 2023-12-28
1 a 2023-12-27T09:00 01 10 approved  e1 2023_12_27.csv 2023-12-28
2 b 2024-01-10T23:50 01 20 pending   e2 2024_01_11.csv 2024-01-12
3 c 2024-01-10T23:51 1  30 Cancelled e2 2024_01_11.csv 2024-01-12
4 d 2023-12-20T09:00 02 40 -         e3 2024_01_11.csv 2024-01-12
5 - 2024-01-11T09:00 02 1  approved  e3 2024_01_11.csv 2024-01-12
6 b 2024-01-05T10:00 01 25 approved  e2 2024_02_02.csv 2024-02-03
7 e 2024-02-02T09:00 03 50 approved  e1 2024_02_02.csv 2024-02-03
""",
        cost_center="SALES",
    ),
    "unit_snapshots": _rows(
        """
record_id unit_code cost_center snapshot_date ingested_at
1 01 SALES 2023-12-25 2023-12-26
2 02 IT    2023-12-25 2023-12-26
3 03 IT    2023-12-25 2023-12-26
4 01 LEGAL 2024-01-08 2024-02-05
5 02 IT    2024-01-08 2024-01-09
6 01 LEGAL 2024-01-22 2024-01-23
7 02 -     2024-01-22 2024-01-23
8 02 IT    2024-01-08 2024-02-05
""",
        source_file="units.csv",
        **_SITE,
    ),
    "unit_versions": _rows(
        """
sk_unit unit_code cost_center valid_from valid_to is_current
1 01 SALES 2023-12-01 -          True
2 01 OLD   2024-01-01 2024-01-31 False
3 02 IT    2023-12-01 -          True
""",
        content_hash="stale",
        **_SITE,
    ),
    "employee_snapshots": _rows("""
record_id employee_id home_unit_code job_grade manager_id snapshot_date ingested_at
1 e1 01 G1 -  2023-12-01 2023-12-02
2 e2 01 G1 e1 2023-12-01 2023-12-02
3 e3 09 G1 e2 2023-12-01 2023-12-02
4 e4 02 G1 e5 2023-12-01 2023-12-02
5 e5 02 G1 e4 2023-12-01 2023-12-02
6 e2 01 G2 e1 2024-01-01 2024-01-02
"""),
    "cost_center_snapshots": _rows("""
record_id cost_center parent_cost_center snapshot_date ingested_at
1 HQ    -  2023-12-01 2023-12-02
2 SALES HQ 2023-12-01 2023-12-02
3 LEGAL HQ 2023-12-01 2023-12-02
"""),
    "processed_snapshots": _rows("""
snapshot_date source_table processed_at
2023-12-25 silver.dim_unit     2023-12-26
2023-12-01 silver.dim_employee 2023-12-02
"""),
    "reported_anomalies": _rows("""
anomaly_date kind
2023-12-27 duplicates
2024-01-01 Missing_File
"""),
    "planned_unit_changes": _rows("""
record_id unit_code effective_date attribute_name new_value
1 01 2024-01-05 cost_center LEGAL
1 01 2024-01-05 cost_center LEGAL
2 02 2024-01-05 cost_center FLEET
"""),
    "trip_file_lines": [
        *_file("one.csv", "2023-12-23", "trip_uuid,unit_code,fare_value", "x,01,5"),
        *_file(
            "two.csv",
            "2024-01-20",
            "fare_value,trip_uuid,tip",
            "6.5,y,1.5",
            "lots,x,",
            "7",
        ),
    ],
    "unit_file_lines": [
        *_file("one.csv", "2023-12-26", "header", "01,Site,North,SALES,2023-12-25"),
        *_file(
            "two.csv",
            "2024-01-20",
            "header",
            "01,Site,North,IT,2023-12-25",
            '02,"A,B",,IT,x',
        ),
    ],
}
