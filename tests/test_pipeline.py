"""End-to-end pipeline tests using synthetic files in the warehouse landing zone."""

import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebook import jobs
from farebook.cli import main
from farebook.functions.dates import period_conditions
from farebook.operators.merge import upsert
from farebook.operators.trips import build_trip_facts
from farebook.plans import pipeline
from farebook.plans.fact import refresh_fact
from farebook.plans.feed import SnapshotFeed
from farebook.plans.live import LiveTables
from farebook.plans.pipeline import run_pipeline, update_fact
from farebook.plans.reconciliation import ReconciliationError, reconcile
from farebook.plans.warehouse import CORE_TABLES, Warehouse
from farebook.sources.inputs import read_input
from farebook.sources.table import Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    day,
    write_landing_file,
    fail_after,
)

UNITS = {
    "00110": "Harbour Office,Coast,SALES",
    "00120": "Mill Lane,Valley,FINANCE",
    "00130": "North Yard,Uplands,FLEET",
    "00210": "Old Town,Valley,IT",
    "00220": "Airfield,Plains,FLEET",
}
TRANSFER = {"00110": "Harbour Office,Coast,IT"}
REORGANISATION = {"00220": "Airfield South,Valley,FLEET"}
EXTRACTS = {
    "2024-04-01": UNITS,
    "2024-05-01": UNITS | TRANSFER,
    "2024-05-31": UNITS | TRANSFER | REORGANISATION,
}
EXPECTED_FACTS = [
    ("april", day("2024-04-30"), "SALES", "Harbour Office"),
    ("midnight", day("2024-04-30"), "SALES", "Harbour Office"),
    ("may", day("2024-05-01"), "IT", "Harbour Office"),
    ("stray", day("2024-05-01"), None, None),
    ("june", day("2024-06-01"), "FLEET", "Airfield South"),
]
REPORTS_ON_STORED_LAYERS = [
    "attribution_timeline",
    "cost_center_mismatch",
    "current_vs_historic_attribution",
    "employee_unit_timeline",
    "month_close_cutoff_gap",
    "snapshot_churn",
    "spend_by_cost_center",
]


def write_unit_extract(warehouse, date, units):
    header = "unit_code,unit_name,region,cost_center,snapshot_date"
    lines = [f"{code},{attributes},{date}" for code, attributes in units.items()]
    write_landing_file(
        warehouse.units.landing, f"units-{date.replace('-', '_')}.csv", header, *lines
    )


def write_trip_file(warehouse, date, *lines):
    header = "trip_uuid,pickup_datetime,unit_code,fare_value"
    write_landing_file(
        warehouse.trip_landing, f"trips-{date.replace('-', '_')}.csv", header, *lines
    )


def facts_of(warehouse):
    return warehouse.fact_trips.read().select(
        "trip_uuid", "event_date", "cost_center", "unit_name"
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with landing files ready to ingest.

    The trips include an exact duplicate, a pre-midnight pickup in the next day's file,
    a resent trip ID and an unmatched unit code.
    """
    warehouse = Warehouse(spark, f"{tmp_path}/our warehouse")
    for date, units in EXTRACTS.items():
        write_unit_extract(warehouse, date, units)
    write_trip_file(
        warehouse, "2024-04-30", *2 * ["april,2024-04-30 09:00:00,00110,10.00"]
    )
    write_trip_file(
        warehouse,
        "2024-05-01",
        "midnight,2024-04-30 23:50:00,00110,20.00",
        "may,2024-05-01 00:00:00,00110,30.00",
        "stray,2024-05-01 08:00:00,110,5.00",
    )
    write_trip_file(
        warehouse,
        "2024-06-01",
        "june,2024-06-01 12:00:00,00220,40.00",
        "april,2024-06-01 09:00:00,00120,99.00",
    )
    return warehouse


def test_pipeline_builds_dimension_and_facts_and_is_idempotent(spark, warehouse):
    assert run_pipeline(warehouse) == (5, 5, 1)
    assert_same_rows(facts_of(warehouse), EXPECTED_FACTS)
    versions = spark.table(f"{warehouse.name}_gold.dim_unit")
    assert_same_rows(
        versions.selectExpr(
            "unit_code", "string(valid_from)", "string(valid_to)", "is_current"
        ),
        [
            ("00110", "2024-04-01", "2024-04-30", False),
            ("00110", "2024-05-01", None, True),
            ("00120", "2024-04-01", None, True),
            ("00130", "2024-04-01", None, True),
            ("00210", "2024-04-01", None, True),
            ("00220", "2024-04-01", "2024-05-30", False),
            ("00220", "2024-05-31", None, True),
        ],
    )

    files_before = list_data_files(warehouse.root)
    assert run_pipeline(Warehouse(spark, warehouse.root, name="another_session")) == (
        5,
        5,
        1,
    )
    assert list_data_files(warehouse.root) == files_before
    counts = [spark.table(f"another_session_{name}").count() for name in CORE_TABLES]
    assert counts == [7, 15, 5, 15, 7, 5, 3]
    documented_tables = warehouse.sql(
        "SELECT table_name FROM {control.table_notes}"
    ).collect()
    assert set(CORE_TABLES) <= {name for (name,) in documented_tables}


def test_report_jobs_run_against_warehouse(spark, warehouse):
    run_pipeline(warehouse)
    spend = jobs.spend_by_cost_center(spark, warehouse.root)
    assert spend.filter("cost_center = 'SALES'").first() == (
        "SALES",
        2,
        1,
        Decimal("30.00"),
    )
    drift = jobs.arrival_drift(spark, warehouse.root).select("trip_uuid", "drift_kind")
    assert_same_rows(drift, [("midnight", "day_cut")])
    assert_same_rows(
        jobs.stripped_unit_codes(spark, warehouse.root), [("110", 1, 1, "00110")]
    )
    gaps = jobs.missing_file_days(
        spark, warehouse.root, day("2024-04-30"), day("2024-05-02")
    )
    assert_same_rows(gaps, [(day("2024-05-02"), 0)])
    timeline = jobs.unit_snapshot_timeline(spark, warehouse.root, "00110").orderBy(
        "sort_position"
    )
    assert [row.cost_center for row in timeline.collect()] == ["SALES", "IT", "IT"]
    assert jobs.unit_history_audit(spark, warehouse.root).isEmpty()
    assert jobs.trip_header_drift(spark, warehouse.root).count() == 3

    warehouse.fact_trips.replace(
        warehouse.fact_trips.read().filter("trip_uuid != 'stray'")
    )
    totals = jobs.fact_reconciliation(spark, warehouse.root).first()
    assert (totals.silver_fare, totals.fact_fare, totals.passed) == (105, 100, False)


def test_employee_and_cost_center_dimensions_are_versioned_from_extracts(
    spark, warehouse
):
    staff = warehouse.staff
    centers = warehouse.cost_centers
    grades = [
        "007,00110,G1,,2024-04-01",
        "007,00110,G2,001,2024-05-01",
        ",00110,G1,,2024-05-01",
    ]
    write_landing_file(staff.landing, "staff.csv", ",".join(staff.fields), *grades)
    write_landing_file(
        centers.landing, "tree.csv", ",".join(centers.fields), "IT,Services,,2024-04-01"
    )
    header = "trip_uuid,pickup_datetime,unit_code,employee_id"
    trip_lines = [
        "junior,2024-04-30 09:00:00,00110,007",
        "senior,2024-05-01 09:00:00,00110,007",
    ]
    write_landing_file(warehouse.trip_landing, "ridden.csv", header, *trip_lines)
    run_pipeline(warehouse)

    enriched_df = jobs.fact_multi_dimension(spark, warehouse.root).filter(
        "employee_id = '007'"
    )
    assert_same_rows(
        enriched_df.select(
            "trip_uuid", "job_grade", "manager_id", "cost_center", "division"
        ),
        [
            ("junior", "G1", None, "SALES", None),
            ("senior", "G2", "001", "IT", "Services"),
        ],
    )
    ledger_query = (
        "SELECT source_table, count(*) FROM {control.processed_snapshots} GROUP BY ALL"
    )
    assert_same_rows(
        warehouse.sql(ledger_query),
        [
            ("silver.dim_unit", 3),
            ("silver.dim_employee", 2),
            ("silver.dim_cost_center", 1),
        ],
    )
    assert jobs.pending_snapshots(spark, warehouse.root).isEmpty()


def test_ingestion_applies_lossless_types_from_saved_schema(spark, warehouse):
    write_landing_file(
        warehouse.trip_landing, "wider.csv", "trip_uuid,tip,project", "tipped,1.50,007"
    )
    jobs.trip_schema_inference(spark, warehouse.root, warehouse.root)
    pipeline.ingest_trips(warehouse)
    new_columns_df = warehouse.bronze_trips.read().select("tip", "project").dropna()
    assert_same_rows(new_columns_df, [(1.5, "007")])


def test_pipeline_recovers_from_failure_after_each_stage(warehouse):
    stages = [
        (pipeline, "ingest_trips"),
        (SnapshotFeed, "load"),
        (SnapshotFeed, "clean"),
        (pipeline, "merge_trips"),
        (SnapshotFeed, "update_history"),
        (pipeline, "build_fact"),
    ]
    for stage in stages:
        with fail_after(*stage), pytest.raises(OSError):
            run_pipeline(warehouse)
    run_pipeline(warehouse)
    assert_same_rows(facts_of(warehouse), EXPECTED_FACTS)
    tables = (warehouse.bronze_trips, warehouse.units.bronze, warehouse.ledger.table)
    assert [table.read().count() for table in tables] == [7, 15, 3]


def test_dropped_tables_are_reloaded_despite_stream_checkpoints(warehouse):
    run_pipeline(warehouse)
    for table in (warehouse.silver_trips, warehouse.bronze_trips):
        row_count = table.read().count()
        shutil.rmtree(table.path.removeprefix("file:"))
        run_pipeline(warehouse)
        assert table.read().count() == row_count
    assert_same_rows(facts_of(warehouse), EXPECTED_FACTS)


def test_late_extract_rewrites_only_affected_partitions(warehouse):
    run_pipeline(warehouse)
    files_before = list_data_files(warehouse.fact_trips.path)
    write_unit_extract(warehouse, "2024-04-15", {"00110": "Harbour Office,Coast,LEGAL"})
    run_pipeline(warehouse)

    assert_same_rows(facts_of(warehouse).replace("LEGAL", "SALES"), EXPECTED_FACTS)
    assert facts_of(warehouse).filter("cost_center = 'LEGAL'").count() == 2
    changed_files = list_data_files(warehouse.fact_trips.path) ^ files_before
    assert {file.parent.name for file in changed_files} == {"event_date=2024-04-30"}
    parquet_df = warehouse.spark.read.parquet(warehouse.fact_trips.path)
    assert_same_rows(
        parquet_df.select(*facts_of(warehouse).columns), facts_of(warehouse)
    )


def test_late_trips_are_appended_to_partition_unless_ingestion_time_is_old(warehouse):
    run_pipeline(warehouse)
    silver = warehouse.silver_trips
    fact = warehouse.fact_trips
    versions = warehouse.units.gold.read()
    files_before = list_data_files(fact.path)
    write_trip_file(warehouse, "2024-06-02", "straggler,2024-04-30 10:00:00,00110,1.00")
    run_pipeline(warehouse)
    [new_file] = list_data_files(fact.path) - files_before
    assert pq.read_metadata(new_file).num_rows == 1

    silver.append(
        silver.read().filter("trip_uuid = 'may'").replace("may", "backfilled")
    )
    assert refresh_fact(silver.read(), versions, fact) == [(day("2024-05-01"), 1, 0, 0)]
    assert_same_rows(fact.read(), build_trip_facts(silver.read(), versions))
    assert refresh_fact(silver.read(), versions, fact) == []


def test_fact_refresh_reverts_failed_run_and_applies_corrections(warehouse):
    run_pipeline(warehouse)
    silver = warehouse.silver_trips
    fact = warehouse.fact_trips
    versions = warehouse.units.gold.read()
    with fail_after(Table, "replace_partitions"), pytest.raises(OSError):
        refresh_fact(silver.read(), versions.replace("SALES", "MISTAKE"), fact)
    update_fact(warehouse)
    assert_same_rows(facts_of(warehouse), EXPECTED_FACTS)

    upsert(silver.read().replace(40.0, 44.0), silver, ["trip_uuid"], ["fare_value"])
    refresh_fact(silver.read(), versions, fact, corrected=[day("2024-06-01")])
    assert_same_rows(fact.read(), build_trip_facts(silver.read(), versions))

    with pytest.raises(ReconciliationError):
        reconcile(
            silver.read(), build_trip_facts(silver.read(), versions.union(versions))
        )


def test_incremental_loads_match_full_rebuild(spark, data_dirs):
    warehouse = Warehouse(spark)
    bronze_tables = {
        "daily_trips": warehouse.bronze_trips,
        "unit_snapshots": warehouse.units.bronze,
        "employee_snapshots": warehouse.staff.bronze,
    }
    for period in period_conditions(
        "ingested_at", [day("2024-01-02"), day("2024-03-01")]
    ):
        for name, table in bronze_tables.items():
            table.append(read_input(spark, data_dirs["awkward"], name).filter(period))
        pipeline.run_silver_and_gold(warehouse)
        expected_df = build_trip_facts(
            warehouse.silver_trips.read(), warehouse.units.gold.read()
        )
        assert_same_rows(warehouse.fact_trips.read(), expected_df)

    for name in REPORTS_ON_STORED_LAYERS:
        report = getattr(jobs, name)(spark, warehouse.root)
        layers = {
            file.split("/warehouse-")[1].split("/")[1] for file in report.inputFiles()
        }
        assert layers and layers <= {"silver", "gold"}
        assert_matches_sql(name, report, data_dirs["awkward"])


def test_live_fact_applies_late_extracts_only_to_new_trips(warehouse):
    main(["run", warehouse.root, "--live"])
    write_unit_extract(warehouse, "2024-04-15", {"00110": "Harbour Office,Coast,LEGAL"})
    warehouse.units.load()
    write_trip_file(warehouse, "2024-06-02", "straggler,2024-04-30 10:00:00,00110,1.00")
    pipeline.ingest_trips(warehouse)
    live = LiveTables(warehouse)
    live.update()

    date_filter = "event_date = '2024-04-30'"
    assert_same_rows(
        live.fact.fact.read().filter(date_filter).select("trip_uuid", "cost_center"),
        [("april", "SALES"), ("midnight", "SALES"), ("straggler", "LEGAL")],
    )
    assert live.daily_spend.totals.read().filter(
        date_filter
    ).first().fare_total == Decimal("31.00")
    load_metrics = live.load_monitor.metrics.read().select(
        "row_count", "new_trips", "late_rows"
    )
    assert_same_rows(load_metrics, [(7, 5, 1), (1, 1, 1)])
    assert live.unit_history.versions.read().count() == 8


def test_cli_compacts_and_rebuilds(warehouse, capsys):
    main(["run", warehouse.root])
    write_trip_file(warehouse, "2024-06-02", "straggler,2024-04-30 10:00:00,00110,1.00")
    main(["run", warehouse.root])
    main(["compact", warehouse.root])
    assert "daily_trips: 4 files became 3" in capsys.readouterr().out
    main(["compact", warehouse.root, "--whole"])
    assert "daily_trips: 3 files became 3" in capsys.readouterr().out
    assert warehouse.spark.read.parquet(warehouse.fact_trips.path).count() == 6

    warehouse.units.gold.replace(warehouse.units.gold.read().limit(0))
    main(["rebuild", warehouse.root])
    assert_same_rows(
        facts_of(warehouse).filter("trip_uuid != 'straggler'"), EXPECTED_FACTS
    )
    expected_df = build_trip_facts(
        warehouse.silver_trips.read(), warehouse.units.gold.read()
    )
    assert_same_rows(warehouse.fact_trips.read(), expected_df)


def test_cli_runs_individual_stages_and_repairs(warehouse, capsys):
    dimension_stages = ["load_snapshots", "clean_dimensions", "update_histories"]
    for stage in [
        "setup",
        *dimension_stages,
        "ingest_trips",
        "merge_trips",
        "update_fact",
    ]:
        main(["stage", stage, warehouse.root])
    assert_same_rows(facts_of(warehouse), EXPECTED_FACTS)

    gold = warehouse.units.gold
    duplicate_df = gold.read().filter("cost_center = 'SALES'")
    gold.append(duplicate_df.withColumn("sk_unit", duplicate_df.sk_unit + 100))
    with pytest.raises(ReconciliationError):
        update_fact(warehouse)
    main(["repair", warehouse.root])
    main(["tables", warehouse.root])
    assert "gold.dim_unit\t7\ngold.dim_unit_set_aside\t1\n" in capsys.readouterr().out

    main(["superseded", warehouse.root])
    folders = capsys.readouterr().out.splitlines()
    assert folders and all(folder.startswith(warehouse.root) for folder in folders)
    for folder in folders:
        shutil.rmtree(folder.removeprefix("file:"))
    assert run_pipeline(warehouse) == (5, 5, 1)
    assert_same_rows(facts_of(warehouse), EXPECTED_FACTS)


def test_previews_report_rows_next_run_inserts_and_ignores(spark, warehouse):
    assert jobs.ignored_unit_corrections(spark, warehouse.root).isEmpty()
    initial_preview = jobs.trip_load_preview(spark, warehouse.root).groupBy()
    assert (
        initial_preview.sum("new_trips", "orphan_trips").first()
        == run_pipeline(warehouse)[1:]
    )

    lines = [
        "june,2024-06-01 12:00:00,00220,41.00",
        "straggler,2024-04-30 10:00:00,0,1.00",
        ",,,",
    ]
    write_trip_file(
        warehouse, "2024-06-02", *lines, "pioneer,2024-06-02 10:00:00,00300,2.00"
    )
    write_unit_extract(warehouse, "2024-06-02", {"00300": "New Site,Plains,IT"})
    correction = "00120,Mill Lane,Valley,LEGAL,2024-05-01"
    write_landing_file(
        warehouse.units.landing, "fix.csv", ",".join(warehouse.units.fields), correction
    )

    preview = jobs.trip_load_preview(
        spark, warehouse.root, day("2024-06-01"), unloaded_only=True
    )
    assert_same_rows(preview.drop("source_file"), [(4, 1, 1, 2, 3, 1, 1)])
    ignored = jobs.ignored_unit_corrections(spark, warehouse.root)
    assert_same_rows(
        ignored.select("unit_code", "changed_columns"), [("00120", "cost_center")]
    )
    assert run_pipeline(warehouse) == (5 + 2, 5 + 2, 1 + 1)


def test_duplicate_silver_trip_fails_run_and_leaves_fact_unchanged(warehouse, tmp_path):
    anomalies = tmp_path / "anomalies.csv"
    anomalies.write_text(
        "anomaly_date,kind,remark\n2024-04-30,day_cut,\n2024-04-30,duplicates,\n"
    )
    validation_args = [
        "--anomalies",
        str(anomalies),
        "--first=2024-04-30",
        "--last=2024-05-02",
    ]
    with pytest.raises(SystemExit, match="2 rows where NOT passed"):
        main(["run", warehouse.root, *validation_args])
    failures_table = warehouse.table("control.acceptance_failures")
    initial_failures = [("no_orphans", "stray", 1), ("missing_file", "2024-05-02", 1)]
    assert_same_rows(failures_table.read(), initial_failures)
    with pytest.raises(SystemExit, match="1 rows"):
        fail_if_args = ["--fail-if", "outcome != 'confirmed'"]
        main(
            [
                "job",
                "anomaly_expectation_check",
                warehouse.root,
                *validation_args,
                *fail_if_args,
            ]
        )

    silver = warehouse.silver_trips
    other_date = F.lit(day("2024-06-01"))
    duplicate_df = (
        silver.read().filter("trip_uuid = 'may'").withColumn("event_date", other_date)
    )
    silver.append(duplicate_df.union(duplicate_df.replace("may", "unpublished")))
    with pytest.raises(ReconciliationError, match="may 2 times in silver"):
        update_fact(warehouse)
    assert_same_rows(facts_of(warehouse), EXPECTED_FACTS)
    with pytest.raises(SystemExit):
        main(["validate", warehouse.root])
    expected = [
        ("silver_unique", "may"),
        ("event_dates", "may"),
        ("event_dates", "unpublished"),
    ]
    expected += [("fact_complete", "unpublished"), ("no_orphans", "stray")]
    assert_same_rows(failures_table.read().drop("failures"), expected)


def test_rollback_recovers_from_failures_and_promotes_later_duplicate(warehouse):
    run_pipeline(warehouse)
    lineage_filter = "source_file NOT LIKE '%2024_06_01.csv'"
    for method in ("append", "replace_partitions", "remove_rows"):
        with fail_after(Table, method), pytest.raises(OSError):
            main(["withdraw", warehouse.root, lineage_filter])
    main(["withdraw", warehouse.root, lineage_filter])
    assert run_pipeline(warehouse) == (2, 2, 0)
    promoted_row = ("april", day("2024-06-01"), "FINANCE", "Mill Lane")
    assert_same_rows(facts_of(warehouse), [promoted_row, EXPECTED_FACTS[-1]])
    tables = (warehouse.bronze_trips, warehouse.table("bronze.withdrawn_trips"))
    assert [table.read().count() for table in tables] == [2, 5]


def test_cli_infers_types_of_new_columns(warehouse):
    write_landing_file(
        warehouse.trip_landing, "wider.csv", "trip_uuid,tip,project", "tipped,1.50,7"
    )
    main(["run", warehouse.root, "--infer-types", "project"])
    assert_same_rows(
        warehouse.silver_trips.read().select("tip", "project").dropna(), [(1.5, "7")]
    )


def test_cli_checks_planned_changes(warehouse, tmp_path):
    warehouse.units.load()
    plan = tmp_path / "plan.csv"
    plan.write_text(
        "unit_code,effective_date,attribute_name,new_value\n"
        "00110,2024-04-20,cost_center,IT\n"
        "00220,2024-05-31,region,Valley\n"
    )
    main(
        [
            "check-changes",
            warehouse.root,
            str(plan),
            "--fail-if",
            "outcome = 'not_found'",
        ]
    )
    with pytest.raises(SystemExit, match="1 rows"):
        main(
            [
                "check-changes",
                warehouse.root,
                str(plan),
                "--fail-if",
                "outcome != 'confirmed'",
            ]
        )


def test_cli_runs_job_with_options(spark, data_dirs, tmp_path):
    output = f"{tmp_path}/top"
    main(
        [
            "job",
            "top_riders_by_cost_center",
            data_dirs["small"],
            "--riders=1",
            "--output",
            output,
        ]
    )
    expected_df = jobs.top_riders_by_cost_center(spark, data_dirs["small"]).filter(
        "rider_rank = 1"
    )
    assert_same_rows(spark.read.parquet(output), expected_df)


def test_cli_exits_when_audit_rows_match_fail_if_condition(spark, data_dirs):
    fail_if_args = ["--fail-if", "NOT is_unique"]
    main(["job", "key_uniqueness_check", data_dirs["empty"], *fail_if_args])
    with pytest.raises(SystemExit, match="4 rows where NOT is_unique"):
        main(["job", "key_uniqueness_check", data_dirs["awkward"], *fail_if_args])


def test_cli_queries_warehouse_tables_with_sql(warehouse, frame, capsys):
    trips = frame(
        "trip_uuid string, event_date date", ("kept", None), ("lost", day("2024-05-01"))
    )
    warehouse.silver_trips.append(trips)
    warehouse.fact_trips.append(trips.filter("trip_uuid = 'kept'"))
    query = "FROM {silver.daily_trips} ANTI JOIN {gold.fact_trips} USING (trip_uuid) SELECT *"
    with pytest.raises(SystemExit, match="1 rows where true"):
        main(["sql", warehouse.root, query, "--fail-if", "true"])
    assert "lost" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no table at .*gold/facts"):
        main(["sql", warehouse.root, "SELECT * FROM {gold.facts}"])
    with pytest.raises(SystemExit, match="no layer 'platinum'"):
        main(["sql", warehouse.root, "SELECT * FROM {platinum.fact_trips}"])
