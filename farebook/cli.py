"""The command line: run the pipeline, maintain or query a warehouse, or run one job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook import jobs
from farebook.model import FIRST_FILE_DAY, LAST_FILE_DAY
from farebook.operators.layout import compact, compact_fragmented_days
from farebook.plans import pipeline
from farebook.plans.acceptance import validate
from farebook.plans.live import LiveTables
from farebook.plans.rollback import roll_back_trips
from farebook.plans.warehouse import Warehouse
from farebook.session import build_session
from farebook.sources.scratch import materialize, scratch_scope
from farebook.streaming.ingest import Inference

# How to read a job option from text, by the type of the job's parameter.
_OPTION_PARSERS = {date: date.fromisoformat, int: int, float: float, str | None: str}

_STAGES = (
    Warehouse.setup,
    pipeline.ingest_trips,
    pipeline.load_snapshots,
    pipeline.merge_trips,
    pipeline.clean_dimensions,
    pipeline.update_histories,
    pipeline.update_fact,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out the command in ``arguments``, which default to those of the process."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farebook").setLevel(logging.INFO)
    spark = build_session()
    command = options.pop("command")
    target = Warehouse(spark, options.pop("root")) if "root" in options else spark
    try:
        with scratch_scope(spark):
            command(target, **options)
    except FileNotFoundError as missing:
        raise SystemExit(f"farebook: {missing}") from missing


def _run(
    warehouse: Warehouse,
    live: bool,
    infer_types: list[str] | None,
    checked: bool,
    **checks,
) -> None:
    """Load the files under ROOT/landing/trips and ROOT/landing/units, and update all layers."""
    inference = None if infer_types is None else Inference(infer_types)
    counts = pipeline.run_pipeline(warehouse, inference)
    if live:
        LiveTables(warehouse).update()
    print(f"{counts.facts} facts, {counts.orphan_facts} without a unit version")
    if checked or checks["anomalies"]:
        _validate(warehouse, **checks)


def _validate(
    warehouse: Warehouse, anomalies: str | None, first: date, last: date
) -> None:
    """Check the stored tables and any expected anomalies, and fail unless all checks pass."""
    _output_result(
        validate(warehouse, anomalies, first, last), "validate", None, "NOT passed"
    )


def _withdraw(
    warehouse: Warehouse, lineage: str, output: str | None, fail_if: str | None
) -> None:
    """Take wrongly loaded trip records out of bronze, silver and the fact."""
    _output_result(
        roll_back_trips(warehouse, F.expr(lineage)), "withdraw", output, fail_if
    )


def _rebuild(warehouse: Warehouse) -> None:
    """Reset the ledger for each dimension, rebuild it from silver and update the fact."""
    for feed in warehouse.feeds.values():
        if feed.silver.exists():
            feed.history.rebuild(feed.silver.read())
    pipeline.update_fact(warehouse)


def _repair(warehouse: Warehouse) -> None:
    """Mend the overlaps, gaps and flags of each stored dimension, and update the fact."""
    for feed in warehouse.feeds.values():
        if feed.gold.exists():
            name = feed.dimension.source.replace("silver.", "gold.")
            touched = feed.history.repair(warehouse.table(f"{name}_set_aside"))
            print(f"{feed.gold.path}: {touched} versions mended or set aside")
    pipeline.update_fact(warehouse)


def _compact(warehouse: Warehouse, whole: bool) -> None:
    """Merge the files of fragmented days in the tables partitioned by day, clustering by unit."""
    live = LiveTables(warehouse)
    live_tables = (live.fact.fact, live.daily_spend.counted, live.daily_spend.totals)
    in_use = [table for table in live_tables if table.exists()]
    rewrite = compact if whole else compact_fragmented_days
    for table in (warehouse.silver_trips, warehouse.fact_trips, *in_use):
        columns = table.schema.names
        days = rewrite(
            table, [name for name in ("unit_code", "trip_uuid") if name in columns]
        )
        before = sum(day.before for day in days)
        after = sum(day.after for day in days)
        print(f"{table.path}: {before} files became {after}")


def _tables(warehouse: Warehouse) -> None:
    """List the stored tables with their numbers of rows."""
    for name, table in warehouse.tables().items():
        print(f"{name}\t{table.read().count()}")


def _superseded(warehouse: Warehouse) -> None:
    """List the folders with replaced files, which no table needs any more."""
    for table in warehouse.tables().values():
        for folder in table.superseded():
            print(folder)


def _check_changes(
    warehouse: Warehouse, plan: str, output: str | None, fail_if: str | None
) -> None:
    """Compare the changes in the unit extracts with those planned in a CSV file."""
    outcomes = jobs.unit_change_expectation_check(warehouse.spark, warehouse.root, plan)
    _output_result(outcomes, "check-changes", output, fail_if)


def _sql(
    warehouse: Warehouse, statement: str, output: str | None, fail_if: str | None
) -> None:
    """Query the warehouse with Spark SQL, naming its tables like {gold.fact_trips}."""
    _output_result(warehouse.sql(statement), "query", output, fail_if)


def _job(
    spark: SparkSession,
    job: Callable,
    output: str | None,
    fail_if: str | None,
    **arguments,
) -> None:
    _output_result(job(spark, **arguments), job.__name__, output, fail_if)


def _output_result(
    result: DataFrame, label: str, output: str | None, fail_if: str | None
) -> None:
    if fail_if:
        result = materialize(result)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
    if fail_if and (offending := result.filter(fail_if).count()):
        raise SystemExit(f"{label}: {offending} rows where {fail_if}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farebook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def on_warehouse(
        name: str, command: Callable, group=commands
    ) -> argparse.ArgumentParser:
        options = group.add_parser(name, **_described(command))
        options.set_defaults(command=command)
        options.add_argument("root", metavar="ROOT", help="the folder of the warehouse")
        return options

    run = on_warehouse("run", _run)
    run.add_argument("--live", action="store_true", help="update the live tables too")
    run.add_argument(
        "--infer-types",
        nargs="*",
        metavar="TEXT_COLUMN",
        help="infer the types of new trip columns, except for those named",
    )
    run.add_argument(
        "--validate", dest="checked", action="store_true", help="end with all checks"
    )
    _add_validation_options(run)
    _add_validation_options(on_warehouse("validate", _validate))
    withdrawal = on_warehouse("withdraw", _withdraw)
    withdrawal.add_argument(
        "lineage", metavar="CONDITION", help="on ingested_at or source_file"
    )
    _add_result_options(withdrawal)
    stage_parser = commands.add_parser(
        "stage", help="Run one stage of the pipeline on its own."
    )
    stages = stage_parser.add_subparsers(required=True, metavar="STAGE")
    for stage in _STAGES:
        on_warehouse(stage.__name__, stage, stages)
    on_warehouse("rebuild", _rebuild)
    on_warehouse("repair", _repair)
    compaction = on_warehouse("compact", _compact)
    compaction.add_argument("--whole", action="store_true", help="rewrite all days")
    on_warehouse("tables", _tables)
    on_warehouse("superseded", _superseded)
    check = on_warehouse("check-changes", _check_changes)
    check.add_argument("plan", metavar="PLAN", help="a CSV file of planned changes")
    _add_result_options(check)
    sql = on_warehouse("sql", _sql)
    sql.add_argument("statement", metavar="STATEMENT")
    _add_result_options(sql)

    job_parser = commands.add_parser(
        "job", help="Run one job on a data folder or a warehouse."
    )
    choices = job_parser.add_subparsers(required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        _add_job_options(choices.add_parser(name, **_described(job)), job)
    return parser


def _described(function: Callable) -> dict[str, str]:
    description = inspect.getdoc(function)
    return {
        "help": description.splitlines()[0].replace("%", "%%"),
        "description": description,
    }


def _add_validation_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--anomalies", metavar="PATH", help="the expected ones, in Parquet or CSV"
    )
    for name, default in (("first", FIRST_FILE_DAY), ("last", LAST_FILE_DAY)):
        described = f"the {name} day on which a trip file was due; default: %(default)s"
        options.add_argument(
            f"--{name}", type=date.fromisoformat, default=default, help=described
        )


def _add_result_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    options.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="exit with an error if this SQL holds for any row",
    )


def _add_job_options(options: argparse.ArgumentParser, job: Callable) -> None:
    options.set_defaults(command=_job, job=job)
    options.add_argument(
        "data_dir", metavar="DATA", help="a data folder or a warehouse"
    )
    _add_result_options(options)
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if parameter.annotation is bool:
            options.add_argument(flag, action="store_true")
        elif parameter.annotation in _OPTION_PARSERS:
            options.add_argument(
                flag,
                type=_OPTION_PARSERS[parameter.annotation],
                default=parameter.default,
                help="default: %(default)s",
            )
