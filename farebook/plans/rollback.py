"""Roll back incorrectly loaded trip records from all layers, using their lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.dates import is_in_dates
from farebook.model import TRIP_KEY
from farebook.operators.days import get_distinct_days
from farebook.operators.joins import splittable_join
from farebook.operators.merge import find_new_rows_null_safe
from farebook.operators.sieve import KeySieve
from farebook.operators.trips import first_copies, build_trip_facts, with_unit_version
from farebook.plans.fact import build_partitioned_facts
from farebook.plans.reconciliation import require_same_trips
from farebook.plans.warehouse import Warehouse
from farebook.sources.scratch import materialize


def roll_back_trips(warehouse: Warehouse, condition: Column) -> DataFrame:
    """Restore bronze, silver and the fact table as if the matching records were never ingested.

    ``condition`` is a predicate on ``ingested_at`` or ``source_file``. Matching records move to
    ``bronze.withdrawn_trips``, and each affected trip falls back to its earliest remaining record.
    Only affected partitions and files are rewritten. Downstream tables are updated before their
    sources, so an interrupted rollback can be resumed by repeating the call.

    Returns one row per removed or replaced trip, with its old and new values.
    """
    bronze = warehouse.bronze_trips
    silver = warehouse.silver_trips
    fact = warehouse.fact_trips
    is_withdrawn = condition.eqNullSafe(True)
    quarantine = warehouse.table("bronze.withdrawn_trips")
    quarantine.append(
        find_new_rows_null_safe(
            bronze.read().filter(condition), quarantine, ["record_id"]
        )
    )

    removed = materialize(silver.read().filter(condition))
    candidates = KeySieve.of_keys(removed, TRIP_KEY).caught(
        bronze.read().filter(~is_withdrawn)
    )
    replacements = materialize(
        first_copies(splittable_join(candidates, removed, TRIP_KEY, "left_semi"))
    )
    retained = silver.read().filter(~is_withdrawn)
    trips = retained.unionByName(
        silver.gathered(replacements), allowMissingColumns=True
    )
    versions = warehouse.units.gold.read()
    old = build_trip_facts(removed, versions)
    new = build_trip_facts(replacements, versions)

    days = get_distinct_days(old.subtract(new).union(new.subtract(old)), "event_date")
    facts = build_partitioned_facts(
        trips.filter(is_in_dates("event_date", days)), versions
    )
    fact.replace_partitions(facts, days, arranged=True)
    days = get_distinct_days(
        removed.select("event_date").union(replacements.select("event_date")),
        "event_date",
    )
    silver.replace_partitions(
        trips.filter(is_in_dates("event_date", days)), days, arranged=True
    )
    for table in (warehouse.keyless_trips, bronze):
        if table.exists():
            table.remove_rows(condition)
    require_same_trips(silver.read(), fact.read())

    def select_trip_state(df: DataFrame, alias: str) -> DataFrame:
        enriched = with_unit_version(df, versions, ["cost_center"])
        return enriched.select(*TRIP_KEY, F.struct(*audit_cols).alias(alias))

    audit_cols = ("record_id", "event_date", "cost_center", "fare_value")
    return materialize(
        select_trip_state(removed, "old")
        .join(select_trip_state(replacements, "new"), list(TRIP_KEY), "left")
        .selectExpr(
            *TRIP_KEY,
            "if(new IS NULL, 'removed', 'replaced') AS rollback_action",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in audit_cols
                for side in ("old", "new")
            ),
        )
    )
