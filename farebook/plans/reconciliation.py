"""Reconciliation checks that no trips or fares are lost or duplicated in the fact table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.money import as_money, money_total
from farebook.model import TRIP_KEY
from farebook.operators.audits import find_duplicate_keys, count_row_differences
from farebook.operators.sieve import find_duplicate_candidates
from farebook.session import run_concurrently

logger = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when the fact table does not have exactly one row per silver trip."""


class FactCounts(NamedTuple):
    """Row counts from fact reconciliation. Orphans are facts without a unit version."""

    silver_trips: int
    facts: int
    orphan_facts: int


def doubled_trips(trips: DataFrame, facts: DataFrame) -> DataFrame:
    """Return duplicate trip ids per ``layer`` ('silver' or 'fact'), with counts in ``copies``."""
    ids = trips.select(F.lit("silver").alias("layer"), *TRIP_KEY)
    ids = ids.union(facts.select(F.lit("fact"), *TRIP_KEY))
    return find_duplicate_keys(
        find_duplicate_candidates(ids, ids.columns, trips.count()), ids.columns
    )


def require_unique_trips(trips: DataFrame, facts: DataFrame) -> None:
    """Raise if either layer has duplicate trip ids, listing a few examples."""
    examples = doubled_trips(trips, facts).orderBy(F.desc("layer"), *TRIP_KEY).take(3)
    if examples:
        details = ", ".join(
            f"{trip_id} {count} times in {layer}" for layer, trip_id, count in examples
        )
        raise ReconciliationError(f"trips are doubled, such as {details}")


def require_same_trips(trips: DataFrame, facts: DataFrame) -> None:
    """Raise unless silver and the fact table contain the same trip ids, without duplicates."""
    require_unique_trips(trips, facts)
    diff = count_row_differences(
        trips.select(*TRIP_KEY), facts.select(*TRIP_KEY)
    ).first()
    if diff.only_first or diff.only_second:
        raise ReconciliationError(
            f"{diff.only_first} trips lack a fact, and {diff.only_second} facts lack a trip"
        )


def reconcile(trips: DataFrame, facts: DataFrame) -> FactCounts:
    """Count facts and orphans, and raise if the fact and silver row counts differ."""
    fact_stats = facts.agg(F.count("*"), F.count_if(F.isnull("sk_unit")))
    trip_count, fact_counts = run_concurrently(
        trips.sparkSession, trips.count, fact_stats.first
    )
    counts = FactCounts(trip_count, *fact_counts)
    if counts.facts != counts.silver_trips:
        raise ReconciliationError(
            f"{counts.silver_trips} trips gave {counts.facts} facts"
        )
    level = logging.WARNING if counts.orphan_facts else logging.INFO
    logger.log(
        level, "%d facts, %d without a unit version", counts.facts, counts.orphan_facts
    )
    return counts


def reconcile_layer_totals(
    bronze: DataFrame, trips: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return a one-row summary of row counts and fare totals across the layers.

    ``passed`` is true if the silver and fact totals match and there are no orphan facts.
    """
    fare = as_money(F.col("fare_value"))
    is_orphan = F.isnull("sk_unit")
    layer_totals = {
        "bronze": bronze.agg(
            F.count("*").alias("rows"), F.count("trip_uuid").alias("keyed")
        ),
        "silver": trips.agg(
            F.count("*").alias("rows"), money_total(fare).alias("fare")
        ),
        "fact": facts.agg(
            F.count("*").alias("rows"),
            money_total(fare).alias("fare"),
            F.count_if(is_orphan).alias("orphans"),
            money_total(F.when(is_orphan, fare)).alias("orphan_fare"),
        ),
    }
    subqueries = {
        name: df.select(F.struct("*")).scalar() for name, df in layer_totals.items()
    }
    return (
        bronze.sparkSession.range(1, numPartitions=1)
        .withColumns(subqueries)
        .selectExpr(
            "bronze.rows AS bronze_rows",
            "bronze.rows - bronze.keyed AS keyless_rows",
            "bronze.keyed - silver.rows AS dropped_copies",
            "silver.rows AS silver_trips",
            "fact.rows AS fact_rows",
            "fact.orphans AS orphan_facts",
            "silver.fare AS silver_fare",
            "fact.fare AS fact_fare",
            "fact.orphan_fare",
            "silver.rows = fact.rows AND silver.fare <=> fact.fare AND fact.orphans = 0 AS passed",
        )
    )
