"""Write trip records partitioned by date, with minimal shuffling.

Most records have no duplicates, and most of a load is contiguous and belongs to a single date.
Both properties are checked against the data. Records that satisfy them skip the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.model import TRIP_KEY
from farebook.operators.merge import insert_new, classify_batch
from farebook.operators.sieve import KeySieve, is_large
from farebook.operators.trips import first_copies, with_event_date
from farebook.sources.table import Table

# Minimum average number of rows per output file for records to be written without a shuffle.
IN_PLACE_FROM_ROWS = 5_000


def insert_trips(records: DataFrame, silver: Table, record_count: int) -> None:
    """Insert the earliest record of each trip that is not yet in ``silver``.

    ``record_count`` is an upper bound on the number of records with a trip id. If the job fails
    between the two writes, repeating the call inserts the missing rows.
    """
    if not is_large(record_count):
        insert_new(first_copies(records), silver, TRIP_KEY, record_count, raw=records)
        return
    batch = classify_batch(
        records.dropna(subset=TRIP_KEY), silver, TRIP_KEY, record_count
    )
    colocated, scattered = _split_by_locality(batch.clear)
    to_shuffle = first_copies(batch.contested).unionByName(scattered)
    insert_new(to_shuffle, silver, TRIP_KEY, narrow=batch.narrow)
    silver.append(colocated, arranged=True)


def replace_trips(
    records: DataFrame, table: Table, deduplicate: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite a table with deduplicated trip records.

    Like ``first_copies``, ``deduplicate`` must add ``event_date``, keep records that have no
    duplicates, and drop records without a trip id.
    """
    if not is_large(records.count()):
        table.replace(deduplicate(records))
        return
    keyed = records.dropna(subset=TRIP_KEY)
    duplicate_filter = KeySieve.of_repeats(keyed, TRIP_KEY)
    colocated, scattered = _split_by_locality(duplicate_filter.passed(keyed))
    to_shuffle = deduplicate(duplicate_filter.caught(keyed)).unionByName(scattered)
    table.replace(colocated.unionByName(table.gathered(to_shuffle)), arranged=True)


def _split_by_locality(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``event_date`` and split the records into (colocated, scattered).

    Records are colocated if their (load date, event date) group averages at least
    ``IN_PLACE_FROM_ROWS`` rows across the Spark partitions that contain it.
    """
    trips = with_event_date(records).withColumn("_loaded", F.to_date("ingested_at"))
    keys = ["_loaded", "event_date"]
    per_task = trips.select(*keys, F.spark_partition_id().alias("_task")).groupBy(
        *keys, "_task"
    )
    sizes = per_task.count().groupBy(*keys).agg(F.avg("count").alias("rows"))
    large_groups = KeySieve.of_keys(
        sizes.filter(F.col("rows") >= IN_PLACE_FROM_ROWS), keys
    )
    return large_groups.caught(trips).drop("_loaded"), large_groups.passed(trips).drop(
        "_loaded"
    )
