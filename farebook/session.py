"""SparkSession defaults tuned for the library's jobs. Any other session also works."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Adaptive query execution splits skewed join keys and skewed date partitions on write.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Listing a year or two of date partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # File arrival times are stored without a time zone, so all runs should use the same one.
    "spark.sql.session.timeZone": "UTC",
    # The pipeline runs many short queries with the same plan shapes, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each stream gets its own class loader and recompiles the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("farebook").config(map=config).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in argument order.

    Exceptions are raised only after all actions have finished, so none is left running.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
