"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from farebook.session import build_session
from farebook.sources.inputs import create_small_dataframe
from farebook.sources.table import Table
from tests.awkward_data import make_edge_case_tables
from tests.support import write_inputs

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--also-compare-on",
        action="append",
        default=[],
        metavar="FOLDER",
        help="a further data folder on which to compare the jobs with their SQL",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            # Thousands of tiny queries run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-Djdk.lang.Process.launchMechanism=vfork"
            ),
            # The default manager spawns several processes for each local file rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            # Checksum files would double the number of small files that the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            # This time zone has a DST gap on one of the dates in the edge-case data.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for Table handles in the test's temporary directory."""
    return lambda name="table", partition_by=None: Table(
        spark, f"{tmp_path}/{name}", partition_by
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dirs(pytestconfig, tmp_path_factory):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    # Prefer the sample with added nulls and duplicates, if present, as it is the stricter test.
    odd_dir = (
        data_root / "odd" if (data_root / "odd").is_dir() else data_root / "sf0.01"
    )
    return {
        "small": str(data_root / "sf0.001"),
        "sample": str(data_root / "sf0.01"),
        "odd": str(odd_dir),
        "large": str(data_root / "sf0.1"),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), {}),
        **{
            data_dir: data_dir for data_dir in pytestconfig.getoption("also_compare_on")
        },
    }
