"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from itertools import takewhile

import pytest

from fleetlens import filesystem
from fleetlens.session import build_session
from fleetlens.sinks.tables import VersionedTable
from fleetlens.sources.tables import SCHEMAS
from tests import awkward
from tests.support import write_tables

# Simulate large inputs: disable broadcast joins and partition coalescing, and split skewed partitions.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200",
}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward,sf0.01",
        help="data sets to check every job on: awkward, empty, or folders in TEST_DATA_DIR",
    )
    parser.addoption(
        "--split-eagerly",
        action="store_true",
        help="plan every test as if its data were large",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("datasets").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    """Create a SparkSession in a DST time zone to catch results that depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        **(FORCE_SHUFFLE_CONF if pytestconfig.getoption("split_eagerly") else {}),
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def table(spark, out):
    """Return a function that opens a versioned table in the output directory by name."""
    return lambda name: VersionedTable(spark, str(out / name))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def split_eagerly(configure):
    configure(FORCE_SHUFFLE_CONF)


@pytest.fixture
def plans_run(spark, configure):
    """Return a function that calls ``action`` and captures the physical plan of each query it runs."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = status_store.executionsList().reverseIterator()
        while newest_first.hasNext():
            yield newest_first.next()

    def capture_plans(action):
        last_execution_id = next(
            (query.executionId() for query in iter_executions()), -1
        )
        action()
        new_executions = takewhile(
            lambda query: query.executionId() > last_execution_id, iter_executions()
        )
        return [query.physicalPlanDescription() for query in new_executions][::-1]

    return capture_plans


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a function that injects a one-time failure into the next publish of a matching path."""
    original_create_file = filesystem.create_file

    def inject_failure(path_substring):
        def failing_create_file(spark, path, text=""):
            if path_substring in path and path.endswith("_PUBLISHED"):
                monkeypatch.setattr(filesystem, "create_file", original_create_file)
                raise OSError("simulated crash")
            original_create_file(spark, path, text)

        monkeypatch.setattr(filesystem, "create_file", failing_create_file)
        return pytest.raises(Exception, match="simulated crash")

    return inject_failure


@pytest.fixture(scope="session")
def evaluate(spark):
    """Return a function that evaluates a column expression on each input value."""

    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression(df["value"])).collect()]

    return evaluate_expression


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_input_tables(tmp_path_factory.mktemp("awkward"))


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def locate(spark, awkward_dir, tmp_path_factory):
    """Return a function that resolves a dataset name to its directory."""
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )
    generated_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    return lambda name: generated_dirs.get(name) or _get_sample_path(name)
