"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections import Counter
from pathlib import Path

import pytest

from recallkit.plans.load import Zones
from recallkit.session import build_session
from recallkit.storage.zone import Change, Zone
from tests.support.folders import write_edge_case_folder, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Prevent tasks from importing from the working directory, since executors may not have the package installed.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # A time zone with daylight saving, far from both UTC and Korea, exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def zone(spark, tmp_path) -> Zone:
    return Zone(spark, str(tmp_path / "zone"))


@pytest.fixture
def zones(spark, tmp_path) -> Zones:
    return Zones(
        Zone(spark, str(tmp_path / "raw")), Zone(spark, str(tmp_path / "analysis"))
    )


@pytest.fixture
def rows_read(monkeypatch):
    """Return a function that starts counting the rows read through `Change.read`, per table."""

    def start_counting() -> Counter:
        counts, original_read = Counter(), Change.read

        def read_spy(change, name, parts=None):
            counts[name] += original_read(change, name, parts).count()
            return original_read(change, name, parts)

        monkeypatch.setattr(Change, "read", read_spy)
        return counts

    return start_counting


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for a single test."""
    original_conf = {}

    def set_conf(**overrides):
        for name, value in overrides.items():
            key = name.replace("_", ".")
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are shuffled like large ones."""
    settings(
        spark_sql_adaptive_coalescePartitions_enabled="false",
        spark_sql_autoBroadcastJoinThreshold="-1",
    )
