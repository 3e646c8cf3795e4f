"""Shared fixtures for the local Spark session and test directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from firmlake.plans.dataset import STORED_FILES
from firmlake.session import build_session
from firmlake.sources.landing import (
    API_PAGES,
    ENTITY_DUMP,
    FX_FILES,
    ISSUER_QUOTES,
    RESPONSES,
    Landing,
)
from firmlake.store.store import Store
from tests.made_up import land

# Each example runs a Spark job, so property tests use a few large examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The jobs are too short for the JVM's optimizing compiler to pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset with daylight saving to catch time zone dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a single-bucket store, which minimizes the number of steps per job."""
    return Store(spark, str(tmp_path / "store"), buckets=1)


@pytest.fixture
def bucketed(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), buckets=16)


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    """Return a landing zone backed by the test's temporary directory."""
    return Landing(spark, str(tmp_path))


@pytest.fixture
def spark_conf(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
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
def empty_data(spark, tmp_path_factory) -> Path:
    """Create a data directory in which every table exists but is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in (
        ENTITY_DUMP,
        RESPONSES,
        API_PAGES,
        FX_FILES,
        ISSUER_QUOTES,
        *STORED_FILES,
    ):
        land(data_dir, table, [], STORED_FILES.get(table))
    return data_dir


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects a failure just before a merge into the given table."""

    @contextmanager
    def fail_before_merge(
        target_table, error=KeyboardInterrupt, expected_error=KeyboardInterrupt
    ):
        original_merge = Store.merge

        def merge_or_raise(store, table, *args, **kwargs):
            if table is target_table:
                raise error("stopped by the test")
            return original_merge(store, table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            expected_error, match="by the test"
        ):
            patch.setattr(Store, "merge", merge_or_raise)
            yield

    return fail_before_merge
