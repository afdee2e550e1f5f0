"""Shared fixtures for the local Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortlens.operators.ordered import HOT_GROUP_ROWS_SETTING
from cohortlens.session import build_session
from tests import school

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Start in a temp directory so that, as on a cluster, workers cannot import the local library.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shared_tables() -> Callable[[str], str]:
    """Return a function mapping a scale factor, such as "sf0.01", to its test data folder."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale_factor: str(root / scale_factor)


@pytest.fixture(scope="session")
def odd_school(tmp_path_factory) -> str:
    """Write the small edge-case dataset from `tests.school` and return its folder."""
    return school.write(
        school.generate_edge_case_tables(), tmp_path_factory.mktemp("school")
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def everything_hot(configure) -> None:
    """Lower the hot-group threshold so that small inputs exercise the skew-handling code paths."""
    configure({HOT_GROUP_ROWS_SETTING: 4})
