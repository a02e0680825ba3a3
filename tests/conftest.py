"""Shared fixtures: a local SparkSession, the sample stores, and a small test site for running jobs."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_store import write_store
from tests.site import Site


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a non-UTC time zone to catch time zone dependencies. Failed tasks are retried once."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_stores() -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return folder


@pytest.fixture(scope="session")
def small_store(sample_stores: str) -> str:
    return f"{sample_stores}/sf0.001"


@pytest.fixture(scope="session")
def medium_store(sample_stores: str) -> str:
    return f"{sample_stores}/sf0.01"


@pytest.fixture(scope="session")
def large_store(sample_stores: str) -> str:
    return f"{sample_stores}/sf0.1"


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory: pytest.TempPathFactory, small_store: str) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_store(folder, like=Path(small_store))
    return str(folder)


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory: pytest.TempPathFactory, small_store: str) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_store(folder, like=Path(small_store), empty=True)
    return str(folder)


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> Site:
    return Site(spark, tmp_path)
