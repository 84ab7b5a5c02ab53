"""Shared fixtures for the Spark session and test extracts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from chartloom.runtime.session import local_session
from chartloom.sources.extract import Extract
from chartloom.sources.warehouse import Warehouse
from tests.odd_extract import generate_edge_case_tables
from tests.support import write_extract


def pytest_addoption(parser):
    parser.addoption(
        "--thorough", action="store_true", help="also run the tests marked thorough"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough", default=False):
        config.hook.pytest_deselected(
            items=[item for item in items if "thorough" in item.keywords]
        )
        items[:] = [item for item in items if "thorough" not in item.keywords]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[8,2]",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Tests run thousands of tiny stages, which are fastest with the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(8, "6g", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample extracts", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def odd_extract(spark, odd_source) -> Extract:
    return Extract.at(spark, odd_source)


@pytest.fixture
def source_of(tmp_path_factory):
    """Provide a factory that writes an extract and returns its path. Omitted tables are empty."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("extract"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table plans by disabling auto broadcast joins and AQE partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def as_if_skewed(as_if_large, monkeypatch):
    """Also simulate skew: a subset of a small extract's patients, visits and bills are hot keys."""
    monkeypatch.setattr("chartloom.operators.hot_keys.SAMPLED_SHARE", 1.0)
    monkeypatch.setattr("chartloom.operators.hot_keys.HOT_KEY_ROWS", 4)
