"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import settings

from shelfcast.cluster import session_builder
from tests import shops

settings.register_profile("repeatable", derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"TEST_DATA_DIR must name the folder that holds {name}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    """Sample dataset with enough SKUs for a 104-feature model to be well determined."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write(
        tmp_path_factory.mktemp("awkward"), **shops.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory) -> str:
    return shops.write(tmp_path_factory.mktemp("tiny"), **shops.TINY_TABLES)


@pytest.fixture(scope="session")
def new_shop(tmp_path_factory) -> str:
    """Dataset in which every table except the SKU list is empty."""
    return shops.write(
        tmp_path_factory.mktemp("new"), submit_example=[("K1",), ("K2",)]
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    previous = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            previous.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
