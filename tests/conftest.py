"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from starmart.operators import skew
from starmart.session import build_session
from starmart.sources.warehouse import Warehouse
from tests import awkward
from tests.support import HOT_KEY_ROWS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the directory of a sample large enough to test estimates and trained models."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.catalogue())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def hot_keys(monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", HOT_KEY_ROWS)


@pytest.fixture
def warehouse(spark):
    return Warehouse.for_run(spark, "test")


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
