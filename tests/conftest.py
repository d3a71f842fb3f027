"""Shared fixtures for the Spark session, sample datasets and forcing large-scale code paths."""

import os
from pathlib import Path

import pytest

from riskloom.session import build_session
from tests import tables
from tests.comparing import force_large_scale_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "6g",
        # The suite runs hundreds of queries too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to catch results that depend on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", options)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    edge_case_tables = tables.make_edge_case_tables()
    empty_inputs = dict.fromkeys(edge_case_tables, []) | {
        "saved_trees": edge_case_tables["saved_trees"]
    }
    return tables.write_tables(tmp_path_factory.mktemp("empty"), **empty_inputs)


@pytest.fixture
def cramped(monkeypatch):
    force_large_scale_paths(monkeypatch)
