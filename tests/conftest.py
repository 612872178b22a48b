"""Shared fixtures: a local SparkSession and directories of sample, edge-case and empty tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from deskscope.operators.learning import forests
from deskscope.session import build_session
from deskscope.sources.schemas import TABLE_SCHEMAS
from tests.awkward_tables import awkward_rows
from tests.support import add_table_file, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time-zone-dependent behavior."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def small_forests(monkeypatch):
    """Use small random forests in tests that do not depend on model quality."""
    monkeypatch.setitem(forests.FOREST_PARAMS, "numTrees", 3)
    monkeypatch.setitem(forests.FOREST_PARAMS, "maxDepth", 3)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, preferring the variant with extra nulls and duplicates if it exists."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables' sf0.01.",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(root / "odd" if (root / "odd").is_dir() else root / "sf0.01")


def _write_tables(output_dir: Path, row_factory) -> str:
    for table_name in TABLE_SCHEMAS:
        add_table_file(output_dir, table_name, row_factory(table_name))
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty"), lambda _table_name: [])


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
