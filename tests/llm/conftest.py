"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from tests.support import settings


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups and sorted runs span batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        yield
