"""Tests for the three-step workflow and the CLI."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from deskscope.operators.learning.forests import TICKET_MODELS
from deskscope.plans.definitions import load_sql_definition
from deskscope.plans.workflow.jobs import DATA_STEPS, StepFailedError, run_all_steps
from deskscope.sources.store import Store
from tests.support import query_tables, collect_rows, read_table_rows


def test_workflow_reuses_upstream_outputs_and_reruns_only_stale_steps(
    spark, awkward_dir, tmp_path, small_forests
):
    store = Store(spark, tmp_path)
    ticket_count = len(read_table_rows(awkward_dir, "helpdesk_tickets"))
    tables = query_tables(awkward_dir, load_sql_definition("etl_publish_tables"))
    expected_artifacts = [
        ("raw_export", 1, ticket_count),
        *[(table["table_name"], 2, table["row_count"]) for table in tables],
        *[(spec.name, 3, ticket_count) for spec in TICKET_MODELS],
    ]

    def run_workflow(data_dir: str = "no longer needed", **options) -> list[tuple]:
        return sorted(
            tuple(row.values())
            for row in collect_rows(
                run_all_steps(spark, data_dir, store.root, **options)
            )
        )

    def count_rebuilds() -> list[int]:
        return [
            len(store.superseded(name))
            for name in ("raw_export", "processed", "sla_model")
        ]

    assert run_workflow(awkward_dir, steps=[1]) == expected_artifacts[:1]
    assert run_workflow() == run_workflow() == sorted(expected_artifacts)
    assert count_rebuilds() == [0, 0, 0]
    assert run_workflow(steps=DATA_STEPS, rerun=True) == sorted(expected_artifacts)
    assert count_rebuilds() == [0, 1, 0]
    assert run_workflow() == sorted(expected_artifacts)
    assert count_rebuilds() == [0, 1, 1]


@pytest.mark.parametrize(
    ("steps", "missing"),
    [([1, 2], "helpdesk_tickets"), ([2, 3], "raw_export"), ([3], "processed")],
)
def test_workflow_fails_at_first_step_with_missing_input(
    spark, tmp_path, steps, missing
):
    with pytest.raises(StepFailedError, match=f"Step {steps[0]} .*{missing}"):
        run_all_steps(spark, str(tmp_path), str(tmp_path), steps)
