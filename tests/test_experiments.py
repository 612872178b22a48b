"""Test the change log merge against a sequential replay, plus experiment registry exports and comparisons."""

from __future__ import annotations

import json
from copy import deepcopy

import pytest

from deskscope.operators.registry_changes import STATUSES
from deskscope.plans.experiments import jobs
from deskscope.plans.experiments.merging import EXPERIMENTS, MERGED_REGISTRY, REJECTED
from deskscope.sources.store import Store
from tests.awkward_tables import START, awkward_rows
from tests.support import (
    add_table_file,
    assert_keyed_rows,
    collect_by_key,
    collect_rows,
    read_stored_rows,
    read_table_rows,
)


def _parse_json_object(text: str | None) -> dict | None:
    try:
        parsed = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _replay_changes(data_dir: str) -> tuple[dict, dict]:
    """Replay the change log in order and return the non-deleted experiments and rejection reasons by change ID."""
    registry = {
        row["experiment_id"]: row | {"changes_applied": 0}
        for row in read_table_rows(data_dir, "experiments")
    }
    current_state, rejected = deepcopy(registry), {}
    for change in sorted(
        read_table_rows(data_dir, "experiment_changes"),
        key=lambda row: row["change_id"],
    ):
        row, kind, payload = (
            current_state.get(change["experiment_id"]),
            change["kind"],
            _parse_json_object(change["payload"]),
        )
        if row is None:
            was_registered = change["experiment_id"] in registry
            rejected[change["change_id"]] = (
                "already_deleted" if was_registered else "unknown_experiment"
            )
            continue
        if kind == "delete":
            del current_state[change["experiment_id"]]
        elif kind == "status" and payload and payload.get("status") in STATUSES:
            row["status"] = payload["status"]
        elif kind == "note" and payload and isinstance(payload.get("note_text"), str):
            note_type = (
                payload["note_type"]
                if isinstance(payload.get("note_type"), str)
                else "general"
            )
            note = {
                "note_text": payload["note_text"],
                "note_type": note_type,
                "noted_at": change["changed_at"],
            }
            row["notes"] = [*(row["notes"] or []), note]
        elif kind == "params" and payload is not None:
            params = (_parse_json_object(row["params"]) or {}) | payload
            row["params"] = json.dumps(
                params, ensure_ascii=False, sort_keys=True, separators=(",", ":")
            )
        else:
            is_known_kind = kind in ("status", "note", "params")
            rejected[change["change_id"]] = (
                "unusable_payload" if is_known_kind else "unknown_kind"
            )
            continue
        row["changes_applied"] += 1
        row["updated_at"] = max(row["updated_at"], change["changed_at"])
    return current_state, rejected


def _assert_store_matches_replay(store: Store, data_dir: str) -> None:
    expected_rows, expected_reasons = _replay_changes(data_dir)
    stored_rows = read_stored_rows(store, MERGED_REGISTRY, EXPERIMENTS)
    assert (
        len(stored_rows) == len(expected_rows)
        and {row["experiment_id"]: row for row in stored_rows} == expected_rows
    )
    reasons = [
        (row["change_id"], row["reason"])
        for row in read_stored_rows(store, MERGED_REGISTRY, REJECTED)
    ]
    assert sorted(reasons) == sorted(expected_reasons.items())


def test_merge_matches_change_log_replay(spark, data_dir, tmp_path):
    merged = collect_by_key(
        jobs.experiment_registry_merge(spark, data_dir, str(tmp_path)), "experiment_id"
    )
    assert merged.keys() == _replay_changes(data_dir)[0].keys()
    _assert_store_matches_replay(Store(spark, tmp_path), data_dir)


def test_incremental_merge_and_rerun_apply_each_change_exactly_once(
    spark, tmp_path, as_if_large
):
    data_dir = add_table_file(tmp_path, "experiments", awkward_rows("experiments"))
    store = Store(spark, tmp_path / "output")
    change_log = sorted(
        awkward_rows("experiment_changes"), key=lambda row: row["change_id"]
    )
    for batch in (change_log[:150], change_log[150:], []):
        jobs.experiment_registry_merge(
            spark, add_table_file(tmp_path, "experiment_changes", batch), store.root
        )
    _assert_store_matches_replay(store, data_dir)


def test_export_preserves_parameter_types_and_malformed_json(
    spark, awkward_dir, tmp_path
):
    jobs.experiment_export(spark, awkward_dir, str(tmp_path))
    records, history = (
        [
            json.loads(line)
            for part in tmp_path.glob(f"*/*/{table}/part-*")
            for line in part.read_text().splitlines()
        ]
        for table in ("experiments", "metric_history")
    )
    expected = {
        row["experiment_id"]: (_parse_json_object(row["params"]), row["params"])
        for row in awkward_rows("experiments")
    }
    assert {
        row["experiment_id"]: (row["params"], row["params_text"]) for row in records
    } == expected
    expected_entry_ids = [
        row["entry_id"]
        for row in awkward_rows("experiment_metrics")
        if row["experiment_id"] in expected
    ]
    assert sorted(row["entry_id"] for row in history) == sorted(expected_entry_ids)


def test_listing_treats_string_as_single_tag(spark, awkward_dir):
    string_result, list_result = (
        collect_rows(jobs.experiment_listing(spark, awkward_dir, tags, None))
        for tags in ("csat", ["csat"])
    )
    assert string_result and string_result == list_result


@pytest.mark.parametrize(
    ("chosen", "expected"),
    [
        (
            [1, 2, 2, 404],
            {
                (1, "loss"): (0.4, 2, 2),
                (2, "loss"): (0.3, 2, 2),
                (2, "recall"): (0.7, 1, 2),
            },
        ),
        ([1, 1, 404], {}),
    ],
)
def test_compares_selected_experiments_on_selected_metrics(
    spark, tmp_path, caplog, chosen, expected
):
    metric_log = [
        (1, "loss", 0.1),
        (1, "loss", 0.4),
        (2, "loss", 0.3),
        (3, "loss", 0.0),
        (2, "recall", 0.7),
        (1, "f1", 0.9),
    ]
    entries = [
        {
            "entry_id": entry_id,
            "experiment_id": experiment_id,
            "metric_name": name,
            "metric_value": value,
            "logged_at": START,
        }
        for entry_id, (experiment_id, name, value) in enumerate(metric_log)
    ]
    add_table_file(tmp_path, "experiments", awkward_rows("experiments"))
    data_dir = add_table_file(tmp_path, "experiment_metrics", entries)
    comparison_df = jobs.compare_chosen_experiments(
        spark, data_dir, chosen, ["loss", "recall", "unheard of"]
    )
    columns = ("latest_value", "candidates", "best_experiment_id")
    expected_rows = {
        key: dict(zip(columns, values)) for key, values in expected.items()
    }
    assert_keyed_rows(comparison_df, ["experiment_id", "metric_name"], expected_rows)
    assert ("at least two" in caplog.text) == (not expected)
