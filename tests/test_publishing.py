"""Tests for the published outputs and other side effects of the ETL, warehouse, dashboard and quality jobs."""

from __future__ import annotations

import re
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from deskscope.operators import experiments
from deskscope.operators.tickets.summaries import WAREHOUSE_SUMMARIES
from deskscope.operators.tickets.warehouse import flagged_tickets
from deskscope.plans.dashboard import jobs as dashboard
from deskscope.plans.definitions import load_sql_definition
from deskscope.plans.etl import jobs as etl
from deskscope.plans.warehouse import jobs as warehouse
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table
from tests.awkward_tables import awkward_rows
from tests.support import (
    add_table_file,
    assert_close,
    assert_same_rows,
    read_exported_json,
    collect_by_key,
    collect_single_row,
    query_tables,
    collect_rows,
    read_stored_rows,
)

# SQL definition names for the marts that dashboard panels read in their published, rounded form.
MART_DEFINITIONS = {
    "daily_metrics": "mart_daily_metrics",
    "agent_performance": "mart_agents",
    "issue_type_metrics": "mart_issue_types",
}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "output")


def _run_reference_sql(data_dir: str, name: str) -> list[dict]:
    return query_tables(data_dir, load_sql_definition(name))


def test_marts_are_written_by_descending_volume_with_half_even_rounding(
    spark, store, tmp_path
):
    ratings = {"Chat": [1] * 7 + [2], "Email": [1] * 10 + [2] * 6}
    tickets = [
        {"ticket_id": 1, "channel": name, "csat_score": score}
        for name in ratings
        for score in ratings[name]
    ]
    data_dir = add_table_file(tmp_path, "helpdesk_tickets", tickets)
    returned_rows = collect_by_key(
        etl.mart_channels(spark, data_dir, store.root), "channel"
    )
    assert (returned_rows["Email"]["avg_csat"], returned_rows["Chat"]["avg_csat"]) == (
        1.375,
        1.125,
    )
    written_rows = [
        (row["channel"], row["avg_csat"])
        for row in read_stored_rows(store, "channel_metrics")
    ]
    assert written_rows == [("Email", 1.38), ("Chat", 1.12)]


def test_portal_records_are_staged_or_quarantined(
    spark, awkward_dir, store, as_if_large
):
    parsed_rows = collect_by_key(
        etl.ingest_portal_export(spark, awkward_dir, store.root), "file_id", "line_no"
    )
    raw_lines = {
        (row["file_id"], row["line_no"]): row["csv_text"]
        for row in awkward_rows("portal_export")
    }
    corrupt_keys = [(1, 6), (1, 7), (2, 3), (2, 4), (2, 5), (2, 6), (3, 1), (5, 1)]
    quarantined_rows = sorted(
        tuple(row.values())
        for row in read_stored_rows(store, "portal_ingest", "quarantine")
    )
    assert quarantined_rows == [(*key, raw_lines[key]) for key in corrupt_keys]
    assert len(read_stored_rows(store, "portal_ingest", "staging")) == len(
        parsed_rows
    ) - len(corrupt_keys)
    assert_close(
        parsed_rows[2, 1],
        {"status": "Resolved", "ticket_text": 'one, "two"\nthree', "ticket_id": None},
    )


def test_imputed_timestamps_log_warning(spark, awkward_dir, caplog):
    imputed_count = (
        etl.portal_fill_timestamps(spark, awkward_dir).where("is_filled").count()
    )
    assert f"{imputed_count} tickets had no usable time" in caplog.text


def test_warehouse_tables_are_created_once_and_queryable_with_sql(
    spark, awkward_dir, empty_dir, store
):
    for data_dir in (awkward_dir, empty_dir):
        warehouse.warehouse_cleaned_tickets(spark, data_dir, store.root)
        warehouse.warehouse_standardized_tickets(spark, awkward_dir, store.root)
    ticket_count = len(_run_reference_sql(awkward_dir, "warehouse_cleaned_tickets"))
    tables = ["cleaned_tickets", "standardized_tickets", "issue_taxonomy"]
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in tables] == [
        ticket_count,
        ticket_count,
        8,
    ]


def test_exports_are_rounded_ordered_and_replaced(spark, awkward_dir, empty_dir, store):
    warehouse.export_executive_kpis(spark, empty_dir, store.root)
    kpis = collect_single_row(
        warehouse.export_executive_kpis(spark, awkward_dir, store.root)
    )
    [exported] = read_exported_json(store, "executive_kpis")
    assert_close(
        exported,
        {
            "solved_rate": round(kpis["solved_rate"], 2),
            "csat_avg": round(kpis["csat_avg"], 1),
        },
    )
    warehouse.export_bottleneck_segments(spark, awkward_dir, store.root)
    assert [
        row["volume_rank"] for row in read_exported_json(store, "bottleneck_segments")
    ] == list(range(1, 21))


def test_sql_functions_use_inclusive_date_ranges(spark, awkward_dir):
    kpis_by_range = collect_by_key(
        warehouse.executive_dashboard_range(spark, awkward_dir), "range_name"
    )
    may_kpis = collect_single_row(
        spark.sql(
            "SELECT * FROM executive_dashboard(DATE '2024-05-20', DATE '2024-05-31')"
        )
    )
    assert_close(kpis_by_range["2024-05"], may_kpis)

    def query_trend(metric: str) -> list[dict]:
        function_call = (
            f"metric_trends('{metric}', DATE '2024-05-22', DATE '2024-05-23')"
        )
        return collect_rows(
            spark.sql(f"SELECT * FROM {function_call} ORDER BY created_date")
        )

    daily_counts = {
        row["created_date"]: row["total_tickets"]
        for row in _run_reference_sql(awkward_dir, "view_daily_metrics")
    }
    day1_count = daily_counts[date(2024, 5, 22)]
    day2_count = daily_counts[date(2024, 5, 23)]
    assert [row["moving_avg_7d"] for row in query_trend("tickets")] == [
        day1_count,
        (day1_count + day2_count) / 2,
    ]
    assert [
        (row["metric_value"], row["trend_direction"]) for row in query_trend("unknown")
    ] == [(None, "stable")] * 2


def test_incremental_refresh_counts_new_backdated_and_existing_rows_once(
    spark, store, tmp_path
):
    sorted_rows = sorted(awkward_rows("raw_tickets"), key=lambda row: row["loaded_at"])
    backdated_rows = sorted_rows[:20]
    initial_rows = sorted_rows[20:250]
    new_rows = sorted_rows[250:]
    for batch in (initial_rows, new_rows, backdated_rows, []):
        data_dir = add_table_file(tmp_path, "raw_tickets", batch)
        changes = collect_rows(warehouse.refresh_views(spark, data_dir, store.root))
        for summary in WAREHOUSE_SUMMARIES:
            assert_same_rows(
                read_stored_rows(store, summary.name),
                _run_reference_sql(data_dir, summary.name),
            )
    assert [(row["inserted"], row["updated"]) for row in changes] == [(0, 0)] * 4


def test_union_of_flagged_and_unflagged_tickets_equals_input(spark, awkward_dir):
    tickets_df, flags_df = (
        read_table(spark, awkward_dir, table)
        for table in ("raw_tickets", "priority_customers")
    )
    union_rows = [
        row
        for flagged in (True, False)
        for row in collect_rows(flagged_tickets(tickets_df, flags_df, flagged))
    ]
    assert_same_rows(union_rows, collect_rows(tickets_df))


def test_approximate_percentiles_stay_within_rank_error(spark, filled_dir):
    tickets = pd.DataFrame(
        _run_reference_sql(filled_dir, "warehouse_cleaned_tickets")
    ).dropna(subset=["resolution_minutes"])
    segments = (
        tickets[["issue_group_standardized", "priority_standardized", "channel"]]
        .apply(tuple, axis=1)
        .map(str)
    )
    actual = collect_by_key(
        warehouse.approx_segment_percentiles(spark, filled_dir),
        "issue_group",
        "priority",
        "channel",
    )
    assert len(actual) == segments.nunique()
    for segment, row in actual.items():
        minutes = tickets.resolution_minutes[segments == str(segment)].to_numpy()
        assert row["n"] == len(minutes)
        for column, quantile in {"p50": 0.5, "p75": 0.75, "p90": 0.9}.items():
            assert row[column] in minutes
            assert (
                np.sum(minutes < row[column]) <= (quantile + 0.001) * len(minutes) + 1
            )
            assert (
                np.sum(minutes <= row[column]) >= (quantile - 0.001) * len(minutes) - 1
            )


def test_dashboard_snapshot_contains_all_panels(spark, awkward_dir, store):
    etl.etl_publish_tables(spark, awkward_dir, store.root)
    counts = collect_by_key(
        dashboard.dashboard_snapshot(spark, "unused", store.root), "panel"
    )
    for panel, (_, table) in dashboard.PANELS.items():
        assert counts[panel]["row_count"] == len(_run_reference_sql(awkward_dir, panel))
        panel_sql = load_sql_definition(panel)
        if mart := MART_DEFINITIONS.get(table):
            published_mart_sql = (
                f"FROM '{store.current('processed').path(table)}/*.parquet'"
            )
            panel_sql = panel_sql.replace(load_sql_definition(mart), published_mart_sql)
        assert_same_rows(
            collect_rows(store.current("dashboard").read(panel)),
            query_tables(awkward_dir, panel_sql),
        )


def test_filtered_drilldown_publishes_ticket_details(spark, awkward_dir, store):
    panel = collect_single_row(
        dashboard.ticket_drilldown(
            spark, awkward_dir, store.root, channel="Chat", priority="All"
        )
    )
    assert panel in _run_reference_sql(awkward_dir, "ticket_drilldown")
    assert (panel["channel"], panel["priority"], panel["issue_type"]) == (
        "Chat",
        None,
        None,
    )
    [published] = read_stored_rows(store, "ticket_drilldown")
    chat_tickets = [
        row
        for row in _run_reference_sql(awkward_dir, "etl_clean_tickets")
        if row["channel"] == "Chat"
    ]
    assert [ticket["ticket_id"] for ticket in published["recent_tickets"]] == panel[
        "recent_ticket_ids"
    ]
    assert all(
        any(ticket.items() <= row.items() for row in chat_tickets)
        for ticket in published["recent_tickets"]
    )


def test_warehouse_rerun_preserves_tables_and_refreshes_summaries(
    spark, store, tmp_path
):
    sorted_rows = sorted(awkward_rows("raw_tickets"), key=lambda row: row["loaded_at"])
    (tmp_path / "output/cleaned_tickets/v000000001-0000abcd/cleaned_tickets").mkdir(
        parents=True
    )
    ticket_counts = []
    for batch in (sorted_rows[:250], sorted_rows[250:]):
        data_dir = add_table_file(tmp_path, "raw_tickets", batch)
        objects = collect_by_key(
            warehouse.build_warehouse(spark, data_dir, store.root), "object_name"
        )
        ticket_counts.append(
            len(_run_reference_sql(data_dir, "warehouse_cleaned_tickets"))
        )
    assert [
        objects[name]["tickets"]
        for name in ("daily_ticket_metrics", "view_daily_metrics")
    ] == ticket_counts
    assert all(
        spark.table(name).count() == row["row_count"]
        for name, row in objects.items()
        if row["step_no"] < 5
    )
    all_time_kpis = collect_single_row(
        spark.sql(
            "SELECT * FROM executive_dashboard(DATE '1900-01-01', DATE '2100-01-01')"
        )
    )
    assert (
        all_time_kpis["total_tickets"] == ticket_counts[1]
        and len(store.superseded("executive_kpis")) == 1
    )


def test_rebuild_picks_up_file_corrected_in_place(spark, store, tmp_path):
    ticket = {
        "ticket_id": 1,
        "created_at": datetime(2024, 1, 1),
        "loaded_at": datetime(2024, 1, 2),
    }
    for csat, rebuild in ((1, False), (5, True)):
        data_dir = add_table_file(
            tmp_path / str(csat), "raw_tickets", [{**ticket, "csat": csat}]
        )
        warehouse.refresh_views(spark, data_dir, store.root, rebuild=rebuild)
        assert [
            row["avg_csat"] for row in read_stored_rows(store, "view_daily_metrics")
        ] == [csat]


def test_experiments_can_be_listed_without_filters_or_limit(
    spark, awkward_dir, as_if_large
):
    rows_by_rank = collect_by_key(
        experiments.list_experiments(read_table(spark, awkward_dir, "experiments")),
        "list_place",
    )
    expected = sorted(
        awkward_rows("experiments"), key=lambda row: row["updated_at"], reverse=True
    )
    assert [rows_by_rank[rank]["experiment_id"] for rank in range(1, 25)] == [
        row["experiment_id"] for row in expected
    ]
