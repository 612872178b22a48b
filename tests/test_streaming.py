"""Streams give their batch definitions whatever the arrival order, and across stops and replays."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from deskscope.plans.definitions import load_sql_definition
from deskscope.plans.streams import jobs
from deskscope.session import get_shuffle_partitions
from deskscope.sources.store import Store, Version
from deskscope.sources.tables import stream_table
from deskscope.streaming import sinks
from deskscope.streaming.metric_log import REJECTED_ENTRIES, read_entries
from deskscope.streaming.tickets import (
    LIVE_DAILY_METRICS,
    SLA_ALERTS,
    recent_sla_alerts,
)
from tests.awkward_tables import awkward_rows
from tests.support import (
    add_table_file,
    assert_same_rows,
    get_query_plan,
    query_tables,
    collect_rows,
    read_stored_rows,
)


def _split_into_two_batches(table: str) -> list[list[dict]]:
    shuffled = awkward_rows(table)
    Random(1).shuffle(shuffled)
    return [shuffled[::2], shuffled[1::2]]


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_daily_metrics,
        jobs.stream_hourly_volume,
        jobs.stream_agent_upsert,
        jobs.stream_sla_alerts,
    ],
)
def test_a_batch_that_was_stored_but_not_acknowledged_counts_once(
    spark, tmp_path, monkeypatch, job
):
    first, second = _split_into_two_batches("raw_tickets")
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    upsert = sinks.upsert_totals

    def store_and_stop(*arguments) -> None:
        upsert(*arguments)
        raise RuntimeError("stopped before the batch was acknowledged")

    job(spark, add_table_file(tmp_path, "raw_tickets", first), output_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="acknowledged"
    ):
        patch.setattr(sinks, "upsert_totals", store_and_stop)
        job(spark, add_table_file(tmp_path, "raw_tickets", second), output_dir)
    assert_same_rows(
        collect_rows(job(spark, data_dir, output_dir)),
        query_tables(data_dir, load_sql_definition(job.__name__)),
    )


def test_a_batch_rewrites_only_its_days_and_parts_in_use_outlive_their_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "VERSIONS_KEPT", 1)
    store = Store(spark, tmp_path / "output")
    for ticket_id, days in enumerate([(1, 2), (2,), (2, 3)]):
        ticket = {
            "ticket_id": ticket_id,
            "resolution_minutes": 10 * ticket_id,
            "loaded_at": datetime(2024, 5, 3),
        }
        landed = [{**ticket, "created_at": datetime(2024, 5, day)} for day in days]
        data_dir = add_table_file(tmp_path, "raw_tickets", landed)
        sinks.start_summary_stream(
            stream_table(spark, data_dir, "raw_tickets"), LIVE_DAILY_METRICS, store
        ).awaitTermination()
    parts = tmp_path.glob("output/*/*/totals/part=*")
    versions_and_days = sorted(
        (int(part.parts[-3][1:10]), int(part.name[-2:])) for part in parts
    )
    assert (
        versions_and_days == [(1, 1), (1, 2), (3, 2), (3, 3)]
        and store.superseded(LIVE_DAILY_METRICS.name) == []
    )
    version = store.current(LIVE_DAILY_METRICS.name)
    expected = query_tables(data_dir, load_sql_definition("stream_daily_metrics"))
    assert_same_rows(collect_rows(version.read(LIVE_DAILY_METRICS.name)), expected)
    assert_same_rows(
        collect_rows(LIVE_DAILY_METRICS.finish(version.read("totals"))), expected
    )


def test_days_are_finished_in_parallel_and_stored_in_few_files(
    spark, tmp_path, monkeypatch
):
    days = range(1, 21)
    plans = {}
    write = Version.write

    def note_plan_and_write(version, table, frame, *arguments) -> None:
        plans[table] = get_query_plan(frame)
        write(version, table, frame, *arguments)

    monkeypatch.setattr(Version, "write", note_plan_and_write)
    times = [
        dict.fromkeys(("created_at", "loaded_at"), datetime(2024, 5, day))
        for day in days
    ]
    landed = [
        {**time, "ticket_id": number, "resolution_minutes": number}
        for time in times
        for number in range(50)
    ]
    data_dir = add_table_file(tmp_path, "raw_tickets", landed)
    metrics = jobs.stream_daily_metrics(spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(
        collect_rows(metrics),
        query_tables(data_dir, load_sql_definition("stream_daily_metrics")),
    )
    assert "Coalesce" not in plans[LIVE_DAILY_METRICS.name]
    files = list(tmp_path.glob("output/*/*/totals/part=*/*.parquet"))
    assert len(days) <= len(files) < len(days) + get_shuffle_partitions(spark)


def test_a_running_stream_raises_and_withdraws_alerts(spark, tmp_path):
    time = datetime(2024, 5, 1, 12)
    store = Store(spark, tmp_path / "output")

    def land(ticket_ids, breached: bool) -> None:
        ticket = {"created_at": time, "loaded_at": time, "sla_breached": breached}
        add_table_file(
            tmp_path,
            "raw_tickets",
            [{**ticket, "ticket_id": ticket_id} for ticket_id in ticket_ids],
        )

    def breach_rates() -> list[float]:
        query.processAllAvailable()
        return [row["breach_rate"] for row in read_stored_rows(store, SLA_ALERTS.name)]

    land([0, 1], breached=False)
    query = sinks.start_summary_stream(
        stream_table(spark, str(tmp_path), "raw_tickets"),
        SLA_ALERTS,
        store,
        every="1 second",
    )
    try:
        assert breach_rates() == []
        land([0, 0], breached=True)
        assert breach_rates() == [50.0] * 4
        land(range(20), breached=False)
        assert breach_rates() == []
    finally:
        query.stop()


def test_recent_alerts_forget_old_tickets_but_keep_their_alerts(spark, tmp_path):
    store = Store(spark, tmp_path / "output")
    alerts = recent_sla_alerts("10 days")
    for ticket_id, days in enumerate([(1, 25, 30), (1, 25)]):
        landed = [
            {
                "ticket_id": ticket_id,
                "created_at": datetime(2024, 5, day),
                "sla_breached": True,
            }
            for day in days
        ]
        data_dir = add_table_file(tmp_path, "raw_tickets", landed)
        sinks.start_summary_stream(
            stream_table(spark, data_dir, "raw_tickets"), alerts, store
        ).awaitTermination()
    tickets_by_day = {
        row["window_end"].day: row["tickets"]
        for row in read_stored_rows(store, alerts.name)
    }
    assert tickets_by_day == {1: 1, 25: 2, 30: 1}


def test_the_metric_log_resumes_and_reports_unknown_experiments(spark, tmp_path):
    data_dir = add_table_file(tmp_path, "experiments", awkward_rows("experiments"))
    output_dir = tmp_path / "output"
    for part in (*_split_into_two_batches("experiment_metrics"), []):
        log = jobs.stream_metric_log(
            spark, add_table_file(tmp_path, "experiment_metrics", part), str(output_dir)
        )
    assert_same_rows(
        collect_rows(log),
        query_tables(data_dir, load_sql_definition("stream_metric_log")),
    )
    unknown = [
        row["entry_id"]
        for row in awkward_rows("experiment_metrics")
        if row["experiment_id"] == 404
    ]
    rejected = collect_rows(read_entries(Store(spark, output_dir), REJECTED_ENTRIES))
    assert sorted(row["entry_id"] for row in rejected) == sorted(unknown)
