"""Streaming jobs. Each processes the available input files and returns the stored table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. For a long-running stream, call
``start_summary_stream`` or ``append_metrics`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskscope.operators.tickets.summaries import SummarySpec
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table, stream_table
from deskscope.streaming import tickets
from deskscope.streaming.metric_log import append_metrics, read_entries
from deskscope.streaming.sinks import start_summary_stream


def _run_summary_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None, summary: SummarySpec
) -> DataFrame:
    store = Store(spark, output_dir)
    start_summary_stream(
        stream_table(spark, data_dir, "raw_tickets"), summary, store
    ).awaitTermination()
    return store.read(summary.name)


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily metrics. Rows arriving more than two days late are counted separately."""
    return _run_summary_stream(spark, data_dir, output_dir, tickets.LIVE_DAILY_METRICS)


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update volume and CSAT per one-hour tumbling window and issue group."""
    return _run_summary_stream(spark, data_dir, output_dir, tickets.LIVE_HOURLY_VOLUME)


def stream_agent_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each micro-batch into the per-agent summary."""
    return _run_summary_stream(
        spark, data_dir, output_dir, tickets.LIVE_AGENT_PERFORMANCE
    )


def stream_sla_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of one-hour sliding windows with an SLA breach rate above 5%."""
    return _run_summary_stream(spark, data_dir, output_dir, tickets.SLA_ALERTS)


def stream_metric_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming experiment metrics to the stored log, reporting entries for unknown experiments separately."""
    store = Store(spark, output_dir)
    entries = stream_table(spark, data_dir, "experiment_metrics")
    queries = append_metrics(entries, read_table(spark, data_dir, "experiments"), store)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return read_entries(store)
