"""Summaries maintained incrementally from the raw ticket stream.

Results are independent of arrival order: lateness is derived from each row's ``loaded_at``, not from a watermark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.functions.clock import (
    EPOCH,
    truncate_to_hour,
    timestamp_ntz_literal,
    seconds_between,
)
from deskscope.functions.numeric import zero_if_null, percent, safe_divide
from deskscope.operators.core.reshape import METRIC, VALUE
from deskscope.operators.tickets.summaries import (
    AGENT_PERFORMANCE,
    SummarySpec,
    deduplicate_day_totals,
    finish_days,
    tally_days,
    ticket_totals,
)
from deskscope.operators.tickets.warehouse import with_reporting_keys

LATENESS_THRESHOLD = timedelta(hours=48)

ALERT_WINDOW = "1 hour"
ALERT_SLIDE = "15 minutes"
ALERT_THRESHOLD_PERCENT = 5


def _aggregate_daily_by_lateness(cleaned_df: DataFrame) -> DataFrame:
    is_late = F.coalesce(
        F.col("loaded_at") - F.col("created_at") > F.lit(LATENESS_THRESHOLD),
        F.lit(False),
    )
    # Late rows are only counted, so null out their durations to reduce state size.
    durations = {
        name: F.when(~is_late, F.col(name))
        for name in ("first_response_minutes", "resolution_minutes")
    }
    return tally_days(
        cleaned_df.withColumns({"is_late": is_late, **durations}), split_by=["is_late"]
    )


def _finalize_on_time_daily_metrics(totals: DataFrame) -> DataFrame:
    late_row_count = F.sum(F.when(F.col("is_late"), F.col("tickets")).otherwise(0))
    late_counts_df = (
        deduplicate_day_totals(totals)
        .groupBy("created_date")
        .agg(late_row_count.alias("late_rows"))
    )
    return late_counts_df.join(
        finish_days(totals.filter(~F.col("is_late"))), "created_date", "left"
    ).select(
        "created_date",
        zero_if_null("total_tickets").alias("total_tickets"),
        "late_rows",
        zero_if_null("solved_count").alias("solved_count"),
        "sla_breach_rate",
        "avg_csat",
        "low_csat_rate",
        "median_first_response_minutes",
        "median_resolution_minutes",
    )


def _aggregate_hourly_volume(cleaned_df: DataFrame) -> DataFrame:
    grouped = with_reporting_keys(cleaned_df).groupBy(
        truncate_to_hour("created_at").alias("hour_start"), "issue_group"
    )
    return grouped.agg(*ticket_totals(["tickets", "csat_count", "csat_sum"]))


def _finalize_hourly_volume(totals: DataFrame) -> DataFrame:
    return totals.select(
        "hour_start",
        "issue_group",
        F.col("tickets").alias("ticket_volume"),
        F.col("csat_count").alias("rated_tickets"),
        safe_divide("csat_sum", "csat_count").alias("avg_csat"),
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side combine, so every copy of a row would otherwise be shuffled to one task.
    """
    columns = df.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(
                columns, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def _aggregate_sla_windows(
    cleaned_df: DataFrame, remember_for: str | None = None
) -> DataFrame:
    """Count distinct tickets and SLA breaches per sliding window. A ticket is breached if any of its rows is."""
    fact_types = F.when(F.col("sla_breached"), F.lit(["exists", "breached"])).otherwise(
        F.lit(["exists"])
    )
    facts_df = _deduplicate_within_batches(
        cleaned_df.select(
            "ticket_id", "created_at", F.explode(fact_types).alias("fact")
        )
    )
    if remember_for:
        event_time = F.timestamp_seconds(
            seconds_between(timestamp_ntz_literal(EPOCH), "created_at")
        )
        facts_df = facts_df.withColumn("event_time", event_time).withWatermark(
            "event_time", remember_for
        )
    return (
        facts_df.dropDuplicates()
        .groupBy(F.window("created_at", ALERT_WINDOW, ALERT_SLIDE))
        .agg(
            F.count_if(F.col("fact") == "exists").alias("tickets"),
            F.count_if(F.col("fact") == "breached").alias("breaches"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "tickets",
            "breaches",
        )
    )


def _finalize_sla_alerts(totals: DataFrame) -> DataFrame:
    alerts_df = totals.filter(
        100 * F.col("breaches") > ALERT_THRESHOLD_PERCENT * F.col("tickets")
    )
    return alerts_df.withColumn("breach_rate", percent("breaches", "tickets"))


LIVE_DAILY_METRICS = SummarySpec(
    name="live_daily_metrics",
    keys=["created_date"],
    tally=_aggregate_daily_by_lateness,
    finish=_finalize_on_time_daily_metrics,
    volume="total_tickets",
    detail=["is_late", METRIC, VALUE],
    day="created_date",
)
LIVE_HOURLY_VOLUME = SummarySpec(
    name="live_hourly_volume",
    keys=["hour_start", "issue_group"],
    tally=_aggregate_hourly_volume,
    finish=_finalize_hourly_volume,
    volume="ticket_volume",
)
LIVE_AGENT_PERFORMANCE = replace(AGENT_PERFORMANCE, name="live_agent_performance")
SLA_ALERTS = SummarySpec(
    name="sla_alerts",
    keys=["window_start", "window_end"],
    tally=_aggregate_sla_windows,
    finish=_finalize_sla_alerts,
    volume="tickets",
)


def recent_sla_alerts(remember_for: str) -> SummarySpec:
    """Return a variant of ``SLA_ALERTS`` watermarked on creation time with delay ``remember_for``, e.g. "30 days".

    Deduplication requires one state entry per ticket. The watermark bounds that state, at the cost of dropping
    rows that arrive later than the delay allows.
    """
    return replace(
        SLA_ALERTS,
        name="recent_sla_alerts",
        tally=partial(_aggregate_sla_windows, remember_for=remember_for),
    )
