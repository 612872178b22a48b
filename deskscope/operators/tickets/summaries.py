"""Materialized warehouse summaries that can be refreshed incrementally, without rereading old tickets.

Each summary is split into *totals*, which hold only counts and sums and are therefore additive across batches, and
a final step that derives rates, means and medians from them. Batch and streaming refreshes share these definitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.numeric import alias_columns, percent, safe_divide
from deskscope.operators.core.percentiles import with_percentiles
from deskscope.operators.core.reshape import METRIC, VALUE, explode_metrics
from deskscope.operators.tickets.warehouse import (
    SEGMENT,
    is_critical,
    is_low_csat,
    is_solved,
    with_reporting_keys,
)

# Name of the table that stores a materialized summary's totals.
TOTALS = "totals"

_DAILY_MEDIAN_SPECS = {
    "median_first_response_minutes": ("first_response_minutes", 0.5),
    "median_resolution_minutes": ("resolution_minutes", 0.5),
}
_DAILY_TOTALS = ["tickets", "solved", "breaches", "csat_count", "csat_sum", "low_csat"]


@dataclass(frozen=True)
class SummarySpec:
    """A materialized summary: ``tally`` aggregates cleaned tickets into totals, and ``finish`` derives the output.

    Totals have one row per ``keys`` and ``detail``; the summary has one per ``keys``. If ``day`` names one of the
    keys, a stream partitions the totals by day and recomputes only the days that a batch affects.
    """

    name: str
    keys: Sequence[str]
    tally: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    volume: str
    detail: Sequence[str] = ()
    day: str | None = None

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a row of totals."""
        return [*self.keys, *self.detail]


def ticket_totals(names: Sequence[str] | None = None) -> list[Column]:
    """Return the additive aggregate expressions used to derive rates and means."""
    agg_exprs = {
        "tickets": row_count(),
        "solved": F.count_if(is_solved()),
        "critical": F.count_if(is_critical()),
        "breaches": F.count_if("sla_breached"),
        "csat_count": F.count("csat"),
        "csat_sum": F.sum("csat"),
        "low_csat": F.count_if(is_low_csat()),
        "response_count": F.count("first_response_minutes"),
        "response_sum": F.sum("first_response_minutes"),
        "resolution_count": F.count("resolution_minutes"),
        "resolution_sum": F.sum("resolution_minutes"),
    }
    return [agg_exprs[name].alias(name) for name in names or agg_exprs]


def _means() -> list[Column]:
    return alias_columns(
        {
            "avg_csat": safe_divide("csat_sum", "csat_count"),
            "avg_first_response_minutes": safe_divide("response_sum", "response_count"),
            "avg_resolution_minutes": safe_divide("resolution_sum", "resolution_count"),
        }
    )


def _aggregate_agents(tickets: DataFrame) -> DataFrame:
    return (
        tickets.filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(*ticket_totals())
    )


def _finalize_agents(totals: DataFrame) -> DataFrame:
    return totals.select(
        "agent_id",
        F.col("tickets").alias("total_tickets"),
        F.col("solved").alias("solved_tickets"),
        percent("solved", "tickets").alias("solved_rate"),
        *_means(),
        F.col("critical").alias("critical_tickets"),
        F.col("breaches").alias("sla_breaches"),
    )


def tally_days(tickets: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily totals per distinct duration. Medians aren't additive across batches, but value counts are."""
    return (
        with_reporting_keys(tickets)
        .select("*", explode_metrics(name for name, _ in _DAILY_MEDIAN_SPECS.values()))
        .groupBy("created_date", *split_by, METRIC, VALUE)
        .agg(*ticket_totals(_DAILY_TOTALS))
    )


def deduplicate_day_totals(day_totals: DataFrame) -> DataFrame:
    """Filter the output of ``tally_days`` so that each ticket is counted once, rather than once per duration metric."""
    return day_totals.filter(F.col(METRIC) == "resolution_minutes")


def finish_days(totals: DataFrame) -> DataFrame:
    """Build the daily summary, with exact medians, from the output of ``tally_days``."""
    daily_totals = (
        deduplicate_day_totals(totals)
        .groupBy("created_date")
        .agg(*[F.sum(name).alias(name) for name in _DAILY_TOTALS])
    )
    duration_counts = totals.filter(F.col(VALUE).isNotNull()).select(
        "created_date", METRIC, VALUE, F.col("tickets").alias("n")
    )
    return with_percentiles(
        daily_totals, duration_counts, ["created_date"], _DAILY_MEDIAN_SPECS
    ).select(
        "created_date",
        F.col("tickets").alias("total_tickets"),
        F.col("solved").alias("solved_count"),
        percent("solved", "tickets").alias("solved_rate"),
        safe_divide("csat_sum", "csat_count").alias("avg_csat"),
        percent("low_csat", "csat_count").alias("low_csat_rate"),
        *_DAILY_MEDIAN_SPECS,
        percent("breaches", "tickets").alias("sla_breach_rate"),
    )


def _aggregate_segments(tickets: DataFrame) -> DataFrame:
    return with_reporting_keys(tickets).groupBy(*SEGMENT).agg(*ticket_totals())


def _finalize_segments(totals: DataFrame) -> DataFrame:
    return totals.select(
        *SEGMENT,
        F.col("tickets").alias("ticket_volume"),
        percent("solved", "tickets").alias("solved_rate"),
        *_means(),
        F.col("breaches").alias("sla_breaches"),
    )


def _aggregate_hours(tickets: DataFrame) -> DataFrame:
    time_keys = alias_columns(
        {
            "hour_of_day": F.hour("created_at"),
            "day_of_week": F.dayofweek("created_at") - 1,
        }
    )
    agg_exprs = ticket_totals(["tickets", "csat_count", "csat_sum"])
    return (
        with_reporting_keys(tickets).groupBy(*time_keys, "issue_group").agg(*agg_exprs)
    )


def _finalize_hours(totals: DataFrame) -> DataFrame:
    return totals.select(
        *HOURLY_PATTERNS.keys,
        F.col("tickets").alias("ticket_volume"),
        safe_divide("csat_sum", "csat_count").alias("avg_csat"),
    )


AGENT_PERFORMANCE = SummarySpec(
    name="view_agent_performance",
    keys=["agent_id"],
    tally=_aggregate_agents,
    finish=_finalize_agents,
    volume="total_tickets",
)
DAILY_METRICS = SummarySpec(
    name="view_daily_metrics",
    keys=["created_date"],
    tally=tally_days,
    finish=finish_days,
    volume="total_tickets",
    detail=[METRIC, VALUE],
)
ISSUE_PERFORMANCE = SummarySpec(
    name="view_issue_performance",
    keys=SEGMENT,
    tally=_aggregate_segments,
    finish=_finalize_segments,
    volume="ticket_volume",
)
HOURLY_PATTERNS = SummarySpec(
    name="view_hourly_patterns",
    keys=["hour_of_day", "day_of_week", "issue_group"],
    tally=_aggregate_hours,
    finish=_finalize_hours,
    volume="ticket_volume",
)
WAREHOUSE_SUMMARIES = [
    AGENT_PERFORMANCE,
    DAILY_METRICS,
    ISSUE_PERFORMANCE,
    HOURLY_PATTERNS,
]


def merge_totals(
    summary: SummarySpec, existing_totals: DataFrame, new_totals: DataFrame
) -> DataFrame:
    """Merge new totals into the existing ones by summing at the summary's grain."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in new_totals.columns
        if name not in summary.grain
    ]
    return (
        existing_totals.unionByName(new_totals).groupBy(*summary.grain).agg(*sum_exprs)
    )


def compare_versions(
    summary: SummarySpec, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return one row counting the keys that a refresh inserted, updated or left unchanged, based on ticket volume."""
    old_volume = F.col("was")
    new_volume = F.col("now")
    volumes = (
        before.select(*summary.keys, F.col(summary.volume).alias("was"))
        .unionByName(
            after.select(*summary.keys, F.col(summary.volume).alias("now")),
            allowMissingColumns=True,
        )
        .groupBy(*summary.keys)
        .agg(F.max(old_volume).alias("was"), F.max(new_volume).alias("now"))
    )
    return volumes.agg(
        F.lit(summary.name).alias("view_name"),
        F.count(old_volume).alias("rows_before"),
        F.count(new_volume).alias("rows_after"),
        F.count_if(old_volume.isNull()).alias("inserted"),
        F.count_if(new_volume != old_volume).alias("updated"),
        F.count_if(new_volume == old_volume).alias("unchanged"),
        F.coalesce(F.sum(new_volume), F.lit(0)).alias("tickets"),
    )
