"""The five data marts built from the clean ticket table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import percent_of_rows
from deskscope.functions.labels import lookup
from deskscope.functions.numeric import alias_columns, percent
from deskscope.operators.core.percentiles import aggregate_with_percentiles
from deskscope.operators.tickets.cleaning import LOW_CSAT, PRIORITIES

# Measure columns that the marts read from the clean ticket table.
MEASURES = ["first_response_time_min", "resolution_time_min", "csat_score"]


def _averages() -> list[Column]:
    return alias_columns(
        {
            "avg_first_response_min": F.avg("first_response_time_min"),
            "avg_resolution_min": F.avg("resolution_time_min"),
            "avg_csat": F.avg("csat_score"),
        }
    )


def _ticket_count() -> Column:
    """Count non-null ticket IDs. Rows with a null ID still contribute to averages and rates."""
    return F.count("ticket_id")


def _is_solved() -> Column:
    return F.col("status") == "Solved"


def daily_metrics(tickets: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Aggregate volume, durations, CSAT and SLA breaches by day. Select measures with ``only`` to skip percentiles."""
    measures = {
        "total_tickets": _ticket_count(),
        "solved_tickets": F.count_if(_is_solved()),
        "median_first_response_min": ("first_response_time_min", 0.5),
        "p75_resolution_min": ("resolution_time_min", 0.75),
        "avg_csat": F.avg("csat_score"),
        "low_csat_rate": percent_of_rows(F.col("csat_score") <= LOW_CSAT),
        "sla_breach_rate": percent_of_rows(F.col("sla_breach")),
        "escalated_count": F.sum("escalated"),
        "reopened_count": F.sum("reopened"),
        "solved_rate": percent(F.count_if(_is_solved()), _ticket_count()),
    }
    dated_tickets = tickets.filter(F.col("created_date").isNotNull())
    return aggregate_with_percentiles(
        dated_tickets,
        ["created_date"],
        {name: measures[name] for name in only or measures},
    )


def issue_type_metrics(tickets: DataFrame) -> DataFrame:
    """Aggregate volume, durations, CSAT, SLA breaches and escalations by issue type."""
    return tickets.groupBy("issue_type").agg(
        _ticket_count().alias("total_tickets"),
        *_averages(),
        percent_of_rows(F.col("sla_breach")).alias("sla_breach_rate"),
        percent_of_rows(F.col("escalated") == 1).alias("escalation_rate"),
    )


def agent_performance(tickets: DataFrame) -> DataFrame:
    """Aggregate volume, durations, CSAT, solved rate and escalations by agent ID and name."""
    return (
        tickets.filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id", "agent_name")
        .agg(
            _ticket_count().alias("tickets_handled"),
            *_averages(),
            percent_of_rows(_is_solved()).alias("solved_rate"),
            percent_of_rows(F.col("escalated") == 1).alias("escalation_rate"),
        )
    )


def priority_metrics(tickets: DataFrame) -> DataFrame:
    """Aggregate volume, durations, CSAT and SLA breaches by priority, with a sort key that puts Critical first."""
    priority_ranks = {
        priority: rank for rank, priority in enumerate(PRIORITIES, start=1)
    }
    return tickets.groupBy("priority").agg(
        _ticket_count().alias("total_tickets"),
        *_averages(),
        percent_of_rows(F.col("sla_breach")).alias("sla_breach_rate"),
        lookup("priority", priority_ranks, len(priority_ranks) + 1).alias(
            "priority_order"
        ),
    )


def channel_metrics(tickets: DataFrame) -> DataFrame:
    """Aggregate volume, durations and CSAT by contact channel."""
    tickets_with_channel = tickets.filter(F.col("channel").isNotNull())
    return tickets_with_channel.groupBy("channel").agg(
        _ticket_count().alias("total_tickets"), *_averages()
    )


MARTS = {
    "daily_metrics": daily_metrics,
    "issue_type_metrics": issue_type_metrics,
    "agent_performance": agent_performance,
    "priority_metrics": priority_metrics,
    "channel_metrics": channel_metrics,
}


def volume_column(mart_name: str) -> str:
    """Return the name of a mart's ticket count column."""
    return "tickets_handled" if mart_name == "agent_performance" else "total_tickets"


def format_for_publishing(mart_name: str, mart: DataFrame) -> DataFrame:
    """Sort a mart in display order and round its double columns to two decimals using half-even rounding."""
    sort_col_by_mart = {
        "daily_metrics": "created_date",
        "priority_metrics": "priority_order",
    }
    rounded_mart = mart.withColumns(
        {name: F.bround(name, 2) for name, dtype in mart.dtypes if dtype == "double"}
    )
    if mart_name in sort_col_by_mart:
        return rounded_mart.orderBy(sort_col_by_mart[mart_name])
    return rounded_mart.orderBy(F.desc(volume_column(mart_name)), mart.columns[0])
