"""Dashboard jobs: a snapshot of all panels from the published tables, and per-panel jobs that read the raw export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.operators.core.reshape import union_all
from deskscope.operators.tickets import cleaning, dashboard, marts
from deskscope.operators.tickets.contacts import mark_repeat_contacts
from deskscope.plans.etl.processed import CLEAN_TABLE, PROCESSED, open_processed_store
from deskscope.plans.inputs import read_clean_tickets
from deskscope.session import run_concurrently
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table

# Maps each panel to its operator and the processed table it reads.
PANELS = {
    "kpi_cards_30d": (dashboard.kpi_cards, "daily_metrics"),
    "agent_leaderboard": (dashboard.agent_leaderboard, "agent_performance"),
    "issue_improvement_ranking": (dashboard.improvement_ranking, "issue_type_metrics"),
    "ticket_filter_options": (dashboard.filter_options, CLEAN_TABLE),
    "ticket_filter_stats": (dashboard.filter_statistics, CLEAN_TABLE),
    "recent_tickets": (dashboard.recent_tickets, CLEAN_TABLE),
    "duration_histograms": (dashboard.duration_histograms, CLEAN_TABLE),
    "sla_csat_trend_summary": (dashboard.trend_summary, CLEAN_TABLE),
    "weekday_hour_profile": (dashboard.weekday_hour_profile, CLEAN_TABLE),
}


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all panels as JSON from one version of the tables in ``output_dir`` and return per-panel row counts.

    Panels built from a mart use its published two-decimal values. If ``output_dir`` is None, the ETL runs first.
    """
    store = open_processed_store(spark, data_dir, output_dir)
    processed_version = store.current(PROCESSED)
    with store.publishing("dashboard") as snapshot:

        def export_panel(panel: str) -> None:
            build_panel, table = PANELS[panel]
            snapshot.write_json(panel, build_panel(processed_version.read(table)))

        run_concurrently(
            spark, {panel: partial(export_panel, panel) for panel in PANELS}
        )
        snapshot.notes["built_from"] = processed_version.folder
    return union_all(
        snapshot.read(panel).agg(
            F.lit(panel).alias("panel"), row_count().alias("row_count")
        )
        for panel in PANELS
    )


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_tickets(spark, data_dir, marts.MEASURES)


def kpi_cards_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPI cards for the latest 30 days, each with its day-over-day change."""
    daily_metrics = marts.daily_metrics(
        _read_tickets(spark, data_dir), only=dashboard.KPI_METRICS
    )
    return dashboard.kpi_cards(daily_metrics)


def ticket_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channel, priority and issue type filter options with their ticket counts."""
    return dashboard.filter_options(
        cleaning.standardize_labels(read_table(spark, data_dir, "helpdesk_tickets"))
    )


def ticket_filter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket statistics for every combination of the three filters, where null means "All"."""
    return dashboard.filter_statistics(_read_tickets(spark, data_dir))


def recent_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent tickets and the 50 most recent SLA breaches."""
    return dashboard.recent_tickets(_read_tickets(spark, data_dir))


def duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50-bin histograms of resolution time and first response time."""
    return dashboard.duration_histograms(_read_tickets(spark, data_dir))


def ticket_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    channel: str | None = None,
    priority: str | None = None,
    issue_type: str | None = None,
) -> DataFrame:
    """Publish both duration histograms and the latest tickets for every filter combination, where null means "All".

    Passing any filter, even "All", selects only that combination. The published table includes ticket details.
    """
    filter_args = zip(dashboard.FILTERS, (channel, priority, issue_type))
    filters = {
        name: None if value == "All" else value
        for name, value in filter_args
        if value is not None
    }
    panels = dashboard.drilldown(_read_tickets(spark, data_dir), filters or None)
    published = Store(spark, output_dir).publish("ticket_drilldown", panels)
    return published.withColumn(
        "recent_ticket_ids", F.col("recent_tickets.ticket_id")
    ).drop("recent_tickets")


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by CSAT and workload, with their performance tier and the team averages."""
    return dashboard.agent_leaderboard(
        marts.agent_performance(_read_tickets(spark, data_dir))
    )


def issue_improvement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score issue types by volume and low CSAT to prioritize improvements."""
    return dashboard.improvement_ranking(
        marts.issue_type_metrics(_read_tickets(spark, data_dir))
    )


def sla_csat_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overall SLA breaches, mean daily changes and the relationship between daily volume and quality."""
    return dashboard.trend_summary(_read_tickets(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, CSAT and durations by weekday and by hour, flagging the peak and worst-performing periods."""
    return dashboard.weekday_hour_profile(_read_tickets(spark, data_dir))


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contacts, flagging those within seven days of the same customer's previous contact."""
    return mark_repeat_contacts(
        read_table(spark, data_dir, "helpdesk_tickets"), "ticket_created_at"
    )
