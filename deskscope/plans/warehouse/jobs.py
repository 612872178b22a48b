"""Warehouse jobs. Each stored table is also registered as a temp view with the same name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.clock import timestamp_ntz_literal
from deskscope.functions.numeric import zero_if_null
from deskscope.operators.core.reshape import union_all
from deskscope.operators.tickets import summaries, trends, warehouse
from deskscope.plans.warehouse.refresh import (
    get_load_stats,
    publish_summary,
    refresh_summaries,
)
from deskscope.session import checkpoint_dataframe, run_concurrently
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table

FIRST_LOAD_BEFORE = datetime(2024, 6, 1)


def _read_cleaned_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.clean_landed_tickets(
        read_table(spark, data_dir, "raw_tickets")
    ).drop("loaded_at")


def _register_temp_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def _create_table_if_not_exists(
    store: Store, name: str, build_table: Callable[[], DataFrame]
) -> DataFrame:
    return _register_temp_view(store.publish_once(name, build_table), name)


def _with_rounded_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.round(name, 2) for name in df.columns if name.endswith("_rate")}
    )


def warehouse_cleaned_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create ``cleaned_tickets`` from the landing table if it does not already exist."""
    store = Store(spark, output_dir)
    if store.find("cleaned_tickets") is None:
        raw_tickets = read_table(spark, data_dir, "raw_tickets")
        with store.publishing("cleaned_tickets") as version:
            version.write(
                "cleaned_tickets",
                warehouse.clean_landed_tickets(raw_tickets).drop("loaded_at"),
            )
            version.notes.update(get_load_stats(raw_tickets))
    return _register_temp_view(store.read("cleaned_tickets"), "cleaned_tickets")


def warehouse_standardized_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create ``issue_taxonomy``, join it to the cleaned tickets and register the ``standardized_tickets`` temp view."""
    store = Store(spark, output_dir)
    taxonomy = _create_table_if_not_exists(
        store, "issue_taxonomy", lambda: warehouse.issue_taxonomy(spark).coalesce(1)
    )
    standardized = warehouse.with_taxonomy(
        _read_cleaned_tickets(spark, data_dir), taxonomy
    )
    standardized.createOrReplaceTempView("standardized_tickets")
    return standardized.select(
        "ticket_id", "created_at", "priority_standardized", *taxonomy.columns
    )


def daily_segment_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create ``daily_ticket_metrics``, aggregated by day and segment, if it does not already exist."""
    build_table = partial(
        warehouse.daily_segment_metrics, _read_cleaned_tickets(spark, data_dir)
    )
    return _create_table_if_not_exists(
        Store(spark, output_dir), "daily_ticket_metrics", build_table
    )


def daily_overall_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute overall daily metrics, and store them with rounded rates if the table does not already exist."""
    metrics = checkpoint_dataframe(
        warehouse.daily_overall_metrics(_read_cleaned_tickets(spark, data_dir))
    )
    _create_table_if_not_exists(
        Store(spark, output_dir),
        "daily_overall_metrics",
        lambda: _with_rounded_rates(metrics),
    )
    return metrics


def _export_kpis(cleaned_tickets: DataFrame, store: Store) -> DataFrame:
    kpis = checkpoint_dataframe(warehouse.executive_kpis(cleaned_tickets))
    store.export_json(
        "executive_kpis",
        _with_rounded_rates(kpis).withColumn("csat_avg", F.round("csat_avg", 1)),
    )
    return kpis


def _export_segments(cleaned_tickets: DataFrame, store: Store) -> DataFrame:
    segments = checkpoint_dataframe(warehouse.bottleneck_segments(cleaned_tickets))
    sorted_segments = (
        _with_rounded_rates(segments).coalesce(1).sortWithinPartitions("volume_rank")
    )
    store.export_json("bottleneck_segments", sorted_segments)
    return segments


def export_executive_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the company-wide KPIs and export the rounded values as JSON."""
    return _export_kpis(
        _read_cleaned_tickets(spark, data_dir), Store(spark, output_dir)
    )


def export_bottleneck_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the top 20 segments by ticket volume as JSON, sorted by rank."""
    return _export_segments(
        _read_cleaned_tickets(spark, data_dir), Store(spark, output_dir)
    )


def _refresh_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    summary: summaries.SummarySpec,
) -> DataFrame:
    raw_tickets = read_table(spark, data_dir, "raw_tickets")
    return _register_temp_view(
        refresh_summaries(raw_tickets, Store(spark, output_dir), [summary])[
            summary.name
        ],
        summary.name,
    )


def view_agent_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build or refresh the per-agent summary table."""
    return _refresh_view(spark, data_dir, output_dir, summaries.AGENT_PERFORMANCE)


def view_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build or refresh the daily summary table."""
    return _refresh_view(spark, data_dir, output_dir, summaries.DAILY_METRICS)


def view_issue_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build or refresh the summary table by issue group, priority and channel."""
    return _refresh_view(spark, data_dir, output_dir, summaries.ISSUE_PERFORMANCE)


def view_hourly_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build or refresh the staffing heat map table by hour, day of week (Sunday = 0) and issue group."""
    return _refresh_view(spark, data_dir, output_dir, summaries.HOURLY_PATTERNS)


def refresh_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = FIRST_LOAD_BEFORE,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh all four summary tables and report what changed in each.

    Missing summaries are initialized from the rows loaded before ``first_load_before``. Set ``rebuild`` to
    force a full refresh, which is required after raw files have been modified in place.
    """
    store = Store(spark, output_dir)
    raw_tickets = read_table(spark, data_dir, "raw_tickets")
    views = summaries.WAREHOUSE_SUMMARIES
    if missing_views := [view for view in views if store.find(view.name) is None]:
        refresh_summaries(
            raw_tickets.filter(
                F.col("loaded_at") < timestamp_ntz_literal(first_load_before)
            ),
            store,
            missing_views,
        )
    before = {view.name: store.read(view.name) for view in views}
    after = refresh_summaries(raw_tickets, store, rebuild=rebuild)
    return union_all(
        summaries.compare_versions(view, before[view.name], after[view.name])
        for view in views
    )


def executive_dashboard_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up the daily summary by month and overall, and register the SQL function ``executive_dashboard(start, end)``."""
    daily_metrics = view_daily_metrics(spark, data_dir, output_dir)
    trends.register_sql_functions(daily_metrics)
    return trends.monthly_dashboard(daily_metrics)


def metric_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add moving averages and trend direction to the daily KPIs.

    Also registers the SQL function ``metric_trends(metric, start, end)``.
    """
    daily_metrics = view_daily_metrics(spark, data_dir, output_dir)
    trends.register_sql_functions(daily_metrics)
    return trends.moving_averages(daily_metrics)


def priority_customer_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tickets flagged by account managers."""
    tickets = _read_cleaned_tickets(spark, data_dir).select(
        "ticket_id", "created_at", "priority_standardized", "status", "csat"
    )
    return warehouse.flagged_tickets(
        tickets, read_table(spark, data_dir, "priority_customers")
    )


def approx_segment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate resolution time percentiles per segment in a single pass."""
    return warehouse.approximate_segment_percentiles(
        _read_cleaned_tickets(spark, data_dir)
    )


def _describe_table(store: Store, name: str, step_no: int) -> DataFrame:
    """Return a single row with a stored table's row count and the number of tickets it represents."""
    df = store.read(name)
    volume_sums = [
        zero_if_null(F.sum(column))
        for column in ("total_tickets", "ticket_volume")
        if column in df.columns
    ]
    ticket_count = (
        row_count()
        if "ticket_id" in df.columns
        else F.coalesce(*volume_sums, F.lit(None).cast("long"))
    )
    counts = df.agg(F.lit(name), F.lit(step_no), row_count(), ticket_count)
    return counts.toDF("object_name", "step_no", "row_count", "tickets")


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse in five steps and return row and ticket counts for each stored object.

    The steps are cleaning, taxonomy, daily tables, summary tables and exports; downstream steps read the stored
    cleaned table. A rerun reuses the tables from the first three steps, incrementally refreshes the summaries
    with newly loaded tickets and overwrites the exports.
    """
    store = Store(spark, output_dir)
    views = summaries.WAREHOUSE_SUMMARIES
    cleaned_tickets = warehouse_cleaned_tickets(spark, data_dir, store.root)

    taxonomy = _create_table_if_not_exists(
        store, "issue_taxonomy", lambda: warehouse.issue_taxonomy(spark).coalesce(1)
    )
    _create_table_if_not_exists(
        store,
        "standardized_tickets",
        lambda: warehouse.with_taxonomy(cleaned_tickets, taxonomy),
    )

    daily_builders = {
        "daily_ticket_metrics": lambda: warehouse.daily_segment_metrics(
            cleaned_tickets
        ),
        "daily_overall_metrics": lambda: _with_rounded_rates(
            warehouse.daily_overall_metrics(cleaned_tickets)
        ),
    }
    run_concurrently(
        spark,
        {
            name: partial(_create_table_if_not_exists, store, name, build_table)
            for name, build_table in daily_builders.items()
        },
    )

    load_stats = store.current("cleaned_tickets").notes
    missing_views = [view for view in views if not store.find(view.name)]
    initial_builds = {
        view.name: partial(
            publish_summary, view, view.tally(cleaned_tickets), load_stats, store
        )
        for view in missing_views
    }
    run_concurrently(spark, initial_builds)
    summary_tables = refresh_summaries(
        read_table(spark, data_dir, "raw_tickets"), store
    )
    for name, df in summary_tables.items():
        _register_temp_view(df, name)
    trends.register_sql_functions(summary_tables[summaries.DAILY_METRICS.name])

    exports = {"executive_kpis": _export_kpis, "bottleneck_segments": _export_segments}
    run_concurrently(
        spark,
        {
            name: partial(export, cleaned_tickets, store)
            for name, export in exports.items()
        },
    )

    step_outputs = [
        ["cleaned_tickets"],
        ["issue_taxonomy", "standardized_tickets"],
        daily_builders,
        summary_tables,
        exports,
    ]
    return union_all(
        _describe_table(store, name, step_no)
        for step_no, names in enumerate(step_outputs, 1)
        for name in names
    )
