"""Date-range aggregates and moving averages of the daily metrics, as DataFrame operators and SQL table functions.

Expressions are defined as SQL strings so both APIs can share them. The input has one row per calendar day, so
group and window sizes are bounded regardless of ticket volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each trend metric to its column in the daily metrics table.
TREND_METRICS = {
    "tickets": "total_tickets",
    "csat": "avg_csat",
    "solved_rate": "solved_rate",
    "sla_breach": "sla_breach_rate",
}

_RANGE_AGGREGATES = [
    "sum(total_tickets) AS total_tickets",
    "avg(solved_rate) AS solved_rate",
    "avg(avg_csat) AS avg_csat",
    "median(median_first_response_minutes) AS median_first_response",
    "median(median_resolution_minutes) AS median_resolution",
    "avg(sla_breach_rate) AS sla_breach_rate",
    "avg(low_csat_rate) AS low_csat_rate",
    "try_divide(sum(solved_rate * total_tickets), sum(total_tickets)) AS weighted_solved_rate",
    "try_divide(sum(sla_breach_rate * total_tickets), sum(total_tickets)) AS weighted_sla_breach_rate",
]
_MOVING_AVERAGES = [
    f"avg(metric_value) OVER (PARTITION BY metric_name ORDER BY created_date ROWS {days - 1} PRECEDING)"
    f" AS moving_avg_{days}d"
    for days in (7, 30)
]
_TREND_DIRECTION = """
    CASE WHEN metric_value - moving_avg_7d > 1e-9 THEN 'increasing'
         WHEN metric_value - moving_avg_7d < -1e-9 THEN 'decreasing'
         ELSE 'stable' END AS trend_direction"""


def monthly_dashboard(daily_metrics: DataFrame) -> DataFrame:
    """Aggregate executive KPIs per calendar month and over the full date range, labeled 'all'."""
    month = F.col("created_date").cast("string").substr(1, len("yyyy-MM"))
    ranges = daily_metrics.withColumn(
        "range_name", F.explode(F.array(month, F.lit("all")))
    )
    return ranges.groupBy("range_name").agg(
        *[F.expr(agg_expr) for agg_expr in _RANGE_AGGREGATES]
    )


def moving_averages(daily_metrics: DataFrame) -> DataFrame:
    """Return each trend metric's daily value, 7-row and 30-row moving averages, and trend direction."""
    metric_values = daily_metrics.select(
        "created_date",
        *[
            F.col(column).cast("double").alias(name)
            for name, column in TREND_METRICS.items()
        ],
    )
    return (
        metric_values.unpivot(
            "created_date", list(TREND_METRICS), "metric_name", "metric_value"
        )
        .selectExpr("metric_name", "created_date", "metric_value", *_MOVING_AVERAGES)
        .selectExpr("*", _TREND_DIRECTION)
    )


def register_sql_functions(daily_metrics: DataFrame) -> None:
    """Register the ``view_daily_metrics`` temp view and two table functions that query inclusive date ranges.

    ``executive_dashboard(start_date, end_date)`` returns a single row of KPIs.
    ``metric_trends(metric, start_date, end_date)`` returns one row per day, with nulls for an unknown metric.
    """
    daily_metrics.createOrReplaceTempView("view_daily_metrics")
    filtered_view_sql = (
        "view_daily_metrics WHERE created_date BETWEEN start_date AND end_date"
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN double({column})" for name, column in TREND_METRICS.items()
    )
    daily_metrics.sparkSession.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION executive_dashboard(start_date DATE, end_date DATE)
        RETURNS TABLE RETURN SELECT {", ".join(_RANGE_AGGREGATES)} FROM {filtered_view_sql}"""
    )
    daily_metrics.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION metric_trends(metric STRING, start_date DATE, end_date DATE)
        RETURNS TABLE RETURN
        SELECT *, {_TREND_DIRECTION} FROM (
            SELECT *, {", ".join(_MOVING_AVERAGES)} FROM (
                SELECT metric AS metric_name, created_date, CASE metric {when_clauses} END AS metric_value
                FROM {filtered_view_sql}))""")
