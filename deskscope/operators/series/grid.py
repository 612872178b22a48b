"""Resample events into gap-filled time series.

A *series table* has key columns, ``series_date``, ``day_index`` (the zero-based period index) and value columns.
Events are aggregated before sorting, so the size of a series is bounded by its date range regardless of key skew.
This lets the operators in this package process each series in a single window partition or array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskscope.functions.numeric import alias_columns

PERIODS = ("day", "week", "month")


def ordered_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``series_date``."""
    return Window.partitionBy(*keys).orderBy("series_date")


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window over each series that shares its sort with ``ordered_series_window``."""
    return ordered_series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def forward_backward_fill(value: Column | str, keys: Sequence[str]) -> Column:
    """Forward-fill nulls within each series, then backward-fill any leading nulls."""
    expanding_window = ordered_series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.coalesce(
        F.last(value, True).over(expanding_window),
        F.first(value, True).over(full_series_window(keys)),
    )


def resample_events(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, Column],
    period: str = "day",
) -> DataFrame:
    """Aggregate events per key and period, from each key's first period to its last.

    Periods without events are forward-filled and flagged with ``is_filled``. Weeks start on Monday.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    event_date = F.col(time_col).cast("date")
    step = F.expr(f"INTERVAL 1 {period}")
    aggregated_df = (
        events_df.filter(event_date.isNotNull())
        .groupBy(
            *keys,
            (event_date if period == "day" else F.trunc(event_date, period)).alias(
                "series_date"
            ),
        )
        .agg(*alias_columns(aggregations))
    )
    fill_end_date = F.coalesce(
        F.lead("series_date").over(ordered_series_window(keys)) - step, "series_date"
    )
    date_ranges_df = aggregated_df.select(
        *keys,
        F.sequence("series_date", fill_end_date, step).alias("dates"),
        *[forward_backward_fill(name, keys).alias(name) for name in aggregations],
    )
    return date_ranges_df.select(
        "*", F.posexplode("dates").alias("repeat", "series_date")
    ).select(
        *keys,
        "series_date",
        (F.row_number().over(ordered_series_window(keys)) - 1).alias("day_index"),
        *aggregations,
        (F.col("repeat") > 0).alias("is_filled"),
    )
