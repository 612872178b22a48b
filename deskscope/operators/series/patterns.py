"""Trend, seasonality, anomaly and change point detection for every series in a series table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count, has_distinct_values
from deskscope.functions.labels import bucket_label_exclusive
from deskscope.functions.numeric import clip_lower, percent, safe_divide, square
from deskscope.operators.series.grid import (
    ordered_series_window,
    forward_backward_fill,
    full_series_window,
)

DAYS_PER_WEEK = 7

# An absolute daily slope below this threshold is classified as stable. Trend strength is bucketed by R-squared.
STABLE_SLOPE_THRESHOLD = 0.01
TREND_STRENGTHS = {"Weak": 0.3, "Moderate": 0.7, "Strong": float("inf")}

# Minimum number of full periods needed to estimate seasonality, and the strength above which a series is seasonal.
MIN_PERIODS = 4
SEASONAL_STRENGTH_THRESHOLD = 0.1


def compute_trends(
    series_df: DataFrame,
    keys: Sequence[str],
    value: str,
    window_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Fit and classify a least-squares linear trend for each series.

    Also reports the percent change between the means of the first and last ``window_days`` days.
    """
    n = row_count().cast("double")
    index = F.col("day_index")
    y = F.col(value).cast("double")
    ss_index = n * (square(n) - 1) / 12
    slope = safe_divide(F.sum((index - F.col("last_index") / 2) * y), ss_index)
    start_mean = F.avg(F.when(index < window_days, y))
    end_mean = F.avg(F.when(index > F.col("last_index") - window_days, y))
    trends_df = (
        series_df.withColumn("last_index", F.max(index).over(full_series_window(keys)))
        .groupBy(*keys)
        .agg(
            row_count().cast("int").alias("day_count"),
            slope.alias("slope"),
            F.when(
                has_distinct_values(y),
                safe_divide(square(slope) * ss_index, n * F.var_pop(y)),
            ).alias("r_squared"),
            F.when(n >= window_days, percent(end_mean - start_mean, start_mean)).alias(
                "moving_avg_change_pct"
            ),
        )
    )
    slope = F.col("slope")
    is_stable = F.abs(slope) < STABLE_SLOPE_THRESHOLD
    trend_type = (
        F.when(is_stable, "Stable")
        .when(slope > 0, "Increasing")
        .when(slope < 0, "Decreasing")
    )
    return trends_df.filter(F.col("day_count") > 1).select(
        *keys,
        "day_count",
        slope,
        (7 * slope).alias("weekly_change"),
        (30 * slope).alias("monthly_change"),
        "r_squared",
        trend_type.alias("trend_type"),
        bucket_label_exclusive("r_squared", TREND_STRENGTHS).alias("trend_strength"),
        "moving_avg_change_pct",
    )


def _with_components(
    series_df: DataFrame, keys: Sequence[str], value: str, period: int
) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``residual``, which are null for series too short to decompose."""
    centred_window = ordered_series_window(keys).rowsBetween(
        -(period // 2), (period - 1) // 2
    )
    has_min_periods = row_count().over(full_series_window(keys)) >= MIN_PERIODS * period
    is_window_full = F.count(value).over(centred_window) == period
    detrended = F.col(value) - F.col("raw_trend")
    return (
        series_df.withColumn(
            "centred",
            F.when(has_min_periods & is_window_full, F.avg(value).over(centred_window)),
        )
        .withColumn(
            "raw_trend",
            (F.col("centred") + F.lag("centred").over(ordered_series_window(keys))) / 2,
        )
        .withColumns(
            {
                "trend": forward_backward_fill("raw_trend", keys),
                "phase": F.col("day_index") % period,
            }
        )
        .withColumn(
            "seasonal", F.avg(detrended).over(full_series_window([*keys, "phase"]))
        )
        .withColumn("residual", F.coalesce(detrended, "seasonal") - F.col("seasonal"))
    )


def decompose(
    series_df: DataFrame, keys: Sequence[str], value: str, period: int = DAYS_PER_WEEK
) -> DataFrame:
    """Apply classical additive decomposition to each series spanning at least four periods.

    At both ends, where the centred moving average is undefined, the trend is filled from the nearest day and the
    residual is 0.
    """
    components_df = _with_components(series_df, keys, value, period).filter(
        F.col("trend").isNotNull()
    )
    return components_df.select(
        *keys, "series_date", value, "trend", "seasonal", "residual"
    )


def measure_seasonality(
    series_df: DataFrame, keys: Sequence[str], value: str, period: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute the seasonal strength and the peak and trough seasonal factors of each series.

    Strength is the fraction of detrended variance explained by the seasonal component.
    """
    detrended_variance = F.var_pop(F.col("seasonal") + F.col("residual"))
    explained_ratio = clip_lower(
        1 - safe_divide(F.var_pop("residual"), detrended_variance), 0.0
    )
    strength = F.when(detrended_variance >= 1e-18, explained_ratio).otherwise(0.0)
    return (
        _with_components(series_df, keys, value, period)
        .groupBy(*keys)
        .agg(
            row_count().cast("int").alias("day_count"),
            strength.alias("seasonal_strength"),
            (strength > SEASONAL_STRENGTH_THRESHOLD).alias("has_seasonality"),
            F.max("seasonal").alias("peak_factor"),
            F.min("seasonal").alias("trough_factor"),
        )
    )


def detect_anomalies(
    series_df: DataFrame, keys: Sequence[str], value: str, threshold: float = 3.0
) -> DataFrame:
    """Return rows whose absolute z-score exceeds ``threshold``, using each series' sample standard deviation."""
    return (
        series_df.select(
            *keys,
            "series_date",
            value,
            F.avg(value).over(full_series_window(keys)).alias("series_mean"),
            F.stddev_samp(value).over(full_series_window(keys)).alias("series_std"),
        )
        .withColumn(
            "z_score", safe_divide(F.col(value) - F.col("series_mean"), "series_std")
        )
        .filter(F.abs("z_score") > threshold)
    )


def detect_change_points(
    series_df: DataFrame,
    keys: Sequence[str],
    value: str,
    min_spacing: int = 5,
    threshold: float = 1.5,
) -> DataFrame:
    """Detect level shifts with CUSUM, returning the last day before each shift and its direction ('up' or 'down').

    Change points are local extrema of the cumulative sum of deviations from the mean whose magnitude exceeds
    ``threshold`` standard deviations. They must be at least ``min_spacing`` days from each other and from both ends.
    """
    y = F.col(value).cast("double")
    index = F.col("day_index")
    full_window = full_series_window(keys)
    # Scale the CUSUM by the day count so integer inputs stay exact and rounding can't break ties between adjacent rows.
    cusum_df = series_df.withColumns(
        {
            "days": row_count().over(full_window),
            "limit": F.nullif(
                threshold * F.stddev_pop(y).over(full_window), F.lit(0.0)
            ),
            "scaled": row_count().over(full_window)
            * F.sum(y).over(ordered_series_window(keys))
            - (index + 1) * F.sum(y).over(full_window),
        }
    )
    scaled_cusum = F.col("scaled")
    cusum = F.col("scaled") / F.col("days")
    neighbours = [
        shift_fn("scaled").over(ordered_series_window(keys))
        for shift_fn in (F.lag, F.lead)
    ]
    is_peak = (scaled_cusum > F.greatest(*neighbours)) & (cusum > F.col("limit"))
    is_trough = (scaled_cusum < F.least(*neighbours)) & (cusum < -F.col("limit"))
    candidates_df = (
        cusum_df.withColumns(
            {"cusum": cusum, "direction": F.when(is_peak, "down").when(is_trough, "up")}
        )
        .filter(
            F.col("direction").isNotNull()
            & index.between(min_spacing, F.col("days") - min_spacing - 1)
        )
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("series_date", "day_index", "cusum", "direction")
                )
            ).alias("found")
        )
    )

    def enforce_min_spacing(acc: Column, candidate: Column) -> Column:
        distance = (
            candidate["day_index"] - F.try_element_at(acc, F.lit(-1))["day_index"]
        )
        return F.when(distance < min_spacing, acc).otherwise(
            F.concat(acc, F.array(candidate))
        )

    return candidates_df.select(
        *keys,
        F.inline(F.aggregate("found", F.slice("found", 1, 0), enforce_min_spacing)),
    )
