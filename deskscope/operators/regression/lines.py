"""Simple linear regression per group, for any number of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count, has_distinct_values
from deskscope.functions.distributions import (
    MIN_P_VALUE,
    regression_sample_size,
    t_critical,
    t_p,
)
from deskscope.functions.numeric import (
    all_finite,
    interval_bounds,
    alias_columns,
    safe_divide,
    square,
)
from deskscope.operators.core.joins import salted_join
from deskscope.operators.core.least_squares import RELATIVE_TOLERANCE
from deskscope.operators.core.reshape import explode_rows


def _fit_lines(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit ``y`` on ``x`` by least squares for each group with at least three points and nonzero variance in both."""
    stats_df = points_df.groupBy(*keys).agg(
        row_count().alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_syy("y", "x").alias("syy"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        (has_distinct_values("x") & has_distinct_values("y")).alias("has_spread"),
    )
    slope = safe_divide("sxy", "sxx")
    raw_r_squared = safe_divide(slope * F.col("sxy"), "syy")
    r_squared = F.when(raw_r_squared < 1 - RELATIVE_TOLERANCE, raw_r_squared).otherwise(
        1.0
    )
    return stats_df.filter(F.col("has_spread") & (F.col("n") > 2)).withColumns(
        {
            "slope": slope,
            "intercept": F.col("mean_y") - slope * F.col("mean_x"),
            "r_squared": r_squared,
            "residual_std": F.sqrt((1 - r_squared) * F.col("syy") / (F.col("n") - 2)),
        }
    )


def _select_finite_points(
    df: DataFrame, keys: Sequence[str], outcome: str, predictor: str
) -> DataFrame:
    xy_columns = {
        "x": F.col(predictor).cast("double"),
        "y": F.col(outcome).cast("double"),
    }
    return df.filter(all_finite([predictor, outcome])).select(
        *keys, *alias_columns(xy_columns)
    )


def simple_regressions(
    df: DataFrame,
    keys: Sequence[str],
    outcome: str,
    predictor: str,
    alpha: float = 0.05,
) -> DataFrame:
    """Fit one line per group, with standard errors, the slope's t-test and confidence interval, and residual range."""
    points_df = _select_finite_points(df, keys, outcome, predictor)
    lines_df = _fit_lines(points_df, keys).select(*keys, F.struct("*").alias("line"))
    # For a given y, the extreme residuals occur at the minimum and maximum x.
    x_bounds_df = points_df.groupBy(*keys, "y").agg(
        F.min("x").alias("left"), F.max("x").alias("right")
    )
    residuals = [
        F.col("y") - F.col("line.intercept") - F.col("line.slope") * F.col(end)
        for end in ("left", "right")
    ]
    fits_df = (
        salted_join(x_bounds_df, lines_df, keys, spread_by=["y"])
        .groupBy(*keys)
        .agg(
            F.first("line").alias("line"),
            F.min(F.least(*residuals)).alias("residual_min"),
            F.max(F.greatest(*residuals)).alias("residual_max"),
        )
        .select("line.*", "residual_min", "residual_max")
        .withColumn("critical", t_critical(F.col("n") - 2, alpha))
    )
    n = F.col("n")
    residual_std = F.col("residual_std")
    slope_se = residual_std / F.sqrt("sxx")
    return fits_df.select(
        *keys,
        n,
        "slope",
        "intercept",
        slope_se.alias("slope_se"),
        (residual_std * F.sqrt(1 / n + square("mean_x") / F.col("sxx"))).alias(
            "intercept_se"
        ),
        "r_squared",
        (1 - (1 - F.col("r_squared")) * (n - 1) / (n - 2)).alias("adj_r_squared"),
        F.coalesce(
            t_p(safe_divide("slope", slope_se), n - 2), F.lit(MIN_P_VALUE)
        ).alias("p_value"),
        *interval_bounds("slope", F.col("critical") * slope_se, "slope_ci"),
        residual_std,
        "residual_min",
        "residual_max",
    )


def prediction_intervals(
    df: DataFrame,
    keys: Sequence[str],
    outcome: str,
    predictor: str,
    alpha: float = 0.05,
) -> DataFrame:
    """Return prediction intervals for a new observation at each group's minimum, mean and maximum predictor value."""
    eval_points = explode_rows(
        {"point": F.lit(name), "x": F.col(f"{name}_x")}
        for name in ("min", "mean", "max")
    )
    lines_df = _fit_lines(_select_finite_points(df, keys, outcome, predictor), keys)
    se_factor = F.sqrt(
        1 + 1 / F.col("n") + square(F.col("x") - F.col("mean_x")) / F.col("sxx")
    )
    predicted = F.col("intercept") + F.col("slope") * F.col("x")
    return (
        lines_df.withColumn("critical", t_critical(F.col("n") - 2, alpha))
        .select("*", eval_points)
        .select(
            *keys,
            "point",
            F.col("x").alias(predictor),
            predicted.alias("predicted"),
            *interval_bounds(
                predicted,
                F.col("critical") * F.col("residual_std") * se_factor,
                "prediction",
            ),
        )
    )


def required_sample_sizes(
    df: DataFrame,
    keys: Sequence[str],
    outcome: str,
    predictor: str,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Return each group's actual sample size and the sample size required to detect its observed effect size."""
    return (
        _fit_lines(_select_finite_points(df, keys, outcome, predictor), keys)
        .select(
            *keys,
            "n",
            safe_divide("r_squared", 1 - F.col("r_squared")).alias("f_squared"),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
        .withColumn("n_needed", regression_sample_size("f_squared", 1, alpha, power))
        .withColumn("is_adequate", F.col("n") >= F.col("n_needed"))
    )
