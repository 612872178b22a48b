"""Descriptive statistics and normality tests per group and metric."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import has_distinct_values
from deskscope.functions.distributions import chi_square_p, kolmogorov_p, normal_cdf
from deskscope.functions.numeric import alias_columns, percent, safe_divide, square
from deskscope.functions.samples import dagostino_k_squared
from deskscope.operators.core.joins import salted_join
from deskscope.operators.core.percentiles import percentile_position, value_at
from deskscope.operators.core.ranks import with_cumulative_counts, value_counts
from deskscope.operators.core.reshape import METRIC, VALUE
from deskscope.session import checkpoint_dataframe

PROFILE_PERCENTILES = (5, 10, 25, 75, 90, 95, 99)


def _central_moments() -> list[Column]:
    """Return central moment aggregates ``m2`` to ``m4`` over value counts. They are exactly zero for constant data."""
    n = F.col("n")
    return [
        F.when(
            has_distinct_values(VALUE), F.sum(n * F.pow("deviation", power)) / F.sum(n)
        )
        .otherwise(0.0)
        .alias(f"m{power}")
        for power in (2, 3, 4)
    ]


def _shape_stats() -> dict[str, Column]:
    return {
        "skewness": safe_divide("m3", F.pow("m2", 1.5)),
        "kurtosis": safe_divide("m4", square("m2")) - 3,
    }


def describe(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Compute summary statistics and exact percentiles per key and metric. Mode ties resolve to the smallest value."""
    n, value = F.col("n"), F.col(VALUE)
    percentile_aggs = {
        f"p{percentile}": value_at(percentile_position(percentile / 100))
        for percentile in PROFILE_PERCENTILES
    }
    summary_df = (
        with_cumulative_counts(value_counts(df, keys, metrics), [*keys, METRIC])
        .withColumns({"low": value, "high": value})
        .groupBy(*keys, METRIC)
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * value) / F.sum(n)).alias("mean"),
            value_at(percentile_position(0.5)).alias("median"),
            F.min_by(value, F.struct(-n, value)).alias("mode_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *_central_moments(),
            *alias_columns(percentile_aggs),
        )
    )
    variance = safe_divide(n * F.col("m2"), n - 1)
    std = F.sqrt(variance)
    return summary_df.select(
        *keys,
        METRIC,
        n,
        "mean",
        "median",
        "mode_value",
        std.alias("std"),
        variance.alias("variance"),
        "min_value",
        "max_value",
        (F.col("max_value") - F.col("min_value")).alias("value_range"),
        (F.col("p75") - F.col("p25")).alias("iqr"),
        *alias_columns(_shape_stats()),
        percent(std, "mean").alias("cv_pct"),
        (std / F.sqrt(n)).alias("sem"),
        *percentile_aggs,
    )


def normality(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run the D'Agostino-Pearson and Kolmogorov-Smirnov tests per key and metric, skipping constant groups.

    ``is_normal`` is true if at least one test fails to reject normality.
    """
    group_keys, n = [*keys, METRIC], F.col("n")
    counts_df = checkpoint_dataframe(
        with_cumulative_counts(value_counts(df, keys, metrics), group_keys)
    )
    moments_df = (
        counts_df.groupBy(*group_keys).agg(*_central_moments()).filter(F.col("m2") > 0)
    )
    ecdf_lower = F.col("n_before") / F.col("n_total")
    ecdf_upper = (F.col("n_before") + n) / F.col("n_total")
    statistics_df = (
        salted_join(counts_df, moments_df, group_keys, spread_by=[VALUE])
        .withColumn("expected", normal_cdf(F.col("deviation") / F.sqrt("m2")))
        .groupBy(*group_keys)
        .agg(
            F.sum(n).alias("n"),
            *[
                F.max(statistic).alias(name)
                for name, statistic in _shape_stats().items()
            ],
            F.max(
                F.greatest(
                    F.col("expected") - ecdf_lower, ecdf_upper - F.col("expected")
                )
            ).alias("ks_statistic"),
        )
        .withColumn(
            "dagostino_statistic", dagostino_k_squared("n", "skewness", "kurtosis")
        )
    )
    return statistics_df.select(
        *group_keys,
        "n",
        "dagostino_statistic",
        chi_square_p("dagostino_statistic", 2).alias("dagostino_p"),
        "ks_statistic",
        kolmogorov_p(F.col("ks_statistic") * F.sqrt("n")).alias("ks_p"),
    ).withColumn("is_normal", F.greatest("dagostino_p", "ks_p") > alpha)
