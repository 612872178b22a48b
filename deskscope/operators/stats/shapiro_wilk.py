"""Shapiro-Wilk normality test using Royston's (1992) approximation, the most powerful test for small samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count, has_distinct_values
from deskscope.functions.distributions import MIN_P_VALUE, normal_cdf, normal_score
from deskscope.functions.numeric import (
    sum_columns,
    clip_lower,
    alias_columns,
    zero_if_null,
    polynomial,
    safe_divide,
    square,
)
from deskscope.operators.core.ranks import with_cumulative_counts, value_counts
from deskscope.operators.core.reshape import METRIC, VALUE, replicate_rows

# The largest sample size for which the p-value approximation was calibrated.
MAX_CALIBRATED_SAMPLE_SIZE = 5000

# Royston's polynomial coefficients, lowest degree first. These correct the two outermost weights, in 1 / sqrt(n).
_WEIGHT_CORRECTIONS = {
    1: (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    2: (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
}
# Shift, mean and log standard deviation of the normalized statistic for n <= 11, as polynomials in n.
_SMALL_SAMPLE_SHIFT = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_STD = (1.3822, -0.77857, 0.062767, -0.0020322)
# Mean and log standard deviation for n >= 12, as polynomials in log(n).
_LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_STD = (-0.4803, -0.082676, 0.0030302)


def _score_sums(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate order statistics and their normal scores per group, with separate terms for the outermost pairs."""
    group_cols = [*keys, METRIC]
    sample_size = F.col("n_total")
    score = F.col("score")
    value = F.col(VALUE)
    rank = F.col("n_before") + F.col("offset") + 1
    depth = F.least(rank, sample_size + 1 - rank)
    is_inner = depth > F.when(sample_size > 5, 2).otherwise(1)
    agg_exprs = {
        "n": row_count(),
        "squares": F.when(has_distinct_values(value), row_count() * F.var_pop(value)),
        "score_squares": F.sum(square(score)),
        "inner_squares": F.sum(F.when(is_inner, square(score))),
        "inner_products": F.sum(F.when(is_inner, score * value)),
    }
    for pair in _WEIGHT_CORRECTIONS:
        is_in_pair = (depth == pair) & ~is_inner
        agg_exprs[f"score_{pair}"] = F.max(F.when(is_in_pair, score))
        agg_exprs[f"range_{pair}"] = F.sum(F.when(is_in_pair, F.signum(score) * value))
    return (
        replicate_rows(
            with_cumulative_counts(value_counts(df, keys, metrics), group_cols),
            F.col("n"),
        )
        .withColumn("score", normal_score((rank - 3 / 8) / (sample_size + 1 / 4)))
        .groupBy(*group_cols)
        .agg(*alias_columns(agg_exprs))
    )


def _w_statistic() -> Column:
    outer_weights = {
        pair: zero_if_null(
            F.col(f"score_{pair}") / F.sqrt("score_squares")
            + polynomial(1 / F.sqrt("n"), correction)
        )
        for pair, correction in _WEIGHT_CORRECTIONS.items()
    }
    inner_scale = F.sqrt(
        safe_divide(
            1 - 2 * sum_columns(square(weight) for weight in outer_weights.values()),
            "inner_squares",
        )
    )
    weighted_sum = inner_scale * F.col("inner_products") + sum_columns(
        outer_weights[pair] * zero_if_null(f"range_{pair}") for pair in outer_weights
    )
    numerator = F.when(F.col("n") == 3, square("range_1") / 2).otherwise(
        square(weighted_sum)
    )
    return F.least(numerator / F.col("squares"), F.lit(1.0))


def _p_value(w: Column, n: Column) -> Column:
    def upper_tail(
        normalized: Column,
        x: Column,
        mean_coeffs: Sequence[float],
        log_std_coeffs: Sequence[float],
    ) -> Column:
        return normal_cdf(
            (polynomial(x, mean_coeffs) - normalized)
            / F.exp(polynomial(x, log_std_coeffs))
        )

    log_one_minus_w = F.log1p(-w)
    p_value = (
        F.when(n == 3, 6 / math.pi * F.asin(F.sqrt(w)) - 2)
        .when(
            n <= 11,
            upper_tail(
                -F.log(polynomial(n, _SMALL_SAMPLE_SHIFT) - log_one_minus_w),
                n,
                _SMALL_SAMPLE_MEAN,
                _SMALL_SAMPLE_LOG_STD,
            ),
        )
        .otherwise(
            upper_tail(
                log_one_minus_w, F.log(n), _LARGE_SAMPLE_MEAN, _LARGE_SAMPLE_LOG_STD
            )
        )
    )
    return clip_lower(p_value, MIN_P_VALUE)


def shapiro_wilk(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Compute the W statistic for each key and metric with at least three values and nonzero variance.

    A p-value is returned for every sample size. Above 5,000 values it is extrapolated and ``is_calibrated`` is false.
    """
    return (
        _score_sums(df, keys, metrics)
        .filter((F.col("n") >= 3) & (F.col("squares") > 0))
        .select(*keys, METRIC, "n", _w_statistic().alias("w_statistic"))
        .withColumn("p_value", _p_value(F.col("w_statistic"), F.col("n")))
        .withColumn("is_normal", F.col("p_value") > alpha)
        .withColumn("is_calibrated", F.col("n") <= MAX_CALIBRATED_SAMPLE_SIZE)
    )
