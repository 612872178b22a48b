"""One-sample and two-sample statistics computed from aggregated counts, sums and variances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskscope.functions.aggregates import sample_variance
from deskscope.functions.distributions import t_critical, z_critical
from deskscope.functions.numeric import (
    as_column,
    clip_lower,
    alias_columns,
    zero_if_null,
    safe_divide,
    square,
)

# Minimum sample size at which the mean's confidence interval uses the normal instead of the t distribution.
LARGE_SAMPLE_SIZE = 30
# Minimum sample size for which the D'Agostino-Pearson approximation is valid.
DAGOSTINO_MIN_VALUES = 20


def sample_stats_agg(value: Column | str, condition: Column | None = None) -> Column:
    """Aggregate the non-null values into the count, sum and variance struct that ``SampleStats`` reads."""
    value = (
        as_column(value) if condition is None else F.when(condition, as_column(value))
    )
    return F.struct(
        *alias_columns(
            {
                "n": F.count(value),
                "total": F.sum(value),
                "variance": sample_variance(value),
            }
        )
    )


class SampleStats:
    """The fields of a ``sample_stats_agg`` struct and the statistics derived from them."""

    def __init__(self, stats: Column | str):
        stats = as_column(stats)
        self.n = stats["n"]
        self.total = stats["total"].cast("double")
        self.variance = stats["variance"]
        self.mean = safe_divide(self.total, self.n)
        self.variance_of_mean = safe_divide(self.variance, self.n)

    def margin(self, alpha: float) -> Column:
        """Return the margin of error of the mean (the confidence interval half-width)."""
        critical_value = F.when(
            self.n < LARGE_SAMPLE_SIZE, t_critical(self.n - 1, alpha)
        ).otherwise(z_critical(alpha))
        return critical_value * F.sqrt(self.variance_of_mean)


class MeanComparison:
    """Compare two independent sample means. Differences use ``second - first``; t statistics use ``first - second``."""

    def __init__(self, first: SampleStats, second: SampleStats):
        self.difference = second.mean - first.mean

        error_variance = first.variance_of_mean + second.variance_of_mean
        self.welch_error = F.sqrt(error_variance)
        self.welch_t = safe_divide(-self.difference, self.welch_error)
        self.welch_df = safe_divide(
            square(error_variance),
            safe_divide(square(first.variance_of_mean), first.n - 1)
            + safe_divide(square(second.variance_of_mean), second.n - 1),
        )

        self.pooled_df = first.n + second.n - 2
        pooled_std = F.sqrt(
            safe_divide(
                (first.n - 1) * first.variance + (second.n - 1) * second.variance,
                self.pooled_df,
            )
        )
        self.pooled_t = safe_divide(
            -self.difference,
            pooled_std * F.sqrt(safe_divide(1, first.n) + safe_divide(1, second.n)),
        )

        self.cohens_d = zero_if_null(safe_divide(self.difference, pooled_std))
        self.standardized_difference = safe_divide(
            self.difference, F.sqrt((first.variance + second.variance) / 2)
        )


class RateComparison:
    """Compare the proportions of two independent binary samples using a continuity-corrected chi-square statistic."""

    def __init__(self, first: SampleStats, second: SampleStats):
        self.difference = second.mean - first.mean
        n_total = first.n + second.n
        n_product = first.n.cast("double") * second.n
        pooled_rate = safe_divide(first.total + second.total, n_total)
        pooled_variance = pooled_rate * (1 - pooled_rate)
        self.pooled_error = F.sqrt(safe_divide(pooled_variance * n_total, n_product))
        # All four cells of a 2x2 contingency table deviate from their expected counts by the same amount.
        deviation = safe_divide(
            F.abs(first.total * second.n - second.total * first.n), n_total
        )
        self.chi_square = safe_divide(
            square(clip_lower(deviation - 0.5, 0.0)) * n_total,
            n_product * pooled_variance,
        )
        self.cramers_v = F.sqrt(safe_divide(self.chi_square, n_total))


def dagostino_k_squared(
    count: Column | str, skewness: Column | str, excess_kurtosis: Column | str
) -> Column:
    """Compute the D'Agostino-Pearson normality statistic from population moments; return null for small samples."""
    n = F.when(
        as_column(count) >= DAGOSTINO_MIN_VALUES, as_column(count).cast("double")
    )
    return square(_skewness_z_score(n, as_column(skewness))) + square(
        _kurtosis_z_score(n, as_column(excess_kurtosis))
    )


def _skewness_z_score(n: Column, skewness: Column) -> Column:
    """Convert skewness to a z-score with a Johnson SU curve matched to its variance and kurtosis (D'Agostino, 1970)."""
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared_minus_one = 2 * kurtosis / (F.sqrt(2 * kurtosis + 4) + 2)
    return F.asinh(skewness * F.sqrt(w_squared_minus_one / (2 * variance))) / F.sqrt(
        F.log1p(w_squared_minus_one) / 2
    )


def _kurtosis_z_score(n: Column, excess_kurtosis: Column) -> Column:
    """Convert kurtosis to a z-score with a cube-root transform matched to three moments (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / (square(n + 1) * (n + 3) * (n + 5))
    standardized = (excess_kurtosis + 6 / (n + 1)) / F.sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    shape = 6 + 8 * (2 + F.sqrt(square(skew) + 4)) / square(skew)
    cube_root = F.cbrt(
        safe_divide(1 - 2 / shape, 1 + standardized * F.sqrt(2 / (shape - 4)))
    )
    return (1 - 2 / (9 * shape) - cube_root) * F.sqrt(4.5 * shape)
