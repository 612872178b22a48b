"""Tail probabilities and critical values as column expressions.

Spark SQL has no distribution functions, but it ships Apache Commons Math and can call static methods through
``reflect``. This computes p-values for any number of groups in the JVM, without Python workers.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskscope.functions.numeric import (
    sum_columns,
    all_of,
    as_column,
    polynomial,
    safe_divide,
    square,
)

MIN_P_VALUE = 1e-12

# Above this many degrees of freedom, Student's t matches the normal distribution to about nine digits, which
# exceeds the precision of the incomplete beta function in that range.
_NORMAL_LIMIT_DF = 1e9
_NEWTON_STEPS = 6
_BISECTION_STEPS = 40

# The noncentrality bound covers all typical power targets. Only a near-perfect fit exceeds the Poisson term limit.
_NONCENTRALITY_UPPER_BOUND = 100
_MAX_POISSON_TERMS = 1000

# Acklam's rational approximations of the normal quantile: numerator and denominator, lowest power first.
_CENTRAL_QUANTILE_COEFFS = (
    (
        2.50662827745924,
        -30.6647980661472,
        138.357751867269,
        -275.9285104469687,
        220.9460984245205,
        -39.6968302866538,
    ),
    (
        1.0,
        -13.28068155288572,
        66.80131188771972,
        -155.6989798598866,
        161.5858368580409,
        -54.47609879822406,
    ),
)
_TAIL_QUANTILE_COEFFS = (
    (
        2.938163982699,
        4.374664141465,
        -2.549732539344,
        -2.400758277162,
        -0.3223964580411,
        -0.00778489400243,
    ),
    (1.0, 3.754408661907, 2.445134137143, 0.32246712907, 0.007784695709041),
)
_TAIL_THRESHOLD = 0.02425


def _call_special_function(method: str, *args: Column | float) -> Column:
    class_name, method_name = method.split(".")
    double_args = [as_column(arg).cast("double") for arg in args]
    result = F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *double_args,
    )
    return F.when(all_of(arg.isNotNull() for arg in double_args), result.cast("double"))


def _as_p_value(tail_prob: Column, *inputs: Column) -> Column:
    is_defined = all_of(value.isNotNull() & ~F.isnan(value) for value in inputs)
    return F.when(is_defined, F.greatest(tail_prob, F.lit(MIN_P_VALUE)))


def normal_quantile(probability: float) -> float:
    """Return the standard normal quantile, rounded to six decimals to match published tables (1.959964 for 0.975)."""
    return round(NormalDist().inv_cdf(probability), 6)


def z_critical(alpha: float) -> float:
    """Return the two-sided normal critical value at significance level ``alpha``."""
    return normal_quantile(1 - alpha / 2)


def normal_cdf(z: Column | str) -> Column:
    """Evaluate the standard normal CDF at ``z``."""
    return _call_special_function("Erf.erfc", -as_column(z) / math.sqrt(2)) / 2


def normal_score(probability: Column) -> Column:
    """Approximate the standard normal quantile to nine digits, for a probability strictly between 0 and 1.

    Uses only built-in arithmetic, so it is cheap enough to evaluate on every row.
    """
    offset = probability - 0.5
    tail_prob = F.least(probability, 1 - probability)
    central_z = offset * safe_divide(
        *[polynomial(offset * offset, coeffs) for coeffs in _CENTRAL_QUANTILE_COEFFS]
    )
    lower_tail_z = safe_divide(
        *[
            polynomial(F.sqrt(-2 * F.log(tail_prob)), coeffs)
            for coeffs in _TAIL_QUANTILE_COEFFS
        ]
    )
    return F.when(
        tail_prob < _TAIL_THRESHOLD, -F.signum(offset) * lower_tail_z
    ).otherwise(central_z)


def normal_p(z: Column | str) -> Column:
    """Return the two-sided p-value of a z-score."""
    z = as_column(z)
    return _as_p_value(2 * normal_cdf(-F.abs(z)), z)


def _t_two_tailed_probability(t: Column, df: Column) -> Column:
    exact_prob = _call_special_function(
        "Beta.regularizedBeta", safe_divide(df, df + square(t)), df / 2, 0.5
    )
    return F.when(df > _NORMAL_LIMIT_DF, 2 * normal_cdf(-F.abs(t))).otherwise(
        exact_prob
    )


def t_p(t: Column | str, df: Column | str | float) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    t, df = as_column(t), as_column(df)
    return _as_p_value(_t_two_tailed_probability(t, df), t, df)


def f_p(
    f: Column | str, df_between: Column | str | float, df_within: Column | str | float
) -> Column:
    """Return the upper-tail p-value of an F statistic."""
    f = as_column(f)
    dfn = as_column(df_between)
    dfd = as_column(df_within)
    # Cap the denominator degrees of freedom: far above the numerator's, larger values only add rounding error.
    capped_dfd = F.least(dfd, _NORMAL_LIMIT_DF + 1e6 * dfn)
    tail_prob = _call_special_function(
        "Beta.regularizedBeta",
        safe_divide(capped_dfd, capped_dfd + dfn * f),
        capped_dfd / 2,
        dfn / 2,
    )
    return _as_p_value(tail_prob, f, dfn, dfd)


def chi_square_p(statistic: Column | str, df: Column | str | float) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    statistic = as_column(statistic)
    df = as_column(df)
    clipped = F.least(F.greatest(statistic, F.lit(0.0)), 10 * df + 1000.0)
    return _as_p_value(
        _call_special_function("Gamma.regularizedGammaQ", df / 2, clipped / 2),
        statistic,
        df,
    )


def kolmogorov_p(scaled_distance: Column | str) -> Column:
    """Return the asymptotic p-value of ``sqrt(n)`` times the Kolmogorov-Smirnov distance.

    Uses the theta series below 1 and the alternating series otherwise, so that four terms reach double precision.
    """
    x = as_column(scaled_distance)
    alternating = sum_columns(
        2 * (-1) ** (k - 1) * F.exp(-2 * k * k * square(x)) for k in range(1, 5)
    )
    theta = sum_columns(
        F.exp(safe_divide(-((k * math.pi) ** 2) / 8, square(x))) for k in (1, 3, 5, 7)
    )
    tail_prob = (
        F.when(x >= 1, alternating)
        .when(x > 0, 1 - safe_divide(math.sqrt(2 * math.pi) * theta, x))
        .otherwise(1.0)
    )
    return _as_p_value(tail_prob, x)


def t_critical(df: Column | str | float, alpha: float = 0.05) -> Column:
    """Return the two-sided critical value of Student's t, or null if ``df`` is not positive.

    The log tail probability is concave and almost linear in log t, so a few Newton iterations in log-log space
    converge to double precision, starting from the normal critical value.
    """
    df = F.when(as_column(df) > 0, as_column(df).cast("double"))
    log_normalizer = (
        -_call_special_function("Beta.logBeta", df / 2, 0.5) - F.log(df) / 2
    )

    def newton_step(t: Column, _step: Column) -> Column:
        tail_prob = _t_two_tailed_probability(t, df)
        density = F.exp(log_normalizer - (df + 1) / 2 * F.log1p(square(t) / df))
        return t * F.exp(
            F.log(tail_prob / alpha) * safe_divide(tail_prob, 2 * t * density)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)),
        F.lit(z_critical(alpha)),
        newton_step,
    )


def _log_bisect(
    predicate: Callable[[Column], Column],
    low: Column,
    high: Column,
    whole: bool = False,
) -> Column:
    """Bisect on a log scale for the smallest value above ``low`` satisfying ``predicate`` (an integer if ``whole``)."""

    def bisection_step(bounds: Column, _step: Column) -> Column:
        midpoint = (
            F.round(F.sqrt(bounds[0] * bounds[1]))
            if whole
            else F.sqrt(bounds[0] * bounds[1])
        )
        next_bounds = F.when(
            predicate(midpoint), F.array(bounds[0], midpoint)
        ).otherwise(F.array(midpoint, bounds[1]))
        return F.when(F.array_contains(bounds, midpoint), bounds).otherwise(next_bounds)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        F.array(low, high).cast("array<double>"),
        bisection_step,
    )[1]


def _f_test_power(
    noncentrality: Column, df_between: int, df_within: Column, alpha: float
) -> Column:
    """Compute the power of an F test as a Poisson mixture of beta tail probabilities at the critical value."""
    poisson_mean = noncentrality / 2

    def tail_probability(f: Column, k: Column | int = 0) -> Column:
        x = df_within / (df_within + df_between * f)
        return _call_special_function(
            "Beta.regularizedBeta", x, df_within / 2, df_between / 2 + k
        )

    def compute_power(critical_value: Column) -> Column:
        def subtract_type_ii_error(power: Column, k: Column) -> Column:
            weight = F.exp(
                k * F.log(poisson_mean)
                - poisson_mean
                - _call_special_function("Gamma.logGamma", k + 1)
            )
            return power - weight * (1 - tail_probability(critical_value, k))

        max_k = F.least(
            F.ceil(poisson_mean + 8 * F.sqrt(poisson_mean) + 8),
            F.lit(_MAX_POISSON_TERMS),
        )
        return F.aggregate(
            F.sequence(F.lit(0), max_k), F.lit(1.0), subtract_type_ii_error
        )

    critical_value = _log_bisect(
        lambda f: tail_probability(f) <= alpha, F.lit(0.1), F.lit(1e8)
    )
    # Wrap the critical value in an array so it is evaluated once instead of once per term.
    return F.transform(F.array(critical_value), compute_power)[0]


def regression_sample_size(
    effect_size: Column | str,
    num_predictors: int,
    alpha: float = 0.05,
    power: float = 0.8,
) -> Column:
    """Return the minimum sample size for a regression F test to reach ``power`` at ``effect_size`` (Cohen's f-squared).

    Returns null if the effect is too small to detect even with billions of rows.
    """
    effect_size, num_params = as_column(effect_size), F.lit(num_predictors + 1)

    def has_sufficient_power(n: Column) -> Column:
        return (
            _f_test_power(n * effect_size, num_predictors, n - num_params, alpha)
            >= power
        )

    upper_bound = 4 * num_params + F.ceil(_NONCENTRALITY_UPPER_BOUND / effect_size)
    return F.when(
        effect_size > 1 / _NORMAL_LIMIT_DF,
        _log_bisect(has_sufficient_power, num_params, upper_bound, whole=True).cast(
            "long"
        ),
    )
