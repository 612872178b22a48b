"""Aggregate expressions with fixed-size buffers, so hot keys are partially aggregated before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskscope.functions.numeric import clip, percent, safe_divide


def row_count() -> Column:
    """Count the rows in the group."""
    return F.count(F.lit(1))


def percent_of_rows(condition: Column) -> Column:
    """Return the percentage of rows in the group that satisfy ``condition``."""
    return percent(F.count_if(condition), row_count())


def has_distinct_values(value: Column | str) -> Column:
    """Check whether the group has at least two distinct values, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def sample_variance(value: Column | str) -> Column:
    """Return the sample variance: exactly zero for constant values and null for fewer than two values."""
    return F.when(has_distinct_values(value), F.var_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return Pearson's r, or null if either column is constant. ``x`` and ``y`` must be null on the same rows."""
    estimate = safe_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        has_distinct_values(x) & has_distinct_values(y), clip(estimate, -1.0, 1.0)
    )
