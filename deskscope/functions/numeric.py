"""Null-aware arithmetic that behaves the same with ANSI mode on or off."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str | float) -> Column:
    """Convert a column name to a column reference, or a number to a literal."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite: false for NaN and infinities, null for null input."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def all_finite(column_names: Iterable[str]) -> Column:
    """Check whether all the named columns are finite in a row."""
    return all_of(is_finite(name) for name in column_names)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def safe_divide(
    numerator: Column | str | float, denominator: Column | str | float
) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return safe_divide(as_column(part) * 100.0, total)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(as_column(value), F.lit(0))


def square(value: Column | str) -> Column:
    """Square the value as a double, avoiding integer overflow on large counts."""
    return F.pow(as_column(value), 2.0)


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x``, with coefficients ordered lowest power first."""
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        reversed(coefficients),
        F.lit(0.0),
    )


def clip_lower(value: Column | str, lower: float) -> Column:
    """Clip the value to a minimum of ``lower``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).otherwise(value)


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clip the value to the inclusive bounds, preserving nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def interval_bounds(
    centre: Column | str, margin: Column | str, prefix: str = "ci"
) -> list[Column]:
    """Return the ``<prefix>_lower`` and ``<prefix>_upper`` columns of a symmetric interval."""
    centre = as_column(centre)
    margin = as_column(margin)
    return [
        (centre - margin).alias(f"{prefix}_lower"),
        (centre + margin).alias(f"{prefix}_upper"),
    ]
