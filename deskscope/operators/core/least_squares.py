"""Least squares from sufficient statistics.

One aggregation reduces any number of rows to their means and covariances. Any linear model over those
columns can then be fitted by solving a system with one equation per predictor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count, has_distinct_values
from deskscope.functions.distributions import t_critical, t_p
from deskscope.functions.numeric import (
    sum_columns,
    all_finite,
    alias_columns,
    safe_divide,
)

INTERCEPT = "intercept"

# A fraction of variance below this is rounding error: the predictors are collinear, or the fit is perfect.
RELATIVE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """The row count, means and scatter matrix (centred sums of products) of a set of columns."""

    names: Sequence[str]
    n: int
    weight: float
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def from_row(cls, names: Sequence[str], row: Row) -> Moments:
        """Build an instance from the struct produced by ``moments_agg``."""
        size = len(names)
        if not row.weight:
            return cls(names, row.n, 0.0, np.zeros(size), np.zeros((size, size)))
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = row.covariances
        covariances = (upper + np.triu(upper, 1).T) * np.outer(row.varying, row.varying)
        return cls(
            names, row.n, row.weight, np.array(row.means), covariances * row.weight
        )

    def _places(self, names: Sequence[str]) -> np.ndarray:
        return np.array([self.names.index(name) for name in names], dtype=int)

    def mean(self, names: Sequence[str]) -> np.ndarray:
        """Return the means of the named columns."""
        return self.means[self._places(names)]

    def scatter(
        self, rows: Sequence[str], columns: Sequence[str] | None = None
    ) -> np.ndarray:
        """Return the scatter submatrix for the named ``rows`` and ``columns``; ``columns`` defaults to ``rows``."""
        return self.products[
            np.ix_(
                self._places(rows), self._places(rows if columns is None else columns)
            )
        ]

    def inverse_scatter(self, names: Sequence[str]) -> np.ndarray | None:
        """Return the inverse scatter matrix, or ``None`` if a column is constant or collinear with the others."""
        scatter = self.scatter(names)
        norms = np.sqrt(np.diag(scatter).clip(0))
        if not (np.isfinite(scatter).all() and norms.all()):
            return None
        scale = np.outer(norms, norms)
        if (np.linalg.eigvalsh(scatter / scale) < RELATIVE_TOLERANCE).any():
            return None
        return np.linalg.inv(scatter / scale) / scale


def moments_agg(names: Sequence[str], weight: Column | None = None) -> Column:
    """Build the aggregate expression for ``Moments.from_row``. The columns must be finite in every row.

    Unweighted covariances use Spark's numerically stable updates. Weighted ones use raw sums, so
    approximately centre the columns first when passing a weight.
    """
    columns = [F.col(name).cast("double") for name in names]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    if weight is None:
        total_weight = row_count().cast("double")
        means = [safe_divide(F.sum(column), total_weight) for column in columns]
        covariances = [
            F.var_pop(columns[i]) if i == j else F.covar_pop(columns[i], columns[j])
            for i, j in pairs
        ]
        varying = [has_distinct_values(column) for column in columns]
    else:
        total_weight = F.sum(weight)
        means = [
            safe_divide(F.sum(weight * column), total_weight) for column in columns
        ]
        covariances = [
            safe_divide(F.sum(weight * columns[i] * columns[j]), total_weight)
            - means[i] * means[j]
            for i, j in pairs
        ]
        varying = [
            has_distinct_values(F.when(weight > 0, column)) for column in columns
        ]
    arrays = {
        "means": F.array(*means),
        "covariances": F.array(*covariances),
        "varying": F.array(*varying),
    }
    return F.struct(
        *alias_columns({"n": row_count(), "weight": total_weight, **arrays})
    )


def collect_moments(df: DataFrame, names: Sequence[str]) -> Moments:
    """Collect the moments of the named columns over the rows in which all of them are finite."""
    return Moments.from_row(
        names, df.filter(all_finite(names)).agg(moments_agg(names)).first()[0]
    )


def linear_combination(
    names: Sequence[str], weights: Sequence[float], constant: float = 0.0
) -> Column:
    """Return ``constant`` plus the weighted sum of the named columns."""
    return sum_columns(
        [
            F.lit(float(constant)),
            *[F.col(name) * float(weight) for name, weight in zip(names, weights)],
        ]
    )


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit with an intercept. ``unit_variances`` are coefficient variances at unit error variance."""

    coefficients: dict[str, float]
    unit_variances: dict[str, float]
    n: int
    residual_squares: float
    total_squares: float

    @property
    def df(self) -> int:
        """The residual degrees of freedom."""
        return self.n - len(self.coefficients)

    @property
    def r_squared(self) -> float | None:
        """The fraction of variance explained, or ``None`` for a constant outcome."""
        return (
            1 - self.residual_squares / self.total_squares
            if self.total_squares
            else None
        )

    def std_error(self, term: str) -> float | None:
        """Return a coefficient's classical standard error, or ``None`` without residual degrees of freedom."""
        return (
            (self.unit_variances[term] * self.residual_squares / self.df) ** 0.5
            if self.df > 0
            else None
        )

    def fitted(self) -> Column:
        """Return the fitted values as a column expression."""
        slopes = {
            name: value
            for name, value in self.coefficients.items()
            if name != INTERCEPT
        }
        return linear_combination(
            list(slopes), list(slopes.values()), self.coefficients[INTERCEPT]
        )


def fit_least_squares(
    moments: Moments, outcome: str, predictors: Sequence[str]
) -> LinearFit | None:
    """Regress ``outcome`` on an intercept and the predictors. Return ``None`` if the fit isn't unique."""
    inverse = moments.inverse_scatter(predictors)
    if inverse is None:
        return None
    cross_products = moments.scatter(predictors, [outcome]).ravel()
    predictor_means = moments.mean(predictors)
    slopes = inverse @ cross_products
    total_squares = moments.scatter([outcome]).item()
    residual_squares = total_squares - float(slopes @ cross_products)
    terms = [INTERCEPT, *predictors]
    coefficients = [moments.mean([outcome]).item() - slopes @ predictor_means, *slopes]
    unit_variances = [
        1 / moments.weight + predictor_means @ inverse @ predictor_means,
        *np.diag(inverse),
    ]
    return LinearFit(
        coefficients=dict(zip(terms, map(float, coefficients))),
        unit_variances=dict(zip(terms, map(float, unit_variances))),
        n=moments.n,
        residual_squares=(
            residual_squares
            if residual_squares > RELATIVE_TOLERANCE * total_squares
            else 0.0
        ),
        total_squares=total_squares,
    )


def with_inference(
    estimates: DataFrame, estimate_col: str, alpha: float = 0.05
) -> DataFrame:
    """Add the t statistic, p-value and confidence interval to rows with an estimate, its ``std_error`` and ``df``."""
    t_statistic = safe_divide(estimate_col, "std_error")
    return (
        estimates.withColumn("margin", t_critical("df", alpha) * F.col("std_error"))
        .withColumns(
            {
                "t_statistic": t_statistic,
                "p_value": t_p(t_statistic, "df"),
                "ci_lower": F.col(estimate_col) - F.col("margin"),
                "ci_upper": F.col(estimate_col) + F.col("margin"),
            }
        )
        .drop("margin")
    )
