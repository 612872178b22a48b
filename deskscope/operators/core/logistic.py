"""Unpenalized logistic regression, fitted by MLlib's iteratively reweighted least squares."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.numeric import sum_columns, all_finite, alias_columns
from deskscope.operators.core.least_squares import INTERCEPT, collect_moments
from deskscope.session import ensure_parallelism

# Newton's method converges well within this limit when a finite optimum exists. If the classes are separable,
# the coefficients diverge until the limit is reached.
MAX_ITERATIONS = 30
TOLERANCE = 1e-8


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients and standard errors for predictors scaled to mean 0 and population standard deviation 1."""

    n: int
    standardized: dict[str, Column]
    coefficients: dict[str, float]
    std_errors: dict[str, float]

    def probability(self) -> Column:
        """Return the fitted probability of the event as a column expression over the raw predictors."""
        terms = [
            column * self.coefficients[name]
            for name, column in self.standardized.items()
        ]
        return 1 / (1 + F.exp(-(sum_columns(terms) + self.coefficients[INTERCEPT])))


def fit_logistic(
    df: DataFrame, event: Column, predictors: Sequence[str]
) -> LogisticFit | None:
    """Fit the probability of ``event`` by maximum likelihood. Return ``None`` if there is no unique finite fit."""
    cases = df.select(event.cast("double").alias("label"), *predictors).filter(
        all_finite(["label", *predictors])
    )
    moments = collect_moments(cases, ["label", *predictors])
    if (
        moments.inverse_scatter(predictors) is None
        or not moments.scatter(["label"]).item()
    ):
        return None
    stddevs = np.sqrt(np.diag(moments.scatter(predictors)) / moments.n)
    standardized = {
        name: (F.col(name) - float(mean)) / float(stddev)
        for name, mean, stddev in zip(predictors, moments.mean(predictors), stddevs)
    }
    assembler = VectorAssembler(inputCols=list(predictors), outputCol="features")
    scaled = ensure_parallelism(cases.select("label", *alias_columns(standardized)))
    training = assembler.transform(scaled).select("label", "features").persist()
    try:
        model = GeneralizedLinearRegression(
            family="binomial", maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ).fit(training)
        if model.summary.numIterations >= MAX_ITERATIONS:
            return None
        *slope_errors, intercept_error = model.summary.coefficientStandardErrors
    except UnsupportedOperationException:
        # MLlib provides no standard errors when the information matrix is singular.
        return None
    finally:
        training.unpersist()
    terms = [INTERCEPT, *predictors]
    return LogisticFit(
        n=moments.n,
        standardized=standardized,
        coefficients=dict(
            zip(terms, [model.intercept, *model.coefficients.toArray().tolist()])
        ),
        std_errors=dict(zip(terms, [intercept_error, *slope_errors])),
    )
