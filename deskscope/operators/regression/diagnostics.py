"""Residual diagnostics and per-observation influence measures for linear models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.functions.distributions import chi_square_p
from deskscope.functions.numeric import (
    sum_columns,
    all_finite,
    alias_columns,
    safe_divide,
    square,
)
from deskscope.functions.samples import dagostino_k_squared
from deskscope.operators.core.least_squares import (
    RELATIVE_TOLERANCE,
    LinearFit,
    collect_moments,
    fit_least_squares,
    linear_combination,
)
from deskscope.operators.core.ordering import with_row_index, with_previous_row
from deskscope.operators.regression.models import fit_linear_model
from deskscope.session import run_concurrently, create_literal_df

# Thresholds on the absolute studentized residual for flagging outliers and extreme outliers.
OUTLIER_THRESHOLD = 2.5
EXTREME_OUTLIER_THRESHOLD = 3.5


def _with_residuals(
    df: DataFrame, fit: LinearFit, outcome: str, predictors: Sequence[str]
) -> DataFrame:
    residual = F.col(outcome) - F.col("fitted") if fit.residual_squares else F.lit(0.0)
    complete_df = df.filter(all_finite([outcome, *predictors]))
    return complete_df.withColumn("fitted", fit.fitted()).withColumn(
        "residual", residual
    )


def regression_diagnostics(
    df: DataFrame, outcome: str, predictors: Sequence[str], order: str
) -> DataFrame:
    """Return one row of residual tests for normality, homoscedasticity and autocorrelation.

    Autocorrelation is measured along the ``order`` column, whose values must be unique.
    """
    schema = """n bigint, residual_std double, skewness double, kurtosis double, breusch_pagan double,
        goldfeld_quandt double, durbin_watson double"""
    _, fit = fit_linear_model(df, outcome, predictors)
    rows = []
    if fit:
        rows.append(
            _compute_residual_stats(
                _with_residuals(df, fit, outcome, predictors), fit, predictors, order
            )
        )
    jarque_bera = F.col("n") * (square("skewness") / 6 + square("kurtosis") / 24)
    return create_literal_df(df.sparkSession, rows, schema).select(
        "n",
        "residual_std",
        "skewness",
        "kurtosis",
        jarque_bera.alias("jarque_bera"),
        chi_square_p(jarque_bera, 2).alias("jarque_bera_p"),
        dagostino_k_squared("n", "skewness", "kurtosis").alias("dagostino_statistic"),
        "breusch_pagan",
        chi_square_p("breusch_pagan", len(predictors)).alias("breusch_pagan_p"),
        "goldfeld_quandt",
        "durbin_watson",
    )


def _compute_residual_stats(
    residuals_df: DataFrame, fit: LinearFit, predictors: Sequence[str], order: str
) -> dict:
    residual = F.col("residual")

    def shape() -> dict:
        moments = {
            "residual_std": F.std(residual),
            "skewness": F.skewness(residual),
            "kurtosis": F.kurtosis(residual),
        }
        return residuals_df.agg(*alias_columns(moments)).first().asDict()

    def breusch_pagan() -> float | None:
        moments = collect_moments(
            residuals_df.withColumn("squared", square(residual)),
            ["squared", *predictors],
        )
        r_squared = fit_least_squares(moments, "squared", predictors).r_squared
        return None if r_squared is None else fit.n * r_squared

    def goldfeld_quandt() -> float | None:
        indexed_df = with_row_index(
            residuals_df.select("fitted", order, residual),
            [],
            ["fitted", order],
            "place",
        )
        is_upper = F.col("place") >= fit.n // 2
        upper_var, lower_var = (
            F.var_pop(F.when(in_half, residual)) for in_half in (is_upper, ~is_upper)
        )
        return indexed_df.agg(safe_divide(upper_var, lower_var)).first()[0]

    def durbin_watson() -> float | None:
        lagged_df = with_previous_row(residuals_df.select(order, residual), [], [order])
        sum_squared_diffs = F.sum(square(residual - F.col("previous.residual")))
        return lagged_df.agg(
            safe_divide(sum_squared_diffs, F.sum(square(residual)))
        ).first()[0]

    checks = {
        check.__name__: check
        for check in (shape, breusch_pagan, goldfeld_quandt, durbin_watson)
    }
    results = run_concurrently(residuals_df.sparkSession, checks)
    return {"n": fit.n, **results.pop("shape"), **results}


def regression_influence(
    df: DataFrame, outcome: str, predictors: Sequence[str], id_column: str
) -> DataFrame:
    """Return each observation's residual, leverage and Cook's distance, with outlier and influence flags.

    Leverage uses the raw predictors, without an intercept. It is computed as the squared norm of each whitened row,
    which avoids materializing the n-by-n hat matrix.
    """
    moments, fit = fit_linear_model(df, outcome, predictors)
    if fit is None:
        measures = "fitted double, residual double, studentized double, leverage double, cooks_d double"
        flags = "is_outlier boolean, is_extreme boolean, is_influential boolean"
        return create_literal_df(
            df.sparkSession,
            [],
            f"{id_column} {dict(df.dtypes)[id_column]}, {measures}, {flags}",
        )
    means = moments.mean(predictors)
    whitening = np.linalg.inv(
        np.linalg.cholesky(moments.scatter(predictors) + fit.n * np.outer(means, means))
    )
    standardized = safe_divide("residual", (fit.residual_squares / (fit.n - 1)) ** 0.5)
    flag_conditions = {
        "is_outlier": F.abs("studentized") > OUTLIER_THRESHOLD,
        "is_extreme": F.abs("studentized") > EXTREME_OUTLIER_THRESHOLD,
        "is_influential": F.col("cooks_d") > 4 / fit.n,
    }
    one_minus_leverage = F.when(
        F.col("leverage") < 1 - RELATIVE_TOLERANCE, 1 - F.col("leverage")
    )
    return (
        _with_residuals(df, fit, outcome, predictors)
        .select(
            id_column,
            "fitted",
            "residual",
            safe_divide(standardized, max(1 - 3 / fit.n, 0.0) ** 0.5).alias(
                "studentized"
            ),
            sum_columns(
                square(linear_combination(predictors, weights)) for weights in whitening
            ).alias("leverage"),
        )
        .withColumn(
            "cooks_d",
            square(standardized)
            / len(predictors)
            * safe_divide("leverage", one_minus_leverage),
        )
        .withColumns(
            {
                name: F.coalesce(condition, F.lit(False))
                for name, condition in flag_conditions.items()
            }
        )
    )
