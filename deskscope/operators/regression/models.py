"""Multiple linear and logistic regression over an entire DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.functions.distributions import z_critical
from deskscope.functions.numeric import (
    all_finite,
    alias_columns,
    zero_if_null,
    safe_divide,
)
from deskscope.operators.core.least_squares import (
    LinearFit,
    Moments,
    collect_moments,
    fit_least_squares,
    with_inference,
)
from deskscope.operators.core.logistic import fit_logistic
from deskscope.operators.core.ranks import (
    with_cumulative_counts,
    centred_rank,
    value_counts,
)
from deskscope.operators.core.reshape import METRIC, VALUE
from deskscope.session import create_literal_df


def fit_linear_model(
    df: DataFrame, outcome: str, predictors: Sequence[str]
) -> tuple[Moments, LinearFit | None]:
    """Return the column moments and the least-squares fit.

    The fit is None if it isn't unique or has no residual degrees of freedom.
    """
    moments = collect_moments(df, [outcome, *predictors])
    fit = fit_least_squares(moments, outcome, predictors)
    return moments, fit if fit and fit.df > 0 else None


def multiple_regression(
    df: DataFrame, outcome: str, predictors: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Fit a linear model and return one row per term, with its standardized coefficient and variance inflation factor.

    The result is empty if the fit isn't unique or has no residual degrees of freedom.
    """
    moments, fit = fit_linear_model(df, outcome, predictors)
    term_rows = [
        {
            "term": term,
            "n": fit.n,
            "df": fit.df,
            "coefficient": coefficient,
            "std_error": fit.std_error(term),
            "unit_variance": fit.unit_variances[term],
            "squares": moments.scatter([term]).item() if term in predictors else None,
            "total_squares": fit.total_squares,
            "r_squared": fit.r_squared,
        }
        for term, coefficient in (fit.coefficients if fit else {}).items()
    ]
    schema = """term string, n bigint, df bigint, coefficient double, std_error double, unit_variance double,
        squares double, total_squares double, r_squared double"""
    unexplained_per_dof = (1 - F.col("r_squared")) / F.col("df")
    return with_inference(
        create_literal_df(df.sparkSession, term_rows, schema), "coefficient", alpha
    ).select(
        "term",
        "n",
        "coefficient",
        "std_error",
        "t_statistic",
        "p_value",
        "ci_lower",
        "ci_upper",
        (F.col("coefficient") * F.sqrt(safe_divide("squares", "total_squares"))).alias(
            "standardized"
        ),
        (F.col("unit_variance") * F.col("squares")).alias("vif"),
        "r_squared",
        (1 - unexplained_per_dof * (F.col("n") - 1)).alias("adj_r_squared"),
        safe_divide(F.col("r_squared") / len(predictors), unexplained_per_dof).alias(
            "f_statistic"
        ),
    )


def classification_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row of classification metrics for the predicted ``probability`` of the boolean ``event``.

    Probabilities of 0.5 or more count as positive. ROC AUC is computed exactly from the rank sum of the positive class.
    """
    counts_df = with_cumulative_counts(
        value_counts(scored_df, [], ["probability"], flags=["event"]), [METRIC]
    )
    n, positives = F.sum("n"), F.sum("event")
    pred_pos, true_pos = (
        F.sum(F.when(F.col(VALUE) >= 0.5, F.col(name)).otherwise(0))
        for name in ("n", "event")
    )
    scores = {
        "accuracy": 1 - (pred_pos + positives - 2 * true_pos) / n,
        "precision_score": zero_if_null(safe_divide(true_pos, pred_pos)),
        "recall_score": zero_if_null(safe_divide(true_pos, positives)),
        "f1_score": zero_if_null(safe_divide(2 * true_pos, pred_pos + positives)),
        "roc_auc": 0.5
        + safe_divide(
            F.sum(F.col("event") * centred_rank()),
            positives.cast("double") * (n - positives),
        ),
    }
    return counts_df.agg(*alias_columns(scores))


def logistic_regression(
    df: DataFrame, event: str, predictors: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Fit a logistic model of the boolean column ``event`` and return one row per term.

    The result is empty if there is no unique finite fit. Odds ratios are per standard deviation of a predictor, and
    the classification metrics are in-sample.
    """
    schema = """term string, n bigint, coefficient double, std_error double, odds_ratio double, ci_lower double,
        ci_upper double, accuracy double, precision_score double, recall_score double, f1_score double,
        roc_auc double"""
    complete_df = df.filter(F.col(event).isNotNull() & all_finite(predictors))
    term_rows = []
    if fit := fit_logistic(complete_df, F.col(event), predictors):
        scored_df = complete_df.select(
            F.col(event).alias("event"), fit.probability().alias("probability")
        )
        scores = classification_scores(scored_df).first().asDict()
        term_rows = [
            {
                "term": term,
                "n": fit.n,
                "coefficient": value,
                "std_error": fit.std_errors[term],
                **scores,
            }
            for term, value in fit.coefficients.items()
        ]
    coefficient = F.col("coefficient")
    margin = z_critical(alpha) * F.col("std_error")
    log_odds = {
        "odds_ratio": coefficient,
        "ci_lower": coefficient - margin,
        "ci_upper": coefficient + margin,
    }
    return create_literal_df(df.sparkSession, term_rows, schema).withColumns(
        {name: F.exp(col) for name, col in log_odds.items()}
    )
