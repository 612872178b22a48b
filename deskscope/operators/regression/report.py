"""Single-table regression report: simple, multiple and logistic fits, residual tests and assumption checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.distributions import chi_square_p, f_p
from deskscope.functions.numeric import all_finite, alias_columns
from deskscope.operators.core.least_squares import INTERCEPT
from deskscope.operators.regression.diagnostics import (
    regression_diagnostics,
    regression_influence,
)
from deskscope.operators.regression.models import (
    fit_linear_model,
    logistic_regression,
    multiple_regression,
)
from deskscope.operators.stats.shapiro_wilk import shapiro_wilk
from deskscope.session import run_concurrently, create_literal_df

# Acceptable limits for the Durbin-Watson statistic and the variance inflation factor.
DURBIN_WATSON_RANGE = (1.5, 2.5)
MAX_VIF = 10


def _collect_stats(df: DataFrame, **aggregates: Column) -> dict:
    return df.agg(*alias_columns(aggregates)).first().asDict()


def _f_test(predictors: int) -> dict[str, Column]:
    f_statistic = F.max("f_statistic")
    return {
        "f_statistic": f_statistic,
        "f_p": f_p(f_statistic, predictors, F.max("n") - predictors - 1),
    }


def _simple_regression_stats(cases: DataFrame, outcome: str, predictor: str) -> dict:
    def get_term_stat(term: str, stat_name: str) -> Column:
        return F.max(F.when(F.col("term") == term, F.col(stat_name)))

    return _collect_stats(
        multiple_regression(cases, outcome, [predictor]).dropna(subset=["r_squared"]),
        slope=get_term_stat(predictor, "coefficient"),
        intercept=get_term_stat(INTERCEPT, "coefficient"),
        intercept_p=get_term_stat(INTERCEPT, "p_value"),
        intercept_ci_lower=get_term_stat(INTERCEPT, "ci_lower"),
        intercept_ci_upper=get_term_stat(INTERCEPT, "ci_upper"),
        **_f_test(1),
    )


def _multiple_regression_stats(
    cases: DataFrame, outcome: str, predictors: Sequence[str]
) -> dict:
    terms_df = multiple_regression(cases, outcome, predictors)
    f_test = _f_test(len(predictors))
    return _collect_stats(
        terms_df,
        n=F.max("n"),
        r_squared=F.max("r_squared"),
        **f_test,
        max_vif=F.max("vif"),
    )


def _logistic_regression_stats(
    cases: DataFrame, event: str, predictors: Sequence[str]
) -> dict:
    rate = F.avg(F.col(event).cast("int"))
    terms_df = logistic_regression(cases, event, predictors)
    return _collect_stats(cases, event_rate=rate) | _collect_stats(
        terms_df, accuracy=F.max("accuracy"), roc_auc=F.max("roc_auc")
    )


def _residual_stats(
    cases: DataFrame, outcome: str, predictors: Sequence[str], id_column: str
) -> dict:
    influence_df = regression_influence(cases, outcome, predictors, id_column)
    outlier_stats = _collect_stats(
        influence_df,
        residual_min=F.min("residual"),
        residual_max=F.max("residual"),
        n_outliers=F.count_if("is_outlier"),
        n_influential=F.count_if("is_influential"),
    )
    tests = _collect_stats(
        regression_diagnostics(cases, outcome, predictors, id_column),
        breusch_pagan_p=F.max("breusch_pagan_p"),
        durbin_watson=F.max("durbin_watson"),
        dagostino_p=chi_square_p(F.max("dagostino_statistic"), 2),
    )
    return (
        outlier_stats
        | tests
        | _collect_stats(
            shapiro_wilk(influence_df, [], ["residual"]), shapiro_p=F.max("p_value")
        )
    )


def _check_assumptions(raw_stats: dict, alpha: float) -> dict[str, bool]:
    """Check each regression assumption. A check fails if its statistic is undefined."""
    stats = defaultdict(
        lambda: float("nan"),
        {name: value for name, value in raw_stats.items() if value is not None},
    )
    return {
        "normality": stats["shapiro_p"] > alpha and stats["dagostino_p"] > alpha,
        "homoscedasticity": stats["breusch_pagan_p"] > alpha,
        "no_autocorrelation": DURBIN_WATSON_RANGE[0]
        < stats["durbin_watson"]
        < DURBIN_WATSON_RANGE[1],
        "no_outliers": stats["n_outliers"] == 0,
        "no_multicollinearity": stats["max_vif"] <= MAX_VIF,
    }


def regression_report(
    df: DataFrame,
    outcome: str,
    event: str,
    predictors: Sequence[str],
    id_column: str,
    alpha: float = 0.05,
) -> DataFrame:
    """Build a long-format regression report with the columns ``analysis``, ``statistic`` and ``stat_value``.

    All analyses use the same complete cases. The simple regression uses the first predictor, the logistic regression
    models the boolean ``event``, and autocorrelation is measured in ``id_column`` order. The result is empty if the
    multiple regression has no unique fit.
    """
    cases, results = df.filter(all_finite([outcome, *predictors])), {}
    if fit_linear_model(cases, outcome, predictors)[1]:
        analyses: dict[str, Callable[[], dict]] = {
            "simple": partial(_simple_regression_stats, cases, outcome, predictors[0]),
            "multiple": partial(_multiple_regression_stats, cases, outcome, predictors),
            "logistic": partial(_logistic_regression_stats, cases, event, predictors),
            "residuals": partial(
                _residual_stats, cases, outcome, predictors, id_column
            ),
        }
        results = run_concurrently(df.sparkSession, analyses)
        results["assumptions"] = _check_assumptions(
            results["multiple"] | results["residuals"], alpha
        )
    rows = [
        {
            "analysis": analysis,
            "statistic": name,
            "stat_value": None if value is None else float(value),
        }
        for analysis, stats in results.items()
        for name, value in stats.items()
    ]
    return create_literal_df(
        df.sparkSession, rows, "analysis string, statistic string, stat_value double"
    )
