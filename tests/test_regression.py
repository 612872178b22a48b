"""Tests for the regression jobs against in-memory reference fits on full design matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskscope.operators.regression import diagnostics, models
from deskscope.plans.regression import jobs
from deskscope.plans.regression.jobs import OUTCOME, PREDICTORS
from tests import textbook
from tests.support import (
    assert_close,
    assert_keyed_rows,
    collect_by_key,
    collect_single_row,
    collect_rows,
    read_table_as_pandas,
)

TERMS = ["intercept", *PREDICTORS]


def _read_complete_cases(data_dir: str):
    return (
        read_table_as_pandas(data_dir, "outreach_study")
        .dropna(subset=[OUTCOME, *PREDICTORS])
        .sort_values("case_id")
    )


def _fit_queue_regressions(data_dir: str):
    tickets = read_table_as_pandas(data_dir, "helpdesk_tickets").dropna(
        subset=["resolution_time_min", "csat_score"]
    )
    for queue, queue_tickets in tickets.groupby("queue_name"):
        x = queue_tickets.resolution_time_min.to_numpy(float)
        y = queue_tickets.csat_score.to_numpy(float)
        if len(x) > 2 and np.ptp(x) and np.ptp(y):
            yield queue, x, textbook.least_squares(x, y)


def test_simple_regression(spark, data_dir):
    expected = {}
    for queue, x, fit in _fit_queue_regressions(data_dir):
        (intercept, slope), (intercept_se, slope_se) = fit.coefficients, fit.errors
        expected[queue] = {
            "n": len(x),
            "slope": slope,
            "intercept": intercept,
            "slope_se": slope_se,
            "intercept_se": intercept_se,
            "r_squared": fit.r_squared,
            "adj_r_squared": 1 - (1 - fit.r_squared) * (len(x) - 1) / fit.df,
            "p_value": textbook.t_p(slope / max(slope_se, 1e-100), fit.df),
            **textbook.bounds(
                slope, textbook.t_critical(fit.df) * slope_se, "slope_ci"
            ),
            "residual_std": fit.residuals.std(ddof=2),
            "residual_min": fit.residuals.min(),
            "residual_max": fit.residuals.max(),
        }
    assert_keyed_rows(jobs.simple_regression(spark, data_dir), ["queue_name"], expected)


def test_prediction_intervals(spark, data_dir):
    expected = {}
    for queue, x, fit in _fit_queue_regressions(data_dir):
        for point, x_value in {
            "min": x.min(),
            "mean": x.mean(),
            "max": x.max(),
        }.items():
            predicted = fit.coefficients @ [1, x_value]
            std_error = fit.residuals.std(ddof=2) * math.sqrt(
                1 + (1 + (x_value - x.mean()) ** 2 / x.var()) / len(x)
            )
            expected[queue, point] = {
                "resolution_time_min": x_value,
                "predicted": predicted,
                **textbook.bounds(
                    predicted, textbook.t_critical(fit.df) * std_error, "prediction"
                ),
            }
    assert_keyed_rows(
        jobs.regression_prediction_intervals(spark, data_dir),
        ["queue_name", "point"],
        expected,
    )


def test_required_sample_sizes_slightly_exceed_normal_approximation(spark, data_dir):
    sample_sizes = collect_by_key(
        jobs.regression_sample_sizes(spark, data_dir), "queue_name"
    )
    for queue, x, fit in _fit_queue_regressions(data_dir):
        row = sample_sizes.pop(queue)
        if fit.r_squared < 1:
            approximation = 7.84886 * (1 - fit.r_squared) / fit.r_squared
            assert row["n_needed"] == pytest.approx(
                approximation + 2.5, abs=1, rel=1e-4
            )
            assert row["is_adequate"] == (len(x) >= row["n_needed"])
    assert not sample_sizes


def test_multiple_regression(spark, filled_dir):
    cases = _read_complete_cases(filled_dir)
    fit = textbook.least_squares(cases[PREDICTORS], cases[OUTCOME])
    expected = {}
    for term, coefficient, std_error in zip(TERMS, fit.coefficients, fit.errors):
        expected[term] = {
            "n": len(cases),
            "coefficient": coefficient,
            "t_statistic": coefficient / std_error,
            **textbook.inference(coefficient, std_error, fit.df),
            "standardized": None,
            "vif": None,
            "r_squared": fit.r_squared,
            "adj_r_squared": 1 - (1 - fit.r_squared) * (len(cases) - 1) / fit.df,
            "f_statistic": fit.r_squared / 4 / (1 - fit.r_squared) * fit.df,
        }
    for term in PREDICTORS:
        auxiliary_fit = textbook.least_squares(
            cases[PREDICTORS].drop(columns=term), cases[term]
        )
        expected[term]["vif"] = 1 / (1 - auxiliary_fit.r_squared)
        expected[term]["standardized"] = (
            expected[term]["coefficient"] * cases[term].std() / cases[OUTCOME].std()
        )
    assert_keyed_rows(jobs.multiple_regression(spark, filled_dir), ["term"], expected)


def test_logistic_regression(spark, filled_dir):
    cases = _read_complete_cases(filled_dir)
    event = (cases[OUTCOME] > 4).to_numpy()
    fit = textbook.logistic(cases[PREDICTORS], event)
    predicted = fit.probability >= 0.5
    metrics = {
        "accuracy": (predicted == event).mean(),
        "precision_score": event[predicted].mean(),
        "recall_score": predicted[event].mean(),
        "f1_score": 2 / (1 / event[predicted].mean() + 1 / predicted[event].mean()),
        "roc_auc": (
            np.sign(fit.probability[event, None] - fit.probability[~event]).mean() + 1
        )
        / 2,
    }
    expected = {
        term: {
            "n": len(cases),
            "coefficient": coefficient,
            "std_error": std_error,
            "odds_ratio": math.exp(coefficient),
            **{
                name: math.exp(bound)
                for name, bound in textbook.bounds(
                    coefficient, textbook.Z_CRITICAL_95 * std_error
                ).items()
            },
            **metrics,
        }
        for term, coefficient, std_error in zip(TERMS, fit.coefficients, fit.errors)
    }
    assert_keyed_rows(jobs.logistic_regression(spark, filled_dir), ["term"], expected)


def test_diagnostics(spark, filled_dir, as_if_large):
    cases = _read_complete_cases(filled_dir)
    fit = textbook.least_squares(cases[PREDICTORS], cases[OUTCOME])
    n, residuals = len(cases), fit.residuals
    skewness, kurtosis = textbook.shape(residuals)
    jarque_bera = n * (skewness**2 / 6 + kurtosis**2 / 24)
    breusch_pagan = (
        n * textbook.least_squares(cases[PREDICTORS], residuals**2).r_squared
    )
    residuals_by_fitted = residuals[fit.fitted.argsort(kind="stable")]
    expected = {
        "n": n,
        "residual_std": residuals.std(ddof=1),
        "skewness": skewness,
        "kurtosis": kurtosis,
        "jarque_bera": jarque_bera,
        "jarque_bera_p": textbook.chi_square_p(jarque_bera, 2),
        "dagostino_statistic": textbook.dagostino(residuals),
        "breusch_pagan": breusch_pagan,
        "breusch_pagan_p": textbook.chi_square_p(breusch_pagan, 4),
        "goldfeld_quandt": residuals_by_fitted[n // 2 :].var()
        / residuals_by_fitted[: n // 2].var(),
        "durbin_watson": (np.diff(residuals) ** 2).sum() / (residuals**2).sum(),
    }
    assert_close(
        collect_single_row(jobs.regression_diagnostics(spark, filled_dir)), expected
    )


def test_influence_matches_hat_matrix_reference(spark, filled_dir):
    cases = _read_complete_cases(filled_dir)
    fit = textbook.least_squares(cases[PREDICTORS], cases[OUTCOME])
    n = len(cases)
    leverage = (np.linalg.qr(cases[PREDICTORS])[0] ** 2).sum(axis=1)
    standardized = fit.residuals / fit.residuals.std(ddof=1)
    studentized = standardized / math.sqrt(1 - 3 / n)
    cooks_d = standardized**2 / 4 * leverage / (1 - leverage)
    expected = cases[["case_id"]].assign(
        fitted=fit.fitted,
        residual=fit.residuals,
        studentized=studentized,
        leverage=leverage,
        cooks_d=cooks_d,
        is_outlier=np.abs(studentized) > 2.5,
        is_extreme=np.abs(studentized) > 3.5,
        is_influential=cooks_d > 4 / n,
    )
    expected_by_case = expected.set_index("case_id").to_dict("index")
    assert_keyed_rows(
        jobs.regression_influence(spark, filled_dir), ["case_id"], expected_by_case
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.multiple_regression,
        jobs.logistic_regression,
        jobs.regression_diagnostics,
        jobs.regression_influence,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_rows(job(spark, empty_dir)) == []


@pytest.fixture
def points(spark):
    return spark.range(40).select(
        "id", (F.col("id") / 7).alias("x"), F.sin("id").alias("wave")
    )


@pytest.mark.parametrize(
    "copy", ["0.1", "3 * x - wave + 0.1"], ids=["constant", "collinear"]
)
def test_collinear_predictors_return_no_fit(points, copy):
    cases_df = points.withColumns(
        {"copy": F.expr(copy), "y": F.cos("id"), "event": F.col("id") % 3 == 0}
    )
    assert (
        collect_rows(models.multiple_regression(cases_df, "y", ["x", "wave", "copy"]))
        == []
    )
    assert (
        collect_rows(
            models.logistic_regression(cases_df, "event", ["x", "wave", "copy"])
        )
        == []
    )


@pytest.mark.parametrize(
    "event",
    ["true", "x + wave > 3", "level > 2 OR level = 2 AND id % 2 = 0"],
    ids=["constant", "apart", "touching"],
)
def test_separable_classes_return_no_logistic_fit(points, event):
    cases_df = points.withColumn("level", F.floor("x")).withColumn(
        "event", F.expr(event)
    )
    assert (
        collect_rows(
            models.logistic_regression(cases_df, "event", ["x", "wave", "level"])
        )
        == []
    )


def test_perfect_fit_has_null_test_statistics_and_no_outliers(points):
    cases_df = points.withColumn("y", F.expr("2 + 0.3 * x - wave"))
    slope_row = collect_by_key(
        models.multiple_regression(cases_df, "y", ["x", "wave"]), "term"
    )["x"]
    assert_close(
        slope_row,
        {
            "coefficient": 0.3,
            "std_error": 0.0,
            "t_statistic": None,
            "f_statistic": None,
        },
    )
    residual_stats = collect_single_row(
        diagnostics.regression_diagnostics(cases_df, "y", ["x", "wave"], "id")
    )
    assert_close(
        residual_stats,
        {
            "residual_std": 0.0,
            "skewness": None,
            "breusch_pagan": None,
            "durbin_watson": None,
        },
    )
    for row in collect_rows(
        diagnostics.regression_influence(cases_df, "y", ["x", "wave"], "id")
    ):
        assert_close(
            row, {"cooks_d": None, "is_outlier": False, "is_influential": False}
        )


def test_report_matches_reference_fits_and_individual_jobs(spark, filled_dir):
    cases = _read_complete_cases(filled_dir)
    simple_fit, full_fit = (
        textbook.least_squares(cases[columns], cases[OUTCOME])
        for columns in (PREDICTORS[:1], PREDICTORS)
    )
    residual_stats = collect_single_row(jobs.regression_diagnostics(spark, filled_dir))
    outlier_count = (
        jobs.regression_influence(spark, filled_dir).where("is_outlier").count()
    )
    expected = {
        ("simple", "slope"): simple_fit.coefficients[1],
        ("simple", "intercept_p"): textbook.t_p(
            simple_fit.coefficients[0] / simple_fit.errors[0], simple_fit.df
        ),
        ("simple", "intercept_ci_upper"): simple_fit.coefficients[0]
        + textbook.t_critical(simple_fit.df) * simple_fit.errors[0],
        ("simple", "f_p"): textbook.f_p(
            (simple_fit.coefficients[1] / simple_fit.errors[1]) ** 2, 1, simple_fit.df
        ),
        ("multiple", "n"): len(cases),
        ("multiple", "f_p"): textbook.f_p(
            full_fit.r_squared / 4 / (1 - full_fit.r_squared) * full_fit.df,
            4,
            full_fit.df,
        ),
        ("multiple", "max_vif"): np.linalg.inv(cases[PREDICTORS].corr())
        .diagonal()
        .max(),
        ("logistic", "event_rate"): (cases[OUTCOME] > 4).mean(),
        ("residuals", "residual_min"): full_fit.residuals.min(),
        ("residuals", "dagostino_p"): textbook.chi_square_p(
            textbook.dagostino(full_fit.residuals), 2
        ),
        ("residuals", "durbin_watson"): residual_stats["durbin_watson"],
        ("residuals", "n_outliers"): outlier_count,
        ("assumptions", "no_outliers"): outlier_count == 0,
        ("assumptions", "homoscedasticity"): residual_stats["breusch_pagan_p"] > 0.05,
    }
    report = collect_by_key(
        jobs.regression_report(spark, filled_dir), "analysis", "statistic"
    )
    assert len(report) == 28 and all(
        row["stat_value"] is not None for row in report.values()
    )
    for key, value in expected.items():
        assert_close(report[key], {"stat_value": float(value)})


def test_empty_input_returns_empty_report(spark, empty_dir):
    assert collect_rows(jobs.regression_report(spark, empty_dir)) == []
