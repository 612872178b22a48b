"""Test difference-in-differences, IV, regression discontinuity and subgroup estimates against reference formulas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskscope.operators.causal import designs
from deskscope.plans.causal import jobs
from deskscope.plans.causal.jobs import COVARIATES
from tests import textbook
from tests.support import (
    assert_close,
    assert_keyed_rows,
    collect_single_row,
    collect_rows,
    read_table_as_pandas,
)


def test_difference_in_differences(spark, filled_dir):
    panel = read_table_as_pandas(filled_dir, "rollout_panel")
    panel = panel[
        panel.cohort.isin(["treatment", "control"]) & panel.phase.isin(["pre", "post"])
    ]
    panel = panel.assign(
        treated=panel.cohort == "treatment", post=panel.phase == "post"
    )
    expected = {}
    for model, covariates in {"plain": [], "adjusted": ["seats"]}.items():
        valid_cases = panel.dropna(subset=["outcome", *covariates])
        design = valid_cases[["treated", "post", *covariates]].assign(
            both=valid_cases.treated & valid_cases.post
        )
        fit = textbook.least_squares(design, valid_cases.outcome)
        means = valid_cases.groupby(["treated", "post"]).outcome.mean()
        expected[model] = {
            "n": len(valid_cases),
            **dict(
                zip(
                    ["control_pre", "control_post", "treated_pre", "treated_post"],
                    means,
                )
            ),
            "effect": fit.coefficients[-1],
            **textbook.inference(fit.coefficients[-1], fit.errors[-1], fit.df),
            "r_squared": fit.r_squared,
        }
    assert_keyed_rows(
        jobs.difference_in_differences(spark, filled_dir), ["model_name"], expected
    )


def test_instrumental_variable_matches_two_stage_least_squares(spark, filled_dir):
    cases = read_table_as_pandas(filled_dir, "outreach_study").dropna(
        subset=["invited", "treatment", "csat_score", *COVARIATES]
    )
    first_stage = textbook.least_squares(
        cases[[*COVARIATES, "invited"]], cases.treatment
    )
    second_stage = textbook.least_squares(
        cases[COVARIATES].assign(treatment=first_stage.fitted), cases.csat_score
    )
    residuals = (
        cases.csat_score
        - textbook.with_intercept(cases[[*COVARIATES, "treatment"]])
        @ second_stage.coefficients
    )
    std_error = second_stage.unit_errors[-1] * math.sqrt(
        (residuals**2).sum() / second_stage.df
    )
    expected = {
        "n": len(cases),
        "effect": second_stage.coefficients[-1],
        **textbook.inference(second_stage.coefficients[-1], std_error, second_stage.df),
        "first_stage_coefficient": first_stage.coefficients[-1],
        "first_stage_f": (first_stage.coefficients[-1] / first_stage.errors[-1]) ** 2,
        "is_strong": True,
        "instrument_correlation": cases.invited.corr(cases.treatment),
    }
    assert_close(
        collect_single_row(jobs.instrumental_variable_effect(spark, filled_dir)),
        expected,
    )


def test_instrumental_variable_without_covariates_recovers_confounded_effect(spark):
    cases = spark.range(400).selectExpr("id % 2 AS z", "id DIV 2 % 5 AS confounder")
    cases = cases.withColumn("t", F.expr("z + confounder")).withColumn(
        "y", F.expr("3 * t - 4 * confounder")
    )
    assert_close(
        collect_single_row(designs.instrumental_variable(cases, "y", "t", "z")),
        {"effect": 3.0, "is_strong": True},
    )
    irrelevant_iv_df = designs.instrumental_variable(cases, "y", "confounder", "z")
    assert_close(
        collect_single_row(irrelevant_iv_df), {"effect": None, "is_strong": False}
    )


def test_regression_discontinuity(spark, filled_dir):
    cases = read_table_as_pandas(filled_dir, "outreach_study")[
        ["urgency_score", "csat_score", "fast_lane"]
    ].dropna()
    std = cases.std(ddof=0)
    bandwidth = min(
        std.urgency_score / 2, 2 * std.urgency_score * std.fast_lane / std.csat_score
    )
    near_cutoff = cases[(cases.urgency_score - 60).abs() <= bandwidth]
    d = near_cutoff.urgency_score.to_numpy() - 60
    y = near_cutoff.csat_score.to_numpy()
    treated = near_cutoff.fast_lane.to_numpy()
    u, expected = np.abs(d) / bandwidth, {}
    for kernel, weights in {
        "rectangular": np.ones(len(u)),
        "triangular": 1 - u,
        "epanechnikov": 1 - u**2,
    }.items():
        fit = textbook.least_squares(
            np.column_stack([treated, d, treated * d]), y, weights
        )
        left_limit, right_limit = (
            textbook.least_squares(
                np.column_stack([d, d * d])[mask], y[mask], weights[mask]
            ).coefficients[0]
            for mask in (d < 0, d >= 0)
        )
        expected[kernel] = {
            "bandwidth": bandwidth,
            "n_within": len(near_cutoff),
            "effect": fit.coefficients[1],
            "std_error": fit.errors[1],
            "p_value": textbook.t_p(fit.coefficients[1] / fit.errors[1], fit.df),
            "left_limit": left_limit,
            "right_limit": right_limit,
        }
    assert_keyed_rows(
        jobs.regression_discontinuity(spark, filled_dir), ["kernel"], expected
    )


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        (jobs.difference_in_differences, 2),
        (jobs.instrumental_variable_effect, 1),
        (jobs.regression_discontinuity, 3),
    ],
)
def test_empty_input_returns_null_estimates(spark, empty_dir, job, row_count):
    assert [
        (row["effect"], row["p_value"]) for row in collect_rows(job(spark, empty_dir))
    ] == [(None, None)] * row_count


def _read_valid_cases(data_dir: str) -> pd.DataFrame:
    study = read_table_as_pandas(data_dir, "outreach_study")
    return study[study.treatment.isin([0, 1]) & study.csat_score.notna()]


def _subgroup_effects(cases: pd.DataFrame) -> dict[tuple[str, str], dict]:
    subgroups = {
        "customer_tier": cases.customer_tier,
        **{name: textbook.quartiles(cases[name]) for name in COVARIATES},
    }
    effects = {}
    for feature, labels in subgroups.items():
        for subgroup, group_cases in cases.groupby(labels):
            control, treated = (
                group_cases.csat_score[group_cases.treatment == arm].to_numpy()
                for arm in (0, 1)
            )
            estimates = dict.fromkeys(["effect", "std_error", "t_statistic", "p_value"])
            if min(len(control), len(treated)) >= 6:
                effect = treated.mean() - control.mean()
                std_error = textbook.unpooled_error(control, treated)
                p_value = textbook.t_p(effect / std_error, len(group_cases) - 2)
                estimates = {
                    "effect": effect,
                    "std_error": std_error,
                    "t_statistic": effect / std_error,
                    "p_value": p_value,
                }
            effects[feature, subgroup] = {
                "n_treated": len(treated),
                "n_control": len(control),
                **estimates,
            }
    return effects


def test_subgroup_effects(spark, data_dir):
    expected = _subgroup_effects(_read_valid_cases(data_dir))
    assert_keyed_rows(
        jobs.subgroup_effects(spark, data_dir), ["feature", "subgroup"], expected
    )


def test_heterogeneity(spark, data_dir):
    cases, expected = _read_valid_cases(data_dir), {}
    subgroups = _subgroup_effects(cases)
    for feature in ["customer_tier", *COVARIATES]:
        feature_rows = [
            row
            for (name, _), row in subgroups.items()
            if name == feature and row["std_error"]
        ]
        if len(feature_rows) > 1:
            effects, weights = np.array(
                [(row["effect"], row["std_error"] ** -2) for row in feature_rows]
            ).T
            pooled_effect = np.average(effects, weights=weights)
            q = weights @ (effects - pooled_effect) ** 2
            expected[feature] = {
                "subgroups": len(feature_rows),
                "pooled_effect": pooled_effect,
                "q_statistic": q,
                "p_value": textbook.chi_square_p(q, len(feature_rows) - 1),
                "has_heterogeneity": textbook.chi_square_p(q, len(feature_rows) - 1)
                < 0.05,
                "overall_effect": cases.groupby("treatment")
                .csat_score.mean()
                .diff()[1],
            }
    assert_keyed_rows(
        jobs.effect_heterogeneity_test(spark, data_dir), ["feature"], expected
    )
