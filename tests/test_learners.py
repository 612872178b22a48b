"""Test the CATE learners against per-arm linear baselines, known synthetic effects and their defining formulas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from deskscope.operators.causal import learners
from deskscope.operators.causal.learners import LEARNERS, BoostingConfig
from deskscope.plans.causal import jobs
from deskscope.plans.causal.jobs import CATEGORIES, COVARIATES, OUTCOME
from deskscope.sources.tables import read_table
from tests import textbook
from tests.support import (
    assert_keyed_rows,
    collect_by_key,
    collect_rows,
    read_table_as_pandas,
)

FEATURES = [*CATEGORIES, *COVARIATES]
ONE_STUMP = BoostingConfig(trees=1, depth=1)


def _read_valid_case_ids(data_dir: str) -> list[int]:
    study = read_table_as_pandas(data_dir, "outreach_study").dropna(
        subset=[OUTCOME, *FEATURES]
    )
    return sorted(study.case_id[study.treatment.isin([0, 1])])


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    """Return effect estimates from all four learners, fitted on the sample study with the default boosting config."""
    binned = learners.bin_cases(
        read_table(spark, sample_dir, "outreach_study"), OUTCOME, CATEGORIES, COVARIATES
    )
    return learners.learn_effects(binned, list(LEARNERS))


@pytest.fixture(scope="module")
def effects(learned) -> pd.DataFrame:
    """Return the effect estimates with each arm's linear baseline predictions added as ``line0`` and ``line1``."""
    cases = learned.toArrow().to_pandas()
    design = pd.get_dummies(cases[FEATURES], drop_first=True)
    for arm in (0, 1):
        fit = textbook.least_squares(
            design[cases.treatment == arm], cases.outcome[cases.treatment == arm]
        )
        cases[f"line{arm}"] = textbook.with_intercept(design) @ fit.coefficients
    return cases


def test_every_valid_case_has_all_effect_estimates(effects, sample_dir):
    assert sorted(effects.case_id) == _read_valid_case_ids(sample_dir)
    assert effects.notna().all(axis=None)


@pytest.mark.parametrize("model", ["mu", "joint_mu"])
def test_outcome_models_fit_as_well_as_linear_baseline(effects, model):
    def mean_squared_error(prefix: str) -> float:
        predicted = effects[f"{prefix}1"].where(
            effects.treatment == 1, effects[f"{prefix}0"]
        )
        return ((effects.outcome - predicted) ** 2).mean()

    assert mean_squared_error(model) <= 1.05 * mean_squared_error("line")


@pytest.mark.parametrize("learner", LEARNERS)
def test_mean_effects_match_linear_baseline(effects, learner):
    standardized_diff = (
        effects[learner] - (effects.line1 - effects.line0)
    ) / effects.outcome.std()
    assert abs(standardized_diff.mean()) < 0.1
    assert standardized_diff.groupby(effects.customer_tier).mean().abs().max() < 0.15


def test_effects_match_learner_formulas(effects):
    y = effects.outcome
    treated = effects.treatment
    e = effects.propensity.clip(0.05, 0.95)
    dr_score = (
        effects.t_learner
        + treated * (y - effects.mu1) / e
        - (1 - treated) * (y - effects.mu0) / (1 - e)
    )
    assert np.allclose(effects.s_learner, effects.joint_mu1 - effects.joint_mu0)
    assert np.allclose(effects.t_learner, effects.mu1 - effects.mu0)
    assert np.allclose(
        effects.x_learner,
        effects.propensity * effects.tau0 + (1 - effects.propensity) * effects.tau1,
    )
    assert np.allclose(
        effects.dr_learner, dr_score.clip(*dr_score.quantile([0.01, 0.99]))
    )
    assert effects.propensity.mean() == pytest.approx(treated.mean(), abs=0.02)


def test_compare_learners(learned, effects):
    expected = {
        learner: {
            "n_treated": effects.treatment.sum(),
            "n_control": (1 - effects.treatment).sum(),
            "ate": cate.mean(),
            "ate_se": cate.sem(),
            **textbook.bounds(cate.mean(), 1.96 * cate.sem()),
            "cate_std": cate.std(ddof=0),
            "cate_min": cate.min(),
            "cate_max": cate.max(),
            "is_recommended": learner == effects[list(LEARNERS)].sem().idxmin(),
        }
        for learner, cate in effects[list(LEARNERS)].items()
    }
    assert_keyed_rows(
        learners.compare_learners(learned, list(LEARNERS)), ["learner"], expected
    )


def test_effects_by_feature(learned, effects):
    expected = {}
    for feature in FEATURES:
        is_numeric = feature in COVARIATES
        groups = effects.x_learner.groupby(
            textbook.quartiles(effects[feature]) if is_numeric else effects[feature]
        )
        for subgroup, cate in groups:
            expected[feature, subgroup] = {
                "n": len(cate),
                "mean_cate": cate.mean(),
                "cate_range": np.ptp(groups.mean()),
                "correlation": (
                    effects.x_learner.corr(effects[feature]) if is_numeric else None
                ),
            }
    feature_effects_df = learners.effects_by_feature(
        learned, "x_learner", CATEGORIES, COVARIATES
    )
    assert_keyed_rows(feature_effects_df, ["feature", "subgroup"], expected)


@pytest.mark.parametrize(
    "job",
    [
        jobs.cate_s_learner,
        jobs.cate_t_learner,
        jobs.cate_x_learner,
        jobs.cate_dr_learner,
    ],
)
def test_scores_all_valid_rows_in_edge_case_data(spark, awkward_dir, as_if_large, job):
    scored = collect_by_key(job(spark, awkward_dir, ONE_STUMP), "case_id")
    assert sorted(scored) == _read_valid_case_ids(awkward_dir)
    assert all(np.isfinite(list(row.values())).all() for row in scored.values())


@pytest.mark.parametrize("job", [jobs.cate_compare_learners, jobs.cate_heterogeneity])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_rows(job(spark, empty_dir)) == []


@pytest.mark.parametrize(
    ("kept", "has_rows"),
    [("treatment = 1", False), ("customer_tier = 'Premium'", True)],
)
def test_learner_requires_both_arms_but_allows_single_tier(
    spark, awkward_dir, kept, has_rows
):
    study = read_table(spark, awkward_dir, "outreach_study").where(kept)
    binned = learners.bin_cases(study, OUTCOME, CATEGORIES, COVARIATES)
    assert (
        bool(collect_rows(learners.learn_effects(binned, ["t_learner"], ONE_STUMP)))
        == has_rows
    )


def test_comparison_and_heterogeneity_jobs_report_consistent_effects(
    spark, awkward_dir
):
    comparison = collect_by_key(
        jobs.cate_compare_learners(spark, awkward_dir, ONE_STUMP), "learner"
    )
    assert (
        comparison.keys() == LEARNERS.keys()
        and sum(row["is_recommended"] for row in comparison.values()) == 1
    )
    subgroups = pd.DataFrame(
        collect_rows(jobs.cate_heterogeneity(spark, awkward_dir, ONE_STUMP))
    )
    for feature in FEATURES:
        feature_rows = subgroups[subgroups.feature == feature]
        assert feature_rows.n.sum() == len(_read_valid_case_ids(awkward_dir))
        assert np.average(
            feature_rows.mean_cate, weights=feature_rows.n
        ) == pytest.approx(comparison["x_learner"]["ate"])


def test_recovers_per_category_effects_for_high_cardinality_feature(spark):
    study = spark.range(16_000).selectExpr(
        "id AS case_id",
        "int(id % 2) AS treatment",
        "string(id div 400) AS tier",
        "id div 400 % 2 * 2 - 1 AS effect",
    )
    binned = learners.bin_cases(
        study.selectExpr("*", "3D + treatment * effect AS y"), "y", ["tier"], []
    )
    effects_df = learners.learn_effects(binned, list(LEARNERS), BoostingConfig(trees=3))
    effects_by_tier = collect_by_key(
        effects_df.select("tier", *LEARNERS).distinct(), "tier"
    )
    for tier in range(40):
        assert [effects_by_tier[str(tier)][name] for name in LEARNERS] == pytest.approx(
            [tier % 2 * 2 - 1] * 4, abs=0.1
        )


@pytest.mark.parametrize("flag", ["id % 50 = 0", "id % 50 != 0"])
def test_binning_preserves_imbalanced_binary_feature(spark, flag):
    study = spark.range(1000).selectExpr(
        "id AS case_id", "1 AS treatment", "1D AS y", f"double({flag}) AS flag"
    )
    binned = learners.bin_cases(study, "y", [], ["flag"])
    assert binned.cases.select(*binned.bins).distinct().count() == 2
