"""Tests for propensity scores and matching against brute-force reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from deskscope.operators.causal import nearest
from deskscope.operators.causal.piles import ScoreBand, ScoreBucket
from deskscope.plans.causal import jobs
from deskscope.plans.causal.jobs import COVARIATES
from deskscope.sources.store import Store
from tests import textbook
from tests.support import (
    assert_close,
    assert_keyed_rows,
    read_exported_json,
    collect_by_key,
    collect_rows,
    read_table_as_pandas,
)

CALIPER = 10_000


def _read_cases(data_dir: str, *required_columns: str) -> pd.DataFrame:
    study = read_table_as_pandas(data_dir, "outreach_study").dropna(
        subset=["csat_score", *required_columns]
    )
    return study[study.treatment.isin([0, 1])].set_index("case_id", drop=False)


def _read_cases_with_given_scores(data_dir: str) -> pd.DataFrame:
    return _read_cases(data_dir, "score_ppm").rename(columns={"score_ppm": "score"})


def _read_cases_with_fitted_scores(data_dir: str) -> pd.DataFrame:
    cases = _read_cases(data_dir, *COVARIATES)
    cases["propensity"] = textbook.logistic(
        cases[COVARIATES], cases.treatment
    ).probability
    propensity_by_arm = cases.groupby("treatment").propensity
    on_support = cases.propensity.between(
        propensity_by_arm.min().max(), propensity_by_arm.max().min()
    )
    return cases.assign(
        score=(cases.propensity * 1e6).round(),
        on_support=on_support,
        support_share=on_support.mean(),
    )


def test_propensity_scores(spark, filled_dir):
    expected = _read_cases_with_fitted_scores(filled_dir)[
        ["treatment", "propensity", "on_support", "support_share"]
    ]
    assert_keyed_rows(
        jobs.propensity_scores(spark, filled_dir),
        ["case_id"],
        expected.to_dict("index"),
    )


def test_nearest_matching_equals_greedy_reference(spark, data_dir):
    cases = _read_cases_with_given_scores(data_dir)
    expected = {
        treated_id: {
            "control_id": control_id,
            "distance": abs(cases.score[treated_id] - cases.score[control_id]),
            "outcome_difference": cases.csat_score[treated_id]
            - cases.csat_score[control_id],
        }
        for treated_id, control_id in textbook.greedy_pairs(cases, CALIPER)
    }
    assert_keyed_rows(jobs.match_nearest(spark, data_dir), ["treated_id"], expected)


@pytest.mark.parametrize(
    ("caliper", "matches", "ids_per_task"), [(0, 1, 1000), (3, 1, 200), (None, 2, 1000)]
)
def test_nearest_matching_with_ties_across_bands(
    spark, as_if_large, caliper, matches, ids_per_task
):
    """Treatment arms alternate across the low scores, so each bucket in that range has two equidistant neighbours."""
    rng = np.random.default_rng(caliper)
    scores = np.concatenate(
        [rng.integers(-30, 30, 500), rng.integers(30, 300, 250), np.full(250, 100)]
    )
    arms = np.where(scores < 30, scores % 2, rng.integers(0, 2, len(scores)))
    cases = pd.DataFrame(
        {
            "case_id": rng.permutation(len(scores)),
            "treatment": arms,
            "score": scores,
            "outcome": 0,
        }
    )
    pairs_df = nearest.match_nearest(
        spark.createDataFrame(cases),
        caliper,
        matches,
        nearest.TaskBudget(ids_per_task, 4),
    )
    expected = textbook.greedy_matchings(cases, caliper, matches)
    assert (
        set(collect_by_key(pairs_df, "treated_id", "control_id", "match_no"))
        == expected
    )


def test_matching_without_caliper(spark, awkward_dir):
    pairs = collect_by_key(
        jobs.match_without_caliper(spark, awkward_dir),
        "treated_id",
        "control_id",
        "match_no",
    )
    assert set(pairs) == textbook.greedy_matchings(
        _read_cases_with_given_scores(awkward_dir), None, 2
    )


@pytest.fixture
def band_sizes(monkeypatch) -> list[list[int]]:
    """Record the number of score buckets in each band for every matching pass."""
    sizes_by_pass = []
    original_match_bands = nearest._pair_off_bands

    def record_band_sizes(banded_df, caliper):
        sizes_by_pass.append(
            [row["count"] for row in collect_rows(banded_df.groupBy("band").count())]
        )
        return original_match_bands(banded_df, caliper)

    monkeypatch.setattr(nearest, "_pair_off_bands", record_band_sizes)
    return sizes_by_pass


def test_matching_distant_arms_stays_within_task_budget(spark, band_sizes):
    scores = np.concatenate([np.arange(20), 10**9 + np.arange(25)])
    cases = pd.DataFrame(
        {
            "case_id": range(45),
            "treatment": (scores > 20) * 1,
            "score": scores,
            "outcome": 0,
        }
    )
    pairs_df = nearest.match_nearest(
        spark.createDataFrame(cases), None, budget=nearest.TaskBudget(32, 1)
    )
    assert set(
        collect_by_key(pairs_df, "treated_id", "control_id")
    ) == textbook.greedy_pairs(cases, None)
    assert max(map(max, band_sizes)) <= 32


@pytest.mark.parametrize("size", [3_000, 12_000])
def test_pass_count_is_independent_of_tie_size(spark, band_sizes, size):
    scores = np.random.default_rng(size).integers(9, 12, size)
    cases = pd.DataFrame(
        {
            "case_id": range(size),
            "treatment": (scores == 10) * 1,
            "score": scores,
            "outcome": 0,
        }
    )
    pairs_df = nearest.match_nearest(
        spark.createDataFrame(cases), 5, budget=nearest.TaskBudget(600)
    )
    expected_pairs = zip(cases.case_id[scores == 10], cases.case_id[scores != 10])
    assert (
        set(collect_by_key(pairs_df, "treated_id", "control_id")) == set(expected_pairs)
        and len(band_sizes) == 2
    )


def test_band_local_decisions_agree_with_global_greedy_matching():
    rng = np.random.default_rng(7)
    for _ in range(500):
        scores, arms = rng.integers(0, 40, rng.integers(5, 90)), rng.integers(0, 2, 40)
        cases = pd.DataFrame(
            {"case_id": range(len(scores)), "treatment": arms[scores], "score": scores}
        )
        low, high, id_limit = (
            rng.integers(-10, 10),
            rng.integers(28, 50),
            rng.integers(0, 6),
        )
        caliper, ids_by_score = rng.choice([*range(1, 7), None]), cases.groupby(
            "score"
        ).case_id.agg(list)
        buckets = [
            ScoreBucket(score, arms[score], 0, len(ids), ids[:id_limit])
            for score, ids in ids_by_score.loc[low:high].items()
        ]
        outside_scores = [
            [
                score
                for score in ids_by_score.index
                if arms[score] == arm and not low <= score <= high
            ]
            for arm in (0, 1)
        ]
        matched_pairs, deferred_ids = set(), set()
        for run in ScoreBand(buckets, outside_scores, caliper).pair_off():
            ids = ids_by_score[run["score"]][run["start"] : run["stop"]]
            if "partner_score" in run:
                matched_pairs.update(
                    map(
                        frozenset,
                        zip(
                            ids,
                            ids_by_score[run["partner_score"]][run["partner_start"] :],
                        ),
                    )
                )
            else:
                deferred_ids.update(ids)
        resolved_ids = set(cases.case_id[cases.score.between(low, high)]) - deferred_ids
        assert matched_pairs == {
            pair
            for pair in map(frozenset, textbook.greedy_pairs(cases, caliper))
            if resolved_ids & pair
        }


def test_covariate_balance(spark, data_dir):
    cases = _read_cases_with_given_scores(data_dir)
    matched_cases = cases.loc[
        [case_id for pair in textbook.greedy_pairs(cases, CALIPER) for case_id in pair]
    ]
    expected = {}
    for covariate in COVARIATES:
        smd_before, smd_after = (
            textbook.standardized_difference(
                *[group[covariate][group.treatment == arm].dropna() for arm in (0, 1)]
            )
            for group in (cases, matched_cases)
        )
        is_balanced = smd_after is not None and abs(smd_after) < 0.1
        expected[covariate] = {
            "smd_before": smd_before,
            "smd_after": smd_after,
            "is_balanced": is_balanced,
        }
    assert_keyed_rows(jobs.covariate_balance(spark, data_dir), ["covariate"], expected)


def test_matching_effect_estimates_and_report(spark, filled_dir, tmp_path):
    cases = _read_cases_with_fitted_scores(filled_dir)
    cases["stratum"] = np.searchsorted(
        cases.score.quantile([0.2, 0.4, 0.6, 0.8]).round(3), cases.score, "right"
    )
    treated = cases[cases.treatment == 1]
    controls = cases[cases.treatment == 0]
    outcome = cases.csat_score
    radius_means = treated.score.map(
        lambda score: controls.csat_score[
            (controls.score - score).abs() <= CALIPER
        ].mean()
    )
    differences_by_method = {
        "nearest": pd.Series(
            [
                outcome[treated_id] - outcome[control_id]
                for treated_id, control_id in textbook.greedy_pairs(cases, CALIPER)
            ]
        ),
        "radius": treated.csat_score - radius_means,
        "strata": treated.csat_score
        - treated.stratum.map(controls.groupby("stratum").csat_score.mean()),
    }
    estimates = collect_by_key(
        jobs.propensity_matching_effect(spark, filled_dir, str(tmp_path)), "method"
    )
    assert set(estimates) == set(differences_by_method)
    for method, differences in differences_by_method.items():
        row = estimates[method]
        std_error = differences.sem()
        sample_sizes = {
            "n_treated": len(treated),
            "n_control": len(controls),
            "n_matched": differences.count(),
        }
        assert_close(row, {**sample_sizes, "effect": differences.mean()})
        assert row["std_error"] == pytest.approx(std_error, rel=0.25)
        assert 1.2 < (row["effect"] - row["ci_lower"]) / std_error < 3
        assert 1.2 < (row["ci_upper"] - row["effect"]) / std_error < 3
    [report] = read_exported_json(Store(spark, tmp_path), "matching_report")
    assert report["support_share"] == pytest.approx(cases.on_support.mean())
    assert [entry["covariate"] for entry in report["balance"]] == COVARIATES


@pytest.mark.parametrize(
    "job", [jobs.propensity_scores, jobs.propensity_matching_effect]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_rows(job(spark, empty_dir)) == []
