"""Validate the hypothesis tests against reference implementations."""

from __future__ import annotations

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskscope.functions.distributions import normal_score
from deskscope.operators.stats.shapiro_wilk import shapiro_wilk
from deskscope.plans.definitions import load_sql_definition
from deskscope.plans.statistics import jobs
from deskscope.sources.store import Store
from tests import textbook
from tests.support import (
    assert_close,
    assert_keyed_rows,
    read_exported_json,
    collect_by_key,
    query_tables,
    read_table_as_pandas,
)


def _samples_by_level(tickets: pd.DataFrame, factor: str, value_col: str) -> dict:
    complete_cases = tickets.dropna(subset=[factor, value_col])
    return {
        level: rows[value_col].to_numpy(float)
        for level, rows in complete_cases.groupby(factor)
    }


def _effect_size_label(effect_size: float, *thresholds: float) -> str:
    return ["Negligible", "Small", "Medium", "Large"][
        sum(effect_size >= threshold for threshold in thresholds)
    ]


def _pairs_by_cohort(data_dir: str) -> dict[str, pd.DataFrame]:
    panel = read_table_as_pandas(data_dir, "rollout_panel").dropna(
        subset=["cohort", "outcome"]
    )
    latest = (
        panel.sort_values(["measured_at", "outcome"])
        .groupby(["cohort", "account_id", "phase"])
        .tail(1)
    )
    before, after = (
        latest[latest.phase == phase].rename(columns={"outcome": phase})
        for phase in ("pre", "post")
    )
    return dict(
        list(before.merge(after, on=["cohort", "account_id"]).groupby("cohort"))
    )


def test_normality_tests(spark, data_dir):
    expected = {}
    for metric in ("csat_score", "resolution_time_min", "wait_time_min"):
        for queue, values in _samples_by_level(
            read_table_as_pandas(data_dir, "helpdesk_tickets"), "queue_name", metric
        ).items():
            if np.ptp(values):
                k_squared, ks_stat = textbook.dagostino(
                    values
                ), textbook.kolmogorov_distance(values)
                dagostino_p = k_squared and textbook.chi_square_p(k_squared, 2)
                ks_p = 2 * sum(
                    (-1) ** (k - 1) * math.exp(-2 * len(values) * (k * ks_stat) ** 2)
                    for k in range(1, 99)
                )
                expected[queue, metric] = {
                    "n": len(values),
                    "dagostino_statistic": k_squared,
                    "dagostino_p": dagostino_p,
                    "ks_statistic": ks_stat,
                    "ks_p": textbook.clip_p_value(ks_p),
                    "is_normal": max(ks_p, dagostino_p or 0) > 0.05,
                }
    assert_keyed_rows(
        jobs.normality_tests(spark, data_dir), ["queue_name", "metric_name"], expected
    )


def test_shapiro_wilk_on_published_samples(spark):
    samples = {
        "weights of eleven men": (
            [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
            0.78881,
            0.006704,
        ),
        "one to five": (range(1, 6), 0.98676, 0.9672),
        "one to twenty": (range(1, 21), 0.96038, 0.5514),
        "one to a hundred": (range(1, 101), 0.95472, 0.001722),
        "three": ([1, 2, 4], 0.96429, 0.6369),
    }
    rows = [(name, x) for name, (sample, *_) in samples.items() for x in sample]
    samples_df = spark.createDataFrame(
        [*rows, *[("constant", 1)] * 5, ("two", 1), ("two", 2)], "key string, x int"
    )
    results = collect_by_key(shapiro_wilk(samples_df, ["key"], ["x"]), "key")
    assert set(results) == set(samples)
    for name, (_, w, p) in samples.items():
        assert_close(results[name], {"w_statistic": w}, rel=1e-5)
        assert_close(results[name], {"p_value": p, "is_normal": p > 0.05}, rel=3e-4)


def test_shapiro_wilk_approximates_qq_plot_r_squared(spark, data_dir):
    results = collect_by_key(
        jobs.shapiro_wilk_tests(spark, data_dir), "queue_name", "metric_name"
    )
    for metric in jobs.NORMALITY_MEASURES:
        for queue, values in _samples_by_level(
            read_table_as_pandas(data_dir, "helpdesk_tickets"), "queue_name", metric
        ).items():
            if (n := len(values)) >= 3 and np.ptp(values):
                scores = [
                    NormalDist().inv_cdf((rank + 5 / 8) / (n + 1 / 4))
                    for rank in range(n)
                ]
                qq_r_squared = np.corrcoef(scores, np.sort(values))[0, 1] ** 2
                row = results.pop((queue, metric))
                assert row["n"] == n and abs(
                    row["w_statistic"] - qq_r_squared
                ) < 0.2 / math.sqrt(n)
    assert not results


def test_shapiro_wilk_flags_large_groups_as_uncalibrated(spark):
    rng = np.random.default_rng(5)
    samples = pd.DataFrame(
        {"normal": rng.normal(size=20_000), "heavy": rng.standard_t(8, 20_000)}
    )
    samples["few"] = samples.normal[:5000]
    expected = {
        "normal": {"is_normal": True, "is_calibrated": False},
        "heavy": {"is_normal": False, "is_calibrated": False},
        "few": {"is_normal": True, "is_calibrated": True},
    }
    assert_keyed_rows(
        shapiro_wilk(spark.createDataFrame(samples), [], list(samples)),
        ["metric_name"],
        expected,
    )


def test_normal_scores_are_accurate_to_nine_digits(spark):
    probabilities = [1e-12, 1e-4, 0.024, 0.025, 0.3, 0.5, 0.9, 0.98, 1 - 1e-6]
    scores = (
        spark.range(1).select(*[normal_score(F.lit(p)) for p in probabilities]).first()
    )
    assert list(scores) == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=2e-9
    )


def test_welch_and_levene_tests(spark, data_dir):
    samples = _samples_by_level(
        read_table_as_pandas(data_dir, "helpdesk_tickets"),
        "priority",
        "resolution_time_min",
    )
    expected = {}
    for pair in combinations(
        [name for name in ("Critical", "High", "Medium", "Low") if name in samples], 2
    ):
        first, second = (samples[name] for name in pair)
        levene = textbook.anova(
            [np.abs(values - np.median(values)) for values in (first, second)]
        )
        cohens_d = (second.mean() - first.mean()) / textbook.pooled_std(first, second)
        expected[pair] = {
            "n1": len(first),
            "n2": len(second),
            "mean1": first.mean(),
            "mean2": second.mean(),
            **textbook.welch(first, second),
            **textbook.bounds(
                second.mean() - first.mean(),
                1.96 * textbook.unpooled_error(first, second),
            ),
            "cohens_d": cohens_d,
            "effect_label": _effect_size_label(abs(cohens_d), 0.2, 0.5, 0.8),
            "levene_statistic": levene["f_statistic"],
            "levene_p": levene["p_value"],
        }
    assert_keyed_rows(
        jobs.welch_levene_tests(spark, data_dir), ["group1", "group2"], expected
    )


def test_paired_t_test(spark, data_dir):
    expected = {}
    for cohort, pairs in _pairs_by_cohort(data_dir).items():
        if len(pairs) > 1:
            diffs = pairs.post - pairs.pre
            t = -diffs.mean() / diffs.sem() if diffs.std() else None
            expected[cohort] = {
                "n_pairs": len(pairs),
                "mean_before": pairs.pre.mean(),
                "mean_after": pairs.post.mean(),
                "mean_difference": diffs.mean(),
                "std_difference": diffs.std(),
                "t_statistic": t,
                "p_value": None if t is None else textbook.t_p(t, len(pairs) - 1),
                **textbook.bounds(diffs.mean(), 1.96 * diffs.sem()),
                "cohens_d": diffs.mean() / diffs.std() if diffs.std() else 0.0,
                "percent_change": (
                    100 * diffs.mean() / pairs.pre.mean() if pairs.pre.mean() else None
                ),
            }
    assert_keyed_rows(jobs.paired_ttest(spark, data_dir), ["cohort"], expected)


def test_wilcoxon_signed_rank(spark, data_dir):
    expected = {}
    for cohort, pairs in _pairs_by_cohort(data_dir).items():
        diffs = (pairs.post - pairs.pre).loc[pairs.post != pairs.pre].to_numpy()
        m = len(diffs)
        ranks = textbook.mean_ranks(np.abs(diffs))
        w_plus = ranks[diffs > 0].sum()
        w_minus = ranks[diffs < 0].sum()
        std = math.sqrt(
            m * (m + 1) * (2 * m + 1) / 24 - textbook.tie_term(np.abs(diffs)) / 48
        )
        z = max(m * (m + 1) / 4 - min(w_plus, w_minus) - 0.5, 0.0) / std if m else None
        expected[cohort] = {
            "n_pairs": len(pairs),
            "n_nonzero": m,
            "w_plus": w_plus,
            "w_minus": w_minus,
            "w_statistic": min(w_plus, w_minus),
            "z_score": z,
            "p_value": textbook.normal_p(z) if m else None,
            "effect_size_r": z / math.sqrt(len(pairs)) if m else None,
        }
    assert_keyed_rows(jobs.wilcoxon_signed_rank(spark, data_dir), ["cohort"], expected)


def _tests_by_factor(data_dir: str, value_col: str, test_fn) -> dict:
    tickets = read_table_as_pandas(data_dir, "helpdesk_tickets")
    by_factor = {
        factor: list(_samples_by_level(tickets, factor, value_col).values())
        for factor in jobs.FACTORS
    }
    return {
        factor: {
            "n_groups": len(groups),
            "total_n": sum(map(len, groups)),
            **test_fn(groups),
        }
        for factor, groups in by_factor.items()
        if len(groups) > 1
    }


def test_anova(spark, data_dir):
    expected = _tests_by_factor(data_dir, "csat_score", textbook.anova)
    for row in expected.values():
        row["effect_label"] = _effect_size_label(row["eta_squared"], 0.01, 0.06, 0.14)
    assert_keyed_rows(jobs.anova_csat(spark, data_dir), ["factor"], expected)


def test_kruskal_wallis(spark, data_dir):
    expected = _tests_by_factor(
        data_dir, "resolution_time_min", textbook.kruskal_wallis
    )
    assert_keyed_rows(
        jobs.kruskal_wallis_resolution(spark, data_dir), ["factor"], expected
    )


def test_chi_square_goodness_of_fit(spark, data_dir):
    tickets = read_table_as_pandas(data_dir, "helpdesk_tickets").dropna(
        subset=["ticket_created_at"]
    )
    expected = {}
    for queue, rows in tickets.groupby("queue_name"):
        observed = np.bincount(rows.ticket_created_at.dt.weekday, minlength=7)
        expected_count = len(rows) / 7
        chi_square = ((observed - expected_count) ** 2 / expected_count).sum()
        for day in range(7):
            expected[queue, day] = {
                "observed": observed[day],
                "expected": expected_count,
                "residual": (observed[day] - expected_count)
                / math.sqrt(expected_count),
                "chi_square": chi_square,
                "p_value": textbook.chi_square_p(chi_square, 6),
                "cramers_v": math.sqrt(chi_square / 6 / len(rows)),
            }
    assert_keyed_rows(
        jobs.chi_square_weekday_fit(spark, data_dir),
        ["queue_name", "day_of_week"],
        expected,
    )


def test_chi_square_independence(spark, data_dir):
    tickets = read_table_as_pandas(data_dir, "helpdesk_tickets")
    expected = {}
    for column_a, column_b in jobs.ATTRIBUTE_PAIRS:
        counts = pd.crosstab(tickets[column_a], tickets[column_b]).to_numpy()
        if min(counts.shape) > 1:
            chi_square = textbook.table_chi_square(counts)
            dof = (counts.shape[0] - 1) * (counts.shape[1] - 1)
            cramers_v = math.sqrt(chi_square / counts.sum() / (min(counts.shape) - 1))
            expected[column_a, column_b] = {
                "n": counts.sum(),
                "df": dof,
                "chi_square": chi_square,
                "p_value": textbook.chi_square_p(chi_square, dof),
                "cramers_v": cramers_v,
                "phi": cramers_v if dof == 1 else None,
                "effect_label": _effect_size_label(cramers_v, 0.1, 0.3, 0.5),
            }
    assert_keyed_rows(
        jobs.chi_square_independence(spark, data_dir),
        ["column_a", "column_b"],
        expected,
    )


def test_correlations(spark, data_dir):
    expected = {}
    for metric in (
        "first_response_time_min",
        "resolution_time_min",
        "handling_time_min",
        "wait_time_min",
    ):
        points = read_table_as_pandas(data_dir, "helpdesk_tickets")[
            [metric, "csat_score"]
        ].dropna()
        expected[metric] = {
            "n": len(points),
            "pearson_r": None,
            "spearman_p": None,
            "ci_lower": None,
        }
        if n := len(points):
            r = points.corr().iloc[0, 1]
            rho = points.rank().corr().iloc[0, 1]
            fisher_z_bounds = textbook.bounds(math.atanh(r), 1.96 / math.sqrt(n - 3))
            expected[metric] |= {
                "pearson_r": r,
                "r_squared": r * r,
                "pearson_p": textbook.t_p(r * math.sqrt((n - 2) / (1 - r * r)), n - 2),
                **{name: math.tanh(bound) for name, bound in fisher_z_bounds.items()},
                "spearman_rho": rho,
                "spearman_p": textbook.t_p(
                    rho * math.sqrt((n - 2) / (1 - rho * rho)), n - 2
                ),
            }
    assert_keyed_rows(
        jobs.metric_correlations(spark, data_dir), ["metric_name"], expected
    )


def test_report_returns_and_exports_all_analyses(spark, filled_dir, tmp_path):
    tickets = pd.DataFrame(
        query_tables(filled_dir, load_sql_definition("etl_clean_tickets"))
    )
    csat = tickets.csat_score
    points = tickets[["resolution_time_min", "csat_score"]]
    channels = [
        _samples_by_level(tickets, "channel", "csat_score")[name]
        for name in ("Email", "Chat", "Phone")
    ]
    priorities = _samples_by_level(tickets, "priority", "resolution_time_min")
    sections = {
        "csat_descriptive": {
            "n": len(csat),
            "mean": csat.mean(),
            "median": csat.median(),
            "std": csat.std(),
        },
        "csat_normality": {
            "dagostino_statistic": textbook.dagostino(csat),
            "ks_statistic": textbook.kolmogorov_distance(csat),
        },
        "anova_csat_by_channel": textbook.anova(channels),
        "kruskal_csat_by_channel": textbook.kruskal_wallis(channels),
        "correlation_resolution_csat": {
            "pearson_r": points.corr().iloc[0, 1],
            "spearman_rho": points.rank().corr().iloc[0, 1],
        },
        "ttest_resolution_by_priority": textbook.welch(
            priorities["High"], priorities["Low"]
        ),
    }
    report_df = jobs.statistics_report(spark, filled_dir, str(tmp_path))
    [exported] = read_exported_json(Store(spark, tmp_path), "statistics_report")
    assert list(exported) == list(sections) and sum(map(len, exported.values())) == 16
    for source in (sections, exported):
        expected = {
            (name, key): {"stat_value": source[name][key]}
            for name in exported
            for key in exported[name]
        }
        assert_keyed_rows(report_df, ["analysis", "statistic"], expected)


def test_report_returns_all_rows_for_empty_input(spark, empty_dir):
    report = collect_by_key(
        jobs.statistics_report(spark, empty_dir), "analysis", "statistic"
    )
    assert report.pop(("csat_descriptive", "n"))["stat_value"] == 0
    assert [row["stat_value"] for row in report.values()] == [None] * 15
