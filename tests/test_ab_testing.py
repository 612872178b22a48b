"""Test the A/B jobs against reference implementations of the standard statistical formulas."""

from __future__ import annotations

import math

import numpy as np

from deskscope.plans.ab_tests import jobs
from deskscope.plans.ab_tests.jobs import FLAGS, MEASURES
from deskscope.sources.store import Store
from tests import textbook
from tests.support import (
    assert_close,
    assert_keyed_rows,
    read_exported_json,
    collect_by_key,
    read_table_as_pandas,
)
from tests.textbook import Z_CRITICAL_95

ARMS = ("control", "variant")
METRIC_KEYS = ["experiment_id", "metric_name"]


def _read_arm_samples(
    data_dir: str, metrics: list[str], least: int = 0
) -> dict[tuple, list[np.ndarray]]:
    """Return the valid control and variant values per experiment and metric; ``least`` is the minimum arm size."""
    outcomes = read_table_as_pandas(data_dir, "ab_tickets")
    outcomes[FLAGS] = outcomes[FLAGS].where(outcomes[FLAGS].isin([0, 1]))
    samples = {
        (experiment, metric): [
            rows.loc[rows.experiment_group == arm, metric].dropna().to_numpy()
            for arm in ARMS
        ]
        for experiment, rows in outcomes[outcomes.experiment_group.isin(ARMS)].groupby(
            "experiment_id"
        )
        for metric in metrics
    }
    return {key: arms for key, arms in samples.items() if min(map(len, arms)) >= least}


def _sample_sizes(control: np.ndarray, variant: np.ndarray) -> dict:
    return {"n_control": len(control), "n_variant": len(variant)}


def _rate_test(control: np.ndarray, variant: np.ndarray) -> dict:
    counts = np.array(
        [[values.sum(), len(values) - values.sum()] for values in (control, variant)]
    )
    if not counts.sum(axis=0).all():
        return {"chi_square": None, "p_value": None, "cramers_v": None}
    chi_square = textbook.table_chi_square(counts)
    p_value = textbook.chi_square_p(chi_square, 1)
    cramers_v = math.sqrt(chi_square / counts.sum())
    return {"chi_square": chi_square, "p_value": p_value, "cramers_v": cramers_v}


def _mean_interval(values: np.ndarray) -> dict:
    if len(values) < 2:
        return {"std_error": None, "ci_lower": None, "ci_upper": None}
    std_error = math.sqrt(textbook.variance(values) / len(values))
    critical_value = (
        textbook.t_critical(len(values) - 1) if len(values) < 30 else Z_CRITICAL_95
    )
    return {
        "std_error": std_error,
        **textbook.bounds(values.mean(), critical_value * std_error),
    }


def test_t_tests_match_reference(spark, data_dir):
    expected = {}
    for key, (control, variant) in _read_arm_samples(
        data_dir, MEASURES, least=2
    ).items():
        difference = variant.mean() - control.mean()
        pooled_std = textbook.pooled_std(control, variant)
        test_results = dict.fromkeys(
            ["welch", "pooled"], textbook.welch(control, variant)
        )
        if pooled_std:
            t = (
                -difference
                / pooled_std
                / math.sqrt(1 / len(control) + 1 / len(variant))
            )
            dof = len(control) + len(variant) - 2
            test_results["pooled"] = {
                "t_statistic": t,
                "df": dof,
                "p_value": textbook.t_p(t, dof),
            }
        for test_type, result in test_results.items():
            expected[(*key, test_type)] = {
                **_sample_sizes(control, variant),
                "mean_control": control.mean(),
                "mean_variant": variant.mean(),
                "lift_pct": (
                    100 * difference / control.mean() if control.mean() else 0.0
                ),
                "cohens_d": difference / pooled_std if pooled_std else 0.0,
                **textbook.bounds(
                    difference,
                    Z_CRITICAL_95 * textbook.unpooled_error(control, variant),
                ),
                **result,
                "significant": result["p_value"] and result["p_value"] < 0.05,
            }
    assert_keyed_rows(
        jobs.ab_mean_tests(spark, data_dir), [*METRIC_KEYS, "test_type"], expected
    )


def test_mann_whitney_matches_brute_force_pair_count(spark, data_dir):
    expected = {}
    for key, (control, variant) in _read_arm_samples(
        data_dir, MEASURES, least=1
    ).items():
        n_pairs = len(control) * len(variant)
        n = len(control) + len(variant)
        u = (control[:, None] > variant).sum() + (control[:, None] == variant).sum() / 2
        std = math.sqrt(
            n_pairs
            / 12
            * (n + 1 - textbook.tie_term([*control, *variant]) / (n * (n - 1)))
        )
        expected[key] = {
            **_sample_sizes(control, variant),
            "u_statistic": u,
            "common_language_effect": u / n_pairs,
            "rank_biserial_r": 1 - 2 * u / n_pairs,
            "p_value": (
                textbook.normal_p(max(abs(u - n_pairs / 2) - 0.5, 0) / std)
                if std
                else None
            ),
        }
    assert_keyed_rows(jobs.ab_mann_whitney(spark, data_dir), METRIC_KEYS, expected)


def test_proportion_tests_match_reference(spark, data_dir):
    expected = {}
    for key, (control, variant) in _read_arm_samples(data_dir, FLAGS, least=1).items():
        difference = 100 * (variant.mean() - control.mean())
        std_error = (
            100
            * np.std([*control, *variant])
            * math.sqrt(1 / len(control) + 1 / len(variant))
        )
        expected[key] = {
            **_sample_sizes(control, variant),
            "rate_control": 100 * control.mean(),
            "rate_variant": 100 * variant.mean(),
            "difference": difference,
            "lift_pct": difference / control.mean() if control.mean() else 0.0,
            **textbook.bounds(difference, Z_CRITICAL_95 * std_error),
            **_rate_test(control, variant),
        }
    assert_keyed_rows(jobs.ab_proportion_tests(spark, data_dir), METRIC_KEYS, expected)


def test_confidence_intervals_match_reference(spark, data_dir):
    expected = {}
    for (experiment, metric), arms in _read_arm_samples(
        data_dir, MEASURES + FLAGS
    ).items():
        for arm, values in zip(ARMS, arms):
            if not len(values):
                continue
            stats = {
                "n": len(values),
                "estimate": values.mean(),
                **_mean_interval(values),
            }
            if metric in FLAGS:
                rate, std_error = 100 * values.mean(), 100 * values.std() / math.sqrt(
                    len(values)
                )
                clipped_bounds = {
                    name: np.clip(bound, 0, 100)
                    for name, bound in textbook.bounds(
                        rate, Z_CRITICAL_95 * std_error
                    ).items()
                }
                stats |= {"estimate": rate, "std_error": std_error, **clipped_bounds}
            expected[experiment, metric, arm] = stats
    assert_keyed_rows(
        jobs.ab_confidence_intervals(spark, data_dir),
        [*METRIC_KEYS, "experiment_group"],
        expected,
    )


def test_median_intervals_match_bootstrap(spark, data_dir):
    intervals = collect_by_key(
        jobs.ab_median_intervals(spark, data_dir), "experiment_id", "experiment_group"
    )
    rng = np.random.default_rng(1)
    for (experiment, _), arms in _read_arm_samples(
        data_dir, ["resolution_time_min"]
    ).items():
        for arm, values in zip(ARMS, arms):
            if not len(values):
                continue
            row = intervals.pop((experiment, arm))
            assert_close(row, {"n": len(values), "median": np.median(values)})
            assert row["ci_lower"] <= row["median"] <= row["ci_upper"]
            medians = np.median(rng.choice(values, (4000, len(values))), axis=1)
            for bound, bootstrap_bound in zip(
                (row["ci_lower"], row["ci_upper"]), np.percentile(medians, [2.5, 97.5])
            ):
                between_bounds = (values > min(bound, bootstrap_bound)) & (
                    values < max(bound, bootstrap_bound)
                )
                assert between_bounds.sum() <= 1 + 0.1 * math.sqrt(len(values))
    assert not intervals


def test_achieved_power_matches_reference(spark, data_dir):
    expected = {}
    for (experiment, _), (control, variant) in _read_arm_samples(
        data_dir, ["solved"], least=1
    ).items():
        n = min(len(control), len(variant))
        p = control.mean()
        q = 1.05 * control.mean()
        power_stats = dict.fromkeys(["power_pct", "n_needed", "is_adequate"])
        if p > 0 and q <= 1:
            variance = p * (1 - p) + q * (1 - q)
            power = 100 * textbook.normal_cdf(
                (q - p) / math.sqrt(variance / n) - Z_CRITICAL_95
            )
            n_needed = math.ceil(variance * (2.801585 / (q - p)) ** 2)
            power_stats = {
                "power_pct": power,
                "n_needed": n_needed,
                "is_adequate": power >= 80,
            }
        expected[experiment] = {
            "n_per_group": n,
            "baseline_rate": p,
            "target_rate": q,
            **power_stats,
        }
    assert_keyed_rows(
        jobs.ab_achieved_power(spark, data_dir), ["experiment_id"], expected
    )


def test_scorecards_are_returned_and_exported(spark, data_dir, tmp_path):
    def compute_if_enough_samples(least: int, arms: list[np.ndarray], statistic_fn):
        return statistic_fn(*arms) if min(map(len, arms)) >= least else None

    samples = _read_arm_samples(
        data_dir, ["csat_score", "resolution_time_min", "sla_breach"]
    )
    expected = {}
    for (experiment, _), tickets in _read_arm_samples(data_dir, ["ticket_id"]).items():
        csat, resolution_time, breach = (
            samples[experiment, name]
            for name in ("csat_score", "resolution_time_min", "sla_breach")
        )
        expected[experiment] = {
            **_sample_sizes(*tickets),
            "csat_lift_pct": compute_if_enough_samples(
                1,
                csat,
                lambda control, variant: 100 * (variant.mean() / control.mean() - 1),
            ),
            "csat_effect_size": textbook.standardized_difference(*csat),
            "csat_p": compute_if_enough_samples(
                2, csat, lambda *arms: textbook.welch(*arms)["p_value"]
            ),
            "minutes_saved": compute_if_enough_samples(
                1,
                resolution_time,
                lambda control, variant: control.mean() - variant.mean(),
            ),
            "resolution_p": compute_if_enough_samples(
                2, resolution_time, lambda *arms: textbook.welch(*arms)["p_value"]
            ),
            "breach_change": compute_if_enough_samples(
                1,
                breach,
                lambda control, variant: 100 * (variant.mean() - control.mean()),
            ),
            "breach_p": compute_if_enough_samples(
                1, breach, lambda *arms: _rate_test(*arms)["p_value"]
            ),
            "variant_csat_lower": _mean_interval(csat[1])["ci_lower"],
            "variant_csat_upper": _mean_interval(csat[1])["ci_upper"],
        }
    assert_keyed_rows(
        jobs.ab_test_report(spark, data_dir, str(tmp_path)), ["experiment_id"], expected
    )
    exported = read_exported_json(Store(spark, tmp_path), "ab_scorecards")
    assert sorted(scorecard["experiment_id"] for scorecard in exported) == sorted(
        expected
    )
    assert all(scorecard["analyzed_at"] for scorecard in exported)
