"""Simple, unoptimized in-memory reference implementations used to validate the distributed statistics."""

from __future__ import annotations

import math
from functools import cache
from types import SimpleNamespace

import numpy as np
import pandas as pd

Z_CRITICAL_95 = 1.959964


def clip_p_value(p: float) -> float:
    return max(p, 1e-12)


def normal_cdf(z: float) -> float:
    return math.erfc(-z / math.sqrt(2)) / 2


def normal_p(z: float) -> float:
    return clip_p_value(2 * normal_cdf(-abs(z)))


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function using its hypergeometric series."""
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(1 - x, b, a)
    if x <= 0:
        return 0.0
    n = np.arange(500 + 60 / (1 - x))
    log_prefactor = (
        a * math.log(x)
        + b * math.log1p(-x)
        + math.lgamma(a + b)
        - math.lgamma(a + 1)
        - math.lgamma(b)
    )
    return math.exp(log_prefactor) * (
        1 + np.cumprod(x * (a + b + n) / (a + 1 + n)).sum()
    )


def f_p(f: float, dof_between: float, dof_within: float) -> float:
    return clip_p_value(
        _incomplete_beta(
            dof_within / (dof_within + dof_between * f), dof_within / 2, dof_between / 2
        )
    )


def t_p(t: float, dof: float) -> float:
    return f_p(t * t, 1, dof)


@cache
def t_critical(dof: float) -> float:
    low, high = 1.0, 20.0
    for _ in range(45):
        mid = (low + high) / 2
        low, high = (mid, high) if t_p(mid, dof) > 0.05 else (low, mid)
    return low


def chi_square_p(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-square p-value using the finite series for integer degrees of freedom."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    powers = np.arange(dof % 2 / 2, dof / 2 - 0.5)
    terms = [
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    ]
    return clip_p_value(sum(terms) + dof % 2 * math.erfc(math.sqrt(half_stat)))


def variance(values) -> float:
    """Return the sample variance, or exactly zero for constant values."""
    return float(np.var(values, ddof=1)) if np.ptp(values) else 0.0


def mean_ranks(values) -> np.ndarray:
    return pd.Series(values).rank().to_numpy()


def tie_term(values) -> float:
    counts = np.unique(values, return_counts=True)[1].astype(float)
    return (counts**3 - counts).sum()


def shape(values) -> tuple[float, float]:
    """Return the population skewness and excess kurtosis."""
    z_scores = (values - np.mean(values)) / np.std(values)
    return np.mean(z_scores**3), np.mean(z_scores**4) - 3


def dagostino(values) -> float | None:
    """Return the K-squared statistic of D'Agostino, Belanger and D'Agostino (1990), or None if n < 20."""
    n = len(values)
    if n < 20:
        return None
    skewness, kurtosis = shape(values)
    y = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (beta2 - 1)) - 1
    z1 = math.asinh(y / math.sqrt(2 / (w_squared - 1))) / math.sqrt(
        math.log(w_squared) / 2
    )
    kurtosis_std = math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    x = (kurtosis + 3 - 3 * (n - 1) / (n + 1)) / kurtosis_std
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    z2 = (
        1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) / math.sqrt(2 / (9 * a))
    return z1**2 + z2**2


def kolmogorov_distance(values) -> float:
    fitted_cdf = np.array(
        [normal_cdf(z) for z in (np.sort(values) - np.mean(values)) / np.std(values)]
    )
    empirical_cdf = np.arange(len(values) + 1) / len(values)
    return max(
        (fitted_cdf - empirical_cdf[:-1]).max(), (empirical_cdf[1:] - fitted_cdf).max()
    )


def welch(first, second) -> dict:
    """Run Welch's t-test on mean(first) - mean(second)."""
    se_squared = [variance(values) / len(values) for values in (first, second)]
    if not sum(se_squared):
        return {"t_statistic": None, "df": None, "p_value": None}
    t = (np.mean(first) - np.mean(second)) / math.sqrt(sum(se_squared))
    dof = sum(se_squared) ** 2 / (
        se_squared[0] ** 2 / (len(first) - 1) + se_squared[1] ** 2 / (len(second) - 1)
    )
    return {"t_statistic": t, "df": dof, "p_value": t_p(t, dof)}


def unpooled_error(first, second) -> float:
    return math.sqrt(variance(first) / len(first) + variance(second) / len(second))


def pooled_std(first, second) -> float:
    ss_within = (len(first) - 1) * variance(first) + (len(second) - 1) * variance(
        second
    )
    return math.sqrt(ss_within / (len(first) + len(second) - 2))


def standardized_difference(first, second) -> float | None:
    if min(len(first), len(second)) < 2 or not variance(first) + variance(second):
        return None
    return (np.mean(second) - np.mean(first)) / math.sqrt(
        (variance(first) + variance(second)) / 2
    )


def anova(groups) -> dict:
    pooled = np.concatenate(groups)
    ss_between = sum(
        len(group) * (np.mean(group) - pooled.mean()) ** 2 for group in groups
    )
    ss_within = sum(len(group) * np.var(group) for group in groups)
    dof = len(groups) - 1, len(pooled) - len(groups)
    f = (ss_between / dof[0]) / (ss_within / dof[1])
    return {
        "ss_between": ss_between,
        "ss_within": ss_within,
        "f_statistic": f,
        "p_value": f_p(f, *dof),
        "eta_squared": ss_between / (ss_between + ss_within),
        "omega_squared": max(
            (ss_between - dof[0] * ss_within / dof[1])
            / (ss_between + ss_within + ss_within / dof[1]),
            0.0,
        ),
    }


def kruskal_wallis(groups) -> dict:
    pooled = np.concatenate(groups)
    n, k = len(pooled), len(groups)
    ranks_by_group = np.split(
        mean_ranks(pooled), np.cumsum([len(group) for group in groups])[:-1]
    )
    h = 12 / (n * (n + 1)) * sum(
        ranks.sum() ** 2 / len(ranks) for ranks in ranks_by_group
    ) - 3 * (n + 1)
    h /= 1 - tie_term(pooled) / (n**3 - n)
    return {
        "h_statistic": h,
        "p_value": chi_square_p(h, k - 1),
        "epsilon_squared": max((h - k + 1) / (n - k), 0.0),
    }


def table_chi_square(counts: np.ndarray) -> float:
    """Return Pearson's chi-square statistic, with Yates's correction for a 2x2 contingency table."""
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    deviations = np.maximum(
        np.abs(counts - expected) - 0.5 * (counts.shape == (2, 2)), 0
    )
    return (deviations**2 / expected).sum()


def with_intercept(predictors) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(predictors)), np.asarray(predictors, dtype=float)]
    )


def least_squares(predictors, outcome, weights=None) -> SimpleNamespace:
    design = with_intercept(predictors)
    outcome = np.asarray(outcome, dtype=float)
    weights = np.ones(len(outcome)) if weights is None else np.asarray(weights)
    q, r = np.linalg.qr(design * np.sqrt(weights)[:, None])
    coefficients = np.linalg.solve(r, q.T @ (outcome * np.sqrt(weights)))
    residuals = outcome - design @ coefficients
    dof = design.shape[0] - design.shape[1]
    unscaled_std_errors = np.linalg.norm(np.linalg.inv(r), axis=1)
    return SimpleNamespace(
        coefficients=coefficients,
        unit_errors=unscaled_std_errors,
        errors=unscaled_std_errors * math.sqrt(weights @ residuals**2 / dof),
        fitted=design @ coefficients,
        residuals=residuals,
        df=dof,
        r_squared=1 - residuals.var() / outcome.var(),
    )


def inference(estimate: float, se: float, dof: int) -> dict:
    return {
        "std_error": se,
        "p_value": t_p(estimate / se, dof),
        **bounds(estimate, t_critical(dof) * se),
    }


def bounds(estimate: float, margin: float, prefix: str = "ci") -> dict:
    return {f"{prefix}_lower": estimate - margin, f"{prefix}_upper": estimate + margin}


def logistic(predictors: pd.DataFrame, outcome) -> SimpleNamespace:
    """Fit a logistic regression on standardized predictors using Newton's method."""
    design = with_intercept((predictors - predictors.mean()) / predictors.std(ddof=0))
    coefficients = np.zeros(design.shape[1])
    for _ in range(25):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        covariance = np.linalg.inv(
            design.T * (probability * (1 - probability)) @ design
        )
        coefficients += covariance @ design.T @ (np.asarray(outcome) - probability)
    return SimpleNamespace(
        coefficients=coefficients,
        errors=np.sqrt(covariance.diagonal()),
        probability=probability,
    )


def greedy_pairs(cases: pd.DataFrame, caliper: int | None) -> set[tuple[int, int]]:
    """Greedily match the closest treated-control pairs within the caliper without replacement, breaking ties by ID."""
    treated, controls = (
        cases.loc[cases.treatment == arm, ["case_id", "score"]].to_numpy("int64")
        for arm in (1, 0)
    )
    distances = np.abs(treated[:, [1]] - controls[:, 1])
    rows, columns = np.nonzero(distances <= (math.inf if caliper is None else caliper))
    candidates = np.column_stack(
        [distances[rows, columns], treated[rows, 0], controls[columns, 0]]
    ).tolist()
    matched_ids, matched_pairs = set(), set()
    for _, treated_id, control_id in sorted(candidates):
        if treated_id not in matched_ids and control_id not in matched_ids:
            matched_pairs.add((treated_id, control_id))
            matched_ids |= {treated_id, control_id}
    return matched_pairs


def greedy_matchings(
    cases: pd.DataFrame, caliper: int | None, max_matches: int
) -> set[tuple[int, int, int]]:
    """Repeat greedy matching on the unmatched controls and return (treated_id, control_id, match_no) tuples."""
    matches = set()
    for match_no in range(1, max_matches + 1):
        eligible_cases = cases[
            ~cases.case_id.isin([control_id for _, control_id, _ in matches])
        ]
        matches |= {(*pair, match_no) for pair in greedy_pairs(eligible_cases, caliper)}
    return matches


def quartiles(values: pd.Series) -> pd.Series:
    """Label each non-null value 'Q1' to 'Q4', assigning boundary values to the lower quartile."""
    boundaries = values.quantile([0.25, 0.5, 0.75]).to_numpy()
    return values.dropna().map(lambda value: f"Q{1 + (value > boundaries).sum()}")
