"""Quasi-experimental designs: difference-in-differences, instrumental variables and regression discontinuity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import has_distinct_values
from deskscope.functions.numeric import all_finite, alias_columns, safe_divide, square
from deskscope.operators.core.least_squares import (
    INTERCEPT,
    RELATIVE_TOLERANCE,
    Moments,
    collect_moments,
    fit_least_squares,
    moments_agg,
    with_inference,
)
from deskscope.operators.core.reshape import explode_rows
from deskscope.session import create_literal_df

# An instrument is considered strong if its first-stage F statistic exceeds this threshold.
STRONG_INSTRUMENT_F = 10

# Minimum row counts for regression discontinuity estimates: within the bandwidth, and per side of the cutoff.
MIN_ROWS_IN_BANDWIDTH = 30
MIN_ROWS_PER_SIDE = 6

# Kernel weight functions. The argument is the distance from the cutoff divided by the bandwidth.
KERNELS = {
    "rectangular": lambda distance: F.lit(1.0),
    "triangular": lambda distance: 1 - distance,
    "epanechnikov": lambda distance: 1 - square(distance),
}

_ESTIMATE_COLUMNS = ["effect", "std_error", "p_value", "ci_lower", "ci_upper"]


def difference_in_differences(
    panel: DataFrame,
    outcome_col: str,
    treated_col: str,
    post_col: str,
    covariates: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Return one row with the four group-by-period means and the difference-in-differences estimate.

    The estimate is the coefficient on the interaction of ``treated_col`` and ``post_col``, which must be boolean.
    """
    is_treated = F.col(treated_col)
    is_post = F.col(post_col)
    predictors = [treated_col, post_col, "treated_and_post", *covariates]
    model_cols = [outcome_col, *predictors]
    cell_conditions = {
        "treated_pre": is_treated & ~is_post,
        "treated_post": is_treated & is_post,
        "control_pre": ~is_treated & ~is_post,
        "control_post": ~is_treated & is_post,
    }
    result = (
        panel.withColumn("treated_and_post", is_treated & is_post)
        .filter(all_finite(model_cols))
        .agg(
            moments_agg(model_cols).alias("moments"),
            *[
                F.avg(F.when(condition, F.col(outcome_col))).alias(name)
                for name, condition in cell_conditions.items()
            ],
        )
        .first()
        .asDict()
    )
    moments = Moments.from_row(model_cols, result.pop("moments"))
    if fit := fit_least_squares(moments, outcome_col, predictors):
        effect = fit.coefficients["treated_and_post"]
        std_error = fit.std_error("treated_and_post")
        result.update(
            effect=effect, std_error=std_error, df=fit.df, r_squared=fit.r_squared
        )
    schema = """n bigint, df bigint, treated_pre double, treated_post double, control_pre double,
        control_post double, effect double, std_error double, r_squared double"""
    estimate_df = create_literal_df(
        panel.sparkSession, [{"n": moments.n, **result}], schema
    )
    return with_inference(estimate_df, "effect", alpha).select(
        "n", *cell_conditions, *_ESTIMATE_COLUMNS, "r_squared"
    )


def _two_stage_estimate(
    moments: Moments, iv_cols: Sequence[str], covariates: Sequence[str], dof: int
) -> dict:
    """Estimate the 2SLS effect as cov(z, y) / cov(z, t) after partialling out the covariates.

    ``iv_cols`` lists the instrument (z), treatment (t) and outcome (y) columns, in that order.
    """
    cross_scatter = moments.scatter(covariates, iv_cols)
    partial_scatter = (
        moments.scatter(iv_cols)
        - cross_scatter.T @ moments.inverse_scatter(covariates) @ cross_scatter
    )
    (zz, zt, zy), (_, tt, ty), (_, _, yy) = partial_scatter.tolist()
    if zt**2 <= RELATIVE_TOLERANCE**2 * moments.scatter(iv_cols[:2]).diagonal().prod():
        return {}
    effect = zy / zt
    rss = yy - 2 * effect * ty + effect**2 * tt
    if rss < RELATIVE_TOLERANCE * moments.scatter(iv_cols[2:]).item():
        rss = 0.0
    return {
        "effect": effect,
        "std_error": (rss / dof * zz) ** 0.5 / abs(zt) if dof > 0 else None,
    }


def instrumental_variable(
    cases: DataFrame,
    outcome_col: str,
    treatment_col: str,
    instrument_col: str,
    covariates: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Return one row with the two-stage least squares effect and instrument strength. Both stages share one scan."""
    iv_cols = [instrument_col, treatment_col, outcome_col]
    moments = collect_moments(cases, [*iv_cols, *covariates])
    (zz, zt), (_, tt) = moments.scatter([instrument_col, treatment_col]).tolist()
    result = {
        "n": moments.n,
        "instrument_correlation": zt / (zz * tt) ** 0.5 if zz and tt else None,
    }
    if first_stage := fit_least_squares(
        moments, treatment_col, [instrument_col, *covariates]
    ):
        result.update(
            _two_stage_estimate(moments, iv_cols, covariates, first_stage.df),
            df=first_stage.df,
            first_stage_coefficient=first_stage.coefficients[instrument_col],
            first_stage_error=first_stage.std_error(instrument_col),
        )
    schema = """n bigint, df bigint, effect double, std_error double, first_stage_coefficient double,
        first_stage_error double, instrument_correlation double"""
    first_stage_f = square(safe_divide("first_stage_coefficient", "first_stage_error"))
    return with_inference(
        create_literal_df(cases.sparkSession, [result], schema), "effect", alpha
    ).select(
        "n",
        *_ESTIMATE_COLUMNS,
        "first_stage_coefficient",
        first_stage_f.alias("first_stage_f"),
        F.coalesce(first_stage_f > STRONG_INSTRUMENT_F, F.lit(False)).alias(
            "is_strong"
        ),
        "instrument_correlation",
    )


def _estimate_discontinuity(moments_by_side: dict[str | None, Moments]) -> dict:
    """Estimate the discontinuity for one kernel from moments keyed by 'left', 'right' and ``None`` (both sides)."""
    result = {"n_within": moments_by_side[None].n if moments_by_side else 0}
    if result["n_within"] < MIN_ROWS_IN_BANDWIDTH:
        return result
    if fit := fit_least_squares(
        moments_by_side[None], "y", ["distance", "treated", "treated_distance"]
    ):
        result.update(
            effect=fit.coefficients["treated"],
            std_error=fit.std_error("treated"),
            df=fit.df,
        )
    for side in ("left", "right"):
        has_min_rows = (
            side in moments_by_side and moments_by_side[side].n >= MIN_ROWS_PER_SIDE
        )
        if has_min_rows and (
            quadratic_fit := fit_least_squares(
                moments_by_side[side], "y", ["distance", "squared_distance"]
            )
        ):
            result[f"{side}_limit"] = quadratic_fit.coefficients[INTERCEPT]
    return result


def regression_discontinuity(
    cases: DataFrame,
    outcome_col: str,
    treatment_col: str,
    running_col: str,
    cutoff: float,
    bandwidth: float | None = None,
) -> DataFrame:
    """Estimate the discontinuity at the cutoff by local linear regression, returning one row per kernel.

    The left and right limits come from a quadratic fit on each side. If ``bandwidth`` is omitted, a rule of thumb
    derives it from the standard deviations of the outcome, treatment and running variable.
    """
    cases = cases.filter(
        all_finite([outcome_col, running_col]) & F.col(treatment_col).isin(0, 1)
    )
    std = {
        name: F.when(has_distinct_values(name), F.stddev_pop(name)).otherwise(0.0)
        for name in (running_col, treatment_col, outcome_col)
    }
    rule_of_thumb = std[running_col] * F.least(
        F.lit(0.5), safe_divide(2 * std[treatment_col], std[outcome_col])
    )
    outcome_mean, default_bandwidth = cases.agg(
        F.avg(outcome_col), F.when(F.count(running_col) > 0, rule_of_thumb)
    ).first()
    outcome_mean, bandwidth_lit = F.lit(outcome_mean).cast("double"), F.lit(
        bandwidth or default_bandwidth
    ).cast("double")

    distance = safe_divide(F.col(running_col) - cutoff, bandwidth_lit)
    model_cols = {
        "y": F.col(outcome_col) - outcome_mean,
        "distance": distance,
        "squared_distance": square(distance),
        "treated": F.col(treatment_col),
        "treated_distance": F.col(treatment_col) * distance,
    }
    weights = explode_rows(
        {"kernel": F.lit(name), "weight": kernel_fn(F.abs(distance))}
        for name, kernel_fn in KERNELS.items()
    )
    moment_rows = (
        cases.filter(F.abs(distance) <= 1)
        .select(
            *alias_columns(model_cols),
            F.when(distance < 0, "left").otherwise("right").alias("side"),
            weights,
        )
        .groupingSets([["kernel", "side"], ["kernel"]], "kernel", "side")
        .agg(moments_agg(list(model_cols), F.col("weight")).alias("moments"))
        .collect()
    )
    results = []
    for kernel in KERNELS:
        moments_by_side = {
            row.side: Moments.from_row(list(model_cols), row.moments)
            for row in moment_rows
            if row.kernel == kernel
        }
        results.append({"kernel": kernel, **_estimate_discontinuity(moments_by_side)})
    schema = """kernel string, n_within bigint, df bigint, effect double, std_error double, left_limit double,
        right_limit double"""
    return with_inference(
        create_literal_df(cases.sparkSession, results, schema), "effect"
    ).select(
        "kernel",
        bandwidth_lit.alias("bandwidth"),
        "n_within",
        *_ESTIMATE_COLUMNS,
        *[
            (F.col(limit) + outcome_mean).alias(limit)
            for limit in ("left_limit", "right_limit")
        ],
    )
