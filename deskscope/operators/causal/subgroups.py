"""Subgroup treatment effects and heterogeneity tests. Cases have a ``treatment`` of 1 or 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.distributions import chi_square_p, t_p
from deskscope.functions.numeric import (
    sum_columns,
    clip_lower,
    finite_or_null,
    is_finite,
    zero_if_null,
    safe_divide,
    square,
)
from deskscope.functions.samples import MeanComparison, SampleStats, sample_stats_agg
from deskscope.operators.core.percentiles import collect_percentiles
from deskscope.operators.core.reshape import explode_rows

MIN_CASES_PER_ARM = 6


def filter_valid_cases(study: DataFrame, outcome: str) -> DataFrame:
    """Keep the rows that belong to an arm and have a finite outcome."""
    return study.filter(F.col("treatment").isin(0, 1) & is_finite(outcome))


def explode_subgroups(
    cases: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Return one row per case and non-missing feature, with its ``subgroup`` and, if numeric, its ``feature_value``.

    Categorical features are grouped by value and numeric features by quartile, 'Q1' to 'Q4'. A value on a
    boundary falls in the lower quartile.
    """
    quartiles = collect_percentiles(cases, numeric_cols, [0.25, 0.5, 0.75])
    subgroups = {
        name: (F.col(name).cast("string"), F.lit(None)) for name in categorical_cols
    }
    for name in numeric_cols:
        quartile_index = sum_columns(
            (finite_or_null(name) > boundary).cast("int")
            for boundary in quartiles.get(name, [0.0])
        )
        subgroups[name] = (
            F.concat(F.lit("Q"), (quartile_index + 1).cast("string")),
            F.col(name),
        )
    memberships = explode_rows(
        {
            "feature": F.lit(name),
            "subgroup": subgroup,
            "feature_value": value.cast("double"),
        }
        for name, (subgroup, value) in subgroups.items()
    )
    return cases.select("*", memberships).filter(F.col("subgroup").isNotNull())


def subgroup_effects(
    study: DataFrame,
    outcome: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Estimate the treated minus control mean per subgroup. Estimates are null if either arm has too few cases."""
    samples = (
        explode_subgroups(
            filter_valid_cases(study, outcome), categorical_cols, numeric_cols
        )
        .groupBy("feature", "subgroup")
        .agg(
            sample_stats_agg(outcome, F.col("treatment") == 0).alias("control"),
            sample_stats_agg(outcome, F.col("treatment") == 1).alias("treated"),
        )
    )
    control = SampleStats("control")
    treated = SampleStats("treated")
    comparison = MeanComparison(control, treated)
    t_statistic = zero_if_null(
        safe_divide(comparison.difference, comparison.welch_error)
    )
    estimates = {
        "effect": comparison.difference,
        "std_error": comparison.welch_error,
        "t_statistic": t_statistic,
        "p_value": t_p(t_statistic, comparison.pooled_df),
    }
    has_enough_cases = F.least(control.n, treated.n) >= MIN_CASES_PER_ARM
    return samples.select(
        "feature",
        "subgroup",
        treated.n.alias("n_treated"),
        control.n.alias("n_control"),
        *[
            F.when(has_enough_cases, estimate).alias(name)
            for name, estimate in estimates.items()
        ],
    )


def heterogeneity_tests(
    study: DataFrame,
    outcome: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    alpha: float = 0.05,
) -> DataFrame:
    """Compute Cochran's Q per feature to test whether subgroup effects vary more than sampling error explains."""
    treated_mean, control_mean = (
        F.avg(F.when(F.col("treatment") == arm, F.col(outcome))) for arm in (1, 0)
    )
    overall_effect = F.lit(
        filter_valid_cases(study, outcome).agg(treated_mean - control_mean).first()[0]
    ).cast("double")
    # Centre the effects on the overall effect to avoid catastrophic cancellation in the sum of squares.
    weight = 1 / square("std_error")
    deviation = F.col("effect") - overall_effect
    pooled_deviation = F.sum(weight * deviation) / F.sum(weight)
    return (
        subgroup_effects(study, outcome, categorical_cols, numeric_cols)
        .filter(F.col("std_error") > 0)
        .groupBy("feature")
        .agg(
            row_count().alias("subgroups"),
            (overall_effect + pooled_deviation).alias("pooled_effect"),
            clip_lower(
                F.sum(weight * square(deviation))
                - F.sum(weight) * square(pooled_deviation),
                0.0,
            ).alias("q_statistic"),
        )
        .filter(F.col("subgroups") > 1)
        .withColumn("p_value", chi_square_p("q_statistic", F.col("subgroups") - 1))
        .withColumns(
            {
                "has_heterogeneity": F.col("p_value") < alpha,
                "overall_effect": overall_effect,
            }
        )
    )
