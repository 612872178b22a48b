"""Propensity scores, radius and stratified matching, covariate balance and the average effect on the treated (ATT).

Matching operates on *scored cases*: rows with a unique ``case_id``, a ``treatment`` of 1 or 0, an ``outcome``, and
a fixed-point integer ``score`` scaled by ``SCORE_SCALE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.numeric import (
    sum_columns,
    all_finite,
    as_column,
    finite_or_null,
    zero_if_null,
    safe_divide,
)
from deskscope.functions.samples import MeanComparison, SampleStats, sample_stats_agg
from deskscope.operators.causal.subgroups import filter_valid_cases
from deskscope.operators.core.bootstrap import bootstrap_mean
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.logistic import fit_logistic
from deskscope.operators.core.percentiles import collect_percentiles
from deskscope.operators.core.reshape import aggregate_rows, union_all
from deskscope.session import checkpoint_dataframe

SCORE_SCALE = 1_000_000
DEFAULT_CALIPER = 10_000

# A covariate is considered balanced if its absolute standardized mean difference is below this threshold.
BALANCE_LIMIT = 0.1


def _is_treated() -> Column:
    return F.col("treatment") == 1


def select_scored_cases(
    study: DataFrame, score: Column | str, outcome_col: str
) -> DataFrame:
    """Return valid cases with a non-null score, adding the ``score`` and ``outcome`` columns used for matching."""
    columns = {"score": as_column(score).cast("long"), "outcome": F.col(outcome_col)}
    return (
        filter_valid_cases(study, outcome_col)
        .withColumns(columns)
        .filter(F.col("score").isNotNull())
    )


def to_fixed_point_score(probability: Column | str) -> Column:
    """Convert a probability to a fixed-point matching score."""
    return F.round(as_column(probability) * SCORE_SCALE)


def with_propensity(cases: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Keep cases with finite covariates and add a ``propensity`` estimated by logistic regression.

    The result is empty if no finite fit exists.
    """
    cases = cases.filter(all_finite(covariates))
    if fit := fit_logistic(cases, _is_treated(), covariates):
        return cases.withColumn("propensity", fit.probability())
    return cases.filter(F.lit(False)).withColumn(
        "propensity", F.lit(None).cast("double")
    )


def with_common_support(cases: DataFrame) -> DataFrame:
    """Flag cases in the overlap of the two arms' propensity ranges, and add the fraction of cases flagged."""
    treated, control = (
        F.when(arm, F.col("propensity")) for arm in (_is_treated(), ~_is_treated())
    )
    support_bounds = cases.agg(
        F.greatest(F.min(treated), F.min(control)),
        F.least(F.max(treated), F.max(control)),
    ).first()
    flagged_df = cases.withColumn(
        "on_support", F.col("propensity").between(*support_bounds)
    )
    return flagged_df.withColumn(
        "support_share",
        flagged_df.agg(safe_divide(F.count_if("on_support"), row_count())).scalar(),
    )


def match_radius(cases: DataFrame, caliper: int = DEFAULT_CALIPER) -> DataFrame:
    """Compare each treated case with the mean of all controls within the caliper, without materializing pairs.

    Controls are aggregated by score, and scores are bucketed into bands one caliper wide. A score's radius spans
    its own band, the start of the next and the end of the previous, so two running sums cover it.
    """
    control_outcome = F.when(~_is_treated(), F.col("outcome"))
    score_totals_df = cases.groupBy("score").agg(
        F.count(control_outcome).alias("controls"),
        F.sum(control_outcome).alias("outcomes"),
        F.bool_or(_is_treated()).alias("has_treated"),
    )
    score_band = F.floor(F.col("score") / (caliper + 1))
    band = F.col("band")
    asc_window, desc_window = (
        Window.partitionBy("band")
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, caliper)
        for order in (F.asc("score"), F.desc("score"))
    )

    def sum_within_caliper(col_name: str) -> Column:
        current_and_next_band_sum = F.sum(
            F.when(score_band >= band, F.col(col_name))
        ).over(asc_window)
        previous_band_sum = F.sum(F.when(score_band < band, F.col(col_name))).over(
            desc_window
        )
        return zero_if_null(current_and_next_band_sum) + zero_if_null(previous_band_sum)

    control_stats_df = (
        score_totals_df.withColumn(
            "band", F.explode(F.sequence(score_band - 1, score_band + 1))
        )
        .withColumns(
            {
                "n_controls": sum_within_caliper("controls"),
                "outcome_sum": sum_within_caliper("outcomes"),
            }
        )
        .filter((band == score_band) & F.col("has_treated"))
        .select(
            "score",
            "n_controls",
            safe_divide("outcome_sum", "n_controls").alias("control_mean"),
        )
    )
    treated_df = cases.filter(_is_treated()).select("case_id", "score", "outcome")
    return broadcast_or_salted_join(
        treated_df,
        checkpoint_dataframe(control_stats_df),
        ["score"],
        spread_by=["case_id"],
    ).select(
        F.col("case_id").alias("treated_id"),
        "n_controls",
        "control_mean",
        (F.col("outcome") - F.col("control_mean")).alias("outcome_difference"),
    )


def with_stratum(cases: DataFrame, num_strata: int = 5) -> DataFrame:
    """Add a 1-based ``stratum`` using exact score quantiles. Scores on a boundary go to the higher stratum."""
    edges = collect_percentiles(
        cases, ["score"], [i / num_strata for i in range(1, num_strata)]
    )
    stratum_index = sum_columns(
        (F.col("score") >= edge).cast("int") for edge in edges.get("score", [0.0])
    )
    return cases.withColumn("stratum", 1 + stratum_index)


def stratum_effects(stratified_df: DataFrame) -> DataFrame:
    """Compute arm means and their difference per stratum, plus the overall effect weighted by treated count."""
    treated, control = (
        F.when(arm, F.col("outcome")) for arm in (_is_treated(), ~_is_treated())
    )
    strata_df = stratified_df.groupBy("stratum").agg(
        F.count(treated).alias("n_treated"),
        F.count(control).alias("n_control"),
        F.avg(treated).alias("mean_treated"),
        F.avg(control).alias("mean_control"),
        (F.avg(treated) - F.avg(control)).alias("effect"),
    )
    weight = F.when(F.col("effect").isNotNull(), F.col("n_treated"))
    global_window = Window.partitionBy()
    overall_effect = safe_divide(
        F.sum(weight * F.col("effect")).over(global_window),
        F.sum(weight).over(global_window),
    )
    return strata_df.withColumn("overall_effect", overall_effect)


def covariate_balance(
    cases: DataFrame, pairs: DataFrame, covariates: Sequence[str]
) -> DataFrame:
    """Compute each covariate's standardized mean difference (SMD) between arms, before and after matching."""
    matched_ids_df = pairs.select(
        F.explode(F.array("treated_id", "control_id")).alias("case_id")
    ).distinct()
    flagged_df = cases.join(
        matched_ids_df.withColumn("is_paired", F.lit(True)).hint("merge"),
        "case_id",
        "left",
    )
    group_conditions = {
        "control": ~_is_treated(),
        "treated": _is_treated(),
        "paired_control": ~_is_treated() & F.col("is_paired"),
        "paired_treated": _is_treated() & F.col("is_paired"),
    }
    sample_aggs = [
        {
            "covariate": F.lit(name),
            **{
                group: sample_stats_agg(finite_or_null(name), condition)
                for group, condition in group_conditions.items()
            },
        }
        for name in covariates
    ]
    smd_before = MeanComparison(
        SampleStats("control"), SampleStats("treated")
    ).standardized_difference
    smd_after = MeanComparison(
        SampleStats("paired_control"), SampleStats("paired_treated")
    ).standardized_difference
    return aggregate_rows(flagged_df, sample_aggs).select(
        "covariate",
        smd_before.alias("smd_before"),
        smd_after.alias("smd_after"),
        F.coalesce(F.abs(smd_after) < BALANCE_LIMIT, F.lit(False)).alias("is_balanced"),
    )


def effects_on_treated(
    cases: DataFrame,
    nearest_pairs: DataFrame,
    caliper: int = DEFAULT_CALIPER,
    num_resamples: int = 100,
) -> DataFrame:
    """Return one row per matching method with the ATT over matched cases and its bootstrap confidence interval."""
    stratified_df = with_stratum(cases)
    control_means_df = stratum_effects(stratified_df).select("stratum", "mean_control")
    differences_by_method = {
        "nearest": nearest_pairs.groupBy("treated_id").agg(F.avg("outcome_difference")),
        "radius": match_radius(cases, caliper).select(
            "treated_id", "outcome_difference"
        ),
        "strata": stratified_df.filter(_is_treated())
        .join(F.broadcast(control_means_df), "stratum")
        .select("case_id", F.col("outcome") - F.col("mean_control")),
    }
    differences_df = union_all(
        method_df.toDF("case_id", "difference")
        .dropna()
        .withColumn("method", F.lit(method))
        for method, method_df in differences_by_method.items()
    )
    estimates_df = bootstrap_mean(
        differences_df, ["method"], "case_id", "difference", num_resamples
    )
    count_aggs = {
        "n_treated": F.count_if(_is_treated()),
        "n_control": F.count_if(~_is_treated()),
    }
    return (
        aggregate_rows(
            cases,
            [
                {"method": F.lit(method), **count_aggs}
                for method in differences_by_method
            ],
        )
        .filter(F.col("n_treated") + F.col("n_control") > 0)
        .join(F.broadcast(estimates_df), "method", "left")
        .select(
            "method",
            *count_aggs,
            zero_if_null("n").alias("n_matched"),
            F.col("mean").alias("effect"),
            "std_error",
            "ci_lower",
            "ci_upper",
        )
    )
