"""Causal inference jobs. Unless stated otherwise, the treatment is a proactive call and the outcome is CSAT."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.operators.causal import designs, learners, matching, nearest, subgroups
from deskscope.operators.causal.learners import DEFAULT_BOOSTING, BoostingConfig
from deskscope.operators.causal.matching import DEFAULT_CALIPER
from deskscope.operators.core.reshape import union_all
from deskscope.session import checkpoint_dataframe
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table

OUTCOME = "csat_score"
CATEGORIES = ["customer_tier"]
COVARIATES = ["ticket_complexity", "agent_experience_years", "response_time_historical"]
FAST_LANE_URGENCY_CUTOFF = 60


def _read_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outreach_study")


def _read_cases_with_given_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.select_scored_cases(
        _read_study(spark, data_dir), "score_ppm", OUTCOME
    )


def _read_cases_with_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = subgroups.filter_valid_cases(_read_study(spark, data_dir), OUTCOME)
    return matching.with_common_support(matching.with_propensity(cases, COVARIATES))


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each case's propensity score and flag cases in the region of common support."""
    cases = _read_cases_with_propensity(spark, data_dir)
    return cases.select(
        "case_id", "treatment", "propensity", "on_support", "support_share"
    )


def propensity_matching_effect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    caliper: int | None = DEFAULT_CALIPER,
    matches: int = 1,
) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT) using three propensity score matching methods.

    Exports the share of cases on common support and the covariate balance as a JSON report. If ``caliper`` is
    None, nearest-neighbor matching has no distance limit and radius matching falls back to ``DEFAULT_CALIPER``.
    """
    propensity_cases = _read_cases_with_propensity(spark, data_dir)
    scored = matching.select_scored_cases(
        propensity_cases, matching.to_fixed_point_score("propensity"), OUTCOME
    )
    cases = checkpoint_dataframe(
        scored.select(
            "case_id", "treatment", "score", "outcome", "on_support", *COVARIATES
        )
    )
    pairs = checkpoint_dataframe(nearest.match_nearest(cases, caliper, matches))
    report = matching.covariate_balance(cases, pairs, COVARIATES).agg(
        cases.agg(F.avg(F.col("on_support").cast("int")))
        .scalar()
        .alias("support_share"),
        F.collect_list(F.struct("*")).alias("balance"),
    )
    Store(spark, output_dir).export_json("matching_report", report)
    return matching.effects_on_treated(
        cases, pairs, DEFAULT_CALIPER if caliper is None else caliper
    )


def match_nearest(
    spark: SparkSession,
    data_dir: str,
    caliper: int | None = DEFAULT_CALIPER,
    matches: int = 1,
) -> DataFrame:
    """Match each treated case to its nearest controls by score, without replacement."""
    return match_without_caliper(spark, data_dir, matches, caliper).drop("match_no")


def match_without_caliper(
    spark: SparkSession, data_dir: str, matches: int = 2, caliper: int | None = None
) -> DataFrame:
    """Greedily match each treated case to its nearest controls without replacement, with no caliper by default."""
    return nearest.match_nearest(
        _read_cases_with_given_scores(spark, data_dir), caliper, matches
    )


def match_radius(
    spark: SparkSession, data_dir: str, caliper: int = DEFAULT_CALIPER
) -> DataFrame:
    """Compare each treated case with all controls whose score is within the caliper."""
    return matching.match_radius(
        _read_cases_with_given_scores(spark, data_dir), caliper
    )


def match_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare treated and control cases within each score quintile and pool the five stratum effects."""
    return matching.stratum_effects(
        matching.with_stratum(_read_cases_with_given_scores(spark, data_dir))
    )


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess covariate balance between treated and control cases after nearest-neighbor matching."""
    cases = _read_cases_with_given_scores(spark, data_dir)
    return matching.covariate_balance(
        cases, nearest.match_nearest(cases, DEFAULT_CALIPER), COVARIATES
    )


def difference_in_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tool rollout's effect on business accounts, both unadjusted and adjusted for seat count."""
    panel = (
        read_table(spark, data_dir, "rollout_panel")
        .filter(
            F.col("cohort").isin("treatment", "control")
            & F.col("phase").isin("pre", "post")
        )
        .withColumns(
            {
                "is_treated": F.col("cohort") == "treatment",
                "is_post": F.col("phase") == "post",
            }
        )
    )
    estimates = {
        name: designs.difference_in_differences(
            panel, "outcome", "is_treated", "is_post", covariates
        )
        for name, covariates in {"plain": [], "adjusted": ["seats"]}.items()
    }
    return union_all(
        estimate.select(F.lit(name).alias("model_name"), "*")
        for name, estimate in estimates.items()
    )


def instrumental_variable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect using the randomized invitation as an instrumental variable."""
    return designs.instrumental_variable(
        _read_study(spark, data_dir), OUTCOME, "treatment", "invited", COVARIATES
    )


def regression_discontinuity(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = FAST_LANE_URGENCY_CUTOFF,
    bandwidth: float | None = None,
) -> DataFrame:
    """Estimate the fast lane's effect from the discontinuity in CSAT at the urgency cutoff."""
    study = _read_study(spark, data_dir)
    estimates = designs.regression_discontinuity(
        study, OUTCOME, "fast_lane", "urgency_score", cutoff, bandwidth
    )
    return estimates.drop("ci_lower", "ci_upper")


def subgroup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare treated and control cases within each customer tier and covariate quartile."""
    return subgroups.subgroup_effects(
        _read_study(spark, data_dir), OUTCOME, CATEGORIES, COVARIATES
    )


def effect_heterogeneity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for treatment effect heterogeneity across each feature's subgroups."""
    return subgroups.heterogeneity_tests(
        _read_study(spark, data_dir), OUTCOME, CATEGORIES, COVARIATES
    )


def _read_binned_cases(spark: SparkSession, data_dir: str) -> learners.BinnedCases:
    return learners.bin_cases(
        _read_study(spark, data_dir), OUTCOME, CATEGORIES, COVARIATES
    )


def _estimate_cate(
    spark: SparkSession, data_dir: str, learner: str, boosting: BoostingConfig
) -> DataFrame:
    effects = learners.learn_effects(
        _read_binned_cases(spark, data_dir), [learner], boosting
    )
    return effects.withColumnRenamed(learner, "cate")


def cate_s_learner(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = DEFAULT_BOOSTING
) -> DataFrame:
    """Estimate each case's CATE using a single outcome model with treatment as a feature."""
    effects = _estimate_cate(spark, data_dir, "s_learner", boosting)
    return effects.selectExpr(
        "case_id", "treatment", "joint_mu0 AS mu0", "joint_mu1 AS mu1", "cate"
    )


def cate_t_learner(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = DEFAULT_BOOSTING
) -> DataFrame:
    """Estimate each case's CATE using a separate outcome model for each arm."""
    return _estimate_cate(spark, data_dir, "t_learner", boosting).select(
        "case_id", "treatment", "mu0", "mu1", "cate"
    )


def cate_x_learner(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = DEFAULT_BOOSTING
) -> DataFrame:
    """Estimate each case's CATE as a weighted average of models fitted to each arm's imputed effects."""
    effects = _estimate_cate(spark, data_dir, "x_learner", boosting)
    return effects.select("case_id", "treatment", "tau0", "tau1", "propensity", "cate")


def cate_dr_learner(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = DEFAULT_BOOSTING
) -> DataFrame:
    """Compute a doubly robust treatment effect score for each case."""
    effects = _estimate_cate(spark, data_dir, "dr_learner", boosting).withColumn(
        "propensity", learners.clipped_propensity()
    )
    return effects.select(
        "case_id", "treatment", "mu0", "mu1", "propensity", "raw_score", "cate"
    )


def cate_compare_learners(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = DEFAULT_BOOSTING
) -> DataFrame:
    """Run all four meta-learners on the same cases, compare their average effects and recommend the most stable."""
    learner_names = list(learners.LEARNERS)
    effects = learners.learn_effects(
        _read_binned_cases(spark, data_dir), learner_names, boosting
    )
    return learners.compare_learners(effects, learner_names)


def cate_heterogeneity(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = DEFAULT_BOOSTING
) -> DataFrame:
    """Summarize how the X-learner's CATE estimates vary with each feature."""
    return learners.effects_by_feature(
        _estimate_cate(spark, data_dir, "x_learner", boosting),
        "cate",
        CATEGORIES,
        COVARIATES,
    )
