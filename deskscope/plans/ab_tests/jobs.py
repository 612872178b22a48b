"""A/B testing jobs. Each job processes all experiments in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.operators import ab_testing
from deskscope.session import checkpoint_dataframe
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table

MEASURES = ["csat_score", "resolution_time_min", "first_response_min"]
FLAGS = ["solved", "sla_breach", "escalated"]
MIN_SATISFIED_SCORE = 4


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_tickets")


def ab_test_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a scorecard per experiment and export the scorecards as JSON with an analysis timestamp."""
    scorecards = checkpoint_dataframe(
        ab_testing.scorecards(_read_outcomes(spark, data_dir))
    )
    Store(spark, output_dir).export_json(
        "ab_scorecards", scorecards.withColumn("analyzed_at", F.current_timestamp())
    )
    return scorecards


def ab_mean_tests(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Compare means between arms using Welch's t-test and the pooled t-test."""
    return ab_testing.mean_tests(_read_outcomes(spark, data_dir), MEASURES, alpha)


def ab_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arms using the Mann-Whitney U test, which suits skewed durations and tied scores."""
    return ab_testing.mann_whitney_tests(_read_outcomes(spark, data_dir), MEASURES)


def ab_proportion_tests(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Compare solved, SLA breach and escalation rates between arms."""
    return ab_testing.proportion_tests(_read_outcomes(spark, data_dir), FLAGS, alpha)


def ab_confidence_intervals(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Compute confidence intervals (95% by default) for each arm's means and rates."""
    return ab_testing.confidence_intervals(
        _read_outcomes(spark, data_dir), MEASURES, FLAGS, alpha
    )


def ab_median_intervals(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Compute each arm's median resolution time with a bootstrap confidence interval."""
    return ab_testing.median_intervals(
        _read_outcomes(spark, data_dir), "resolution_time_min", alpha
    )


def ab_arm_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for each measure, per arm and for both arms combined."""
    return ab_testing.arm_distributions(_read_outcomes(spark, data_dir), MEASURES)


def ab_arm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of each measure per arm, using the same bin edges for both arms."""
    return ab_testing.arm_histograms(_read_outcomes(spark, data_dir), MEASURES)


def plan_sample_size(
    spark: SparkSession, data_dir: str, lift: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Estimate the sample size and days each queue needs to detect a relative ``lift`` in the satisfaction rate."""
    tickets = read_table(spark, data_dir, "helpdesk_tickets")
    rated = tickets.dropna(subset=["queue_name", "ticket_created_at", "csat_score"])
    is_satisfied = F.col("csat_score") >= MIN_SATISFIED_SCORE
    return ab_testing.plan_sample_sizes(
        rated, ["queue_name"], is_satisfied, "ticket_created_at", lift, power=power
    )


def ab_achieved_power(
    spark: SparkSession, data_dir: str, lift: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Check whether each experiment's sample is large enough to detect a relative ``lift`` in the solved rate."""
    return ab_testing.achieved_power(
        _read_outcomes(spark, data_dir), "solved", lift, power=power
    )
