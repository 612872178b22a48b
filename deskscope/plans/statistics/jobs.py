"""Statistics jobs. All except the report use raw data so that imputed values don't bias the tests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.operators.stats import association, descriptive, groups, paired
from deskscope.operators.stats.shapiro_wilk import shapiro_wilk
from deskscope.operators.tickets.cleaning import DURATIONS, MEASURES, PRIORITIES
from deskscope.plans.inputs import read_clean_tickets, read_queued_tickets
from deskscope.session import run_concurrently, create_literal_df
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table

FACTORS = ["channel", "lang", "queue_name", "agent_id"]
ATTRIBUTE_PAIRS = [
    ("channel", "sub_issue"),
    ("queue_name", "channel"),
    ("agent_id", "escalated"),
    ("escalated", "reopened"),
]
NORMALITY_MEASURES = ["csat_score", "resolution_time_min", "wait_time_min"]
REPORTED_CHANNELS = ["Email", "Chat", "Phone"]


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "helpdesk_tickets")


def _build_report_sections(
    tickets: DataFrame,
) -> dict[str, tuple[Callable[[], DataFrame], list[str]]]:
    """Map each report section to its analysis function and the columns to extract from its single-row result."""
    csat_column = "csat_score"
    resolution_column = "resolution_time_min"
    main_channel_tickets = tickets.filter(F.col("channel").isin(REPORTED_CHANNELS))
    return {
        "csat_descriptive": (
            partial(descriptive.describe, tickets, [], [csat_column]),
            ["n", "mean", "median", "std"],
        ),
        "csat_normality": (
            partial(descriptive.normality, tickets, [], [csat_column]),
            ["dagostino_statistic", "ks_statistic"],
        ),
        "anova_csat_by_channel": (
            partial(
                groups.one_way_anova, main_channel_tickets, ["channel"], csat_column
            ),
            ["f_statistic", "eta_squared", "p_value"],
        ),
        "kruskal_csat_by_channel": (
            partial(
                groups.kruskal_wallis, main_channel_tickets, ["channel"], csat_column
            ),
            ["h_statistic", "p_value"],
        ),
        "correlation_resolution_csat": (
            partial(
                association.correlations, tickets, [resolution_column], csat_column
            ),
            ["pearson_r", "spearman_rho"],
        ),
        "ttest_resolution_by_priority": (
            partial(
                groups.pairwise_welch_tests,
                tickets,
                "priority",
                ["High", "Low"],
                resolution_column,
            ),
            ["t_statistic", "df", "p_value"],
        ),
    }


def _collect_statistics(
    analyse: Callable[[], DataFrame], stat_names: Sequence[str]
) -> dict[str, float | None]:
    """Run a single-row analysis and collect ``stat_names``. If the result is empty, ``n`` is 0 and the rest are None."""
    rows = (
        analyse().select(*[F.col(name).cast("double") for name in stat_names]).collect()
    )
    return (
        rows[0].asDict()
        if rows
        else {name: 0.0 if name == "n" else None for name in stat_names}
    )


def statistics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run six standard analyses on the clean tickets and export a JSON report with one section per analysis."""
    sections = _build_report_sections(read_clean_tickets(spark, data_dir))
    results = run_concurrently(
        spark,
        {
            name: partial(_collect_statistics, *section)
            for name, section in sections.items()
        },
    )
    report = create_literal_df(
        spark, [results], ", ".join(f"{name} map<string, double>" for name in results)
    )
    Store(spark, output_dir).export_json("statistics_report", report)
    stat_rows = [
        {"analysis": analysis, "statistic": statistic, "stat_value": value}
        for analysis, statistics in results.items()
        for statistic, value in statistics.items()
    ]
    return create_literal_df(
        spark, stat_rows, "analysis string, statistic string, stat_value double"
    )


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ticket measure per channel: central tendency, dispersion, shape and percentiles."""
    return descriptive.describe(_read_tickets(spark, data_dir), ["channel"], MEASURES)


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each queue's measures for normality, to help choose between parametric and nonparametric tests."""
    return descriptive.normality(
        read_queued_tickets(spark, data_dir), ["queue_name"], NORMALITY_MEASURES
    )


def shapiro_wilk_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each queue's measures for normality with Shapiro-Wilk, which is suitable for small samples."""
    return shapiro_wilk(
        read_queued_tickets(spark, data_dir), ["queue_name"], NORMALITY_MEASURES
    )


def welch_levene_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resolution time means (Welch's t-test) and variances (Levene's test) for each pair of priorities."""
    return groups.pairwise_welch_tests(
        _read_tickets(spark, data_dir), "priority", PRIORITIES, "resolution_time_min"
    )


def paired_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test per cohort on pre- and post-rollout account scores."""
    return paired.paired_t_test(
        paired.build_pre_post_pairs(read_table(spark, data_dir, "rollout_panel")),
        ["cohort"],
    )


def wilcoxon_signed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Wilcoxon signed-rank test per cohort on pre- and post-rollout account scores."""
    return paired.signed_rank_test(
        paired.build_pre_post_pairs(read_table(spark, data_dir, "rollout_panel")),
        ["cohort"],
    )


def anova_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-way ANOVAs to measure the CSAT variance explained by channel, language, queue or agent."""
    return groups.one_way_anova(_read_tickets(spark, data_dir), FACTORS, "csat_score")


def kruskal_wallis_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kruskal-Wallis tests for differences in resolution time by channel, language, queue or agent."""
    return groups.kruskal_wallis(
        _read_tickets(spark, data_dir), FACTORS, "resolution_time_min"
    )


def chi_square_weekday_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test per queue for uniform volume by day of week (Monday = 0), and report per-day deviations."""
    tickets = read_queued_tickets(spark, data_dir).withColumn(
        "day_of_week", F.weekday("ticket_created_at")
    )
    return association.goodness_of_fit(
        tickets, ["queue_name"], "day_of_week", dict.fromkeys(range(7), 1)
    )


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square independence tests on pairs of ticket attributes and measure the strength of association."""
    return association.independence_tests(
        _read_tickets(spark, data_dir), ATTRIBUTE_PAIRS
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between each duration measure and CSAT."""
    return association.correlations(
        _read_tickets(spark, data_dir), DURATIONS, "csat_score"
    ).drop("strength")
