"""Regression analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskscope.functions.numeric import finite_or_null
from deskscope.operators.regression import diagnostics, lines, models, report
from deskscope.plans.inputs import read_queued_tickets
from deskscope.sources.tables import read_table

OUTCOME = "csat_score"
PREDICTORS = [
    "resolution_time",
    "first_response_time",
    "agent_experience_years",
    "ticket_complexity",
]
HIGH_CSAT_ABOVE = 4


def _read_outreach_study(spark: SparkSession, data_dir: str) -> DataFrame:
    study = read_table(spark, data_dir, "outreach_study")
    return study.withColumn("is_high_csat", finite_or_null(OUTCOME) > HIGH_CSAT_ABOVE)


def simple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of CSAT on resolution time for each queue."""
    tickets = read_queued_tickets(spark, data_dir)
    return lines.simple_regressions(
        tickets, ["queue_name"], OUTCOME, "resolution_time_min"
    )


def regression_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CSAT at each queue's minimum, mean and maximum resolution time, with 95% prediction intervals."""
    tickets = read_queued_tickets(spark, data_dir)
    return lines.prediction_intervals(
        tickets, ["queue_name"], OUTCOME, "resolution_time_min"
    )


def regression_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sample size of rated tickets each queue needs to detect its resolution time-CSAT correlation."""
    tickets = read_queued_tickets(spark, data_dir)
    return lines.required_sample_sizes(
        tickets, ["queue_name"], OUTCOME, "resolution_time_min"
    )


def multiple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of CSAT on resolution time, response time, agent experience and ticket complexity."""
    return models.multiple_regression(
        _read_outreach_study(spark, data_dir), OUTCOME, PREDICTORS
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of high CSAT on ``PREDICTORS`` and report odds ratios."""
    return models.logistic_regression(
        _read_outreach_study(spark, data_dir), "is_high_csat", PREDICTORS
    )


def regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the CSAT regression's residuals for normality, heteroscedasticity and autocorrelation."""
    return diagnostics.regression_diagnostics(
        _read_outreach_study(spark, data_dir), OUTCOME, PREDICTORS, "case_id"
    )


def regression_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier and influence statistics for each observation in the CSAT regression."""
    return diagnostics.regression_influence(
        _read_outreach_study(spark, data_dir), OUTCOME, PREDICTORS, "case_id"
    )


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit simple, multiple and logistic regressions, and test each linear model's overall significance and assumptions."""
    return report.regression_report(
        _read_outreach_study(spark, data_dir),
        OUTCOME,
        "is_high_csat",
        PREDICTORS,
        "case_id",
    )
