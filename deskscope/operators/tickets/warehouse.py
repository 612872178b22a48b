"""SQL warehouse operators: landing table cleaning, the issue taxonomy, daily aggregates and company KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.functions.aggregates import percent_of_rows, row_count
from deskscope.functions.clock import is_weekend
from deskscope.functions.labels import lookup
from deskscope.functions.numeric import percent, safe_divide
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.percentiles import (
    collect_percentiles,
    aggregate_with_percentiles,
)
from deskscope.operators.core.reshape import top_n_rows
from deskscope.operators.tickets.cleaning import LOW_CSAT, PRIORITIES
from deskscope.operators.tickets.contacts import repeat_contact_rate
from deskscope.session import create_literal_df

# Maps raw issue groups to standardized names. Unmapped groups pass through unchanged.
STANDARD_ISSUE_GROUPS = {
    "Shipping": "Shipping / Delivery",
    "Delivery": "Shipping / Delivery",
    "Payment": "Payment / Refund",
    "Refund": "Payment / Refund",
    "Account": "Account Access",
    "Returns": "Returns / Disputes",
    "Dispute": "Returns / Disputes",
    "Technical": "Technical Issues",
    "Product": "Product Questions",
    "Fraud": "Fraud / Safety",
}

# Rows of (standardized issue group, category, risk level, requires human review).
ISSUE_TAXONOMY = [
    ("Shipping / Delivery", "Operations", "Medium", False),
    ("Payment / Refund", "Financial", "High", True),
    ("Account Access", "Security", "High", True),
    ("Returns / Disputes", "Operations", "Medium", False),
    ("Technical Issues", "Technical", "Medium", False),
    ("Product Questions", "Information", "Low", False),
    ("Fraud / Safety", "Security", "Critical", True),
    ("Verification", "Security", "High", True),
]
_TAXONOMY_COLUMNS = {
    "issue_group_standardized": "string",
    "issue_category": "string",
    "risk_level": "string",
    "requires_human_review": "boolean",
}

SEGMENT = ["issue_group", "priority", "channel"]


def is_solved() -> Column:
    """Return whether the status is 'Solved'. Closed tickets are excluded because they may be unresolved."""
    return F.col("status") == "Solved"


def is_low_csat() -> Column:
    """Return whether the CSAT score is at most ``LOW_CSAT``, or null for an unrated ticket."""
    return F.col("csat") <= LOW_CSAT


def is_critical() -> Column:
    """Return whether the standardized priority is 'Critical'."""
    return F.col("priority_standardized") == "Critical"


def clean_landed_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Drop rows with a null ID or creation time, trim text, and standardize priority and issue group.

    Uses only a projection and a filter, so it also works on streaming DataFrames.
    """
    priority = F.col("priority")
    return (
        raw_tickets.dropna(subset=["ticket_id", "created_at"])
        .withColumn("text_length", F.length("body"))
        .withColumns(
            {
                "subject": F.trim("subject"),
                "body": F.trim("body"),
                "is_weekend": is_weekend("created_at").cast("int"),
                "priority_standardized": F.when(
                    priority.isin(PRIORITIES), priority
                ).otherwise("Unknown"),
                "issue_group_standardized": lookup(
                    "issue_group", STANDARD_ISSUE_GROUPS, F.col("issue_group")
                ),
            }
        )
    )


def with_reporting_keys(tickets: DataFrame) -> DataFrame:
    """Add ``created_date`` and overwrite ``issue_group`` and ``priority`` with their standardized labels."""
    return tickets.withColumns(
        {
            "created_date": F.col("created_at").cast("date"),
            "issue_group": F.col("issue_group_standardized"),
            "priority": F.col("priority_standardized"),
        }
    )


def issue_taxonomy(spark: SparkSession) -> DataFrame:
    """Build the taxonomy lookup table, with one row per standardized issue group."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _TAXONOMY_COLUMNS.items()
    )
    return create_literal_df(
        spark, [dict(zip(_TAXONOMY_COLUMNS, row)) for row in ISSUE_TAXONOMY], schema
    )


def with_taxonomy(tickets: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Enrich cleaned tickets with category, risk level and review flag, which are null for unmatched issue groups."""
    joined = tickets.join(taxonomy, "issue_group_standardized", "left")
    return joined.select(
        *tickets.columns,
        *[name for name in taxonomy.columns if name not in tickets.columns],
    )


def flagged_tickets(
    tickets: DataFrame, flags: DataFrame, flagged: bool = True
) -> DataFrame:
    """Return tickets whose ID was flagged at least once, or the unflagged tickets if ``flagged=False``.

    Flags are deduplicated before the join, and skewed ticket IDs with many versions are spread across tasks.
    """
    flagged_ids = flags.select("ticket_id").dropna().distinct()
    return broadcast_or_salted_join(
        tickets,
        flagged_ids,
        ["ticket_id"],
        tickets.columns,
        "left_semi" if flagged else "left_anti",
    )


def daily_segment_metrics(tickets: DataFrame) -> DataFrame:
    """Compute volume, CSAT and exact duration percentiles by day, issue group, priority and channel."""
    measures = {
        "ticket_volume": row_count(),
        "solved_count": F.count_if(is_solved()),
        "csat_avg": F.avg("csat"),
        "low_csat_count": F.count_if(is_low_csat()),
        "critical_count": F.count_if(is_critical()),
        "resolution_minutes_p50": ("resolution_minutes", 0.5),
        "resolution_minutes_p75": ("resolution_minutes", 0.75),
        "resolution_minutes_p90": ("resolution_minutes", 0.9),
        "first_response_minutes_p50": ("first_response_minutes", 0.5),
        "first_response_minutes_p75": ("first_response_minutes", 0.75),
    }
    return aggregate_with_percentiles(
        with_reporting_keys(tickets), ["created_date", *SEGMENT], measures
    )


def daily_overall_metrics(tickets: DataFrame) -> DataFrame:
    """Compute daily volume, CSAT, duration percentiles and the SLA breach rate for critical tickets."""
    critical_breaches = F.count_if(is_critical() & F.col("sla_breached"))
    measures = {
        "total_tickets": row_count(),
        "solved_count": F.count_if(is_solved()),
        "solved_rate": percent_of_rows(is_solved()),
        "csat_avg": F.avg("csat"),
        "low_csat_rate": percent(F.count_if(is_low_csat()), F.count("csat")),
        "resolution_minutes_p50": ("resolution_minutes", 0.5),
        "resolution_minutes_p75": ("resolution_minutes", 0.75),
        "first_response_minutes_p50": ("first_response_minutes", 0.5),
        "critical_sla_breach_rate": percent(
            critical_breaches, F.count_if(is_critical())
        ),
    }
    return aggregate_with_percentiles(
        with_reporting_keys(tickets), ["created_date"], measures
    )


def executive_kpis(tickets: DataFrame) -> DataFrame:
    """Return one row of company-wide KPIs. Rates are fractions, and durations are truncated to whole minutes."""
    percentiles = collect_percentiles(
        tickets, ["first_response_minutes", "resolution_minutes"], [0.5, 0.75]
    )
    median_response, _ = percentiles.get("first_response_minutes", [None, None])
    _, p75_resolution = percentiles.get("resolution_minutes", [None, None])
    critical_breaches = F.count_if(is_critical() & F.col("sla_breached"))
    return tickets.agg(
        row_count().alias("total_tickets"),
        safe_divide(F.count_if(is_solved()), row_count()).alias("solved_rate"),
        F.lit(median_response).cast("long").alias("median_first_response_minutes"),
        F.lit(p75_resolution).cast("long").alias("p75_resolution_minutes"),
        F.avg("csat").alias("csat_avg"),
        safe_divide(F.count_if(is_low_csat()), F.count("csat")).alias("low_csat_rate"),
        repeat_contact_rate(tickets, "created_at")
        .scalar()
        .alias("repeat_contact_7d_rate"),
        safe_divide(critical_breaches, F.count_if(is_critical())).alias(
            "critical_sla_breach_rate"
        ),
    )


def bottleneck_segments(tickets: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top segments ranked by ticket volume, with their p75 resolution time and low-CSAT rate."""
    group_keys = ["issue_group", "channel", "priority"]
    measures = {
        "ticket_volume": row_count(),
        "p75_resolution_minutes": ("resolution_minutes", 0.75),
        "low_csat_rate": safe_divide(F.count_if(is_low_csat()), F.count("csat")),
    }
    segments = aggregate_with_percentiles(
        with_reporting_keys(tickets), group_keys, measures
    )
    sort_order = [
        F.desc("ticket_volume"),
        *[F.asc_nulls_last(key) for key in group_keys],
    ]
    return (
        top_n_rows(segments, sort_order, limit, "volume_rank")
        .withColumn(
            "p75_resolution_minutes", F.col("p75_resolution_minutes").cast("long")
        )
        .select("volume_rank", *group_keys, *measures)
    )


def approximate_segment_percentiles(
    tickets: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate resolution-time percentiles per segment with mergeable sketches, in one scan and one small shuffle."""
    quantiles = {"p50": 0.5, "p75": 0.75, "p90": 0.9}
    percentiles = F.percentile_approx(
        "resolution_minutes", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        with_reporting_keys(tickets)
        .filter(F.col("resolution_minutes").isNotNull())
        .groupBy(*SEGMENT)
        .agg(
            row_count().alias("n"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
