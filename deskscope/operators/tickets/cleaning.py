"""Transform the raw help desk export into the clean ticket table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.clock import is_weekend
from deskscope.functions.labels import bucket_label_inclusive, lookup
from deskscope.functions.numeric import clip_lower, clip, finite_or_null, zero_if_null
from deskscope.operators.core.percentiles import collect_percentiles
from deskscope.sources.schemas import conform_to_schema

# Standard labels for each field, mapped to their lowercase aliases.
LABEL_ALIASES = {
    "priority": {
        "Low": ["low"],
        "Medium": ["medium"],
        "High": ["high"],
        "Critical": ["critical", "urgent"],
    },
    "status": {
        "Open": ["open"],
        "Pending": ["pending", "pending customer response"],
        "Solved": ["resolved", "solved"],
        "Closed": ["closed"],
    },
    "issue_type": {
        "Shipping": ["shipping", "delivery"],
        "Payment": ["refund", "payment", "billing question"],
        "Account": ["account", "login"],
        "Returns": ["returns", "exchange", "cancellation request"],
        "Technical": ["technical", "technical issue"],
        "Product": ["product", "pricing"],
    },
}
# Default labels for null or unmapped values.
FALLBACK_LABELS = {"priority": "Medium", "status": "Open", "issue_type": "Other"}

# Resolution SLA in minutes for each priority, most urgent first.
SLA_LIMIT_MINUTES = {"Critical": 720, "High": 1440, "Medium": 2880, "Low": 4320}
PRIORITIES = list(SLA_LIMIT_MINUTES)

# CSAT categories, mapped to their inclusive upper bounds.
CSAT_CATEGORIES = {"Negative": 2, "Neutral": 3, "Positive": 5}
LOW_CSAT = CSAT_CATEGORIES["Negative"]

# Imputation defaults for columns with no positive median.
FALLBACK_CSAT = 3.0
FALLBACK_MINUTES = 30.0

BUSINESS_HOURS = (9, 17)
DURATIONS = [
    "first_response_time_min",
    "resolution_time_min",
    "handling_time_min",
    "wait_time_min",
]
MEASURES = [*DURATIONS, "csat_score"]

CLEAN_COLUMNS = [
    "ticket_id",
    "ticket_created_at",
    "channel",
    "priority",
    "status",
    "issue_type",
    "sub_issue",
    "lang",
    "queue_name",
    "customer_id",
    "agent_id",
    "agent_name",
    *MEASURES,
    "escalated",
    "reopened",
    "created_date",
    "created_hour",
    "created_dayofweek",
    "is_weekend",
    "is_business_hours",
    "csat_category",
    "sla_breach",
]


def standard_label(field: str, raw_value: Column) -> Column:
    """Map a raw value to the standard label for ``field``. Matching ignores case but does not trim whitespace."""
    label_by_alias = {
        alias: label
        for label, aliases in LABEL_ALIASES[field].items()
        for alias in aliases
    }
    return lookup(F.lower(raw_value), label_by_alias, FALLBACK_LABELS[field])


def standardize_labels(tickets: DataFrame) -> DataFrame:
    """Replace priority, status and issue type with their standard labels."""
    return tickets.withColumns(
        {field: standard_label(field, F.col(field)) for field in LABEL_ALIASES}
    )


def label_counts(raw_tickets: DataFrame) -> DataFrame:
    """Count each raw value alongside its standard label, to help identify unmapped values."""
    raw_values = raw_tickets.unpivot([], list(LABEL_ALIASES), "field_name", "raw_value")
    label_exprs = [
        F.when(F.col("field_name") == field, standard_label(field, F.col("raw_value")))
        for field in LABEL_ALIASES
    ]
    return raw_values.groupBy("field_name", "raw_value").agg(
        F.coalesce(*label_exprs).alias("standard_value"), row_count().alias("tickets")
    )


def impute_medians(tickets: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Impute missing values in each measure with its exact median. The medians are computed eagerly."""
    medians = collect_percentiles(tickets, measures, [0.5])
    imputed_cols = {}
    for name in measures:
        [median] = medians.get(name, [0.0])
        fallback = FALLBACK_CSAT if name == "csat_score" else FALLBACK_MINUTES
        imputed_cols[name] = F.coalesce(
            finite_or_null(name).cast("double"),
            F.lit(median if median > 0 else fallback),
        )
    return tickets.withColumns(imputed_cols)


def with_calendar_parts(tickets: DataFrame) -> DataFrame:
    """Add the creation date, hour and weekday (Monday = 0), plus weekend and business-hours flags."""
    created_at = F.col("ticket_created_at")
    return tickets.withColumns(
        {
            "created_date": created_at.cast("date"),
            "created_hour": F.hour(created_at),
            "created_dayofweek": F.weekday(created_at),
            "is_weekend": is_weekend(created_at).cast("int"),
            "is_business_hours": F.hour(created_at)
            .between(*BUSINESS_HOURS)
            .cast("int"),
        }
    )


def with_outcomes(tickets: DataFrame) -> DataFrame:
    """Add the CSAT category and flag tickets whose resolution time exceeds the SLA for their priority."""
    return tickets.withColumns(
        {
            "csat_category": bucket_label_inclusive("csat_score", CSAT_CATEGORIES),
            "sla_breach": F.col("resolution_time_min")
            > lookup("priority", SLA_LIMIT_MINUTES),
        }
    )


def clean_tickets(
    raw_tickets: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return one clean row per raw row: ``CLEAN_COLUMNS`` first, then the remaining raw columns unchanged.

    Apart from computing the medians this is a pure projection, so ticket rows are never shuffled. Passing a subset
    of ``measures`` drops the others and skips their medians; the CSAT score and resolution time are always required.
    """
    tickets = conform_to_schema(raw_tickets, "helpdesk_tickets").withColumn(
        "csat_score", clip(finite_or_null("csat_score"), 1, 5)
    )
    tickets = impute_medians(tickets, measures).withColumns(
        {
            "first_response_time_min": clip_lower("first_response_time_min", 1.0),
            "resolution_time_min": clip_lower("resolution_time_min", 1.0),
            "handling_time_min": clip_lower("handling_time_min", 1.0),
            "agent_name": F.coalesce(
                "agent_name",
                F.concat(F.lit("Agent_"), F.col("agent_id").cast("string")),
            ),
            "escalated": zero_if_null(F.col("escalated").cast("int")),
            "reopened": zero_if_null(F.col("reopened").cast("int")),
        }
    )
    tickets = with_outcomes(with_calendar_parts(standardize_labels(tickets)))
    passthrough_cols = [
        f"`{name}`" for name in tickets.columns if name not in CLEAN_COLUMNS
    ]
    return tickets.select(*CLEAN_COLUMNS, *passthrough_cols).drop(
        *[name for name in MEASURES if name not in measures]
    )
