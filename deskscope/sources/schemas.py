"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "helpdesk_tickets": """
        ticket_id bigint, ticket_created_at timestamp_ntz, channel string, priority string,
        issue_type string, sub_issue string, customer_id bigint, customer_name string,
        customer_email string, agent_id bigint, agent_name string, status string,
        first_response_time_min int, resolution_time_min int, csat_score int, ticket_text string,
        tags string, solved_by_agent boolean, reopened boolean, queue_name string, lang string,
        timezone string, escalated boolean, handling_time_min int, wait_time_min int""",
    "portal_export": "file_id bigint, line_no int, csv_text string",
    "raw_tickets": """
        ticket_id bigint, subject string, body string, issue_group string, priority string,
        channel string, lang string, status string, created_at timestamp_ntz, csat int,
        first_response_minutes int, resolution_minutes int, sla_breached boolean, agent_id bigint,
        customer_id bigint, loaded_at timestamp_ntz""",
    "priority_customers": "ticket_id bigint, reason string, flagged_at timestamp_ntz",
    "ab_tickets": """
        ticket_id bigint, experiment_id bigint, experiment_group string, csat_score double,
        resolution_time_min double, first_response_min double, solved int, sla_breach int,
        escalated int, created_date timestamp_ntz""",
    "outreach_study": """
        case_id bigint, customer_tier string, ticket_complexity double, agent_experience_years double,
        response_time_historical double, first_response_time double, resolution_time double,
        invited int, treatment int, score_ppm int, urgency_score double, fast_lane int,
        csat_score double""",
    "rollout_panel": """
        account_id bigint, cohort string, phase string, measured_at timestamp_ntz, seats int, outcome int""",
    "experiments": """
        experiment_id bigint, experiment_name string, description string, hypothesis string,
        tags array<string>, params string, status string, created_at timestamp_ntz,
        updated_at timestamp_ntz,
        notes array<struct<note_text string, note_type string, noted_at timestamp_ntz>>""",
    "experiment_metrics": """
        entry_id bigint, experiment_id bigint, metric_name string, metric_value double, step int,
        logged_at timestamp_ntz""",
    "experiment_changes": """
        change_id bigint, experiment_id bigint, kind string, payload string, changed_at timestamp_ntz""",
}

# Maps column names in the customer portal export to their help desk equivalents.
COLUMN_SYNONYMS = {
    "ticket_priority": "priority",
    "ticket_status": "status",
    "ticket_type": "issue_type",
    "ticket_subject": "sub_issue",
    "ticket_channel": "channel",
    "ticket_description": "ticket_text",
    "customer_satisfaction_rating": "csat_score",
}


def get_table_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table])


def normalize_column_name(raw_name: str) -> str:
    """Convert a column name to snake case and map portal synonyms to their canonical names."""
    name = raw_name.lower().replace(" ", "_").replace("-", "_")
    return COLUMN_SYNONYMS.get(name, name)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Normalize the column names of ``df`` and add any missing schema columns as typed nulls.

    If multiple columns normalize to the same name, only the first is kept. Columns not in the schema are preserved.
    """
    columns = {}
    for raw_name in df.columns:
        columns.setdefault(
            normalize_column_name(raw_name),
            F.col("`" + raw_name.replace("`", "``") + "`"),
        )
    for field in get_table_schema(table):
        if field.name not in columns:
            columns[field.name] = F.lit(None).cast(field.dataType)
    if list(columns) == df.columns:
        return df
    return df.select(*[column.alias(name) for name, column in columns.items()])
