"""ETL jobs. Marts are rounded and sorted for readability when published, but returned at full precision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskscope.operators.tickets import cleaning, marts, portal
from deskscope.plans.etl.processed import (
    CLEAN_TABLE,
    describe_processed,
    publish_processed,
)
from deskscope.plans.inputs import read_clean_tickets, read_portal_records
from deskscope.session import checkpoint_dataframe
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table


def etl_publish_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full ETL pipeline and summarize the six published tables."""
    raw_tickets = read_table(spark, data_dir, "helpdesk_tickets")
    return describe_processed(publish_processed(raw_tickets, Store(spark, output_dir)))


def etl_clean_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned ticket table, including raw columns, and return only the cleaned columns."""
    published = Store(spark, output_dir).publish(
        CLEAN_TABLE, read_clean_tickets(spark, data_dir)
    )
    return published.select(*cleaning.CLEAN_COLUMNS)


def ticket_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw priority, status and issue type value alongside its standardized label."""
    return cleaning.label_counts(read_table(spark, data_dir, "helpdesk_tickets"))


def ingest_portal_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the portal's CSV records into a staging table and quarantine malformed records."""
    parsed = checkpoint_dataframe(
        portal.parse_records(read_table(spark, data_dir, "portal_export"))
    )
    with Store(spark, output_dir).publishing("portal_ingest") as version:
        version.write("staging", portal.valid_records(parsed))
        version.write("quarantine", portal.corrupt_records(parsed))
    return parsed.drop("raw_text")


def etl_portal_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned portal tickets, with durations derived from their timestamps."""
    tickets = portal.clean_portal_tickets(read_portal_records(spark, data_dir))
    return Store(spark, output_dir).publish("portal_tickets_cleaned", tickets)


def portal_fill_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute creation times from export row position for portal tickets with no valid timestamp, and flag them."""
    records = portal.with_creation_time(read_portal_records(spark, data_dir))
    imputed = portal.fill_creation_times(
        records.select(*portal.RECORD_KEY, "ticket_created_at")
    )
    return imputed.select(
        *portal.RECORD_KEY, "row_position", "ticket_created_at", "is_filled"
    )


def _publish_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    mart = checkpoint_dataframe(
        marts.MARTS[name](read_clean_tickets(spark, data_dir, marts.MEASURES))
    )
    Store(spark, output_dir).publish(name, marts.format_for_publishing(name, mart))
    return mart


def mart_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish volume, solved rate, durations, CSAT and SLA breaches per day."""
    return _publish_mart(spark, data_dir, output_dir, "daily_metrics")


def mart_issue_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish volume, durations, CSAT, SLA breaches and escalations per issue type."""
    return _publish_mart(spark, data_dir, output_dir, "issue_type_metrics")


def mart_agents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish workload, durations, CSAT, solved rate and escalations per agent."""
    return _publish_mart(spark, data_dir, output_dir, "agent_performance")


def mart_priorities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish volume, durations, CSAT and SLA breaches per priority."""
    return _publish_mart(spark, data_dir, output_dir, "priority_metrics")


def mart_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish volume, durations and CSAT per contact channel."""
    return _publish_mart(spark, data_dir, output_dir, "channel_metrics")
