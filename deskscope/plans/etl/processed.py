"""Processed tables: the cleaned tickets and their five marts, which are always published together."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.functions.aggregates import percent_of_rows, row_count
from deskscope.functions.numeric import alias_columns, zero_if_null
from deskscope.operators.tickets import cleaning, marts
from deskscope.session import run_concurrently
from deskscope.sources.store import Store, Version
from deskscope.sources.tables import read_table

PROCESSED = "processed"
CLEAN_TABLE = "tickets_cleaned"


def publish_processed(
    raw_tickets: DataFrame, store: Store, built_from: str | None = None
) -> Version:
    """Publish the cleaned table, partitioned by date, and its five derived marts as a single version."""
    with store.publishing(PROCESSED) as version:
        version.write(
            CLEAN_TABLE,
            cleaning.clean_tickets(raw_tickets),
            partition_by=["created_date"],
        )
        tickets = version.read(CLEAN_TABLE)

        def write_mart(name: str) -> None:
            version.write(
                name, marts.format_for_publishing(name, marts.MARTS[name](tickets))
            )

        run_concurrently(
            store.spark, {name: partial(write_mart, name) for name in marts.MARTS}
        )
        version.notes["built_from"] = built_from
    return version


def open_processed_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Open the ETL output store. If ``output_dir`` is None, run the ETL first to populate a new store."""
    store = Store(spark, output_dir)
    if output_dir is None:
        publish_processed(read_table(spark, data_dir, "helpdesk_tickets"), store)
    return store


def describe_processed(version: Version) -> DataFrame:
    """Read back and summarize each published table in one row, with the cleaned table's date range and key averages."""
    profile_aggs = {
        "table_name": F.lit(CLEAN_TABLE),
        "row_count": row_count(),
        "tickets": F.count("ticket_id"),
        "first_created_at": F.min("ticket_created_at"),
        "last_created_at": F.max("ticket_created_at"),
        "avg_csat": F.avg("csat_score"),
        "avg_resolution_min": F.avg("resolution_time_min"),
        "sla_breach_rate": percent_of_rows(F.col("sla_breach")),
    }
    summary = version.read(CLEAN_TABLE).agg(*alias_columns(profile_aggs))
    for name in marts.MARTS:
        ticket_count = zero_if_null(F.sum(marts.volume_column(name)))
        count_aggs = alias_columns(
            {
                "table_name": F.lit(name),
                "row_count": row_count(),
                "tickets": ticket_count,
            }
        )
        summary = summary.unionByName(
            version.read(name).agg(*count_aggs), allowMissingColumns=True
        )
    return summary
