"""Input readers shared across job packages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.operators.tickets import cleaning, portal
from deskscope.sources.tables import read_table


def read_clean_tickets(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = cleaning.MEASURES
) -> DataFrame:
    """Read and clean the help desk export."""
    return cleaning.clean_tickets(
        read_table(spark, data_dir, "helpdesk_tickets"), measures
    )


def read_portal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the portal export into named string columns and return the valid records."""
    return portal.valid_records(
        portal.parse_records(read_table(spark, data_dir, "portal_export"))
    )


def read_queued_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tickets with a non-null ``queue_name``."""
    return read_table(spark, data_dir, "helpdesk_tickets").filter(
        F.col("queue_name").isNotNull()
    )
