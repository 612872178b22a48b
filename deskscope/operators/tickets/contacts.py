"""Detect repeat contacts: tickets opened within a time window of the same customer's previous ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.clock import EPOCH, hours_between, timestamp_ntz_literal
from deskscope.functions.numeric import safe_divide
from deskscope.operators.core.ordering import with_previous_row

REPEAT_WINDOW_HOURS = 168


def _contacts(tickets: DataFrame, time_col: str) -> DataFrame:
    return tickets.select("customer_id", time_col, "ticket_id").dropna().distinct()


def repeat_contact_rate(
    tickets: DataFrame, time_col: str, within_hours: float = REPEAT_WINDOW_HOURS
) -> DataFrame:
    """Return one row with the fraction of contacts that ``mark_repeat_contacts`` flags, without sorting them.

    Contacts are grouped into time buckets of ``within_hours``. Within a bucket, all but a customer's first contact
    are repeats. Whether the first is a repeat depends only on the last contact in that customer's previous bucket.
    """
    time_buckets = (
        _contacts(tickets, time_col)
        .groupBy(
            "customer_id",
            F.floor(
                hours_between(timestamp_ntz_literal(EPOCH), time_col) / within_hours
            ),
        )
        .agg(
            row_count().alias("contacts"),
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
        )
        .withColumn(
            "previous",
            F.lag("last").over(Window.partitionBy("customer_id").orderBy("first")),
        )
    )
    repeat_count = F.sum(F.col("contacts") - 1) + F.count_if(
        hours_between("previous", "first") <= within_hours
    )
    return time_buckets.agg(
        safe_divide(repeat_count, F.sum("contacts")).alias("repeat_rate")
    )


def mark_repeat_contacts(
    tickets: DataFrame, time_col: str, within_hours: float = REPEAT_WINDOW_HOURS
) -> DataFrame:
    """Return one row per distinct customer, timestamp and ticket, with the previous contact and a repeat flag.

    Contacts are range-partitioned rather than partitioned by customer to avoid skew: shared accounts such as the
    guest account own a large share of all tickets.
    """
    contacts = _contacts(tickets, time_col)
    hours_since_previous = hours_between(F.col("previous")[time_col], time_col)
    return with_previous_row(contacts, ["customer_id"], [time_col, "ticket_id"]).select(
        *contacts.columns,
        F.col("previous.ticket_id").alias("previous_ticket_id"),
        hours_since_previous.alias("hours_since_previous"),
        F.coalesce(hours_since_previous <= within_hours, F.lit(False)).alias(
            "is_repeat"
        ),
    )
