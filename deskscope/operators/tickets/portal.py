"""Parse and clean customer portal tickets from CSV exports whose headers vary between files."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.clock import (
    minutes_between,
    timestamp_ntz_literal,
    parse_timestamp,
    add_hours,
)
from deskscope.functions.csv_records import is_fully_parsed, leading_fields, unquote
from deskscope.functions.labels import lookup
from deskscope.functions.numeric import clip
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.ordering import with_row_index
from deskscope.operators.tickets.cleaning import (
    impute_medians,
    standardize_labels,
    with_outcomes,
)
from deskscope.session import checkpoint_dataframe, ensure_parallelism
from deskscope.sources.schemas import COLUMN_SYNONYMS

logger = logging.getLogger(__name__)

RECORD_KEY = ["file_id", "line_no"]
PORTAL_FIELDS = [
    "ticket_id",
    "ticket_created_at",
    "customer_email",
    "date_of_purchase",
    "issue_type",
    "sub_issue",
    "ticket_text",
    "status",
    "priority",
    "channel",
    "first_response_time",
    "time_to_resolution",
    "csat_score",
]

# Upper bounds on plausible durations: three days for a first response, one week for resolution.
MAX_RESPONSE_MINUTES = 4320.0
MAX_RESOLUTION_MINUTES = 10080.0

PLACEHOLDER_START_TIME = datetime(2024, 1, 1)


def _normalize_header(field: Column) -> Column:
    name = F.translate(F.lower(unquote(field)), " -", "__")
    return lookup(name, COLUMN_SYNONYMS, name)


def _file_layouts(raw_export: DataFrame) -> DataFrame:
    """Return the column count (``width``) and portal field indexes (-1 if absent) per file with a valid header."""
    fields = leading_fields(F.col("csv_text"))
    headers = raw_export.filter(
        (F.col("line_no") == 0) & is_fully_parsed(fields, F.col("csv_text"))
    ).select("file_id", F.transform(fields, _normalize_header).alias("headings"))
    indexes = [
        (F.array_position("headings", name) - 1).cast("int") for name in PORTAL_FIELDS
    ]
    return headers.select(
        "file_id",
        F.array_size("headings").alias("width"),
        F.array(*indexes).alias("indexes"),
    )


def parse_records(raw_export: DataFrame) -> DataFrame:
    """Parse each record into ``PORTAL_FIELDS`` using its file's header; missing and empty fields become null.

    A record is corrupt if it or its header has malformed quoting, or if their field counts differ. Its fields are
    then null and ``raw_text`` holds the original text.
    """
    records = ensure_parallelism(raw_export.filter(F.col("line_no") != 0))
    records = broadcast_or_salted_join(
        records,
        checkpoint_dataframe(_file_layouts(raw_export)),
        ["file_id"],
        spread_by=["line_no"],
        how="left",
    )
    # The generator blocks predicate pushdown on its output, so later filters don't make Spark parse each record twice.
    records = records.withColumn(
        "fields", F.explode_outer(F.array(leading_fields(F.col("csv_text"))))
    )
    matches_header = is_fully_parsed(F.col("fields"), F.col("csv_text")) & F.array_size(
        "fields"
    ).eqNullSafe(F.col("width"))
    is_valid = F.col("is_sound")
    parsed_records = records.withColumn("is_sound", matches_header).select(
        *RECORD_KEY,
        (~is_valid).alias("is_corrupt"),
        *[
            F.when(is_valid, F.get("fields", F.col("indexes")[position])).alias(name)
            for position, name in enumerate(PORTAL_FIELDS)
        ],
        F.when(~is_valid, F.col("csv_text")).alias("raw_text"),
    )
    return parsed_records.withColumns(
        {name: F.nullif(unquote(F.col(name)), F.lit("")) for name in PORTAL_FIELDS}
    )


def valid_records(parsed_records: DataFrame) -> DataFrame:
    """Return the parsed records that aren't corrupt."""
    return parsed_records.filter(~F.col("is_corrupt")).select(
        *RECORD_KEY, *PORTAL_FIELDS
    )


def corrupt_records(parsed_records: DataFrame) -> DataFrame:
    """Return the file ID, line number and raw text of the records that could not be parsed."""
    return parsed_records.filter("is_corrupt").select(*RECORD_KEY, "raw_text")


def with_creation_time(records: DataFrame) -> DataFrame:
    """Parse the creation time, falling back to the first response time and then to the purchase date."""
    candidate_cols = ["ticket_created_at", "first_response_time", "date_of_purchase"]
    return records.withColumn(
        "ticket_created_at",
        F.coalesce(*[parse_timestamp(name) for name in candidate_cols]),
    )


def clean_portal_tickets(records: DataFrame) -> DataFrame:
    """Convert valid records to clean tickets, imputing unparseable durations and CSAT scores with medians."""

    def minutes_until(end_col: str, max_minutes: float) -> Column:
        return clip(
            minutes_between("ticket_created_at", parse_timestamp(end_col)),
            1.0,
            max_minutes,
        )

    raw_csat = F.col("csat_score")
    measures = {
        "first_response_time_min": minutes_until(
            "first_response_time", MAX_RESPONSE_MINUTES
        ),
        "resolution_time_min": minutes_until(
            "time_to_resolution", MAX_RESOLUTION_MINUTES
        ),
        "csat_score": F.when(
            raw_csat.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
            clip(raw_csat.try_cast("double"), 1.0, 5.0),
        ),
    }
    tickets = (
        with_creation_time(records)
        .withColumns(measures)
        .select(
            *RECORD_KEY,
            "ticket_id",
            "ticket_created_at",
            "channel",
            "priority",
            "status",
            "issue_type",
            *measures,
        )
    )
    # Computing the medians takes a separate pass, so checkpoint to avoid reparsing the CSV text.
    imputed_tickets = impute_medians(checkpoint_dataframe(tickets), list(measures))
    return with_outcomes(standardize_labels(imputed_tickets))


def fill_creation_times(
    tickets: DataFrame, start: datetime = PLACEHOLDER_START_TIME
) -> DataFrame:
    """Fill null creation times with a placeholder, ``start`` plus the row index in hours, and flag those rows."""
    indexed_tickets = with_row_index(
        checkpoint_dataframe(tickets), [], RECORD_KEY, "row_position"
    )
    placeholder_time = add_hours(timestamp_ntz_literal(start), F.col("row_position"))
    filled_tickets = indexed_tickets.withColumns(
        {
            "is_filled": F.col("ticket_created_at").isNull(),
            "ticket_created_at": F.coalesce("ticket_created_at", placeholder_time),
        }
    )
    if filled_count := filled_tickets.filter("is_filled").count():
        logger.warning(
            "%d tickets had no usable time and were given stand-in creation times",
            filled_count,
        )
    return filled_tickets
