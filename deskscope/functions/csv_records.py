"""Strict parsing of individual CSV records.

Spark's CSV parser silently repairs malformed quoting, so it cannot identify the records to quarantine.
All regex quantifiers here are possessive, which keeps matching linear and avoids recursion on long inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def leading_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def is_fully_parsed(fields: Column, record: Column) -> Column:
    """Check whether ``leading_fields`` consumed the entire record."""
    return F.array_join(fields, ",") == record


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
