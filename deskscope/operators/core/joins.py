"""Joins for nullable or skewed keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 16

_KEY = "_key"
_SALT = "_salt"
_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal just as ``groupBy`` does.

    The struct join key gives each side its own shuffle, which lets adaptive query execution split a hot key.
    """
    join_key = F.struct(*keys)
    return (
        left.withColumn(_KEY, join_key)
        .join(right.withColumn(_KEY, join_key).drop(*keys), _KEY, how)
        .drop(_KEY)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to ``lookup``, which has one or a few rows per key.

    The join key is salted with a hash of ``spread_by``, and adaptive query execution further splits any
    partition that is still too large. The join is null-safe.
    """
    salted = df.withColumn(_SALT, F.pmod(F.hash(*spread_by), F.lit(NUM_SALT_BUCKETS)))
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    # Spark estimates an explode's size from its input, so without the hint it would broadcast far beyond its threshold.
    return null_safe_join(salted, replicated.hint("merge"), [*keys, _SALT], how).drop(
        _SALT
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON-serialized size of ``df`` is within the session's ``autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?[0-9]+)([kmgt]?)", threshold.lower()).groups()
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= int(number) * _SIZE_UNITS[unit]


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the measured size of ``lookup`` allows it, and a ``salted_join`` otherwise.

    By default, Spark estimates a side derived from a large table to be large, and shuffles all of ``df`` before
    runtime statistics are available. Measuring scans ``lookup`` again, so checkpoint it if it is costly to compute.
    """
    if can_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, spread_by, how)
