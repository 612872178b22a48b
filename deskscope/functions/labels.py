"""Expressions that map values to labels: literal lookups, threshold buckets and conventional effect size labels."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskscope.functions.numeric import as_column

# Conventional effect size labels, each mapped to its exclusive upper bound.
COHENS_D_BANDS = {"Negligible": 0.2, "Small": 0.5, "Medium": 0.8, "Large": float("inf")}
ETA_SQUARED_BANDS = {
    "Negligible": 0.01,
    "Small": 0.06,
    "Medium": 0.14,
    "Large": float("inf"),
}
CRAMERS_V_BANDS = {
    "Negligible": 0.1,
    "Small": 0.3,
    "Medium": 0.5,
    "Large": float("inf"),
}
CORRELATION_BANDS = {
    "Negligible": 0.1,
    "Weak": 0.3,
    "Moderate": 0.5,
    "Strong": 0.7,
    "Very Strong": float("inf"),
}


def lookup(
    key: Column | str, mapping: Mapping[Any, Any], default: Column | Any = None
) -> Column:
    """Look up ``key`` in a literal ``mapping``, returning ``default`` for a null or missing key."""
    map_col = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.coalesce(F.try_element_at(map_col, as_column(key)), F.lit(default))


def bucket_label_exclusive(value: Column | str, bands: Mapping[str, float]) -> Column:
    """Return the first label whose upper bound is strictly greater than the value."""
    return F.coalesce(
        *[F.when(as_column(value) < bound, label) for label, bound in bands.items()]
    )


def bucket_label_inclusive(value: Column | str, bands: Mapping[str, float]) -> Column:
    """Return the first label whose upper bound is greater than or equal to the value."""
    return F.coalesce(
        *[F.when(as_column(value) <= bound, label) for label, bound in bands.items()]
    )


def trend_direction(change: Column, tolerance: float = 0.0) -> Column:
    """Label a change 'increasing' or 'decreasing', or 'stable' if it is null or within the tolerance."""
    return (
        F.when(change > tolerance, "increasing")
        .when(change < -tolerance, "decreasing")
        .otherwise("stable")
    )
