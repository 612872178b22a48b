"""Exact ranks for groups of any size.

Rows are pre-aggregated to counts per distinct value before the first shuffle, and cumulative counts are computed
block by block, so neither a hot key nor a hot value is concentrated in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.numeric import is_finite
from deskscope.operators.core.ordering import (
    assign_fixed_width_blocks,
    assign_range_blocks,
    with_running_totals,
)
from deskscope.operators.core.reshape import METRIC, VALUE, explode_metrics


def are_integer_columns(df: DataFrame, metrics: Sequence[str]) -> bool:
    """Return whether every metric column has an integer type of at most 32 bits."""
    dtypes = dict(df.dtypes)
    return all(dtypes[name] in ("tinyint", "smallint", "int") for name in metrics)


def _assign_blocks(
    counts_df: DataFrame, keys: Sequence[str], integers: bool
) -> DataFrame:
    return (
        assign_fixed_width_blocks(counts_df, VALUE)
        if integers
        else assign_range_blocks(counts_df, [*keys, VALUE])
    )


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    flags: Sequence[str] = (),
    integers: bool = False,
) -> DataFrame:
    """Count all rows (``n``) and rows with each flag per key, ``metric_name`` and finite ``value``, and assign blocks.

    Set ``integers`` when columns of a wider type hold only integers, to skip sampling block boundaries. It
    affects only how evenly the work is distributed, never the result.
    """
    # Running totals read the counts twice. Spark reuses that scan below a generator, but not below an unpivot.
    counts_df = (
        df.select(*keys, *flags, explode_metrics(metrics))
        .filter(is_finite(VALUE))
        .groupBy(*keys, METRIC, VALUE)
        .agg(row_count().alias("n"), *[F.count_if(flag).alias(flag) for flag in flags])
    )
    return _assign_blocks(
        counts_df, [*keys, METRIC], integers or are_integer_columns(df, metrics)
    )


def with_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n_before`` (the count of smaller values), ``n_total`` and the ``deviation`` from the mean, per key."""
    cumulative_df = with_running_totals(
        counts_df.withColumn("mass", F.col("n") * F.col(VALUE)),
        keys,
        [VALUE],
        ["n", "mass"],
    )
    return cumulative_df.withColumn(
        "deviation", F.col(VALUE) - F.col("mass_total") / F.col("n_total")
    )


def mean_rank() -> Column:
    """Return the one-based average rank of tied rows, computed from cumulative counts."""
    return F.col("n_before") + (F.col("n") + 1) / 2


def centred_rank() -> Column:
    """Return the mean rank minus the group's average rank, avoiding the numerical cancellation of raw rank sums."""
    return F.col("n_before") + (F.col("n") - F.col("n_total")) / 2


def centred_ranks(
    values_df: DataFrame, keys: Sequence[str], integers: bool
) -> DataFrame:
    """Compute the centred ``rank`` and ``deviation`` of each key's distinct values, from rows with counts ``n``."""
    counts_df = values_df.groupBy(*keys, VALUE).agg(F.sum("n").alias("n"))
    cumulative_df = with_cumulative_counts(
        _assign_blocks(counts_df, keys, integers), keys
    )
    return cumulative_df.select(*keys, VALUE, centred_rank().alias("rank"), "deviation")
