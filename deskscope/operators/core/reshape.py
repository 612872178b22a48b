"""DataFrame reshaping helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskscope.functions.numeric import is_finite, alias_columns
from deskscope.session import get_shuffle_partitions

METRIC = "metric_name"
VALUE = "value"

ROWS_PER_SLICE = 100_000


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator for ``select`` that expands each input row into ``rows``, which must share column names."""
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def aggregate_rows(df: DataFrame, rows: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Compute the given rows of global aggregates in one scan. Every row is returned even if the input is empty."""
    aggregated_df = df.agg(
        F.array(*[F.struct(*row.values()) for row in rows]).alias("rows")
    )
    return aggregated_df.select(F.inline("rows")).toDF(*rows[0])


def explode_metrics(metrics: Iterable[str]) -> Column:
    """Build a generator that emits one ``metric_name`` and ``value`` row per numeric column."""
    return explode_rows(
        {METRIC: F.lit(name), VALUE: F.col(name).cast("double")} for name in metrics
    )


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one ``metric_name`` and ``value`` row per finite value, so that one scan covers all metrics."""
    value_cols = [F.col(name).cast("double").alias(name) for name in metrics]
    return df.unpivot(list(id_cols), value_cols, METRIC, VALUE).filter(is_finite(VALUE))


def replicate_rows(df: DataFrame, count: Column) -> DataFrame:
    """Replicate each row ``count`` times, adding a zero-based ``offset`` per copy. ``count`` must be positive.

    Large counts are split into slices, which are repartitioned across tasks before being exploded.
    """
    last_in_slice = F.least(F.col("_slice") + ROWS_PER_SLICE, count) - 1
    return (
        df.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), count - 1, F.lit(ROWS_PER_SLICE)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_slice")
        .withColumn("offset", F.explode(F.sequence("_slice", last_in_slice)))
        .drop("_slice")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def top_n_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, place: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in column ``place``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(place, F.row_number().over(Window.orderBy(*order)))
    )
