"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` merges every distinct value of a group in the memory of one task. This module instead
builds a histogram with a fixed number of buckets, recording the count, minimum and maximum of each. Cumulative
counts identify the buckets that contain the target ranks. Such a bucket yields the result directly unless it is
*open*, meaning it has unknown values between its bounds. Open buckets are refined by another scan that shuffles
only their counts. Integer minutes and ratings take one scan; continuous metrics take two or three.

These functions are eager: calling them triggers Spark jobs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from deskscope.functions.numeric import any_of, is_finite, alias_columns
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.reshape import METRIC, VALUE, unpivot_metrics, union_all
from deskscope.session import checkpoint_dataframe, create_literal_df

Percentile = tuple[str, float]
"""A column name and a percentile expressed as a fraction from 0 to 1."""

# The first scan uses this many buckets per sign, half of them for magnitudes below the midpoint. Buckets widen with
# distance from zero, resolving steps of 0.01 up to 600 and integers up to 15,000.
INITIAL_BUCKETS = 2**18
INITIAL_MIDPOINT = 1024.0
PARTS_PER_OPEN_BUCKET = 2**16

_BUCKET = "_bucket"
_COLUMN = "_column"


@dataclass(frozen=True)
class RankPosition:
    """A zero-based rank in a group's sorted values, as a ratio whose numerator depends on the group size."""

    numerator: Callable[[Column], Column]
    denominator: int = 1

    def place(self) -> Column:
        """Return the rank, which may fall between two values."""
        return self.numerator(F.col("n_total")) / self.denominator

    def overshoot(self) -> Column:
        """Return the fractional part of the rank, at full precision regardless of group size."""
        return self.numerator(F.col("n_total")) % self.denominator / self.denominator


def _to_rational(fraction: float) -> Fraction:
    return Fraction(fraction).limit_denominator(1_000_000)


def percentile_position(fraction: float) -> RankPosition:
    """Return the rank position of a linearly interpolated percentile."""
    numerator, denominator = _to_rational(fraction).as_integer_ratio()
    return RankPosition(lambda group_size: (group_size - 1) * numerator, denominator)


def _with_initial_bucket(values_df: DataFrame) -> DataFrame:
    unsigned_bucket = INITIAL_BUCKETS - INITIAL_BUCKETS * INITIAL_MIDPOINT / (
        F.abs(VALUE) + INITIAL_MIDPOINT
    )
    return values_df.withColumn(
        _BUCKET, (F.signum(VALUE) * unsigned_bucket).cast("int")
    )


def _aggregate_buckets(
    values_df: DataFrame, whole: Sequence[str], bucket_col: Column | str
) -> DataFrame:
    """Compute each bucket's count and bounds, plus preceding and total counts partitioned by ``whole``."""
    window = Window.partitionBy(*whole).orderBy("low")
    derived_cols = {
        "n_before": F.sum("n").over(window) - F.col("n"),
        "n_whole": F.sum("n").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "is_open": (F.col("n") > 2) & (F.col("low") < F.col("high")),
    }
    buckets_df = values_df.groupBy(*whole, bucket_col).agg(
        *alias_columns({"n": F.sum("n"), "low": F.min(VALUE), "high": F.max(VALUE)})
    )
    return buckets_df.withColumns(derived_cols)


def _build_initial_buckets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _aggregate_buckets(values_df, keys, _BUCKET).withColumnRenamed(
        "n_whole", "n_total"
    )


def _split_buckets(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split open buckets into sub-buckets, given values joined to them on the keys and initial bucket."""
    in_range_df = candidates_df.filter(
        F.col(VALUE).between(F.col("low"), F.col("high"))
    ).withColumnRenamed("n_before", "start")
    sub_bucket = F.width_bucket(VALUE, "low", "high", PARTS_PER_OPEN_BUCKET).alias(
        "part"
    )
    sub_buckets_df = _aggregate_buckets(
        in_range_df, [*keys, _BUCKET, "n_total", "start"], sub_bucket
    )
    return sub_buckets_df.withColumn(
        "n_before", F.col("start") + F.col("n_before")
    ).drop("start", "part", "n_whole")


def _covers_positions(positions: Sequence[RankPosition]) -> Column:
    """Return whether a bucket contains a value at or adjacent to any of the positions."""
    previous_rank = F.col("n_before") - 1
    next_rank = F.col("n_before") + F.col("n")
    ranks = [position.place() for position in positions]
    return any_of((rank > previous_rank) & (rank < next_rank) for rank in ranks)


def find_buckets_at(
    values_df: DataFrame, keys: Sequence[str], positions: Sequence[RankPosition]
) -> DataFrame:
    """Find the buckets that ``value_at`` needs for each key, from rows with a finite ``value`` and its count ``n``."""
    values_df = _with_initial_bucket(values_df.select(*keys, VALUE, "n"))
    is_needed = _covers_positions(positions)
    levels = [
        checkpoint_dataframe(_build_initial_buckets(values_df, keys).filter(is_needed))
    ]
    while not (open_buckets_df := levels[-1].filter("is_open").drop("n")).isEmpty():
        candidates_df = broadcast_or_salted_join(
            values_df, open_buckets_df, [*keys, _BUCKET], spread_by=[VALUE]
        )
        levels.append(
            checkpoint_dataframe(_split_buckets(candidates_df, keys).filter(is_needed))
        )
    return union_all(levels)


def value_at(position: RankPosition, metric: str | None = None) -> Column:
    """Build an aggregate over a group's buckets that returns the value at ``position``, optionally for one metric."""
    rank, first_rank = position.place(), F.col("n_before")
    if metric is not None:
        rank = F.when(F.col(METRIC) == metric, rank)
    last_rank = first_rank + F.col("n") - 1
    low = F.col("low")
    high = F.col("high")
    lower, upper = (
        F.max(F.when(last_rank <= r, high).when(first_rank <= r, low))
        for r in (rank, F.ceil(rank))
    )
    return lower + (upper - lower) * F.max(
        F.when(rank.isNotNull(), position.overshoot())
    )


def to_unit_counts(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metrics' finite values to long format, each with a count ``n`` of 1."""
    return unpivot_metrics(df, keys, metrics).withColumn("n", F.lit(1))


def with_percentiles(
    summary_df: DataFrame,
    values_df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Percentile],
) -> DataFrame:
    """Add percentiles of the long-format value counts in ``values_df`` to ``summary_df``, which has one row per key."""
    fractions = sorted({fraction for _, fraction in percentiles.values()})
    buckets_df = find_buckets_at(
        values_df,
        [*keys, METRIC],
        [percentile_position(fraction) for fraction in fractions],
    )
    summary_aliases = {
        name: f"_summary_{name}" for name in summary_df.columns if name not in keys
    }
    aggs = {name: F.max(alias) for name, alias in summary_aliases.items()}
    aggs |= {
        name: value_at(percentile_position(fraction), metric)
        for name, (metric, fraction) in percentiles.items()
    }
    # A union needs one shuffle, whereas a join on nullable keys needs three.
    combined_df = summary_df.withColumnsRenamed(summary_aliases).unionByName(
        buckets_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*keys).agg(*alias_columns(aggs))


def aggregate_with_percentiles(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column | Percentile]
) -> DataFrame:
    """Aggregate by ``keys``. Each measure is an aggregate expression or a ``(column, fraction)`` exact percentile."""
    percentiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, tuple)
    }
    aggs = {
        name: measure for name, measure in measures.items() if name not in percentiles
    }
    summary_df = (
        df.groupBy(*keys).agg(*alias_columns(aggs))
        if aggs
        else df.select(*keys).distinct()
    )
    if percentiles:
        metrics = list(dict.fromkeys(metric for metric, _ in percentiles.values()))
        summary_df = with_percentiles(
            summary_df, to_unit_counts(df, keys, metrics), keys, percentiles
        )
    return summary_df.select(*keys, *measures)


def _interpolate(buckets: Sequence[Row], fraction: float) -> float:
    rank = (buckets[0].n_total - 1) * _to_rational(fraction)
    lower, upper = (
        max(
            row.high if row.n_before + row.n - 1 <= r else row.low
            for row in buckets
            if row.n_before <= r
        )
        for r in (math.floor(rank), math.ceil(rank))
    )
    return lower + (upper - lower) * float(rank % 1)


def collect_percentiles(
    df: DataFrame, metrics: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float]]:
    """Collect global percentiles to the driver for use as literals. Columns without finite values are omitted.

    Each scan collects at most two buckets per column and fraction.
    """
    if not metrics:
        return {}
    # Identifying columns by index instead of by name makes the scan about a third cheaper.
    indexed_values = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in metrics])
    ).alias(_COLUMN, VALUE)
    values_df = _with_initial_bucket(
        df.select(indexed_values, F.lit(1).alias("n")).filter(is_finite(VALUE))
    )
    is_needed = _covers_positions(
        [percentile_position(fraction) for fraction in fractions]
    )
    initial_buckets_df = _build_initial_buckets(values_df, [_COLUMN]).filter(is_needed)
    levels = [initial_buckets_df.collect()]
    while open_buckets := [row.asDict() for row in levels[-1] if row.is_open]:
        bounds_df = create_literal_df(
            df.sparkSession, open_buckets, initial_buckets_df.schema.toDDL()
        ).drop("n")
        candidates_df = values_df.join(F.broadcast(bounds_df), [_COLUMN, _BUCKET])
        levels.append(
            _split_buckets(candidates_df, [_COLUMN]).filter(is_needed).collect()
        )
    buckets = defaultdict(list)
    for row in chain.from_iterable(levels):
        buckets[metrics[row[_COLUMN]]].append(row)
    return {
        name: [_interpolate(buckets[name], fraction) for fraction in fractions]
        for name in metrics
        if name in buckets
    }
