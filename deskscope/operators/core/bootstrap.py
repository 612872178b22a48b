"""Poisson bootstrap: each unit gets an independent resampling weight, so tasks need no coordination."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import sample_variance
from deskscope.functions.numeric import sum_columns, safe_divide

# Rows are hashed into this many buckets, and whole buckets are resampled. The mean has the same variance as with
# row-level resampling, but the cost of resampling is independent of the row count.
LOTS = 4096

_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(draws) for draws in range(14))
)


def uniform_from_hash(*inputs: Column | str) -> Column:
    """Hash the inputs to a deterministic pseudorandom number in [0, 1), so a retried task gets the same value."""
    return F.shiftrightunsigned(F.xxhash64(*inputs), 11) / float(2**53)


def poisson_weight(*inputs: Column | str) -> Column:
    """Return a Poisson(1) weight for the unit and resample identified by ``inputs``."""
    uniform = uniform_from_hash(*inputs)
    return sum_columns((uniform >= bound).cast("int") for bound in _POISSON_CDF)


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    value_col: str,
    resamples: int = 100,
    alpha: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Compute the count ``n``, the ``mean``, and its bootstrap standard error and percentile interval per key."""
    n = F.col("n")
    total = F.col("total")
    draws = F.col("draws")
    resampled = (
        df.groupBy(*keys, F.pmod(F.xxhash64(id_col), F.lit(LOTS)).alias("lot"))
        .agg(F.count(value_col).alias("n"), F.sum(value_col).alias("total"))
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("draws", poisson_weight(F.lit(seed), "resample", "lot"))
        .groupBy(*keys, "resample")
        .agg(
            F.sum(n).alias("n"),
            safe_divide(F.sum(total), F.sum(n)).alias("mean"),
            safe_divide(F.sum(draws * total), F.sum(draws * n)).alias("resampled_mean"),
        )
    )
    return resampled.groupBy(*keys).agg(
        F.max(n).alias("n"),
        F.max("mean").alias("mean"),
        F.sqrt(sample_variance("resampled_mean")).alias("std_error"),
        F.percentile("resampled_mean", alpha / 2).alias("ci_lower"),
        F.percentile("resampled_mean", 1 - alpha / 2).alias("ci_upper"),
    )
