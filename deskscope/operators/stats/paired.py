"""Paired-sample hypothesis tests for before-and-after measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count, sample_variance
from deskscope.functions.distributions import normal_p, t_p
from deskscope.functions.numeric import (
    all_finite,
    clip_lower,
    interval_bounds,
    zero_if_null,
    percent,
    safe_divide,
)
from deskscope.operators.core.ranks import (
    with_cumulative_counts,
    are_integer_columns,
    mean_rank,
    value_counts,
)
from deskscope.operators.core.reshape import METRIC, VALUE


def build_pre_post_pairs(panel_df: DataFrame) -> DataFrame:
    """Return the latest 'pre' and 'post' outcomes per cohort and account, dropping accounts missing either.

    Ties on ``measured_at`` resolve to the highest outcome.
    """

    def get_latest_outcome(phase: str) -> Column:
        return F.max(
            F.when(F.col("phase") == phase, F.struct("measured_at", "outcome"))
        )["outcome"]

    return (
        panel_df.dropna(subset=["cohort", "outcome"])
        .filter(F.col("phase").isin("pre", "post"))
        .groupBy("cohort", "account_id")
        .agg(
            get_latest_outcome("pre").alias("before"),
            get_latest_outcome("post").alias("after"),
        )
        .dropna(subset=["before", "after"])
    )


def _with_change(pairs_df: DataFrame, before_col: str, after_col: str) -> DataFrame:
    return pairs_df.filter(all_finite([before_col, after_col])).withColumn(
        "change", F.col(after_col).cast("double") - F.col(before_col)
    )


def paired_t_test(
    pairs_df: DataFrame,
    keys: Sequence[str],
    before_col: str = "before",
    after_col: str = "after",
    z: float = 1.96,
) -> DataFrame:
    """Run a paired t-test per key. Differences are after minus before; the t statistic has the opposite sign."""
    summary_df = (
        _with_change(pairs_df, before_col, after_col)
        .groupBy(*keys)
        .agg(
            row_count().alias("n_pairs"),
            F.avg(before_col).alias("mean_before"),
            F.avg(after_col).alias("mean_after"),
            F.avg("change").alias("mean_difference"),
            F.sqrt(sample_variance("change")).alias("std_difference"),
        )
        .filter(F.col("n_pairs") > 1)
    )
    std_error = F.col("std_difference") / F.sqrt("n_pairs")
    t_statistic = safe_divide(-F.col("mean_difference"), std_error)
    return summary_df.select(
        "*",
        t_statistic.alias("t_statistic"),
        t_p(t_statistic, F.col("n_pairs") - 1).alias("p_value"),
        *interval_bounds("mean_difference", z * std_error),
        zero_if_null(safe_divide("mean_difference", "std_difference")).alias(
            "cohens_d"
        ),
        percent("mean_difference", "mean_before").alias("percent_change"),
    )


def signed_rank_test(
    pairs_df: DataFrame,
    keys: Sequence[str],
    before_col: str = "before",
    after_col: str = "after",
) -> DataFrame:
    """Run the Wilcoxon signed-rank test per key, using the normal approximation with tie and continuity corrections."""
    differences_df = _with_change(pairs_df, before_col, after_col).select(
        *keys, F.abs("change").alias("size"), (F.col("change") > 0).alias("gains")
    )
    counts_df = value_counts(
        differences_df,
        keys,
        ["size"],
        flags=["gains"],
        integers=are_integer_columns(pairs_df, [before_col, after_col]),
    )
    # Zero differences have the lowest ranks, so excluding them shifts all remaining ranks down by their count.
    zero_diff_count = F.sum(F.when(F.col(VALUE) == 0, F.col("n")).otherwise(0))
    rank_sums_df = (
        with_cumulative_counts(counts_df, [*keys, METRIC])
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_pairs"),
            (F.sum("n") - zero_diff_count).alias("n_nonzero"),
            (
                F.sum(F.col("gains") * mean_rank())
                - zero_diff_count.cast("double") * F.sum("gains")
            ).alias("w_plus"),
            F.sum(F.when(F.col(VALUE) > 0, F.pow("n", 3) - F.col("n"))).alias("ties"),
        )
    )
    n_nonzero = F.col("n_nonzero").cast("double")
    rank_sum = n_nonzero * (n_nonzero + 1) / 2
    w_statistic = F.least("w_plus", rank_sum - F.col("w_plus"))
    std = F.sqrt(rank_sum * (2 * n_nonzero + 1) / 12 - F.col("ties") / 48)
    z_score = safe_divide(clip_lower(rank_sum / 2 - w_statistic - 0.5, 0.0), std)
    return rank_sums_df.select(
        *keys,
        "n_pairs",
        "n_nonzero",
        "w_plus",
        (rank_sum - F.col("w_plus")).alias("w_minus"),
        w_statistic.alias("w_statistic"),
        z_score.alias("z_score"),
        normal_p(z_score).alias("p_value"),
        safe_divide(z_score, F.sqrt("n_pairs")).alias("effect_size_r"),
    )
