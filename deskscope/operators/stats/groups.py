"""Hypothesis tests for differences between independent groups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import (
    row_count,
    sample_variance,
    has_distinct_values,
)
from deskscope.functions.distributions import chi_square_p, f_p, t_p
from deskscope.functions.labels import (
    COHENS_D_BANDS,
    ETA_SQUARED_BANDS,
    bucket_label_exclusive,
    lookup,
)
from deskscope.functions.numeric import (
    clip_lower,
    interval_bounds,
    is_finite,
    alias_columns,
    zero_if_null,
    safe_divide,
    square,
)
from deskscope.functions.samples import MeanComparison, SampleStats, sample_stats_agg
from deskscope.operators.core.joins import null_safe_join
from deskscope.operators.core.percentiles import collect_percentiles
from deskscope.operators.core.ranks import are_integer_columns, centred_ranks
from deskscope.operators.core.reshape import VALUE, explode_rows
from deskscope.session import checkpoint_dataframe


def _level_medians(
    df: DataFrame, factor: str, levels: Sequence[str], value: str
) -> dict[str, float]:
    columns = {
        f"level_{index}": F.when(F.col(factor) == level, F.col(value))
        for index, level in enumerate(levels)
    }
    medians = collect_percentiles(
        df.select(*alias_columns(columns)), list(columns), [0.5]
    )
    return {
        level: medians.get(column, [0.0])[0] for level, column in zip(levels, columns)
    }


def pairwise_welch_tests(
    df: DataFrame, factor: str, levels: Sequence[str], value: str, z: float = 1.96
) -> DataFrame:
    """Run Welch's t-test and Levene's median-based test for equal variances on each pair of ``levels``."""
    valid_df = df.filter(F.col(factor).isin(list(levels)) & is_finite(value))
    deviation = F.abs(
        F.col(value) - lookup(factor, _level_medians(valid_df, factor, levels, value))
    )
    group_stats_df = valid_df.groupBy(factor).agg(
        F.struct(
            sample_stats_agg(value).alias("values"),
            sample_stats_agg(deviation).alias("deviations"),
        ).alias("samples")
    )
    stats_map_df = group_stats_df.agg(
        F.map_from_entries(F.collect_list(F.struct(factor, "samples"))).alias(
            "by_level"
        )
    )
    exploded_pairs = explode_rows(
        {
            "group1": F.lit(level1),
            "group2": F.lit(level2),
            "first": F.try_element_at("by_level", F.lit(level1)),
            "second": F.try_element_at("by_level", F.lit(level2)),
        }
        for level1, level2 in combinations(levels, 2)
    )
    sample1 = SampleStats("first.values")
    sample2 = SampleStats("second.values")
    mean_comparison = MeanComparison(sample1, sample2)
    deviation_comparison = MeanComparison(
        SampleStats("first.deviations"), SampleStats("second.deviations")
    )
    return (
        stats_map_df.select(exploded_pairs)
        .filter((sample1.n > 1) & (sample2.n > 1))
        .select(
            "group1",
            "group2",
            sample1.n.alias("n1"),
            sample2.n.alias("n2"),
            sample1.mean.alias("mean1"),
            sample2.mean.alias("mean2"),
            mean_comparison.welch_t.alias("t_statistic"),
            mean_comparison.welch_df.alias("df"),
            t_p(mean_comparison.welch_t, mean_comparison.welch_df).alias("p_value"),
            *interval_bounds(
                mean_comparison.difference, z * mean_comparison.welch_error
            ),
            mean_comparison.cohens_d.alias("cohens_d"),
            bucket_label_exclusive(
                F.abs(mean_comparison.cohens_d), COHENS_D_BANDS
            ).alias("effect_label"),
            square(deviation_comparison.pooled_t).alias("levene_statistic"),
            t_p(deviation_comparison.pooled_t, deviation_comparison.pooled_df).alias(
                "levene_p"
            ),
        )
    )


def _unpivot_factors(df: DataFrame, factors: Sequence[str], value: str) -> DataFrame:
    exploded_levels = explode_rows(
        {"factor": F.lit(name), "level": F.col(name).cast("string")} for name in factors
    )
    unpivoted_df = df.filter(is_finite(value)).select(
        exploded_levels, F.col(value).cast("double").alias(VALUE)
    )
    return unpivoted_df.filter(F.col("level").isNotNull())


def _is_testable() -> Column:
    return (F.col("n_groups") > 1) & (F.col("total_n") > F.col("n_groups"))


def one_way_anova(df: DataFrame, factors: Sequence[str], value: str) -> DataFrame:
    """Run a one-way ANOVA of ``value`` for each factor. A factor may have any number of levels."""
    group_stats_df = checkpoint_dataframe(
        _unpivot_factors(df, factors, value)
        .groupBy("factor", "level")
        .agg(
            row_count().alias("n"),
            F.avg(VALUE).alias("mean"),
            sample_variance(VALUE).alias("variance"),
        )
    )
    n, offset = F.col("n"), F.col("offset")
    # Centre group means on the grand mean to avoid catastrophic cancellation in the sum of squares.
    grand_mean = group_stats_df.agg(F.sum(n * F.col("mean")) / F.sum(n)).scalar()
    raw_ss_between = F.sum(n * square(offset)) - square(F.sum(n * offset)) / F.sum(n)
    anova_df = (
        group_stats_df.withColumn("offset", F.col("mean") - grand_mean)
        .groupBy("factor")
        .agg(
            row_count().alias("n_groups"),
            F.sum(n).alias("total_n"),
            F.when(has_distinct_values("mean"), clip_lower(raw_ss_between, 0.0))
            .otherwise(0.0)
            .alias("ss_between"),
            zero_if_null(F.sum((n - 1) * F.col("variance"))).alias("ss_within"),
        )
        .filter(_is_testable())
    )
    ss_between = F.col("ss_between")
    ss_total = F.col("ss_between") + F.col("ss_within")
    dof_between = F.col("n_groups") - 1
    dof_within = F.col("total_n") - F.col("n_groups")
    ms_within = safe_divide("ss_within", dof_within)
    f_statistic = safe_divide(ss_between, dof_between * ms_within)
    eta_squared = zero_if_null(safe_divide(ss_between, ss_total))
    omega_squared = zero_if_null(
        safe_divide(ss_between - dof_between * ms_within, ss_total + ms_within)
    )
    return anova_df.withColumns(
        {
            "f_statistic": f_statistic,
            "p_value": f_p(f_statistic, dof_between, dof_within),
            "eta_squared": eta_squared,
            "omega_squared": clip_lower(omega_squared, 0.0),
            "effect_label": bucket_label_exclusive(eta_squared, ETA_SQUARED_BANDS),
        }
    )


def kruskal_wallis(df: DataFrame, factors: Sequence[str], value: str) -> DataFrame:
    """Run the Kruskal-Wallis H test for differences in ``value`` between each factor's levels.

    H is computed as N - 1 times the ratio of between-group to total rank variance, which corrects for ties.
    """
    counts_df = (
        _unpivot_factors(df, factors, value)
        .groupBy("factor", "level", VALUE)
        .agg(row_count().alias("n"))
    )
    ranks_df = centred_ranks(counts_df, ["factor"], are_integer_columns(df, [value]))
    n, rank = F.col("n"), F.col("rank")
    rank_sums_df = (
        null_safe_join(counts_df, ranks_df, ["factor", VALUE], "inner")
        .groupBy("factor", "level")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * rank).alias("ranks"),
            F.sum(n * square(rank)).alias("squares"),
        )
    )
    results_df = rank_sums_df.groupBy("factor").agg(
        row_count().alias("n_groups"),
        F.sum(n).alias("total_n"),
        (
            (F.sum(n) - 1) * safe_divide(F.sum(square("ranks") / n), F.sum("squares"))
        ).alias("h_statistic"),
    )
    dof = F.col("n_groups") - 1
    effect_size = safe_divide(
        F.col("h_statistic") - dof, F.col("total_n") - F.col("n_groups")
    )
    return results_df.filter(_is_testable()).withColumns(
        {
            "p_value": chi_square_p("h_statistic", dof),
            "epsilon_squared": clip_lower(effect_size, 0.0),
        }
    )
