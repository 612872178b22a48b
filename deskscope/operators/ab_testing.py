"""A/B test analysis for multiple experiments at once.

Input rows have an ``experiment_id`` and an ``experiment_group``; groups other than 'control' and 'variant' are
ignored. Continuous metrics exclude null and non-finite values, and binary metrics exclude values other than 0 and 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.distributions import (
    chi_square_p,
    normal_cdf,
    normal_p,
    normal_quantile,
    t_p,
    z_critical,
)
from deskscope.functions.numeric import (
    clip,
    finite_or_null,
    interval_bounds,
    alias_columns,
    zero_if_null,
    percent,
    safe_divide,
    square,
)
from deskscope.functions.samples import (
    MeanComparison,
    RateComparison,
    SampleStats,
    sample_stats_agg,
)
from deskscope.operators.core.histograms import compute_histograms
from deskscope.operators.core.percentiles import (
    RankPosition,
    percentile_position,
    find_buckets_at,
    to_unit_counts,
    value_at,
)
from deskscope.operators.core.ranks import (
    with_cumulative_counts,
    centred_rank,
    value_counts,
)
from deskscope.operators.core.reshape import (
    METRIC,
    VALUE,
    unpivot_metrics,
    explode_rows,
)

EXPERIMENT = "experiment_id"
ARM = "experiment_group"
ARMS = ["control", "variant"]


def _filter_valid_arms(
    outcomes: DataFrame, binary_cols: Sequence[str] = ()
) -> DataFrame:
    cleaned_cols = {
        name: F.when(F.col(name).isin(0, 1), F.col(name)) for name in binary_cols
    }
    return outcomes.filter(F.col(ARM).isin(ARMS)).withColumns(cleaned_cols)


def _arm_sample_aggs(value_col: str, prefix: str = "") -> list[Column]:
    return [
        sample_stats_agg(finite_or_null(value_col), F.col(ARM) == arm).alias(
            prefix + arm
        )
        for arm in ARMS
    ]


def _samples_by_metric(
    outcomes: DataFrame, metric_cols: Sequence[str], least: int
) -> DataFrame:
    """Aggregate per-arm sample statistics for each experiment and metric, requiring ``least`` values in each arm."""
    stats_df = (
        unpivot_metrics(outcomes, [EXPERIMENT, ARM], metric_cols)
        .groupBy(EXPERIMENT, METRIC)
        .agg(*_arm_sample_aggs(VALUE))
    )
    return stats_df.filter(F.least("control.n", "variant.n") >= least)


def mean_tests(
    outcomes: DataFrame, metric_cols: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run Welch's and pooled t-tests per experiment and metric, with lift, effect size and confidence interval."""
    control = SampleStats("control")
    variant = SampleStats("variant")
    means = MeanComparison(control, variant)
    tests = explode_rows(
        {
            "test_type": F.lit(name),
            "t_statistic": t,
            "df": F.when(t.isNotNull(), dof.cast("double")),
        }
        for name, t, dof in [
            ("welch", means.welch_t, means.welch_df),
            ("pooled", means.pooled_t, means.pooled_df),
        ]
    )
    return (
        _samples_by_metric(_filter_valid_arms(outcomes), metric_cols, least=2)
        .select("*", tests)
        .select(
            EXPERIMENT,
            METRIC,
            "test_type",
            control.n.alias("n_control"),
            variant.n.alias("n_variant"),
            control.mean.alias("mean_control"),
            variant.mean.alias("mean_variant"),
            zero_if_null(percent(means.difference, control.mean)).alias("lift_pct"),
            means.cohens_d.alias("cohens_d"),
            *interval_bounds(means.difference, z_critical(alpha) * means.welch_error),
            "t_statistic",
            "df",
            t_p("t_statistic", "df").alias("p_value"),
        )
        .withColumn("significant", F.col("p_value") < alpha)
    )


def proportion_tests(
    outcomes: DataFrame, binary_cols: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run a chi-square test per experiment and binary metric.

    Rates are percentages; their difference and its confidence interval are in percentage points.
    """
    control = SampleStats("control")
    variant = SampleStats("variant")
    rates = RateComparison(control, variant)
    return _samples_by_metric(
        _filter_valid_arms(outcomes, binary_cols), binary_cols, least=1
    ).select(
        EXPERIMENT,
        METRIC,
        control.n.alias("n_control"),
        variant.n.alias("n_variant"),
        (100 * control.mean).alias("rate_control"),
        (100 * variant.mean).alias("rate_variant"),
        (100 * rates.difference).alias("difference"),
        zero_if_null(percent(rates.difference, control.mean)).alias("lift_pct"),
        *interval_bounds(
            100 * rates.difference, 100 * z_critical(alpha) * rates.pooled_error
        ),
        rates.chi_square.alias("chi_square"),
        chi_square_p(rates.chi_square, 1).alias("p_value"),
        rates.cramers_v.alias("cramers_v"),
    )


def mann_whitney_tests(outcomes: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Run a Mann-Whitney U test per experiment and metric.

    U counts the pairs in which the control value is larger. It is computed from rank sums without enumerating pairs.
    """
    valid_df = _filter_valid_arms(outcomes).withColumn(
        "controls", F.col(ARM) == "control"
    )
    counts_df = value_counts(valid_df, [EXPERIMENT], metric_cols, flags=["controls"])
    rank_sums_df = (
        with_cumulative_counts(counts_df, [EXPERIMENT, METRIC])
        .groupBy(EXPERIMENT, METRIC)
        .agg(
            F.sum("controls").alias("n_control"),
            (F.sum("n") - F.sum("controls")).alias("n_variant"),
            F.sum(F.col("controls") * centred_rank()).alias("lead"),
            F.sum(F.col("n") * square(centred_rank())).alias("squares"),
        )
        .filter(F.least("n_control", "n_variant") > 0)
    )
    n_pairs = F.col("n_control").cast("double") * F.col("n_variant")
    n_total = (F.col("n_control") + F.col("n_variant")).cast("double")
    u_statistic = n_pairs / 2 + F.col("lead")
    u_std = F.sqrt(n_pairs * F.col("squares") / (n_total * (n_total - 1)))
    return rank_sums_df.select(
        EXPERIMENT,
        METRIC,
        "n_control",
        "n_variant",
        u_statistic.alias("u_statistic"),
        (u_statistic / n_pairs).alias("common_language_effect"),
        (1 - 2 * u_statistic / n_pairs).alias("rank_biserial_r"),
        normal_p(safe_divide(F.greatest(F.abs("lead") - 0.5, F.lit(0.0)), u_std)).alias(
            "p_value"
        ),
    )


def confidence_intervals(
    outcomes: DataFrame,
    continuous_cols: Sequence[str],
    binary_cols: Sequence[str],
    alpha: float = 0.05,
) -> DataFrame:
    """Estimate per-arm means (percentages for binary metrics) with standard errors and confidence intervals."""
    stats_df = (
        unpivot_metrics(
            _filter_valid_arms(outcomes, binary_cols),
            [EXPERIMENT, ARM],
            [*continuous_cols, *binary_cols],
        )
        .groupBy(EXPERIMENT, ARM, METRIC)
        .agg(sample_stats_agg(VALUE).alias("sample"))
    )
    sample = SampleStats("sample")
    is_rate = F.col(METRIC).isin(list(binary_cols))
    rate_std_error = 100 * F.sqrt(sample.mean * (1 - sample.mean) / sample.n)
    estimates_df = stats_df.select(
        EXPERIMENT,
        ARM,
        METRIC,
        sample.n.alias("n"),
        F.when(is_rate, 100 * sample.mean).otherwise(sample.mean).alias("estimate"),
        F.when(is_rate, rate_std_error)
        .otherwise(F.sqrt(sample.variance_of_mean))
        .alias("std_error"),
        F.when(is_rate, z_critical(alpha) * rate_std_error)
        .otherwise(sample.margin(alpha))
        .alias("margin"),
    )
    bounds = {
        "ci_lower": F.col("estimate") - F.col("margin"),
        "ci_upper": F.col("estimate") + F.col("margin"),
    }
    return estimates_df.withColumns(
        {
            name: F.when(is_rate, clip(bound, 0.0, 100.0)).otherwise(bound)
            for name, bound in bounds.items()
        }
    ).drop("margin")


def _order_statistics(
    values_df: DataFrame,
    group_cols: Sequence[str],
    positions: Mapping[str, RankPosition],
) -> DataFrame:
    value_aggs = {name: value_at(position) for name, position in positions.items()}
    buckets_df = find_buckets_at(values_df, group_cols, list(positions.values()))
    return buckets_df.groupBy(*group_cols).agg(
        F.max("n_total").alias("n"), *alias_columns(value_aggs)
    )


def median_intervals(
    outcomes: DataFrame, metric_col: str, alpha: float = 0.05
) -> DataFrame:
    """Compute each arm's exact median and percentile bootstrap confidence interval without resampling.

    The number of resampled values below a given value is binomial, so the bootstrap median is an order statistic
    of the original sample whose rank varies around the middle with a standard deviation of sqrt(n) / 2.
    """
    half_z = z_critical(alpha) / 2
    positions = {
        "median": percentile_position(0.5),
        "ci_lower": RankPosition(
            lambda n: F.greatest(
                F.floor((n - 1) / 2 - half_z * F.sqrt(n) + 0.5), F.lit(0)
            )
        ),
        "ci_upper": RankPosition(
            lambda n: F.least(F.ceil((n - 1) / 2 + half_z * F.sqrt(n) - 0.5), n - 1)
        ),
    }
    values_df = to_unit_counts(
        _filter_valid_arms(outcomes), [EXPERIMENT, ARM], [metric_col]
    )
    return _order_statistics(values_df, [EXPERIMENT, ARM], positions)


def arm_distributions(outcomes: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Compute the five-number summary for box plots, per arm and for the arms combined (labelled 'both')."""
    exploded_df = _filter_valid_arms(outcomes).withColumn(
        "arm", F.explode(F.array(ARM, F.lit("both")))
    )
    quantiles = {"min_value": 0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max_value": 1}
    positions = {
        name: percentile_position(quantile) for name, quantile in quantiles.items()
    }
    return _order_statistics(
        to_unit_counts(exploded_df, [EXPERIMENT, "arm"], metric_cols),
        [EXPERIMENT, "arm", METRIC],
        positions,
    )


def arm_histograms(
    outcomes: DataFrame, metric_cols: Sequence[str], num_bins: int = 50
) -> DataFrame:
    """Compute per-arm histograms for each experiment and metric, using shared bins so they can be overlaid."""
    count_conditions = {f"{arm}_tickets": F.col(ARM) == arm for arm in ARMS}
    return compute_histograms(
        _filter_valid_arms(outcomes),
        [EXPERIMENT],
        metric_cols,
        count_conditions,
        num_bins,
    )


def scorecards(outcomes: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Summarize CSAT, resolution time and SLA breaches in one row per experiment, using a single aggregation.

    Statistics with insufficient data are null, so a single-arm experiment doesn't block the others.
    """
    stats_df = (
        _filter_valid_arms(outcomes, ["sla_breach"])
        .groupBy(EXPERIMENT)
        .agg(
            *[F.count_if(F.col(ARM) == arm).alias(f"n_{arm}") for arm in ARMS],
            *_arm_sample_aggs("csat_score", "csat_"),
            *_arm_sample_aggs("resolution_time_min", "time_"),
            *_arm_sample_aggs("sla_breach", "breach_"),
        )
    )
    control_csat = SampleStats("csat_control")
    variant_csat = SampleStats("csat_variant")
    csat = MeanComparison(control_csat, variant_csat)
    resolution_time = MeanComparison(
        SampleStats("time_control"), SampleStats("time_variant")
    )
    breaches = RateComparison(
        SampleStats("breach_control"), SampleStats("breach_variant")
    )
    statistics = {
        "csat_t": csat.welch_t,
        "csat_df": csat.welch_df,
        "time_t": resolution_time.welch_t,
        "time_df": resolution_time.welch_df,
        "breach_chi_square": breaches.chi_square,
        "margin": variant_csat.margin(alpha),
    }
    output_cols = {
        "csat_lift_pct": percent(csat.difference, control_csat.mean),
        "csat_effect_size": csat.standardized_difference,
        "csat_p": t_p("csat_t", "csat_df"),
        "minutes_saved": -resolution_time.difference,
        "resolution_p": t_p("time_t", "time_df"),
        "breach_change": 100 * breaches.difference,
        "breach_p": chi_square_p("breach_chi_square", 1),
    }
    return stats_df.withColumns(statistics).select(
        EXPERIMENT,
        "n_control",
        "n_variant",
        *alias_columns(output_cols),
        *interval_bounds(variant_csat.mean, "margin", "variant_csat"),
    )


def _baseline_and_target_rates() -> tuple[Column, Column]:
    """Return the baseline and target rates. The target is null if it exceeds 1 or the baseline is not positive."""
    baseline = F.col("baseline_rate")
    target = F.col("target_rate")
    return baseline, F.when((baseline > 0) & (target <= 1), target)


def plan_sample_sizes(
    history: DataFrame,
    group_cols: Sequence[str],
    is_success: Column,
    timestamp_col: str,
    lift: float = 0.05,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Estimate the sample size and days each group needs to detect a relative ``lift`` in its success rate."""
    event_date = F.col(timestamp_col).cast("date")
    baselines_df = history.groupBy(*group_cols).agg(
        (F.count_if(is_success) / row_count()).alias("baseline_rate"),
        ((1 + lift) * (F.count_if(is_success) / row_count())).alias("target_rate"),
        row_count().alias("rows"),
        (F.datediff(F.max(event_date), F.min(event_date)) + 1).alias("days"),
    )
    p, q = _baseline_and_target_rates()
    std_h0 = F.sqrt((p + q) * (1 - (p + q) / 2))
    std_h1 = F.sqrt(p * (1 - p) + q * (1 - q))
    n_required = square(
        safe_divide(z_critical(alpha) * std_h0 + normal_quantile(power) * std_h1, q - p)
    )
    return baselines_df.select(
        *group_cols,
        "baseline_rate",
        "target_rate",
        safe_divide("rows", "days").alias("daily_volume"),
        F.ceil(n_required).alias("n_per_group"),
        F.ceil(2 * n_required).alias("total_sample"),
        F.ceil(
            F.ceil(2 * n_required).cast("double") * F.col("days") / F.col("rows")
        ).alias("duration_days"),
    )


def achieved_power(
    outcomes: DataFrame,
    binary_col: str,
    lift: float = 0.05,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute each experiment's power to detect a relative ``lift`` in a binary metric at its current sample size."""
    control = SampleStats("control")
    baselines_df = _samples_by_metric(
        _filter_valid_arms(outcomes, [binary_col]), [binary_col], least=1
    ).select(
        EXPERIMENT,
        F.least("control.n", "variant.n").alias("n_per_group"),
        control.mean.alias("baseline_rate"),
        ((1 + lift) * control.mean).alias("target_rate"),
    )
    p, q = _baseline_and_target_rates()
    variance = p * (1 - p) + q * (1 - q)
    expected_z = safe_divide(F.abs(q - p), F.sqrt(variance / F.col("n_per_group")))
    return baselines_df.withColumns(
        {
            "power_pct": 100 * normal_cdf(expected_z - z_critical(alpha)),
            "n_needed": F.ceil(
                variance
                * square(safe_divide(z_critical(alpha) + normal_quantile(power), q - p))
            ),
        }
    ).withColumn("is_adequate", F.col("power_pct") >= 100 * power)
