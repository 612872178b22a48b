"""Chi-square goodness-of-fit tests, independence tests and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count, has_distinct_values
from deskscope.functions.distributions import chi_square_p, t_p
from deskscope.functions.labels import (
    CORRELATION_BANDS,
    CRAMERS_V_BANDS,
    bucket_label_exclusive,
)
from deskscope.functions.numeric import (
    sum_columns,
    clip_lower,
    clip,
    is_finite,
    safe_divide,
    square,
)
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.ranks import are_integer_columns, centred_ranks
from deskscope.operators.core.reshape import (
    METRIC,
    VALUE,
    unpivot_metrics,
    explode_rows,
)
from deskscope.session import checkpoint_dataframe, create_literal_df


def goodness_of_fit(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    expected_weights: Mapping[object, float],
) -> DataFrame:
    """Run a chi-square goodness-of-fit test per key, comparing category counts with ``expected_weights``.

    Returns one row per key and listed category, including categories with no observations.
    """
    categories = list(expected_weights)
    total_weight = sum(expected_weights.values())
    counts_df = (
        df.filter(F.col(category_col).isin(categories))
        .groupBy(*keys)
        .agg(
            row_count().alias("n"),
            F.array(
                *[
                    F.count_if(F.col(category_col) == category)
                    for category in categories
                ]
            ).alias("seen"),
        )
    )
    cells = []
    for index, (category, weight) in enumerate(expected_weights.items()):
        observed = F.col("seen")[index]
        expected = F.col("n") * weight / total_weight
        residual = (observed - expected) / F.sqrt(expected)
        cells.append(
            {
                category_col: F.lit(category),
                "observed": observed,
                "expected": expected,
                "residual": residual,
            }
        )
    dof = len(categories) - 1
    results_df = counts_df.withColumn(
        "chi_square", sum_columns(square(cell["residual"]) for cell in cells)
    ).withColumns(
        {
            "p_value": chi_square_p("chi_square", dof),
            "cramers_v": F.sqrt(F.col("chi_square") / (dof * F.col("n"))),
        }
    )
    return results_df.select(
        *keys, explode_rows(cells), "chi_square", "p_value", "cramers_v"
    )


def independence_tests(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Run Pearson's chi-square test of independence for each column pair, with Yates's correction for 2x2 tables.

    Only non-empty contingency table cells are materialized. Each empty cell adds its expected count to the statistic,
    so their combined contribution is the total count minus the expected counts of the non-empty cells.
    """
    pair_keys = ["column_a", "column_b"]
    exploded_pairs = explode_rows(
        {
            "column_a": F.lit(a),
            "column_b": F.lit(b),
            "a": F.col(a).cast("string"),
            "b": F.col(b).cast("string"),
        }
        for a, b in column_pairs
    )
    cells_df = checkpoint_dataframe(
        df.select(exploded_pairs)
        .dropna()
        .groupBy(*pair_keys, "a", "b")
        .agg(row_count().alias("observed"))
    )
    marginals_df = checkpoint_dataframe(
        cells_df.unpivot([*pair_keys, "observed"], ["a", "b"], "side", "level")
        .groupBy(*pair_keys, "side", "level")
        .agg(F.sum("observed").alias("total"))
    )
    size_aggs = [F.sum(F.when(F.col("side") == "a", F.col("total"))).alias("n")]
    for side in ("a", "b"):
        is_side = F.col("side") == side
        totals_df = marginals_df.filter(is_side).select(
            *pair_keys,
            F.col("level").alias(side),
            F.col("total").alias(f"total_{side}"),
        )
        cells_df = broadcast_or_salted_join(
            cells_df, totals_df, [*pair_keys, side], spread_by=["a", "b"]
        )
        size_aggs.append(F.count_if(is_side).alias(f"levels_{side}"))
    table_sizes_df = (
        marginals_df.groupBy(*pair_keys)
        .agg(*size_aggs)
        .filter(F.least("levels_a", "levels_b") > 1)
    )

    n = F.col("n")
    total_a = F.col("total_a").cast("double")
    total_b = F.col("total_b")
    expected = total_a * total_b / n
    deviation = F.abs(F.col("observed") - expected)
    dof = (F.col("levels_a") - 1) * (F.col("levels_b") - 1)
    empty_cells_term = F.when(
        row_count() < F.col("levels_a") * F.col("levels_b"), n - F.sum(expected)
    ).otherwise(0.0)
    # For a 2x2 table, the corrected statistic can be computed from any single cell.
    yates_statistic = safe_divide(
        square(clip_lower(deviation - 0.5, 0.0) * n),
        expected * (n - total_a) * (n - total_b),
    )
    chi_square = F.when(dof == 1, F.max(yates_statistic)).otherwise(
        F.sum(square(deviation) / expected) + empty_cells_term
    )
    results_df = (
        cells_df.join(F.broadcast(table_sizes_df), pair_keys)
        .groupBy(*table_sizes_df.columns)
        .agg(chi_square.alias("chi_square"))
    )
    cramers_v = F.sqrt(F.col("chi_square") / n / (F.least("levels_a", "levels_b") - 1))
    return results_df.select(
        *pair_keys,
        n,
        dof.alias("df"),
        "chi_square",
        chi_square_p("chi_square", dof).alias("p_value"),
        cramers_v.alias("cramers_v"),
        F.when(dof == 1, cramers_v).alias("phi"),
        bucket_label_exclusive(cramers_v, CRAMERS_V_BANDS).alias("effect_label"),
    )


def _correlation_coefficients(
    df: DataFrame, metrics: Sequence[str], target: str
) -> DataFrame:
    """Return ``n``, Pearson's r (``deviation``) and Spearman's rho (``rank``) for each metric with observations."""
    pair_counts_df = checkpoint_dataframe(
        unpivot_metrics(df.filter(is_finite(target)), [target], metrics)
        .groupBy(
            METRIC, F.col(VALUE).alias("x"), F.col(target).cast("double").alias("y")
        )
        .agg(row_count().alias("n"))
    )
    unpivoted_df = pair_counts_df.unpivot([METRIC, "n"], ["x", "y"], "side", VALUE)
    centred_df = checkpoint_dataframe(
        centred_ranks(
            unpivoted_df, [METRIC, "side"], are_integer_columns(df, [*metrics, target])
        )
    )
    for side in ("x", "y"):
        lookup_df = centred_df.filter(F.col("side") == side).select(
            METRIC, VALUE, F.struct("deviation", "rank")
        )
        pair_counts_df = broadcast_or_salted_join(
            pair_counts_df,
            lookup_df.toDF(METRIC, side, f"centred_{side}"),
            [METRIC, side],
            spread_by=["x", "y"],
        )

    def compute_correlation(field: str) -> Column:
        n = F.col("n")
        x = F.col("centred_x")[field]
        y = F.col("centred_y")[field]
        coefficient = safe_divide(
            F.sum(n * x * y), F.sqrt(F.sum(n * x * x) * F.sum(n * y * y))
        )
        return F.when(
            (F.sum(n) >= 4) & has_distinct_values("x") & has_distinct_values("y"),
            clip(coefficient, -1.0, 1.0),
        ).alias(field)

    return pair_counts_df.groupBy(METRIC).agg(
        F.sum("n").alias("n"),
        compute_correlation("deviation"),
        compute_correlation("rank"),
    )


def _correlation_p(r: Column, n: Column) -> Column:
    t = F.when(F.abs(r) == 1, float("inf")).otherwise(
        r * F.sqrt(safe_divide(n - 2, 1 - square(r)))
    )
    return t_p(t, n - 2)


def correlations(
    df: DataFrame, metrics: Sequence[str], target: str, z: float = 1.96
) -> DataFrame:
    """Compute the Pearson and Spearman correlations of each metric with ``target``, using pairwise-complete rows.

    Only ``n`` is populated if there are fewer than four such rows or either column is constant.
    """
    metrics_df = create_literal_df(
        df.sparkSession, [{METRIC: name} for name in metrics], f"{METRIC} string"
    )
    coefficients_df = metrics_df.join(
        F.broadcast(_correlation_coefficients(df, metrics, target)), METRIC, "left"
    ).fillna(0, "n")
    n = F.col("n")
    r = F.col("deviation")
    rho = F.col("rank")
    margin = safe_divide(z, F.sqrt(n - 3))
    return coefficients_df.select(
        METRIC,
        n,
        r.alias("pearson_r"),
        square(r).alias("r_squared"),
        _correlation_p(r, n).alias("pearson_p"),
        F.tanh(F.atanh(r) - margin).alias("ci_lower"),
        F.tanh(F.atanh(r) + margin).alias("ci_upper"),
        rho.alias("spearman_rho"),
        _correlation_p(rho, n).alias("spearman_p"),
        bucket_label_exclusive(F.abs(r), CORRELATION_BANDS).alias("strength"),
    )
