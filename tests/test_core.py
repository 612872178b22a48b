"""Test the core operators with inputs that exercise their code paths for large and skewed data."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskscope.operators.core import percentiles, reshape
from deskscope.operators.core.bootstrap import bootstrap_mean
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.ordering import (
    BLOCK,
    assign_range_blocks,
    with_row_index,
    with_previous_row,
)
from deskscope.operators.core.ranks import (
    with_cumulative_counts,
    mean_rank,
    value_counts,
)
from tests.support import (
    collect_by_key,
    collect_single_row,
    get_query_plan,
    collect_rows,
    settings,
)

FRACTIONS = [0, 0.01, 1 / 3, 0.5, 0.9, 1]


def _generate_edge_case_samples() -> pd.DataFrame:
    rng, size = np.random.default_rng(5), 600
    return pd.DataFrame(
        {
            "spread": rng.normal(0, 1e4, size),
            "crowded": 1 + rng.random(size) * 1e-9,
            "huge": rng.choice([-1, 1], size) * 10.0 ** rng.integers(295, 300, size),
            "tiny": rng.integers(-9, 9, size) * 5e-324,
            "heaped": np.where(
                rng.random(size) < 0.4, 0.25, 0.25 + rng.normal(0, 1e-4, size)
            ),
            "sparse": np.where(np.arange(size) < 2, np.arange(size), np.nan),
        }
    )


def _exact_percentiles(values: pd.Series) -> list[float]:
    """Compute reference percentiles using rational arithmetic to avoid rounding error."""
    sorted_values = [Fraction(value) for value in sorted(values.dropna())]
    positions = [
        (len(sorted_values) - 1) * Fraction(fraction).limit_denominator(100)
        for fraction in FRACTIONS
    ]
    return [
        float(
            sorted_values[math.floor(pos)] * (1 - pos % 1)
            + sorted_values[math.ceil(pos)] * (pos % 1)
        )
        for pos in positions
    ]


def test_global_percentiles_are_exact_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "PARTS_PER_OPEN_BUCKET", 16)
    samples = _generate_edge_case_samples()
    df = spark.createDataFrame(samples).withColumn("unusable", F.lit(float("inf")))
    actual = percentiles.collect_percentiles(df, df.columns, FRACTIONS)
    assert list(actual) == list(samples)
    for name, values in samples.items():
        assert actual[name] == pytest.approx(
            _exact_percentiles(values), rel=1e-13, abs=5e-324
        )


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "salted"])
def test_grouped_percentiles_are_exact_across_multiple_scans(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(percentiles, "PARTS_PER_OPEN_BUCKET", 64)
    samples = _generate_edge_case_samples()
    df = spark.createDataFrame(samples.melt(var_name="key", value_name="x")).replace(
        "crowded", None
    )
    percentile_specs = {
        f"at_{index}": ("x", fraction) for index, fraction in enumerate(FRACTIONS)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = collect_by_key(
            percentiles.aggregate_with_percentiles(df, ["key"], percentile_specs), "key"
        )
    assert len(actual) == len(samples.columns)
    for key, row in actual.items():
        expected = _exact_percentiles(samples[key or "crowded"])
        assert [row[name] for name in percentile_specs] == pytest.approx(
            expected, rel=1e-13, abs=5e-324
        )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    return spark.range(3000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 37) AS key", "id * 7919 % 3001 AS time"
    )


def test_hot_key_is_split_across_blocks(skewed, as_if_large):
    block_sizes = [
        row["count"]
        for row in collect_rows(
            assign_range_blocks(skewed, ["key", "time"]).groupBy(BLOCK).count()
        )
    ]
    assert sum(block_sizes) == 3000 and max(block_sizes) < 600


def test_row_index_and_previous_row_are_correct_across_blocks(skewed, as_if_large):
    rows = collect_rows(
        with_previous_row(
            with_row_index(skewed, ["key"], ["time"], "place"), ["key"], ["time"]
        )
    )
    assert len(rows) == 3000
    for key in {row["key"] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row["key"] == key), key=lambda row: row["time"]
        )
        assert [row["place"] for row in key_rows] == list(range(len(key_rows)))
        assert [row["previous"] and row["previous"]["time"] for row in key_rows] == [
            None,
            *[r["time"] for r in key_rows[:-1]],
        ]


@pytest.mark.parametrize(
    ("kind", "second_read"),
    [("int32", "ReusedExchange"), ("float64", "Scan ExistingRDD")],
)
def test_ranks_are_correct_across_blocks_with_single_scan(
    spark, as_if_large, kind, second_read
):
    values = pd.Series(
        np.random.default_rng(2).integers(-40, 40, 500) * 9000, dtype=kind
    )
    counts_df = with_cumulative_counts(
        value_counts(spark.createDataFrame(pa.table({"x": values})), [], ["x"]),
        ["metric_name"],
    )
    ranks_df = counts_df.select("value", mean_rank())
    assert dict(ranks_df.collect()) == dict(zip(values, values.rank()))
    assert second_read in get_query_plan(ranks_df)


@pytest.mark.parametrize(
    ("threshold", "join"), [("1MB", "BroadcastHashJoin"), ("200b", "SortMergeJoin")]
)
def test_join_broadcasts_only_when_measured_size_is_below_threshold(
    spark, skewed, threshold, join
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = broadcast_or_salted_join(
            skewed, skewed.groupBy("key").count(), ["key"], spread_by=["time"]
        )
        assert join in get_query_plan(joined_df)
        rows = collect_rows(joined_df)
    assert len(rows) == 3000
    assert {row["count"] for row in rows if row["key"] is None} == {1500}


def test_replicate_rows_distributes_large_counts_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(reshape, "ROWS_PER_SLICE", 10)
    counts_df = spark.createDataFrame([(1,), (10,), (11,), (400,)], "n long")
    rows = collect_rows(
        reshape.replicate_rows(counts_df, F.col("n")).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert sorted((row["n"], row["offset"]) for row in rows) == [
        (n, k) for n in (1, 10, 11, 400) for k in range(n)
    ]
    assert len({row["task"] for row in rows if row["n"] == 400}) > 4


def test_bucketed_bootstrap_matches_row_level_standard_error(spark):
    df = spark.range(200_000).selectExpr("'all' AS key", "id", "id % 2 AS x")
    estimate = collect_single_row(bootstrap_mean(df, ["key"], "id", "x", resamples=400))
    assert (estimate["n"], estimate["mean"]) == (200_000, 0.5)
    assert estimate["std_error"] == pytest.approx(0.5 / 200_000**0.5, rel=0.12)
