"""Test tail probabilities and critical values against published tables and at very large sample sizes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from deskscope.functions import distributions

REFERENCE_VALUES = {
    distributions.t_critical: {
        (1,): 12.7062,
        (2,): 4.30265,
        (10,): 2.22814,
        (1e8,): 1.95996,
        (1e13,): 1.95996,
    },
    distributions.t_p: {
        (2.22814, 10): 0.05,
        (-63.6567, 1): 0.01,
        (0, 5): 1,
        (1.95996, 1e12): 0.05,
        (1e9, 9e8): 1e-12,
    },
    distributions.f_p: {
        (3.70826, 3, 10): 0.05,
        (0, 2, 9): 1,
        (2.60491, 3, 1e12): 0.05,
        (1, 1e9, 1e12): 0.5,
    },
    distributions.chi_square_p: {
        (3.84146, 1): 0.05,
        (16.8119, 6): 0.01,
        (1e300, 2): 1e-12,
        (1e10, 1e10): 0.5,
    },
    distributions.kolmogorov_p: {
        (1.35810,): 0.05,
        (0.827574,): 0.5,
        (0,): 1,
        (1e6,): 1e-12,
    },
    distributions.normal_p: {
        (-2.575829,): 0.01,
        (0,): 1,
        (math.inf,): 1e-12,
        (math.nan,): None,
    },
}


@pytest.mark.parametrize(
    "function", REFERENCE_VALUES, ids=lambda function: function.__name__
)
def test_matches_reference_values(spark, function):
    inputs = [
        [float(value) for value in arguments]
        for arguments in REFERENCE_VALUES[function]
    ]
    df = spark.createDataFrame([*inputs, [None] * len(inputs[0])])
    actual = [row[0] for row in df.select(function(*df.columns)).collect()]
    assert actual == [
        value and pytest.approx(value, rel=2e-5, abs=0)
        for value in (*REFERENCE_VALUES[function].values(), None)
    ]


@pytest.mark.parametrize(
    ("predictors", "sizes"), [(1, [395, 55, 25, None]), (4, [602, 85, 40, None])]
)
def test_regression_sample_sizes_for_small_medium_and_large_effects(
    spark, predictors, sizes
):
    effects_df = spark.range(1).select(
        F.explode(F.lit([0.02, 0.15, 0.35, 0.0])).alias("effect")
    )
    sample_sizes_df = effects_df.select(
        distributions.regression_sample_size("effect", predictors)
    )
    assert [row[0] for row in sample_sizes_df.collect()] == sizes
