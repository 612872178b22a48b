"""Meta-learners that estimate conditional average treatment effects (CATE) with gradient-boosted trees.

The trees only use binned features, so cases with the same combination of bins (a *cell*) are indistinguishable,
and training needs only each cell's row count and mean outcome. One aggregation therefore replaces the hundreds of
passes that boosting would make over the cases. The models are fitted and applied to the cells, whose count is
bounded by the number of bin combinations, and the predictions are joined back to the cases.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskscope.functions.aggregates import correlation, row_count
from deskscope.functions.numeric import all_finite, clip, interval_bounds, zero_if_null
from deskscope.operators.causal.subgroups import explode_subgroups, filter_valid_cases
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.percentiles import collect_percentiles
from deskscope.operators.core.reshape import aggregate_rows
from deskscope.operators.learning.features import (
    NUM_BINS,
    Vocabulary,
    as_categorical,
    code_column,
    fit_quantile_bins,
    ensure_min_rows,
)
from deskscope.session import checkpoint_dataframe, run_concurrently

LEARNING_RATE = 0.1

# The doubly robust learner clips propensities to these bounds and winsorizes its scores at these percentiles.
PROPENSITY_BOUNDS = (0.05, 0.95)
SCORE_PERCENTILES = (0.01, 0.99)

# Model outputs required by each learner.
LEARNERS = {
    "s_learner": ["joint_mu0", "joint_mu1"],
    "t_learner": ["mu0", "mu1"],
    "x_learner": ["mu0", "mu1", "tau0", "tau1", "propensity"],
    "dr_learner": ["mu0", "mu1", "propensity"],
}

CELLS_PER_TASK = 20_000


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters shared by all gradient-boosted models."""

    trees: int = 100
    depth: int = 4
    seed: int = 42


DEFAULT_BOOSTING = BoostingConfig()


@dataclass(frozen=True)
class BinnedCases:
    """Cases with an ``outcome`` column and one bin index column per feature, listed in ``bins``.

    ``levels`` maps each categorical bin column to its cardinality.
    """

    cases: DataFrame
    bins: Sequence[str]
    levels: Mapping[str, int]


def bin_cases(
    study: DataFrame,
    outcome_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> BinnedCases:
    """Drop cases with missing features and bin the rest. Each categorical value gets its own bin."""
    cases = (
        filter_valid_cases(study, outcome_col)
        .filter(all_finite(numeric_cols))
        .dropna(subset=[*categorical_cols, *numeric_cols])
        .select(
            "case_id",
            "treatment",
            F.col(outcome_col).alias("outcome"),
            *categorical_cols,
            *numeric_cols,
        )
    )
    binned_df = cases.selectExpr("*", *fit_quantile_bins(cases, numeric_cols).values())
    cardinalities = {}
    if categorical_cols:
        vocabulary = Vocabulary.of(
            cases.unpivot([], list(categorical_cols), "feature", "value").distinct()
        )
        binned_df = vocabulary.encode(binned_df, categorical_cols)
        cardinalities = {
            code_column(name): vocabulary.levels(name) for name in categorical_cols
        }
    return BinnedCases(
        binned_df,
        [code_column(name) for name in [*categorical_cols, *numeric_cols]],
        cardinalities,
    )


def _with_arm_features(
    cells_df: DataFrame, arm: Column, cardinalities: Mapping[str, int]
) -> DataFrame:
    """Add the ``with_arm`` vector of the features, the arm and each categorical feature's interaction with the arm.

    Trees split greedily. Without the interactions they would miss an effect that varies by category, because
    neither the category nor the arm reveals it alone.
    """
    interactions = {
        f"{name}_by_arm": (2 * F.col(name) + arm, 2 * count)
        for name, count in cardinalities.items()
    }
    interaction_cols = [
        as_categorical(code, name, count)
        for name, (code, count) in interactions.items()
    ]
    assembler = VectorAssembler(
        inputCols=["features", "arm", *interactions], outputCol="with_arm"
    )
    return assembler.transform(
        cells_df.select("*", arm.alias("arm"), *interaction_cols)
    ).drop("arm", *interactions)


def _max_category_cardinality(cardinalities: Mapping[str, int]) -> int:
    """Return the highest cardinality of any categorical feature after crossing it with the arm."""
    return 2 * max(cardinalities.values(), default=1)


def _fit_models(
    cells_df: DataFrame,
    cardinalities: Mapping[str, int],
    output_cols: Collection[str],
    config: BoostingConfig,
) -> dict[str, Transformer]:
    """Fit the models required for ``output_cols``, running independent fits concurrently."""
    gbt_params = {
        "maxIter": config.trees,
        "maxDepth": config.depth,
        "maxBins": max(2 * NUM_BINS, _max_category_cardinality(cardinalities)),
        "seed": config.seed,
        "weightCol": "cases",
        # Halve the learning rate because MLlib's gradients are twice the residuals.
        "stepSize": LEARNING_RATE / 2,
    }

    def fit_regressor(
        train_df: DataFrame,
        label: Column,
        prediction_col: str,
        features_col: str = "features",
    ) -> Transformer:
        return GBTRegressor(
            featuresCol=features_col, predictionCol=prediction_col, **gbt_params
        ).fit(train_df.withColumn("label", label))

    def fit_arm(arm: int) -> dict[str, Transformer]:
        """Fit an arm's outcome model and, if required, a model of the effects it imputes for the other arm."""
        mu, tau = f"mu{arm}", f"tau{1 - arm}"
        models = {
            mu: fit_regressor(
                cells_df.filter(F.col("treatment") == arm), F.col("outcome"), mu
            )
        }
        if tau in output_cols:
            imputed_effect = (F.col(mu) - F.col("outcome")) * (1 if arm else -1)
            # Checkpoint to avoid shipping the outcome model to the tasks of every boosting stage.
            other_arm_df = checkpoint_dataframe(
                models[mu].transform(cells_df.filter(F.col("treatment") != arm))
            )
            models[tau] = fit_regressor(other_arm_df, imputed_effect, tau)
        return models

    def fit_joint() -> dict[str, Transformer]:
        train_df = _with_arm_features(cells_df, F.col("treatment"), cardinalities)
        return {"joint": fit_regressor(train_df, F.col("outcome"), "joint", "with_arm")}

    def fit_propensity() -> dict[str, Transformer]:
        return {
            "propensity": GBTClassifier(labelCol="treatment", **gbt_params).fit(
                cells_df
            )
        }

    fit_fns = {
        "mu0": partial(fit_arm, 0),
        "mu1": partial(fit_arm, 1),
        "joint_mu0": fit_joint,
        "propensity": fit_propensity,
    }
    fit_results = run_concurrently(
        cells_df.sparkSession,
        {name: fit_fn for name, fit_fn in fit_fns.items() if name in output_cols},
    )
    return {
        name: model for models in fit_results.values() for name, model in models.items()
    }


def _apply_models(
    cells_df: DataFrame,
    cardinalities: Mapping[str, int],
    models: dict[str, Transformer],
) -> DataFrame:
    for name, model in models.items():
        if name == "joint":
            for arm in (0, 1):
                predictions_df = model.transform(
                    _with_arm_features(cells_df, F.lit(arm), cardinalities)
                )
                cells_df = predictions_df.withColumnRenamed(
                    "joint", f"joint_mu{arm}"
                ).drop("with_arm")
        elif name == "propensity":
            cells_df = model.transform(cells_df).withColumn(
                "propensity", vector_to_array(F.col("probability"))[1]
            )
        else:
            cells_df = model.transform(cells_df)
    return cells_df


def _with_model_outputs(
    binned: BinnedCases, output_cols: Sequence[str], config: BoostingConfig
) -> DataFrame:
    cases, bin_cols = binned.cases, list(binned.bins)
    cells_df = checkpoint_dataframe(
        cases.groupBy(*bin_cols, "treatment").agg(
            row_count().alias("cases"), F.avg("outcome").alias("outcome")
        )
    )
    cells_per_arm = [
        row["count"] for row in cells_df.groupBy("treatment").count().collect()
    ]
    if len(cells_per_arm) != 2:
        return cases.filter(F.lit(False)).withColumns(
            {name: F.lit(None).cast("double") for name in output_cols}
        )
    assembler = VectorAssembler(inputCols=bin_cols, outputCol="features")
    num_partitions = math.ceil(sum(cells_per_arm) / CELLS_PER_TASK)
    partitioned_df = cells_df.repartition(
        num_partitions, *bin_cols
    ).sortWithinPartitions(*bin_cols, "treatment")
    train_df = ensure_min_rows(
        partitioned_df,
        "cases",
        min(cells_per_arm),
        _max_category_cardinality(binned.levels),
    )
    models = _fit_models(
        checkpoint_dataframe(assembler.transform(train_df)),
        binned.levels,
        output_cols,
        config,
    )
    predictions_df = _apply_models(
        assembler.transform(partitioned_df.select(*bin_cols).distinct()),
        binned.levels,
        models,
    )
    return broadcast_or_salted_join(
        cases,
        checkpoint_dataframe(predictions_df.select(*bin_cols, *output_cols)),
        bin_cols,
        spread_by=["case_id"],
    )


def clipped_propensity() -> Column:
    """Clip the propensity to ``PROPENSITY_BOUNDS`` for the doubly robust learner."""
    return clip("propensity", *PROPENSITY_BOUNDS)


def _with_doubly_robust_score(cases: DataFrame) -> DataFrame:
    y = F.col("outcome")
    treated = F.col("treatment")
    mu0 = F.col("mu0")
    mu1 = F.col("mu1")
    e = clipped_propensity()
    scored_df = cases.withColumn(
        "raw_score",
        mu1 - mu0 + treated * (y - mu1) / e - (1 - treated) * (y - mu0) / (1 - e),
    )
    bounds = collect_percentiles(scored_df, ["raw_score"], SCORE_PERCENTILES).get(
        "raw_score", [0.0, 0.0]
    )
    return scored_df.withColumn("dr_learner", clip("raw_score", *bounds))


def learn_effects(
    binned: BinnedCases,
    learners: Sequence[str],
    config: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Return the cases with an effect column named after each learner, plus the underlying model outputs.

    Models shared between learners are fitted once. The result is empty if either arm has no cases.

    * ``s_learner``: a single outcome model with treatment as a feature, evaluated for both arms.
    * ``t_learner``: the difference between separate outcome models for the two arms.
    * ``x_learner``: a propensity-weighted average of each arm's imputed effect model.
    * ``dr_learner``: the T-learner plus the inverse-propensity-weighted residual (``raw_score``), winsorized.
    """
    output_cols = list(
        dict.fromkeys(output for learner in learners for output in LEARNERS[learner])
    )
    effects = {
        "s_learner": F.col("joint_mu1") - F.col("joint_mu0"),
        "t_learner": F.col("mu1") - F.col("mu0"),
        "x_learner": F.col("propensity") * F.col("tau0")
        + (1 - F.col("propensity")) * F.col("tau1"),
    }
    cases = _with_model_outputs(binned, output_cols, config)
    cases = cases.withColumns(
        {name: effect for name, effect in effects.items() if name in learners}
    )
    return (
        _with_doubly_robust_score(cases) if "dr_learner" in learners else cases
    ).drop(*binned.bins)


def compare_learners(
    effects: DataFrame, learners: Sequence[str], z: float = 1.96
) -> DataFrame:
    """Summarize each learner's ATE and CATE distribution, and recommend the one with the lowest standard error.

    Ties go to the learner listed first. The standard error reflects only the variance of the per-case effects and
    excludes model estimation error.
    """
    summary_aggs = [
        {
            "learner": F.lit(name),
            "place": F.lit(index),
            "n_treated": F.count_if(F.col("treatment") == 1),
            "n_control": F.count_if(F.col("treatment") == 0),
            "ate": F.avg(name),
            "ate_se": F.sqrt(F.var_samp(name) / row_count()),
            "cate_std": F.stddev_pop(name),
            "cate_min": F.min(name),
            "cate_max": F.max(name),
        }
        for index, name in enumerate(learners)
    ]
    has_lowest_std_error = F.row_number().over(Window.orderBy("ate_se", "place")) == 1
    return (
        aggregate_rows(effects, summary_aggs)
        .filter(F.col("ate").isNotNull())
        .select(
            "learner",
            "n_treated",
            "n_control",
            "ate",
            "ate_se",
            *interval_bounds("ate", z * F.col("ate_se")),
            "cate_std",
            "cate_min",
            "cate_max",
            has_lowest_std_error.alias("is_recommended"),
        )
    )


def effects_by_feature(
    effects: DataFrame,
    effect_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute the mean effect per subgroup, plus each feature's range of means and correlation with the effect."""
    subgroups_df = explode_subgroups(
        checkpoint_dataframe(
            effects.select(effect_col, *categorical_cols, *numeric_cols)
        ),
        categorical_cols,
        numeric_cols,
    )
    stats_df = checkpoint_dataframe(
        subgroups_df.groupingSets(
            [["feature", "subgroup"], ["feature"]], "feature", "subgroup"
        ).agg(
            row_count().alias("n"),
            F.avg(effect_col).alias("mean_cate"),
            F.when(
                F.count("feature_value") > 0,
                zero_if_null(correlation("feature_value", effect_col)),
            ).alias("correlation"),
        )
    )
    is_subgroup = F.col("subgroup").isNotNull()
    subgroup_mean = F.when(is_subgroup, F.col("mean_cate"))
    feature_stats_df = stats_df.groupBy("feature").agg(
        (F.max(subgroup_mean) - F.min(subgroup_mean)).alias("cate_range"),
        F.max(F.when(~is_subgroup, F.col("correlation"))).alias("correlation"),
    )
    return (
        stats_df.filter(is_subgroup)
        .drop("correlation")
        .join(F.broadcast(feature_stats_df), "feature")
    )
