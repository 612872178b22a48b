"""The four ticket models: random forests for priority, routing, satisfaction and SLA breaches.

Trees use only encoded features, so tickets with identical codes and labels are aggregated into one weighted row
before being passed to MLlib. Every ticket contributes, but the number of rows scanned in each training iteration is
bounded by the number of code combinations. Prediction takes one pass over the tickets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.labels import lookup
from deskscope.functions.numeric import clip, alias_columns
from deskscope.operators.core.bootstrap import uniform_from_hash
from deskscope.operators.learning.evaluation import (
    Scores,
    class_scores,
    regression_scores,
)
from deskscope.operators.learning.features import (
    MISSING,
    NUM_BINS,
    Vocabulary,
    as_categorical,
    code_column,
    fit_quantile_bins,
    ensure_min_rows,
)
from deskscope.operators.learning.voting import TreeEnsemble
from deskscope.session import checkpoint_dataframe, one_reducer_per_core
from deskscope.sources.files import scratch_folder

SEED = 42
TEST_FRACTION = 0.2
FOREST_PARAMS = {
    "numTrees": 100,
    "maxDepth": 8,
    "seed": SEED,
    "weightCol": "weight",
    "cacheNodeIds": True,
}

# Bagging samples whole rows, so a weighted row representing more than this fraction of the tickets is split up.
MAX_ROW_WEIGHT_FRACTION = 1e-4

# Every task emits statistics for every node of the forest, so smaller partitions aren't worth the overhead.
ROWS_PER_TASK = 10_000

# Index of the forest in a model's pipeline, after the binning and vector assembly stages.
FOREST_STAGE_INDEX = 2


class TargetType(Enum):
    """The type of target variable that a model predicts."""

    CLASS = auto()
    RATING = auto()
    BREACH = auto()


@dataclass(frozen=True)
class ModelSpec:
    """A model's target and feature columns in the clean ticket table."""

    name: str
    target: TargetType
    label: str
    prediction: str
    categories: Sequence[str]
    numbers: Sequence[str]

    @property
    def features(self) -> list[str]:
        """The names of all input feature columns."""
        return [*self.categories, *self.numbers]

    @property
    def codes(self) -> list[str]:
        """The names of the encoded feature columns."""
        return [code_column(name) for name in self.features]

    @property
    def outputs(self) -> list[str]:
        """The names of the columns that ``predict`` adds."""
        return (
            ["breach_probability", self.prediction]
            if self.target is TargetType.BREACH
            else [self.prediction]
        )


@dataclass(frozen=True)
class TicketModel:
    """A fitted model: its categorical vocabulary, its binning and forest pipeline, and the extracted trees."""

    vocabulary: Vocabulary
    pipeline: PipelineModel
    trees: TreeEnsemble


_CALENDAR_FEATURES = ["is_weekend", "is_business_hours"]

PRIORITY_MODEL = ModelSpec(
    name="priority_model",
    target=TargetType.CLASS,
    label="priority",
    prediction="predicted_priority",
    categories=["channel", "issue_type", "sub_issue", "lang"],
    numbers=_CALENDAR_FEATURES,
)
ROUTING_MODEL = ModelSpec(
    name="routing_model",
    target=TargetType.CLASS,
    label="issue_type",
    prediction="predicted_issue_type",
    categories=["channel", "priority", "lang"],
    numbers=[*_CALENDAR_FEATURES, "first_response_time_min", "handling_time_min"],
)
CSAT_MODEL = ModelSpec(
    name="csat_model",
    target=TargetType.RATING,
    label="csat_score",
    prediction="predicted_csat",
    categories=["channel", "priority", "issue_type"],
    numbers=[
        *_CALENDAR_FEATURES,
        "first_response_time_min",
        "resolution_time_min",
        "handling_time_min",
    ],
)
SLA_MODEL = ModelSpec(
    name="sla_model",
    target=TargetType.BREACH,
    label="sla_breach",
    prediction="predicted_breach",
    categories=["channel", "priority", "issue_type"],
    numbers=[
        *_CALENDAR_FEATURES,
        "first_response_time_min",
        "handling_time_min",
        "wait_time_min",
    ],
)
TICKET_MODELS = (PRIORITY_MODEL, ROUTING_MODEL, CSAT_MODEL, SLA_MODEL)


def _distinct_names(groups: Iterable[Iterable[str]]) -> list[str]:
    return list(dict.fromkeys(name for group in groups for name in group))


def split_train_test(tickets: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Select the columns that the models need, and flag about 20% of the tickets as ``is_test``.

    The split hashes the ticket id, falling back to creation time and customer id, so it is deterministic and
    keeps all versions of a ticket in the same set.
    """
    split_key = F.coalesce("ticket_id", F.xxhash64("ticket_created_at", "customer_id"))
    return tickets.select(
        "ticket_id",
        *_distinct_names([spec.label, *spec.features] for spec in specs),
        (uniform_from_hash(F.lit(SEED), split_key) < TEST_FRACTION).alias("is_test"),
    )


def fit_numeric_bins(
    examples_df: DataFrame, specs: Sequence[ModelSpec]
) -> dict[str, str]:
    """Fit quantile bins for the numeric features of all models at once, using only the training rows."""
    return fit_quantile_bins(
        examples_df.filter(~F.col("is_test")),
        _distinct_names(spec.numbers for spec in specs),
    )


def _build_vocabulary(weighted_df: DataFrame, spec: ModelSpec) -> Vocabulary:
    """Assign codes ordered by each value's most frequent label, since MLlib breaks impurity ties by code order."""
    values_df = (
        weighted_df.unpivot(
            [spec.label, "weight"], list(spec.categories), "feature", "value"
        )
        .groupBy("feature", "value", spec.label)
        .agg(F.sum("weight").alias("weight"))
        .groupBy("feature", "value")
        .agg(F.max(F.struct("weight", spec.label))[spec.label].alias("commonest"))
    )
    return Vocabulary.of(values_df, order=["commonest"])


def _prepare_bagging_rows(weighted_df: DataFrame, rows: int, tickets: int) -> DataFrame:
    """Split high-weight rows; partition and sort by content so file layout and core count don't affect the model."""
    max_weight = math.ceil(tickets * MAX_ROW_WEIGHT_FRACTION)
    num_copies = F.ceil(F.col("weight") / max_weight).cast("int")
    return (
        weighted_df.repartition(
            math.ceil((rows + tickets / max_weight) / ROWS_PER_TASK),
            *weighted_df.columns,
        )
        .sortWithinPartitions(*weighted_df.columns)
        .withColumn(
            "weight",
            F.explode(F.array_repeat(F.col("weight") / num_copies, num_copies)),
        )
    )


def _fit_forest(
    rows: DataFrame,
    spec: ModelSpec,
    class_counts: Mapping[object, int],
    max_cardinality: int,
) -> list[Transformer]:
    """Return the fitted forest, followed for ``CLASS`` targets by a stage that maps predicted indices to labels."""
    params = FOREST_PARAMS | {"maxBins": max(2 * NUM_BINS, max_cardinality)}

    def fit_classifier(
        weighted_df: DataFrame, classes: Sequence[object]
    ) -> Transformer:
        label_index = lookup(
            spec.label, {value: float(i) for i, value in enumerate(classes)}
        )
        label = as_categorical(label_index, "label", max(len(classes), 2))
        return RandomForestClassifier(**params).fit(
            weighted_df.select("features", "weight", label)
        )

    if spec.target is TargetType.RATING:
        return [RandomForestRegressor(labelCol=spec.label, **params).fit(rows)]
    if spec.target is TargetType.BREACH:
        class_weights = {
            value: sum(class_counts.values()) / (2 * count)
            for value, count in class_counts.items()
        }
        return [
            fit_classifier(
                rows.withColumn(
                    "weight", F.col("weight") * lookup(spec.label, class_weights)
                ),
                [False, True],
            )
        ]
    labels = sorted(class_counts)
    return [
        fit_classifier(rows, labels),
        IndexToString(
            inputCol="prediction", outputCol="predicted_class", labels=labels
        ),
    ]


def train(
    examples_df: DataFrame, spec: ModelSpec, numeric_bins: Mapping[str, str]
) -> TicketModel:
    """Fit one model on the rows not flagged ``is_test``. The result includes its preprocessing and class labels."""
    bin_exprs = ", ".join(numeric_bins[name] for name in spec.numbers)
    binner = SQLTransformer(statement=f"SELECT *, {bin_exprs} FROM __THIS__")
    binned_df = binner.transform(
        examples_df.filter(~F.col("is_test")).fillna(MISSING, list(spec.categories))
    )
    group_cols = [*spec.categories, *map(code_column, spec.numbers), spec.label]
    weighted_df = checkpoint_dataframe(
        binned_df.groupBy(*group_cols).agg(row_count().alias("weight"))
    )
    class_col = F.lit("any") if spec.target is TargetType.RATING else spec.label
    class_stats = (
        weighted_df.groupBy(class_col).agg(F.sum("weight"), row_count()).collect()
    )
    if not class_stats:
        raise ValueError("There are no tickets to train on")
    class_counts = {label: count for label, count, _ in class_stats}
    num_rows = sum(n for *_, n in class_stats)

    vocabulary = _build_vocabulary(weighted_df, spec)
    max_cardinality = max(map(vocabulary.levels, spec.categories))
    encoded_df = vocabulary.encode(weighted_df, spec.categories).select(
        *spec.codes, spec.label, "weight"
    )
    bagging_df = _prepare_bagging_rows(encoded_df, num_rows, sum(class_counts.values()))
    assembler = VectorAssembler(inputCols=spec.codes, outputCol="features")
    train_df = checkpoint_dataframe(
        assembler.transform(
            ensure_min_rows(bagging_df, "weight", num_rows, max_cardinality)
        ).drop(*spec.codes)
    )
    with one_reducer_per_core(examples_df.sparkSession):
        stages = [
            binner,
            assembler,
            *_fit_forest(train_df, spec, class_counts, max_cardinality),
        ]
    # MLlib exposes a forest's nodes only through the saved model.
    with scratch_folder(examples_df.sparkSession) as model_dir:
        stages[FOREST_STAGE_INDEX].save(model_dir)
        return TicketModel(
            vocabulary,
            PipelineModel(stages),
            TreeEnsemble.read(examples_df.sparkSession, model_dir),
        )


def _output_columns(codes: Column, spec: ModelSpec, model: TicketModel) -> list[Column]:
    if spec.target is TargetType.RATING:
        exprs = [clip(model.trees.mean(codes), 1.0, 5.0)]
    elif spec.target is TargetType.BREACH:
        votes = model.trees.class_votes(codes)
        probability = votes[1] / (votes[0] + votes[1])
        exprs = [probability, probability > 0.5]
    else:
        votes = model.trees.class_votes(codes)
        labels = F.lit(model.pipeline.stages[-1].getLabels())
        exprs = [
            F.element_at(
                labels, F.array_position(votes, F.array_max(votes)).cast("int")
            )
        ]
    return alias_columns(dict(zip(spec.outputs, exprs)))


def predict_all(
    tickets: DataFrame, specs: Sequence[ModelSpec], models: Mapping[str, TicketModel]
) -> DataFrame:
    """Add the ``outputs`` of several models, keyed by name, to clean tickets. The models share one Python worker."""
    encoded_df, output_cols = tickets, []
    for spec in specs:
        model = models[spec.name]
        codes_col = f"_{spec.name}_codes"
        binned_df = model.pipeline.stages[0].transform(
            model.vocabulary.encode(encoded_df, spec.categories)
        )
        encoded_df = binned_df.select(
            *encoded_df.columns,
            F.array(*[F.col(name).cast("int") for name in spec.codes]).alias(codes_col),
        )
        output_cols += _output_columns(F.col(codes_col), spec, model)
    return encoded_df.select(*tickets.columns, *output_cols)


def predict(tickets: DataFrame, spec: ModelSpec, model: TicketModel) -> DataFrame:
    """Add the model's ``outputs`` to clean tickets."""
    return predict_all(tickets, [spec], {spec.name: model})


def with_null_predictions(tickets: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add the model's ``outputs`` as typed null columns."""
    dtypes = {
        "breach_probability": "double",
        spec.prediction: dict(tickets.dtypes)[spec.label],
    }
    return tickets.withColumns(
        {name: F.lit(None).cast(dtypes[name]) for name in spec.outputs}
    )


def held_out_scores(predictions_df: DataFrame, spec: ModelSpec) -> Scores:
    """Evaluate the predictions on the rows flagged ``is_test``. Training rows contribute only to row counts."""
    predicted = F.when(F.col("is_test"), F.col(spec.prediction)).otherwise(
        F.col(spec.label)
    )
    eval_df = predictions_df.select(
        F.col(spec.label).alias("actual"), predicted.alias("predicted"), "is_test"
    )
    if spec.target is TargetType.RATING:
        return regression_scores(eval_df)
    return class_scores(
        eval_df, positive_class="true" if spec.target is TargetType.BREACH else None
    )
