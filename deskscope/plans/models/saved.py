"""Model training and persistence. Each model is saved with its category encodings and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.operators.learning import evaluation, forests
from deskscope.operators.learning.features import Vocabulary
from deskscope.operators.learning.forests import (
    FOREST_STAGE_INDEX,
    TICKET_MODELS,
    ModelSpec,
    TicketModel,
)
from deskscope.operators.learning.voting import TreeEnsemble
from deskscope.plans.etl.processed import CLEAN_TABLE, PROCESSED
from deskscope.session import run_concurrently, one_reducer_per_core, ensure_parallelism
from deskscope.sources.files import HadoopFileSystem, scratch_folder
from deskscope.sources.store import Store

logger = logging.getLogger(__name__)

_MODEL_FOLDER = "model"
_CODES_TABLE = "category_codes"


@contextmanager
def stored_examples(
    tickets: DataFrame, specs: Sequence[ModelSpec]
) -> Iterator[DataFrame]:
    """Materialize the model input columns as temporary Parquet files for the duration of the ``with`` block.

    Feature preparation, training and evaluation scan the data repeatedly, and Parquet allows column pruning on each scan.
    """
    examples = ensure_parallelism(forests.split_train_test(tickets, specs))
    with scratch_folder(tickets.sparkSession) as temp_dir:
        examples.write.parquet(temp_dir)
        yield tickets.sparkSession.read.schema(examples.schema).parquet(temp_dir)


def save_model(
    store: Store,
    spec: ModelSpec,
    model: TicketModel,
    predictions: DataFrame,
    built_from: str | None = None,
) -> None:
    """Save a model with the test set metrics computed from ``predictions``, replacing the previous version."""
    with store.publishing(spec.name) as version:
        tasks = {
            "files": partial(model.pipeline.save, version.path(_MODEL_FOLDER)),
            "codes": partial(version.write, _CODES_TABLE, model.vocabulary.codes),
            "scores": partial(forests.held_out_scores, predictions, spec),
        }
        version.notes.update(
            scores=run_concurrently(store.spark, tasks)["scores"], built_from=built_from
        )


def train_and_save(
    tickets: DataFrame,
    specs: Sequence[ModelSpec],
    store: Store,
    built_from: str | None = None,
) -> None:
    """Train, evaluate and save the models concurrently."""

    def build_model(
        examples: DataFrame, spec: ModelSpec, numeric_bins: dict[str, str]
    ) -> None:
        model = forests.train(examples, spec, numeric_bins)
        test_predictions = forests.predict(examples.filter("is_test"), spec, model)
        predictions = test_predictions.unionByName(
            examples.filter("NOT is_test"), allowMissingColumns=True
        )
        save_model(store, spec, model, predictions, built_from)

    with stored_examples(tickets, specs) as examples, one_reducer_per_core(store.spark):
        numeric_bins = forests.fit_numeric_bins(examples, specs)
        run_concurrently(
            store.spark,
            {
                spec.name: partial(build_model, examples, spec, numeric_bins)
                for spec in specs
            },
        )


def train_from_published(
    store: Store, specs: Sequence[ModelSpec] = TICKET_MODELS
) -> None:
    """Train the models on the store's clean table, which must already be published."""
    processed_version = store.current(PROCESSED)
    tickets = processed_version.read(CLEAN_TABLE)
    has_targets = F.col("priority").isNotNull() & F.col("csat_score").isNotNull()
    logger.info(
        "Dropping %d rows without a priority or a rating",
        tickets.filter(~has_targets).count(),
    )
    train_and_save(
        tickets.filter(has_targets), specs, store, built_from=processed_version.folder
    )


def load_model(store: Store, spec: ModelSpec) -> TicketModel:
    """Load the current version of a saved model."""
    version = store.current(spec.name)
    model_dir = version.path(_MODEL_FOLDER)
    [forest_stage] = [
        name
        for name in HadoopFileSystem(store.spark).children(f"{model_dir}/stages")
        if name.startswith(f"{FOREST_STAGE_INDEX}_")
    ]
    loaders = {
        "vocabulary": partial(Vocabulary, version.read(_CODES_TABLE)),
        "pipeline": partial(PipelineModel.load, model_dir),
        "trees": partial(
            TreeEnsemble.read, store.spark, f"{model_dir}/stages/{forest_stage}"
        ),
    }
    return TicketModel(**run_concurrently(store.spark, loaders))


def load_scores(store: Store, spec: ModelSpec) -> evaluation.Scores:
    """Load the test set metrics saved with a model."""
    return store.current(spec.name).notes["scores"]
