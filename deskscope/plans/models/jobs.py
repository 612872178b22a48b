"""Training and backlog scoring jobs for the four ticket models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.operators.learning import forests
from deskscope.operators.learning.forests import TICKET_MODELS, ModelSpec
from deskscope.plans.etl.processed import open_processed_store
from deskscope.plans.inputs import read_clean_tickets
from deskscope.plans.models import saved
from deskscope.session import checkpoint_dataframe, run_concurrently, create_literal_df
from deskscope.sources.store import Store

OPEN_STATUSES = ["Open", "Pending"]


def train_all_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the four models on the clean table in ``output_dir``, save them and return their test set metrics.

    Without an ``output_dir`` there is no published table to read, so the ETL runs first.
    """
    store = open_processed_store(spark, data_dir, output_dir)
    saved.train_from_published(store)
    metric_rows = [
        {
            "model_name": spec.name,
            "class_label": label,
            "metric_name": metric,
            "metric_value": float(value),
        }
        for spec in TICKET_MODELS
        for label, metrics in saved.load_scores(store, spec).items()
        for metric, value in metrics.items()
    ]
    return create_literal_df(
        spark,
        metric_rows,
        "model_name string, class_label string, metric_name string, metric_value double",
    )


def _train_and_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: ModelSpec,
    shown: str,
) -> DataFrame:
    """Train and save one model, and return predictions for all tickets along with the feature column ``shown``."""
    with saved.stored_examples(read_clean_tickets(spark, data_dir), [spec]) as examples:
        if examples.isEmpty():
            predictions = checkpoint_dataframe(
                forests.with_null_predictions(examples, spec)
            )
        else:
            model = forests.train(
                examples, spec, forests.fit_numeric_bins(examples, [spec])
            )
            predictions = checkpoint_dataframe(forests.predict(examples, spec, model))
            saved.save_model(Store(spark, output_dir), spec, model, predictions)
    return predictions.select("ticket_id", shown, spec.label, "is_test", *spec.outputs)


def train_priority_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict priority from the features available at ticket creation."""
    return _train_and_predict(
        spark, data_dir, output_dir, forests.PRIORITY_MODEL, shown="issue_type"
    )


def train_routing_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict a ticket's issue type for routing."""
    return _train_and_predict(
        spark, data_dir, output_dir, forests.ROUTING_MODEL, shown="handling_time_min"
    )


def train_csat_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict a ticket's CSAT score from its categorical and duration features."""
    return _train_and_predict(
        spark, data_dir, output_dir, forests.CSAT_MODEL, shown="resolution_time_min"
    )


def train_sla_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict SLA breaches, using balanced class weights because breaches are rare."""
    return _train_and_predict(
        spark, data_dir, output_dir, forests.SLA_MODEL, shown="wait_time_min"
    )


def score_open_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score open and pending tickets with the four saved models, first training any that are missing."""
    store = Store(spark, output_dir)
    tickets = read_clean_tickets(spark, data_dir)
    if missing_specs := [
        spec for spec in TICKET_MODELS if store.find(spec.name) is None
    ]:
        saved.train_and_save(tickets, missing_specs, store)
    models = run_concurrently(
        spark,
        {spec.name: partial(saved.load_model, store, spec) for spec in TICKET_MODELS},
    )
    passthrough_columns = ["ticket_id", "ticket_created_at", "status"]
    feature_columns = sorted({name for spec in TICKET_MODELS for name in spec.features})
    backlog = tickets.filter(F.col("status").isin(OPEN_STATUSES)).select(
        *passthrough_columns, *feature_columns
    )
    return forests.predict_all(backlog, TICKET_MODELS, models).drop(*feature_columns)
