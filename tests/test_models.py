"""Tests for the ticket models: test-set performance against baselines, reported metrics and persistence."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from deskscope.functions.numeric import clip
from deskscope.operators.learning import forests
from deskscope.operators.learning.forests import (
    CSAT_MODEL,
    PRIORITY_MODEL,
    ROUTING_MODEL,
    SLA_MODEL,
    TICKET_MODELS,
    TargetType,
)
from deskscope.operators.tickets.cleaning import PRIORITIES
from deskscope.plans.definitions import load_sql_definition
from deskscope.plans.etl.jobs import etl_publish_tables
from deskscope.plans.inputs import read_clean_tickets
from deskscope.plans.models import jobs
from deskscope.plans.models.saved import load_model
from deskscope.sources.files import MissingInputError
from deskscope.sources.store import Store
from tests import textbook
from tests.awkward_tables import awkward_rows
from tests.support import (
    add_table_file,
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    query_tables,
    collect_rows,
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Store:
    return Store(spark, tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def report(spark, sample_dir, store) -> dict[tuple[str, str, str], float]:
    """Train all models on the sample tickets and return their evaluation metrics."""
    etl_publish_tables(spark, sample_dir, store.root)
    rows = collect_by_key(
        jobs.train_all_models(spark, sample_dir, store.root),
        "model_name",
        "class_label",
        "metric_name",
    )
    return {key: row["metric_value"] for key, row in rows.items()}


@pytest.fixture(scope="module")
def predictions(spark, sample_dir, store, report) -> pd.DataFrame:
    """Return the reloaded models' predictions for every sample ticket."""
    tickets_df = forests.split_train_test(
        read_clean_tickets(spark, sample_dir), TICKET_MODELS
    )
    for spec in TICKET_MODELS:
        tickets_df = forests.predict(tickets_df, spec, load_model(store, spec))
    return tickets_df.toArrow().to_pandas()


def _baseline_predictions(
    predictions: pd.DataFrame, label: str, groups: pd.Series, agg_func
) -> pd.Series:
    """Predict each row's label by aggregating the training labels in its group."""
    return groups.map(
        predictions[label][~predictions.is_test].groupby(groups).agg(agg_func)
    )


def test_split_holds_out_20_percent_without_ticket_leakage(predictions):
    assert 0.18 < predictions.is_test.mean() < 0.22
    assert predictions.groupby("ticket_id").is_test.nunique().max() == 1


@pytest.mark.parametrize(
    "spec", [PRIORITY_MODEL, ROUTING_MODEL], ids=lambda spec: spec.name
)
def test_classifier_accuracy_meets_single_feature_baseline(predictions, spec):
    groups = (
        predictions.issue_type
        if spec is PRIORITY_MODEL
        else textbook.quartiles(predictions.handling_time_min)
    )
    baseline = _baseline_predictions(
        predictions, spec.label, groups, lambda labels: labels.mode()[0]
    )
    accuracy, baseline_accuracy = (
        (predicted == predictions[spec.label])[predictions.is_test].mean()
        for predicted in (predictions[spec.prediction], baseline)
    )
    assert accuracy >= baseline_accuracy - 0.03


def test_csat_model_mse_meets_single_feature_baseline(predictions):
    baseline = _baseline_predictions(
        predictions,
        "csat_score",
        textbook.quartiles(predictions.resolution_time_min),
        "mean",
    )
    mse, baseline_mse = (
        ((predicted - predictions.csat_score) ** 2)[predictions.is_test].mean()
        for predicted in (predictions.predicted_csat, baseline)
    )
    assert mse <= 1.05 * baseline_mse


def test_sla_model_macro_recall_meets_wait_time_baseline(predictions):
    baseline = predictions.wait_time_min > predictions.wait_time_min.median()
    macro_recall, baseline_macro_recall = (
        (predicted == predictions.sla_breach)[predictions.is_test]
        .groupby(predictions.sla_breach)
        .mean()
        .mean()
        for predicted in (predictions.predicted_breach, baseline)
    )
    assert macro_recall >= baseline_macro_recall - 0.03


def test_reported_metrics_match_reloaded_models(report, predictions):
    test_set = predictions[predictions.is_test]
    expected = {}
    for spec in TICKET_MODELS:
        actual = test_set[spec.label]
        predicted = test_set[spec.prediction]
        metrics = {"all": {"total_rows": len(predictions), "test_rows": len(test_set)}}
        if spec is CSAT_MODEL:
            errors = actual - predicted
            metrics["all"] |= {
                "mae": errors.abs().mean(),
                "r2": 1 - (errors**2).mean() / actual.var(ddof=0),
            }
        else:
            weighted_f1 = 0
            for label in predictions[spec.label].unique():
                true_positives = ((actual == label) & (predicted == label)).sum()
                support = (actual == label).sum()
                precision = true_positives / max((predicted == label).sum(), 1)
                recall = true_positives / support
                f1 = (
                    2 * precision * recall / (precision + recall)
                    if true_positives
                    else 0
                )
                class_label = str(label).lower() if spec is SLA_MODEL else label
                metrics[class_label] = {
                    "precision": precision,
                    "recall": recall,
                    "f1": f1,
                    "support": support,
                }
                weighted_f1 += f1 * support / len(test_set)
            overall_f1 = metrics["true"]["f1"] if spec is SLA_MODEL else weighted_f1
            metrics["all"] |= {
                "accuracy": (actual == predicted).mean(),
                "f1": overall_f1,
            }
        expected |= {
            (spec.name, label, name): value
            for label in metrics
            for name, value in metrics[label].items()
        }
    assert report == pytest.approx(expected)


def test_backlog_scoring_uses_single_scan_without_shuffle(
    spark, awkward_dir, store, report
):
    plan = get_query_plan(jobs.score_open_tickets(spark, awkward_dir, store.root))
    assert plan.count("helpdesk_tickets") == 1 and not re.findall(
        r"\bExchange|ExistingRDD", plan
    )


def test_backlog_scoring_runs_all_models_in_one_arrow_eval_node(
    spark, awkward_dir, store, report
):
    plan = get_query_plan(jobs.score_open_tickets(spark, awkward_dir, store.root))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and plan.count(
        "leaf_sums("
    ) == len(TICKET_MODELS)
    assert "UDF(" not in plan


@pytest.mark.parametrize("spec", TICKET_MODELS, ids=lambda spec: spec.name)
def test_predictions_match_saved_pipeline_exactly(
    spark, filled_dir, store, report, spec
):
    model = load_model(store, spec)
    predictions_df = forests.predict(read_clean_tickets(spark, filled_dir), spec, model)
    comparison_df = model.pipeline.transform(
        model.vocabulary.encode(predictions_df, spec.categories)
    )
    pipeline_outputs = {
        TargetType.CLASS: F.col("predicted_class"),
        TargetType.RATING: clip("prediction", 1.0, 5.0),
        TargetType.BREACH: vector_to_array(F.col("probability"))[1],
    }
    actual, expected = (
        comparison_df.select(spec.outputs[0], pipeline_outputs[spec.target])
        .toArrow()
        .to_pydict()
        .values()
    )
    assert actual and actual == expected


def test_priority_model_handles_high_cardinality_sub_issues(
    spark, tmp_path, small_forests, monkeypatch, as_if_large
):
    monkeypatch.setitem(forests.FOREST_PARAMS, "featureSubsetStrategy", "all")
    tickets = [
        {"ticket_id": i, "sub_issue": f"topic {i % 200}", "priority": PRIORITIES[i % 4]}
        for i in range(4000)
    ]
    data_dir = add_table_file(tmp_path, "helpdesk_tickets", tickets)
    store = Store(spark, tmp_path / "output")
    scored_rows = collect_rows(jobs.train_priority_model(spark, data_dir, store.root))
    assert len(scored_rows) == 4000 and all(
        row["predicted_priority"] == row["priority"] for row in scored_rows
    )
    assert load_model(store, PRIORITY_MODEL).vocabulary.sizes["sub_issue"] == 200


def test_saved_models_score_unseen_and_null_values_without_retraining(
    spark, awkward_dir, store, report
):
    version_dirs = [store.current(spec.name).folder for spec in TICKET_MODELS]
    scored = (
        jobs.score_open_tickets(spark, awkward_dir, store.root).toArrow().to_pandas()
    )
    tickets = query_tables(awkward_dir, load_sql_definition("etl_clean_tickets"))
    assert [store.current(spec.name).folder for spec in TICKET_MODELS] == version_dirs
    assert len(scored) == sum(
        ticket["status"] in ("Open", "Pending") for ticket in tickets
    )
    assert (
        scored.drop(columns=["ticket_id", "ticket_created_at"]).notna().all(axis=None)
    )
    assert scored.predicted_csat.between(1, 5).all()
    assert np.array_equal(scored.predicted_breach, scored.breach_probability > 0.5)


def test_forest_training_uses_one_reduce_task_per_core(
    spark, tmp_path, small_forests, monkeypatch
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    monkeypatch.setattr(forests, "ROWS_PER_TASK", 10)
    tickets = [
        {"ticket_id": i, "sub_issue": f"topic {i % 8}", "priority": PRIORITIES[i % 4]}
        for i in range(40 * sc.defaultParallelism)
    ]
    data_dir = add_table_file(tmp_path, "helpdesk_tickets", tickets)
    original_fit = forests._fit_forest

    def fit_in_job_group(*args):
        sc.setLocalProperty("spark.jobGroup.id", "forest")
        try:
            return original_fit(*args)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    monkeypatch.setattr(forests, "_fit_forest", fit_in_job_group)
    jobs.train_priority_model(spark, data_dir)
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("forest")))
    num_map_tasks, num_reduce_tasks = (
        tracker.getStageInfo(stage).numTasks for stage in sorted(last_job.stageIds)
    )
    assert num_map_tasks > num_reduce_tasks == sc.defaultParallelism
    assert not sc.getConf().contains("spark.default.parallelism")


def test_training_cleans_up_temporary_files(
    spark, awkward_dir, tmp_path, small_forests
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/deskscope-*"))
    assert collect_rows(jobs.train_sla_model(spark, awkward_dir, str(tmp_path)))
    assert set(checkpoint_dir.glob("*/deskscope-*")) == paths_before


def test_training_is_independent_of_row_order_and_file_layout(
    spark, awkward_dir, tmp_path, small_forests
):
    tickets = awkward_rows("helpdesk_tickets")[::-1]
    for batch in (tickets[:100], tickets[100:]):
        add_table_file(tmp_path, "helpdesk_tickets", batch)
    assert_same_rows(
        *[
            collect_rows(jobs.train_sla_model(spark, data_dir))
            for data_dir in (awkward_dir, str(tmp_path))
        ]
    )


@pytest.mark.parametrize(
    ("job", "column", "value"),
    [
        (jobs.train_priority_model, "predicted_priority", "Medium"),
        (jobs.train_routing_model, "predicted_issue_type", "Other"),
        (jobs.train_csat_model, "predicted_csat", 3.0),
        (jobs.train_sla_model, "predicted_breach", False),
    ],
)
def test_training_on_id_only_tickets_yields_constant_model(
    spark, tmp_path, empty_dir, small_forests, job, column, value
):
    data_dir = add_table_file(
        tmp_path, "helpdesk_tickets", [{"ticket_id": i} for i in range(30)]
    )
    result_df = job(spark, data_dir)
    empty_result_df = job(spark, empty_dir)
    assert [row[column] for row in collect_rows(result_df)] == [value] * 30
    assert (
        collect_rows(empty_result_df) == []
        and empty_result_df.dtypes == result_df.dtypes
    )


def test_training_requires_non_empty_published_table(spark, empty_dir, tmp_path):
    with pytest.raises(MissingInputError, match="processed"):
        jobs.train_all_models(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="no tickets"):
        jobs.train_all_models(spark, empty_dir)
