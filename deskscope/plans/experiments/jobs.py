"""Experiment tracking jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.functions.numeric import zero_if_null
from deskscope.operators import experiments
from deskscope.plans.experiments.merging import EXPERIMENTS, merge_changes
from deskscope.session import checkpoint_dataframe
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table

logger = logging.getLogger(__name__)


def _read_registry_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "experiments"), read_table(
        spark, data_dir, "experiment_metrics"
    )


def experiment_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged metric for every registered experiment."""
    return experiments.metric_summary(*_read_registry_and_log(spark, data_dir))


def experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all experiments on their latest metric values and flag the best experiment per metric."""
    return experiments.compare_experiments(*_read_registry_and_log(spark, data_dir))


def compare_chosen_experiments(
    spark: SparkSession,
    data_dir: str,
    experiment_ids: Sequence[int] | None = None,
    metrics: Sequence[str] | str | None = None,
) -> DataFrame:
    """Compare the selected experiments and metrics, defaulting to A/B-tested experiments and all logged metrics.

    Unknown IDs and metric names are ignored. Logs a warning and returns no rows if fewer than two experiments match.
    """
    registry, metric_log = _read_registry_and_log(spark, data_dir)
    if experiment_ids is None:
        ab_test_ids = (
            read_table(spark, data_dir, "ab_tickets").select("experiment_id").distinct()
        )
        selected_experiments = checkpoint_dataframe(
            registry.join(ab_test_ids, "experiment_id", "left_semi")
        )
    else:
        selected_experiments = registry.filter(
            F.col("experiment_id").isin(list(experiment_ids))
        )
    if (experiment_count := selected_experiments.count()) < 2:
        logger.warning(
            "A comparison needs at least two known experiments, and %d were chosen",
            experiment_count,
        )
        selected_experiments = selected_experiments.filter(F.lit(False))
    if metrics is not None:
        metric_log = metric_log.filter(
            F.col("metric_name").isin(experiments.ensure_list(metrics))
        )
    return experiments.compare_on_all_metrics(selected_experiments, metric_log)


def experiment_registry_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the log of status changes, parameter updates, notes and deletions to the stored registry.

    Rejected changes are written to a separate table with their rejection reason.
    """
    registry, changes = (
        read_table(spark, data_dir, table)
        for table in ("experiments", "experiment_changes")
    )
    merged = merge_changes(registry, changes, Store(spark, output_dir)).read(
        EXPERIMENTS
    )
    return merged.select(
        "experiment_id",
        "experiment_name",
        "status",
        "params",
        "notes",
        "created_at",
        "updated_at",
        "changes_applied",
    )


def experiment_best_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best completed experiment per tag and metric, for both higher-is-better and lower-is-better goals."""
    return experiments.best_by_tag(*_read_registry_and_log(spark, data_dir))


def experiment_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each experiment with its parameters, notes and metric history as JSON, and return their counts."""
    registry, metric_log = _read_registry_and_log(spark, data_dir)
    with Store(spark, output_dir).publishing("experiment_export") as version:
        version.write_json(
            "experiments", experiments.build_experiment_records(registry, metric_log)
        )
        version.write_json(
            "metric_history",
            experiments.filter_registered_entries(registry, metric_log),
        )
    return version.read("experiments").select(
        "experiment_id",
        "experiment_name",
        "status",
        zero_if_null(F.array_size(F.json_object_keys(F.to_json("params")))).alias(
            "parameter_count"
        ),
        zero_if_null(F.array_size("notes")).alias("note_count"),
        "metric_count",
        "entry_count",
    )


def experiment_listing(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] | str | None = ("routing", "csat"),
    status: str | None = "completed",
    limit: int | None = 100,
) -> DataFrame:
    """List the most recently updated matching experiments. Pass ``None`` to disable a filter or the limit."""
    listing = experiments.list_experiments(
        read_table(spark, data_dir, "experiments"), tags, status, limit
    )
    return listing.select(
        "experiment_id", "list_place", "experiment_name", "tags", "updated_at"
    )
