"""Reports over the experiment registry and its append-only metric log.

Reports aggregate the log per experiment before joining the registry, so high-volume experiments cause no join skew.
"Latest" always means last appended, by ``entry_id``, because ``logged_at`` is caller-supplied and may be wrong.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count, has_distinct_values
from deskscope.functions.clock import EPOCH, timestamp_ntz_literal
from deskscope.functions.labels import trend_direction, lookup
from deskscope.functions.numeric import is_finite
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.ordering import with_row_index
from deskscope.operators.core.reshape import explode_rows, top_n_rows
from deskscope.session import checkpoint_dataframe

# Multiplying a metric by its goal's sign makes higher values better.
GOAL_SIGNS = {"maximize": 1, "minimize": -1}

METRIC_GOALS = {
    "accuracy": "maximize",
    "avg_csat": "maximize",
    "f1": "maximize",
    "loss": "minimize",
    "mae": "minimize",
    "resolution_min": "minimize",
    "sla_breach_rate": "minimize",
}


def ensure_list(names: Sequence[str] | str) -> list[str]:
    """Return the names as a list, wrapping a single string."""
    return [names] if isinstance(names, str) else list(names)


def _aggregate_metrics(log_df: DataFrame) -> DataFrame:
    value = F.col("metric_value")
    return (
        log_df.filter(is_finite(value))
        .groupBy("experiment_id", "metric_name")
        .agg(
            row_count().alias("entries"),
            F.avg(value).alias("mean_value"),
            F.when(has_distinct_values(value), F.stddev_pop(value))
            .otherwise(0.0)
            .alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min_by(value, "entry_id").alias("earliest_value"),
            F.max_by(value, "entry_id").alias("latest_value"),
        )
    )


def metric_summary(registry_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return summary statistics, earliest and latest values, and trend per registered experiment and metric."""
    summary_df = _aggregate_metrics(log_df).join(
        registry_df, "experiment_id", "left_semi"
    )
    return summary_df.withColumn(
        "trend", trend_direction(F.col("latest_value") - F.col("earliest_value"))
    )


def compare_experiments(
    registry_df: DataFrame, log_df: DataFrame, goals: Mapping[str, str] = METRIC_GOALS
) -> DataFrame:
    """Return each registered experiment's latest metric values; ``best_in`` lists the metrics where it ranks first."""

    def get_latest_value(metric: str) -> Column:
        return F.max_by(
            "metric_value", F.when(F.col("metric_name") == metric, F.col("entry_id"))
        ).alias(metric)

    def get_best_id(metric: str) -> Column:
        sort_key = -GOAL_SIGNS[goals[metric]] * F.col(metric)
        return F.min(F.when(sort_key.isNotNull(), F.struct(sort_key, "experiment_id")))[
            "experiment_id"
        ].alias(metric)

    latest_df = (
        log_df.filter(is_finite("metric_value"))
        .groupBy("experiment_id")
        .agg(*[get_latest_value(name) for name in goals])
    )
    comparison_df = checkpoint_dataframe(
        registry_df.select("experiment_id", "experiment_name", "status").join(
            latest_df, "experiment_id", "left"
        )
    )
    best_metrics = [
        F.when(F.col("winners")[name] == F.col("experiment_id"), name)
        for name in sorted(goals)
    ]
    return (
        comparison_df.withColumn(
            "winners",
            comparison_df.agg(
                F.struct(*[get_best_id(name) for name in goals])
            ).scalar(),
        )
        .withColumn("best_in", F.concat_ws(",", *best_metrics))
        .drop("winners")
    )


def compare_on_all_metrics(
    experiments_df: DataFrame,
    log_df: DataFrame,
    goals: Mapping[str, str] = METRIC_GOALS,
) -> DataFrame:
    """Return the latest value per given experiment and logged metric, with that metric's best experiment and value.

    Metrics without a goal are maximized, and ties are broken by the smallest id.
    """
    latest_df = checkpoint_dataframe(
        _aggregate_metrics(log_df)
        .join(experiments_df, "experiment_id")
        .select(
            "experiment_id",
            "metric_name",
            "experiment_name",
            "status",
            "tags",
            "latest_value",
        )
    )
    sign = lookup(
        "metric_name",
        {name: GOAL_SIGNS[goal] for name, goal in goals.items()},
        GOAL_SIGNS["maximize"],
    )
    best_entry = F.min(
        F.struct(-sign * F.col("latest_value"), "experiment_id", "latest_value")
    )
    best_df = latest_df.groupBy("metric_name").agg(
        row_count().alias("candidates"),
        best_entry["experiment_id"].alias("best_experiment_id"),
        best_entry["latest_value"].alias("best_value"),
    )
    return broadcast_or_salted_join(
        latest_df, best_df, ["metric_name"], spread_by=["experiment_id"]
    )


def best_by_tag(registry_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the best completed experiment per tag, metric and goal. A null tag means no tag filter.

    Ties are broken by the most recent update, then by the smallest id.
    """
    tags = F.coalesce("tags", F.array().cast("array<string>"))
    candidates_df = (
        registry_df.filter(F.col("status") == "completed")
        .join(_aggregate_metrics(log_df), "experiment_id")
        .withColumn(
            "tag",
            F.explode(
                F.array_distinct(F.array_append(tags, F.lit(None).cast("string")))
            ),
        )
    )
    entry = F.struct(
        "experiment_id", "experiment_name", F.col("latest_value").alias("best_value")
    )
    tie_breakers = ["updated_at", F.bitwise_not("experiment_id")]
    best_df = candidates_df.groupBy("tag", "metric_name").agg(
        row_count().alias("candidates"),
        *[
            F.max_by(
                entry, F.struct(sign * F.col("latest_value"), *tie_breakers)
            ).alias(goal)
            for goal, sign in GOAL_SIGNS.items()
        ],
    )
    per_goal_df = best_df.select(
        "*",
        explode_rows({"goal": F.lit(goal), "best": F.col(goal)} for goal in GOAL_SIGNS),
    )
    return per_goal_df.select("tag", "metric_name", "goal", "candidates", "best.*")


def build_experiment_records(registry_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add metric and log entry counts to the registry, and parse ``params`` as JSON, preserving value types.

    ``params`` is null if the JSON is malformed; ``params_text`` holds the raw string.
    """
    log_counts_df = (
        log_df.groupBy("experiment_id", "metric_name")
        .count()
        .groupBy("experiment_id")
        .agg(row_count().alias("metric_count"), F.sum("count").alias("entry_count"))
    )
    records_df = registry_df.withColumns(
        {"params": F.try_parse_json("params"), "params_text": F.col("params")}
    )
    return records_df.join(log_counts_df, "experiment_id", "left").fillna(
        0, ["metric_count", "entry_count"]
    )


def filter_registered_entries(registry_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the log entries whose experiment is in the registry."""
    return broadcast_or_salted_join(
        log_df,
        registry_df.select("experiment_id"),
        ["experiment_id"],
        spread_by=["entry_id"],
    )


def list_experiments(
    registry_df: DataFrame,
    tags: Sequence[str] | str | None = None,
    status: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """List experiments matching the status and any of the tags, ranked in ``list_place`` by most recent update."""
    filtered_df = registry_df
    if status is not None:
        filtered_df = filtered_df.filter(F.col("status") == status)
    if tags:
        filtered_df = filtered_df.filter(
            F.arrays_overlap("tags", F.lit(ensure_list(tags)))
        )
    age = timestamp_ntz_literal(EPOCH) - F.col("updated_at")
    if limit is not None:
        return top_n_rows(filtered_df, [age, "experiment_id"], limit, "list_place")
    indexed_df = with_row_index(
        filtered_df.withColumn("age", age), [], ["age", "experiment_id"], "list_place"
    )
    return indexed_df.withColumn(
        "list_place", (F.col("list_place") + 1).cast("int")
    ).drop("age")
