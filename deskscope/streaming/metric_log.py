"""Exactly-once ingestion of experiment metrics into the append-only metric log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.sources.store import Store
from deskscope.streaming.sinks import create_checkpointed_writer

METRIC_LOG = "metric_log"
REJECTED_ENTRIES = "rejected_metric_entries"

_SCHEMAS = {
    METRIC_LOG: """entry_id bigint, experiment_id bigint, experiment_name string, metric_name string,
        metric_value double, step int, logged_at timestamp_ntz""",
    REJECTED_ENTRIES: "entry_id bigint, experiment_id bigint, metric_name string, logged_at timestamp_ntz",
}


def _entries_folder(store: Store, name: str) -> str:
    return f"{store.folder(name)}/entries"


def append_metrics(
    entries_df: DataFrame,
    registry_df: DataFrame,
    store: Store,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start two queries that append entries of registered experiments to the log and the rest to a rejects report."""
    lookup_df = registry_df.select(
        "experiment_id", "experiment_name", F.lit(True).alias("is_registered")
    )
    joined_df = broadcast_or_salted_join(
        entries_df, lookup_df, ["experiment_id"], spread_by=["entry_id"], how="left"
    )
    outputs = {
        METRIC_LOG: joined_df.filter("is_registered").drop("is_registered"),
        REJECTED_ENTRIES: joined_df.filter(F.col("is_registered").isNull()).select(
            "entry_id", "experiment_id", "metric_name", "logged_at"
        ),
    }
    return [
        create_checkpointed_writer(df, store, name, every)
        .format("parquet")
        .start(_entries_folder(store, name))
        for name, df in outputs.items()
    ]


def read_entries(store: Store, name: str = METRIC_LOG) -> DataFrame:
    """Read committed rows from the metric log, or from the rejects report if ``name`` is ``REJECTED_ENTRIES``."""
    return store.spark.read.schema(_SCHEMAS[name]).parquet(_entries_folder(store, name))
