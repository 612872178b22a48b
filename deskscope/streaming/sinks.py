"""Checkpointed streaming sinks that tolerate restarts and replayed micro-batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deskscope.operators.core.joins import null_safe_join
from deskscope.operators.core.reshape import union_all
from deskscope.operators.tickets.summaries import TOTALS, SummarySpec
from deskscope.operators.tickets.warehouse import clean_landed_tickets
from deskscope.sources.store import Store, Version

# Number of its own versions a running query retains, so in-flight readers of older versions can finish.
VERSIONS_KEPT = 10

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def create_checkpointed_writer(
    stream_df: DataFrame, store: Store, name: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer with its checkpoint location next to its output.

    With a trigger interval ``every`` (e.g. "1 minute") it runs until stopped; otherwise it stops once caught up.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.folder(name)}/progress"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def _upsert_totals(
    existing_df: DataFrame, changed: DataFrame, spec: SummarySpec
) -> DataFrame:
    return null_safe_join(
        existing_df, changed.hint("merge"), spec.grain, "left_anti"
    ).unionByName(changed)


def _overwrite_summary(
    changed: DataFrame,
    spec: SummarySpec,
    prev_version: Version | None,
    version: Version,
) -> None:
    version.write(
        TOTALS,
        (
            _upsert_totals(prev_version.read(TOTALS), changed, spec)
            if prev_version
            else changed
        ),
    )
    version.write(spec.name, spec.finish(version.read(TOTALS)))


def _overwrite_changed_days(
    changed: DataFrame,
    spec: SummarySpec,
    prev_version: Version | None,
    version: Version,
) -> None:
    day_col = F.col(spec.day).cast("string")
    changed_days = [row[0] for row in changed.select(day_col).distinct().collect()]
    totals = (
        _upsert_totals(prev_version.read_parts(TOTALS, changed_days), changed, spec)
        if prev_version
        else changed
    )
    # Stateful micro-batches run without AQE, so repartition to stop every task from writing to every day partition.
    version.write_parts(
        TOTALS, totals.repartitionByRange(spec.day, *spec.grain), spec.day, prev_version
    )
    updated_df = spec.finish(version.read_parts(TOTALS, changed_days))
    unchanged_dfs = (
        [prev_version.read(spec.name).filter(~day_col.isin(changed_days))]
        if prev_version
        else []
    )
    # Shuffle only the final rows into one file. coalesce(1) would run the last joins and aggregations in a single task.
    version.write(spec.name, union_all([*unchanged_dfs, updated_df]).repartition(1))


def upsert_totals(changed: DataFrame, spec: SummarySpec, store: Store) -> None:
    """Upsert the changed rows into the stored totals and publish the recomputed summary.

    The changed rows contain running totals rather than deltas, so replaying a batch is idempotent.
    """
    overwrite_fn = _overwrite_changed_days if spec.day else _overwrite_summary
    prev_version = store.find(spec.name)
    changed.persist()
    try:
        with store.publishing(spec.name) as version:
            overwrite_fn(changed, spec, prev_version, version)
    finally:
        changed.unpersist()
    store.discard_own_versions(spec.name, keep=VERSIONS_KEPT)


def start_summary_stream(
    raw_df: DataFrame, spec: SummarySpec, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that incrementally maintains the stored summary over all ingested tickets.

    Running totals are kept in Spark's state store. No watermark is set, because late rows must always be counted.
    """
    totals = spec.tally(clean_landed_tickets(raw_df))
    writer = create_checkpointed_writer(totals, store, spec.name, every).outputMode(
        "update"
    )
    with _use_rocksdb_state_store(store.spark):
        return writer.foreachBatch(
            lambda batch_df, _batch_id: upsert_totals(batch_df, spec, store)
        ).start()
