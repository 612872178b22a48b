"""Incremental merge of the change log into the stored experiment registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.operators.registry_changes import (
    apply_changes,
    first_deletions,
    validate_changes,
)
from deskscope.session import checkpoint_dataframe
from deskscope.sources.store import Store, Version

MERGED_REGISTRY = "experiment_registry"
EXPERIMENTS = "experiments"
DELETED = "deleted_experiments"
REJECTED = "rejected_changes"


def merge_changes(registry: DataFrame, changes: DataFrame, store: Store) -> Version:
    """Apply unprocessed changes to the stored registry and publish it with the cumulative deletions and rejections.

    The ``change_id`` high watermark is committed with the tables, so reruns and restarts are idempotent. New
    experiments in ``registry`` are inserted, and tombstones prevent deleted experiments from being reinserted.
    """
    high_watermark = changes.agg(F.max("change_id")).first()[0]
    changes = changes.filter(F.col("change_id") <= high_watermark)
    current = registry.withColumn("changes_applied", F.lit(0).cast("long"))
    tombstones = first_deletions(changes).filter(F.lit(False))
    if prev_version := store.find(MERGED_REGISTRY):
        existing = prev_version.read(EXPERIMENTS)
        tombstones = prev_version.read(DELETED)
        inserts = current.join(existing, "experiment_id", "left_anti").join(
            tombstones, "experiment_id", "left_anti"
        )
        current = existing.unionByName(inserts)
        if (prev_watermark := prev_version.notes["merged_until"]) is not None:
            changes = changes.filter(F.col("change_id") > prev_watermark)
            high_watermark = (
                prev_watermark
                if high_watermark is None
                else max(high_watermark, prev_watermark)
            )

    known_ids = (
        current.select("experiment_id")
        .join(first_deletions(changes), "experiment_id", "left")
        .union(tombstones)
    )
    validated = checkpoint_dataframe(validate_changes(changes, known_ids))
    accepted = validated.filter(F.col("reason").isNull())
    rejected = validated.dropna(subset=["reason"]).drop("members")
    with store.publishing(MERGED_REGISTRY) as version:
        version.write(EXPERIMENTS, apply_changes(current, accepted))
        version.write(DELETED, tombstones.union(first_deletions(accepted)))
        version.write(
            REJECTED,
            (
                prev_version.read(REJECTED).unionByName(rejected)
                if prev_version
                else rejected
            ),
        )
        version.notes["merged_until"] = high_watermark
    return version
