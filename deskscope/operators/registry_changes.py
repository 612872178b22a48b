"""Apply a change log to the experiment registry.

Changes take effect in ``change_id`` order without being replayed sequentially. A change is accepted if it is valid
and comes no later than its experiment's first deletion. The status and each parameter are last-write-wins.
These steps use partial aggregation, so they tolerate a log that is heavily skewed towards one experiment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.json_objects import parse_json_object
from deskscope.functions.numeric import alias_columns, zero_if_null
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.session import checkpoint_dataframe

STATUSES = ["created", "running", "completed", "failed", "cancelled"]
DEFAULT_NOTE_TYPE = "general"


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def _get_string_member(key: str) -> Column:
    return F.try_element_at("members", F.lit(key))["string"]


def first_deletions(changes_df: DataFrame) -> DataFrame:
    """Return the ``change_id`` of the first deletion of each deleted ``experiment_id``, as ``deleted_by``."""
    return (
        changes_df.filter(_is_kind("delete"))
        .groupBy("experiment_id")
        .agg(F.min("change_id").alias("deleted_by"))
    )


def validate_changes(
    changes_df: DataFrame, known_experiments_df: DataFrame
) -> DataFrame:
    """Add each change's parsed payload as ``members`` and its rejection ``reason``, which is null if it is accepted.

    ``known_experiments_df`` has one row per current or deleted ``experiment_id``, with the ID of the change that
    deleted it, if any, in ``deleted_by``.
    """
    payload_checks = {
        "delete": F.lit(True),
        "status": _get_string_member("status").isin(STATUSES),
        "note": _get_string_member("note_text").isNotNull(),
        "params": F.col("members").isNotNull(),
    }
    reason = F.when(F.col("is_known").isNull(), "unknown_experiment")
    reason = reason.when(F.col("change_id") > F.col("deleted_by"), "already_deleted")
    for kind, is_valid in payload_checks.items():
        reason = reason.when(
            _is_kind(kind), F.when(is_valid, None).otherwise("unusable_payload")
        )
    experiments_df = checkpoint_dataframe(
        known_experiments_df.withColumn("is_known", F.lit(True))
    )
    joined_df = broadcast_or_salted_join(
        changes_df, experiments_df, ["experiment_id"], ["change_id"], "left"
    )
    joined_df = joined_df.withColumn("members", parse_json_object("payload"))
    return joined_df.select(
        *changes_df.columns, "members", reason.otherwise("unknown_kind").alias("reason")
    )


def _merge_params(registry_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Upsert parameter changes into the existing parameters, returning JSON ``members`` sorted by key.

    Experiments with no parameter changes, or whose merged parameters are empty, are omitted.
    """
    updates_df = accepted_df.filter(_is_kind("params")).select(
        "experiment_id", "change_id", "members"
    )
    existing_df = registry_df.join(
        updates_df.select("experiment_id").distinct(), "experiment_id", "left_semi"
    )
    return (
        updates_df.union(
            existing_df.select(
                "experiment_id", F.lit(None), parse_json_object("params")
            )
        )
        .select("experiment_id", "change_id", F.explode("members"))
        .groupBy("experiment_id", "key")
        .agg(F.max(F.struct("change_id", "value.json"))["json"].alias("json"))
        .groupBy("experiment_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("key", "json")))["json"].alias(
                "members"
            )
        )
    )


def apply_changes(registry_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Apply the rows accepted by ``validate_changes`` to the registry.

    Deleted experiments are dropped, and ``changes_applied`` is incremented by each experiment's number of changes.
    """
    note_fields = {
        "note_text": _get_string_member("note_text"),
        "note_type": F.coalesce(
            _get_string_member("note_type"), F.lit(DEFAULT_NOTE_TYPE)
        ),
        "noted_at": F.col("changed_at"),
    }
    note_with_id = F.when(
        _is_kind("note"),
        F.struct("change_id", F.struct(*alias_columns(note_fields)).alias("note")),
    )
    change_summary_df = accepted_df.groupBy("experiment_id").agg(
        row_count().alias("changes"),
        F.max("changed_at").alias("changed_at"),
        F.bool_or(_is_kind("delete")).alias("is_deleted"),
        F.bool_or(_is_kind("params")).alias("has_new_params"),
        F.max_by(
            _get_string_member("status"), F.when(_is_kind("status"), F.col("change_id"))
        ).alias("new_status"),
        F.sort_array(F.collect_list(note_with_id))["note"].alias("new_notes"),
    )
    params_json = F.concat(F.lit("{"), F.concat_ws(",", "members"), F.lit("}"))
    merged_notes = F.concat(F.coalesce("notes", F.array()), "new_notes")
    updated_columns = {
        "status": F.coalesce("new_status", "status"),
        "params": F.when(F.col("has_new_params"), params_json).otherwise(
            F.col("params")
        ),
        "notes": F.when(F.array_size("new_notes") > 0, merged_notes).otherwise(
            F.col("notes")
        ),
        "updated_at": F.greatest("updated_at", "changed_at"),
        "changes_applied": F.col("changes_applied") + zero_if_null("changes"),
    }
    return (
        registry_df.join(change_summary_df, "experiment_id", "left")
        .join(_merge_params(registry_df, accepted_df), "experiment_id", "left")
        .filter(~F.col("is_deleted").eqNullSafe(True))
        .withColumns(updated_columns)
        .select(*registry_df.columns)
    )
