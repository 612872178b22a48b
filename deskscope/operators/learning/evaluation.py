"""Held-out evaluation metrics, each computed in one scan of rows with ``actual``, ``predicted`` and ``is_test``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.numeric import alias_columns, zero_if_null, safe_divide, square
from deskscope.operators.core.reshape import explode_rows

OVERALL = "all"

Scores = dict[str, dict[str, float]]
"""Metric values keyed by class label (or ``OVERALL``), then by metric name."""


def regression_scores(predictions_df: DataFrame) -> Scores:
    """Compute row counts, plus mean absolute error and R-squared on the test set. Division by zero yields 0."""
    actual = F.when(F.col("is_test"), F.col("actual"))
    error = actual - F.col("predicted")
    aggs = {
        "total_rows": row_count(),
        "test_rows": F.count_if("is_test"),
        "mae": zero_if_null(F.avg(F.abs(error))),
        "r2": zero_if_null(1 - safe_divide(F.avg(square(error)), F.var_pop(actual))),
    }
    return {OVERALL: predictions_df.agg(*alias_columns(aggs)).first().asDict()}


def class_scores(
    predictions_df: DataFrame, positive_class: str | None = None
) -> Scores:
    """Compute per-class precision, recall, F1 and support on the test set, plus overall row counts, accuracy and F1.

    The overall F1 is that of ``positive_class`` if given, else the support-weighted mean. Division by zero yields 0.
    """
    actual = F.col("actual").cast("string")
    predicted = F.col("predicted").cast("string")
    test_count = F.col("tested")
    confusion_df = predictions_df.groupBy("actual", "predicted").agg(
        row_count().alias("rows"), F.count_if("is_test").alias("tested")
    )
    zero = F.lit(0).cast("long")
    true_positives = F.when(actual == predicted, test_count).otherwise(zero)
    label_counts = explode_rows(
        [
            {
                "label": actual,
                "size": F.col("rows"),
                "support": test_count,
                "hits": true_positives,
                "guesses": zero,
            },
            {
                "label": predicted,
                "size": zero,
                "support": zero,
                "hits": zero,
                "guesses": test_count,
            },
        ]
    )
    class_aggs = {
        "precision": zero_if_null(safe_divide(F.sum("hits"), F.sum("guesses"))),
        "recall": zero_if_null(safe_divide(F.sum("hits"), F.sum("support"))),
        "f1": zero_if_null(
            safe_divide(2 * F.sum("hits"), F.sum("guesses") + F.sum("support"))
        ),
        "support": F.sum("support"),
    }
    class_rows = (
        confusion_df.select(label_counts)
        .groupBy("label")
        .agg(F.sum("size").alias("size"), *alias_columns(class_aggs))
        .collect()
    )
    scores = {row.label: {name: row[name] for name in class_aggs} for row in class_rows}
    test_rows = sum(row.support for row in class_rows)
    weighted_avg = {
        name: sum(row[name] * row.support for row in class_rows) / max(test_rows, 1)
        for name in ("recall", "f1")
    }
    if positive_class is not None:
        scores = {
            label: dict.fromkeys(class_aggs, 0.0) for label in ("false", "true")
        } | scores
    overall = {
        "total_rows": sum(row.size for row in class_rows),
        "test_rows": test_rows,
        "accuracy": weighted_avg["recall"],
        "f1": (
            weighted_avg["f1"]
            if positive_class is None
            else scores[positive_class]["f1"]
        ),
    }
    return {OVERALL: overall, **scores}
