"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.numeric import alias_columns, zero_if_null, safe_divide
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.reshape import METRIC, VALUE, unpivot_metrics
from deskscope.session import checkpoint_dataframe


def bin_index(value: Column, low: Column, span: Column, num_bins: int) -> Column:
    """Return the zero-based index of the value's equal-width bin. The last bin includes its upper bound."""
    return F.least(
        F.floor(zero_if_null(safe_divide(num_bins * (value - low), span))),
        F.lit(num_bins - 1),
    ).cast("int")


def compute_histograms(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    conditions: Mapping[str, Column],
    num_bins: int = 50,
) -> DataFrame:
    """Compute ``num_bins`` equal-width bins from minimum to maximum per key and metric, including empty bins.

    Each entry of ``conditions`` becomes a column that counts the rows in the bin that satisfy it.
    """
    group_cols = [*keys, METRIC]
    values = unpivot_metrics(
        df.select(*keys, *metrics, *alias_columns(conditions)),
        [*keys, *conditions],
        metrics,
    )
    ranges = checkpoint_dataframe(
        values.groupBy(*group_cols).agg(
            F.min(VALUE).alias("low"), (F.max(VALUE) - F.min(VALUE)).alias("span")
        )
    )
    low = F.col("low")
    span = F.col("span")
    bin_no = F.col("bin_no")
    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    return (
        broadcast_or_salted_join(values, ranges, group_cols, spread_by=[VALUE])
        .withColumn("bin_no", bin_index(F.col(VALUE), low, span, num_bins))
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*group_cols, bin_no)
        .agg(
            (F.max(low) + bin_no * F.max(span) / num_bins).alias("bin_lower"),
            (F.max(low) + (bin_no + 1) * F.max(span) / num_bins).alias("bin_upper"),
            *[F.count_if(name).alias(name) for name in conditions],
        )
    )
