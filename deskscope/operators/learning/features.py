"""Feature preparation for tree models: index encoding of categorical features and quantile binning of numeric ones."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.operators.core.joins import can_broadcast, null_safe_join, salted_join
from deskscope.operators.core.ordering import with_row_index
from deskscope.operators.core.percentiles import collect_percentiles
from deskscope.session import checkpoint_dataframe

MISSING = "missing"

# Trees split numeric features at quantile bin edges. With an even number of bins, the median is the middle edge.
NUM_BINS = 32
BIN_QUANTILES = [i / NUM_BINS for i in range(1, NUM_BINS)]


def as_categorical(code: Column, name: str, cardinality: int) -> Column:
    """Alias a column of zero-based codes and attach MLlib nominal metadata with the given cardinality."""
    # MLlib only uses this metadata on double columns.
    return code.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    )


def code_column(feature: str) -> str:
    """Return the name of the column that holds a feature's category code or bin index."""
    return f"{feature}_code"


def _bin_sql(name: str, quantiles: Sequence[float]) -> str:
    upper_bounds = []
    for edge, count in sorted(Counter(quantiles).items()):
        upper_bounds += [f"< {edge!r}D"] * (count > 1) + [f"<= {edge!r}D"]
    median_bin = upper_bounds.index(f"<= {quantiles[len(quantiles) // 2]!r}D")
    when_clauses = " ".join(
        f"WHEN {name} {bound} THEN {index}" for index, bound in enumerate(upper_bounds)
    )
    return f"CASE WHEN {name} IS NULL OR isnan({name}) THEN {median_bin} {when_clauses} ELSE {len(upper_bounds)} END"


def fit_quantile_bins(df: DataFrame, numeric_cols: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression per column that bins it at its exact quantiles. Null and NaN map to the median's bin.

    A value frequent enough to span several quantiles gets its own bin, which separates the rare values on either side.
    """
    quantiles = (
        collect_percentiles(df, numeric_cols, BIN_QUANTILES) if numeric_cols else {}
    )
    return {
        name: f"{_bin_sql(name, quantiles.get(name, [0.0]))} AS {code_column(name)}"
        for name in numeric_cols
    }


class Vocabulary:
    """A distributed lookup table that maps each ``feature`` and ``value`` to a ``code``, at any cardinality.

    MLlib's ``StringIndexer`` would collect all values to the driver. This collects only the count per feature.
    """

    def __init__(self, codes: DataFrame):
        self.codes = codes
        self.sizes = dict(codes.groupBy("feature").count().collect())
        self._is_small = can_broadcast(codes)

    @classmethod
    def of(cls, values_df: DataFrame, order: Sequence[str] = ()) -> Vocabulary:
        """Index distinct ``feature`` and ``value`` rows from 0 per feature, sorted by ``order`` and then by value."""
        indexed_df = with_row_index(values_df, ["feature"], [*order, "value"], "code")
        return cls(
            checkpoint_dataframe(
                indexed_df.select("feature", "value", F.col("code").cast("int"))
            )
        )

    def levels(self, feature: str) -> int:
        """Return the feature's cardinality, including a final code reserved for unseen values."""
        return self.sizes.get(feature, 0) + 1

    def encode(self, df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
        """Add a code column per feature, treating null as 'missing'. A small table is broadcast to avoid a shuffle."""
        for name in categorical_cols:
            lookup_df = (
                self.codes.filter(F.col("feature") == name)
                .select("value", "code")
                .toDF("_value", "_code")
            )
            keyed_df = df.withColumn("_value", F.coalesce(name, F.lit(MISSING)))
            if self._is_small:
                joined_df = null_safe_join(keyed_df, F.broadcast(lookup_df), ["_value"])
            else:
                joined_df = salted_join(
                    keyed_df, lookup_df, ["_value"], df.columns, "left"
                )
            code = F.coalesce("_code", F.lit(self.levels(name) - 1))
            df = joined_df.select(
                *df.columns, as_categorical(code, code_column(name), self.levels(name))
            )
        return df


def ensure_min_rows(
    df: DataFrame, weight_col: str, num_rows: int, min_rows: int
) -> DataFrame:
    """Split rows and weights evenly to reach ``min_rows``, as MLlib rejects fewer rows than a feature's cardinality."""
    num_copies = math.ceil(min_rows / num_rows)
    return df.withColumn(
        weight_col,
        F.explode(F.array_repeat(F.col(weight_col) / num_copies, num_copies)),
    )
