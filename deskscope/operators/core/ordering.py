"""Running totals, row numbers and lags that never sort a whole group in one task.

A plain window sends all rows of a key to one task. Here the ordered rows are first partitioned into contiguous
*blocks*. Windows run within each block, and only one or two summary rows per block are combined across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskscope.session import checkpoint_dataframe, get_shuffle_partitions

BLOCK = "_block"
BLOCK_SIZE = 65_536

_PART = "_part"


def assign_fixed_width_blocks(df: DataFrame, column: str) -> DataFrame:
    """Assign block ids from a column of distinct integers, without scanning the data.

    A key has at most 65,536 rows in a block, and for 32-bit integers at most 65,536 blocks.
    """
    return df.withColumn(BLOCK, F.floor(F.col(column) / BLOCK_SIZE))


def assign_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order`` into blocks of about equal size; a hot leading key spans many blocks.

    The boundaries come from a sample, so the result is checkpointed: every later read, including one after
    the loss of an executor, must see the same blocks.
    """
    return checkpoint_dataframe(
        df.repartitionByRange(*order).withColumn(BLOCK, F.spark_partition_id())
    )


def _block_offsets(
    blocked: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Per key and block, sum each weight over the preceding blocks (``_offset``) and the whole key (``_total``)."""
    block_sums = blocked.groupBy(*keys, BLOCK).agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    running_window = Window.partitionBy(*keys).orderBy(BLOCK)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = [F.struct(*keys, BLOCK).alias(_PART)]
    for weight in weights:
        offset = F.sum(weight).over(running_window) - F.col(weight)
        columns += [
            offset.alias(f"{weight}_offset"),
            F.sum(weight).over(full_window).alias(f"{weight}_total"),
        ]
    return block_sums.select(*columns)


def with_running_totals(
    blocked: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the key's preceding rows, and ``<weight>_total`` for each weight."""
    # Nulls inside a struct compare equal, so one shuffle on it serves both the join and the window.
    joined = blocked.withColumn(_PART, F.struct(*keys, BLOCK)).join(
        _block_offsets(blocked, keys, weights), _PART
    )
    running_window = (
        Window.partitionBy(_PART)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns = [name for name in blocked.columns if name != BLOCK]
    for weight in weights:
        preceding_sum = (
            F.col(f"{weight}_offset")
            + F.sum(weight).over(running_window)
            - F.col(weight)
        )
        columns += [preceding_sum.alias(f"{weight}_before"), f"{weight}_total"]
    return joined.select(*columns)


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based row index within each key, in ascending ``order``."""
    blocked = assign_range_blocks(df, [*keys, *order]).withColumn("_rows", F.lit(1))
    running_counts = with_running_totals(blocked, keys, order, ["_rows"])
    return running_counts.select(*df.columns, F.col("_rows_before").alias(index_col))


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the key's preceding row in ascending ``order``; null for its first row."""
    sort_cols = [*keys, *order]
    row = F.struct(*df.columns)
    block_window = Window.partitionBy(BLOCK).orderBy(*sort_cols)
    blocked = assign_range_blocks(df, sort_cols)
    # Small enough to broadcast: one row per block, and there are no more blocks than shuffle partitions.
    boundary_rows = (
        blocked.groupBy(BLOCK)
        .agg(F.max_by(row, F.struct(*sort_cols)).alias("_last"))
        .select(BLOCK, F.lag("_last").over(Window.orderBy(BLOCK)).alias("_handover"))
    )
    lagged = (
        blocked.repartitionById(get_shuffle_partitions(df.sparkSession), BLOCK)
        .join(F.broadcast(boundary_rows), BLOCK)
        .select(
            *df.columns,
            F.coalesce(F.lag(row).over(block_window), "_handover").alias("previous"),
        )
    )
    if not keys:
        return lagged
    same_key = F.struct(
        *[F.col("previous")[key].alias(key) for key in keys]
    ) == F.struct(*keys)
    return lagged.withColumn("previous", F.when(same_key, F.col("previous")))
