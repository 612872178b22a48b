"""Run pairwise comparisons within groups in tasks of bounded size, without materializing the pairs.

A large group is split into shards, and a *tile* is a pair of shards: its rows flagged ``left`` are compared with
those flagged ``right``. Every pair of group members is compared in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskscope.llm.common.batches import arrow_to_numpy, with_memory_release
from deskscope.session import get_shuffle_partitions

RESULT_BATCH_ROWS = 10_000

_IS_TILE_START = "opens_tile"


def replicate_to_tiles(
    df: DataFrame, shard: Column, partner_shard_count: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its ``shard`` with shards 0 to ``partner_shard_count - 1``.

    Adds the ``tile``, ``left`` and ``right`` columns. When a shard is paired with itself, every row is both left and right.
    """
    own_shard = F.col("own_shard")
    partner_shard = F.col("partner_shard")
    replicated_df = df.select(
        "*",
        shard.alias("own_shard"),
        F.explode(F.sequence(F.lit(0), partner_shard_count - 1)).alias("partner_shard"),
    )
    tile = F.struct(
        F.least(own_shard, partner_shard).alias("low"),
        F.greatest(own_shard, partner_shard).alias("high"),
    )
    side_flags = [
        (own_shard <= partner_shard).alias("left"),
        (own_shard >= partner_shard).alias("right"),
    ]
    return replicated_df.select(*df.columns, tile.alias("tile"), *side_flags)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tile_slices = []
    for batch in batches:
        is_tile_start = arrow_to_numpy(batch[_IS_TILE_START])
        for start, end in pairwise(
            np.union1d(np.flatnonzero(is_tile_start), [0, len(batch)]).tolist()
        ):
            if is_tile_start[start] and tile_slices:
                yield pa.concat_batches(tile_slices)
                tile_slices = []
            tile_slices.append(batch[start:end])
    if tile_slices:
        yield pa.concat_batches(tile_slices)


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the rows of each tile. Unlike ``applyInArrow``, this has low overhead for many small tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_row_count = [], 0
        for result in filter(len, map(compare, _rebatch_by_tile(batches))):
            results.append(result)
            if (
                buffered_row_count := buffered_row_count + len(result)
            ) >= RESULT_BATCH_ROWS:
                yield pa.concat_batches(results)
                results, buffered_row_count = [], 0
        if results:
            yield pa.concat_batches(results)

    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    is_tile_start = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)) == 1
    return partitioned_df.withColumn(_IS_TILE_START, is_tile_start).mapInArrow(
        with_memory_release(process_partition), schema
    )
