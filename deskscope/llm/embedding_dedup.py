"""Exact near-duplicate detection for embeddings using a pigeonhole similarity join on subspaces.

Unit vectors with cosine similarity c have squared distance 2 - 2c. A rotation preserves that distance and spreads
it evenly over the coordinates. When the coordinates are split into blocks, a similar pair must have at least one
block that is within its share of the distance threshold. Each block is range-joined independently on a grid, and
candidate pairs are verified against the original vectors in double precision, so there are no false negatives.

The rotation is a signed Hadamard transform. The grid stores *codes*, the rotated coordinates quantized to int8,
and the distance budgets allow for quantization error. A full vector is shuffled only if its code has a candidate.
Because codes are integers, all tasks assign a pair to the same block and cell, so links can be counted where they
are verified. Pairs are never shuffled: each task emits only a link count and one parent per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.llm.common.batches import (
    concat_text_bytes,
    lists_to_matrix,
    arrow_to_numpy,
)
from deskscope.llm.common.components import (
    connected_components,
    find_component_roots,
    with_component_id,
)
from deskscope.llm.common.rows import split_by_bloom_filter
from deskscope.llm.common.tiles import map_tiles, replicate_to_tiles
from deskscope.llm.common.words import HASH_MULTIPLIER
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.session import checkpoint_dataframe

# Root mean square of a code's coordinates. Clipping rare outliers to int8 is safe because it only reduces distances.
SPREAD = 32

# Number of vectors per batch that a task compares against the rest of its tile.
STRIP_ROWS = 128

_CELL_ASSIGNMENTS_SCHEMA = "array<struct<block long, cell long, borrowed long>>"
_FINGERPRINT_FIELD = "fingerprint struct<high long, low long>"
_TILE_MEMBER_SCHEMA = f"{_FINGERPRINT_FIELD}, block long, cell long, tile long, borrowed long, left boolean, right boolean, code binary"
_TILE_EDGE_SCHEMA = f"{_FINGERPRINT_FIELD}, node long, parent long, links long"
_CELL_KEYS = ["space", "block", "cell"]


@dataclass(frozen=True)
class SubspaceJoinConfig:
    """Settings for linking vectors whose cosine similarity is at least ``min_cosine``.

    The other settings affect only performance. ``blocks`` is the number of subspaces and must be a power of two.
    A label with more than ``shard_rows`` vectors is partitioned on a grid whose resolution grows with the vector
    count, and cells that still exceed that limit are split into tiles.
    """

    min_cosine: float = 0.98
    blocks: int = 8
    shard_rows: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not (-1 <= self.min_cosine <= 1 and self.blocks.bit_count() == 1):
            raise ValueError(f"Not a usable join: {self}")

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize each vector to a row of int8 values."""
        num_vectors, dims = vectors.shape
        padded_dims = max(1 << (dims - 1).bit_length(), self.blocks)
        signs = 1.0 - 2.0 * (np.random.PCG64(self.seed).random_raw(dims) % 2)
        rotated = np.zeros((padded_dims, num_vectors))
        rotated[:dims] = (vectors * signs * (SPREAD / _l2_norms(vectors))[:, None]).T
        for step in range(padded_dims.bit_length() - 1):
            halves = rotated.reshape(1 << step, 2, -1)
            rotated = np.stack(
                [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
            )
        return (
            np.rint(rotated.reshape(padded_dims, num_vectors).T)
            .clip(-128, 127)
            .astype(np.int8, order="C")
        )

    def budget(self, num_dims: int) -> int:
        """Return the maximum squared distance between a linked pair's codes, prorated to ``num_dims`` coordinates.

        Quantization changes the difference between two codes by at most one per coordinate.
        """
        return math.ceil(
            (SPREAD * math.sqrt(2 - 2 * self.min_cosine) + 1) ** 2 * num_dims
        )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings to a matrix, scaling each row by a power of two so squaring cannot overflow or underflow."""
    vectors = lists_to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=1))


def _quantize_embedding(join: SubspaceJoinConfig, embedding: Column) -> Column:
    def quantize(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        codes = np.empty(len(embeddings), object)
        for size in np.unique(dims):
            rows = np.flatnonzero(dims == size)
            codes[rows] = np.fromiter(
                map(bytes, join.codes(_to_scaled_matrix(embeddings.take(rows)))), object
            )
        return pa.array(codes, pa.binary())

    return F.arrow_udf(quantize, "binary")(embedding)


def _code_matrix(codes: pa.Array) -> np.ndarray:
    return (
        concat_text_bytes(pa.concat_arrays([codes]))[0]
        .view(np.int8)
        .reshape(len(codes), -1)
        .astype(np.float64)
    )


def _assign_grid_cells(
    join: SubspaceJoinConfig, codes: np.ndarray, num_axes: int
) -> np.ndarray:
    """Return (vector, block, cell, borrowed) rows for a grid on the first ``num_axes`` coordinates of each block.

    On each axis, a vector is assigned to its home cell and replicated to the cell below if that is within the
    search radius. ``borrowed`` is a bitmask of the axes on which the row is a replica. Two nearby vectors share
    exactly one cell in which their bitmasks do not overlap.
    """
    block_codes = codes.reshape(len(codes), join.blocks, -1)
    radius = math.isqrt(join.budget(block_codes.shape[2]))
    rows, blocks = np.divmod(np.arange(len(codes) * join.blocks), join.blocks)
    assignments = np.column_stack([rows, blocks, np.zeros((len(rows), 2), np.int64)])
    for axis in range(min(num_axes, block_codes.shape[2])):
        home_cell, cell_offset = np.divmod(
            block_codes[assignments[:, 0], assignments[:, 1], axis].astype(np.int64),
            2 * radius,
        )
        assignments[:, 2] = (
            assignments[:, 2] * HASH_MULTIPLIER.view(np.int64) + home_cell
        )
        assignments = np.concatenate(
            [assignments, assignments[cell_offset < radius] + [0, 0, -1, 1 << axis]]
        )
    return assignments


def _cell_assignments(
    join: SubspaceJoinConfig, code: Column, grid_axes: Column
) -> Column:
    """Return an array column of the grid cells assigned to each code."""

    def assign_cells(codes: pa.Array, num_axes: pa.Array) -> pa.Array:
        shapes = np.column_stack(
            [pc.binary_length(codes).to_numpy(), num_axes.to_numpy()]
        )
        parts = [np.empty((0, 4), np.int64)]
        for shape in np.unique(shapes, axis=0):
            rows = np.flatnonzero((shapes == shape).all(axis=1))
            parts.append(
                _assign_grid_cells(join, _code_matrix(codes.take(rows)), shape[1])
            )
            parts[-1][:, 0] = rows[parts[-1][:, 0]]
        assignments = np.concatenate(parts)
        rows, *fields = assignments[np.argsort(assignments[:, 0])].T
        offsets = np.searchsorted(rows, np.arange(len(codes) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["block", "cell", "borrowed"])
        )

    return F.arrow_udf(assign_cells, _CELL_ASSIGNMENTS_SCHEMA)(code, grid_axes)


def _within_distance_budget(
    join: SubspaceJoinConfig, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return squared_distances <= join.budget(left.shape[1])


def _iter_candidate_pairs(
    join: SubspaceJoinConfig, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Range-join a tile by sweeping along its block's last coordinate.

    For each batch, yield the left and right row indices and a boolean matrix of the candidate pairs this tile owns.
    """
    codes = _code_matrix(tile["code"])
    block = tile["block"][0].as_py()
    replica_masks = tile["borrowed"].to_numpy()
    block_codes = np.split(codes, join.blocks, axis=1)
    sort_key = block_codes[block][:, -1]
    radius = math.isqrt(join.budget(block_codes[block].shape[1])) + 1
    order = np.argsort(sort_key)
    is_left = arrow_to_numpy(tile["left"])
    sorted_left = order[is_left[order]]
    sorted_right = order[arrow_to_numpy(tile["right"])[order]]
    for start in range(0, len(sorted_left), STRIP_ROWS):
        left_idx = sorted_left[start : start + STRIP_ROWS]
        right_idx = sorted_right[
            slice(
                *np.searchsorted(
                    sort_key[sorted_right],
                    [sort_key[left_idx[0]] - radius, sort_key[left_idx[-1]] + radius],
                )
            )
        ]
        pair_mask = _within_distance_budget(
            join, block_codes[block][left_idx], block_codes[block][right_idx]
        )
        pair_mask &= (left_idx[:, None] < right_idx) | ~is_left[right_idx]
        keep_left = pair_mask.any(axis=1)
        keep_right = pair_mask.any(axis=0)
        left_idx = left_idx[keep_left]
        right_idx = right_idx[keep_right]
        pair_mask = pair_mask[np.ix_(keep_left, keep_right)]
        pair_mask &= (
            (replica_masks[left_idx, None] & replica_masks[right_idx]) == 0
        ) & _within_distance_budget(join, codes[left_idx], codes[right_idx])
        for earlier_block in block_codes[:block]:
            if pair_mask.any():
                pair_mask &= ~_within_distance_budget(
                    join, earlier_block[left_idx], earlier_block[right_idx]
                )
        if pair_mask.any():
            yield left_idx, right_idx, pair_mask


def _filter_candidate_members(
    join: SubspaceJoinConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    has_candidate = np.zeros(len(tile), bool)
    for left_idx, right_idx, pair_mask in _iter_candidate_pairs(join, tile):
        has_candidate[left_idx[pair_mask.any(axis=1)]] = has_candidate[
            right_idx[pair_mask.any(axis=0)]
        ] = True
    return tile.drop_columns("space").filter(has_candidate)


def _verify_tile_candidates(
    join: SubspaceJoinConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify a tile's candidate pairs using the cosine similarity of the original vectors."""
    vectors = _to_scaled_matrix(tile["embedding"])
    ids = tile["vec_id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    norms = _l2_norms(vectors)
    link_counts = np.zeros(len(tile), np.int64)
    parents = np.arange(len(tile))
    for left_idx, right_idx, pair_mask in _iter_candidate_pairs(join, tile):
        pair_mask &= (
            vectors[left_idx]
            @ vectors[right_idx].T
            / np.outer(norms[left_idx], norms[right_idx])
            >= join.min_cosine
        )
        link_counts[left_idx] += pair_mask @ copy_counts[right_idx]
        link_counts[right_idx] += copy_counts[left_idx] @ pair_mask
        left_pos, right_pos = np.nonzero(pair_mask)
        merged_nodes, roots = find_component_roots(
            parents[left_idx[left_pos]], parents[right_idx[right_pos]]
        )
        parents[merged_nodes] = roots
        parents = parents[parents]
    min_ids = ids.copy()
    np.minimum.at(min_ids, parents, ids)
    columns = [tile["fingerprint"], ids, min_ids[parents], link_counts]
    return pa.record_batch(columns, ["fingerprint", "node", "parent", "links"]).filter(
        link_counts > 0
    )


def _with_shard_count(df: DataFrame, keys: list[str], shard_rows: int) -> DataFrame:
    """Add a ``shards`` column with the number of shards required for each key."""
    shard_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    hot_keys = checkpoint_dataframe(shard_counts.filter(F.col("shards") > 1))
    return broadcast_or_salted_join(df, hot_keys, keys, ["fingerprint"], "left").fillna(
        {"shards": 1}
    )


def _deduplicate_vectors(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row per distinct vector, with its minimum ``vec_id``, ``copies`` count and ``value_col``."""
    return df.groupBy("space", "fingerprint").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first(value_col).alias(value_col),
    )


def _build_candidate_tiles(
    distinct_vectors: DataFrame, join: SubspaceJoinConfig
) -> DataFrame:
    """Partition codes into grid tiles, keeping only those with a candidate pair in the tile."""
    assignments = _with_shard_count(
        distinct_vectors, ["space"], join.shard_rows
    ).select(
        "space",
        "fingerprint",
        "code",
        F.inline(_cell_assignments(join, F.col("code"), F.ceil(F.log2("shards")))),
    )
    shard = F.pmod(F.col("fingerprint.low"), F.col("shards"))
    tile = (F.col("tile.low") * F.col("shards") + F.col("tile.high")).alias("tile")
    tiles = replicate_to_tiles(
        _with_shard_count(assignments, _CELL_KEYS, join.shard_rows),
        shard,
        F.col("shards"),
    ).select(
        "space",
        "fingerprint",
        "block",
        "cell",
        tile,
        "borrowed",
        "left",
        "right",
        "code",
    )
    return checkpoint_dataframe(
        map_tiles(
            tiles,
            [*_CELL_KEYS, "tile"],
            partial(_filter_candidate_members, join),
            _TILE_MEMBER_SCHEMA,
        )
    )


def _find_verified_edges(
    valid_vectors: DataFrame, tile_members: DataFrame, join: SubspaceJoinConfig
) -> DataFrame:
    """Return the link count and minimum connected id for each linked vector in each tile."""
    candidates, _ = split_by_bloom_filter(
        valid_vectors, F.col("fingerprint"), tile_members.select("fingerprint")
    )
    tiles = tile_members.join(
        _deduplicate_vectors(candidates, "embedding"), "fingerprint"
    )
    return map_tiles(
        tiles,
        [*_CELL_KEYS, "tile"],
        partial(_verify_tile_candidates, join),
        _TILE_EDGE_SCHEMA,
    )


def near_duplicate_vectors(
    vectors: DataFrame, join: SubspaceJoinConfig = SubspaceJoinConfig()
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    The input requires ``vec_id``, ``embedding`` and ``label``. Only vectors with the same label and dimension are
    compared. ``n_links`` counts the other directly linked rows, including duplicates. ``component_id`` is the
    minimum id in the connected component and identifies the vector to keep; rows that share an id share a component.
    A vector that is null, empty or zero, contains a null or non-finite value, or has a null label or id has no links
    and is kept; a null id gives a null component. Other columns are ignored, and empty input gives an empty result.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid_embedding = is_finite & F.exists(embedding, lambda value: value != 0)
    is_valid_row = (
        is_valid_embedding & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    )
    fingerprint = F.struct(
        F.xxhash64("label", embedding).alias("high"),
        F.xxhash64(embedding, "label").alias("low"),
    )
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        embedding,
        F.struct("label", F.size(embedding).alias("dims")).alias("space"),
        F.when(is_valid_row, fingerprint).alias("fingerprint"),
    )
    valid_vectors = keyed_vectors.filter(F.col("fingerprint").isNotNull())
    distinct_vectors = checkpoint_dataframe(
        _deduplicate_vectors(
            valid_vectors.withColumn("code", _quantize_embedding(join, embedding)),
            "code",
        )
    )
    edges = checkpoint_dataframe(
        _find_verified_edges(
            valid_vectors, _build_candidate_tiles(distinct_vectors, join), join
        )
    )
    duplicate_counts = distinct_vectors.filter(F.col("copies") > 1).select(
        "fingerprint", "vec_id", F.col("copies") - 1
    )
    link_counts = checkpoint_dataframe(
        edges.select("fingerprint", "node", "links")
        .union(duplicate_counts)
        .groupBy("fingerprint")
        .agg(F.min("node").alias("original"), F.sum("links").alias("n_links"))
    )
    vectors_with_counts = checkpoint_dataframe(
        broadcast_or_salted_join(
            keyed_vectors.select("vec_id", "fingerprint"),
            link_counts,
            ["fingerprint"],
            ["vec_id"],
            "left",
        )
    )
    duplicate_edges = vectors_with_counts.filter(
        F.col("vec_id") != F.col("original")
    ).select("vec_id", "original")
    components = connected_components(
        edges.select("node", "parent").union(duplicate_edges)
    )
    grouped = with_component_id(
        vectors_with_counts.select("vec_id", "n_links").fillna({"n_links": 0}),
        "vec_id",
        components,
    )
    return grouped.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
