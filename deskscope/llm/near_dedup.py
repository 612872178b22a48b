"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Every document gets one key of eight MinHash symbols per tree, and each tree is represented by its sorted keys. A
bucket (the ``region`` column) is a run of keys that share a prefix. After identical shingle sets are deduplicated,
edges are found in two steps.

1. Each document is compared with its longest-common-prefix neighbour across all trees, so denser buckets are
   searched at a greater depth. One comparison per document connects even very large clusters.
2. Where a bucket at the minimum depth still holds several components, they are compared with each other in tiles.
   This recovers any edges missed in step 1, without capping bucket size.

Signatures only generate candidates; every edge is verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskscope.llm.common.batches import (
    lists_to_matrix,
    arrow_to_numpy,
    map_text_chunks,
    with_memory_release,
    text_chunks,
)
from deskscope.llm.common.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
    with_component_id,
)
from deskscope.llm.common.rows import split_by_bloom_filter
from deskscope.llm.common.tiles import map_tiles, replicate_to_tiles
from deskscope.llm.common.words import plain_words, ngram_hashes
from deskscope.operators.core.joins import broadcast_or_salted_join, null_safe_join
from deskscope.session import checkpoint_dataframe

KEY_SYMBOLS = 8
SYMBOL_BITS = 8

# A pair is pruned only if its signature agreement is this many standard errors below the threshold.
MARGIN_STD_ERRORS = 5

CANDIDATES_PER_TILE = 64

# A document's weight for sharding is 1 + n_shingles // SHINGLES_PER_WEIGHT.
SHINGLES_PER_WEIGHT = 2000

_SIGNATURE_SCHEMA = "n_shingles long, fingerprint binary, signature array<long>"
_FOREST_ENTRY_SCHEMA = (
    "doc_id long, weight long, tree int, region long, neighbour long, depth long"
)
_TILE_MEMBER_SCHEMA = "tile long, doc_id long, left boolean, right boolean"


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``min_percent`` percent. A pair of similarity s is missed with probability (1 - s^least_depth)^trees, by default
    three in a million at s = 0.8; lower ``least_depth`` along with ``min_percent``. A bucket whose total weight
    exceeds ``shard_weight`` is sharded, which does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 32
    least_depth: int = 5
    shard_weight: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.min_percent <= 100
            and 0 < self.least_depth <= KEY_SYMBOLS
        ):
            raise ValueError(f"Not a usable forest: {self}")

    def least_agreement(self) -> float:
        """Return the minimum number of matching signature symbols for a pair to be worth verifying."""
        similarity = self.min_percent / 100
        n_symbols = self.trees * KEY_SYMBOLS
        return n_symbols * similarity - MARGIN_STD_ERRORS * math.sqrt(
            n_symbols * similarity * (1 - similarity)
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Texts under ``width`` words form one shingle."""
    sets = []
    for words in map(plain_words, text_chunks(texts)):
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                sets.append(ngram_hashes(hashes[start:end], end - start))
            else:
                sorted_ngrams = np.sort(ngrams[start : end - width + 1])
                sets.append(
                    sorted_ngrams[
                        np.concatenate(
                            [[True], sorted_ngrams[1:] != sorted_ngrams[:-1]]
                        )
                    ]
                )
    return sets


def _minhash_signatures(sets: list[np.ndarray], forest: LshForestConfig) -> np.ndarray:
    """Return one row per non-empty set and one key per tree. Each key packs one byte from each of eight MinHashes."""
    if not sets:
        return np.empty((0, forest.trees), np.int64)
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    multipliers = np.random.PCG64(forest.seed).random_raw(
        forest.trees * KEY_SYMBOLS
    ).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(shingles)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
    )
    return (
        ((min_hashes * multipliers) >> (32 - SYMBOL_BITS))
        .astype(np.uint8)
        .view(np.int64)
    )


def _compute_text_signatures(forest: LshForestConfig, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, forest.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    keys = _minhash_signatures([shingles for shingles in sets if len(shingles)], forest)
    key_offsets = np.concatenate([[0], np.cumsum(sizes > 0) * forest.trees]).astype(
        np.int32
    )
    fingerprints = pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [sizes, fingerprints, pa.ListArray.from_arrays(key_offsets, keys.ravel())],
        ["n_shingles", "fingerprint", "signature"],
    )


def _key_prefixes(keys: np.ndarray, depth: int) -> np.ndarray:
    return keys >> (SYMBOL_BITS * (KEY_SYMBOLS - depth))


def _scan_sorted_keys(
    forest: LshForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted keys for the deepest bucket that each shares with a smaller id, dropping singleton buckets."""
    for batch in filter(len, batches):
        ids, trees, keys = (
            batch[name].to_numpy() for name in ("doc_id", "tree", "key")
        )
        neighbours = ids.copy()
        depths = np.zeros(len(ids), np.int64)
        # Always keep the first and last rows, since their buckets may continue in an adjacent batch.
        keep_mask = np.isin(np.arange(len(ids)), [0, len(ids) - 1])
        for depth in range(forest.least_depth, KEY_SYMBOLS + 1):
            prefixes = _key_prefixes(keys, depth)
            starts = np.flatnonzero(
                np.concatenate(
                    [[True], (prefixes[1:] != prefixes[:-1]) | (np.diff(trees) != 0)]
                )
            )
            sizes = np.diff(starts, append=len(ids))
            keep_mask |= np.repeat(sizes > 1, sizes)
            min_ids = np.repeat(np.minimum.reduceat(ids, starts), sizes)
            has_neighbour = min_ids < ids
            neighbours[has_neighbour], depths[has_neighbour] = (
                min_ids[has_neighbour],
                depth,
            )
        columns = [
            ids,
            batch["weight"],
            trees,
            _key_prefixes(keys, forest.least_depth),
            neighbours,
            depths,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "weight", "tree", "region", "neighbour", "depth"]
        ).filter(keep_mask)


def _find_buckets_and_neighbours(
    unique_docs: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return the buckets (``regions``) and longest-common-prefix ``neighbour``, if any, of each colliding document."""
    sort_cols = ["tree", "key", "doc_id"]
    keys = unique_docs.select(
        "doc_id", "weight", F.posexplode("signature").alias("tree", "key")
    )
    sorted_keys = keys.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    nearest_neighbour = F.min(
        F.when(F.col("depth") > 0, F.struct(-F.col("depth"), "neighbour"))
    )["neighbour"]
    return checkpoint_dataframe(
        sorted_keys.mapInArrow(
            with_memory_release(partial(_scan_sorted_keys, forest)),
            _FOREST_ENTRY_SCHEMA,
        )
        .groupBy("doc_id", "weight")
        .agg(
            nearest_neighbour.alias("neighbour"),
            F.collect_list(F.struct("tree", "region")).alias("regions"),
        )
    )


def _build_neighbour_tiles(doc_buckets: DataFrame) -> DataFrame:
    """Build tiles that pair one document (left) with a batch of documents whose nearest neighbour it is (right)."""
    pairs = doc_buckets.select("doc_id", "neighbour").dropna()
    batch_id = F.floor(F.monotonically_increasing_id() / CANDIDATES_PER_TILE)
    tiled_pairs = pairs.sortWithinPartitions("neighbour", "doc_id").withColumn(
        "tile", F.xxhash64("neighbour", batch_id)
    )
    members = tiled_pairs.select(
        "tile", F.posexplode(F.array("neighbour", "doc_id")).alias("side", "doc_id")
    ).distinct()
    return members.select(
        "tile",
        "doc_id",
        (F.col("side") == 0).alias("left"),
        (F.col("side") == 1).alias("right"),
    )


def _filter_candidate_members(
    forest: LshForestConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Filter a tile to the documents whose signature is similar to one in another component.

    A pair is considered only in the first tree where it shares a bucket.
    """
    keys = lists_to_matrix(tile["signature"])
    components = tile["component_id"].to_numpy()
    symbols = keys.view(np.uint8)
    earlier_buckets = _key_prefixes(
        keys[:, : tile["tree"][0].as_py()], forest.least_depth
    )
    right_indices = np.flatnonzero(arrow_to_numpy(tile["right"]))
    is_left, is_right = np.zeros((2, len(tile)), bool)
    for row in np.flatnonzero(arrow_to_numpy(tile["left"])):
        candidates = right_indices[components[right_indices] != components[row]]
        candidates = candidates[
            ~(earlier_buckets[candidates] == earlier_buckets[row]).any(axis=1)
        ]
        candidates = candidates[
            (symbols[candidates] == symbols[row]).sum(axis=1)
            >= forest.least_agreement()
        ]
        is_left[row], is_right[candidates] = len(candidates) > 0, True
    members = pa.record_batch(
        [tile["tile"], tile["doc_id"], is_left, is_right],
        ["tile", "doc_id", "left", "right"],
    )
    return members.filter(is_left | is_right)


def _build_cross_component_tiles(
    doc_buckets: DataFrame,
    unique_docs: DataFrame,
    components: DataFrame,
    forest: LshForestConfig,
) -> DataFrame:
    """Build tiles covering every candidate pair that shares a bucket but is not yet in the same component."""
    bucket_entries = checkpoint_dataframe(
        with_component_id(doc_buckets, "doc_id", components).select(
            "doc_id", "component_id", "weight", F.inline("regions")
        )
    )
    multi_component_buckets = (
        bucket_entries.groupBy("tree", "region", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("tree", "region")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "component_id")).alias("largest"),
        )
        .filter(F.col("total") > F.col("largest.weight"))
    )
    members = null_safe_join(
        bucket_entries, multi_component_buckets, ["tree", "region"], "inner"
    )

    # In an oversized bucket the largest component gets dedicated shards, which need not be compared with each other.
    dedicated_weight = F.when(
        F.col("total") > forest.shard_weight, F.col("largest.weight")
    ).otherwise(0)
    is_dedicated = (dedicated_weight > 0) & (
        F.col("component_id") == F.col("largest.component_id")
    )
    n_dedicated_shards = F.ceil(dedicated_weight / forest.shard_weight)
    n_mixed_shards = F.ceil((F.col("total") - dedicated_weight) / forest.shard_weight)
    doc_hash = F.xxhash64("doc_id")
    shard = F.when(
        is_dedicated, n_mixed_shards + F.pmod(doc_hash, n_dedicated_shards)
    ).otherwise(F.pmod(doc_hash, n_mixed_shards))
    n_partner_shards = F.when(is_dedicated, n_mixed_shards).otherwise(
        n_mixed_shards + n_dedicated_shards
    )

    member_signatures = members.join(
        unique_docs.select("doc_id", "signature"), "doc_id"
    )
    tile = F.xxhash64("tree", "region", "tile").alias("tile")
    tiles = replicate_to_tiles(member_signatures, shard, n_partner_shards).select(
        tile, "tree", "doc_id", "component_id", "signature", "left", "right"
    )
    return map_tiles(
        tiles,
        ["tree", "tile"],
        partial(_filter_candidate_members, forest),
        _TILE_MEMBER_SCHEMA,
    )


def _verify_tile_candidates(
    forest: LshForestConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Check the exact Jaccard similarity of every left-right pair and reduce the matches to node-to-root edges."""
    sets = shingle_sets(tile["text"], forest.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    ids = tile["doc_id"].to_numpy()
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    is_right = arrow_to_numpy(tile["right"]) & (sizes > 0)
    right_codes = codes[np.repeat(is_right, sizes)]
    right_sizes = sizes[is_right]
    right_ids = ids[is_right]
    right_starts = np.cumsum(right_sizes) - right_sizes

    in_left = np.zeros(len(shingles), np.int32)
    src_ids, dst_ids = [ids[:0]], [ids[:0]]
    for row in np.flatnonzero(arrow_to_numpy(tile["left"])):
        left_codes = codes[ends[row] - sizes[row] : ends[row]]
        in_left[left_codes] = 1
        n_common = np.add.reduceat(in_left[right_codes], right_starts, dtype=np.int64)
        in_left[left_codes] = 0
        dst_ids.append(
            right_ids[
                100 * n_common
                >= forest.min_percent * (sizes[row] + right_sizes - n_common)
            ]
        )
        src_ids.append(np.full(len(dst_ids[-1]), ids[row]))
    return pa.record_batch(
        list(find_component_roots(np.concatenate(src_ids), np.concatenate(dst_ids))),
        ["node", "parent"],
    )


def _find_verified_edges(
    texts: DataFrame, tiles: DataFrame, forest: LshForestConfig
) -> DataFrame:
    members = checkpoint_dataframe(tiles)
    candidate_texts, _ = split_by_bloom_filter(
        texts, F.col("doc_id"), members.select("doc_id")
    )
    return map_tiles(
        members.join(candidate_texts.distinct(), "doc_id"),
        ["tile"],
        partial(_verify_tile_candidates, forest),
        EDGE_SCHEMA,
    )


def near_duplicate_groups(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row of ``docs`` (``doc_id``, ``text``).

    Texts of any length are split into words on ASCII whitespace, with A-Z lower-cased. ``component_id`` is the
    smallest id in the connected component, and that document is the one kept, so identical texts tie-break by id.
    Text that is null or has no words has no shingles and no edges. Rows that share an id are treated as one document
    with the edges of all its texts. A row with a null id has no edges and no component, and is kept. Other columns
    are ignored, and empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signatures = checkpoint_dataframe(
        texts.select(
            "doc_id",
            map_text_chunks(
                partial(_compute_text_signatures, forest),
                F.col("text"),
                _SIGNATURE_SCHEMA,
            ).alias("signed"),
        ).select("doc_id", "signed.*")
    )
    eligible_docs = signatures.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    unique_docs = checkpoint_dataframe(
        eligible_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            (1 + F.floor(F.first("n_shingles") / SHINGLES_PER_WEIGHT)).alias("weight"),
            F.first("signature").alias("signature"),
        )
    )
    doc_buckets = _find_buckets_and_neighbours(unique_docs, forest)
    neighbour_components = connected_components(
        _find_verified_edges(texts, _build_neighbour_tiles(doc_buckets), forest)
    )
    cross_edges = _find_verified_edges(
        texts,
        _build_cross_component_tiles(
            doc_buckets, unique_docs, neighbour_components, forest
        ),
        forest,
    )

    canonical_ids = unique_docs.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("doc_id").alias("original")
    )
    duplicate_edges = broadcast_or_salted_join(
        eligible_docs, canonical_ids, ["fingerprint"], ["doc_id"]
    ).select("doc_id", "original")
    components = connected_components(
        cross_edges.union(neighbour_components).union(duplicate_edges)
    )
    grouped = with_component_id(
        signatures.select("doc_id", "n_shingles"), "doc_id", components
    )
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep one row per group found by ``near_duplicate_groups``, preserving all columns.

    If several rows share the kept id, one whose text sorts first is retained. All rows with a null id are retained.
    """
    doc_id = F.col("doc_id").cast("long")
    id_counts = near_duplicate_groups(docs, forest).groupBy("doc_id", "kept").count()
    affected_ids = checkpoint_dataframe(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    candidate_docs, unaffected_docs = split_by_bloom_filter(
        docs, doc_id, affected_ids.select("doc_id")
    )
    retained_docs = candidate_docs.select(doc_id, F.struct("*").alias("row")).join(
        affected_ids.filter(~F.col("kept")), "doc_id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row.text").asc_nulls_last())
    )
    return unaffected_docs.union(
        retained_docs.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )
