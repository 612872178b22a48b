"""Test that the subspace join finds exactly the same near-duplicate pairs as a brute-force comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from deskscope.llm import jobs
from deskscope.llm.embedding_dedup import SubspaceJoinConfig, near_duplicate_vectors
from tests.llm.corpus import reference_connected_components, table
from tests.support import (
    assert_keyed_rows,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)


def _create_vectors_df(spark, rows, element_type: str = "float"):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    return table(
        spark, records, f"vec_id long, embedding array<{element_type}>, label int"
    )


def _brute_force_dedup(rows, min_cosine: float) -> dict[int, dict]:
    ids, embeddings, labels = map(
        np.array, zip(*[row for row in rows if None not in row])
    )
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    roots = reference_connected_components(
        [row[0] for row in rows], ids[np.argwhere(adjacency)].tolist()
    )
    return {
        vec_id: {
            "n_links": degrees.get(vec_id, 0),
            "component_id": root,
            "kept": vec_id == root,
        }
        for vec_id, root in roots.items()
    }


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    assert_keyed_rows(
        jobs.embedding_duplicates(spark, sample_dir, 0.3),
        ["vec_id"],
        _brute_force_dedup(rows, 0.3),
    )


@pytest.mark.parametrize(("dims", "shard_rows"), [(64, 150), (64, 4096), (5, 150)])
def test_matches_brute_force_on_clusters_near_threshold(
    spark, as_if_large, dims, shard_rows
):
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(150, dims))[
        np.maximum(rng.integers(-75, 150, 1200), 0)
    ]
    embeddings = (
        centroids + rng.normal(size=centroids.shape) * rng.uniform(0.05, 0.2, (1200, 1))
    ).astype(np.float32)
    embeddings[:100] = embeddings[100:110].repeat(10, axis=0)
    rows = list(
        zip(
            rng.permutation(1200).tolist(),
            embeddings.tolist(),
            (rng.random(1200) < 0.2) * 1,
        )
    )
    expected = _brute_force_dedup(rows, 0.98)
    assert 100 < sum(row["kept"] for row in expected.values()) < 900
    result_df = near_duplicate_vectors(
        _create_vectors_df(spark, rows), SubspaceJoinConfig(shard_rows=shard_rows)
    )
    assert_keyed_rows(result_df, ["vec_id"], expected)


def _generate_vector_pairs(
    cosines: np.ndarray, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs of unit vectors with the given cosine similarities."""
    bases = np.linalg.qr(
        np.random.default_rng(dims).normal(size=(len(cosines), dims, 2))
    ).Q
    first, orthogonal = bases[..., 0], bases[..., 1]
    return (
        first,
        cosines[:, None] * first + np.sqrt(1 - cosines**2)[:, None] * orthogonal,
    )


@pytest.mark.parametrize("dims", [2, 7, 64, 300])
@pytest.mark.parametrize("min_cosine", [0.0, 0.98, 0.9999, 1.0])
def test_quantization_keeps_matching_pairs_within_distance_bounds(dims, min_cosine):
    config = SubspaceJoinConfig(min_cosine)
    first, second = (
        config.codes(vectors).astype(int)
        for vectors in _generate_vector_pairs(np.full(2000, min_cosine), dims)
    )
    squared_diffs = np.square(first - second).reshape(2000, config.blocks, -1)
    assert squared_diffs.sum(axis=(1, 2)).max() <= config.budget(first.shape[1])
    assert squared_diffs.sum(axis=2).min(axis=1).max() <= config.budget(
        squared_diffs.shape[2]
    )


def test_borderline_pairs_are_verified_at_full_precision(spark):
    embeddings = np.concatenate(
        _generate_vector_pairs(0.98 + np.tile([1e-12, -1e-12], 100), 48)
    )
    rows = [
        (vec_id, embedding, 1) for vec_id, embedding in enumerate(embeddings.tolist())
    ]
    result_df = near_duplicate_vectors(
        _create_vectors_df(spark, rows, "double"), SubspaceJoinConfig(shard_rows=50)
    )
    assert {row["vec_id"]: row["n_links"] for row in collect_rows(result_df)} == {
        vec_id: 1 - vec_id % 2 for vec_id in range(400)
    }


def test_invalid_extreme_and_duplicate_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched_rows = [
        (vec_id, embedding, 1)
        for vec_id, embedding in enumerate(invalid_embeddings * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    unmatched_rows += [(None, [1.0, 2.0], 1)]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    expected = [
        {"vec_id": row[0], "n_links": 0, "component_id": row[0], "kept": True}
        for row in unmatched_rows
    ]
    expected += [
        {"vec_id": row[0], "n_links": 3, "component_id": 30, "kept": row[0] == 30}
        for row in duplicate_rows
    ]
    assert_same_rows(
        collect_rows(
            near_duplicate_vectors(
                _create_vectors_df(spark, unmatched_rows + duplicate_rows, "double")
            )
        ),
        expected,
    )


def test_empty_input(spark):
    assert collect_rows(near_duplicate_vectors(_create_vectors_df(spark, []))) == []
