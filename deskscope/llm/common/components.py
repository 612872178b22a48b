"""Compute the connected components of a distributed graph.

The algorithm alternates two steps that both preserve connectivity (based on Kiveris et al., "Connected Components in
MapReduce and Beyond"). Each task contracts its partition's edges into stars rooted at their smallest node, then a join
compresses paths by pointing every node at its grandparent. Edges are partitioned by their larger endpoint, so a
high-degree root never has all its edges shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.llm.common.batches import with_memory_release
from deskscope.operators.core.joins import null_safe_join
from deskscope.session import checkpoint_dataframe

EDGE_SCHEMA = "node long, parent long"


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots for edges ``src[i]``-``dst[i]``. A root is a component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield pa.record_batch(
            list(
                find_component_roots(
                    edges["node"].to_numpy(), edges["parent"].to_numpy()
                )
            ),
            ["node", "parent"],
        )


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    min_parents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return null_safe_join(edges_df, min_parents_df, ["parent"]).select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    role_counts_df = roles_df.groupBy("id").agg(
        (F.sum("is_child") + 1 - F.min("is_child")).alias("roles")
    )
    return role_counts_df.filter(F.col("roles") > 1).count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component_id``, given undirected edges between ``node`` and ``parent``.

    A component's ID is its smallest node, which is itself excluded from the result.
    """
    edges_df = edges_df.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    while True:
        edges_df = checkpoint_dataframe(
            edges_df.repartition("node").mapInArrow(
                with_memory_release(_contract_edges), EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges_df):
            return edges_df.toDF("node", "component_id")
        edges_df = _compress_paths(edges_df)


def with_component_id(
    df: DataFrame, id_column: str, components_df: DataFrame
) -> DataFrame:
    """Add ``component_id``, defaulting to the row's own ID when it isn't connected to a smaller one."""
    joined_df = df.join(
        components_df.toDF(id_column, "component_id"), id_column, "left"
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", id_column))
