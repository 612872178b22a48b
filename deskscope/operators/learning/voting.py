"""Vectorized random forest inference over batches of encoded rows.

MLlib evaluates one row at a time against all trees, which together exceed the CPU cache. This module evaluates one
tree at a time against a whole batch. Votes are summed in the same order, so the sums are bitwise identical.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of a forest trained on zero-based feature codes. Node count is bounded by tree count and depth."""

    nodes: pa.Table

    @classmethod
    def read(cls, spark: SparkSession, model_dir: str) -> TreeEnsemble:
        """Load the trees of the MLlib forest saved in ``model_dir``."""
        fields = [
            "id",
            "prediction",
            "impurityStats",
            "leftChild",
            "rightChild",
            "split.*",
        ]
        nodes_df = spark.read.parquet(f"{model_dir}/data").select(
            "treeID", *[f"nodeData.{name}" for name in fields]
        )
        return cls(
            nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
        )

    def class_votes(self, codes: Column) -> Column:
        """Return each class's leaf probability summed across trees, for an array of feature codes."""
        weights = np.array(self.nodes["impurityStats"].to_pylist())
        totals = weights.cumsum(axis=1)[:, -1:]
        return self._leaf_sums(
            codes,
            np.divide(weights, totals, out=np.zeros_like(weights), where=totals != 0),
        )

    def mean(self, codes: Column) -> Column:
        """Return the mean leaf prediction across trees, for an array of feature codes."""
        sums = self._leaf_sums(codes, self.nodes["prediction"].to_numpy()[:, None])
        return sums[0] / len(self.nodes["treeID"].unique())

    def _steps(self) -> tuple[list[np.ndarray], int]:
        """Return each node's code-to-next-node table, whose last entry covers all higher codes, and the max depth."""
        columns = [
            "id",
            "leftChild",
            "rightChild",
            "leftCategoriesOrThreshold",
            "numCategories",
        ]
        transitions, depths = [], [0] * len(self.nodes)
        for node, (node_id, left, right, split_values, num_categories) in enumerate(
            zip(*self.nodes.select(columns).to_pydict().values())
        ):
            if left < 0:
                transitions.append(np.full(1, node, np.int32))
                continue
            root = node - node_id
            next_nodes = np.full(
                int(max(split_values, default=0)) + 2, root + right, np.int32
            )
            next_nodes[
                slice(-1) if num_categories < 0 else np.array(split_values, int)
            ] = (root + left)
            transitions.append(next_nodes)
            depths[root + left] = depths[root + right] = depths[node] + 1
        return transitions, max(depths)

    def _leaf_sums(self, codes: Column, node_values: np.ndarray) -> Column:
        transitions, max_depth = self._steps()
        sizes = np.array([len(table) for table in transitions])
        next_nodes = np.concatenate(transitions)
        node_offsets = sizes.cumsum() - sizes
        max_codes = sizes - 1
        feature_indices = self.nodes["featureIndex"].to_numpy().clip(0).astype(np.intp)
        roots = np.flatnonzero(self.nodes["id"].to_numpy() == 0)

        @F.arrow_udf("array<double>")
        def leaf_sums(batch: pa.Array) -> pa.Array:
            flat_codes = batch.values.to_numpy().astype(np.intp)
            row_offsets = batch.offsets.to_numpy()[:-1].astype(np.intp)
            sums = np.zeros((len(batch), node_values.shape[1]))
            for root in roots:
                node = root
                for _ in range(max_depth):
                    code = np.minimum(
                        flat_codes.take(row_offsets + feature_indices.take(node)),
                        max_codes.take(node),
                    )
                    node = next_nodes.take(node_offsets.take(node) + code).astype(
                        np.intp
                    )
                sums += node_values.take(node, axis=0)
            return pa.FixedSizeListArray.from_arrays(
                sums.ravel(), node_values.shape[1]
            ).cast(pa.list_(pa.float64()))

        return leaf_sums(codes)
