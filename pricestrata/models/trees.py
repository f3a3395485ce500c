"""Array-backed regression trees, and ensembles that convert to tables and column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, when

from pricestrata.schemas import FEATURES, require_columns


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel arrays, one entry per node, with the root first.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, and otherwise to node
    ``left + 1``. A leaf is its own left child with an infinite threshold, so traversal stays
    there. ``cover`` is the number of training rows that reached each node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def constant(cls, value: float = 0.0, cover: float = 0.0) -> Tree:
        """Create a tree with a single leaf."""
        root = np.zeros(1, np.intp)
        threshold, values, covers = np.array([[np.inf], [value], [cover]])
        return cls(root, threshold, root, values, covers)

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.left == np.arange(len(self.left))

    @property
    def depth(self) -> int:
        """The number of splits on the longest root-to-leaf path."""
        level, depth = np.zeros(1, np.intp), 0
        while (internal := level[self.left[level] != level]).size:
            level = np.concatenate([self.left[internal], self.left[internal] + 1])
            depth = depth + 1
        return depth

    def route(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. ``matrix`` has shape (n_features, n_rows)."""
        n_rows = matrix.shape[1]
        flat_values = matrix.ravel()
        offsets = self.feature * n_rows
        rows = np.arange(n_rows)
        node = np.zeros(n_rows, np.intp)
        for _ in range(self.depth):
            goes_right = flat_values.take(
                offsets.take(node) + rows
            ) > self.threshold.take(node)
            node = self.left.take(node) + goes_right
        return node

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's leaf value."""
        return self.value.take(self.route(matrix))

    def predict_bins(self, bins: np.ndarray) -> np.ndarray:
        """Like :meth:`predict`, for bin indices that fit in a byte; cost is independent of depth.

        ANDs per-feature leaf bitmasks until one leaf remains (QuickScorer, Lucchese et al., 2015).
        """
        bin_indices = bins.astype(np.intp, copy=False)
        total = 0.0
        # Cache manually: before Python 3.12, cached_property holds a lock that cannot be pickled.
        if "masks" not in vars(self):
            vars(self)["masks"] = self._leaf_masks()
        for masks, values in vars(self)["masks"]:
            reachable = np.full(bins.shape[1], 2**64 - 1, np.uint64)
            for feature_bins, feature_masks in zip(bin_indices, masks):
                reachable &= feature_masks.take(feature_bins)
            total = total + values.take(np.bitwise_count(reachable - 1))
        return total

    def _leaf_masks(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build reachability bitmasks by feature and bin, and zero-padded values, per 64 leaves."""
        reachable = np.ones((len(self.left), self.feature.max() + 1, 256), bool)
        for node in np.flatnonzero(~self.is_leaf):
            left = self.left[node]
            goes_right = np.arange(256) > self.threshold[node]
            reachable[left : left + 2] = reachable[node]
            reachable[left : left + 2, self.feature[node]] &= [~goes_right, goes_right]
        leaves = np.flatnonzero(self.is_leaf)
        mask_blocks = []
        for block in np.split(leaves, range(64, len(leaves), 64)):
            bits = (
                reachable[block]
                << np.arange(len(block), dtype=np.uint64)[:, None, None]
            )
            mask_blocks.append(
                (bits.sum(axis=0), np.pad(self.value[block], (0, 65 - len(block))))
            )
        return mask_blocks

    def leaf_column(self, features: Sequence[str], node: int = 0) -> Column:
        """Express :meth:`route` as a native Spark expression; suitable for small trees."""
        left = int(self.left[node])
        if left == node:
            return lit(node)
        goes_left = col(features[self.feature[node]]) <= float(self.threshold[node])
        left_expr = self.leaf_column(features, left)
        right_expr = self.leaf_column(features, left + 1)
        return when(goes_left, left_expr).otherwise(right_expr)


@dataclass(frozen=True)
class Ensemble:
    """A model that predicts the sum of its ``trees``, the first of which is a constant."""

    trees: Sequence[Tree]
    features: Sequence[str] = FEATURES
    model_id: int | None = None

    def prediction(self) -> Column:
        """Build the prediction column with an Arrow UDF; null if any feature is missing.

        As nested CASE expressions, thousands of nodes would exceed Spark's codegen limits.
        """
        predict_fn = self.predictor()

        @arrow_udf("double")
        def predict(*values: pa.Array) -> pa.Array:
            matrix = as_matrix(values)
            return pa.array(predict_fn(matrix), mask=np.isnan(matrix).any(axis=0))

        return predict(*self.features)

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that sums all trees' predictions for an (n_features, n_rows) matrix.

        Each value is binned once against its feature's thresholds, and every tree looks up its
        leaf by bin index. Falls back to tree traversal if the bin indices do not fit in a byte.
        """
        trees = self.trees
        features = np.concatenate([tree.feature[~tree.is_leaf] for tree in trees])
        thresholds = np.concatenate([tree.threshold[~tree.is_leaf] for tree in trees])
        bin_edges = [
            np.unique(thresholds[features == i]) for i in range(len(self.features))
        ]
        if max(map(len, bin_edges)) > 255:
            return lambda matrix: sum(tree.predict(matrix) for tree in trees)

        binned_trees = []
        for tree in trees:
            bin_idx = np.array(
                [edges.searchsorted(tree.threshold) for edges in bin_edges]
            )
            binned_trees.append(
                replace(
                    tree, threshold=bin_idx[tree.feature, np.arange(len(tree.left))]
                )
            )

        def predict_binned(matrix: np.ndarray) -> np.ndarray:
            bins = np.array(list(map(np.searchsorted, bin_edges, matrix)))
            return sum(tree.predict_bins(bins) for tree in binned_trees)

        return predict_binned

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the ``model_id`` and ``prediction`` columns."""
        require_columns(features_df, self.features, "the table to score")
        model_id = lit(self.model_id).cast("long")
        return features_df.withColumns(
            {"model_id": model_id, "prediction": self.prediction()}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to its storage format, a DataFrame with one row per node."""
        feature_names = np.array(self.features)
        tables = [
            pa.table(
                {
                    "tree": np.full(len(tree.left), tree_idx, np.int32),
                    "node": np.arange(len(tree.left), dtype=np.int32),
                    "feature": pa.array(feature_names[tree.feature], mask=tree.is_leaf),
                    "threshold": pa.array(tree.threshold, mask=tree.is_leaf),
                    "left_child": pa.array(tree.left, pa.int32(), mask=tree.is_leaf),
                    "value": pa.array(tree.value, mask=~tree.is_leaf),
                    "cover": tree.cover.astype(np.int64),
                }
            )
            for tree_idx, tree in enumerate(self.trees)
        ]
        return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())

    @classmethod
    def from_frame(
        cls, nodes: DataFrame, features: Sequence[str] = FEATURES
    ) -> Ensemble:
        """Collect one model to the driver. Its size depends on the training budget, not data size."""
        features = tuple(nodes.first().asDict().get("features") or features)
        feature_index = {name: i for i, name in enumerate(features)}
        pdf = nodes.drop("features").toArrow().to_pandas().sort_values(["tree", "node"])
        if unknown := set(pdf["feature"].dropna()) - set(feature_index):
            raise ValueError(f"the model splits on unknown features: {sorted(unknown)}")
        trees = [
            Tree(
                feature=tree_pdf["feature"]
                .map(feature_index)
                .fillna(0)
                .to_numpy(np.intp),
                threshold=tree_pdf["threshold"].fillna(np.inf).to_numpy(),
                left=tree_pdf["left_child"].fillna(tree_pdf["node"]).to_numpy(np.intp),
                value=tree_pdf["value"].fillna(0.0).to_numpy(),
                cover=tree_pdf["cover"].to_numpy(float),
            )
            for _, tree_pdf in pdf.groupby("tree")
        ]
        return cls(
            trees, features, int(pdf["model_id"].max()) if "model_id" in pdf else None
        )


def as_matrix(values: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into an (n_columns, n_rows) float matrix, with NaN for null."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in values], dtype=float
    )
