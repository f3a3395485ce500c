"""Histogram-based split finding for gradient-boosted trees (Ke et al., 2017)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from pricestrata.models.trees import Tree

# Node IDs follow binary-heap numbering: the root is 1, and node n has children 2n and 2n + 1.
_ROOT = 1

# Minimum split gain relative to the leaf's own score, so that rounding error cannot cause a split.
_MIN_RELATIVE_GAIN = 1e-10

# Rows per block when building a leaf's histogram, sized to fit in the CPU cache.
_BLOCK_ROWS = 8_192

# (frontier node IDs, {ancestor ID: (feature, last left bin)}, sampled features, bin count)
FrontierSpec = tuple[tuple[int, ...], dict[int, tuple[int, int]], list[int], int]

# The hash key and bagging fraction that determine a tree's row sample.
BaggingSpec = tuple[int, float]


@dataclass(frozen=True)
class BoostParams:
    """Hyperparameters for growing each tree.

    Each tree samples a ``feature_fraction`` of the features and a ``bagging_fraction`` of the
    rows; rows are resampled every ``bagging_freq`` trees. ``lambda_l1`` and ``lambda_l2``
    regularise leaf values, and therefore also affect split selection.
    """

    learning_rate: float = 0.1
    num_leaves: int = 32
    feature_fraction: float = 1.0
    bagging_fraction: float = 1.0
    bagging_freq: int = 1
    min_data_in_leaf: int = 20
    lambda_l1: float = 0.0
    lambda_l2: float = 0.0

    def __post_init__(self) -> None:
        fractions = self.learning_rate, self.feature_fraction, self.bagging_fraction
        counts = self.num_leaves - 1, self.bagging_freq, self.min_data_in_leaf
        in_range = all(0 < fraction <= 1 for fraction in fractions) and min(counts) >= 1
        if not in_range or min(self.lambda_l1, self.lambda_l2) < 0:
            raise ValueError(f"out of range: {self}")

    @property
    def levels(self) -> int:
        """The minimum depth of a tree with ``num_leaves`` leaves."""
        return (self.num_leaves - 1).bit_length()

    def step(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Compute the optimal regularised leaf values from row counts and residual sums."""
        soft_thresholded = sums - np.clip(sums, -self.lambda_l1, self.lambda_l1)
        return soft_thresholded / np.maximum(counts + self.lambda_l2, 1)

    def score(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Compute the reduction in regularised squared error from applying :meth:`step`."""
        return self.step(counts, sums) ** 2 * (counts + self.lambda_l2)


class NodeSplit(NamedTuple):
    """A node's best split. ``sides`` holds the row count and residual sum of each child."""

    gain: float
    feature: int
    last_left_bin: int
    sides: list[list[float]]


@dataclass(frozen=True)
class TreeGrower:
    """Grows a tree leaf-wise (best-first), with no depth limit.

    Evaluating one leaf per pass over the data would be slow. Instead, the tree is built from all
    candidate splits found so far (``cuts``), and its whole ``frontier`` of unevaluated leaves is
    evaluated in one pass. A deeper split may then replace one with a lower gain. Once the frontier
    is empty, the tree is identical to one grown a single leaf at a time.
    """

    params: BoostParams
    features: np.ndarray
    bag_key: np.uint64
    bin_count: int
    frontier: tuple[int, ...] = (_ROOT,)
    cuts: dict[int, NodeSplit] = field(default_factory=dict)

    @classmethod
    def plant(
        cls,
        params: BoostParams,
        feature_count: int,
        bin_count: int,
        number: int,
        seed: int,
    ) -> TreeGrower:
        """Initialise the grower for tree ``number``, sampling its features and bagging key."""
        n_sampled = max(1, round(params.feature_fraction * feature_count))
        features = np.random.default_rng([seed, 0, number]).permutation(feature_count)[
            :n_sampled
        ]
        bag_rng = np.random.default_rng([seed, 1, number // params.bagging_freq])
        bag_key = bag_rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
        return cls(params, np.sort(features), bag_key, bin_count)

    @property
    def histogram_shape(self) -> tuple[int, int, int, int]:
        """The histogram's shape: (count or sum, frontier leaf, feature, bin)."""
        return 2, len(self.frontier), len(self.features), self.bin_count

    @property
    def bag(self) -> BaggingSpec | None:
        """The bagging spec, equal for trees with the same row sample; None without bagging."""
        fraction = self.params.bagging_fraction
        return (int(self.bag_key), fraction) if fraction < 1 else None

    def bags(self, hashes: np.ndarray) -> np.ndarray:
        """Return the in-bag row mask. It is hash-based, so a retried task samples the same rows."""
        return (hashes * self.bag_key) / 2.0**64 <= self.params.bagging_fraction

    def outline(self) -> FrontierSpec:
        """Return the spec for :func:`build_cell_histogram` as plain data, cheap to serialise."""
        ancestors = {
            node >> shift
            for node in self.frontier
            for shift in range(1, node.bit_length())
        }
        splits = {
            node: (self.cuts[node].feature, self.cuts[node].last_left_bin)
            for node in ancestors
        }
        return self.frontier, splits, self.features.tolist(), self.bin_count

    def halved(self) -> TreeGrower:
        """Return a copy with only the smaller sibling of each pair, for histogram subtraction."""
        if not self.cuts:
            return self
        child_stats = {
            node_id // 2: self.cuts[node_id // 2].sides for node_id in self.frontier
        }
        smaller = (
            2 * parent + (right[0] < left[0])
            for parent, (left, right) in child_stats.items()
        )
        return replace(self, frontier=tuple(smaller))

    def completed(
        self, partial_hist: np.ndarray, cache: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Derive the full histogram from that of :meth:`halved`, updating the node ``cache``."""
        for i, node_id in enumerate(self.halved().frontier):
            cache[node_id] = partial_hist[:, i]
            if node_id != _ROOT:
                sibling_hist = cache[node_id // 2] - cache[node_id]
                # Zero out empty bins, whose sums may hold rounding error from the subtraction.
                cache[node_id ^ 1] = np.where(sibling_hist[0] > 0, sibling_hist, 0.0)
        return np.stack([cache[node_id] for node_id in self.frontier], axis=1)

    def grown(self, histogram: np.ndarray) -> TreeGrower:
        """Evaluate the frontier from the ``histogram`` of all rows and return the next state."""
        splits = self.cuts | dict(
            zip(self.frontier, self._best_cuts(histogram), strict=True)
        )
        # The children of the last split within the leaf budget can never be split, so skip them.
        parents = _select_best_first_splits(splits, self.params.num_leaves - 2)
        frontier = tuple(
            2 * node_id + side
            for node_id in parents
            for side, (count, _) in enumerate(splits[node_id].sides)
            if 2 * node_id + side not in splits
            and count >= 2 * self.params.min_data_in_leaf
        )
        return replace(self, cuts=splits, frontier=frontier)

    def tree(self) -> Tree:
        """Build the tree from the splits found so far, with bin indices as thresholds."""
        parents = _select_best_first_splits(self.cuts, self.params.num_leaves - 1)
        n_nodes = 2 * len(parents) + 1
        feature = np.zeros(n_nodes, np.intp)
        threshold = np.full(n_nodes, np.inf)
        left = np.arange(n_nodes)
        index_by_id = {_ROOT: 0}
        node_stats = [np.sum(self.cuts[_ROOT].sides, axis=0)]
        for node_id in parents:
            split = self.cuts[node_id]
            idx = index_by_id[node_id]
            feature[idx], threshold[idx] = split.feature, split.last_left_bin
            left[idx] = index_by_id[2 * node_id] = len(node_stats)
            index_by_id[2 * node_id + 1] = len(node_stats) + 1
            node_stats += split.sides
        counts, sums = np.transpose(node_stats)
        values = self.params.learning_rate * self.params.step(counts, sums)
        return Tree(feature, threshold, left, values, counts)

    def _best_cuts(self, histogram: np.ndarray) -> list[NodeSplit]:
        """Find each frontier leaf's best split; the gain is 0 if no valid split lowers the loss."""
        params = self.params
        left = histogram.cumsum(axis=3)
        total = left[..., -1:]
        right = total - left
        parent_score = params.score(*total)
        gains = params.score(*left) + params.score(*right) - parent_score
        has_min_data = np.minimum(left[0], right[0]) >= params.min_data_in_leaf
        gains = np.where(
            has_min_data & (gains > _MIN_RELATIVE_GAIN * parent_score), gains, 0.0
        )

        feature_idx, bins = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), self.bin_count
        )
        best_idx = np.arange(len(gains)), feature_idx, bins
        child_stats = np.stack([left[:, *best_idx].T, right[:, *best_idx].T], axis=1)
        split_fields = gains[best_idx], self.features[feature_idx], bins, child_stats
        return list(map(NodeSplit, *(values.tolist() for values in split_fields)))


class RowPartitioner:
    """Partitions rows among the nodes of one growing tree, caching each node's row indices."""

    def __init__(self, bins: np.ndarray, bag_indices: np.ndarray):
        self._bins = bins
        self._rows = {_ROOT: bag_indices}

    def histogram(self, grower: TreeGrower, residuals: np.ndarray) -> np.ndarray:
        """Build the histogram of row counts and residual sums for each frontier leaf."""
        _, leaf_count, feature_count, bin_count = grower.histogram_shape
        feature_offsets = np.arange(feature_count)[:, None] * bin_count
        hist = np.zeros((2, leaf_count, feature_count * bin_count))
        for counts, sums, node_id in zip(*hist, grower.frontier, strict=True):
            leaf_rows = self._rows_at(node_id, grower.cuts)
            for start in range(0, len(leaf_rows), _BLOCK_ROWS):
                rows = leaf_rows[start : start + _BLOCK_ROWS]
                flat_idx = (
                    self._bins.take(rows, axis=1)[grower.features] + feature_offsets
                ).ravel()
                np.add.at(counts, flat_idx, 1.0)
                np.add.at(sums, flat_idx, np.tile(residuals.take(rows), feature_count))
        return hist.reshape(grower.histogram_shape)

    def _rows_at(self, node_id: int, splits: dict[int, NodeSplit]) -> np.ndarray:
        if node_id not in self._rows:
            split = splits[node_id // 2]
            parent_rows = self._rows_at(node_id // 2, splits)
            goes_right = (
                self._bins[split.feature].take(parent_rows) > split.last_left_bin
            )
            self._rows[node_id & ~1] = parent_rows.compress(~goes_right)
            self._rows[node_id | 1] = parent_rows.compress(goes_right)
        return self._rows[node_id]


def build_cell_histogram(
    spec: FrontierSpec, bins: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Build the frontier histogram from cells, each a pre-aggregated row count and residual sum."""
    frontier, splits, features, bin_count = spec
    # Vectorised comparisons on whole byte arrays are far cheaper than partitioning level by level.
    leaf_cells = dict.fromkeys(frontier)
    stack = [(_ROOT, counts > 0)]
    while stack:
        node_id, node_mask = stack.pop()
        if node_id in leaf_cells:
            leaf_cells[node_id] = np.flatnonzero(node_mask)
            continue
        feature, last_left_bin = splits[node_id]
        for child, compare in (
            (2 * node_id, np.less_equal),
            (2 * node_id + 1, np.greater),
        ):
            if child in splits or child in leaf_cells:
                child_mask = compare(bins[feature], last_left_bin)
                child_mask &= node_mask
                stack.append((child, child_mask))

    cell_idx = np.concatenate(list(leaf_cells.values()))
    offsets = (np.arange(len(leaf_cells)) * bin_count).repeat(
        list(map(len, leaf_cells.values()))
    )
    # Pack each count and sum into a complex number to accumulate both in one operation.
    packed_stats = np.empty(len(cell_idx), complex)
    packed_stats.real, packed_stats.imag = counts.take(cell_idx), sums.take(cell_idx)
    hist = np.zeros((len(features), len(leaf_cells) * bin_count), complex)
    for feature_hist, feature in zip(hist, features, strict=True):
        np.add.at(feature_hist, offsets + bins[feature].take(cell_idx), packed_stats)
    by_leaf = hist.reshape(len(features), len(leaf_cells), bin_count).swapaxes(0, 1)
    return np.stack([by_leaf.real, by_leaf.imag])


def _select_best_first_splits(
    splits: dict[int, NodeSplit], max_splits: int
) -> list[int]:
    """Return the IDs of up to ``max_splits`` evaluated nodes to split, in best-first order."""
    heap = [(-splits[_ROOT].gain, _ROOT)]
    selected = []
    while heap and heap[0][0] < 0 and len(selected) < max_splits:
        selected.append(node_id := heapq.heappop(heap)[1])
        for child in (2 * node_id, 2 * node_id + 1):
            if child in splits:
                heapq.heappush(heap, (-splits[child].gain, child))
    return selected
