"""Binned, distributed training data and the Spark jobs that build histograms from it.

Rows with the same bin in every feature form a cell, which no tree can split. Rows are shuffled by
cell once, packed into chunks of arrays and cached. Each new bagging sample takes one pass over the
rows to compute the mean label per cell. A cell has a single prediction, so each tree's residuals
can be derived from those means without the rows. The many passes that grow the tree read only the
residual sums, and tasks return only fixed-size histograms.

Chunks are immutable. Each prediction update creates a new cached copy, which is periodically
checkpointed to shared storage, so losing an executor only requires recomputing its own chunks
from the last checkpoint.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from pricestrata.functions.numeric import stable_mean
from pricestrata.models.growth import (
    BaggingSpec,
    FrontierSpec,
    RowPartitioner,
    TreeGrower,
    build_cell_histogram,
)
from pricestrata.models.trees import Tree
from pricestrata.schemas import FEATURES, KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources.files import ScratchDirectory
from pricestrata.sources.scratch import cached, planned_with, create_scratch_dir, stage

_CHUNK_SCHEMA = (
    "split long, is_train boolean, bins binary, sizes binary, predictions binary, "
    "hashes binary, labels binary, "
    "means binary, scatter binary, bag_sizes binary, bag_means binary"
)
_CELL_SCHEMA = "split long, errors binary, bins binary, counts binary, sums binary"
_PARTIAL_AGGREGATE_SCHEMA = "model long, tallies binary"

# A chunk's working arrays should fit in the CPU cache.
_CHUNK_ROWS = 60_000
_COUNT_DTYPE = np.min_scalar_type(_CHUNK_ROWS)

# Approximate cells per histogram batch, large enough that even a small leaf gets a fair number.
_AGGREGATION_BATCH_CELLS = 250_000

# Rows are divided evenly among tasks, within these limits. Each task reads them chunk by chunk.
MIN_TASK_ROWS, MAX_TASK_ROWS = 40_000, 8_000_000

# A split's cells are hashed into buckets of at most about this many rows, each sorted in memory.
MAX_LOT_ROWS = 2_000_000

# Rows per bucketing batch, large enough to avoid tiny chunks when there are many buckets.
_DISTRIBUTION_BATCH_ROWS = 240_000

# Read one file per task: stop Spark from splitting files or combining them into one partition.
_TASK_PER_FILE_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"),
    str(1 << 40),
)

# Send chunks to Python one at a time, so that Arrow buffers are reused instead of grown.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(256 << 10)}

# Partial histograms above this total size are tree-reduced with this fan-in before collection.
MAX_COLLECTED_BYTES = 128 << 20
_FAN_IN = 32

# Default number of bins per feature. A bin index must fit in a byte.
BINS = 64

# Quantiles per bin, sketched for each feature and row group, from which bin edges are chosen.
_SKETCH_POINTS_PER_BIN = 4
_SKETCH_ACCURACY = 1_000

# Number of cache-only prediction updates allowed between checkpoints.
MAX_CACHED_ADVANCES = 8

# A row's role in a split (unused, training or validation), encoded as one byte.
_RESTS, _TRAINS, _SCORES = 0, 1, 2

# An odd multiplier that mixes bin indices into the high bits of a hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Split:
    """The training filter, validation filter and label column for a model."""

    train: Column
    valid: Column | None = None
    label: Column | str = LABEL_COLUMN


class SplitSummary(NamedTuple):
    """A split's row counts, plus the mean label and bin edges of its training rows only."""

    n_train: int
    n_valid: int
    mean_label: float
    edges: list[np.ndarray]


class HistogramRequest(NamedTuple):
    """The state needed to build histograms for a model's next tree, grown by ``sapling``.

    ``line`` is the model's index into the predictions in its split's chunks. ``pending`` holds the
    finished trees not yet applied to those predictions. ``keeps_bag`` is true if the following
    tree will use the same bagging sample.
    """

    split: int
    line: int
    pending: Sequence[Tree]
    sapling: TreeGrower
    keeps_bag: bool = False


class HistogramResult(NamedTuple):
    """A model's sums of squared errors and the histogram of its current tree's frontier."""

    train_error: float
    valid_error: float
    histogram: np.ndarray


class _Chunk(NamedTuple):
    """A block of rows from one split, grouped by cell.

    The per-cell arrays are ``bins`` (features x cells), ``sizes`` and ``predictions``
    (models x cells). The per-row arrays are ``hashes`` and ``labels``.

    An aggregated chunk replaces the per-row arrays with ``means`` (the mean label per cell),
    ``scatter`` (the total within-cell sum of squares), and ``bag_sizes`` and ``bag_means``
    (models x cells, covering only the models that use bagging).
    """

    split: int
    is_train: bool
    bins: np.ndarray
    sizes: np.ndarray
    predictions: np.ndarray
    hashes: np.ndarray
    labels: np.ndarray
    means: np.ndarray = np.empty(0)
    scatter: np.ndarray = np.empty(0)
    bag_sizes: np.ndarray = np.empty(0)
    bag_means: np.ndarray = np.empty(0)

    @classmethod
    def of_rows(
        cls,
        split: int,
        is_train: bool,
        bins: np.ndarray,
        hashes: np.ndarray,
        labels: np.ndarray,
    ) -> _Chunk:
        """Build a chunk, grouping consecutive rows with identical bins into one cell."""
        starts = np.flatnonzero(
            np.append(True, (bins[:, 1:] != bins[:, :-1]).any(axis=0))
        )
        sizes = np.diff(starts, append=len(labels)).astype(np.int32)
        empty_preds = np.empty((0, len(sizes)))
        return cls(
            split,
            is_train,
            bins.take(starts, axis=1),
            sizes,
            empty_preds,
            hashes,
            labels,
        )

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_Chunk]:
        for batch in batches:
            for split, is_train, *blobs in zip(*batch.columns):
                dtypes = (
                    np.uint8,
                    np.int32,
                    float,
                    np.uint64,
                    float,
                    float,
                    float,
                    _COUNT_DTYPE,
                    float,
                )
                flat = cls(
                    split.as_py(), is_train.as_py(), *map(_blob_to_array, blobs, dtypes)
                )
                fields_2d, n_cells = (
                    "bins",
                    "predictions",
                    "bag_sizes",
                    "bag_means",
                ), len(flat.sizes)
                yield flat._replace(
                    **{
                        name: getattr(flat, name).reshape(-1, n_cells)
                        for name in fields_2d
                    }
                )

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.bins.repeat(self.sizes, axis=1), self.hashes, self.labels

    def condensed(self, requests: Sequence[HistogramRequest] = ()) -> _Chunk:
        """Aggregate rows into per-cell statistics, including the bagging samples of ``requests``."""
        if not len(self.labels):
            return self
        cell_ids = np.arange(len(self.sizes)).repeat(self.sizes)
        # Sum offsets from each cell's first label, so that identical labels give an exact mean.
        first_labels = self.labels.take(self.sizes.cumsum() - self.sizes)
        offsets = self.labels - first_labels.take(cell_ids)
        means = first_labels + np.bincount(cell_ids, offsets) / self.sizes
        growers = [
            req.sapling
            for req in self.own(requests)
            if self.is_train and req.sapling.bag
        ]
        bag_masks = [grower.bags(self.hashes) for grower in growers]
        shape = len(bag_masks), len(self.sizes)
        bag_sizes = np.reshape(
            [np.bincount(cell_ids, mask) for mask in bag_masks], shape
        )
        bag_sums = np.reshape(
            [np.bincount(cell_ids, offsets * mask) for mask in bag_masks], shape
        )
        return self._replace(
            hashes=self.hashes[:0],
            labels=self.labels[:0],
            means=means,
            scatter=np.square(self.labels - means.take(cell_ids)).sum(keepdims=True),
            bag_sizes=bag_sizes.astype(_COUNT_DTYPE),
            bag_means=first_labels + bag_sums / np.maximum(bag_sizes, 1),
        )

    def own(self, requests: Sequence[HistogramRequest]) -> list[HistogramRequest]:
        return [request for request in requests if request.split == self.split]

    def predictions_of(
        self, requests: Sequence[HistogramRequest]
    ) -> Iterator[np.ndarray]:
        bins = self.bins.astype(np.intp)
        for request in self.own(requests):
            base_preds = (
                self.predictions[request.line] if len(self.predictions) else 0.0
            )
            yield sum((tree.predict_bins(bins) for tree in request.pending), base_preds)


class _CellBatch(NamedTuple):
    """Training cells of one split, with the squared errors of the source rows.

    For each of the split's models, ``counts`` holds the in-bag row count per cell, ``sums`` holds
    the residual sums of those rows, and ``errors`` holds the training and validation errors.
    """

    split: int
    errors: np.ndarray
    bins: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_chunk(
        cls, chunk: _Chunk, requests: Sequence[HistogramRequest]
    ) -> _CellBatch:
        chunk, requests = chunk.condensed(requests), chunk.own(requests)
        bins = chunk.bins if chunk.is_train else chunk.bins[:, :0]
        shape = len(requests), bins.shape[1]
        errors = np.zeros((shape[0], 2))
        counts = np.empty(shape, _COUNT_DTYPE)
        sums = np.empty(shape)
        bag_stats = zip(chunk.bag_sizes, chunk.bag_means)
        for i, predictions in enumerate(chunk.predictions_of(requests)):
            cell_sse = (chunk.sizes * np.square(chunk.means - predictions)).sum()
            errors[i, 0 if chunk.is_train else 1] = chunk.scatter[0] + cell_sse
            if chunk.is_train:
                uses_bagging = requests[i].sapling.bag
                sizes, means = (
                    next(bag_stats) if uses_bagging else (chunk.sizes, chunk.means)
                )
                counts[i], sums[i] = sizes, sizes * (means - predictions)
        return cls(chunk.split, errors, bins, counts, sums)

    @classmethod
    def read(
        cls, batches: Iterable[pa.RecordBatch], feature_count: int
    ) -> Iterator[_CellBatch]:
        for batch in batches:
            for split, *blobs in zip(*batch.columns):
                errors, bins, *stats = map(
                    _blob_to_array, blobs, (float, np.uint8, _COUNT_DTYPE, float)
                )
                errors, bins = errors.reshape(-1, 2), bins.reshape(feature_count, -1)
                stats = [stat.reshape(len(errors), -1) for stat in stats]
                yield cls(split.as_py(), errors, bins, *stats)

    @classmethod
    def joined(cls, parts: Iterable[_CellBatch], size: int) -> Iterator[_CellBatch]:
        """Concatenate consecutive ``parts`` of a split into batches of about ``size`` cells."""
        for group in _batch_by_size(parts, lambda part: part.bins.shape[1], size):
            splits, errors, *fields = zip(*group)
            yield cls(
                splits[0],
                sum(errors),
                *(np.concatenate(arrays, axis=1) for arrays in fields),
            )


class InMemorySplit:
    """A split small enough to train on inside one task, with no round trips to the driver."""

    def __init__(self, chunks: Sequence[_Chunk]):
        self._parts = []
        for _, (bins, hashes, labels) in _rows_by_role(chunks):
            # Chunks arrive in any order; sort by hash so floating-point sums are deterministic.
            order = np.argsort(hashes)
            self._parts.append(
                [array.take(order, axis=-1) for array in (bins, hashes, labels)]
            )

    def answer(
        self, pending_trees: Sequence[Tree], grower: TreeGrower
    ) -> HistogramResult:
        """Apply ``pending_trees`` to the residuals and return the errors and frontier histogram.

        ``pending_trees`` must be non-empty on the first call for each new tree.
        """
        (bins, hashes, residuals), *valid_parts = self._parts
        if pending_trees:
            for part_bins, _, part_residuals in self._parts:
                part_residuals -= sum(tree.predict(part_bins) for tree in pending_trees)
            self._plot = RowPartitioner(bins, np.flatnonzero(grower.bags(hashes)))
        return HistogramResult(
            float(np.square(residuals).sum()),
            float(sum(np.square(part[-1]).sum() for part in valid_parts)),
            self._plot.histogram(grower, residuals),
        )


class AggregatedCells:
    """Per-cell residual sums for a set of models, used to grow one tree for each model."""

    def __init__(
        self,
        cells_df: DataFrame,
        splits: Mapping[int, int],
        feature_count: int,
        tasks_per_split: int,
    ):
        self._cells, self._splits = cells_df, splits
        self._feature_count = feature_count
        self._split_tasks = tasks_per_split

    def tally(self, growers: Mapping[int, TreeGrower]) -> dict[int, HistogramResult]:
        """Compute the frontier histograms of any number of models in one pass over the cells."""
        frontier_specs = {model: grower.outline() for model, grower in growers.items()}
        histogram_fn = partial(
            _compute_histograms, frontier_specs, self._splits, self._feature_count
        )
        split_ids = ", ".join(sorted({str(self._splits[model]) for model in growers}))
        partials_df = self._cells.filter(f"split IN ({split_ids})").mapInArrow(
            histogram_fn, _PARTIAL_AGGREGATE_SCHEMA
        )
        total_bytes = 8 * sum(
            math.prod(grower.histogram_shape) for grower in growers.values()
        )
        n_partials = self._split_tasks
        while n_partials > 1 and n_partials * total_bytes > MAX_COLLECTED_BYTES:
            n_partials = math.ceil(n_partials / _FAN_IN)
            partition_id = col("model") * n_partials + spark_partition_id() % n_partials
            partials_df = _send(
                partials_df, partition_id, (max(growers) + 1) * n_partials
            )
            partials_df = partials_df.mapInArrow(
                _merge_histograms, _PARTIAL_AGGREGATE_SCHEMA
            )
        totals = _sum_histograms(partials_df.toArrow().to_batches())
        return {
            model: _unpack_histogram(grower, totals[model])
            for model, grower in growers.items()
        }


class _CachedChunks(NamedTuple):
    """Cached chunks, their checkpoint directory, and the number of updates since that checkpoint."""

    chunks: DataFrame
    folder: ScratchDirectory
    advances: int = 0

    @classmethod
    def keep(cls, chunks_df: DataFrame) -> _CachedChunks:
        scratch_dir = create_scratch_dir(chunks_df.sparkSession)
        staged_df = stage(chunks_df, scratch_dir)
        # Every pass has per-task overhead and waits for the largest task. The files are evenly
        # sized, so read one per task.
        with planned_with(chunks_df.sparkSession, _TASK_PER_FILE_CONF):
            staged_df.persist().count()
        return cls(staged_df, scratch_dir)

    def advanced(self, chunks_df: DataFrame) -> _CachedChunks:
        if self.advances >= MAX_CACHED_ADVANCES:
            return self.keep(chunks_df)
        chunks_df.persist().count()
        return _CachedChunks(chunks_df, self.folder, self.advances + 1)


class _CondensedCache(NamedTuple):
    """Cached aggregated chunks and the per-model bagging specs they were aggregated for."""

    chunks: DataFrame
    bags: dict[int, BaggingSpec | None]


class BinnedRows:
    """Complete ``rows`` (no missing values), binned and cached for each of ``splits``.

    ``with_refit`` bins all rows in the same pass, as an extra split that is fitted separately.
    If any split has more than ``max_kept_rows`` rows, all rows are aggregated into cells up front.
    That is sufficient unless a model uses bagging or is fitted with :meth:`in_tasks`.

    Use as a context manager to release the cache and delete the staged files on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        splits: Sequence[Split],
        features: Sequence[str] = FEATURES,
        bins: int = BINS,
        with_refit: bool = False,
        max_kept_rows: float = math.inf,
    ):
        if not 2 <= bins <= 256:
            raise ValueError(f"need 2 to 256 bins, got {bins}")
        self.features = features
        self.splits = range(len(splits))
        self.refit_split = len(splits) if with_refit else None
        self.summaries = _summarise_splits(
            *_tag_split_roles(rows, splits, features), len(features), bins
        )

        split_sizes = [summary.n_train + summary.n_valid for summary in self.summaries]
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks, bucket_counts = _allocate_buckets(split_sizes, cores)
        if with_refit:
            splits = [*splits, Split(lit(True))]
            self.summaries += _summarise_splits(
                *_tag_split_roles(rows, splits[-1:], features), len(features), bins
            )
            bucket_counts.append(
                n_tasks
                * math.ceil(self.summaries[-1].n_train / (n_tasks * MAX_LOT_ROWS))
            )
        self._split_tasks = [min(n_tasks, n_buckets) for n_buckets in bucket_counts]
        self._has_rows = all(
            s.n_train + s.n_valid <= max_kept_rows for s in self.summaries
        )
        tagged_df, label_cols = _tag_split_roles(rows, splits, features)
        bucket_fn = partial(
            _bin_and_bucket_rows,
            self.summaries,
            label_cols,
            bucket_counts,
            bins,
            self._has_rows,
        )
        bucketed_df = tagged_df.mapInArrow(bucket_fn, f"{_CHUNK_SCHEMA}, lot long")
        shuffled_df = _send(
            bucketed_df, col("lot") % n_tasks, n_tasks
        ).sortWithinPartitions("lot")
        chunks_df = shuffled_df.mapInArrow(
            partial(_group_rows_by_cell, self._has_rows), _CHUNK_SCHEMA
        )
        self._labels = self._current = _CachedChunks.keep(chunks_df)
        self._drawn: _CondensedCache | None = None

    def __enter__(self) -> BinnedRows:
        return self

    def __exit__(self, *_) -> None:
        self.rewind()
        self._labels.chunks.unpersist()
        self._labels.folder.discard()

    def in_tasks(
        self, jobs: Sequence[tuple[int, Callable[[InMemorySplit], object]]]
    ) -> list:
        """Run each job in its own task with its split in memory. Results must be plain data."""
        self._require_rows()
        job_ids = [
            F.array(
                *[lit(i) for i, (job_split, _) in enumerate(jobs) if job_split == split]
            )
            for split in range(len(self.summaries))
        ]
        replicated_df = self._labels.chunks.withColumn(
            "job", explode(F.array(*job_ids)[col("split")])
        )

        def run_job(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            job_id = table["job"][0].as_py()
            rows = InMemorySplit(
                list(_Chunk.read(table.drop_columns("job").to_batches()))
            )
            _, job = jobs[job_id]
            yield pa.record_batch(
                {"job": [job_id], "result": [pickle.dumps(job(rows))]}
            )

        results_df = _send(replicated_df, col("job"), len(jobs)).mapInArrow(
            run_job, "job long, result binary"
        )
        return [pickle.loads(result) for _, result in sorted(results_df.collect())]

    @contextmanager
    def summed(
        self, requests: Mapping[int, HistogramRequest]
    ) -> Iterator[AggregatedCells]:
        """Sum the residuals per cell for any number of models in one pass over the chunks."""
        splits = {model: request.split for model, request in requests.items()}
        chunks_df = self._chunks_for(requests)
        cells_df = chunks_df.mapInArrow(
            partial(_sum_cells, list(requests.values())), _CELL_SCHEMA
        )
        tasks_per_split = max(self._split_tasks[split] for split in splits.values())
        with planned_with(cells_df.sparkSession, _SMALL_ARROW_BATCH_CONF), cached(
            cells_df
        ) as cached_df:
            yield AggregatedCells(
                cached_df, splits, len(self.features), tasks_per_split
            )

    def advance(self, requests: Sequence[HistogramRequest]) -> None:
        """Apply pending trees to the predictions, keeping only those of ``requests``, in order."""
        split_ids = ", ".join({str(request.split) for request in requests})
        chunks_df = self._current.chunks.filter(f"split IN ({split_ids})")
        updated_df = chunks_df.mapInArrow(
            partial(_update_predictions, requests), _CHUNK_SCHEMA
        )
        with planned_with(chunks_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
            self._move_to(self._current.advanced(updated_df))

    def rewind(self) -> None:
        """Reset to the initial chunks without predictions, from which all new models start."""
        self._move_to(self._labels)

    def _chunks_for(self, requests: Mapping[int, HistogramRequest]) -> DataFrame:
        """Return the chunks for ``requests``, caching bagging samples that several trees share."""
        bagging_specs = {
            model: request.sapling.bag for model, request in requests.items()
        }
        if any(bagging_specs.values()):
            self._require_rows()
        if self._drawn and self._drawn.bags == bagging_specs:
            return self._drawn.chunks
        self._forget_bags()
        split_ids = sorted({request.split for request in requests.values()})
        chunks_df = self._current.chunks.filter(col("split").isin(split_ids))
        if self._has_rows and all(request.keeps_bag for request in requests.values()):
            chunks_df = chunks_df.mapInArrow(
                partial(_condense_chunks, list(requests.values())), _CHUNK_SCHEMA
            )
            with planned_with(chunks_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
                self._drawn = _CondensedCache(chunks_df.persist(), bagging_specs)
        return chunks_df

    def _require_rows(self) -> None:
        if not self._has_rows:
            raise ValueError(
                "this fit needs single rows, but only their cells were kept"
            )

    def _forget_bags(self) -> None:
        if self._drawn:
            self._drawn.chunks.unpersist()
        self._drawn = None

    def _move_to(self, new_cache: _CachedChunks) -> None:
        self._forget_bags()
        if self._current is not self._labels:
            self._current.chunks.unpersist()
        if self._current.folder not in (self._labels.folder, new_cache.folder):
            self._current.folder.discard()
        self._current = new_cache


def _tag_split_roles(
    rows: DataFrame, splits: Sequence[Split], features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Select each row's roles, labels, features and hash, and return each split's label column.

    To reduce the cost of serialising to Python, the roles are packed into one value and a label
    shared by several splits is sent only once.
    """
    roles, label_exprs, label_cols = [], {}, []
    unused_role, train_role, valid_role = (
        lit(bytes([role])) for role in (_RESTS, _TRAINS, _SCORES)
    )
    for split in splits:
        role = when(split.train, train_role)
        role = role if split.valid is None else role.when(split.valid, valid_role)
        roles.append(role.otherwise(unused_role))
        label_cols.append(
            f"label_{[other.label is split.label for other in splits].index(True)}"
        )
        label = col(split.label) if isinstance(split.label, str) else split.label
        label_exprs[label_cols[-1]] = label.cast("double")
    tagged_df = rows.select(
        concat(*roles).alias("roles"),
        *[label.alias(name) for name, label in label_exprs.items()],
        F.array(*[col(name).cast("double") for name in features]).alias("features"),
        xxhash64(*KEY_COLUMNS).alias("hash"),
    )
    return tagged_df, label_cols


def _summarise_splits(
    tagged_df: DataFrame, labels: Sequence[str], feature_count: int, bins: int
) -> list[SplitSummary]:
    """Sketch quantiles per role combination in one pass, then merge the groups for each split."""
    n_quantiles = _SKETCH_POINTS_PER_BIN * bins
    levels = ", ".join(f"{step / n_quantiles}D" for step in range(1, n_quantiles + 1))
    sketches = [
        expr(f"percentile_approx(features[{i}], array({levels}), {_SKETCH_ACCURACY})")
        for i in range(feature_count)
    ]
    mean_labels = [stable_mean(col(name)) for name in labels]
    groups = (
        tagged_df.groupBy("roles")
        .agg(
            count("*").alias("size"),
            F.array(*mean_labels).alias("means"),
            F.array(*sketches).alias("points"),
        )
        .collect()
    )
    return [
        _merge_group_summaries(sorted(groups), split, bins)
        for split in range(len(labels))
    ]


def _merge_group_summaries(
    groups: Sequence[Row], split: int, bins: int
) -> SplitSummary:
    train_groups = [group for group in groups if group.roles[split] == _TRAINS]
    if not train_groups:
        raise ValueError("there are no training rows to fit trees to")
    sizes, means = zip(*[(group.size, group.means[split]) for group in train_groups])
    return SplitSummary(
        n_train=sum(sizes),
        n_valid=sum(group.size for group in groups if group.roles[split] == _SCORES),
        mean_label=float(
            np.clip(np.average(means, weights=sizes), min(means), max(means))
        ),
        edges=[
            _compute_bin_edges(quantiles, sizes, bins)
            for quantiles in zip(*[group.points for group in train_groups])
        ],
    )


def _compute_bin_edges(
    quantiles: Sequence[Sequence[float]], sizes: Sequence[int], bins: int
) -> np.ndarray:
    """Compute upper edges of equal-frequency bins from evenly spaced per-group ``quantiles``."""
    levels = np.arange(1, bins) / bins
    weights = np.repeat(sizes, len(quantiles[0]))
    return np.unique(
        np.quantile(np.ravel(quantiles), levels, weights=weights, method="inverted_cdf")
    )


def _send(rows: DataFrame, task: Column, task_count: int) -> DataFrame:
    """Repartition ``rows`` using ``task`` as each row's partition ID."""
    keyed_df = rows.withColumn("task", task.cast("int"))
    return keyed_df.repartitionById(task_count, "task").drop("task")


def _allocate_buckets(split_sizes: Sequence[int], cores: int) -> tuple[int, list[int]]:
    """Return the task count and the number of buckets per split.

    Tasks fill all cores in whole waves where possible, and each gets the same number of buckets.
    """
    waves = math.ceil(sum(split_sizes) / (cores * MAX_TASK_ROWS))
    n_tasks = min(
        cores * waves, max(len(split_sizes), sum(split_sizes) // MIN_TASK_ROWS)
    )
    bucket_counts = [math.ceil(size / MAX_LOT_ROWS) for size in split_sizes]
    while sum(bucket_counts) % n_tasks:
        bucket_counts[np.argmax(np.divide(split_sizes, bucket_counts))] += 1
    return n_tasks, bucket_counts


def _bin_and_bucket_rows(
    summaries: Sequence[SplitSummary],
    labels: Sequence[str],
    lots: Sequence[int],
    bin_limit: int,
    keep_hashes: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin tagged rows using each split's own edges and assign them to buckets by cell.

    Each value is searched once in the merged edges of all splits, and a lookup table maps that
    position to its bin in each split. Hashes do not compress, so they are shuffled only when
    individual rows need to be identified later.
    """
    merged_edges = [
        np.unique(np.concatenate(edges)) for edges in zip(*[s.edges for s in summaries])
    ]
    upper_bounds = [np.append(edges, np.nan) for edges in merged_edges]
    bin_lookups = [
        [np.uint8(idx) for idx in map(np.searchsorted, s.edges, upper_bounds)]
        for s in summaries
    ]
    bucket_offsets = [0, *accumulate(lots)]
    for table in _rebatch(batches, _DISTRIBUTION_BATCH_ROWS):
        hashes = table["hash"].to_numpy().view(np.uint64)
        roles = np.frombuffer(b"".join(table["roles"].to_numpy()), np.uint8)
        values = table["features"].combine_chunks().flatten().to_numpy()
        roles, values = (flat.reshape(len(hashes), -1).T for flat in (roles, values))
        label_values = {
            name: table[name].combine_chunks().to_numpy() for name in set(labels)
        }
        positions = list(map(np.searchsorted, merged_edges, values))
        for (split, summary), role in product(enumerate(summaries), (_TRAINS, _SCORES)):
            if not len(selected := np.flatnonzero(roles[split] == role)):
                continue
            bins = np.array(
                [
                    lookup.take(pos.take(selected))
                    for lookup, pos in zip(bin_lookups[split], positions)
                ]
            )
            arrays = bins, hashes[selected], label_values[labels[split]][selected]
            # Estimate the skew: a cell is never larger than a bin, and each edge lost to tied
            # values adds 1 / bin_limit of the rows to a bin.
            max_cell_fraction = (bin_limit - max(map(len, summary.edges))) / bin_limit
            records = []
            for bucket, indices in enumerate(
                _assign_buckets(*arrays[:2], lots[split], max_cell_fraction)
            ):
                if len(indices):
                    bucket_arrays = _take_rows(indices, *arrays, keep_hashes)
                    chunk = _Chunk.of_rows(split, role == _TRAINS, *bucket_arrays)
                    records.append(
                        _to_record(chunk) | {"lot": bucket_offsets[split] + bucket}
                    )
            yield pa.RecordBatch.from_pylist(records)


def _take_rows(
    rows: np.ndarray,
    bins: np.ndarray,
    hashes: np.ndarray,
    labels: np.ndarray,
    keep_hashes: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    selected_hashes = hashes.take(rows) if keep_hashes else hashes[:0]
    return bins.take(rows, axis=1), selected_hashes, labels.take(rows)


def _assign_buckets(
    bins: np.ndarray, hashes: np.ndarray, lots: int, max_cell_fraction: float
) -> list[np.ndarray]:
    """Return the row indices of each bucket.

    To limit skew, every cell is salted across as many buckets as a cell holding
    ``max_cell_fraction`` of the rows would fill.
    """
    salt = hashes % max(1, int(lots * max_cell_fraction))
    bucket_ids = ((_hash_cells(bins) + salt) % lots).astype(np.min_scalar_type(lots))
    ends = np.bincount(bucket_ids, minlength=lots).cumsum()
    return np.split(np.argsort(bucket_ids, kind="stable"), ends[:-1])


def _hash_cells(bins: np.ndarray) -> np.ndarray:
    """Return a 40-bit hash of each row's bins, identical for all rows in a cell."""
    cell_hashes = np.zeros(bins.shape[1], np.uint64)
    for feature_bins in bins:
        cell_hashes += feature_bins
        cell_hashes *= _HASH_MULTIPLIER
    return cell_hashes >> 24


def _group_rows_by_cell(
    keep_rows: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort each bucket so that a cell's rows are contiguous, and repack them into chunks."""
    for bucket_chunks in _iter_buckets(batches):
        for is_train, (bins, hashes, labels) in _rows_by_role(bucket_chunks):
            # Fix the order within each cell so floating-point sums are deterministic.
            tiebreaker = (
                hashes if keep_rows else labels.view(np.uint64) * _HASH_MULTIPLIER
            )
            order = np.argsort(_hash_cells(bins) << 24 | tiebreaker >> 40)
            for indices in np.array_split(order, math.ceil(len(order) / _CHUNK_ROWS)):
                arrays = _take_rows(indices, bins, hashes, labels, keep_rows)
                chunk = _Chunk.of_rows(bucket_chunks[0].split, is_train, *arrays)
                yield _to_batch(chunk if keep_rows else chunk.condensed())


def _iter_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[list[_Chunk]]:
    """Yield the chunks of each bucket in turn, splitting oversized buckets into several parts."""
    keyed_chunks = (
        pair
        for batch in batches
        for pair in zip(
            batch["lot"].to_pylist(), _Chunk.read([batch.select(_Chunk._fields)])
        )
    )
    for _, group in groupby(keyed_chunks, itemgetter(0)):
        chunks = map(itemgetter(1), group)
        yield from _batch_by_size(
            chunks, lambda chunk: len(chunk.labels), 1.25 * MAX_LOT_ROWS
        )


def _rows_by_role(chunks: Sequence[_Chunk]) -> Iterator[tuple[bool, list[np.ndarray]]]:
    """Yield the bins, hashes and labels of the training rows, then of the validation rows."""
    for is_train in (True, False):
        if chunk_rows := [
            chunk.rows() for chunk in chunks if chunk.is_train == is_train
        ]:
            yield is_train, [
                np.concatenate(arrays, axis=-1) for arrays in zip(*chunk_rows)
            ]


def _batch_by_size(parts: Iterable, size_fn: Callable, limit: float) -> Iterator[list]:
    """Batch consecutive ``parts`` of the same split until their total size reaches ``limit``."""
    batch, batch_size = [], 0
    for part in parts:
        if batch and (batch_size >= limit or part.split != batch[0].split):
            yield batch
            batch, batch_size = [], 0
        batch.append(part)
        batch_size += size_fn(part)
    if batch:
        yield batch


def _rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _condense_chunks(
    requests: Sequence[HistogramRequest], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_to_batch(chunk.condensed(requests)) for chunk in _Chunk.read(batches))


def _sum_cells(
    requests: Sequence[HistogramRequest], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cell_batches = (
        _CellBatch.of_chunk(chunk, requests) for chunk in _Chunk.read(batches)
    )
    return map(_to_batch, _CellBatch.joined(cell_batches, _CHUNK_ROWS // 2))


def _compute_histograms(
    outlines: Mapping[int, FrontierSpec],
    splits: Mapping[int, int],
    feature_count: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for cells in _CellBatch.joined(
        _CellBatch.read(batches, feature_count), _AGGREGATION_BATCH_CELLS
    ):
        models = [model for model, split in splits.items() if split == cells.split]
        for model, errors, counts, sums in zip(
            models, cells.errors, cells.counts, cells.sums
        ):
            if model in outlines:
                histogram = build_cell_histogram(
                    outlines[model], cells.bins, counts, sums
                )
                totals[model] = totals.get(model, 0.0) + np.append(errors, histogram)
    return _histograms_to_batches(totals)


def _update_predictions(
    requests: Sequence[HistogramRequest], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _Chunk.read(batches):
        predictions = list(chunk.predictions_of(requests))
        yield _to_batch(chunk._replace(predictions=np.array(predictions)))


def _blob_to_array(blob: pa.BinaryScalar, kind: type) -> np.ndarray:
    return np.frombuffer(blob.as_buffer(), kind)


def _to_record(part: _Chunk | _CellBatch) -> dict:
    values = [
        value.tobytes() if isinstance(value, np.ndarray) else value for value in part
    ]
    return dict(zip(part._fields, values))


def _to_batch(part: _Chunk | _CellBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([_to_record(part)])


def _merge_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _histograms_to_batches(_sum_histograms(batches))


def _sum_histograms(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for model, blob in zip(batch["model"].to_pylist(), batch["tallies"]):
            totals[model] = totals.get(model, 0.0) + np.frombuffer(blob.as_buffer())
    return totals


def _histograms_to_batches(
    totals: Mapping[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for model, total in totals.items():
        yield pa.RecordBatch.from_pylist([{"model": model, "tallies": total.tobytes()}])


def _unpack_histogram(grower: TreeGrower, tallies: np.ndarray) -> HistogramResult:
    return HistogramResult(
        *tallies[:2].tolist(), tallies[2:].reshape(grower.histogram_shape)
    )
