"""Approximate maximum inner product search using a hierarchical k-means tree.

The tree is fitted on a bounded sample, then all vectors are partitioned by leaf and stored in
blocks of bounded size. Queries probe leaves in best-first order. The number of probes is calibrated
by increasing it until a sample of queries reaches the target recall against exact search.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from pricestrata.llm.joins import lookup
from pricestrata.llm.kmeans_tree import KMeansTree
from pricestrata.llm.sharing import broadcast_with_code
from pricestrata.sources.scratch import create_local_df, stage

NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"

_HIT_DTYPE = np.dtype(
    [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8"), ("leaf", "i8")]
)
_HIT_SCHEMA = "query_id long, vec_id long, score double, leaf long"
_MIN_SAMPLES_PER_LEAF = 16
_QUERY_BLOCK_ROWS = 256
_MAX_BUFFERED_HITS = 250_000
_RESCORE_BATCH_VALUES = 1 << 15


@dataclass(frozen=True)
class IndexConfig:
    """Tree parameters and size limits for the training sample and stored blocks.

    The sample holds at most ``sample_values`` vector components in total, and each block about
    ``block_values``. Leaves exceed ``leaf_rows`` when the sample is too small to split them further.
    """

    branching: int = 16
    leaf_rows: int = 256
    sample_values: int = 1 << 22
    block_values: int = 1 << 17
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and its vector ``blocks``, with per-node counts of ``rows`` and ``parts``."""

    tree: KMeansTree
    blocks: DataFrame
    rows: np.ndarray
    parts: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return self.tree.centres.shape[1]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    settings: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, ranked best first.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id. Scores
    are exact in double precision, and ties are broken by the smaller id. If there are fewer than
    ``k`` candidates, all of them are returned.

    A row is skipped if its id is null, if its vector is null, zero or has a null or non-finite
    component, or if its dimension differs from the most common one in ``vectors``. Duplicate rows
    count once, and queries that share an id are deduplicated to the smallest vector. Other columns
    are ignored. The result is empty if either input is empty.
    """
    index = build_index(vectors, settings)
    if index is None:
        return create_local_df(vectors.sparkSession, [], NEIGHBOUR_SCHEMA)
    valid_queries = _filter_valid_vectors(queries).filter(
        size("embedding") == index.dimension
    )
    valid_queries = stage(
        valid_queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    return search(
        index, valid_queries, k, calibrate_visits(index, valid_queries, k, recall)
    )


def build_index(
    vectors: DataFrame, settings: IndexConfig = IndexConfig()
) -> VectorIndex | None:
    """Build an index of all valid vectors, or return None if there are none."""
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(size("embedding").alias("size")).count()
    if (most_common := dimension_counts.orderBy(desc("count"), "size").first()) is None:
        return None
    dimension, count = most_common
    valid_vectors = valid_vectors.filter(size("embedding") == dimension)
    _, sample = _sample_vectors(
        valid_vectors, count, max(1, settings.sample_values // dimension)
    )
    samples_per_leaf = max(
        settings.leaf_rows * len(sample) // count, _MIN_SAMPLES_PER_LEAF
    )
    tree = KMeansTree(sample, settings.branching, samples_per_leaf, settings.seed)
    parts = np.ceil(tree.shares * count * dimension / settings.block_values).astype(
        np.int64
    )
    broadcast_tree = broadcast_with_code(vectors, tree)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = broadcast_tree.value.leaves_of(_to_numpy_arrays(batch)[1])
            yield batch.append_column("leaf", leaves).append_column(
                "parts", parts[leaves]
            )

    def build_block(rows: pa.Table) -> pa.Table:
        ids, values = _to_numpy_arrays(rows)
        unique_idx = _find_unique_rows(np.column_stack([ids, values.view(np.int64)]))[0]
        block = {
            "rows": [len(unique_idx)],
            "vectors": [_serialize_block(ids[unique_idx], values[unique_idx])],
        }
        return pa.table({"leaf": rows["leaf"][:1], "part": rows["part"][:1], **block})

    assigned = valid_vectors.mapInArrow(
        assign_leaves, f"{valid_vectors.schema.toDDL()}, leaf long, parts long"
    )
    grouped = assigned.withColumn("part", pmod(F.hash("vec_id"), "parts")).groupBy(
        "leaf", "part"
    )
    blocks = stage(
        grouped.applyInArrow(
            build_block, "leaf long, part long, rows long, vectors binary"
        )
    )
    rows = np.zeros_like(parts)
    for leaf, row_count in blocks.groupBy("leaf").sum("rows").collect():
        rows[leaf] = row_count
    return VectorIndex(tree, blocks, rows, parts)


def calibrate_visits(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_rows: int = 256,
) -> int:
    """Return the minimum number of leaves to probe to reach ``recall`` on a sample of queries.

    The sample's mean recall must meet the target with a margin of two standard errors.
    """
    if not (count := queries.count()):
        return 1
    ids, values = _sample_vectors(queries, count, sample_rows)
    broadcast_queries = broadcast_with_code(queries, _serialize_block(ids, values))

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_top_k(
            (
                block | {"queries": broadcast_queries.value}
                for block in _iter_rows(batches)
            ),
            k,
        )

    true_leaves = defaultdict(list)
    for hit in _rank_top_k(
        index.blocks.mapInArrow(search_exact, _HIT_SCHEMA), k
    ).collect():
        true_leaves[hit.query_id].append(hit.leaf)
    recall_curves = [
        np.bincount(leaves, minlength=len(index.rows))[
            list(index.tree.best_first(query))
        ].cumsum()
        / len(leaves)
        for query_id, query in zip(ids.tolist(), values, strict=True)
        if (leaves := true_leaves[query_id])
    ]
    for visits, recalls in enumerate(np.transpose(recall_curves), 1):
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            return visits
    return len(index.rows)


def search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Search the best ``visits`` leaves per query, probing more if they contain too few vectors."""
    broadcast_index = broadcast_with_code(
        queries, (index.tree, index.rows, index.parts)
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, rows, parts = broadcast_index.value
        for ids, values in map(_to_numpy_arrays, batches):
            queries_by_leaf = defaultdict(list)
            for i, query in enumerate(values):
                num_candidates = 0
                for visited, leaf in enumerate(tree.best_first(query), 1):
                    queries_by_leaf[leaf].append(i)
                    if (
                        num_candidates := num_candidates + rows[leaf]
                    ) > k and visited >= visits:
                        break
            for leaf, indices in queries_by_leaf.items():
                groups = np.array_split(
                    indices, math.ceil(len(indices) / _QUERY_BLOCK_ROWS)
                )
                blocks = (
                    _serialize_block(ids[group], values[group]) for group in groups
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        {"leaf": leaf, "parts": parts[leaf], "queries": block}
                        for block in blocks
                    ]
                )

    num_tasks = queries.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        4 * num_tasks, math.ceil(max(queries.count(), 1) / _QUERY_BLOCK_ROWS)
    )
    # Sort so that a retried task builds the same blocks and shuffles them to the same partitions.
    partitioned = (
        queries.select("vec_id", "embedding")
        .repartition(num_tasks)
        .sortWithinPartitions("vec_id")
    )
    probes = partitioned.mapInArrow(
        route_queries, "leaf long, parts long, queries binary"
    )
    part = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    query_blocks = probes.select("leaf", part, "queries")
    block_pairs = lookup(
        query_blocks, index.blocks, ["leaf", "part"], "queries", "inner"
    )
    hits = block_pairs.mapInArrow(
        lambda batches: _partition_top_k(_iter_rows(batches), k), _HIT_SCHEMA
    )
    return _rank_top_k(hits, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _sample_vectors(
    vectors: DataFrame, count: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample about ``limit`` of ``count`` rows by id hash: at least one and at most ``limit``."""
    id_hash = xxhash64("vec_id")
    prefiltered = vectors.filter(id_hash / 2.0**64 + 0.5 <= (2 * limit + 64) / count)
    rows = (
        prefiltered.orderBy(id_hash).limit(limit).toArrow()
        or vectors.limit(1).toArrow()
    )
    return _to_numpy_arrays(rows.sort_by("vec_id"))


def _to_numpy_arrays(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = np.asarray(pc.list_flatten(rows["embedding"]), np.float64)
    return np.asarray(rows["vec_id"]), values.reshape(len(rows), -1)


def _serialize_block(ids: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize a block as row count, item size, ids and values, using float32 when lossless."""
    with np.errstate(over="ignore"):
        values_f32 = values.astype(np.float32)
    values = values_f32 if np.array_equal(values_f32, values) else values
    return np.r_[len(ids), values.itemsize, ids].tobytes() + values.tobytes()


def _deserialize_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    count, itemsize = np.frombuffer(block, np.int64, 2)
    ids = np.frombuffer(block, np.int64, 2 + count)
    values = np.frombuffer(block, f"f{itemsize}", offset=ids.nbytes)
    return ids[2:], values.astype(np.float64).reshape(count, -1)


def _find_unique_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, and the duplicate group id of every row."""
    row_bytes = np.ascontiguousarray(values).view(f"V{values[0].nbytes}").ravel()
    return np.unique(row_bytes, return_index=True, return_inverse=True)[1:]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _first_n_per_key_mask(sorted_keys: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting the first ``n`` entries in each run of equal keys."""
    mask = np.ones(len(sorted_keys), bool)
    mask[n:] = sorted_keys[n:] != sorted_keys[:-n]
    return mask


def _search_block_pair(block_pair: dict, k: int) -> np.ndarray:
    """Score a query block against a vector block and return the top-``k`` candidate hits."""
    query_ids, queries = _deserialize_block(block_pair["queries"])
    ids, vectors = _deserialize_block(block_pair["vectors"])
    # Among duplicate vectors only the k smallest ids can rank; keep one extra for a self-match.
    group_ids = _find_unique_rows(vectors)[1]
    order = np.lexsort((ids, group_ids))
    candidates = order[_first_n_per_key_mask(group_ids[order], k + 1)]
    ids = ids[candidates]
    vectors = vectors[candidates]

    # Matmul rounding depends on position, so use it only to shortlist, then rescore consistently.
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, queries @ vectors.T, -np.inf)
    kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids))
    ]
    tolerance = 1e-11 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, vector_idx = np.nonzero(
        not_self & (approx_scores >= (kth_score - tolerance)[:, None])
    )
    hits = np.empty(len(query_idx), _HIT_DTYPE)
    hits["query_id"], hits["vec_id"], hits["leaf"] = (
        query_ids[query_idx],
        ids[vector_idx],
        block_pair["leaf"],
    )
    batch_size = max(1, _RESCORE_BATCH_VALUES // queries.shape[1])
    for start in range(0, len(hits), batch_size):
        batch = slice(start, start + batch_size)
        hits["score"][batch] = (
            queries[query_idx[batch]] * vectors[vector_idx[batch]]
        ).sum(axis=1)
    return hits


def _partition_top_k(block_pairs: Iterable[dict], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits from a partition's block pairs, pruning before the shuffle."""

    def merge_top_k(chunks: list[np.ndarray]) -> np.ndarray:
        hits = np.concatenate(chunks)
        order = np.lexsort((hits["vec_id"], -hits["score"], hits["query_id"]))
        return hits[order[_first_n_per_key_mask(hits["query_id"][order], k)]]

    def to_record_batch(hits: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({name: hits[name] for name in _HIT_DTYPE.names})

    buffer, count = [], 0
    for block_pair in block_pairs:
        buffer.append(_search_block_pair(block_pair, k))
        if (count := count + len(buffer[-1])) > _MAX_BUFFERED_HITS:
            buffer, count = [merge_top_k(buffer)], 0
            if len(buffer[0]) > _MAX_BUFFERED_HITS:
                yield to_record_batch(buffer.pop())
    if buffer:
        yield to_record_batch(merge_top_k(buffer))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)
