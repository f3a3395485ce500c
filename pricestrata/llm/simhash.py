"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each fingerprint gets a vector of Hamming distances to fixed reference fingerprints (pivots). By the
triangle inequality, the difference between two vectors in any coordinate is a lower bound on the
distance between their fingerprints. Candidate pairs are pruned on that bound, and the exact
Hamming distance is computed only for the remaining pairs.

Pivot distances concentrate around 32, so they prune well but make poor partition keys. To
distribute the work, fingerprints are first grouped into buckets (cells) that match on some blocks
of bits, such that any two within the maximum distance share a bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pricestrata.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from pricestrata.llm.joins import lookup
from pricestrata.llm.texts import WordBatch, chunked_text_udf
from pricestrata.sources.scratch import stage

FINGERPRINT_BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_MAX_MATCHING_BLOCKS = 4


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. The last three affect only performance."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    pivots: int = 32
    cell_rows: int = 256
    tile_rows: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                "shingle_words must be positive and max_distance from 0 to 31"
            )
        if not 1 <= self.pivots <= FINGERPRINT_BITS:
            raise ValueError(f"there are 1 to {FINGERPRINT_BITS} pivots")


def fingerprint(text: Column, settings: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    A-Z is lower-cased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. A text shorter than a shingle counts
    as one shingle; a null text or one without words has fingerprint zero.
    """
    return chunked_text_udf(partial(_compute_fingerprints, settings=settings), "long")(
        text
    )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints are connected when at most ``max_distance`` bits differ, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts are duplicates of each other.
    Duplicate rows are preserved. Rows with a null id are matched as usual, but ``component_id`` is
    null only if the component has no non-null id. Other columns are ignored; empty input produces
    empty output.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint(col("text"), settings).alias("node"))
    )
    roots = connected_components(
        _build_similarity_edges(stage(fingerprints.select("node").distinct()), settings)
    )
    with_roots = lookup(fingerprints, roots, ["node"], "doc_id")
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    labelled = lookup(
        with_roots,
        stage(components.filter("size > 1")),
        ["root"],
        "doc_id",
        weight="size",
    )
    return labelled.select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("first", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the rows of ``docs`` whose id is the smallest in its component, with all their columns.

    Retained rows are deduplicated on id and text. Rows with a null id are always kept.
    """
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("stays")
    id_stats = (
        find_near_duplicates(docs, settings)
        .groupBy("doc_id")
        .agg(is_canonical, count("*").alias("n"))
    )
    flagged_ids = stage(id_stats.filter("doc_id IS NOT NULL AND (NOT stays OR n > 1)"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    join_on_id = partial(lookup, rows, keys=["doc_id"], spread="row.text", weight="n")
    unflagged_rows = join_on_id(flagged_ids, how="left_anti").select("row.*")
    duplicate_ids = flagged_ids.filter("stays")
    if duplicate_ids.isEmpty():
        return unflagged_rows
    duplicate_rows = join_on_id(duplicate_ids, how="left_semi").select("row.*")
    return unflagged_rows.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


def compute_pivot_distances(fingerprints: np.ndarray, num_pivots: int) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint to each pivot.

    The pivots are Walsh functions. Any two differ in half their bits, so no coordinate is
    redundant.
    """
    pivot_bits = (
        np.bitwise_count(np.arange(num_pivots)[:, None] & np.arange(FINGERPRINT_BITS))
        & 1
    )
    pivots = np.packbits(pivot_bits, axis=1).view(np.uint64).ravel()
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
        np.int8
    )


def _compute_fingerprints(texts: pa.Array, settings: SimHashConfig) -> pa.Array:
    words = WordBatch(texts)
    joined_words, offsets = words.spaced()
    text_indices, word_indices = words.owners(), np.arange(len(words.starts))
    shingle_stop = word_indices + settings.shingle_words
    text_stop = words.firsts[text_indices + 1]
    is_shingle_start = (shingle_stop <= text_stop) | (
        word_indices == words.firsts[text_indices]
    )
    text_indices = text_indices[is_shingle_start]
    starts = offsets[word_indices[is_shingle_start]]
    ends = offsets[np.minimum(shingle_stop, text_stop)[is_shingle_start]] - 1
    shingles = (
        joined_words[start:end]
        for start, end in zip(starts.data, ends.data, strict=True)
    )
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed))
    hashes = np.fromiter(digests, np.uint64, len(starts))

    # Counting the values of each byte takes 8 passes over the hashes; counting bits would take 64.
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority_bits, axis=1).view(np.int64).ravel())


def _build_similarity_edges(
    fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Build edges between distinct fingerprints with the same components as all matching pairs."""
    masks = _bucket_masks(fingerprints.count(), settings)
    bucket_keys = [
        xxhash64(lit(mask), col("node").bitwiseAND(lit(mask))) for mask in masks
    ]
    bucketed = fingerprints.select("node", explode(array(*bucket_keys)).alias("cell"))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, nodes in _iter_tile_batches(batches):
            yield _find_spanning_edges(tiles, nodes, settings)

    tiled = _assign_tiles(bucketed, settings.tile_rows)
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _bucket_masks(num_fingerprints: int, settings: SimHashConfig) -> list[int]:
    """Return bit masks such that any two near-duplicate fingerprints match under at least one.

    Larger inputs get more and wider masks, which keeps bucket sizes near ``cell_rows``.
    """
    target_bits = math.log2(max(num_fingerprints, 1) / settings.cell_rows)
    for matching_blocks in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = matching_blocks + settings.max_distance
        if FINGERPRINT_BITS * matching_blocks / num_blocks >= target_bits:
            break
    blocks = [
        sum(1 << bit for bit in range(i, FINGERPRINT_BITS, num_blocks))
        for i in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, matching_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed buckets and assign a tile to each pair of salts; other buckets get one tile."""
    skewed_buckets = stage(
        bucketed.groupBy("cell").count().filter(col("count") > tile_rows)
    )
    with_counts = lookup(bucketed, skewed_buckets, ["cell"], "node", weight="count")
    num_salts = coalesce(ceil(col("count") / tile_rows), lit(1))
    salted = with_counts.select(
        "node",
        "cell",
        pmod(xxhash64("node"), num_salts).alias("own"),
        explode(sequence(lit(0), num_salts - 1)).alias("other"),
    )
    tile_key = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    return salted.select(tile_key.alias("tile"), "node")


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows already sorted by tile so that no tile spans two batches."""
    tiles = nodes = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        nodes = np.concatenate([nodes, batch["node"].to_numpy()])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield tiles[:last_tile_start], nodes[:last_tile_start]
        tiles = tiles[last_tile_start:]
        nodes = nodes[last_tile_start:]
    yield tiles, nodes


def _find_spanning_edges(
    tiles: np.ndarray, nodes: np.ndarray, settings: SimHashConfig
) -> pa.RecordBatch:
    """Find edges in all tiles at once: sort by first-pivot distance, compare rows ``gap`` apart."""
    distances = compute_pivot_distances(nodes, settings.pivots)
    sort_keys = (
        np.unique(tiles, return_inverse=True)[1] * 2 * FINGERPRINT_BITS
        + distances[:, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    distances = distances[order]
    union_find = UnionFind(nodes[order])
    fingerprints = union_find.nodes.view(np.uint64)
    window_ends = np.searchsorted(sort_keys, sort_keys + settings.max_distance, "right")
    active_rows, gap = np.arange(len(nodes)), 1
    while len(active_rows := active_rows[active_rows + gap < window_ends[active_rows]]):
        left = active_rows[union_find.apart(active_rows, active_rows + gap)]
        lower_bound = np.abs(distances[left] - distances[left + gap]).max(axis=1)
        left = left[lower_bound <= settings.max_distance]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + gap])
            <= settings.max_distance
        ]
        union_find.link(left, left + gap)
        gap += 1
    return union_find.edges()
