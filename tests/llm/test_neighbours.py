import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricestrata.llm import queries
from pricestrata.llm.neighbours import (
    IndexConfig,
    build_index,
    calibrate_visits,
    nearest_neighbours,
    search,
)
from pricestrata.sources.scratch import create_local_df
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(neighbours_df, ids, vectors, k):
    """Validate ranks and scores, then return the query IDs and mean recall@k against brute force."""
    rows_by_query, recalls = defaultdict(list), []
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)
    for query_id, rows in rows_by_query.items():
        scores = dict(zip(ids, (vectors * vectors[ids.index(query_id)]).sum(axis=1)))
        del scores[query_id]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [r.score for r in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], 1e-12
        )
        exact_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        recalls.append(len({row.vec_id for row in rows}.intersection(exact_top_k)) / k)
    return sorted(rows_by_query), np.mean(recalls)


def test_recall_on_sample_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    query_ids, recall = validate_and_compute_recall(
        queries.embedding_neighbours(spark, data_dir), ids, vectors, 20
    )
    assert (
        query_ids == sorted(vec_id for vec_id in ids if vec_id % 20 == 0)
        and recall >= 0.9
    )


def test_clustered_vectors_with_varying_norms_need_few_leaf_probes(
    spark, without_broadcasts
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 12))[rng.integers(40, size=4_500)]
    vectors = (vectors + rng.normal(0, 0.2, vectors.shape)) * rng.uniform(
        0.5, 2, (4_500, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    query_df = vectors_df.filter("vec_id % 10 = 0").select("vec_id", "embedding")
    index = build_index(
        vectors_df,
        IndexConfig(4, leaf_rows=30, sample_values=30_000, block_values=2_400),
    )
    assert (
        index.rows.sum() == len(vectors) and index.blocks.filter("rows > 300").isEmpty()
    )

    low_recall_visits, high_recall_visits = (
        calibrate_visits(index, query_df, 10, target) for target in (0.5, 0.95)
    )
    assert low_recall_visits < high_recall_visits < np.count_nonzero(index.rows) / 5
    assert (
        validate_and_compute_recall(
            search(index, query_df, 10, high_recall_visits),
            list(range(4_500)),
            vectors,
            10,
        )[1]
        >= 0.93
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0]),
        (7, [2.0, 1]),
        (7, [2.0, 1]),
        (3, [2.0, -1]),
        (5, [-1.0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1],
        [9.0, 9, 9],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9])]
    )
    actual_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (3, 5)"), k=4
    )
    assert to_sorted_tuples(actual_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 7, 2.0),
        (0, 3, 5, -1.0),
        (7, 1, 3, 3.0),
        (7, 2, 0, 2.0),
        (7, 3, 5, -2.0),
    ]


def test_empty_tables_and_single_vector_return_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    single_vector_df = make_vectors_df(spark, [(1, [1.0])])
    for vectors_df, query_df in (
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ):
        assert nearest_neighbours(vectors_df, query_df, k=2).collect() == []
