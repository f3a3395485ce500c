import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from pricestrata.llm import queries, simhash
from pricestrata.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    compute_pivot_distances,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


def compute_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(docs):
    fingerprints = [compute_simhash(text) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4 and labels[i] != labels[
            j
        ]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [
        (doc_id, label)
        for (doc_id, _), label in zip(docs, labels)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (member_id for member_id, label in labelled_ids if label == component),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint, component in zip(docs, fingerprints, labels)
    ]


def generate_near_duplicate_chain(count):
    """Generate a chain of near-duplicates, each differing from the previous one by one word."""
    rng = random.Random(0)
    words = generate_text(0, 250).split()
    docs = []
    for doc_id in rng.sample(range(count), count):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        docs.append((doc_id, " ".join(words)))
    return docs


def test_sample_document_components_match_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    docs = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force(docs)
    ]
    assert to_sorted_tuples(
        queries.simhash_components(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_finds_all_near_duplicates_with_edge_cases_and_skewed_buckets(
    spark, without_broadcasts
):
    docs = generate_near_duplicate_chain(150) + EDGE_CASE_DOCUMENTS
    actual = find_near_duplicates(
        make_documents_df(spark, docs), SimHashConfig(tile_rows=3)
    ).collect()
    expected = brute_force(docs)
    assert to_sorted_tuples(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == to_sorted_tuples(expected)
    assert 10 < len({component_id for *_, component_id in expected}) < 100


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A  B"),
        (3, "A  B"),
        (9, None),
        (8, ""),
        (4, "c"),
        (None, "c"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (3,),
        (4,),
        (8,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_pivots_lower_bound_hamming_distance_and_prune_distant_pairs():
    left, right = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 50_000))
    lower_bound = np.abs(
        compute_pivot_distances(left, 32) - compute_pivot_distances(right, 32)
    ).max(axis=1)
    assert (lower_bound <= np.bitwise_count((left ^ right).view(np.uint64))).all()
    assert (lower_bound > 4).all()


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**10, 10**12])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(fingerprints):
    masks = simhash._bucket_masks(fingerprints, SimHashConfig())
    rng = random.Random(0)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)
    assert fingerprints >> min((mask % 2**64).bit_count() for mask in masks) <= 512
