import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricestrata.llm import language_model, queries
from pricestrata.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from pricestrata.llm.maxent import MaxEnt
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, to_sorted_tuples

SMALL_TRAINING_CONFIG = TrainingConfig(classes=8, table_bits=12, rounds=1)


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def assert_counts_are_exact(rows, docs, train_docs):
    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    texts_by_id = dict(docs)
    assert to_sorted_tuples([row.doc_id] for row in rows) == to_sorted_tuples(
        doc[:1] for doc in docs
    )
    for row in rows:
        token_counts = [counts[token] for token in tokenize(texts_by_id[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0
    return counts.total()


def generate_skip_gram_text(seed):
    """Generate triples whose first word determines the last, a pattern only a skip-gram feature captures."""
    rng = random.Random(seed)
    return " ".join(
        f"a{n} x{rng.randrange(9)} b{n}" for n in rng.choices(range(9), k=100)
    )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_sample_documents(
    spark, data_dir
):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    docs = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    train_docs = [doc for doc in docs if zlib.crc32(b"%d" % doc[0]) % 7 != 2]
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert {row.train_tokens for row in rows} == {
        assert_counts_are_exact(rows, docs, train_docs)
    }
    held_out_rows = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == dict(docs).keys() - dict(
        train_docs
    ).keys()
    assert sum(r.score - r.base_score for r in held_out_rows) > 0.05 * sum(
        r.n_tokens for r in held_out_rows
    )


def test_edge_case_documents_with_most_counts_shuffle_joined(spark, without_broadcasts):
    train_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model = train_language_model(
        train_df, replace(SMALL_TRAINING_CONFIG, common_tokens=20)
    )
    docs = [*EDGE_CASE_DOCUMENTS, (1, "never seen before, ka")]
    rows = score_texts(make_documents_df(spark, docs), model).collect()
    assert assert_counts_are_exact(rows, docs, EDGE_CASE_DOCUMENTS) == model.tokens


def test_tree_aggregated_shards_learn_skip_gram_pattern(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_MIXED_AT_ONCE", 2)
    train_df = make_documents_df(
        spark, [(n, generate_skip_gram_text(n)) for n in range(400)]
    ).repartition(4)
    held_out_df = make_documents_df(spark, [(1, generate_skip_gram_text(1_000))])

    def compute_loss_per_triple(features):
        config = replace(
            SMALL_TRAINING_CONFIG,
            features=features,
            rounds=2,
            shard_tokens=16_000,
            rate=1.0,
        )
        return (
            -score_texts(held_out_df, train_language_model(train_df, config))
            .first()
            .score
            / 100
        )

    # Two words per triple are sampled uniformly from nine options, so the ideal loss is 2 * log10(9).
    assert (
        compute_loss_per_triple(((1,), (2,)))
        < 2.4 * math.log10(9)
        < compute_loss_per_triple(((1,),)) - 0.4
    )


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt(rng.integers(1, 99, 16).astype(float), 4, ((1,), (1, 2), (2,)), 10)
    # The second text repeats one symbol, like junk text, and must not destabilize the gradient updates.
    symbols = np.r_[np.arange(9_000) % 16, np.zeros(50_000, int)]
    model.learn(symbols, np.array([0, 9_000, len(symbols)]), rate=0.5)
    candidate_sequences = np.array(
        [[3, 4, next_symbol] for next_symbol in range(16)]
    ).ravel()
    probabilities = (
        10 ** model.log10_probabilities(candidate_sequences, np.arange(0, 49, 3))[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[5] > 0.8


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []), SMALL_TRAINING_CONFIG)
    docs = [(1, "a b")]
    assert_counts_are_exact(
        score_texts(make_documents_df(spark, docs), model).collect(), docs, []
    )
    assert score_texts(make_documents_df(spark, []), model).isEmpty()
