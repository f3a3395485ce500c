import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from pricestrata.llm import queries
from pricestrata.llm.quality import drop_low_quality, score_quality, train_classifier
from pricestrata.llm.rules import (
    RuleFitConfig,
    evaluate_rule,
    fit_rules,
    fit_lasso_logistic,
)
from pricestrata.llm.text_statistics import text_statistics
from pricestrata.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, quality int")
    )


def test_classifier_is_accurate_on_holdout_documents(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert len(scores) == len(pd.read_parquet(f"{data_dir}/documents.parquet"))
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.3)
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert (holdout.predicted == holdout.quality).mean() >= 0.9


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(
        spark, [(1, "Go go go 42 #\nGo go go 42 #\n\nÉnd."), (2, None)]
    )
    stats_df = (
        docs_df.orderBy("doc_id")
        .select(text_statistics(col("text")).alias("s"))
        .select("s.*")
    )
    text_stats, null_stats = stats_df.collect()
    assert set(null_stats) == {0}
    assert text_stats.asDict() == pytest.approx(
        {
            "letter_share": 15 / 22,
            "upper_share": 2 / 15,
            "digit_share": 4 / 22,
            "punctuation_share": 1 / 22,
            "symbol_share": 2 / 22,
            "words": 11,
            "mean_word_bytes": 23 / 11,
            "short_word_share": 10 / 11,
            "long_word_share": 0,
            "sentence_end_share": 1 / 11,
            "repeated_word_share": 6 / 11,
            "top_word_share": 3 / 11,
            "stutter_share": 2 / 11,
            "repeated_phrase_share": 3 / 11,
            "words_per_line": 11 / 3,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1 / 3,
        }
    )


def test_repeated_word_share_is_stable_across_text_lengths(spark):
    docs_df = make_documents_df(
        spark, [(1, generate_text(1, 2_000)), (2, generate_text(2, 100_000))]
    )
    short_stats, long_stats = docs_df.select(
        text_statistics(col("text"))["repeated_word_share"]
    ).collect()
    assert long_stats == pytest.approx(short_stats, abs=0.03)


def test_rulefit_recovers_known_conjunction_and_compiles_to_native_expressions(spark):
    features = dict(zip("abcd", np.random.default_rng(0).random((4, 3_000))))
    targets = (features["a"] > 0.4) & (features["c"] <= 0.7)
    model = fit_rules(features, targets.astype(float), RuleFitConfig(penalty=0.01))
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition[:2] for condition in top_rule} == {("a", True), ("c", False)}
    assert len(model.weights) < 15

    scored_df = spark.createDataFrame(pa.table(features)).select(
        model.probability(struct(*"abcd"))
    )
    assert "Python" not in scored_df._jdf.queryExecution().analyzed().toString()
    logits = model.intercept + sum(
        w * evaluate_rule(rule, features) for rule, w in model.weights.items()
    )
    np.testing.assert_allclose(scored_df.toArrow()[0], 1 / (1 + np.exp(-logits)))
    assert ((logits > 0) == targets).mean() > 0.99


def test_lasso_satisfies_kkt_conditions():
    rng, penalty = np.random.default_rng(1), 0.01
    design_matrix = np.column_stack(
        [np.ones(2_000, bool), rng.random((2_000, 12)) < 0.3]
    )
    targets = rng.random(2_000) < 1 / (
        1 + np.exp(1 - 3 * design_matrix[:, 1] + 2 * design_matrix[:, 2])
    )
    weights = fit_lasso_logistic(design_matrix, targets.astype(float), penalty)
    gradient = (
        (targets - 1 / (1 + np.exp(-(design_matrix @ weights))))
        @ design_matrix
        / len(design_matrix)
    )
    assert list(np.flatnonzero(weights)) == [0, 1, 2]
    np.testing.assert_allclose(gradient[:3], [0, penalty, -penalty], atol=1e-6)
    assert np.abs(gradient[3:]).max() <= penalty


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    clean_docs = [(n, generate_text(n, 30 + n)) for n in range(60)]
    # Generate synthetic low-quality documents by corrupting the clean text.
    low_quality_docs = [
        (100 + n, "$$$ ".join(text.upper().split())) for n, text in clean_docs
    ]
    label_rows = [(n, 1) for n in range(40)] + [(100 + n, 0) for n in range(40)]
    label_rows += [(0, 1), (None, 0), (41, None), (42, 7), (555, 0)]
    docs_df = make_documents_df(spark, clean_docs + low_quality_docs)
    model = train_classifier(docs_df, labels(spark, label_rows), sample_rows=60)
    assert to_sorted_tuples(drop_low_quality(docs_df, model)) == to_sorted_tuples(
        make_documents_df(spark, clean_docs)
    )

    scores = score_quality(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert to_sorted_tuples(row[:1] for row in scores) == to_sorted_tuples(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (900, 901, 902)}) == 1


def test_score_is_constant_with_empty_or_single_class_labels(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    for label_rows, expected_score in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = train_classifier(docs_df, labels(spark, label_rows))
        scores = [row.score for row in score_quality(docs_df, model).collect()]
        assert scores == pytest.approx([expected_score, expected_score])
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
