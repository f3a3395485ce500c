import re

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricestrata.llm import queries
from pricestrata.llm.decontamination import (
    WindowMatcher,
    drop_contaminated,
    find_contamination,
)
from pricestrata.sources.scratch import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé工 ,\n", max_size=25), min_size=1, max_size=5
)


def items(spark, rows, schema="item_id long, text string"):
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, benchmark, window_words):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = split_words(item_text)
        width = min(window_words, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1 if item_words else 0):
            if tuple(words[start : start + width]) in windows:
                matched_positions |= set(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), matched_positions, sorted(map(str, matched_ids - {None}))


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)


@given(TEXTS_STRATEGY, TEXTS_STRATEGY)
@settings(deadline=None, max_examples=300)
def test_spans_cover_exactly_the_matched_words_in_original_text(texts, questions):
    benchmark = [(str(item_id), text) for item_id, text in enumerate(questions)]
    benchmark_table = pa.table(
        {"item_id": [n for n, _ in benchmark], "text": pa.array(questions, "string")}
    )
    results = WindowMatcher(benchmark_table, 3).scan(
        pa.array(texts, "string"), pa.nulls(len(texts))
    )
    for text, result in zip(texts, results.to_pylist(), strict=True):
        spans = [tuple(span.values()) for span in result["spans"]]
        matched_positions = {
            position
            for word_start, word_end, *_ in spans
            for position in range(word_start, word_end)
        }
        assert (
            result["n_words"],
            matched_positions,
            result["item_ids"],
        ) == brute_force(text, benchmark, 3)
        for word_start, word_end, char_start, char_end in spans:
            assert (
                split_words(text[char_start:char_end])
                == split_words(text)[word_start:word_end]
            )
            assert split_words(text[char_start]) and split_words(text[char_end - 1])


def test_edge_case_documents_with_benchmark_split_across_automata(spark):
    suffix = " ".join(generate_text(905, 150_000).split()[-12:])
    benchmark = [
        (10, suffix),
        (9, suffix),
        (9, suffix),
        (2, "ONE!"),
        (None, generate_text(906)),
        (3, None),
    ]
    benchmark += [(4, ""), (5, "--")]
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    actual_df = find_contamination(
        docs_df, items(spark, benchmark), automaton_bytes=300
    )
    expected = [
        (doc_id, *brute_force(text, benchmark, 10))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_sorted_tuples(actual_df.drop("spans")) == to_sorted_tuples(
        (d, n, len(m), i) for d, n, m, i in expected
    )


def test_drops_question_and_answer_matches_and_preserves_clean_rows(spark):
    # The question and answer are synthetic.
    rows = [(1, "What colour is the sky?", "Pale blue")]
    benchmark_df = items(spark, rows, "item_id long, question string, answer string")
    clean_rows = [(3, "the sky pale"), (4, "blue"), (5, "impale blue"), (6, None)]
    docs_df = make_documents_df(
        spark, [(1, "so: WHAT colour\nis the sky"), (2, "pale-blue dot"), *clean_rows]
    )
    actual_df = drop_contaminated(docs_df, benchmark_df, fields=("question", "answer"))
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        make_documents_df(spark, clean_rows)
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), items(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        make_documents_df(spark, []), items(spark, [(1, "a")])
    ).isEmpty()
