import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricestrata.llm import queries
from pricestrata.llm.configurations import (
    PRICING_SCHEDULES,
    plan_sequences,
    round_solution,
    solve_fractional,
)
from pricestrata.llm.packing import assemble_sequences, pack_pieces
from pricestrata.llm.tokens import WordEncoder, tokenize_pieces
from pricestrata.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    with_conflicting_columns,
)

FRAGMENTS = [*"aZ9é.,'!-Σİ́\x01\x1c\x85\xa0  \n\v工", "'s", "<|endoftext|>", "word"]
EDGE_CASE_TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME))


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder(tokenizer_file):
    return WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def split_into_chunks(docs, encode, capacity):
    for doc_id, text in docs:
        ids = np.array([*encode(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk_ids), chunk_ids.tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that no sequence has gaps, overlaps or overflow, and return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_documents_pack_into_minimum_number_of_sequences(
    spark, data_dir, ids_of
):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    chunks = split_into_chunks(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), ids_of, 4096
    )
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    assert to_sorted_tuples(row[:5] for row in packed_rows) == to_sorted_tuples(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert validate_and_count_sequences(packed_rows, 4096) == math.ceil(
        sum(row.length for row in packed_rows) / 4096
    )


@given(texts=st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, ids_of, texts):
    ids, offsets = word_encoder.encode(pa.array(texts, "string"))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_documents_are_recoverable_from_packed_sequences(
    spark, tokenizer_file, ids_of, by_word
):
    chunks_df = tokenize_pieces(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), tokenizer_file, 512, 1, by_word
    )
    packed_df = pack_pieces(chunks_df, 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    recovered_chunks = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert to_sorted_tuples(recovered_chunks) == to_sorted_tuples(
        split_into_chunks(EDGE_CASE_DOCUMENTS, ids_of, 512)
    )


def test_packing_handles_tied_and_invalid_lengths(spark):
    lengths = [3] * 900 + [4] * 450 + [None, 0, 11]
    chunks_df = create_local_df(
        spark, [(n, -1) for n in lengths], "length int, offset int"
    )
    packed_rows = pack_pieces(with_conflicting_columns(chunks_df), 10).collect()
    assigned_rows = [row for row in packed_rows if row.sequence_id is not None]
    assert (
        len(packed_rows),
        len(assigned_rows),
        validate_and_count_sequences(assigned_rows, 10),
    ) == (1353, 1350, 450)
    assert {row["rank"] for row in packed_rows} == {"extra"}


def test_empty_input_returns_no_chunks(spark):
    assert queries.pack_documents(make_documents_df(spark, [])).isEmpty()


@given(st.lists(st.integers(0, 5) | st.integers(0, 10**10), min_size=1, max_size=70))
@settings(deadline=None, max_examples=60)
def test_plan_covers_any_length_histogram_exactly(counts):
    demand = np.array([0, *counts])
    covered = Counter()
    for configuration, count in plan_sequences(demand).items():
        assert 0 < sum(configuration) <= len(counts) and count > 0
        for length in configuration:
            covered[length] += count
    assert [covered[length] for length in range(len(demand))] == list(demand)


def test_linear_program_beats_best_fit_and_assigns_nearly_all_chunks():
    demand = np.bincount(
        np.random.default_rng(0).integers(50, 180, 100_000), minlength=513
    )
    best_fit_count = round_solution({}, demand).total()
    lower_bound = demand @ np.arange(513) / 512
    assert (
        plan_sequences(demand).total() - lower_bound
        < (best_fit_count - lower_bound) / 2
    )
    lp_solution = solve_fractional(demand, PRICING_SCHEDULES[0])
    assert (
        sum(
            len(configuration) * int(count)
            for configuration, count in lp_solution.items()
        )
        > 99_000
    )
