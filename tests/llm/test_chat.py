"""Tests for chat formatting and reply trees. All conversations defined here are synthetic."""

import hashlib
import math
import random
from itertools import product
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from pricestrata.llm import queries
from pricestrata.llm.chat_format import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from pricestrata.llm.reply_trees import select_best_branches
from pricestrata.sources.scratch import create_local_df
from tests.llm.corpus import to_sorted_tuples, generate_text, with_conflicting_columns

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_messages_df(spark, rows):
    return create_local_df(spark, rows, MESSAGES_SCHEMA).withColumns(
        {"node": lit(0), "up": lit(0)}
    )


def compute_expected_digests(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def brute_force(rows, max_branches):
    expected = []
    for tree_id in {row[0] for row in rows}:
        messages_by_id = {row[1]: row for row in rows if row[0] == tree_id}
        paths = [
            [row]
            for key, row in messages_by_id.items()
            if all(r[2] != key for r in messages_by_id.values())
        ]
        for path in paths:
            while path[0][2] in messages_by_id:
                path.insert(0, messages_by_id[path[0][2]])
        paths.sort(
            key=lambda path: (-fmean(row[5] for row in path), -len(path), path[-1][1])
        )
        for branch, path in enumerate(paths[:max_branches], 1):
            score = fmean(row[5] for row in path)
            expected += [
                (tree_id, branch, score, position, r[1], *r[3:5])
                for position, r in enumerate(path)
            ]
    return to_sorted_tuples(expected)


def generate_message_trees():
    rng, rows = random.Random(0), []
    for tree_id, message_id in product(range(4), range(25)):
        parent_id = (
            rng.choice([0, message_id - 1, rng.randrange(message_id)])
            if message_id
            else None
        )
        rows.append(
            (
                tree_id,
                message_id,
                parent_id,
                "user",
                f"{tree_id}/{message_id}",
                float(rng.randrange(3)),
            )
        )
    return rows


def test_best_branches_match_brute_force(spark):
    rows = generate_message_trees()
    assert to_sorted_tuples(
        select_best_branches(make_messages_df(spark, rows), 2)
    ) == brute_force(rows, 2)


def test_returns_all_paths_when_replies_are_skewed_to_root(spark, without_broadcasts):
    rows = [
        (1, n, None if n == 0 else n % 2 * (n - 1), "user", "a", 1.0)
        for n in range(300)
    ]
    assert to_sorted_tuples(
        select_best_branches(make_messages_df(spark, rows), None)
    ) == brute_force(rows, None)


@pytest.mark.parametrize("tree", [1, None])
def test_wide_tree_leaf_ranking_is_unaffected_by_slicing(spark, slicing, tree):
    rows = [
        (tree, n, None if n == 0 else 0, "user", "a", float(n % 3 - 1))
        for n in range(200)
    ]
    assert to_sorted_tuples(
        select_best_branches(make_messages_df(spark, rows), 150)
    ) == brute_force(rows, 150)


def test_handles_orphans_cycles_nulls_and_duplicates(spark):
    rows = [
        (1, 5, 99, "user", "orphan", None),
        (1, 6, 5, "assistant", "worse", 1.0),
        (1, 6, 5, "assistant", "better", 4.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below the cycle", 1.0),
        (None, 1, None, None, None, math.nan),
        (None, None, 1, "user", "no id", 1.0),
    ]
    assert to_sorted_tuples(
        select_best_branches(make_messages_df(spark, rows), None)
    ) == [
        (1, 1, 2.0, 0, 5, "user", "orphan"),
        (1, 1, 2.0, 1, 6, "assistant", "better"),
        (None, 1, 0.5, 0, 1, None, None),
        (None, 1, 0.5, 1, None, "user", "no id"),
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    fragments = ["<", "|", "\\", "\n", "😀", "<|im_end|>\n", "<|im_start|>", ""]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [(n, 0, text, "x") for n, text in enumerate(texts)]
    rows += [
        (n, turn, "assistant", text) for n, text in enumerate(texts) for turn in (1, 2)
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURNS_SCHEMA)
    ).withColumnRenamed("turn", "position")
    formatted_col = col("formatted")
    spans_col = col("loss_spans")
    round_trip_df = format_conversations(turns_df, ["conv_id"]).select(
        "conv_id",
        formatted_col,
        parse_turns(formatted_col),
        extract_masked_texts(formatted_col, spans_col),
    )
    for (_, formatted, parsed, masked), text in zip(
        sorted(round_trip_df.collect()), texts, strict=True
    ):
        assert formatted.count("<|") == 6
        assert parsed == [(text, "x"), ("assistant", text), ("assistant", text)]
        assert masked == [text, text]


def test_loss_mask_round_trips_for_long_conversation(spark):
    texts = [("é😀<|\n" * 130)[: n % 601] for n in range(20_000)]
    rows = [(1, n, "assistant", text) for n, text in enumerate(texts)]
    turns_df = create_local_df(spark, rows, TURNS_SCHEMA).withColumnRenamed(
        "turn", "position"
    )
    masked_col = extract_masked_texts(col("formatted"), col("loss_spans"))
    assert (
        format_conversations(turns_df, ["conv_id"]).select(masked_col).first()[0]
        == texts
    )


def test_sample_conversations_round_trip(spark, data_dir):
    turns_pdf = pd.read_parquet(f"{data_dir}/conversations.parquet").sort_values("turn")
    expected = [
        compute_expected_digests(key, list(zip(t.role, t.text)))
        for key, t in turns_pdf.groupby("conv_id")
    ]
    actual_df = queries.conversation_digests(
        queries.read_table(spark, data_dir, "conversations")
    )
    assert to_sorted_tuples(actual_df.drop("formatted_chars")) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize("size", [0, 7])
def test_edge_case_turns_are_preserved_in_deterministic_order(spark, size):
    rows = [
        (1, -3, "user", None),
        (1, 2, "assistant", "tie a"),
        (1, 2, "assistant", "tie b"),
        (1, 2, "assistant", "tie b"),
        (1, 9, "assistant", generate_text(1, 200_000)),
        (1, 9, None, "no role"),
        (1, None, "assistant", ""),
    ][:size]
    actual_df = queries.conversation_digests(
        with_conflicting_columns(create_local_df(spark, rows[::-1], TURNS_SCHEMA))
    )
    turns = [(role or "", text or "") for _, _, role, text in rows]
    assert to_sorted_tuples(actual_df.drop("formatted_chars")) == (
        [compute_expected_digests(1, turns)] if rows else []
    )
