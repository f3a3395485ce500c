import random
from collections import Counter, defaultdict
from operator import eq

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from pricestrata.llm import queries
from pricestrata.llm.line_templates import (
    LineTemplateConfig,
    deduplicate_lines,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

# These names are fictional.
NAMES = "Ana Bo Cy Di Ana Eli".split()


def make_boilerplate_lines(index):
    return [
        f"Posted by {NAMES[index]} in the forum and filed under topic-{'xyzuvw'[index]}",
        f"Posted by post we will never ever send you {'abcdef'[index]}",
        f"  {index}7\tvisitors since 200{index}\r",
    ]


def test_variable_fields_become_wildcards_and_leaf_supports_multiple_templates(spark):
    docs = [
        (
            n + 1,
            "\n".join(
                [generate_text(n), *make_boilerplate_lines(n), "1 2 3", "Too short"]
            ),
        )
        for n in range(6)
    ]
    actual_df = find_recurring_templates(make_documents_df(spark, docs))
    assert to_sorted_tuples(actual_df) == [
        ("<*> visitors since <*>", 6, 1),
        ("Posted by <*> in the forum and filed under <*>", 6, 1),
        ("Posted by post we will never ever send you <*>", 6, 1),
    ]


def test_splitting_leaf_across_tasks_gives_same_templates(spark):
    rng = random.Random(0)
    lines = [
        " ".join(["we", "say", *rng.choices("abc", [5, 2, 1], k=9)]) for _ in range(400)
    ]
    docs_df = make_documents_df(spark, enumerate(lines))
    single_task_result, distributed_result = (
        to_sorted_tuples(
            find_recurring_templates(docs_df, LineTemplateConfig(task_lines=limit))
        )
        for limit in (400, 1)
    )
    assert single_task_result == distributed_result and len(single_task_result) > 3


@pytest.mark.parametrize("task_lines", [20, 1000])
def test_large_leaf_templates_match_all_pairs_comparison(spark, task_lines):
    rng = random.Random(1)
    random_lines = [["we", "say", *rng.choices("abcdefgh", k=8)] for _ in range(640)]
    variants = [[*tokens[:-1], name] for tokens in random_lines[600:] for name in NAMES]
    texts = sorted(set(map(" ".join, random_lines[:600] + variants)))
    docs_df = make_documents_df(spark, enumerate(texts))

    # Ties in line frequency are broken by hash.
    ranked_rows = docs_df.orderBy(
        shiftrightunsigned(xxhash64("text"), 8).desc()
    ).collect()
    tokens_by_id = {row.doc_id: row.text.split() for row in ranked_rows}
    clusters = defaultdict(list)
    for doc_id, tokens in tokens_by_id.items():
        clusters[
            next(n for n in tokens_by_id if sum(map(eq, tokens, tokens_by_id[n])) >= 7)
        ].append(doc_id)
    expected = []
    for leader_id, member_ids in clusters.items():
        tokens_by_position = zip(
            *(tokens_by_id[n] for n in [leader_id, *member_ids]), strict=True
        )
        template = " ".join(
            tokens[0] if len(set(tokens)) == 1 else "<*>"
            for tokens in tokens_by_position
        )
        if len(member_ids) >= 3:
            expected.append((template, len(member_ids), min(member_ids)))

    actual_df = find_recurring_templates(
        docs_df, LineTemplateConfig(task_lines=task_lines)
    )
    assert (
        to_sorted_tuples(actual_df) == to_sorted_tuples(expected)
        and len(expected) >= 40
    )


def test_line_can_cluster_with_variant_of_top_ranked_line_in_large_leaf(
    spark, without_broadcasts
):
    lines = ["we say a b c d e f g h"] * 8 + ["we say a b c d e f g z"] * 4
    lines += [f"we say {word} {word} {word} d e f g z" for word in "uvw"]
    docs_df = make_documents_df(
        spark, [(n, f"{line}\n{generate_text(n)}") for n, line in enumerate(lines)]
    )
    assert to_sorted_tuples(
        find_recurring_templates(docs_df, LineTemplateConfig(task_lines=2))
    ) == [
        ("we say <*> <*> <*> d e f g z", 3, 12),
        ("we say a b c d e f g <*>", 12, 0),
    ]


def test_drops_recurring_lines_and_preserves_other_content(spark, without_broadcasts):
    passage = generate_text(50, 55)
    original_lines = [generate_text(60), generate_text(61)]
    cases = [
        (
            n,
            [
                make_boilerplate_lines(n)[0],
                generate_text(n, 150),
                "",
                passage,
                *make_boilerplate_lines(n),
            ],
            [generate_text(n, 150), ""],
        )
        for n in range(6)
    ]
    below_threshold_docs = [
        [generate_text(n), "Only two of us say this"] for n in (10, 11)
    ]
    duplicate_docs = [[generate_text(20), generate_text(21)]] * 4
    repeated_line_docs = [["Said again and again"] * 9]
    unchanged_docs = below_threshold_docs + duplicate_docs + repeated_line_docs
    cases += [(10 + n, lines, lines) for n, lines in enumerate(unchanged_docs)]
    cases.append((30, [*original_lines, "first"], [*original_lines, "first"]))
    cases += [(n, [*original_lines, f"copy{n}"], [f"copy{n}"]) for n in (31, 32, None)]
    cases.append((40, make_boilerplate_lines(0), []))
    cases.append(
        (41, [make_boilerplate_lines(0)[2], "kept"] * 30_000, ["kept"] * 30_000)
    )

    input_docs, expected = (
        [(c[0], "\n".join(c[index])) for c in cases] for index in (1, 2)
    )
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, input_docs + EDGE_CASE_DOCUMENTS)
    )
    assert to_sorted_tuples(cleaned_df) == to_sorted_tuples(
        make_documents_df(spark, expected + EDGE_CASE_DOCUMENTS)
    )


def test_drops_short_lines_repeated_verbatim_in_many_documents(spark):
    # These boilerplate notices are synthetic.
    common_lines = ["Advertisement", "Read more", "Page 3", "版权所有2024年", "1 2 3"]
    content_lines = [
        [generate_text(n), " ", f"Figure {n}", "Yes." if n else "No."]
        for n in range(10)
    ]
    docs_df = make_documents_df(
        spark,
        [(n, "\n".join(common_lines + lines)) for n, lines in enumerate(content_lines)],
    )
    cleaned_df = deduplicate_lines(docs_df).select("doc_id", "text")
    assert to_sorted_tuples(cleaned_df) == to_sorted_tuples(
        enumerate(map("\n".join, content_lines))
    )


def test_duplicate_passage_is_kept_only_in_text_with_smallest_id(spark):
    passage_a = generate_text(70, 51)
    passage_b = generate_text(71, 52)
    passage_c = generate_text(72, 53)
    shorter_line = generate_text(73, 50)
    cases = [
        (1, [generate_text(1), passage_a, shorter_line, f"{generate_text(74)} 1"], []),
        (9, [generate_text(1), passage_a, shorter_line, f"{generate_text(74)} 1"], []),
        (
            2,
            [
                passage_a,
                generate_text(2),
                shorter_line,
                f"{generate_text(74)} 2",
                passage_a,
            ],
            [0, 4],
        ),
        (
            3,
            [
                passage_a,
                generate_text(2),
                shorter_line,
                f"{generate_text(74)} 2",
                passage_a,
            ],
            [0, 4],
        ),
        (4, [passage_b, passage_c, passage_c], []),
        (None, [generate_text(5), passage_b], [1]),
    ]
    docs_df = make_documents_df(spark, [(n, "\n".join(lines)) for n, lines, _ in cases])
    actual_df = deduplicate_lines(docs_df).select("doc_id", "dropped_lines")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (n, dropped) for n, _, dropped in cases
    )


def test_no_recurring_lines_remain_in_sample_documents(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    texts_by_id = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    rows = queries.deduplicated_lines(spark, data_dir).collect()
    assert len(rows) == len(texts_by_id)
    for row in rows:
        lines = texts_by_id[row.doc_id].split("\n")
        retained_lines = [
            line for index, line in enumerate(lines) if index not in row.dropped_lines
        ]
        assert (row.text, row.n_lines) == ("\n".join(retained_lines), len(lines))
    doc_frequencies = Counter(
        line for text in {row.text for row in rows} for line in set(text.split("\n"))
    )
    for line, count in doc_frequencies.items():
        assert not line.split() or count < (3 if len(line.split()) >= 3 else 10), line
        assert len(line.split()) <= 50 or count == 1, line
    assert (
        0 < sum(row.n_dropped for row in rows) < sum(row.n_lines for row in rows) / 10
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()
