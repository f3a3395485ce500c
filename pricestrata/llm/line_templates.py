"""Remove lines whose template recurs across documents, based on Drain (He et al., 2017).

A fixed-depth parse tree assigns each line to a leaf, first by token count and then by each of its
leading tokens. Tokens containing a digit are masked as variables up front. Within a leaf, each line
is grouped with the most frequent similar line (its leader), and the positions where a group's lines
differ become the variable fields of its template.

Drain compares each line with every group in its leaf, in arrival order. This implementation uses
prefix filtering: a line is only compared with lines that share one of its rarest fields, where a
field is a (position, token) pair. Probing one more field than the allowed number of mismatches
guarantees no false negatives. As a result, a skewed leaf does not have to be collected into a
single task, and the output is independent of row order.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import merge
from itertools import chain, groupby, islice
from operator import eq, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    md5,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from pricestrata.llm.joins import lookup
from pricestrata.llm.texts import split_batches
from pricestrata.sources.scratch import stage

WILDCARD = "<*>"

_BATCH_ROWS = 10_000
_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"


@dataclass(frozen=True)
class LineTemplateConfig:
    """Thresholds for line similarity and template recurrence.

    Two lines are similar if at least a ``similarity`` fraction of their tokens match by position.
    A template is recurring if it appears in at least ``min_documents`` documents. Lines with fewer
    than ``min_tokens`` tokens, or with only variables, often repeat by chance, so they are matched
    literally (digits included) and require ``min_literal_documents``. Blank lines are always kept.

    A line with more than ``passage_tokens`` tokens is a passage and is assumed not to repeat by
    chance. If it appears verbatim in several documents, but too few to form a recurring template,
    it is kept only in the document with the smallest id.

    A document that would lose more than ``copy_share`` of its text is treated as a duplicate rather
    than a page with boilerplate. It keeps the lines for which it has the smallest id, so one copy
    of the text is retained. Leaves with more than ``task_lines`` lines are distributed across
    tasks, which does not affect the result.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 3
    min_tokens: int = 3
    copy_share: float = 0.5
    task_lines: int = 1000
    min_literal_documents: int = 10
    passage_tokens: int = 50


def find_recurring_templates(
    docs: DataFrame, settings: LineTemplateConfig = LineTemplateConfig()
) -> DataFrame:
    """Return each recurring ``template`` with its ``documents`` count and ``first_doc_id``."""
    return _mine_templates(docs, settings)[1].select(
        "template", "documents", "first_doc_id"
    )


def deduplicate_lines(
    docs: DataFrame, settings: LineTemplateConfig = LineTemplateConfig()
) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``n_lines`` and ``dropped_lines`` for each input row.

    Lines are split on line feeds and indexed from 0; retained lines are not modified. Identical
    texts count as one document and get the same result, so duplicate rows do not make a template
    recur. A null text stays null and has zero lines. A null id is never considered the smallest.
    Other columns are ignored, and empty input produces empty output.
    """
    cleaned = _clean_documents(docs.select("doc_id", "text"), settings)
    return cleaned.select("row.doc_id", "text", "n_lines", "dropped_lines")


def drop_recurring_lines(
    docs: DataFrame, settings: LineTemplateConfig = LineTemplateConfig()
) -> DataFrame:
    """Return all rows and columns of ``docs``, with text cleaned by :func:`deduplicate_lines`."""
    row = col("row").withField("text", col("text")).alias("row")
    return _clean_documents(docs, settings).select(row).select("row.*")


def _clean_documents(docs: DataFrame, settings: LineTemplateConfig) -> DataFrame:
    lines, templates = _mine_templates(docs, settings)
    template_stats = templates.select("leaf", "leader", "documents", "first_doc_id")
    lines = lookup(
        lines, template_stats, ["leaf", "leader"], "text_key", weight="documents"
    )
    duplicate_passages = _find_duplicate_passages(lines.filter("documents IS NULL"))
    flagged_lines = lines.filter("documents IS NOT NULL").unionByName(
        duplicate_passages
    )
    per_text = flagged_lines.groupBy("text_key").agg(
        F.sum("share").alias("lost"),
        F.max("copies").alias("copies"),
        collect_list("number").alias("recurring"),
        expr("collect_list(number) FILTER (WHERE doc_id = first_doc_id) AS own"),
    )
    exempt = when(col("lost") > settings.copy_share, col("own")).otherwise(array())
    dropped = sort_array(array_except("recurring", exempt)).alias("dropped")
    lines_to_drop = stage(per_text.select("text_key", "copies", dropped))

    rows = docs.select(struct("*").alias("row"), _text_hash_key())
    annotated = lookup(
        rows, lines_to_drop, ["text_key"], "row.doc_id", weight="copies"
    ).select(
        "row",
        split("row.text", "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped_lines"),
    )
    n_lines = when(col("lines").isNotNull(), size("lines")).otherwise(0)
    kept_indices = array_except(transform("lines", lambda _, i: i), "dropped_lines")
    text = array_join(transform(kept_indices, lambda i: get("lines", i)), "\n").alias(
        "text"
    )
    return annotated.select("row", text, n_lines.alias("n_lines"), "dropped_lines")


def _find_duplicate_passages(lines: DataFrame) -> DataFrame:
    """Return the passages in ``lines`` that also appear in a document with a smaller id.

    ``lines`` must have no recurring template. This keeps the window partitions small, since a
    passage that appears in many documents would have one.
    """
    window = Window.partitionBy("passage").orderBy(asc_nulls_last("doc_id"), "text_key")
    ranked = lines.filter("passage IS NOT NULL").withColumn(
        "holder", dense_rank().over(window)
    )
    return ranked.filter("holder > 1").drop("holder")


def _mine_templates(
    docs: DataFrame, settings: LineTemplateConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of distinct texts with their group leader, and the recurring templates."""
    lines = stage(_parse_candidate_lines(docs, settings))
    line_counts = lines.groupBy("leaf", "is_crowded", "line").agg(
        count("*").alias("uses")
    )
    # The rank orders a leaf's lines by frequency. Its low bits hold the line hash, so it is also an id.
    frequency = shiftleft(floor(2 * log2("uses")), 56)
    min_matches = ceil(size(split("line", " ")) * settings.similarity - 1e-9).cast(
        "int"
    )
    columns = {
        "rank": frequency + _hash_line("line"),
        "needed": greatest(min_matches, lit(1)),
    }
    distinct_lines = stage(line_counts.withColumns(columns))
    matches = stage(_match_similar_lines(distinct_lines, settings))

    leaders = matches.select("leaf", "line_hash", "leader", "uses")
    hashed = lines.withColumn("line_hash", _hash_line("line")).drop("line")
    assigned = lookup(hashed, leaders, ["leaf", "line_hash"], "text_key", weight="uses")
    assigned = assigned.withColumn("leader", coalesce("leader", "line_hash"))
    support = assigned.groupBy("leaf", "leader").agg(
        count_distinct("text_key").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("is_literal").alias("is_literal"),
    )
    recurring = stage(support.filter(_meets_min_documents(settings)))
    has_constant = exists(split("template", " "), lambda token: token != WILDCARD)
    templates = _with_templates(recurring, distinct_lines, matches)
    return assigned, stage(templates.filter(col("is_literal") | has_constant))


def _meets_min_documents(settings: LineTemplateConfig) -> Column:
    threshold = when(col("is_literal"), settings.min_literal_documents)
    return col("documents") >= threshold.otherwise(settings.min_documents)


def _text_hash_key() -> Column:
    return unhex(md5(coalesce("text", lit("")))).alias("text_key")


def _hash_line(line_col: str) -> Column:
    return shiftrightunsigned(xxhash64(line_col), 8)


def _mask_variables(tokens: Column | str) -> Column:
    """Join ``tokens`` with variables masked. For a literal line, join all its tokens unmasked."""
    masked = regexp_replace(array_join(tokens, " "), _TOKEN_WITH_DIGIT, WILDCARD)
    return when(col("is_literal"), array_join("tokens", " ")).otherwise(masked)


def _parse_candidate_lines(docs: DataFrame, settings: LineTemplateConfig) -> DataFrame:
    """Parse all lines and keep those whose leaf appears in enough documents to recur."""
    texts = docs.select(
        "doc_id", "text", _text_hash_key(), octet_length("text").alias("bytes")
    )
    raw_lines = texts.select(
        "doc_id",
        "text_key",
        "bytes",
        posexplode(split("text", "\n")).alias("number", "raw"),
    )
    tokenized = raw_lines.withColumn(
        "tokens", regexp_extract_all("raw", lit(r"\S++"), 0)
    )
    has_constant = col("raw").rlike(_TOKEN_WITHOUT_DIGIT)
    tokenized = tokenized.withColumn(
        "is_literal", (size("tokens") < settings.min_tokens) | ~has_constant
    )
    leaf_key = xxhash64(
        size("tokens"), _mask_variables(F.slice("tokens", 1, settings.leading_tokens))
    )
    parsed = tokenized.withColumn("leaf", leaf_key)
    leaf_stats = parsed.groupBy("leaf").agg(
        count_distinct("text_key").alias("documents"),
        count("*").alias("lines"),
        F.max(size("tokens")).alias("width"),
        F.max("is_literal").alias("is_literal"),
    )
    may_share_passage = (col("width") > settings.passage_tokens) & (
        col("documents") > 1
    )
    candidate_leaves = leaf_stats.filter(
        _meets_min_documents(settings) | may_share_passage
    ).filter("width > 0")
    leaf_sizes = stage(candidate_leaves.select("leaf", "lines"))
    candidates = lookup(parsed, leaf_sizes, ["leaf"], "doc_id", "inner", weight="lines")
    share = (octet_length("raw") / col("bytes")).alias("share")
    line = _mask_variables("tokens").alias("line")
    passage = when(size("tokens") > settings.passage_tokens, xxhash64("tokens"))
    return candidates.groupBy(
        "text_key", "number", "leaf", line, share, passage.alias("passage")
    ).agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.max("is_literal").alias("is_literal"),
        (F.max("lines") > settings.task_lines).alias("is_crowded"),
    )


def _match_similar_lines(
    distinct_lines: DataFrame, settings: LineTemplateConfig
) -> DataFrame:
    """Match each line to the highest-ranked similar line that outranks it, if there is one.

    Each match includes that ``leader`` and the token positions where the two lines differ.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "line")
        )
        leaf_matches = (
            _match_leaf_locally(group)
            for _, group in groupby(lines, itemgetter("leaf"))
        )
        matches = chain.from_iterable(leaf_matches)
        while rows := list(islice(matches, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows)

    hashed = distinct_lines.withColumn("line_hash", _hash_line("line"))
    unskewed = hashed.filter("NOT is_crowded").drop("is_crowded")
    sorted_lines = unskewed.repartition("leaf").sortWithinPartitions(
        "leaf", desc("rank")
    )
    schema = "leaf long, line_hash long, leader long, uses long, differing array<long>"
    skewed_matches = _match_leaves_distributed(hashed.filter("is_crowded"), settings)
    return sorted_lines.mapInArrow(match_partition, schema).unionByName(skewed_matches)


def _match_leaf_locally(lines: Iterator[dict]) -> Iterator[dict]:
    """Yield the matches within one leaf. ``lines`` must be sorted by descending rank."""
    seen_lines, inverted_index = [], defaultdict(list)
    for line_index, line in enumerate(lines):
        tokens, min_matches = line["line"].split(" "), line["needed"]
        postings = sorted(
            (inverted_index[field] for field in enumerate(tokens)), key=len
        )
        for candidate, _ in groupby(
            merge(*filter(None, postings[: len(tokens) - min_matches + 1]))
        ):
            leader, other_tokens = seen_lines[candidate]
            if sum(map(eq, tokens, other_tokens)) >= min_matches:
                yield {
                    "leaf": line["leaf"],
                    "line_hash": line["line_hash"],
                    "leader": leader,
                    "uses": line["uses"],
                    "differing": [
                        i for i, token in enumerate(tokens) if token != other_tokens[i]
                    ],
                }
                break
        seen_lines.append((line["line_hash"], tokens))
        for posting_list in postings:
            posting_list.append(line_index)


def _match_leaves_distributed(
    lines: DataFrame, settings: LineTemplateConfig
) -> DataFrame:
    """Distributed equivalent of :func:`_match_leaf_locally`, using aggregations and joins.

    Lines similar to a leaf's top-ranked line are matched first. By the triangle inequality, another
    line can only be similar to one of these if their distances from the top-ranked line differ by
    at most the allowed number of mismatches.
    """
    candidate_struct = expr(
        "struct(rank AS candidate, line_hash AS leader, line AS other)"
    )
    top_lines = lines.groupBy("leaf").agg(
        F.max(candidate_struct).alias("top"), count("*").alias("n")
    )
    pairs = lookup(
        lines, stage(top_lines.filter("n > 1")), ["leaf"], "rank", "inner", weight="n"
    )
    pairs = _compare_line_pairs(pairs.select("*", "top.*").filter("candidate > rank"))
    top_matches = pairs.filter("resembles").select(
        "leaf", "line_hash", "uses", "leader", "differing"
    )

    distance = size("differing")
    unmatched_stats = (
        pairs.filter("NOT resembles")
        .groupBy("leaf", "n")
        .agg(F.min(distance).alias("nearest"))
    )
    unmatched_stats = stage(unmatched_stats)
    if unmatched_stats.isEmpty():
        return top_matches
    remaining = lookup(
        pairs.drop("n"), unmatched_stats, ["leaf"], "rank", "inner", weight="n"
    )
    remaining = remaining.filter(
        col("nearest") - distance <= size("equal") - col("needed")
    )
    remaining = stage(
        remaining.select(*lines.columns, col("resembles").alias("is_settled"))
    )
    return top_matches.unionByName(_match_by_rare_fields(remaining, settings))


def _match_by_rare_fields(lines: DataFrame, settings: LineTemplateConfig) -> DataFrame:
    """Find leaders for the unmatched ``lines``. Already matched lines can also be leaders.

    Each line is first compared with its top-ranked candidate, which resolves the variants of a
    common template without a pairwise comparison. Lines that are still unmatched are then compared
    with all their other candidates using a salted join.
    """
    line_keys = ["leaf", "rank"]
    rare_fields = stage(_explode_rarest_fields(lines))
    field_stats = rare_fields.groupBy("field").agg(
        F.max("rank").alias("top"), count("*").alias("n")
    )
    shared_fields = lookup(
        rare_fields,
        stage(field_stats.filter("n > 1")),
        ["field"],
        "rank",
        "inner",
        weight="n",
    )
    pending = shared_fields.filter("top > rank AND NOT is_settled")
    top_candidates = pending.groupBy(line_keys).agg(F.max("top").alias("candidate"))
    top_matches = stage(_select_best_matches(top_candidates, lines))

    num_slices = ceil(col("n") / settings.task_lines)
    unmatched = pending.join(top_matches, line_keys, "left_anti")
    replicated = unmatched.withColumn(
        "slice", explode(sequence(lit(0), num_slices - 1))
    )
    candidates = shared_fields.select(
        "field",
        pmod("rank", num_slices).alias("slice"),
        col("rank").alias("candidate"),
        col("sketch").alias("other_sketch"),
        col("spare").alias("other_spare"),
    )
    pairs = replicated.join(candidates, ["field", "slice"]).filter(
        "candidate > rank AND bit_count(sketch ^ other_sketch) <= spare + other_spare"
    )
    other_matches = _select_best_matches(
        pairs.select(*line_keys, "candidate").distinct(), lines
    )
    return top_matches.union(other_matches).drop("rank")


def _explode_rarest_fields(lines: DataFrame) -> DataFrame:
    """Return one row per line and rare ``field``, such that similar lines share at least one field.

    Fields unique to one line are dropped; ``spare`` is the number of remaining fields beyond the
    required match count. Each remaining field flips one bit of the line's ``sketch``, so the Hamming
    distance between the sketches of similar lines is at most the sum of their ``spare`` values.
    """
    line_cols = "leaf", "rank", "needed", "is_settled"
    tokens = lines.select(*line_cols, posexplode(split("line", " ")))
    fields = tokens.select(*line_cols, xxhash64("leaf", "pos", "col").alias("field"))
    field_counts = stage(fields.groupBy("field").count().filter("count > 1"))
    shared_fields = lookup(
        fields, field_counts, ["field"], "rank", "inner", weight="count"
    )
    per_line = shared_fields.groupBy(*line_cols).agg(
        sort_array(collect_list(struct("count", "field"))).alias("fields"),
        expr("bit_xor(shiftleft(1L, int(field & 63))) AS sketch"),
        (count("*") - col("needed")).cast("int").alias("spare"),
    )
    rare_field = explode(F.slice("fields.field", 1, col("spare") + 1)).alias("field")
    return per_line.filter("spare >= 0").select(
        *line_cols, "sketch", "spare", rare_field
    )


def _select_best_matches(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Match each line in ``pairs`` to its highest-ranked similar ``candidate``, if there is one."""
    candidates = lines.selectExpr(
        "leaf", "rank AS candidate", "line AS other", "line_hash AS leader"
    )
    joined = lookup(stage(pairs), lines, ["leaf", "rank"], "candidate", "inner")
    joined = lookup(joined, candidates, ["leaf", "candidate"], "rank", "inner")
    similar = _compare_line_pairs(joined).filter("resembles")
    line_cols = "leaf", "rank", "line_hash", "uses"
    best = F.max(struct("candidate", "leader", "differing")).alias("best")
    return (
        similar.groupBy(*line_cols)
        .agg(best)
        .select(*line_cols, "best.leader", "best.differing")
    )


def _compare_line_pairs(pairs: DataFrame) -> DataFrame:
    """Add the positions where ``line`` and ``other`` differ, and the ``resembles`` flag."""
    equal = zip_with(split("line", " "), split("other", " "), lambda a, b: a == b)
    positions = array_compact(
        transform("equal", lambda is_equal, i: when(~is_equal, i))
    )
    is_similar = size(array_remove("equal", False)) >= col("needed")
    columns = {"differing": positions, "resembles": is_similar}
    return pairs.withColumn("equal", equal).withColumns(columns)


def _with_templates(
    groups: DataFrame, distinct_lines: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add each group's ``template``: its leader line with wildcards where any member differs."""
    mismatches = matches.select(
        "leaf", "leader", explode("differing").alias("position")
    )
    variables = mismatches.groupBy("leaf", "leader").agg(
        collect_set("position").alias("variable")
    )
    leaders = distinct_lines.select("leaf", _hash_line("line").alias("leader"), "line")
    leaders = lookup(leaders, groups, ["leaf", "leader"], "leader", "inner")
    with_variables = lookup(leaders, stage(variables), ["leaf", "leader"], "leader")
    tokens = transform(
        split("line", " "),
        lambda token, i: when(array_contains("variable", i), WILDCARD).otherwise(token),
    )
    return with_variables.select(
        *groups.columns, array_join(tokens, " ").alias("template")
    )
