"""Predefined corpus queries. Each takes a Spark session and the input table directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pricestrata.llm.chat_format import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from pricestrata.llm.decontamination import find_contamination
from pricestrata.llm.language_model import score_texts, train_language_model
from pricestrata.llm.line_templates import deduplicate_lines
from pricestrata.llm.neighbours import nearest_neighbours
from pricestrata.llm.packing import pack_pieces
from pricestrata.llm.quality import score_quality, train_classifier
from pricestrata.llm.reply_trees import as_reply_chains, select_best_branches
from pricestrata.llm.rules import RuleEnsemble
from pricestrata.llm.simhash import find_near_duplicates
from pricestrata.llm.style_tree import extract_main_text
from pricestrata.llm.tokens import tokenize_pieces
from pricestrata.llm.warc import read_archives, resolve_revisits, write_archives
from pricestrata.sources.inputs import InputReader
from pricestrata.sources.scratch import create_scratch_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "5500k"

# DuckDB reference query for the expected result of benchmark_overlap.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS width FROM split WHERE kind = 'item' AND words <> []
), windows AS (
    SELECT DISTINCT id AS item_id, width,
        array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items)
), words AS (
    SELECT id, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM split WHERE kind = 'document'
), ahead AS (
    SELECT id, start, list(word) OVER ten AS next
    FROM words
    WINDOW ten AS (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), phrases AS (
    SELECT id, start, width, array_to_string(next[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM items) ON len(next) >= width
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + width)) AS place
        FROM phrases JOIN windows USING (width, phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name``, capping the Arrow batch size unless the session sets it.

    By default a batch holds 10,000 texts, and an executor keeps several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return InputReader(spark, data_dir).read_as_stored(name)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the result for each page."""
    archive_dir = create_scratch_dir(spark).path_of("archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir)).drop("url")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a rule ensemble trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier, holding out 20% of the labels for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_classifier(read_table(spark, data_dir, "documents"), labels)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``, replacing each piece's token ids with a checksum."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    pieces = tokenize_pieces(
        docs, str(tokenizer_path), SEQUENCE_TOKENS, END_ID, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, with boilerplate removed."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven hash folds."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _hash_fold(7) == 2
    model = train_language_model(docs.filter(~is_holdout))
    return score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that match a template found in other documents."""
    cleaned = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_dropped", size("dropped_lines"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed from the output."""
    formatted = format_conversations(
        select_best_branches(as_reply_chains(conversations))
    )
    masked_texts = extract_masked_texts(col("formatted"), col("loss_spans"))
    parsed = formatted.withColumns(
        {"turns": parse_turns(col("formatted")), "loss": array_join(masked_texts, "")}
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _hash_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_holdout() -> Column:
    return _hash_fold(5) == 0
