"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

    P(token | context) = P(class | context) P(symbol | class, context) P(token | symbol)

The first two factors are softmaxes over hashed n-gram and skip-gram features. Each frequent token
has its own symbol. Rarer tokens are bucketed into symbols by suffix and split the symbol's
probability by their exact corpus counts, which stay in a DataFrame as they grow with the corpus.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each round, every shard
runs gradient updates from the same weights, and Spark averages the weight deltas block by block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from pricestrata.llm.joins import lookup
from pricestrata.llm.maxent import MaxEnt
from pricestrata.llm.sharing import broadcast_with_code
from pricestrata.llm.vocabulary import (
    SymbolTable,
    count_tokens,
    iter_text_chunks,
    tokenize_texts,
)
from pricestrata.sources.scratch import stage

_UPDATE_SCHEMA = "block long, shard long, seen binary, change binary"
_BLOCK_BITS = 10
_MIXED_AT_ONCE = 128
_COMMON_TOKEN_BYTES = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    There are ``classes`` squared symbols, half of them reserved for single tokens. An epoch reads
    every text once, split over ``rounds`` rounds, and the weights are averaged after each round. A
    shard is about ``shard_tokens`` tokens or one partition, whichever is larger. The counts of up
    to ``common_tokens`` short tokens are broadcast and the rest are joined; this setting does not
    affect the results.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    classes: int = 32
    table_bits: int = 18
    rate: float = 0.3
    epochs: int = 1
    rounds: int = 2
    shard_tokens: int = 4_000_000
    common_tokens: int = 300_000

    def __post_init__(self):
        if self.classes < 2 or self.classes % 2 or self.table_bits < _BLOCK_BITS:
            raise ValueError(
                f"classes must be even, and table_bits at least {_BLOCK_BITS}"
            )


@dataclass(frozen=True)
class Scorer:
    """The fixed-size part of a model, which is broadcast to every task."""

    maxent: MaxEnt
    symbols: SymbolTable
    masses: np.ndarray
    common: dict[bytes, int]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's partial score sums and the rare tokens that need a count lookup."""
        unique_tokens, codes, offsets = tokenize_texts(texts)
        symbol_ids = self.symbols.of(unique_tokens)[codes]
        count_iter = map(
            self.common.get, unique_tokens.to_numpy(zero_copy_only=False), repeat(0)
        )
        counts = np.fromiter(count_iter, np.int64, len(unique_tokens))
        log_prob_per_count = self.maxent.log10_probabilities(symbol_ids, offsets)
        log_prob_per_count -= np.log10(self.masses)[symbol_ids]
        rare_positions = np.flatnonzero(counts[codes] == 0)
        rare_offsets = np.searchsorted(rare_positions, offsets).astype(np.int32)
        rare_tokens = unique_tokens.take(codes[rare_positions]).cast(pa.binary())
        return {
            "n_tokens": np.diff(offsets),
            "n_common": np.diff(offsets - rare_offsets),
            "common_counts": np.add.reduceat(np.log10(counts + 1)[codes], offsets[:-1]),
            "per_count": np.add.reduceat(log_prob_per_count, offsets[:-1]),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its per-token ``counts``, total ``tokens`` and distinct ``types``."""

    scorer: Scorer
    counts: DataFrame
    tokens: int
    types: int


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on every token in the ``text`` column, including duplicate rows.

    A null text is treated as empty and contributes only the end-of-text token. An empty ``docs``
    gives a uniform distribution over symbols.
    """
    counts_df = stage(count_tokens(docs))
    n_tokens, n_types = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    n_symbols = training.classes**2
    short_tokens_df = counts_df.filter(length("token") <= _COMMON_TOKEN_BYTES)
    top_tokens = (
        short_tokens_df.orderBy(desc("count"), "token").limit(n_symbols // 2).toArrow()
    )
    symbols = SymbolTable(top_tokens["token"].combine_chunks().sort(), n_symbols)
    masses = symbols.masses(counts_df)

    maxent = MaxEnt(masses, training.classes, training.features, training.table_bits)
    n_shards = max(1, math.ceil(n_tokens / training.rounds / training.shard_tokens))
    for epoch in range(training.epochs):
        assigned_round = pmod(xxhash64(lit(epoch), "doc_id"), lit(training.rounds))
        for round_idx in range(training.rounds):
            texts_df = (
                docs.filter(assigned_round == round_idx)
                .select("text")
                .coalesce(n_shards)
            )
            _train_round(maxent, symbols, texts_df, n_shards, training.rate)
    scorer = Scorer(
        maxent,
        symbols,
        masses,
        _most_frequent_tokens(short_tokens_df, training.common_tokens),
    )
    return LanguageModel(scorer, counts_df, n_tokens, n_types)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the
    same under an add-one smoothed unigram model with the same counts. ``n_known`` counts the tokens
    seen in training. A null text is treated as empty. Duplicate rows and rows with a null id each
    produce a row. Other columns are ignored, and an empty ``docs`` returns no rows.
    """
    scorer_bc = broadcast_with_code(docs, model.scorer)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **scorer_bc.value.score(batch["text"])}
            )

    schema = (
        f"doc_id {docs.select('doc_id').dtypes[0][1]}, n_tokens long, n_common long, "
        "common_counts double, per_count double, rare array<binary>"
    )
    scored_df = docs.select("doc_id", "text").mapInArrow(score_partition, schema)
    scored_df = stage(scored_df.withColumn("serial", monotonically_increasing_id()))
    scorer_bc.destroy()

    rare_tokens_df = scored_df.select("serial", explode("rare").alias("token"))
    rare_counts_df = lookup(rare_tokens_df, model.counts, ["token"], "serial", "inner")
    rare_totals_df = rare_counts_df.groupBy("serial").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_counts")
    )
    joined_df = scored_df.join(rare_totals_df, "serial", "left").fillna(
        0, ["n_rare", "rare_counts"]
    )
    log_counts = col("common_counts") + col("rare_counts")
    log_total = math.log10(model.tokens + model.types + 1)
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (col("n_common") + col("n_rare")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("per_count")).alias("score"),
    )


def _most_frequent_tokens(counts_df: DataFrame, limit: int) -> dict[bytes, int]:
    """Return the counts of up to ``limit`` top tokens, using a log-scale histogram as cutoff."""
    bucket_col = floor(8 * log2("count"))
    cumulative_types, min_bucket = 0, math.inf
    for bucket, n_types in sorted(
        counts_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (cumulative_types := cumulative_types + n_types) <= limit:
            min_bucket = bucket
    table = counts_df.filter(bucket_col >= min_bucket).toArrow()
    return dict(
        zip(table["token"].to_numpy(), table["count"].to_numpy().tolist(), strict=True)
    )


def _train_round(
    maxent: MaxEnt, symbols: SymbolTable, texts: DataFrame, n_shards: int, rate: float
) -> None:
    """Run one round of parameter mixing, updating ``maxent`` in place.

    Each row of weights receives the mean of the shards' deltas, weighted by how often each shard
    saw that row.
    """
    model_bc = broadcast_with_code(texts, (maxent, symbols))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        global_model, symbol_table = model_bc.value
        local_model = global_model.copy()
        for batch in iter_text_chunks(batches):
            unique_tokens, codes, offsets = tokenize_texts(batch["text"])
            local_model.learn(symbol_table.of(unique_tokens)[codes], offsets, rate)
        local_model.seen -= global_model.seen
        local_model.weights -= global_model.weights
        for block in range(len(local_model.seen) >> _BLOCK_BITS):
            rows = _block_slice(block)
            yield _encode_update(
                block,
                TaskContext.get().partitionId(),
                local_model.seen[rows],
                local_model.weights[rows],
            )

    def average_updates(updates: pa.Table) -> pa.Table:
        seen, deltas = zip(*map(_decode_update, updates.to_pylist()), strict=True)
        total_seen = np.sum(seen, axis=0)
        mean_delta = np.einsum("sr,src->rc", seen / np.maximum(total_seen, 1), deltas)
        block = updates["block"][0].as_py()
        shard = updates["shard"][0].as_py()
        return pa.table(_encode_update(block, shard, total_seen, mean_delta))

    updates_df = texts.mapInArrow(train_partition, _UPDATE_SCHEMA)
    while n_shards > 1:
        grouped_df = updates_df.withColumn(
            "shard", floor(col("shard") / _MIXED_AT_ONCE)
        )
        updates_df = grouped_df.groupBy("block", "shard").applyInArrow(
            average_updates, _UPDATE_SCHEMA
        )
        n_shards = math.ceil(n_shards / _MIXED_AT_ONCE)
    for update in updates_df.collect():
        seen, delta = _decode_update(update)
        maxent.seen[_block_slice(update["block"])] += seen
        maxent.weights[_block_slice(update["block"])] += delta
    model_bc.destroy()


def _block_slice(block: int) -> slice:
    return slice(block << _BLOCK_BITS, (block + 1) << _BLOCK_BITS)


def _encode_update(
    block: int, shard: int, seen: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    """Serialise an update with float16 deltas; the rounding error is far below gradient noise."""
    payload = {
        "seen": seen.astype(np.float32).tobytes(),
        "change": change.astype("f2").tobytes(),
    }
    return pa.RecordBatch.from_pylist([{"block": block, "shard": shard, **payload}])


def _decode_update(update) -> tuple[np.ndarray, np.ndarray]:
    seen = np.frombuffer(update["seen"], np.float32)
    return seen, np.frombuffer(update["change"], "f2").astype(np.float32).reshape(
        len(seen), -1
    )
