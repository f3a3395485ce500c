"""Exact corpus token counts, and the mapping from tokens to the symbols a model predicts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestrata.llm.texts import (
    WordBatch,
    to_binary_array,
    from_binary_array,
    split_batches,
)

_CHUNK_BYTES = 2 << 20
_WORKING_MEMORY_BYTES = 30 << 20
_MAX_BUFFERED_COUNTS = 600_000
_SUFFIX_BYTES = 3
_SUFFIX_HASH_MULTIPLIER = 0x9E3779B1


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks large enough for most tokens and contexts to repeat."""
    # Once the C allocator has freed a block of this size, it retains that much for reuse instead
    # of requesting new pages from the OS for every chunk's arrays.
    np.empty(_WORKING_MEMORY_BYTES, np.uint8)
    return split_batches(batches, limit=_CHUNK_BYTES)


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's dictionary index, and each text's token offset.

    A text's tokens are its words, with A-Z lower-cased, followed by an end-of-text token. That
    token is the empty string, which cannot collide with a real word.
    """
    words = WordBatch(texts)
    data, offsets = words.packed()
    text_ends = words.firsts[1:]
    dict_array = to_binary_array(
        data, np.insert(offsets, text_ends, offsets[text_ends])
    ).dictionary_encode()
    return (
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        words.firsts + np.arange(len(texts) + 1),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return ``token`` and ``count`` over all texts, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = [], []
        for batch in iter_text_chunks(batches):
            distinct_tokens, indices, _ = tokenize_texts(batch["text"])
            tokens.append(distinct_tokens)
            counts.append(np.bincount(indices))
            if sum(map(len, tokens)) > _MAX_BUFFERED_COUNTS:
                yield _sum_token_counts(tokens, counts)
                tokens, counts = [], []
        if tokens:
            yield _sum_token_counts(tokens, counts)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token binary, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class SymbolTable:
    """A table of ``size`` symbols: one per ``frequent`` token, the rest suffix hash buckets."""

    frequent: pa.Array
    size: int

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol id of each token, including out-of-vocabulary tokens."""
        data, offsets = from_binary_array(tokens)
        lengths = np.diff(offsets)
        suffixes = np.zeros(len(tokens), np.int64)
        for suffix_length in range(1, _SUFFIX_BYTES + 1):
            indices = np.flatnonzero(lengths >= suffix_length)
            suffixes[indices] = (
                suffixes[indices] << 8 | data[offsets[indices + 1] - suffix_length]
            )
        buckets = (suffixes * _SUFFIX_HASH_MULTIPLIER >> 20) % (
            self.size - len(self.frequent)
        )
        frequent_ids = (
            pc.index_in(tokens, self.frequent.cast(tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(frequent_ids >= 0, frequent_ids, len(self.frequent) + buckets)

    def masses(self, counts: DataFrame) -> np.ndarray:
        """Sum the add-one smoothed token counts per symbol, plus one each for unseen words."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(self.size, np.int64)
            for batch in batches:
                np.add.at(sums, self.of(batch["token"]), batch["count"].to_numpy() + 1)
            yield pa.record_batch({"symbol": np.arange(self.size), "mass": sums})

        totals = (
            counts.mapInArrow(sum_partition, "symbol long, mass long")
            .groupBy("symbol")
            .sum("mass")
        )
        masses = np.ones(self.size)
        for symbol, mass in totals.collect():
            masses[symbol] += mass
        return masses


def _sum_token_counts(
    tokens: list[pa.Array], counts: list[np.ndarray]
) -> pa.RecordBatch:
    dict_array = pa.concat_arrays(tokens).dictionary_encode()
    sums = np.bincount(dict_array.indices, np.concatenate(counts)).astype(np.int64)
    return pa.record_batch(
        {"token": dict_array.dictionary.cast(pa.binary()), "count": sums}
    )
