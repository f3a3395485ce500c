"""Detect benchmark contamination in documents with a single Aho-Corasick scan of each text.

Texts and benchmark items are normalised the same way: A-Z is lower-cased, and every run of
non-alphanumeric ASCII characters becomes one space. The automaton contains every sliding window
(word n-gram) of every question and answer, padded with a space at both ends so that only whole
words match. Matches are mapped back to character offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pricestrata.llm.sharing import broadcast_with_code
from pricestrata.llm.texts import (
    NOT_ALPHANUMERIC,
    WordBatch,
    sizes_to_offsets,
    chunked_text_udf,
)
from pricestrata.sources.scratch import stage

WINDOW_WORDS = 10
AUTOMATON_BYTES = 1 << 19

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)

Span = tuple[int, int, int, int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``fields`` are the benchmark's text columns, such as a question and an answer. A field with
    fewer than ``window_words`` words forms a single window. ``n_hit`` counts the words covered by
    any matching window. ``spans`` are the maximal runs of matched words, each with a word range
    (``first_word``, ``end_word``) and a character range (``start``, ``end``), both zero-based and
    end-exclusive. ``item_ids`` are the distinct ids of the matched items, as sorted strings.

    An automaton needs about 400 times the memory of its text, so a benchmark larger than
    ``automaton_bytes`` is sharded. This costs one scan per shard and does not change the result.

    Null and empty texts and fields have no words. An item with a null id still matches but is left
    out of ``item_ids``. Duplicate items count once; duplicate documents and those with a null id
    each produce a row. Other columns are ignored. An empty benchmark matches nothing, and an empty
    ``docs`` returns no rows.
    """
    texts_df = docs.select("doc_id", "text")
    matches_df = _match_documents(
        texts_df, benchmark, fields, window_words, automaton_bytes
    )
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return matches_df.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.spans",
        "found.item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark match, keeping all columns."""
    matches_df = _match_documents(
        docs, benchmark, fields, window_words, automaton_bytes
    )
    return matches_df.where(size("found.spans") == 0).select("row.*")


class WindowMatcher:
    """An Aho-Corasick automaton over the word windows of a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = WordBatch(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        normalised, offsets = _normalise_words(words)
        ids_by_window = defaultdict(set)
        for item_idx, item_id in enumerate(items["item_id"].to_pylist()):
            first, end = words.firsts[item_idx : item_idx + 2]
            if width := min(window_words, end - first):
                for i in range(first, end - width + 1):
                    ids_by_window[normalised[offsets[i] : offsets[i + width] + 1]].add(
                        item_id
                    )
        self.item_ids = [ids - {None} for ids in ids_by_window.values()]
        self.widths = np.array(
            [window.count(" ") - 1 for window in ids_by_window], np.int64
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(ids_by_window):
            self.automaton.add_word(window, window_id)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        """Return the match result for each text, merged with its previous result, if any."""
        words = WordBatch(texts, NOT_ALPHANUMERIC)
        results = [
            result or {"n_words": n_words, "spans": [], "item_ids": []}
            for result, n_words in zip(
                previous_results.to_pylist(), words.counts, strict=True
            )
        ]
        for text_idx, firsts, ends, window_ids in self._matches(words):
            result = results[text_idx]
            existing = (tuple(span.values()) for span in result["spans"])
            result["spans"] = _merge_spans(
                [*existing, *_to_original_spans(words, text_idx, firsts, ends)]
            )
            matched_ids = (
                self.item_ids[window_id] for window_id in np.unique(window_ids)
            )
            result["item_ids"] = sorted(set(result["item_ids"]).union(*matched_ids))
        return pa.array(results, _MATCH_RESULT_TYPE)

    def _matches(
        self, words: WordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text index, first word indices, end word indices, window ids) per matched text."""
        if not self.item_ids:
            return
        normalised, offsets = _normalise_words(words)
        end_offsets, window_ids = np.fromiter(
            self.automaton.iter(normalised), (np.int64, 2)
        ).T
        ends = np.searchsorted(offsets, end_offsets)
        firsts = ends - self.widths[window_ids]
        text_indices = np.searchsorted(words.firsts, firsts, "right") - 1
        in_bounds = np.flatnonzero(ends <= words.firsts[text_indices + 1])
        matched_texts, split_points = np.unique(
            text_indices[in_bounds], return_index=True
        )
        for text_idx, group in zip(
            matched_texts, np.split(in_bounds, split_points)[1:], strict=True
        ):
            yield text_idx, firsts[group], ends[group], window_ids[group]


def _match_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    automaton_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``found``."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items_df = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    ).where(col("text") != "")
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / automaton_bytes)
    null_result = lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE))
    matches_df = docs.select(struct("*").alias("row"), null_result.alias("found"))
    for shard in range(n_shards):
        shard_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        matcher = WindowMatcher(shard_df.distinct().toArrow(), window_words)
        matches_df = _apply_matcher(stage(matches_df) if shard else matches_df, matcher)
    return matches_df


def _apply_matcher(df: DataFrame, matcher: WindowMatcher) -> DataFrame:
    matcher_bc = broadcast_with_code(df, matcher)
    scan_udf = chunked_text_udf(
        lambda *columns: matcher_bc.value.scan(*columns),
        from_arrow_type(_MATCH_RESULT_TYPE),
    )
    return df.withColumn("found", scan_udf("row.text", "found"))


def _normalise_words(words: WordBatch) -> tuple[str, np.ndarray]:
    """Return the space-delimited words (one character per byte) and the offset of each space."""
    joined, offsets = words.spaced()
    return " " + joined.decode("latin-1"), offsets


def _to_original_spans(
    words: WordBatch, text_idx: int, firsts: np.ndarray, ends: np.ndarray
) -> Iterator[Span]:
    """Convert batch-level word ranges to word and character ranges in the original text."""
    is_char_start = (np.frombuffer(words.texts[text_idx], np.uint8) & 0xC0) != 0x80
    byte_to_char = sizes_to_offsets(is_char_start)
    char_starts = byte_to_char[words.starts[firsts] - words.text_starts[text_idx]]
    char_ends = byte_to_char[words.ends[ends - 1] - words.text_starts[text_idx]]
    columns = (
        firsts - words.firsts[text_idx],
        ends - words.firsts[text_idx],
        char_starts,
        char_ends,
    )
    return zip(*(column.tolist() for column in columns), strict=True)


def _merge_spans(spans: Iterable[Span]) -> list[dict[str, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for first_word, end_word, start, end in sorted(spans):
        if not merged or first_word > merged[-1]["end_word"]:
            merged.append(
                dict(first_word=first_word, end_word=end_word, start=start, end=end)
            )
        elif end_word > merged[-1]["end_word"]:
            merged[-1].update(end_word=end_word, end=end)
    return merged
