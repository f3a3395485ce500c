"""Language-agnostic, document-level statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pricestrata.llm.texts import WordBatch, to_binary_array, chunked_text_udf

STATISTIC_NAMES = (
    "letter_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "sentence_end_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_phrase_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)

_SYMBOL, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _IGNORED = _KINDS = range(6)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_REPETITION_WINDOW_WORDS = 100
_SENTENCE_TERMINATORS = b".!?"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(text: Column) -> Column:
    """Return a struct of doubles named by ``STATISTIC_NAMES``; all are 0 for null or blank text."""
    schema = ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    return chunked_text_udf(_compute_statistics, schema)(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts, lower=False)
    stats = (
        _character_statistics(words)
        | _word_statistics(words)
        | _repetition_statistics(words)
        | _line_statistics(words)
    )
    return pa.StructArray.from_arrays(
        [stats[name] for name in STATISTIC_NAMES], STATISTIC_NAMES
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _build_byte_class_table() -> np.ndarray:
    """Map bytes to classes. A non-ASCII character's lead byte counts as one lower-case letter."""
    byte_classes = np.full(256, _SYMBOL, np.uint8)
    byte_classes[[*string.ascii_lowercase.encode(), *range(0xC0, 0x100)]] = _LOWER
    byte_classes[[*string.ascii_uppercase.encode()]] = _UPPER
    byte_classes[[*string.digits.encode()]] = _DIGIT
    byte_classes[[*b".,;:!?'\"()-"]] = _PUNCTUATION
    byte_classes[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = _IGNORED
    return byte_classes


def _character_statistics(words: WordBatch) -> dict[str, np.ndarray]:
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in words.texts
    ]
    class_counts = (
        np.array(byte_counts) @ np.eye(len(_KINDS))[_build_byte_class_table()]
    ).T
    num_visible = class_counts[:_IGNORED].sum(axis=0)
    num_letters = class_counts[_LOWER] + class_counts[_UPPER]
    return {
        "letter_share": _safe_ratio(num_letters, num_visible),
        "upper_share": _safe_ratio(class_counts[_UPPER], num_letters),
        "digit_share": _safe_ratio(class_counts[_DIGIT], num_visible),
        "punctuation_share": _safe_ratio(class_counts[_PUNCTUATION], num_visible),
        "symbol_share": _safe_ratio(class_counts[_SYMBOL], num_visible),
    }


def _word_statistics(words: WordBatch) -> dict[str, np.ndarray]:
    text_indices = words.owners()

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.bincount(text_indices, values, len(words.counts)), words.counts
        )

    return {
        "words": words.counts.astype(np.float64),
        "mean_word_bytes": mean_per_text(words.lengths),
        "short_word_share": mean_per_text(words.lengths <= _SHORT_WORD_BYTES),
        "long_word_share": mean_per_text(words.lengths >= _LONG_WORD_BYTES),
        "sentence_end_share": mean_per_text(
            np.isin(words.data[words.ends - 1], [*_SENTENCE_TERMINATORS])
        ),
    }


def _repetition_statistics(words: WordBatch) -> dict[str, np.ndarray]:
    """Measure trigram repetition across each text and word repetition within fixed-size windows.

    Counting repeated words over a whole text would make every long document look low-quality.
    """
    num_texts = len(words.counts)
    text_indices = words.owners()
    word_ids = to_binary_array(*words.packed()).dictionary_encode().indices.to_numpy()

    def share_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return _safe_ratio(np.bincount(indices, weights, num_texts), words.counts)

    # Pack the window start or text index into each key's high bits, so one sort covers the batch.
    positions = np.arange(len(word_ids))
    keys = (
        positions - (positions - words.firsts[text_indices]) % _REPETITION_WINDOW_WORDS
    ) << 32 | word_ids
    unique_keys, key_counts = np.unique(keys, return_counts=True)
    max_repeats = np.zeros_like(positions)
    np.maximum.at(max_repeats, unique_keys >> 32, key_counts - 1)

    trigrams = np.zeros(max(len(word_ids) - 2, 0), np.uint64)
    for shifted_ids in (word_ids[:-2], word_ids[1:-1], word_ids[2:]):
        trigrams = (trigrams + shifted_ids.astype(np.uint64)) * _HASH_MULTIPLIER
    trigrams = text_indices[2:] << 48 | (trigrams >> np.uint64(16)).view(np.int64)
    trigrams = np.sort(trigrams[text_indices[2:] == text_indices[:-2]])
    return {
        "repeated_word_share": share_per_text(
            text_indices[unique_keys >> 32], key_counts - 1
        ),
        "top_word_share": share_per_text(text_indices, max_repeats),
        "stutter_share": share_per_text(text_indices[1:][keys[1:] == keys[:-1]]),
        "repeated_phrase_share": share_per_text(
            trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 48
        ),
    }


def _line_statistics(words: WordBatch) -> dict[str, np.ndarray]:
    counts_per_text = []
    for text in words.texts:
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        num_terminated = sum(line[-1] in _SENTENCE_TERMINATORS for line in lines)
        counts_per_text.append(
            (len(lines), len(lines) - len(set(lines)), num_terminated)
        )
    num_lines, num_duplicates, num_terminated = np.array(counts_per_text).T
    return {
        "words_per_line": _safe_ratio(words.counts, num_lines),
        "repeated_line_share": _safe_ratio(num_duplicates, num_lines),
        "finished_line_share": _safe_ratio(num_terminated, num_lines),
    }
