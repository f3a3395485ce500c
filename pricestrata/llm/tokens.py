"""Tokenise documents and split their token ids into pieces that fit one training sequence."""

import gc
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricestrata.llm.sharing import broadcast_with_code
from pricestrata.llm.texts import (
    WordBatch,
    to_binary_array,
    from_binary_array,
    split_batches,
    sizes_to_offsets,
    chunk_slices,
    encode_utf8,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
TokenIds = tuple[np.ndarray, np.ndarray]

_CHUNK_BYTES = 3 << 20
_WORD_CACHE_BYTES = 56 << 20
_ENCODE_CALL_BYTES = 64 << 10
_SEPARATOR = b" \x01 "
_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each document piece.

    Each document is encoded with the ``tokenizers`` file, without added special tokens, and
    ``eos_id`` is appended. Only documents longer than ``max_length`` are split, into full-length
    pieces and a remainder. ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is
    the piece's token offset within the document.

    ``by_word`` caches the encoding of each distinct word per worker, which is many times faster.
    It is exact if the tokenizer drops whitespace and splits punctuation from letters and digits.

    A null or empty text yields only ``eos_id``. Duplicate rows and rows with null ids are
    tokenised normally. Other columns are ignored; empty input produces empty output.
    """
    if max_length < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json) if by_word else TextEncoder(tokenizer_json)
    broadcast_encoder = broadcast_with_code(docs, encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=_CHUNK_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )

    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize, schema)


class TextEncoder:
    """Encodes whole texts with the tokenizer defined by ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the concatenated token ids of all texts, and each text's offset."""
        return self._encode_each(encode_utf8(texts))

    def _encode_each(self, texts: list[bytes]) -> TokenIds:
        ids_per_text = [self._encode_one(text) for text in texts]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_one(self, text: bytes) -> np.ndarray:
        batch = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A reused worker can retain a previous job's encoder until a full garbage collection.
        gc.collect()
        # A task has one core, but by default the library starts one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncoder(TextEncoder):
    """Encodes texts word by word, keeping each word's token ids in a size-limited cache."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the concatenated token ids of all texts, and each text's offset."""
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        words, text_offsets = _pre_tokenize(texts)
        dict_array = words.dictionary_encode()
        data, offsets = from_binary_array(
            self._recall(dict_array.dictionary).take(dict_array.indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the packed token ids of ``distinct_words``, encoding and caching any misses."""
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = (
            self._encode_words(encode_utf8(misses[chunk]))
            for chunk in chunk_slices(misses, _ENCODE_CALL_BYTES)
        )
        packed = (
            to_binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize)
            for ids, offsets in encoded
        )
        self._ids = pa.concat_arrays([self._ids, *packed])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[bytes]) -> TokenIds:
        """Encode many words in one call, using a separator token to delimit each word's ids."""
        separator_ids = self._encode_one(_SEPARATOR)
        ids = self._encode_one(_SEPARATOR.join([*words, b""]))
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, ends), np.r_[0, ends - np.arange(len(ends))]

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, with trailing commas and full stops split off, and each text's offset."""
    words = WordBatch(texts, lower=False)
    data, offsets = words.packed()
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    split_indices = np.flatnonzero(
        ((last_byte == ord(",")) | (last_byte == ord(".")))
        & _IS_ALPHANUMERIC[prev_byte]
    )
    offsets = np.insert(offsets, split_indices + 1, offsets[split_indices + 1] - 1)
    return to_binary_array(data, offsets), words.firsts + np.searchsorted(
        split_indices, words.firsts
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    packed = to_binary_array(ids, sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": packed.cast(pa.binary()),
        }
    )
