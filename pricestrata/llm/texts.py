"""Batched text processing inside a task, without allocating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

TEXT_CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and its byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of ``values``; the inverse of :func:`to_binary_array`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def chunk_slices(texts: pa.Array, limit: int = TEXT_CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``limit`` bytes; an oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = sizes_to_offsets(sizes + _ROW_OVERHEAD_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = TEXT_CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks so a task's working memory is independent of batch size."""
    for batch in batches:
        for chunk in chunk_slices(batch[column], limit):
            yield batch[chunk]
    # Workers are reused, so memory retained by the allocators would accumulate across jobs.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunked_text_udf(
    func: Callable[..., pa.Array], result: DataType | str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that chunks all inputs by the text size of the first column."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0])
        return pa.concat_arrays(
            [func(*(c[chunk] for c in columns)) for chunk in chunks]
        )

    # Marked nondeterministic so the optimiser does not re-evaluate it in each filter on its result.
    return arrow_udf(apply, result).asNondeterministic()


class WordBatch:
    """A batch of texts split into words on the ASCII ``separators``.

    ``data`` holds the concatenated texts, with separators replaced by spaces and, if ``lower``,
    A-Z lower-cased. Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at
    ``text_starts[t]`` and contains the words from ``firsts[t]`` up to ``firsts[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
    ):
        self.texts = encode_utf8(texts)
        table = bytes.maketrans(separators, b" " * len(separators))
        joined = b" ".join([b"", *self.texts, b""])
        self.data = np.frombuffer(
            joined.translate(table.lower() if lower else table), np.uint8
        )
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in self.texts]) + 1
        self._inside = self.data != SPACE
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all words concatenated without separators, and their offsets."""
        return self.data[self._inside], sizes_to_offsets(self.lengths)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with one space after each, and their offsets."""
        mask = self._inside.copy()
        mask[self.ends] = True
        return self.data[mask].tobytes(), sizes_to_offsets(self.lengths + 1)
