"""Serialise and parse WARC 1.1 records in Zstandard archives with a leading dictionary frame."""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# The magic number that the WARC Zstandard format reserves for the dictionary's skippable frame.
DICTIONARY_MAGIC = 0x184D2A5D
# The profile that WARC 1.1 defines for a revisit of an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

BLANK_LINE = b"\r\n\r\n"
_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8
_UNSAFE_URI_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so ``url`` is a valid header value."""
    return _UNSAFE_URI_PATTERN.sub(lambda match: quote(match[0]), url or "about:blank")


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise an uncompressed record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


class ArchiveWriter:
    """Writes the dictionary frame, unless ``dictionary`` is empty, and then a frame per record."""

    def __init__(self, stream: BinaryIO, dictionary: bytes, level: int):
        self._stream = stream
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True
        )
        if dictionary:
            compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
                dictionary
            )
            stream.write(
                struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(compressed))
                + compressed
            )

    def write(self, record: bytes) -> None:
        """Append a record as an independent frame that needs only the dictionary to decompress."""
        self._stream.write(self._compressor.compress(record))


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lower-case name) and block from a seekable archive."""
    decompressor = zstandard.ZstdDecompressor(_read_dictionary_frame(stream))
    reader = io.BufferedReader(
        decompressor.stream_reader(stream, read_across_frames=True), 1 << 18
    )
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        headers = {}
        while line := reader.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = reader.read(int(headers.get("content-length", 0)))
        if reader.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def _read_dictionary_frame(stream: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    header = stream.read(_FRAME_HEADER_BYTES).ljust(_FRAME_HEADER_BYTES)
    magic, size = struct.unpack(_FRAME_HEADER, header)
    if magic != DICTIONARY_MAGIC:
        stream.seek(0)
        return None
    content = stream.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdCompressionDict(content)
