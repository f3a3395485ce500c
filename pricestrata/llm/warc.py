"""Write and read dictionary-compressed WARC archives of pages.

Compressing records independently allows random access but cannot exploit redundancy across
records. A Zstandard dictionary trained on the records recovers those savings. Every archive
stores the dictionary in a leading skippable frame, so each file is self-contained.

Executors stream the files through PyArrow, which supports mounted folders, HDFS, S3 and GCS.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricestrata.llm.joins import lookup
from pricestrata.llm.texts import TEXT_CHUNK_BYTES, split_batches
from pricestrata.llm.warc_format import (
    BLANK_LINE,
    IDENTICAL_PAYLOAD_PROFILE,
    ArchiveWriter,
    payload_digest,
    read_records,
    serialize_record,
    encode_target_uri,
)
from pricestrata.sources.files import HadoopDirectory
from pricestrata.sources.scratch import stage

ARCHIVE_SUFFIX = ".warc.zst"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard compression level, dictionary size and training sample limits.

    The sample is at most ``sample_records`` whole records with distinct payloads of at most
    ``sample_payload_bytes`` each. It affects only the compression ratio.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1000
    sample_payload_bytes: int = 128 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new folder.

    Writes one archive per partition and returns ``archive``, ``records`` and ``bytes`` for each.
    Archives are committed atomically, and a retried task overwrites its earlier output.
    ``_SUCCESS`` marks the folder as complete.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is written as a response and the others as revisits of it. Null html becomes an
    empty payload, a null or empty url becomes ``about:blank``, and null ids sort first. Duplicate
    rows produce duplicate records. Other columns are ignored; empty input produces no archives.
    """
    output_dir = HadoopDirectory(pages.sparkSession, folder)
    if output_dir.has("."):
        raise FileExistsError(f"{output_dir.path} exists already")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    payload_groups = stage(
        rows.groupBy("content", length("payload").alias("size")).agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    dictionary = _train_dictionary(rows, payload_groups, date, compression)
    duplicates = payload_groups.where(
        (col("copies") > 1) & (col("size") >= min_revisit_bytes)
    )
    with_original = lookup(rows, duplicates, ["content"], "page_id", weight="copies")

    output_dir.create()
    write = partial(
        _write_partition,
        folder=output_dir.path,
        date=date,
        dictionary=dictionary,
        level=compression.level,
    )
    records = with_original.select("page_id", "url", "payload", "original")
    archives = stage(
        records.mapInArrow(write, "archive string, records long, bytes long")
    )
    output_dir.publish_text("_SUCCESS", "")
    return archives


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each archive under ``folder``, returning one row per response or revisit record.

    A response has its ``payload`` and the ``payload_digest`` computed from it. A revisit has
    neither; its ``original_id`` references the record that does. Corrupt records raise an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(folder)
    )
    return files.select("path").mapInArrow(
        _read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the full payload's size and digest for every record from :func:`read_archives`.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for
    a revisit, the page that it ``refers_to``. A revisit's size, digest and ``refers_to`` are null
    if the referenced response is missing from ``records``.
    """
    size = length("payload").cast("long").alias("payload_bytes")
    content = struct(size, "payload_digest").alias("content")
    join_key = coalesce("original_id", "record_id").alias("holder")
    index = stage(records.select("page_id", "url", "record_type", join_key, content))
    is_revisit = col("record_type") == "revisit"
    responses = index.where(~is_revisit).select(
        "holder",
        col("page_id").alias("original_page"),
        col("content").alias("original"),
    )
    revisit_counts = index.where(is_revisit).groupBy("holder").count()
    originals = stage(responses.join(revisit_counts, "holder").distinct())
    with_original = lookup(index, originals, ["holder"], "page_id", weight="count")
    refers_to = when(is_revisit, col("original_page")).alias("refers_to")
    resolved = with_original.withColumn("content", coalesce("original", "content"))
    return resolved.select("page_id", "url", "content.*", "record_type", refers_to)


def _train_dictionary(
    rows: DataFrame,
    payload_groups: DataFrame,
    date: str,
    compression: CompressionConfig,
) -> bytes:
    """Train a Zstandard dictionary on sampled records; return empty bytes if there are too few."""
    eligible_groups = payload_groups.where(
        col("size") <= compression.sample_payload_bytes
    )
    sampled_groups = eligible_groups.orderBy("content").limit(
        compression.sample_records
    )
    sample_keys = sampled_groups.select("original.page_id", "size")
    with_size = rows.select(
        "page_id", "url", "payload", length("payload").alias("size")
    )
    sample = with_size.join(broadcast(sample_keys), ["page_id", "size"], "left_semi")
    pages = sample.dropDuplicates(["page_id"]).toArrow().sort_by("page_id").to_pylist()
    records = [_build_page_record(page, date) for page in pages]
    size = min(compression.dictionary_bytes, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page.get("original")
    digest = payload_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original is None or original["page_id"] == page["page_id"]:
        return serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(date, original["page_id"], digest),
        "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return serialize_record(headers | revisit_headers, http_headers)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        headers, b"software: pricestrata\r\nformat: WARC File Format 1.1\r\n"
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to a PyArrow file system and path."""
    scheme, authority, raw_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path
    ).groups()
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(raw_path)}")


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    filename = f"pages-{task.partitionId():07d}{ARCHIVE_SUFFIX}"
    fs, base_path = _resolve_filesystem(folder)
    temp_path = f"{base_path}/.{filename}.{task.taskAttemptId()}.draft"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=TEXT_CHUNK_BYTES
    ) as stream:
        writer = ArchiveWriter(stream, dictionary, level)
        writer.write(_build_warcinfo_record(filename, date))
        for page in chain([first_page], pages):
            writer.write(_build_page_record(page, date))
            count += 1
        size = stream.tell()
    fs.move(temp_path, f"{base_path}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{filename}"], "records": [count], "bytes": [size]}
    )


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(archive)
        with fs.open_input_file(path) as stream:
            for headers, block in read_records(stream):
                if headers["warc-type"] in ("response", "revisit"):
                    rows.append(_record_to_row(archive, headers, block))
                    buffered_bytes += len(block)
                if buffered_bytes >= TEXT_CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(archive: str, headers: dict[str, str], block: bytes) -> dict:
    page_id = headers.get("warc-page-id", "")
    row = {
        "archive": archive,
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "original_id": headers.get("warc-refers-to"),
    }
    if row["record_type"] == "revisit":
        return row
    payload = block.partition(BLANK_LINE)[2]
    digest = payload_digest(payload)
    expected_digest = headers.get("warc-payload-digest", "")
    if expected_digest.startswith("sha1:") and expected_digest != f"sha1:{digest}":
        raise ValueError(
            f"the payload of {row['record_id']} in {archive} has another digest"
        )
    return row | {"payload": payload, "payload_digest": digest}
