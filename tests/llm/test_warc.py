import base64
import hashlib
import io
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import zstandard

from pricestrata.llm import queries
from pricestrata.llm.warc import read_archives, resolve_revisits, write_archives
from pricestrata.llm.warc_format import ArchiveWriter, read_records, serialize_record
from pricestrata.sources.scratch import create_local_df
from tests.llm.corpus import to_sorted_tuples, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages, including a URL and a payload that mimic WARC headers.
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (7, "http://b.example/é", "<p>same</p>"),
    (7, "http://b.example/é", "<p>same</p>"),
    (None, "", "<p>same</p>"),
    (2, None, None),
    (3, "http://a.example/ x\r\nWARC-Type: revisit", ""),
    (-4, "http://a.example/4", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n工"),
    (5, "http://a.example/5", generate_text(5, 300_000)),
]


def expected(pages, min_revisit_bytes=0):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            p[0] for p in pages if p[0] is not None and (p[2] or "") == (html or "")
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        rows.append((page_id, len(payload), digest, *type_and_reference))
    return to_sorted_tuples(rows)


def round_trip(spark, pages, folder, **options):
    write_archives(
        with_conflicting_columns(create_local_df(spark, pages, PAGES_SCHEMA)),
        str(folder),
        **options,
    )
    return read_archives(spark, str(folder))


def test_sample_pages_round_trip(spark, data_dir):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    ]
    assert to_sorted_tuples(queries.warc_round_trip(spark, data_dir)) == expected(pages)


def test_edge_case_pages_round_trip_with_payloads(spark, tmp_path, without_broadcasts):
    records_df = round_trip(spark, EDGE_CASE_PAGES, tmp_path / "with space")
    assert to_sorted_tuples(resolve_revisits(records_df).drop("url")) == expected(
        EDGE_CASE_PAGES
    )
    responses = {
        row.page_id: row for row in records_df.filter("payload IS NOT NULL").collect()
    }
    assert {page_id: row.payload.decode() for page_id, row in responses.items()} == {
        page_id: html
        for page_id, _, html in EDGE_CASE_PAGES
        if page_id in (7, 3, -4, 5)
    }
    assert responses[3].url == "http://a.example/%20x%0D%0AWARC-Type:%20revisit"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records_df = round_trip(
        spark, EDGE_CASE_PAGES[:6], tmp_path / "out", min_revisit_bytes=11
    )
    assert to_sorted_tuples(resolve_revisits(records_df).drop("url")) == expected(
        EDGE_CASE_PAGES[:6], 11
    )


def test_each_record_is_an_independent_zstd_frame_with_a_shared_dictionary(
    spark, tmp_path
):
    pages = [
        (n, f"http://a.example/{n}", generate_text(0, 200) + generate_text(n, 10))
        for n in range(1, 200)
    ]
    pages_df = create_local_df(spark, pages, PAGES_SCHEMA).coalesce(1)
    [archive] = write_archives(pages_df, str(tmp_path / "out")).collect()
    content = Path(archive.archive.removeprefix("file:")).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    assert (magic, archive.records, archive.bytes) == (
        0x184D2A5D,
        len(pages),
        len(content),
    )

    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dictionary_size])
    )
    remaining = content[8 + dictionary_size :]
    records = []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert b"warcinfo" in records[0]
    for record, (_, _, html) in zip(records[1:], pages, strict=True):
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{html}\r\n\r\n".encode()
        )
    assert len(content) < sum(len(zstandard.compress(record)) for record in records) / 3


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert resolve_revisits(round_trip(spark, [], tmp_path / "out")).isEmpty()
    with pytest.raises(FileExistsError):
        round_trip(spark, [], tmp_path / "out")


def test_truncated_record_raises():
    stream = io.BytesIO()
    # Deliberately truncate the record.
    ArchiveWriter(stream, b"", 3).write(
        serialize_record({"WARC-Type": "response"}, b"payload")[:-6]
    )
    with pytest.raises(ValueError, match="cut short"):
        list(read_records(io.BytesIO(stream.getvalue())))
