"""Tests for reading and writing WARC files. All pages and archives are synthetic, and some are deliberately corrupt."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from deedflow.llm import jobs, jobs_sql, warc, warc_format
from deedflow.llm.warc_format import Record
from tests.llm.corpus import (
    assert_matches_sql,
    row_multiset,
    make_prose,
    with_clashing_columns,
)

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-03-15T03:00:00Z",
}
VALID_RECORD = warc_format.format_record(FIELDS, b"hello")


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def frame_of(content: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def make_skippable_frame(content: bytes, magic: int = 0x184D2A5D) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read(*frames: bytes) -> list[bytes | str]:
    entries = warc_format.read_archive(io.BytesIO(b"".join(frames)))
    return [
        record.payload if isinstance(record, Record) else str(record)
        for _, record in entries
    ]


def test_archive_pages_matches_sql_and_supports_random_access(spark, extract, tmp_path):
    assert_matches_sql(
        jobs.archive_pages(spark, extract, tmp_path),
        extract,
        "pages",
        jobs_sql.ARCHIVED_RECORDS,
    )
    record = (
        warc.read_archives(spark, tmp_path).orderBy("offset", ascending=False).first()
    )
    content = (tmp_path / record.archive.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    raw = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
        content[record.offset :]
    )
    assert (
        magic == 0x184D2A5D
        and raw.startswith(b"WARC/1.1\r\n")
        and raw.endswith(record.payload + b"\r\n\r\n")
    )


def test_edge_case_pages_round_trip(spark, large_tables, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = make_prose("long", 300_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    rows = [
        *(
            (n, f"http://example.org/{n}", large_html)
            for n in (3, 3, *range(10, 40), None)
        ),
        *((n, None, small_html) for n in (4, 5)),
        (6, "http://example.org/a b\r\nWARC-Type: revisit", warc_like_html),
        (7, "", None),
        (7, "http://example.org/ü", long_html),
    ]
    output_dir = tmp_path / "odd [name] 100%"
    warc.write_archives(with_clashing_columns(pages(spark, rows)), output_dir)

    def build_expected_row(page_id, html) -> tuple:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 3
        record_fields = (
            ("revisit", 3, None) if is_revisit else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    records_df = warc.read_archives(spark, output_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert row_multiset(records_df, *columns) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )
    assert {("about:blank",), ("http://example.org/%C3%BC",)} < set(
        row_multiset(records_df, "url")
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, rows), output_dir)


def test_writer_and_reader_enforce_max_record_bytes(spark, tmp_path):
    pages_df = pages(spark, [(1, None, "short"), (2, None, "x" * 2_000)])
    with pytest.raises(PythonException, match="page 2 holds more than 1000 bytes"):
        warc.write_archives(pages_df, tmp_path / "refused", max_record_bytes=1_000)
    warc.write_archives(pages_df, tmp_path / "all", max_record_bytes=3_000)
    assert row_multiset(
        warc.read_archives(spark, tmp_path / "all", max_record_bytes=3_000), "page_id"
    ) == {(1,): 1, (2,): 1}
    records_df = warc.read_archives(
        spark, tmp_path / "all", strict=False, max_record_bytes=1_000
    )
    assert row_multiset(records_df, "page_id", "error") == {
        (1, None): 1,
        (None, "the frame holds more than 1000 bytes"): 1,
    }


@pytest.mark.parametrize("states_its_size", [True, False])
def test_frame_decompression_respects_size_limit(states_its_size):
    oversized = frame_of(
        warc_format.format_record(FIELDS, b"a" * 10_000),
        write_content_size=states_its_size,
    )
    (_, error), (_, record) = warc_format.read_archive(
        io.BytesIO(oversized + frame_of(VALID_RECORD)), len(VALID_RECORD)
    )
    assert isinstance(error, warc_format.WarcError) and record.payload == b"hello"


def test_empty_input(spark, tmp_path):
    warc.write_archives(pages(spark, []), tmp_path)
    assert warc.read_archives(spark, tmp_path).collect() == []


@pytest.mark.parametrize("pack", [bytes, frame_of])
def test_reads_uncompressed_or_compressed_dictionary(pack):
    samples = [
        warc_format.format_record(FIELDS, make_prose(n, 50).encode())
        for n in range(100)
    ]
    dictionary = zstandard.train_dictionary(2_000, samples)
    record_frame = frame_of(VALID_RECORD, dict_data=dictionary)
    dict_frame = make_skippable_frame(pack(dictionary.as_bytes()))
    skippable = make_skippable_frame(b"note", 0x184D2A50)
    assert read(dict_frame, record_frame, skippable, record_frame) == [b"hello"] * 2
    assert "ictionary" in read(record_frame)[0]


def test_reads_headers_and_frames_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"a" * 300_000).digest()).decode()
    header = f"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nWARC-Block-Digest: sha1:{digest}\r\n"
    record = f"{header}WARC-Date: 2024-03-15T03:00:00Z\r\nCONTENT-LENGTH: 300000\r\n\r\n{'a' * 300_000}\r\n\r\n".encode()
    assert (
        read(frame_of(record), frame_of(record, write_content_size=False))
        == [b"a" * 300_000] * 2
    )


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (frame_of(VALID_RECORD.replace(b"Length: 5", b"Length: 4")), "content-length"),
        (frame_of(VALID_RECORD.replace(b"Length: 5", b"Length: +5")), "content-length"),
        (frame_of(VALID_RECORD + VALID_RECORD), "content-length"),
        (frame_of(VALID_RECORD[:-2]), "content-length"),
        (frame_of(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "not a WARC"),
        (
            frame_of(VALID_RECORD.replace(b"WARC-Date", b"Date")),
            "missing field warc-date",
        ),
        (frame_of(VALID_RECORD.replace(b"2024-", b"May ")), "invalid warc-date"),
        (
            frame_of(VALID_RECORD.replace(b"WARC-Type:", b"WARC Type")),
            "malformed header",
        ),
        (
            frame_of(VALID_RECORD.replace(b"resource", b"revisit")),
            "missing field warc-profile",
        ),
        (
            frame_of(
                warc_format.format_record(
                    FIELDS | {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b""
                )
            ),
            "match",
        ),
        (frame_of(VALID_RECORD)[:-4] + bytes(4), "checksum"),
    ],
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, message):
    before, error, after = read(frame_of(VALID_RECORD), damaged, frame_of(VALID_RECORD))
    assert before == after == b"hello" and message in error


@pytest.mark.parametrize(
    "ending",
    [frame_of(VALID_RECORD)[:20], b"junk", make_skippable_frame(b"late dictionary")],
)
def test_reader_stops_at_invalid_framing(ending):
    payload, error = read(frame_of(VALID_RECORD), ending)
    assert payload == b"hello" and isinstance(error, str)


def test_invalid_record_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "a.warc.zst").write_bytes(
        frame_of(VALID_RECORD) + frame_of(b"nothing of the kind")
    )
    records_df = warc.read_archives(spark, tmp_path, strict=False)
    assert row_multiset(records_df, "offset", "error") == {
        (0, None): 1,
        (len(frame_of(VALID_RECORD)), "malformed header"): 1,
    }
    with pytest.raises(PythonException, match="malformed header"):
        warc.read_archives(spark, tmp_path).collect()
