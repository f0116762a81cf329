"""Archives written by hand and by the library. The damaged records are made up for the tests."""

import gzip
import random
from datetime import datetime, timezone

import pytest

from firmlake.llm import warc
from firmlake.llm.frames import Workspace
from firmlake.llm.warc_format import (
    RECORD_START,
    chunked,
    parse_records,
    extract_http_payload,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_df, with_conflicting_columns

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
NOW = datetime(2024, 1, 2, tzinfo=timezone.utc)
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def record(block, *headers):
    lines = ["WARC/1.0", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segment(origin_id, segment_number, block, total_length=None):
    if segment_number == 1:
        headers = ["WARC-Type: response", f"WARC-Record-ID: {origin_id}"]
        headers += ["Content-Type:\r\n application/http; msgtype=response"]
    else:
        headers = ["WARC-Type: continuation", f"WARC-Segment-Origin-ID: {origin_id}"]
        headers += [f"WARC-Record-ID: {origin_id}-{segment_number}"]
    headers += [f"WARC-Segment-Total-Length: {total_length}"] if total_length else []
    return record(block, f"warc-segment-number: {segment_number}", *headers)


def read(spark, directory, max_bytes=warc.MAX_RECORD_BYTES):
    records = warc.reassemble_segments(
        warc.read_records(spark, str(directory), max_bytes), max_bytes
    )
    return Workspace(spark).store(warc.with_payloads(records))


def test_round_trip(spark, tmp_path):
    embedded_warc = record(b"0\r\n\r\n", "WARC-Type: response").decode() * 40
    long_html = "".join(random.Random(0).choices("aé😀\0\r\n", k=500_000))
    htmls = [
        None,
        "",
        embedded_warc,
        long_html,
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "é" * 500,
        long_html,
    ]
    rows = [
        (page_id, f"http://a/WARC/1.{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        (None, None, "no id"),
        (10, "http://a/b c\r\nd: e", "odd address"),
        rows[6],
    ]
    warc.write_archives(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)),
        str(tmp_path / "out"),
        NOW,
        700,
    )

    expected = [
        (page_id, url, (html or "").encode(), "response", None)
        for page_id, url, html in rows
    ]
    expected[11] = (10, "http://a/b%20c%0D%0Ad:%20e", *expected[11][2:])
    for index, original_id in {3: 9, 6: 8, 7: 8, 12: 8}.items():
        expected[index] = (*expected[index][:3], "revisit", original_id)
    resolved = warc.resolve_revisits(
        read(spark, tmp_path / "out"), ["page_id", "payload"]
    )
    payload_expr = "coalesce(payload, original.payload)"
    columns = ["page_id", "url", payload_expr, "record_type", "original.page_id"]
    assert_rows_equal(resolved.selectExpr(*columns).toDF(*"abcde"), expected)


def test_writes_standard_gzipped_warc_records(spark, tmp_path):
    pages = make_df(spark, [(1, "http://a/", "hello")], PAGES_SCHEMA)
    warc.write_archives(pages, str(tmp_path / "o"), NOW, segment_bytes=90)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("o/*.warc.gz")
    )
    _, first, second = content.split(b"WARC/1.1\r\n")
    assert (
        first.startswith(b"WARC-Type: response\r\n")
        and b"Date: 2024-01-02T00:00:00Z" in first
    )
    assert (
        b"WARC-Segment-Number: 1\r\nContent-Length: 90\r\n\r\nHTTP/1.1 200 OK" in first
    )
    assert (
        second.startswith(b"WARC-Type: continuation\r\n")
        and b"Total-Length: 102\r\n" in second
    )
    assert second.endswith(b"\r\n\r\nhello\r\n0\r\n\r\n\r\n\r\n")


def test_segments_are_reassembled_and_validated_across_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    chunks = b"4;name=value\r\nWiki\r\nA \r\npedia \xff\r\nx\r\n"
    message = CHUNKED_HEADERS + chunks + b"0\r\nTrailer: yes\r\n\r\n"
    *parts, last = [
        message[offset : offset + 9] for offset in range(0, len(message), 9)
    ]
    records = [segment("good", number, part) for number, part in enumerate(parts, 1)]
    records += [segment("good", len(parts) + 1, last, len(message))]
    records += [records[1], segment("gap", 1, b"a"), segment("gap", 3, b"c", 2)]
    records += [
        segment("open", 1, b"a"),
        segment("open", 2, b"b"),
        segment("headless", 2, b"b", 1),
    ]
    records += [segment("short", 1, b"a"), segment("short", 2, b"b", 3)]
    records += [segment("huge", 1, b"a" * 150), segment("huge", 2, b"b" * 150, 300)]
    records += [
        segment("cut", 1, CHUNKED_HEADERS),
        segment("cut", 2, b"5\r\nab", len(CHUNKED_HEADERS) + 5),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "_deep").mkdir()
    (tmp_path / "_deep/.a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    assert_rows_equal(
        read(spark, tmp_path, max_bytes=200).select("record_id", "payload", "problem"),
        [
            ("good", b"Wikipedia \xff\r\nx", None),
            ("gap", None, "missing_segment"),
            ("open", None, "missing_segment"),
            ("headless-2", None, "missing_segment"),
            ("short", None, "length_mismatch"),
            ("huge", None, "oversized"),
            ("cut", None, "bad_framing"),
        ],
    )


def test_corrupt_records_are_reported_without_affecting_valid_records(spark, tmp_path):
    valid = record(b"text", "WARC-Record-ID: good")
    truncated = record(b"text", "WARC-Record-ID: cut")[:-6]
    no_length = b"WARC/1.0\r\nWARC-Record-ID: endless\r\n\r\ntext\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(b"noise" + no_length + valid + truncated)
    assert_rows_equal(
        read(spark, tmp_path).select("record_id", "payload", "problem"),
        [
            (None, None, "malformed"),
            ("endless", None, "malformed"),
            ("good", b"text", None),
            ("cut", None, "truncated"),
        ],
    )


def framed(*records):
    fragments = b"".join(records).split(RECORD_START.encode())
    parsed = parse_records(iter(fragments), warc.MAX_RECORD_BYTES)
    return [
        (headers.get("warc-record-id"), block, problem)
        for headers, block, problem in parsed
    ]


@pytest.mark.parametrize("lost_bytes", [1, 5, 40, 200, 9000])
def test_truncated_record_does_not_consume_subsequent_records(lost_bytes):
    truncated = record(b"x" * 10_000, "WARC-Record-ID: cut")[:-lost_bytes]
    subsequent = [
        record(b"on WARC/1.1 files", f"WARC-Record-ID: {record_id}")
        for record_id in "abcde"
    ]
    expected = [(record_id, b"on WARC/1.1 files", None) for record_id in "abcde"]
    assert (
        framed(truncated, *subsequent, truncated, *subsequent)
        == [("cut", None, "truncated"), *expected] * 2
    )


def test_truncated_header_does_not_leak_fields_into_next_record():
    truncated = (
        b"WARC/1.0\r\nWARC-Record-ID: cut\r\nWARC-Segment-Number: 2\r\nContent-Le"
    )
    valid = record(b"text", "WARC-Record-ID: good")
    assert framed(truncated, valid) == [
        ("cut", None, "malformed"),
        ("good", b"text", None),
    ]


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (CHUNKED_HEADERS + chunked(b""), b""),
        (CHUNKED_HEADERS + chunked(b"x" * 8192), b"x" * 8192),
        (b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc", b"3\r\nabc"),
        (CHUNKED_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_HEADERS + b"ffffffffffffffffffff\r\nabc", None),
        (b"HTTP/1.1 200 OK", None),
    ],
    ids=[
        "empty",
        "two chunks",
        "not chunked",
        "no last chunk",
        "absurd size",
        "no body",
    ],
)
def test_chunked_framing(message, payload):
    assert extract_http_payload(message) == payload


def test_empty_input(spark, tmp_path):
    warc.write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"), NOW)
    assert warc.resolve_revisits(read(spark, tmp_path / "out")).count() == 0
