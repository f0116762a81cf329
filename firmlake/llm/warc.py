"""Write web pages as WARC archives, and read archives back into complete payloads.

    pages -> write_archives -> files
    files -> read_records -> reassemble_segments -> with_payloads -> resolve_revisits

I/O uses Spark's text data source, so files can be on any file system and a failed task leaves no
partially written archive.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmlake.llm.arrays import split_batches
from firmlake.llm.frames import Workspace
from firmlake.llm.warc_format import (
    CHUNKED_HTML_HEAD,
    HTTP_RESPONSE,
    RECORD_START,
    REVISIT_PROFILE,
    chunked,
    compress_record,
    parse_records,
    gzip_member,
    extract_http_payload,
)
from firmlake.operators.dedup import get_first_per_key
from firmlake.operators.frames import create_empty_df
from firmlake.operators.joins import lookup_join
from firmlake.storage.files import Folder, file_name_sql, read_lines

MAX_RECORD_BYTES = 256 << 20

_BATCH_BYTES = 2 << 20
_SUFFIXES = (".warc", ".warc.gz")
# Record boundaries can only be found by reading from the start of a file. Assigning a codec stops
# Spark from splitting the file.
_CODECS = {".gz": ".gz", ".warc": ".passthrough"}
_PASSTHROUGH = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"
}
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    segment_bytes: int = 8 << 20,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write a record for each page (`page_id`, `url`, `html`) to `*.warc.gz` files in a new folder.

    The payload is the UTF-8 encoded HTML (empty if null) in a chunked HTTP response. The header for
    a null URL or ID is omitted, and whitespace in URLs is percent-encoded. Record IDs are derived
    from the row, so duplicate rows are each written under the same ID.

    Args:
        pages: Pages to write. Other columns are ignored. An empty input produces an empty archive.
        folder: Output directory, which must not already exist.
        captured_at: Capture timestamp for all records.
        segment_bytes: Maximum segment size. Longer responses are split into a first segment and
            continuation records.
        min_revisit_bytes: Minimum size of payloads to deduplicate. Only the copy with the largest
            page ID is stored, and the others become revisit records that refer to it.
    """
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            records = [
                b"".join(_records(row, warc_date, segment_bytes))
                for row in batch.to_pylist()
            ]
            # The writer's NUL row separator supplies the last byte. A gzip member under 16 MiB
            # already ends in a zero byte; otherwise, append an empty member, which does.
            lines = [
                (data + gzip_member(b"") if data[-1] else data)[:-1] for data in records
            ]
            yield pa.record_batch({"line": lines})

    captures = _build_captures(pages)
    with Workspace(pages.sparkSession) as workspace:
        large_captures = captures.where(
            F.octet_length("text") >= min_revisit_bytes
        ).drop("url", "text")
        revisits = workspace.store(_find_revisits(workspace.store(large_captures)))
        lines = captures.join(revisits, "record_id", "left").mapInArrow(
            encode_batches, "line BINARY"
        )
        lines.selectExpr("string(line)").write.text(
            folder, compression="none", lineSep="\0"
        )
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names(""):
        if name.endswith(".txt"):
            output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _build_captures(pages: DataFrame) -> DataFrame:
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "binary(coalesce(string(html), '')) AS text",
    ).withColumn("content", F.sha2("text", 256))
    return captures.withColumn(
        "record_id", F.expr("md5(to_json(struct(page_id, url, content)))")
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map the `record_id` of each capture with duplicate content to the original it `refers_to`."""
    original_id = F.max(F.struct("page_id", "record_id"))["record_id"].alias(
        "refers_to"
    )
    joined_df = lookup_join(
        captures, captures.groupBy("content").agg(original_id), ["content"]
    )
    return (
        joined_df.where("record_id != refers_to")
        .select("record_id", "refers_to")
        .distinct()
    )


def _records(capture: dict, warc_date: str, segment_bytes: int) -> Iterator[bytes]:
    """Yield a capture's revisit record, or its response record and any continuation records."""
    record_uuid = uuid.UUID(capture["record_id"], version=3)
    url = capture["url"] and re.sub(
        r"[\x00-\x20]", lambda match: quote(match[0]), capture["url"]
    )
    common_headers = {"WARC-Date": warc_date, "WARC-Target-URI": url}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_uuid.urn}>",
        **common_headers,
        "Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(capture['text']).hexdigest()}",
        "Content-Type": HTTP_RESPONSE,
    }
    if capture["refers_to"]:
        original_id = f"<{uuid.UUID(capture['refers_to'], version=3).urn}>"
        revisit_headers = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield compress_record(
            {**headers, "WARC-Type": "revisit", **revisit_headers}, CHUNKED_HTML_HEAD
        )
        return

    block = CHUNKED_HTML_HEAD + chunked(capture["text"])
    offsets = range(0, len(block), segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid3(record_uuid, str(segment_number)).urn}>",
                **common_headers,
                "WARC-Segment-Origin-ID": f"<{record_uuid.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield compress_record(headers, block[offset : offset + segment_bytes])


def read_records(
    spark: SparkSession, folder: str, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the raw records of all `*.warc.gz` and `*.warc` files under a folder.

    Each file is streamed through one task. An invalid record has a null block, and its `problem` is
    `malformed`, `truncated` or `oversized` (longer than `max_bytes`).

    Returns:
        A DataFrame with `file` (relative path), `headers` (a map keyed by lowercase name), `block`
        and `problem`.
    """
    files = [
        file for file in Folder(spark, folder).walk() if file.name.endswith(_SUFFIXES)
    ]
    if not files:
        return create_empty_df(spark, from_arrow_schema(_RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        records, buffered_bytes = [], 0
        for file, group in groupby(rows, key=lambda row: row[0].as_py()):
            fragments = (data.as_py() for _, data in group)
            for headers, block, error in parse_records(fragments, max_bytes):
                records.append(
                    dict(file=file, headers=headers, block=block, problem=error)
                )
                buffered_bytes += len(file) + len(block or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    raw_df = read_lines(spark, files, _CODECS, lineSep=RECORD_START, **_PASSTHROUGH)
    fragments_df = raw_df.selectExpr(
        f"{file_name_sql('_metadata.file_path')} AS file", "binary(value)"
    )
    return fragments_df.mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))


def reassemble_segments(
    records: DataFrame, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Reassemble segmented records across files and in any order; other records pass through.

    The result has the schema of `read_records`, with the file and headers of the first segment.
    Segments are deduplicated, then validated by aggregation before their blocks are collected, so
    a task never holds more than `max_bytes` for a record. An invalid record has a null block, and
    its `problem` is that of a segment, `missing_segment`, `length_mismatch` or `oversized`.
    """
    records = records.select(*_RECORD_SCHEMA.names)
    origin_id = "coalesce(headers['warc-segment-origin-id'], headers['warc-record-id'])"
    numbered_df = records.selectExpr(
        "*",
        f"{origin_id} AS origin",
        "try_cast(headers['warc-segment-number'] AS LONG) AS number",
    )
    is_segment = F.expr("headers['warc-segment-number'] IS NOT NULL")
    dedup_order = ["problem NULLS FIRST", "file", "xxhash64(block)"]
    segments = Workspace(records.sparkSession).store(
        get_first_per_key(
            numbered_df.where(is_segment), ["origin", "number"], dedup_order
        )
    )

    declared_length = (
        "max_by(try_cast(headers['warc-segment-total-length'] AS LONG), number)"
    )
    validation_sql = f"""CASE
        WHEN min(problem) IS NOT NULL THEN min(problem)
        WHEN min(number) != 1 OR max(number) != count(*) THEN 'missing_segment'
        WHEN {declared_length} IS NULL THEN 'missing_segment'
        WHEN NOT sum(octet_length(block)) <=> {declared_length} THEN 'length_mismatch'
        WHEN {declared_length} > {max_bytes} THEN 'oversized'
    END AS verdict"""
    validation_df = segments.groupBy("origin").agg(
        F.expr(validation_sql), F.min("number").alias("first")
    )
    required_segments = lookup_join(
        segments,
        validation_df,
        ["origin"],
        condition="verdict IS NULL OR number <=> first",
    )
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    sorted_blocks = (
        "sort_array(collect_list(struct(number, string(block) AS bytes))).bytes"
    )
    aggregated_df = required_segments.groupBy("origin", "verdict").agg(
        F.expr("any_value(file) FILTER (WHERE number <=> first) AS file"),
        F.expr("any_value(headers) FILTER (WHERE number <=> first) AS headers"),
        F.expr(
            f"IF(verdict IS NULL, binary(array_join({sorted_blocks}, '')), NULL) AS block"
        ),
    )
    reassembled_df = aggregated_df.selectExpr(
        "file", "headers", "block", "verdict AS problem"
    )
    return records.where(~is_segment).unionByName(reassembled_df)


def with_payloads(records: DataFrame) -> DataFrame:
    """Extract the main headers of reassembled records and replace `block` with `payload`.

    The payload of an HTTP message is its body with any chunked framing removed. If the framing is
    invalid, the payload is null and `problem` is `bad_framing`. Non-HTTP blocks are used unchanged.
    Revisit records have a null payload.
    """

    @F.arrow_udf("BINARY")
    def extract_payloads(messages: pa.Array) -> pa.Array:
        bodies = (
            extract_http_payload(item.as_py()) if item.is_valid else None
            for item in messages
        )
        return pa.array(bodies, pa.binary(), size=len(messages))

    block = F.expr("IF(headers['warc-type'] <=> 'revisit', NULL, block)")
    is_http = F.expr("startswith(lower(headers['content-type']), 'application/http')")
    payload = F.when(is_http, extract_payloads(F.when(is_http, block))).otherwise(block)
    has_bad_framing = block.isNotNull() & F.col("payload").isNull()
    return records.select(*_RECORD_SCHEMA.names, payload.alias("payload")).select(
        "file",
        F.expr("headers['warc-record-id'] AS record_id"),
        F.expr("headers['warc-type'] AS record_type"),
        F.expr("headers['warc-target-uri'] AS url"),
        F.expr("try_cast(headers['page-id'] AS LONG) AS page_id"),
        F.expr("headers['warc-refers-to'] AS refers_to"),
        "headers",
        "payload",
        F.coalesce("problem", F.when(has_bad_framing, "bad_framing")).alias("problem"),
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add `original`, a struct of the `columns` of the response that a record `refers_to`.

    It is null if the record has no reference or the response is missing. `records` is scanned more
    than once, so materialise it first. Only referenced responses are joined, deduplicated by ID.
    """
    referenced_ids = records.selectExpr("refers_to AS record_id").distinct()
    responses = records.where("record_type = 'response'").join(
        referenced_ids, "record_id", "left_semi"
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    ).dropDuplicates(["refers_to"])
    base_df = records.drop("original")
    revisits = lookup_join(
        base_df.where("refers_to IS NOT NULL"), originals, ["refers_to"], "left"
    )
    return revisits.unionByName(
        base_df.where("refers_to IS NULL"), allowMissingColumns=True
    )
