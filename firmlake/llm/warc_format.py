"""Encode and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import re
import zlib
from collections.abc import Iterator, Mapping

# Every record starts with this prefix, followed by the minor version.
RECORD_START = "WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
CHUNKED_HTML_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

Record = tuple[dict[str, str], bytes | None, str | None]

_BLANK_LINE = b"\r\n\r\n"
# These fields occur once per record, so a duplicate means the header overran into the next record.
_NON_REPEATABLE_FIELDS = (b"\r\nwarc-type:", b"\r\nwarc-record-id:")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNK_BYTES = 4096


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join([f"{RECORD_START}1", *lines]).encode()
    return gzip_member(b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]))


def gzip_member(data: bytes) -> bytes:
    """Compress `data` into a gzip member without a timestamp."""
    return zlib.compress(data, level=3, wbits=31)


def parse_records(fragments: Iterator[bytes], max_bytes: int) -> Iterator[Record]:
    """Yield `(headers, block, error)` for each record of a file split on `RECORD_START`.

    The delimiter can also occur inside a record, so fragments are concatenated until the declared
    length is reached. If the record is invalid, all fragments but its first are pushed back and
    parsed again, since they may be valid records that it overran.
    """
    pushback: list[bytes] = []
    consumed: list[bytes] = []

    def read_fragment() -> bytes | None:
        fragment = pushback.pop() if pushback else next(fragments, None)
        if fragment is not None:
            consumed.append(fragment)
        return fragment

    if next(fragments, b"").strip():
        yield {}, None, "malformed"
    for first_fragment in iter(read_fragment, None):
        headers, block, error = _parse_record(
            first_fragment, iter(read_fragment, None), max_bytes
        )
        if error:
            pushback.extend(reversed(consumed[1:]))
        consumed.clear()
        yield headers, block, error


def _parse_record(
    first_fragment: bytes, fragments: Iterator[bytes], max_bytes: int
) -> Record:
    """Parse the record starting at `first_fragment`, consuming further `fragments` as needed."""
    if not re.match(rb"\d\r\n", first_fragment):
        return {}, None, "malformed"
    buffer = bytearray(first_fragment)

    def extend_buffer() -> bool:
        fragment = next(fragments, None)
        if fragment is not None:
            buffer.extend(RECORD_START.encode() + fragment)
        return fragment is not None

    while _BLANK_LINE not in buffer and extend_buffer():
        pass
    header_end = buffer.find(_BLANK_LINE)
    header_bytes = buffer[:header_end]
    if header_end < 0 or any(
        header_bytes.lower().count(field) > 1 for field in _NON_REPEATABLE_FIELDS
    ):
        return parse_header_fields(first_fragment), None, "malformed"
    headers = parse_header_fields(header_bytes)
    length = parse_non_negative_int(headers.get("content-length"))
    if length is None:
        return headers, None, "malformed"
    if length > max_bytes:
        return headers, None, "oversized"
    block_start = header_end + len(_BLANK_LINE)
    while len(buffer) < block_start + length and extend_buffer():
        pass
    if not buffer.startswith(_BLANK_LINE, block_start + length):
        return headers, None, "truncated"
    return headers, bytes(buffer[block_start : block_start + length]), None


def parse_header_fields(header_bytes: bytes | bytearray) -> dict[str, str]:
    """Parse WARC or HTTP headers into a dict keyed by lowercase name, skipping the first line."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def parse_non_negative_int(text: str | None) -> int | None:
    """Parse a header value as a non-negative integer; return None if it is missing or invalid."""
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def chunked(payload: bytes) -> bytes:
    """Encode `payload` with HTTP chunked transfer encoding."""
    chunks = [
        payload[i : i + _CHUNK_BYTES] for i in range(0, len(payload), _CHUNK_BYTES)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body with any chunked framing removed, or None if malformed."""
    header_bytes, blank_line, body = message.partition(_BLANK_LINE)
    if (
        not parse_header_fields(header_bytes)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return body if blank_line else None
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if body[chunk_end : chunk_end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = chunk_end + 2
    return None
