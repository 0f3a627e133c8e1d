"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from tallymill.errors import TallymillError

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_CHUNK_BYTES = 1 << 15


class ArchiveError(TallymillError):
    """Raised when an archive is missing, already exists, or fails manifest or digest validation."""


class Capture(NamedTuple):
    """A fetched page, with the SHA-256 hex digest of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        """A deterministic record id derived from the capture, stable across runs."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(tuple(self)))}>"

    @property
    def target_uri(self) -> str:
        """The URL with unsafe characters percent-encoded for use in a header."""
        return _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )


class Record(NamedTuple):
    """A parsed record: its gzip member's file offset and length, header fields and payload."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


def build_response_record(capture: Capture, payload: bytes, date: str) -> bytes:
    """Build a response record containing the payload."""
    return _build_record(
        "response", capture, date, {}, _build_http_header(len(payload)) + payload
    )


def build_revisit_record(
    capture: Capture, original: Capture, payload_bytes: int, date: str
) -> bytes:
    """Build a revisit record referencing the response with the same payload."""
    reference_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": date,
    }
    return _build_record(
        "revisit", capture, date, reference_fields, _build_http_header(payload_bytes)
    )


def compress(record: bytes, level: int) -> bytes:
    """Compress a record as a single gzip member with no timestamp."""
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a stream, validating the length and digests of each."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while buffer:
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ArchiveError(f"the record at byte {offset} is damaged") from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = b"" if decompressor.eof else stream.read(_READ_CHUNK_BYTES)
        if not decompressor.eof:
            raise ArchiveError(f"the record at byte {offset} is cut off")
        yield _parse_record(offset, length, b"".join(chunks))
        offset = offset + length
        buffer = decompressor.unused_data


def _build_http_header(payload_bytes: int) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _build_record(
    record_type: str,
    capture: Capture,
    date: str,
    extra_fields: Mapping[str, str],
    block: bytes,
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri,
        PAGE_ID_FIELD: capture.page_id,
        **extra_fields,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_record(offset: int, length: int, content: bytes) -> Record:
    header, _, body = content.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = body[: int(fields["Content-Length"])]
    payload = block.partition(_BLANK_LINE)[2]
    digests_match = fields["WARC-Block-Digest"] == _labelled_digest(block) and (
        fields["WARC-Type"] != "response"
        or fields["WARC-Payload-Digest"] == _labelled_digest(payload)
    )
    if not digests_match:
        raise ArchiveError(f"the record at byte {offset} does not match its digest")
    return Record(offset, length, fields, payload)


def _labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"
