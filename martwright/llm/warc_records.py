"""Serialize, parse and validate individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

COMPRESSION_LEVEL = 6

# Constants defined by the WARC specification.
_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_HTTP_RESPONSE = "application/http;msgtype=response"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_LENGTH = re.compile(rb"^content-length: *(\d+)", re.IGNORECASE | re.MULTILINE)


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or incomplete."""


class Capture(NamedTuple):
    """The id and URL of the page captured in a record."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        return _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )

    def record_id(self, payload_digest: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.url!r} {payload_digest}')}>"


class Record(NamedTuple):
    """A parsed response or revisit record. A revisit has the payload's size and digest but no ``payload``."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_bytes: int | None
    payload_digest: str
    refers_to_record: str | None
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the compressed ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file_name} {date}')}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: martwright\r\nformat: WARC File Format 1.1\r\n"
    )


def page_record(
    capture: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a page's compressed response record, or a revisit record if an ``original`` has the same payload."""
    digest = _labelled_digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": _HTTP_RESPONSE,
    }
    if not original:
        return _compress_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _compress_record(headers | revisit_headers, http_headers)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the response and revisit records of a decompressed stream, validating their lengths and digests."""
    while version := stream.readline():
        if version != _VERSION + _LINE_END:
            raise ArchiveError(f"A record starts with {version[:40]!r}")
        headers = {}
        while line := stream.readline().removesuffix(_LINE_END):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != 2 * _LINE_END
            or _labelled_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ArchiveError(
                f"Record {headers['WARC-Record-ID']} is cut off or altered"
            )
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _page(headers, block)


def _page(headers: dict[str, str], block: bytes) -> Record:
    http_headers, _, payload = block.partition(2 * _LINE_END)
    is_response = headers["WARC-Type"] == "response"
    if is_response and _labelled_digest(payload) != headers["WARC-Payload-Digest"]:
        raise ArchiveError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    return Record(
        record_id=headers["WARC-Record-ID"],
        record_type=headers["WARC-Type"],
        page_id=int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        url=headers["WARC-Target-URI"],
        payload_bytes=(
            len(payload) if is_response else int(_HTTP_LENGTH.search(http_headers)[1])
        ),
        payload_digest=base64.b32decode(
            headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        refers_to_record=headers.get("WARC-Refers-To"),
        payload=payload if is_response else None,
    )


def _compress_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, with no gzip timestamp so the output is deterministic."""
    headers = headers | {
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    ]
    record = _LINE_END.join([_VERSION, *lines, b"", block, b"", b""])
    return zlib.compress(record, COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS)


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
