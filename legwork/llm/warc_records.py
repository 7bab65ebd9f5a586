"""Serialize and parse WARC 1.1 (ISO 28500) records. Headers and digests are generated on write."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Defined by the WARC standard.
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
BLANK_LINE = b"\r\n\r\n"
# WARC-Target-URI is required, so pages without a URL use this placeholder.
NO_URL = "urn:x-legwork:no-url"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f<>\s]")


class PageKey(NamedTuple):
    """The key that identifies a page."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A response or revisit record. Size and digest describe the full payload, which only a response stores."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated or doesn't match its digest."""


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 of ``data`` in WARC's ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(file_stem: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_stem, date),
        "WARC-Date": date,
    }
    block = b"software: legwork\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        {**fields, "Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page: PageKey,
    duplicate_idx: int,
    payload: bytes,
    canonical: PageKey | None,
    date: str,
) -> bytes:
    """Build a response, or a revisit of ``canonical``. Ids are content-derived; ``duplicate_idx`` keeps them unique."""
    digest = compute_digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "response" if canonical is None else "revisit",
        "WARC-Record-ID": _make_record_id(*page, digest, duplicate_idx),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": HTTP_RESPONSE,
    }
    if canonical is None:
        return _serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(*canonical, digest, 0),
        "WARC-Refers-To-Target-URI": _encode_target_uri(canonical.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": canonical.page_id,
    }
    return _serialize_record(fields | revisit_fields, http_header)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the response and revisit records of an uncompressed stream, validating their lengths and digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        fields = _fields(iter(stream.readline, b""))
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or compute_digest(
            block
        ) != fields.get("warc-block-digest"):
            raise CorruptArchiveError(
                f"the block of record {fields.get('warc-record-id')} is cut off or altered"
            )
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_record(fields, block)


def _parse_record(fields: Mapping[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(BLANK_LINE)
    is_response = fields["warc-type"] == "response"
    if is_response and compute_digest(payload) != fields["warc-payload-digest"]:
        raise CorruptArchiveError(
            f"the payload of record {fields['warc-record-id']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return Record(
        page_id,
        None if fields["warc-target-uri"] == NO_URL else fields["warc-target-uri"],
        fields["warc-type"],
        fields["warc-record-id"],
        (
            len(payload)
            if is_response
            else int(_fields(iter(http_header.splitlines()))["content-length"])
        ),
        fields["warc-payload-digest"].removeprefix("sha1:"),
        refers_to,
        fields.get("warc-refers-to"),
        payload if is_response else None,
    )


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION, header.encode(), BLANK_LINE, block, BLANK_LINE])


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse header fields up to the first blank line into a dict keyed by lowercase name."""
    fields = {}
    while line := next(lines, b"").strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.lstrip()
    return fields


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
    )
