"""Parsing and serialization of individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Mapping
from typing import NamedTuple

from deskscope.llm.archives.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"
REVISIT_MIME = "warc/revisit"
PAGE_ID_HEADER = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNKED_HEADER = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked")
_CHUNK_SIZE = re.compile(rb"(?:^|\r\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcRecord(NamedTuple):
    """A parsed WARC record: headers keyed by lowercase name, and the payload without HTTP headers or chunk framing."""

    headers: dict[str, str]
    payload: bytes

    def page_id(self) -> int | None:
        """Return the source page id, or None if the header is missing or not numeric."""
        raw_id = self.headers.get(PAGE_ID_HEADER.lower(), "")
        return int(raw_id) if raw_id.removeprefix("-").isdecimal() else None


def format_base32_digest(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC files."""
    return b32encode(digest).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to None, and gzip it individually to allow random access."""
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=1,
        mtime=0,
    )


def _extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding any chunked transfer encoding.

    Some crawlers decode the chunks but keep the header, so a body that isn't validly chunked is returned unchanged.
    """
    header_bytes, _, body = message.partition(_BLANK_LINE)
    if not _CHUNKED_HEADER.search(header_bytes):
        return body
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        if (position := size_match.end() + int(size_match[1], 16)) == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : position])
    return body


def parse_record(data: bytes) -> WarcRecord:
    """Parse a WARC record from gzipped or uncompressed bytes."""
    header_bytes, _, body = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_BLANK_LINE)
    version, *header_lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in header_lines)
    }
    content_length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/")
        and content_length.isdecimal()
        and int(content_length) <= len(body)
    ):
        raise ArchiveError(
            "The index points at something that isn't a whole WARC record."
        )
    block = body[: int(content_length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return WarcRecord(headers, _extract_http_payload(block) if is_http else block)
