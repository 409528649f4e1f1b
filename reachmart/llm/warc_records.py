"""Serialize and parse individual WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping

from reachmart.llm.zip_directory import ArchiveError

RECORD_SCHEMA = (
    "record_type string, record_id string, url string, refers_to string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary"
)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a gzip-compressed record with the non-null ``headers`` plus the block's digest and length."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WINDOW_BITS,
    )


def parse_record(data: bytes) -> dict:
    """Parse a compressed or uncompressed record into the fields of ``RECORD_SCHEMA``. Header names are lowercased.

    The payload is the body as captured for an HTTP message, and the content block for any other record.
    """
    try:
        data = (
            zlib.decompress(data, _GZIP_WINDOW_BITS)
            if data.startswith(_GZIP_MAGIC)
            else data
        )
    except zlib.error as error:
        raise ArchiveError(f"damaged gzip member: {error}") from error
    raw_headers, _, content = data.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if not raw_headers.startswith(b"WARC/") or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise ArchiveError("not a WARC record")
    length = int(headers["content-length"])
    payload, http_headers = content[:length], None
    if len(payload) < length:
        raise ArchiveError("the record is cut off")
    digest = headers.get("warc-block-digest", "")
    if re.fullmatch("sha1:[A-Z2-7]{32}", digest) and digest != labelled_digest(payload):
        raise ArchiveError("the block doesn't match its digest")
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, *body = re.split(rb"\r?\n\r?\n", payload, maxsplit=1)
        payload = b"".join(body)
        http_headers = _parse_headers(raw_http_headers)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines and comma-joining repeated fields."""
    headers = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
