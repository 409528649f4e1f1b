"""Write pages as WARC records to ZIP packages (WACZ), deduplicating identical payloads.

Each task attempt writes uniquely named packages, and the manifest, which Spark commits, lists only those
from successful attempts. Retried and speculative tasks therefore never produce duplicate records.
"""

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm.archive_reader import (
    MANIFEST,
    MANIFEST_COLUMNS,
    resolve_filesystem,
    list_packages,
)
from reachmart.llm.frames import map_batches, text_chunks
from reachmart.llm.warc_records import format_record, labelled_digest
from reachmart.operators.skew import join_lookup
from reachmart.session import materialize_as_table
from reachmart.sources.files import Folder

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 2**30
PAGE_ID_HEADER = "WARC-Page-ID"

# A package's index is sorted in memory, so the writer also rolls over to a new package at this index size.
_INDEX_BYTES = 32 * 2**20
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGES = "pages/pages.jsonl"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row and return the manifest saved at ``<folder>/manifest``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest id is
    written as a response and the others as revisits of it. A null html becomes an empty payload, and a null
    or empty url becomes ``about:blank``. A row with a null id is always a response, duplicate rows produce
    duplicate records, other columns are ignored, and empty input produces no packages. The write fails if
    the folder already has a manifest.
    """
    folder, capture_time = Folder(
        pages.sparkSession, folder
    ).absolute_location, captured_at or datetime.now(UTC)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    ).alias("digest")
    captures_df = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        digest,
    )

    by_digest = captures_df.dropna(subset=["page_id", "digest"]).groupBy("digest")
    max_id_page = F.max(F.struct("page_id", "url")).alias("original")
    originals_df = by_digest.agg(max_id_page, F.min("page_id").alias("least")).filter(
        "least < original.page_id"
    )
    records_df = join_lookup(
        captures_df,
        materialize_as_table(originals_df.drop("least")),
        ["digest"],
        "left",
    )
    original = F.when(
        F.col("page_id") != F.col("original.page_id"), F.col("original")
    ).alias("original")
    records_df = records_df.select("page_id", "url", "payload", original)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in text_chunks(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        for first_row in rows:
            package = f"{folder}/{uuid.uuid4().hex}.wacz"
            num_records = _write_package(
                package,
                chain([first_row], rows),
                capture_time.astimezone(UTC),
                package_bytes,
            )
            yield pa.record_batch({"package": [package], "records": [num_records]})

    map_batches(records_df, write_partition, MANIFEST_COLUMNS).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return list_packages(pages.sparkSession, folder)


def _write_package(
    location: str, pages: Iterator[dict], captured_at: datetime, package_bytes: int
) -> int:
    """Write pages until the package is full or the iterator is exhausted, and return the number written."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(posixpath.dirname(path))
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]
    archive_hash = hashlib.sha256()
    archive_bytes = 0
    index_bytes = 0
    with filesystem.open_output_stream(path, None, 2**20) as stream, zipfile.ZipFile(
        stream, "w"
    ) as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                record, entry = _build_page_record(page, date)
                entry |= {
                    "offset": archive_bytes,
                    "length": len(record),
                    "filename": posixpath.basename(_ARCHIVE),
                }
                index_lines.append(
                    f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}"
                )
                page_lines.append(
                    json.dumps({"id": page["page_id"], "url": entry["url"], "ts": date})
                )
                archive.write(record)
                archive_hash.update(record)
                archive_bytes, index_bytes = archive_bytes + len(
                    record
                ), index_bytes + len(index_lines[-1])
                if archive_bytes >= package_bytes or index_bytes >= _INDEX_BYTES:
                    break

        resources = [
            _build_resource_entry(_ARCHIVE, archive_hash.hexdigest(), archive_bytes)
        ]
        for name, lines in ((_INDEX, sorted(index_lines)), (_PAGES, page_lines)):
            content = "".join(f"{line}\n" for line in lines).encode()
            package.writestr(name, content, zipfile.ZIP_DEFLATED)
            resources.append(
                _build_resource_entry(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _build_page_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and its index entry."""
    url = _percent_encode(page["url"] or _NO_URL)
    payload = page["payload"]
    original = page["original"]
    digest = labelled_digest(payload)
    is_revisit = original is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _derive_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        PAGE_ID_HEADER: (
            None if page["page_id"] is None else _percent_encode(str(page["page_id"]))
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _derive_record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _percent_encode(original["url"] or _NO_URL),
            "WARC-Refers-To-Date": date,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record = format_record(
        headers, http_head.encode() + (b"" if is_revisit else payload)
    )
    return record, {
        "url": url,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "status": 200,
        "digest": digest,
    }


def _derive_record_id(page_id: object, digest: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _percent_encode(value: str) -> str:
    """Percent-encode whitespace and control characters, which would break a header or an index line."""
    return re.sub(r"[\x00-\x1f\x7f\s]", lambda match: quote(match[0]), value)


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host reversed), e.g. ``com,example)/page``."""
    host, path = re.match(
        r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)/?([^#]*)", url.lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": posixpath.basename(path),
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }
