"""Tests for round-tripping pages through WACZ packages and reading third-party packages."""

import gzip
import hashlib
import io
import json
import zipfile
from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pytest

from reachmart.llm.archive_reader import (
    resolve_filesystem,
    list_packages,
    locate_records,
    read_records,
)
from reachmart.llm.archive_writer import write_packages
from reachmart.llm.reports import archived_pages
from reachmart.llm.warc_records import format_record, parse_record
from reachmart.llm.zip_directory import (
    ArchiveError,
    iter_member_lines,
    member_lines,
    read_directory,
)
from reachmart.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    allocating_under,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import make_df, to_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_revisits_resolve_to_max_page_id_with_same_payload(
    spark, setting, tmp_path, broadcast_bytes
):
    setting(BROADCAST_SETTING, broadcast_bytes)
    setting(HOT_KEY_SETTING, "20")
    bodies = [
        *EDGE_CASE_TEXTS * 2,
        *["é" * 500] * 60,
        *["x" * 999] * 2,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ]
    # The first URL deliberately attempts CRLF header injection.
    urls = ["http://example.com/ä b\r\nWARC-Type: forged", None, ""]
    pages = [(page_id, urls[page_id % 3], body) for page_id, body in enumerate(bodies)]
    pages += [pages[81], pages[30], (None, None, "é" * 500)]

    def build_expected_row(page_id: int | None, _, body: str | None) -> tuple:
        payload = (body or "").encode()
        max_page_id = max(
            other_id for other_id, other_body in enumerate(bodies) if other_body == body
        )
        type_and_target = (
            ("revisit", max_page_id)
            if len(payload) >= 1000 and page_id not in (max_page_id, None)
            else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_target,
        )

    actual_df = archived_pages(
        spark, write_corpus(tmp_path, pages=pages), str(tmp_path / "crawl [1]")
    )
    assert to_sorted_rows(actual_df) == to_sorted_rows(
        build_expected_row(*page) for page in pages
    )


def test_packages_roll_over_and_use_standard_zip_and_gzip(spark, tmp_path):
    pages_df = make_df(
        spark,
        [
            (page_id, f"http://example.com/{page_id}", prose(page_id))
            for page_id in range(20)
        ],
        PAGES_SCHEMA,
    ).coalesce(1)
    manifest = write_packages(
        with_clashing_columns(pages_df, "payload"), str(tmp_path), package_bytes=3000
    ).collect()
    assert len(manifest) > 2 and sum(row.records for row in manifest) == 20
    for location, record_count in manifest:
        with zipfile.ZipFile(resolve_filesystem(location)[1]) as package:
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                == record_count
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )
    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    location_df = locate_records(list_packages(spark, str(tmp_path))).filter(
        "url LIKE '%/7'"
    )
    assert to_sorted_rows(read_records(location_df).select("payload")) == [
        (prose(7).encode(),)
    ]
    with pytest.raises(Exception, match="already exists"):
        write_packages(pages_df, str(tmp_path))


def write_third_party_package(path: Path, records: list[bytes]) -> None:
    """Write a package with two WARC files containing the same records and a multi-member gzip index."""
    with zipfile.ZipFile(path, "w") as package:
        lines = ["!meta 0 {}"]
        for name in ("a.warc", "b.warc"):
            package.writestr(f"archive/{name}", b"".join(records))
            for i, record in enumerate(records):
                index_entry = {
                    "offset": str(sum(map(len, records[:i]))),
                    "length": len(record),
                    "filename": name,
                }
                lines.append(f"com,example)/ 20250101000000 {json.dumps(index_entry)}")
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(f"{line}\n".encode()) for line in lines),
        )


def test_zip64_package_is_split_across_tasks_and_corrupt_records_are_isolated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    uncompressed_record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    # The last record is deliberately truncated.
    write_third_party_package(
        tmp_path / "a crawl.wacz",
        [uncompressed_record] * 20 + [format_record({}, b"lost")[:-9]],
    )
    records_df = read_records(
        locate_records(list_packages(spark, str(tmp_path))), task_bytes=200
    )
    counts_df = records_df.groupBy(
        "record_type", "payload", records_df.error.isNull()
    ).count()
    assert to_sorted_rows(counts_df) == [
        (None, None, False, 2),
        ("resource", b"hi", True, 40),
    ]
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 3


@pytest.mark.parametrize(
    "zip64_limit", [2**31, 30, 0], ids=["zip", "wide offsets", "all wide"]
)
def test_read_directory_ignores_eocd_signatures_in_zip_comment(
    monkeypatch, zip64_limit
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr("lines", b"a\nb", zipfile.ZIP_DEFLATED)
        package.writestr("größe", b"stored")
        package.comment = b"PK\x05\x06" * 20
    file = pa.BufferReader(buffer.getvalue())
    deflated_member, stored_member = read_directory(file)
    assert list(member_lines(file, deflated_member)) == [b"a", b"b"]
    assert (
        stored_member.name,
        file.read_at(
            stored_member.stored_bytes, iter_member_lines(file, stored_member)
        ),
    ) == ("größe", b"stored")


@pytest.mark.parametrize("data", [b"", b"PK\x05\x06", b"not a package" * 9])
def test_read_directory_rejects_non_zip_files(data):
    with pytest.raises(ArchiveError):
        read_directory(pa.BufferReader(data))


def make_zip_bytes(
    name: str, content: bytes, method: int = zipfile.ZIP_STORED
) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr(name, content, method)
    return buffer.getvalue()


def read_package_lines(package: bytes) -> Iterator[bytes]:
    file = pa.BufferReader(package)
    (member,) = read_directory(file)
    return member_lines(file, member)


@pytest.mark.parametrize("zip64_limit", [2**31, 0], ids=["zip", "zip64"])
@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED], ids=["stored", "deflated"]
)
def test_corrupt_byte_is_harmless_or_raises_archive_error(
    monkeypatch, zip64_limit, method
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    lines = [prose(seed, 5).encode() for seed in range(9)]
    package = make_zip_bytes("größe", b"\n".join(lines), method)
    for offset, byte in enumerate(package):
        # Each byte in turn is deliberately corrupted.
        with suppress(ArchiveError):
            assert (
                list(
                    read_package_lines(
                        package[:offset] + bytes([byte ^ 0xFF]) + package[offset + 1 :]
                    )
                )
                == lines
            )


def test_index_truncated_before_zipping_raises_archive_error():
    first = gzip.compress(b"first\n")
    second = gzip.compress(b"second\n")
    assert list(read_package_lines(make_zip_bytes("index.cdx.gz", first + second))) == [
        b"first",
        b"second",
        b"",
    ]
    # The second gzip member is deliberately truncated.
    with pytest.raises(ArchiveError, match="cut off"):
        list(read_package_lines(make_zip_bytes("index.cdx.gz", first + second[:10])))


def test_highly_compressed_index_is_read_in_bounded_memory():
    line, line_count = b"x" * 1023, 2**16
    package = make_zip_bytes(
        "index.cdxj", b"\n".join([line] * line_count), zipfile.ZIP_DEFLATED
    )
    with allocating_under(len(line) * line_count // 8):
        assert (
            sum(actual_line == line for actual_line in read_package_lines(package))
            == line_count
        )


def test_tampered_block_fails_digest_check():
    # The record is deliberately corrupted.
    with pytest.raises(ArchiveError, match="digest"):
        parse_record(
            gzip.decompress(format_record({}, b"original")).replace(
                b"original", b"tampered"
            )
        )
