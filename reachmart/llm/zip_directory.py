"""Locate the members of a ZIP or ZIP64 file with a few range reads, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _ZipStruct(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, position: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, position)
            or len(data) < position + self.size
        ):
            raise ArchiveError(f"expected the ZIP structure {self.signature!r}")
        return struct.unpack_from(self.layout, data, position)[1:]


# Signature and struct format of each ZIP structure. Unused fields are skipped as padding.
_END_OF_CENTRAL_DIR = _ZipStruct(b"PK\x05\x06", "<4s8xLLH")
_ZIP64_LOCATOR = _ZipStruct(b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = _ZipStruct(b"PK\x06\x06", "<4s36xQQ")
_DIRECTORY_ENTRY = _ZipStruct(b"PK\x01\x02", "<4s4xHH4xLLLHHH8xL")
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<4s22xHH")

_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive or record does not conform to its format."""


class Member(NamedTuple):
    name: str
    method: int
    stored_bytes: int
    header_offset: int
    crc32: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in the central directory."""
    directory = _read_exact(file, *_find_directory(file))
    members = []
    position = 0
    while position < len(directory):
        entry = _DIRECTORY_ENTRY.unpack(directory, position)
        (
            flags,
            method,
            crc32,
            compressed_size,
            size,
            name_length,
            extra_length,
            comment_length,
            offset,
        ) = entry
        extra_start = position + _DIRECTORY_ENTRY.size + name_length
        encoding = "utf-8" if flags & _UTF8_FLAG else "cp437"
        name = directory[extra_start - name_length : extra_start].decode(
            encoding, "replace"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, offset = _apply_zip64_extra(
            [size, compressed_size, offset],
            directory[extra_start : extra_start + extra_length],
        )
        members.append(Member(name, method, compressed_size, offset, crc32))
        position = extra_start + extra_length + comment_length
    return members


def iter_member_lines(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. This requires reading the local header, which has its own extra fields."""
    header = _read_exact(file, _LOCAL_HEADER.size, member.header_offset)
    return member.header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))


def member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be a gzip file.

    A corrupt or truncated member raises ``ArchiveError`` before its last line, so no line is silently dropped.
    """
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} uses compression method {member.method}")
    start = iter_member_lines(file, member)
    end = start + member.stored_bytes
    blocks = (
        _read_exact(file, min(_READ_BYTES, end - offset), offset)
        for offset in range(start, end, _READ_BYTES)
    )
    if member.method == DEFLATED:
        blocks = _inflate(blocks, -zlib.MAX_WBITS)
    blocks = _verify_checksum(blocks, member)
    if member.name.endswith(".gz"):
        blocks = _inflate(blocks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _read_exact(file: pa.NativeFile, size: int, offset: int) -> bytes:
    """Read a byte range with a bounds check, since ranges come from the file's own metadata and may be corrupt."""
    if offset + size > file.size():
        raise ArchiveError(
            f"bytes {offset} to {offset + size} lie beyond the end of the file"
        )
    return file.read_at(size, offset)


def _verify_checksum(blocks: Iterator[bytes], member: Member) -> Iterator[bytes]:
    crc32 = 0
    for block in blocks:
        crc32 = zlib.crc32(block, crc32)
        yield block
    if crc32 != member.crc32:
        raise ArchiveError(f"{member.name} doesn't match its checksum")


def _inflate(blocks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams in chunks of bounded size, regardless of the compression ratio."""
    decompressor = None
    try:
        for block in blocks:
            while block:
                if decompressor is None or decompressor.eof:
                    decompressor = zlib.decompressobj(window_bits)
                yield decompressor.decompress(block, _READ_BYTES)
                block = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
        if decompressor and not decompressor.eof:
            yield decompressor.flush()
    except zlib.error as error:
        raise ArchiveError(f"damaged compressed data: {error}") from error
    if decompressor and not decompressor.eof:
        raise ArchiveError("compressed data is cut off")


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset from the end record, or from the ZIP64 one if present."""
    signature = _END_OF_CENTRAL_DIR.signature
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(
        file.size(), locator_size + _END_OF_CENTRAL_DIR.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real record is the one whose comment ends at EOF.
    position = max(len(tail) - _END_OF_CENTRAL_DIR.size + len(signature), 0)
    while (position := tail.rfind(signature, 0, position)) >= 0:
        size, offset, comment_length = _END_OF_CENTRAL_DIR.unpack(tail, position)
        if position + _END_OF_CENTRAL_DIR.size + comment_length == len(tail):
            if position >= locator_size and tail.startswith(
                _ZIP64_LOCATOR.signature, position - locator_size
            ):
                (record_offset,) = _ZIP64_LOCATOR.unpack(tail, position - locator_size)
                size, offset = _ZIP64_END_OF_CENTRAL_DIR.unpack(
                    _read_exact(file, _ZIP64_END_OF_CENTRAL_DIR.size, record_offset)
                )
            return size, offset
    raise ArchiveError("no ZIP end record")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field, which stores only those values."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            layout = struct.Struct(f"<{values.count(_IN_ZIP64_EXTRA)}Q")
            field = extra[4 : 4 + size]
            if len(field) < layout.size:
                raise ArchiveError("a ZIP64 extra field is cut off")
            zip64_values = iter(layout.unpack_from(field))
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values
