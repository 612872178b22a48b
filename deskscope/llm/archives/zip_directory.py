"""Locate ZIP members from the central directory using a few range reads, without extracting the archive."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BLOCK_BYTES = 1 << 16

_MAX_COMMENT_BYTES = 0xFFFF
_SEE_ZIP64, _ZIP64_EXTRA = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its layout doesn't support range reads."""


class ZipMember(NamedTuple):
    """The compression method and byte range of a member within a ZIP file."""

    method: int
    start: int
    size: int


class _ZipStruct(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(
                f"The ZIP structure {self.signature!r} isn't where the directory says."
            )
        return struct.unpack_from(self.layout, data, offset)


# Signature and layout of each ZIP structure. Unused fields are skipped as pad bytes.
_EOCD = _ZipStruct(b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = _ZipStruct(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _ZipStruct(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_DIRECTORY_ENTRY = _ZipStruct(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<26xHH")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real EOCD record is the one whose comment ends at EOF.
    pos = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        *directory_info, comment_size = _EOCD.unpack(tail, pos)
        if pos + _EOCD.size + comment_size == len(tail):
            locator_pos = pos - _ZIP64_LOCATOR.size
            if locator_pos >= 0 and tail.startswith(
                _ZIP64_LOCATOR.signature, locator_pos
            ):
                [offset] = _ZIP64_LOCATOR.unpack(tail, locator_pos)
                return _ZIP64_EOCD.unpack(file.read_at(_ZIP64_EOCD.size, offset))
            return tuple(directory_info)
    raise ArchiveError(
        "There is no end of a central directory; the file is cut off or isn't a ZIP file."
    )


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    pos = 0
    while _SEE_ZIP64 in values and pos + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + size
    return values


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Return the members of a ZIP or ZIP64 file, keyed by name."""
    entry_count, directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    members = {}
    for _ in range(entry_count):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = _CENTRAL_DIRECTORY_ENTRY.unpack(directory, pos)
        extra_pos = pos + _CENTRAL_DIRECTORY_ENTRY.size + name_size
        name = directory[extra_pos - name_size : extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"The member {name} is encrypted.")
        _, size, offset = _apply_zip64_extra(
            [uncompressed_size, size, offset],
            directory[extra_pos : extra_pos + extra_size],
        )
        header = file.read_at(_LOCAL_HEADER.size, offset)
        members[name] = ZipMember(
            method, offset + len(header) + sum(_LOCAL_HEADER.unpack(header)), size
        )
        pos = extra_pos + extra_size + comment_size
    return members


def read_blocks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Lazily read the byte range ``[start, end)`` in blocks."""
    return (
        file.read_at(min(READ_BLOCK_BYTES, end - offset), offset)
        for offset in range(start, end, READ_BLOCK_BYTES)
    )


def inflate(blocks: Iterable[bytes], is_gzip: bool) -> Iterator[bytes]:
    """Decompress a deflated ZIP member or any number of concatenated gzip members."""
    window_bits = 16 + zlib.MAX_WBITS if is_gzip else -zlib.MAX_WBITS
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
