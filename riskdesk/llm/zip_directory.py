"""Locate the members of a ZIP file with a few range reads, without extracting it."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_READ_BYTES = 1 << 16


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a format that cannot be read in place."""


@dataclass(frozen=True)
class _ZipRecord:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(
                f"the ZIP record {self.signature!r} is not where it should be"
            )
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, min(offset, file.size())))


# ZIP record layouts and format constants. Each layout unpacks only the fields used here.
_EOCD = _ZipRecord(b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = _ZipRecord(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _ZipRecord(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_HEADER = _ZipRecord(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipRecord(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD, _IN_ZIP64_FIELD = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP archive; ``start`` and ``length`` give the byte range of its raw data."""

    name: str
    method: int
    start: int
    length: int


def list_members(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory of a ZIP or ZIP64 file."""
    entry_count, size, start = _locate_directory(file)
    directory = file.read_at(size, start)
    pos = 0
    members = []
    for _ in range(entry_count):
        fields = _CENTRAL_HEADER.unpack(directory, pos)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = fields
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        extra = directory[pos + name_size : pos + name_size + extra_size]
        pos += name_size + extra_size + comment_size
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, offset], extra
        )
        header_size = _LOCAL_HEADER.size + sum(_LOCAL_HEADER.read(file, offset))
        members.append(ZipMember(name, method, offset + header_size, compressed_size))
    return members


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a text member, also decompressing gzip if its name ends in ``.gz``."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    stream = file.get_stream(member.start, member.length)
    chunks = iter(lambda: stream.read(_READ_BYTES), b"")
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line


def _inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(size, file.size() - size)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    pos = tail.rfind(
        _EOCD.signature, 0, max(0, size - _EOCD.size + len(_EOCD.signature))
    )
    while pos >= 0 and pos + _EOCD.size + _EOCD.unpack(tail, pos)[-1] != size:
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise ArchiveError(
            "there is no ZIP directory: the file is cut off or of another kind"
        )
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        return _ZIP64_EOCD.read(file, *_ZIP64_LOCATOR.unpack(tail, locator_pos))
    return _EOCD.unpack(tail, pos)[:3]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = list(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_FIELD)}Q", extra, pos + 4)
            )
            return [
                zip64_values.pop(0) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        pos += 4 + size
    return values
