"""Locate the members of a ZIP file from its central directory, with ZIP64 support."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from ledger_risk.llm.warc.files import open_range

STORED, DEFLATED = 0, 8


class _ZipStruct(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes) -> tuple[int, ...]:
        if len(data) < self.size or not data.startswith(self.signature):
            raise ValueError(f"the ZIP record {self.signature!r} is missing or cut off")
        return struct.unpack_from(self.layout, data)

    def read(self, file: pa.NativeFile, start: int) -> tuple[int, ...]:
        return self.parse(open_range(file, start, self.size).read())


# ZIP record layouts. Unused fields are skipped as pad bytes.
_EOCD = _ZipStruct(b"PK\x05\x06", "<4xH6xIIH")
_ZIP64_EOCD_LOCATOR = _ZipStruct(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _ZipStruct(b"PK\x06\x06", "<16xI20xQQ")
_CENTRAL_DIRECTORY_HEADER = _ZipStruct(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 0x0001
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class ZipMember(NamedTuple):
    """A ZIP entry: `length` bytes at offset `start` that `method` decompresses to `size` bytes."""

    member: str
    method: int
    start: int
    length: int
    size: int


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    tail_length = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = open_range(file, file.size() - tail_length, tail_length).read()
    # The signature can also appear in a comment, but only the real EOCD record ends exactly at EOF.
    offset = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    while (offset := tail.rfind(_EOCD.signature, 0, offset)) >= 0:
        disk_number, size, start, comment_length = _EOCD.parse(
            tail[offset : offset + _EOCD.size]
        )
        if offset + _EOCD.size + comment_length == len(tail):
            break
    else:
        raise ValueError("not a ZIP file, or cut off: it has no end record")
    locator = tail[max(offset - _ZIP64_EOCD_LOCATOR.size, 0) : offset]
    if locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
        disk_number, size, start = _ZIP64_EOCD.read(
            file, *_ZIP64_EOCD_LOCATOR.parse(locator)
        )
    if disk_number:
        raise ValueError("the ZIP file spans several disks")
    return start, size


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 field in `extra`."""
    count = values.count(_SEE_ZIP64)
    while count and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if header_id == _ZIP64_FIELD and len(field) >= 8 * count:
            zip64_values = iter(struct.unpack_from(f"<{count}Q", field))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
    return list(values)


def read_central_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield an archive's members, reading only its tail, central directory and local headers."""
    directory = open_range(file, *_locate_central_directory(file))
    while entry := directory.read(_CENTRAL_DIRECTORY_HEADER.size):
        flags, method, length, size, *field_lengths, header_offset = (
            _CENTRAL_DIRECTORY_HEADER.parse(entry)
        )
        raw_name, extra, _ = (
            directory.read(field_length) for field_length in field_lengths
        )
        if flags & _ENCRYPTED:
            raise ValueError("the ZIP file is encrypted")
        size, length, header_offset = _resolve_zip64_values(
            (size, length, header_offset), extra
        )
        # The local header's name and extra field lengths may differ from the central directory's.
        start = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset))
        )
        name = raw_name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        yield ZipMember(name, method, start, length, size)
