"""Streaming byte-range reads."""

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa

_CHUNK_BYTES = 1 << 20


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._pending = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._pending = self._pending or memoryview(next(self._chunks, b""))
        num_bytes = min(len(buffer), len(self._pending))
        buffer[:num_bytes], self._pending = (
            self._pending[:num_bytes],
            self._pending[num_bytes:],
        )
        return num_bytes


def _chunks(file: pa.NativeFile, start: int, length: int) -> Iterator[bytes]:
    if start < 0 or length < 0 or start + length > file.size():
        raise ValueError(f"{length} bytes from {start} do not lie within the file")
    for offset in range(0, length, _CHUNK_BYTES):
        yield file.read_at(min(_CHUNK_BYTES, length - offset), start + offset)


def _decompress_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk and not decompressor.eof:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
    yield decompressor.flush()


def open_range(
    file: pa.NativeFile, start: int, length: int, deflated: bool = False
) -> BinaryIO:
    """Open a lazy stream over `length` bytes from `start`, decompressing them if `deflated`."""
    chunks = _chunks(file, start, length)
    return io.BufferedReader(
        _ChunkReader(_decompress_chunks(chunks) if deflated else chunks)
    )
