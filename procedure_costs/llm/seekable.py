"""Reader and writer for the Zstandard seekable format.

A file contains independent frames followed by a seek table of their sizes and checksums, and
any Zstandard tool can decompress it in full. The last seek table entry refers to a skippable
frame of application metadata, which other readers ignore.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and descriptor flag defined by the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class CorruptFileError(ValueError):
    """Raised when a file's seek table or one of its frames fails an integrity check."""


class SeekableWriter:
    """Writes frames to a stream incrementally, keeping only the seek table in memory."""

    def __init__(self, stream: BinaryIO, level: int = 1):
        self._stream, self._table = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level)

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        self._write(
            _build_skippable_frame(
                _METADATA_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._table) // _ENTRY_BYTES, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._table) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class SeekableReader:
    """Loads the seek table from the end of a file, then reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER_BYTES
        num_entries, descriptor, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, _FOOTER_BYTES)
        )
        if (descriptor, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or not num_entries:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        table_offset = footer_offset - num_entries * _ENTRY_BYTES
        self._table = (
            np.frombuffer(self._read(table_offset, num_entries * _ENTRY_BYTES), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        self._offsets = [0, *np.cumsum(self._table[:, 0]).tolist()]
        if self._offsets[-1] + _HEADER_BYTES != table_offset:
            raise CorruptFileError(
                "The seek table does not add up to the size of the file"
            )

    @property
    def sizes(self) -> np.ndarray:
        """The decompressed size of each frame."""
        return self._table[:-1, 1]

    def notes(self) -> bytes:
        return self._decompress(self._offsets[-2] + _HEADER_BYTES, self._offsets[-1])

    def frame(self, index: int) -> bytes:
        content = self._decompress(self._offsets[index], self._offsets[index + 1])
        if [len(content), _checksum(content)] != self._table[index, 1:].tolist():
            raise CorruptFileError(f"Frame {index} does not match its checksum")
        return content

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._read(start, end - start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"The frame at byte {start} cannot be decompressed"
            ) from error

    def _read(self, start: int, num_bytes: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is too short for its seek table")
        self._stream.seek(start)
        return self._stream.read(num_bytes)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
