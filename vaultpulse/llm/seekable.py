"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

Any Zstandard tool can decompress the whole file, ignoring the seek table and other skippable frames.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from vaultpulse.llm.arrays import lengths_to_offsets

# Magic numbers, and struct layouts for the skippable frame header, seek table entry and seek table footer.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_CHECKSUM_FLAG = 0x80


class CorruptFileError(ValueError):
    """Raised when a file is truncated, has the wrong format or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class SeekableWriter:
    def __init__(self, file: BinaryIO, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def add_frame(self, data: bytes) -> None:
        self._add(self._compressor.compress(data), data)

    def add_note(self, data: bytes) -> None:
        """Write a skippable frame with its own checksum. It is excluded from the decompressed content."""
        self._add(
            struct.pack(f"{_HEADER}I", _NOTE_MAGIC, len(data) + 4, _checksum(data))
            + data,
            b"",
        )

    def finish(self) -> None:
        n_frames = len(self._entries) // struct.calcsize(_ENTRY)
        seek_table = self._entries + struct.pack(
            _FOOTER, n_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER, _TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _add(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Loads the seek table eagerly and reads frames on demand. `sizes` holds the decompressed frame sizes."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table_size = n_frames * struct.calcsize(_ENTRY)
        entries = (
            np.frombuffer(self._read(footer_offset - table_size, table_size), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        self._offsets = lengths_to_offsets(entries[:, 0]).tolist()
        self.sizes = entries[:, 1]
        self._checksums = entries[:, 2]

    def frame(self, index: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._stored(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        return self._checked(index, content, self._checksums[index])

    def note(self, index: int) -> bytes:
        frame = self._stored(index)
        *_, checksum = struct.unpack_from(f"{_HEADER}I", frame)
        return self._checked(index, frame[struct.calcsize(f"{_HEADER}I") :], checksum)

    @staticmethod
    def _checked(index: int, content: bytes, checksum: int) -> bytes:
        if _checksum(content) != checksum:
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def _stored(self, index: int) -> bytes:
        return self._read(
            self._offsets[index], self._offsets[index + 1] - self._offsets[index]
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short")
        self._file.seek(offset)
        return self._file.read(size)
