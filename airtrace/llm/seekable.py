"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table lists the frame sizes. It is stored in a trailing skippable frame, so any Zstandard
tool can decompress the whole file.
"""

import os
import struct
from typing import BinaryIO

import numpy as np
import zstandard

from airtrace.llm.arrays import lengths_to_offsets

# Magic numbers of the skippable frame and its footer, and the footer's checksum flag.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. No record spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._file.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self._pending.clear()


class SeekableReader:
    """Reads individual frames using the seek table. Raises an error if the file is corrupt."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = file.seek(0, os.SEEK_END)
        table_end = file_size - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, file_size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file doesn't end in a seek table")
        fields_per_entry = 3 if flags & _CHECKSUM_FLAG else 2
        table_start = table_end - 4 * fields_per_entry * n_frames
        entries = np.frombuffer(self._read(table_start, table_end), "<u4")
        self._bounds = lengths_to_offsets(entries[::fields_per_entry]).tolist()
        if self._bounds[-1] != table_start - struct.calcsize(_HEADER):
            raise ValueError("The seek table doesn't match the file's size")

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def frame(self, index: int) -> bytes:
        return self._decompressor.decompress(
            self._read(*self._bounds[index : index + 2])
        )

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise ValueError("The file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(end - start)
