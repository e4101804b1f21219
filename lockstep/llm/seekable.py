"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self.size = 0

    def write(self, content: bytes) -> int:
        """Append ``content`` as one compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        self.size += len(frame)
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    def __init__(self, stream: BinaryIO):
        self._stream = stream
        stream.seek(-_FOOTER.size, 2)
        num_frames, descriptor, magic = _FOOTER.unpack(stream.read(_FOOTER.size))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_size = _ENTRY.size + 4 * bool(descriptor & _CHECKSUM_FLAG)
        stream.seek(-_FOOTER.size - num_frames * entry_size, 2)
        table = stream.read(num_frames * entry_size)
        self._starts = [
            0,
            *accumulate(
                _ENTRY.unpack_from(table, offset)[0]
                for offset in range(0, len(table), entry_size)
            ),
        ]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, frame_index: int) -> bytes:
        """Read and decompress a single frame without fetching any others."""
        self._stream.seek(self._starts[frame_index])
        return zstandard.decompress(
            self._stream.read(self._starts[frame_index + 1] - self._starts[frame_index])
        )
