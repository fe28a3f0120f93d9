"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table.

The seek table is a skippable frame, so any Zstandard tool can read the file as a regular stream.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The format's magic numbers and layouts, all little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")  # magic, payload size
_ENTRY = struct.Struct("<II")  # compressed size, decompressed size
_FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic


class SeekableWriter:
    def __init__(self, file: BinaryIO, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Append a frame and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(_TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Loads the seek table once, then reads individual frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_FOOTER.size, 2)
        n_frames, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a plain seek table")
        file.seek(-_FOOTER.size - n_frames * _ENTRY.size, 2)
        sizes = (
            size for size, _ in _ENTRY.iter_unpack(file.read(n_frames * _ENTRY.size))
        )
        self._offsets = list(accumulate(sizes, initial=0))

    def frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        self._file.seek(start)
        return zstandard.decompress(self._file.read(end - start))
