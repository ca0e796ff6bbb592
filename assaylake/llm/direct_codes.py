"""Directly addressable codes: a compressed integer file format with random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes" (2013).
Each integer is replaced by its frequency rank, which is split into one-byte chunks. Level 0 stores
the least significant chunks, level 1 the second chunks of codes that have one, and so on. A bitmap
per level flags the codes that continue. The number of set bits before a chunk, which a rank
directory provides in constant time, is the index of its continuation in the next level.

File layout (little-endian):

    header      "DAC1", then the symbol count and the chunk count of each of 4 levels (uint32)
    symbols     uint32, most frequent first
    each level  chunks (uint8); for all but the last level, the bitmap (LSB first) and the rank
                directory (uint32: the number of set bits before each 512-bit block)
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MAGIC = b"DAC1"
_LEVELS = 4
_HEADER = f"<4sI{_LEVELS}I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_RANK_BITS = 512
_RANK_BYTES = _RANK_BITS // 8


def encode(values: np.ndarray) -> bytes:
    """Encode a sequence of unsigned 32-bit integers in the DAC file format."""
    symbols, codes = _rank_by_frequency(values)
    sections = [symbols.astype("<u4")]
    sizes = [0] * _LEVELS
    for level in range(_LEVELS):
        sizes[level] = len(codes)
        sections.append(codes.astype(np.uint8))
        has_next_chunk = codes > 0xFF
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        popcounts = np.bitwise_count(bitmap)
        sections += [
            bitmap,
            (np.cumsum(popcounts) - popcounts)[::_RANK_BYTES].astype("<u4"),
        ]
        codes = codes[has_next_chunk] >> 8
    return b"".join([struct.pack(_HEADER, _MAGIC, len(symbols), *sizes), *sections])


def _rank_by_frequency(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values, pa.uint32()).dictionary_encode()
    symbols = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    order = np.lexsort((symbols, -np.bincount(indices)))
    return symbols[order], np.argsort(order).astype(np.uint32)[indices]


@dataclass(frozen=True)
class _Level:
    """A level's chunk count and the file offsets of its sections."""

    size: int
    chunks: int

    @property
    def bitmap(self) -> int:
        return self.chunks + self.size

    @property
    def directory(self) -> int:
        return self.bitmap + (self.size + 7) // 8

    @property
    def end(self) -> int:
        return self.directory + 4 * ((self.size + _RANK_BITS - 1) // _RANK_BITS)


class DirectCodesReader:
    """A random-access reader that fetches only the required bytes from an open DAC file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self._symbols, *sizes = struct.unpack(
            _HEADER, file.read_at(_HEADER_BYTES, 0)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a file of directly addressable codes.")
        self._levels = [_Level(sizes[0], _HEADER_BYTES + 4 * self._symbols)]
        for size in filter(None, sizes[1:]):
            self._levels.append(_Level(size, self._levels[-1].end))

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, position: int) -> int:
        """Return the integer at `position`, reading at most 69 bytes per level."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        code = 0
        for depth, level in enumerate(self._levels):
            code |= self._number(level.chunks + position, 1) << 8 * depth
            if level is self._levels[-1]:
                break
            block, bit = divmod(position, _RANK_BITS)
            bitmap = self._number(level.bitmap + block * _RANK_BYTES, bit // 8 + 1)
            if not bitmap >> bit & 1:
                break
            position = (
                self._number(level.directory + 4 * block, 4)
                + (bitmap % 2**bit).bit_count()
            )
        return self._number(_HEADER_BYTES + 4 * code, 4)

    def decode(self) -> np.ndarray:
        """Decode all integers in their original order."""
        codes = None
        for level in reversed(self._levels):
            chunks = self._array(level.chunks, level.bitmap).astype(np.uint32)
            if codes is not None:
                bitmap = self._array(level.bitmap, level.directory)
                has_next_chunk = np.unpackbits(
                    bitmap, count=level.size, bitorder="little"
                ).view(bool)
                chunks[np.flatnonzero(has_next_chunk)] |= codes << 8
            codes = chunks
        return self._array(_HEADER_BYTES, self._levels[0].chunks).view("<u4")[codes]

    def _number(self, start: int, length: int) -> int:
        return int.from_bytes(self._file.read_at(length, start), "little")

    def _array(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(end - start, start), np.uint8)
