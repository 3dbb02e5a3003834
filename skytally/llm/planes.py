"""Compress blocks of 32-bit ids as separate byte or bit planes.

The high bytes of token ids are far more predictable than the low bytes, and the highest are zero.
After transposing, each plane holds one byte or bit of every id and is entropy-coded separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard


@dataclass(frozen=True)
class PlaneCodec:
    """Zstandard codec for blocks of ``block_ids`` ids, in planes of ``plane_bits`` (1 or 8)."""

    block_ids: int = 1 << 18
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("planes have 1 or 8 bits, and a block at least one id")

    def pack(self, ids: np.ndarray) -> list[bytes]:
        """Encode one checksummed frame per plane, lowest first, omitting trailing zero planes."""
        compressor = zstandard.ZstdCompressor(level=self.level, write_checksum=True)
        frames = []
        for shift in range(0, int(ids.max()).bit_length(), self.plane_bits):
            plane = (ids >> shift).astype(np.uint8)
            if self.plane_bits == 1:
                plane = np.packbits(plane & 1, bitorder="little")
            frames.append(compressor.compress(plane.tobytes()))
        return frames

    def unpack(self, frames: Sequence[bytes], count: int) -> np.ndarray:
        """Decode a block of ``count`` ids as little-endian unsigned 32-bit integers."""
        ids = np.zeros(count, "<u4")
        for plane_index, frame in enumerate(frames):
            plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
            if self.plane_bits == 1:
                plane = np.unpackbits(plane, count=count, bitorder="little")
            ids |= plane.astype("<u4") << plane_index * self.plane_bits
        return ids
