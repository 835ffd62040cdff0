"""Wavelet matrix (SPIRE 2012): a sequence of ids stored as searchable bit planes.

Plane 0 holds the most significant bit of every id. Before each subsequent plane, the ids are stably
partitioned so that those with a zero in the previous plane come first. Equal ids therefore end up
contiguous, and tracing a position through the planes takes one rank or select operation per plane.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Number of ids reordered per chunk, small enough to keep their positions in the CPU cache.
_STRETCH = 2**15
_LOW_BITS = np.array([2**count - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A packed bit vector with a cumulative count of set bits before each 512-bit block."""

    blocks: np.ndarray
    length: int

    @classmethod
    def pack(cls, bits: np.ndarray) -> BitPlane:
        content = np.packbits(bits, bitorder="little").tobytes()
        return cls.from_bytes(content.ljust(cls.byte_size(len(bits)), b"\0"), len(bits))

    @classmethod
    def from_bytes(cls, content: bytes, length: int) -> BitPlane:
        return cls(np.frombuffer(content, "<u8").reshape(-1, _BLOCK_WORDS), length)

    @staticmethod
    def byte_size(length: int) -> int:
        return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8

    def unpack(self) -> np.ndarray:
        content = self.blocks.view(np.uint8)
        return np.unpackbits(content, count=self.length, bitorder="little").view(bool)

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield this plane's stable partition as (source chunk, positions in it, target slice)."""
        bits, offsets = self.unpack(), [0, self.zeros]
        for start in range(0, self.length, _STRETCH):
            chunk = slice(start, start + _STRETCH)
            for bit, mask in enumerate((~bits[chunk], bits[chunk])):
                [positions] = mask.nonzero()
                yield chunk, positions, slice(
                    offsets[bit], offsets[bit] + len(positions)
                )
                offsets[bit] += len(positions)

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        words = self.blocks.ravel()[positions // 64]
        return (words >> (positions % 64).astype(np.uint64) & 1).astype(bool)

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        ones_in_block = np.bitwise_count(self.blocks[block_indices] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before[block_indices] + ones_in_block
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        ones = self._ones_before
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        positions = (block_ranks.searchsorted(ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    @cached_property
    def _ones_before(self) -> np.ndarray:
        ones_in_block = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        return np.concatenate([[0], np.cumsum(ones_in_block)])


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids that supports random access, counting and search without decoding."""

    planes: list[BitPlane]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        next_ids = np.empty_like(ids)
        for shift in reversed(range(max_id.bit_length())):
            planes.append(
                BitPlane.pack(np.bitwise_and(ids, 1 << shift, out=next_ids) != 0)
            )
            for chunk, positions, target in planes[-1].moves():
                ids[chunk].take(positions, out=next_ids[target], mode="clip")
            ids, next_ids = next_ids, ids
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Decode the full sequence by undoing the reordering from the last plane to the first."""
        ids = np.zeros(len(self), np.min_scalar_type(2 ** len(self.planes) - 1))
        prev_ids = np.empty_like(ids)
        for shift, plane in enumerate(reversed(self.planes)):
            ids[plane.zeros :] |= 1 << shift
            for chunk, positions, target in plane.moves():
                prev_ids[chunk][positions] = ids[target]
            ids, prev_ids = prev_ids, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            ids = ids << 1 | bits
            positions = plane.rank(bits, positions) + bits * plane.zeros
        return ids

    def count(self, token_id: int) -> int:
        """Count the occurrences of an id."""
        return len(self._final_range(token_id))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        final_range = self._final_range(token_id)
        positions = np.arange(final_range.start, final_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _final_range(self, token_id: int) -> range:
        """Return the range of positions that an id occupies after the last reordering."""
        if token_id >> len(self.planes):
            return range(0)
        bounds = np.array([0, len(self)])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bit = token_id >> shift & 1
            bounds = plane.rank(bit, bounds) + bit * plane.zeros
        return range(*bounds)
