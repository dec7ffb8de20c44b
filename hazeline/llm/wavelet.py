"""Wavelet matrix storing one shard's token ids (Claude et al., "The wavelet matrix", 2015).

There is one bit plane per bit of an id, most significant first. Between planes the ids are stably partitioned, zero
bits first, so rank queries (counting bits) traverse the planes downward and select queries (locating bits) upward.

The serialized format is the id count and plane count (8 bytes each), then the planes, padded to whole 512-bit blocks,
then for each plane the number of set bits before each block (4 bytes each). All values are little-endian.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

_HEADER = "<QQ"
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Ids are reordered in chunks small enough for their index arrays to fit in the CPU cache.
_RUN = 1 << 15
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class WaveletMatrix:
    length: int
    planes: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        max_id = int(ids.max(initial=1))
        ids, depth = ids.astype(np.min_scalar_type(max_id)), max_id.bit_length()
        packed_bits = np.zeros(
            (depth, (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8), np.uint8
        )
        for level in range(depth):
            bits = ids & (1 << (depth - 1 - level)) != 0
            packed_bits[level, : (len(ids) + 7) // 8] = np.packbits(
                bits, bitorder="little"
            )
            # Only the remaining low bits need reordering, and halfway through they fit in a smaller dtype.
            low_bits = ids.astype(
                np.min_scalar_type((1 << depth - 1 - level) - 1), copy=False
            )
            ids = np.concatenate(
                [
                    low_bits[chunk].compress(mask[chunk])
                    for mask in (~bits, bits)
                    for chunk in _runs(len(ids))
                ]
            )
        planes = packed_bits.view("<u8").reshape(depth, -1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        (length, depth), header_size = struct.unpack_from(
            _HEADER, data
        ), struct.calcsize(_HEADER)
        planes = np.frombuffer(
            data, "<u8", depth * (length // _BLOCK_BITS + 1) * _BLOCK_WORDS, header_size
        )
        ones_before = np.frombuffer(data, "<u4", offset=header_size + planes.nbytes)
        return cls(
            length,
            planes.reshape(depth, -1, _BLOCK_WORDS),
            ones_before.reshape(depth, -1),
        )

    def to_bytes(self) -> bytes:
        return (
            struct.pack(_HEADER, self.length, len(self.planes))
            + self.planes.tobytes()
            + self.ones_before.tobytes()
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level in range(len(self.planes)):
            ones = self._rank(level, positions)
            bits = self._rank(level, positions + 1) - ones
            ids = 2 * ids + bits
            positions = np.where(bits, self._zeros(level) + ones, positions - ones)
        return ids

    def count(self, token_id: int) -> int:
        start, end = self._descend(token_id)
        return int(end - start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._descend(token_id))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = token_id >> shift & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each level's permutation; much faster than accessing every position."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bits = np.unpackbits(
                self.planes[level].view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            partitioned_ids = ids
            ids = np.empty_like(ids)
            offset = 0
            partitioned_ids[self._zeros(level) :] |= 1 << shift
            for mask in (~bits, bits):
                for chunk in _runs(self.length):
                    (positions,) = mask[chunk].nonzero()
                    ids[chunk][positions] = partitioned_ids[
                        offset : offset + len(positions)
                    ]
                    offset += len(positions)
        return ids

    def _descend(self, token_id: int) -> np.ndarray:
        """Return the half-open range that ``token_id`` occupies after the last level's reordering."""
        bounds = np.array(
            [0, self.length if 0 <= token_id < 1 << len(self.planes) else 0]
        )
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            ones = self._rank(level, bounds)
            bounds = (
                self._zeros(level) + ones if token_id >> shift & 1 else bounds - ones
            )
        return bounds

    def _zeros(self, level: int) -> int:
        return self.length - int(self._rank(level, np.array([self.length]))[0])

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        in_block_ranks = np.bitwise_count(self.planes[level, blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ones_before[level, blocks] + in_block_ranks

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self.ones_before[level].astype(np.int64)
        block_ranks = (
            block_ranks
            if bit
            else _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        )
        positions = _BLOCK_BITS * (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        )
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self._rank(level, positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions


def _runs(length: int) -> list[slice]:
    return [slice(start, start + _RUN) for start in range(0, length + 1, _RUN)]
