"""A minimal perfect hash function that maps n known keys one-to-one onto the indices 0 to n - 1.

Keys are hashed into a bit array, and each key that does not collide sets its bit. Colliding keys
are rehashed into the next, smaller level. A key's index is the number of set bits before its own
(Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", SEA 2017). This
takes just over three bits per key and fewer than two probes per lookup on average.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillbook.llm import arrays

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """The concatenated per-level bit arrays and their offsets. Keys are pairs of 64-bit words."""

    bits: np.ndarray
    level_bounds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys. The result is independent of key order."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash function must be distinct")
            size = max(64, _BITS_PER_KEY * len(keys))
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        offsets = arrays.sizes_to_offsets([len(level) for level in levels])
        return cls(np.concatenate([np.zeros(0, bool), *levels]), offsets)

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        num_offsets = int.from_bytes(data[:8], "little")
        offsets = np.frombuffer(data, "<i8", num_offsets, offset=8)
        packed_bits = np.frombuffer(data, np.uint8, offset=8 + offsets.nbytes)
        return cls(np.unpackbits(packed_bits)[: offsets[-1]].astype(bool), offsets)

    def to_bytes(self) -> bytes:
        """Serialize the offset count and offsets as little-endian int64, then the packed bits."""
        header = np.array([len(self.level_bounds), *self.level_bounds], "<i8")
        return header.tobytes() + np.packbits(self.bits).tobytes()

    def numbers_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_bounds.tolist())):
            if not len(pending):
                break
            positions = start + _places(keys[pending], level, end - start)
            is_hit = self.bits[positions]
            indices[pending[is_hit]] = self._bits_before[positions[is_hit]]
            pending = pending[~is_hit]
        return indices

    @cached_property
    def _bits_before(self) -> np.ndarray:
        return arrays.sizes_to_offsets(self.bits).astype(np.int32)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = arrays.splitmix64_mix(
        keys[:, 0] ^ arrays.splitmix64_mix(keys[:, 1] + np.uint64(level))
    )
    return (hashes % np.uint64(size)).astype(np.int64)
