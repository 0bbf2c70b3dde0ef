"""A minimal perfect hash function over 128-bit keys, using about five bits per key.

It is built in levels (BBHash; Limasset et al., 2017). Each level hashes the remaining keys into a bit array. Keys with
no collision set their bit, and the rest move to the next level. A key's index is the number of set bits before its bit.
"""

from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import mix, lengths_to_offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n keys it was built from to indices 0 to n - 1. Keys are rows of an array with two 64-bit columns."""

    level_bits: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        keys = np.unique(keys, axis=0)
        while len(keys):
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(bits))[:-1].astype("<u4")
        return cls(np.array([len(level) for level in levels], "<i8"), bits, ranks)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. Unknown keys get -1 or another key's index, so also check a fingerprint."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (bit_offset, size) in enumerate(
            zip(lengths_to_offsets(self.level_bits), self.level_bits)
        ):
            word, bit = np.divmod(
                bit_offset + _bit_positions(keys[pending], level, size), 64
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            indices[pending[is_set]] = (
                self.ranks[word[is_set]] + np.bitwise_count(prefix_bits[is_set]) - 1
            )
            pending = pending[~is_set]
        return indices


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)
