"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level, and its key is inserted once for every level up to that one.
A lookup probes successive levels until the first miss. False positives can overestimate a level,
with a probability that decays geometrically with the error, but levels are never underestimated.
"""

import math

import numpy as np

from rainmorrow.llm.kernels import GOLDEN_RATIO, mix64

HASHES = 5


def level_lower_bounds(base: float) -> np.ndarray:
    """Return the minimum count of each level: 0, 1, then increasing by a factor of ``base``."""
    lower_bounds = [0, 1]
    while lower_bounds[-1] * base < 2**62:
        lower_bounds.append(math.ceil(lower_bounds[-1] * base))
    return np.array(lower_bounds)


def build_filter(keys: np.ndarray, levels: np.ndarray, bits_per_entry: float) -> bytes:
    """Build a Bloom filter sized to its entry count, keeping the false positive rate constant."""
    bits = np.zeros(64 * (int(levels.sum() * bits_per_entry) // 64 + 1), dtype=bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        bits[_bit_positions(keys, level, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def read_levels(bloom: bytes, keys: np.ndarray, max_level: int) -> np.ndarray:
    """Return the level of each key, or 0 if the key is absent."""
    bitmap = np.frombuffer(bloom, np.uint8)
    levels = np.zeros(len(keys), dtype=np.int64)
    active = np.arange(len(keys) if bloom else 0)
    for level in range(1, max_level + 1):
        if not len(active):
            break
        bits = _bit_positions(keys[active], level, 8 * len(bitmap))
        active = active[
            (bitmap.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1).all(axis=0)
        ]
        levels[active] = level
    return levels


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    """Compute ``HASHES`` rows of bit positions using double hashing."""
    hashes = mix64(keys.view(np.uint64) * GOLDEN_RATIO + np.uint64(level))
    positions = np.arange(HASHES, dtype=np.uint64)[:, None] * (hashes << 32)
    positions += hashes
    positions >>= 32
    positions *= np.uint64(num_bits)
    positions >>= 32
    return positions.view(np.int64)
