"""Hashes of the words of many texts at once, on numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int, base: int) -> np.ndarray:
    """``base`` to the power 0, 1, 2, ... modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = max(count, 1 << 16)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A random but fixed 64-bit value for each byte."""
    return _BYTE_VALUES[data]


class RangeHashes:
    """Hashes of any stretch of a sequence of 64-bit values, from the prefix sums of a polynomial."""

    def __init__(self, values: np.ndarray, salt: int = 0):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        values = mix(values + np.uint64(salt)) if salt else values
        np.cumsum(values * powers(len(values), _BASE), out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(len(self.sums), _BASE_INVERSE)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; a missing text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, start byte and end byte of every word of every text."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    begins[bounds] = inside[bounds]
    starts = np.flatnonzero(begins)
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:]
    ends_here[bounds - 1] = inside[bounds - 1]
    ends = np.flatnonzero(ends_here) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data), _BASE), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(len(data) + 1, _BASE_INVERSE)[starts])
    return hashes, np.searchsorted(offsets, starts, side="right") - 1, starts, ends
