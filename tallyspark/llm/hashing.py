"""Hashes of words and of all word windows of a text.

A window is a polynomial in the hashes of its words; with prefix sums each one
costs a subtraction and a multiplication.  Arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 20
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 14), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word in ``data``, UTF-8 bytes that end in white space."""
    blank = np.concatenate(([True], _BLANK[data]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words; empty for shorter texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = []
    for at in range(0, n, _CHUNK):
        part = hashes[at : min(at + _CHUNK, n) + size - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _power_table(_BASE, len(part))[: len(part)], out=sums[1:])
        windows = len(part) - size + 1
        out.append(mix((sums[size:] - sums[:windows]) * _power_table(_INVERSE, windows)[:windows]))
    return out[0] if len(out) == 1 else np.concatenate(out)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
