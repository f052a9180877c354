"""Hashed word shingles of whole texts, computed on byte arrays.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A to Z are lower-cased first, other letters stay as they are.
"""

from __future__ import annotations

import numpy as np

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept and doubled as longer texts come."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) < n:
        size = 1 << max(16, (n - 1).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        kept = _POWERS[base] = np.multiply.accumulate(steps)
    return kept[:n]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    word = ~_IS_SPACE[data]
    edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words. A text with fewer
    words is one shingle of all of them; NULL or a text without words gives none."""
    words = word_hashes(text) if text else np.empty(0, dtype=np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    hashes = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        hashes = mix(hashes * np.uint64(0x2545F4914F6CDD1D) + words[k : k + n])
    return np.unique(hashes)
