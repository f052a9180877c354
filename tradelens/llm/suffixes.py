"""Suffix arrays by induced sorting, and permuted common prefixes, on whole arrays.

A suffix is smaller or larger than the next one. The leftmost of each run of smaller
suffixes are sorted first; every other suffix then finds its place from its right
neighbour's, one pass up the first bytes and one pass down. The passes go bucket by bucket
(a bucket holds the suffixes with one first byte), so each step works on arrays.
"""

from __future__ import annotations

import numpy as np


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is not."""
    n = len(text)
    step = np.zeros(n, dtype=np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1] = -1
    decided = np.where(step != 0, np.arange(n), n - 1)  # equal bytes follow the next change
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    first = text[leftmost]
    seeds = {int(c): leftmost[first == c] for c in np.unique(first)}
    symbols = np.unique(text)
    larger: dict[int, list[np.ndarray]] = {int(c): [] for c in symbols}
    larger[int(text[-1])].append(np.array([len(text) - 1]))

    def spread(wave: np.ndarray, own: int, into: dict[int, list[np.ndarray]], wanted: bool) -> np.ndarray:
        """Hand the left neighbours of the wanted type to their buckets; return those of this bucket."""
        before = wave[wave > 0] - 1
        before = before[smaller[before] == wanted]
        keys = text[before]
        order = np.argsort(keys, kind="stable")
        keys, before = keys[order], before[order]
        cuts = np.flatnonzero(np.diff(keys)) + 1
        same = before[:0]
        for part, key in zip(np.split(before, cuts), keys[np.r_[0, cuts]] if len(keys) else [], strict=False):
            if int(key) == own:
                same = part
            else:
                into[int(key)].append(part)
        return same

    up: dict[int, np.ndarray] = {}
    for c in map(int, symbols):
        waves, wave = [], np.concatenate([*larger[c], leftmost[:0]])
        while len(wave):
            waves.append(wave)
            wave = spread(wave, c, larger, False)
        up[c] = np.concatenate([*waves, leftmost[:0]])
        if c in seeds:
            spread(seeds[c], c, larger, False)

    down: dict[int, list[np.ndarray]] = {int(c): [] for c in symbols}
    ordered = []
    for c in map(int, symbols[::-1]):  # from the largest suffix to the smallest
        waves, wave = [], np.concatenate([*down[c], leftmost[:0]])
        while len(wave):
            waves.append(wave)
            wave = spread(wave, c, down, True)
        ordered += [*waves, up[c][::-1]]
        spread(up[c][::-1], c, down, True)
    return np.concatenate(ordered)[::-1]


def _order_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the shortened text, by ranks of doubled length."""
    rank, width = names.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), dtype=np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 2) + following
        order = np.argsort(key, kind="stable")
        fresh = np.empty_like(rank)
        fresh[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        if fresh[order[-1]] == len(rank) - 1 or width * 2 >= len(rank):
            return order
        rank, width = fresh, width * 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a byte array in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        order = _induce(text, smaller, leftmost)
        place = np.full(len(text), -1, dtype=np.int64)
        place[leftmost] = np.arange(len(leftmost))
        ranked = place[order]
        ranked = ranked[ranked >= 0]  # leftmost suffixes by the pieces up to the next one
        ends = np.append(leftmost[1:] + 1, len(text))
        length = ends - leftmost
        a, b = ranked[:-1], ranked[1:]
        same = (length[a] == length[b]) & (a != len(leftmost) - 1) & (b != len(leftmost) - 1)
        at, offset = np.flatnonzero(same), 0
        while len(at):
            at = at[offset < length[a[at]]]
            differ = text[leftmost[a[at]] + offset] != text[leftmost[b[at]] + offset]
            same[at[differ]] = False
            at, offset = at[~differ], offset + 1
        names = np.empty(len(leftmost), dtype=np.int64)
        names[ranked] = np.cumsum(np.r_[0, ~same])
        leftmost = leftmost[_order_names(names)]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, breaks: np.ndarray, most: int) -> np.ndarray:
    """For each position, the common prefix of its suffix with the one before it in order,
    counted up to ``most``.

    Where a position and its partner follow equal bytes, the value is one less than the
    position before has; only the others are compared. ``breaks`` are positions always compared.
    """
    n = len(text)
    partner = np.full(n, -1, dtype=np.int64)
    partner[order[1:]] = order[:-1]
    compared = np.ones(n, dtype=bool)
    inner = np.flatnonzero(partner[1:] > 0) + 1
    compared[inner] = text[inner - 1] != text[partner[inner] - 1]
    compared[breaks] = True
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[: n + 1].view(np.uint8), shape=(n + 1, 8), strides=(1, 1))
    at = np.flatnonzero(compared & (partner >= 0))
    length = np.zeros(n, dtype=np.int64)
    while len(at):
        x, y = at + length[at], partner[at] + length[at]
        room = np.minimum(n - np.maximum(x, y), 8)
        equal = words[np.minimum(x, n)] == words[np.minimum(y, n)]
        run = np.minimum(np.where(equal.all(axis=1), 8, np.argmin(equal, axis=1)), room)
        length[at] += run
        at = at[(run == 8) & (length[at] < most)]
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return np.maximum(length[last] - (np.arange(n) - last), 0)
