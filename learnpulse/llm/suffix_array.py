"""Suffix arrays by induced sorting, on whole arrays at a time.

Buckets of the array are filled in the order of their first byte. All entries
that one bucket induces are placed together, so the work per byte is a few
array operations.
"""

from __future__ import annotations

import numpy as np


def _stable(keys: np.ndarray) -> np.ndarray:
    return np.argsort(keys, kind="stable")


class _Induction:
    """One text's suffix types and buckets."""

    def __init__(self, text: np.ndarray):
        self.text = text
        n = len(text)
        step = np.sign(text[1:].astype(np.int16) - text[:-1])
        changes = np.flatnonzero(step)
        following = np.searchsorted(changes, np.arange(n - 1))
        self.small = np.zeros(n, bool)  # smaller than the next suffix; the end of the text is smallest
        known = following < len(changes)
        self.small[:-1][known] = step[changes[following[known]]] > 0
        self.leftmost = np.flatnonzero(self.small[1:] & ~self.small[:-1]) + 1
        self.sizes = np.bincount(text, minlength=256)
        self.ends = np.cumsum(self.sizes)

    def _spread(self, out: np.ndarray, heads: np.ndarray, found: np.ndarray, sign: int) -> None:
        """Append suffixes, in order, to the buckets of their first bytes."""
        keys = self.text[found]
        order = _stable(keys)
        sizes = np.bincount(keys, minlength=256)
        number = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[heads[keys[order]] + sign * number] = found[order]
        heads += sign * sizes

    def sort(self, leftmost: np.ndarray) -> np.ndarray:
        """All suffixes, induced from the leftmost smaller ones in the order given."""
        text, small, out = self.text, self.small, np.full(len(self.text), -1)
        heads, tails = self.ends - self.sizes, self.ends - 1
        seeds = np.split(leftmost[_stable(text[leftmost])], np.cumsum(np.bincount(text[leftmost], minlength=256))[:-1])

        larger = heads.copy()
        last = len(text) - 1
        if not small[last]:  # the empty suffix comes first and induces the last one
            self._spread(out, larger, np.array([last]), 1)
        used = np.flatnonzero(self.sizes)
        for c in used:
            done = heads[c]
            while done < larger[c]:
                batch, done = out[done : larger[c]] - 1, larger[c]
                batch = batch[batch >= 0]
                self._spread(out, larger, batch[~small[batch]], 1)
            self._spread(out, larger, seeds[c] - 1, 1)

        smaller = tails.copy()
        for c in used[::-1]:
            done = tails[c]
            while done > smaller[c]:
                batch, done = out[smaller[c] + 1 : done + 1][::-1] - 1, smaller[c]
                batch = batch[batch >= 0]
                self._spread(out, smaller, batch[small[batch]], -1)
            batch = out[heads[c] : larger[c]][::-1] - 1
            batch = batch[batch >= 0]
            self._spread(out, smaller, batch[small[batch]], -1)
        return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a byte array, sorted by their first ``depth`` bytes.

    Leftmost smaller substrings are sorted by a first induction and named, the
    string of names is sorted by doubling, and a second induction sorts the
    rest. Suffixes that agree in ``depth`` bytes are neighbours in any order.
    """
    induction = _Induction(text)
    starts = induction.leftmost
    if len(starts):
        order = induction.sort(starts)
        is_start = np.zeros(len(text), bool)
        is_start[starts] = True
        order = order[is_start[order]]
        number = np.zeros(len(text), np.int64)
        number[starts] = np.arange(len(starts))
        sizes = np.append(np.diff(starts) + 1, len(text) - starts[-1])
        names = np.empty(len(starts), np.int64)
        names[number[order]] = np.cumsum(_differs(text, order, sizes[number[order]]))
        covered = 1  # each further name stands for two bytes at least
        span = 1
        while covered < depth and names.max() < len(names):
            following = np.zeros(len(names), np.int64)
            following[:-span] = names[span:]
            _, names = np.unique(names * (len(names) + 1) + following, return_inverse=True)
            names += 1
            span *= 2
            covered = 2 * span
            if span >= len(names):
                break
        starts = starts[_stable(names)]
    return induction.sort(starts)


def _differs(text: np.ndarray, order: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which substrings (start and size) differ from the one before them."""
    new = np.ones(len(order), bool)
    same = np.flatnonzero(sizes[1:] == sizes[:-1]) + 1
    at = 0
    while len(same):
        live = sizes[same] > at
        new[same[~live]] = False
        same = same[live]
        same = same[text[order[same] + at] == text[order[same - 1] + at]]
        at += 1
    return new


def common_prefixes(text: np.ndarray, order: np.ndarray, resets: np.ndarray, most: int) -> np.ndarray:
    """For each position, the length it shares with the suffix before it in ``order``.

    Lengths are found in text order: where the neighbour moves along by one byte
    after an equal one, they share one byte less than before. Only elsewhere, and
    at ``resets``, are bytes compared, ``most`` at most; results are exact up to
    ``most`` less the distance to the last such place.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] != before[:-1] + 1) | (before[1:] < 1) | (text[:-1] != text[before[1:] - 1])
    fresh[resets] = True
    places = np.flatnonzero(fresh)
    lengths = np.zeros(len(places), np.int64)
    live = np.flatnonzero(before[places] >= 0)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.zeros(n + 1, np.uint64)
    for k in range(8):
        eight |= padded[k : k + n + 1].astype(np.uint64) << np.uint64(8 * k)
    for at in range(0, most, 8):
        a, b = places[live] + at, before[places[live]] + at
        inside = np.maximum(a, b) < n
        live, a, b = live[inside], a[inside], b[inside]
        unlike = eight[a] ^ eight[b]
        lowest = unlike & (~unlike + np.uint64(1))
        equal = np.where(unlike == 0, 8, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64) // 8)
        lengths[live] += np.minimum(equal, n - np.maximum(a, b))
        live = live[unlike == 0]
    last = np.cumsum(fresh) - 1
    return np.maximum(lengths[last] - (np.arange(n) - places[last]), 0)
