"""Stable hashes of words and runs of words, computed on whole arrays."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np

#: Words whose hashes one worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 100_000
#: Characters of text whose words are handled as one array.
SLICE_CHARS = 1 << 21

_words = re.compile(r"[^\W_]+").findall


class WordHashes(dict):
    """64-bit hashes of words, the same in every process."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """This worker's hashes, kept from task to task."""
    return WordHashes()


def slices(texts: Iterable[str], most: int = SLICE_CHARS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lower-case words of all texts as arrays of bounded size.

    Yields the number of the first text, the hashes of the words of the texts
    in the slice one after another, and where each text starts in them, with
    the end as a last entry. A text is never split.
    """
    known = word_hashes()
    first, size, parts = 0, 0, []
    for i, text in enumerate(texts):
        if parts and size + len(text) > most:
            yield first, np.concatenate(parts), np.cumsum([0, *map(len, parts)])
            first, size, parts = i, 0, []
        words = _words(text.lower())
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        size += len(text)
    if parts:
        yield first, np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` neighbouring entries of ``words``."""
    if len(words) < n:
        return words[:0]
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - n + 1 + k]
    return mix(out)
