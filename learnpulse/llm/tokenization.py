"""Exact tokenization of whole texts at word speed.

Both vocabularies used here never join characters across white space, so a text
is cut into words and each distinct word is encoded once per worker. The
results equal those of the libraries on the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np

#: Distinct words remembered by one worker; the memory is emptied when full.
REMEMBERED_WORDS = 1_000_000
#: Bytes of new words given to a library at once.
BATCH_BYTES = 1 << 20


def byte_batches(words: Iterable[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """``words`` in lists of about ``most`` bytes; a longer word stands alone."""
    batch, size = [], 0
    for word in words:
        if batch and size + len(word) > most:
            yield batch
            batch, size = [], 0
        batch.append(word)
        size += len(word)
    if batch:
        yield batch


class WordIds:
    """Token ids of whole texts by a ``tokenizers`` file that drops white space.

    Ids are little-endian unsigned 32-bit bytes. Special strings inside a text
    are handled as the library does by default; none are added.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
            # Words of the text in hand may have been forgotten; the caller looks again.
            return
        # A letter or digit and the stop after it are separate words to the tokenizer, which first
        # lowers and composes them. Some letters become a letter and a mark, which the stop joins.
        stopped = {w for w in words if w[-1] in ".," and normalize("NFC", w.lower())[:-1].isalnum()}
        plain = (words - stopped) | {w[:-1] for w in stopped} | {w[-1] for w in stopped}
        for batch in byte_batches(plain.difference(self.known)):
            for word, code in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False), strict=True):
                self.known[word] = np.array(code.ids, "<u4").tobytes()
        for word in stopped:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]

    def encode(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            text = text.lower()  # the tokenizer's own first step, the same for these letters
        except UnicodeEncodeError:
            pass
        words = text.replace("\n", " ").split(" ")
        while new := set(words).difference(self.known):
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


#: A space that surely starts a new word: no space or its visible stand-in before it.
WORD_START = re.compile("(?<=[^ ▁]) ")


class PieceCounts:
    """Token counts of whole texts by a ``sentencepiece`` model.

    The model marks a word's start by its space and has no piece that holds a
    space after another character, nor one with a line break.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError(f"{path} joins words, so texts cannot be cut at spaces")
        self.known: dict[str, int] = {}

    @staticmethod
    def cut(text: str) -> tuple[list[str], int]:
        """The words of a text, and the tokens that cutting it has added."""
        if "  " in text or " \n" in text or "▁" in text or text[0] in " \n":
            return WORD_START.split(text), 0
        # Each line break starts a word here, which costs one space token each.
        return text.replace("\n", " \n").split(" "), text.count("\n")

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, learning all new words together."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        self.known[""] = 1  # the lone space at a text's end
        cuts = [self.cut(t) if t else ([], 0) for t in texts]
        new = set().union(*(words for words, _ in cuts)).difference(self.known)
        for batch in byte_batches(new):
            for word, ids in zip(batch, self.model.encode(batch, num_threads=1), strict=True):
                self.known[word] = len(ids)
        return [sum(map(self.known.__getitem__, words)) - added for words, added in cuts]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """This worker's ``WordIds`` of ``path``, kept from task to task."""
    return WordIds(path)


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    """This worker's ``PieceCounts`` of ``path``, kept from task to task."""
    return PieceCounts(path)
