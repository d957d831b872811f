"""Which tokens of two tokenizers stand for the same bytes.

The ends of both tokenizations of a text are merged. Where both have an end, a
group of tokens is complete, and its tokens are linked with each other. How many
documents hold a pair of ids linked tells which ids correspond.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.storage import stored
from learnpulse.llm.tokenization import byte_batches

#: Ends that one piece of a merge takes.
WORK = 256
#: Links of a group from which on equal ids are counted before they are linked.
LARGE_GROUP = 4_096
#: Characters of text that are aligned together.
BLOCK_CHARS = 1 << 21
#: Distinct words whose tokens one worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 200_000
#: Bits of a token id of the second tokenizer within a pair of ids.
ID_BITS = 24

#: Places where both tokenizers cut whatever stands around them: before a word's space, or its line break.
WORD_START = re.compile(r"(?<=[^ ▁])(?= \S)|(?<=[\s\S])(?=\n\S)")
#: White space other than spaces and line breaks.
OTHER_SPACE = re.compile(r"[^\S \n]")


def _words(text: str) -> list[str]:
    """Parts of a text that begins with a space, each with the space or line break before it."""
    if any(c in text for c in ("  ", "\n ", "\n\n", "▁", "\0")) or OTHER_SPACE.search(text):
        return WORD_START.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]


class WordTokens:
    """Token ids of whole texts by a byte-level file (A) and a ``sentencepiece`` model (B).

    Both read a text with a space before it, and neither joins characters across
    the start of a word, so a distinct word is encoded once.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in names):
            raise ValueError(f"{pieces} joins words, so texts cannot be cut at spaces")
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.b_bytes = [
            bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in names
        ]
        # A character of a byte-level entry stands for one byte.
        self.a_sizes = np.zeros(self.a.get_vocab_size(), np.int64)
        for name, i in self.a.get_vocab().items():
            self.a_sizes[i] = len(name)
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        self.space = self.b.piece_to_id("▁")
        self.known: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        """Numbers of words, whose ids stand one after another, and which words keep their bytes."""
        self.known.clear()
        self.ids = [np.empty(0, np.int32)] * 2
        self.counts = [np.empty(0, np.int64)] * 2
        self.whole = np.empty(0, bool)

    def _pieces(self, batch: list[str]) -> list[list[int]]:
        """B's ids of words. It puts a space before each, which a word after a line break does not have."""
        found = self.b.encode([w.removeprefix(" ") for w in batch], num_threads=1)
        return [[self.space] if w == " " else ids[w[0] == "\n" :] for w, ids in zip(batch, found, strict=True)]

    def _learn(self, words: set[str]) -> None:
        new = []
        for batch in byte_batches(words):
            codes = self.a.encode_batch_fast(batch, add_special_tokens=False)
            found = [code.ids for code in codes], self._pieces(batch)
            counts = [np.fromiter(map(len, ids), np.int64, len(batch)) for ids in found]
            flat = [np.fromiter(chain.from_iterable(ids), np.int32, n.sum()) for ids, n in zip(found, counts, strict=True)]
            data = [w.encode() for w in batch]
            whole = np.add.reduceat(self.a_sizes[flat[0]], np.cumsum(counts[0]) - counts[0]) == list(map(len, data))
            if b"".join([self.b_bytes[i] for i in flat[1].tolist()]) != b"".join(data):
                whole &= [b"".join([self.b_bytes[i] for i in ids]) == d for ids, d in zip(found[1], data, strict=True)]
            self.known.update(zip(batch, range(len(self.known), len(self.known) + len(batch)), strict=True))
            new.append((*flat, *counts, whole))
        if new:
            new = [(*self.ids, *self.counts, self.whole), *new]
            ids_a, ids_b, counts_a, counts_b, self.whole = map(np.concatenate, zip(*new, strict=True))
            self.ids, self.counts = [ids_a, ids_b], [counts_a, counts_b]

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts by A and by B, each with the number of tokens of every text.

        An empty text has none, nor has one whose bytes a tokenizer does not keep.
        """
        words, sizes = [], []
        for text in texts:
            words += _words(" " + text) if text else []
            sizes.append(len(words))
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        self._learn(set(words).difference(self.known))
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        text_of = np.repeat(np.arange(len(texts)), np.diff(sizes, prepend=0))
        broken = np.bincount(text_of[~self.whole[number]], minlength=len(texts)) > 0
        number, text_of = number[~broken[text_of]], text_of[~broken[text_of]]
        sides = []
        for ids, counts in zip(self.ids, self.counts, strict=True):
            n = counts[number]
            first = (np.cumsum(counts) - counts)[number]
            at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            per_text = np.zeros(len(texts), np.int64)
            np.add.at(per_text, text_of, n)
            sides.append((ids[at], per_text))
        return tuple(sides)


@lru_cache(maxsize=1)
def word_tokens(byte_level: str, pieces: str) -> WordTokens:
    """This worker's ``WordTokens``, kept from task to task."""
    return WordTokens(byte_level, pieces)


def groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, given the ends of both tokenizations, which end together.

    The merge of both is cut into pieces of ``WORK`` ends. A binary search along
    each cut's diagonal finds how many ends of either side come before it, so all
    pieces are merged at the same time, one end of each in every step. A piece
    numbers its groups by itself, and the groups before it are added at last,
    which also joins groups that a cut has divided.
    """
    n = len(a) + len(b)
    cut = np.arange(0, n, WORK)
    low, high = np.maximum(cut - len(b), 0), np.minimum(cut, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(cut - middle - 1, 0, len(b) - 1)]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, cut - low
    last = np.iinfo(np.int64).max
    a_ends, b_ends = np.append(a, last), np.append(b, last)
    from_a, complete = np.zeros((2, len(cut), WORK), bool)
    for step in range(WORK):
        x, y = a_ends[i], b_ends[j]
        take_a = x <= y
        from_a[:, step] = take_a
        complete[:, step] = ~take_a & (i > 0) & (a_ends[i - 1] == y)
        i, j = np.minimum(i + take_a, len(a)), np.minimum(j + ~take_a, len(b))
    within = np.cumsum(complete, axis=1)
    before = np.cumsum(within[:, -1]) - within[:, -1]
    number = (within - complete + before[:, None]).ravel()[:n]
    from_a = from_a.ravel()[:n]
    return number[from_a], number[~from_a]


def links(
    a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair of ids and number of every link; a pair may come more than once for a group."""
    n_a, n_b = np.bincount(group_a), np.bincount(group_b)
    start_a, start_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    large = n_a * n_b > LARGE_GROUP
    times = np.where(large, 0, n_b)[group_a]
    at_a = np.repeat(np.arange(len(a)), times)
    at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(times) - times, times) + start_b[group_a[at_a]]
    found = [(group_a[at_a], (a[at_a].astype(np.int64) << ID_BITS) | b[at_b], np.ones(len(at_a), np.int64))]
    for g in np.flatnonzero(large):
        ids_a, times_a = np.unique(a[start_a[g] : start_a[g] + n_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[start_b[g] : start_b[g] + n_b[g]], return_counts=True)
        pairs = (ids_a.astype(np.int64)[:, None] << ID_BITS) | ids_b
        found.append((np.full(pairs.size, g), pairs.ravel(), np.outer(times_a, times_b).ravel()))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


@lru_cache(maxsize=2)
def _digits(n: int) -> np.ndarray:
    """The decimal digits of all numbers below ``n``, filled up with zero bytes."""
    return np.array([str(i) for i in range(n)], "S").view(np.uint8).reshape(n, -1)


def group_texts(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each token's number starts in it, with the end."""
    n_a, n_b = np.bincount(group_a), np.bincount(group_b)
    at_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]
    at_b = np.arange(len(b)) + np.cumsum(n_a)[group_b]
    digits = _digits(1 << int(max(a.max(), b.max())).bit_length())
    table = np.zeros((len(a) + len(b), digits.shape[1] + 1), np.uint8)
    for ids, group, at, stop in ((a, group_a, at_a, b"|"), (b, group_b, at_b, b";")):
        table[at, :-1] = digits[ids]
        table[at, -1] = np.where(np.diff(group, append=-1) != 0, ord(stop), ord(","))
    filled = table != 0
    return table[filled], np.append(0, np.cumsum(filled.sum(axis=1)))


BLOCK = """
block long, doc_id array<{id_type}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
groups_sha256 array<string>, links array<long>, link_pairs binary, link_times binary, pairs array<long>, pair_docs array<long>
"""


def _block(number: int, ids: pa.Array, texts: list[str], model: WordTokens) -> pa.RecordBatch:
    """One row for a block of documents: what is known of each, their links, and the block's pairs of ids."""
    n = len(texts)
    (a, count_a), (b, count_b) = model.encode(texts)
    n_links, n_groups, hashes = np.zeros(n, np.int64), np.zeros(n, np.int64), [""] * n
    of, pair, times = np.empty((3, 0), np.int64)
    if len(a):
        doc = np.repeat(np.arange(n), count_a)
        group_a, group_b = groups(np.cumsum(model.a_sizes[a]), np.cumsum(model.b_sizes[b]))
        doc_of_group = doc[np.flatnonzero(np.diff(group_a, prepend=-1))]
        n_groups = np.bincount(doc_of_group, minlength=n)
        np.add.at(n_links, doc_of_group, np.bincount(group_a) * np.bincount(group_b))
        text, starts = group_texts(a, b, group_a, group_b)
        limits = starts[np.append(0, np.cumsum(count_a + count_b))]
        hashes = [sha256(text[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(limits[:-1], limits[1:], strict=True)]
        group, pair, times = links(a, b, group_a, group_b)
        of = doc_of_group[group]
        order = np.lexsort((pair, of))
        of, pair, times = of[order], pair[order], times[order]
        new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
        of, pair, times = of[new], pair[new], np.add.reduceat(times, new)
    pairs, which = np.unique(pair, return_inverse=True)
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
    columns = {
        "block": pa.array([number]),
        "doc_id": one(ids),
        "n_a": one(count_a),
        "n_b": one(count_b),
        "n_groups": one(n_groups),
        "n_links": one(n_links),
        "groups_sha256": one(pa.array(hashes, pa.string())),
        "links": one(np.bincount(of, minlength=n)),
        "link_pairs": pa.array([which.astype("<i4").tobytes()]),
        "link_times": pa.array([times.astype("<i4").tobytes()]),
        "pairs": one(pairs),
        "pair_docs": one(np.bincount(which, minlength=len(pairs))),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _align(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_tokens(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.utf8_length(batch.column("text")).fill_null(0).to_numpy()
            block = np.cumsum(sizes) // BLOCK_CHARS
            cuts = [*np.flatnonzero(np.diff(block, prepend=-1)), len(batch)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(start, end - start)
                yield _block(number, part.column("doc_id"), [t or "" for t in part.column("text").to_pylist()], model)
                number += 1

    return run


RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents from rows of blocks, with sums over the links of each."""
    for batch in batches:
        for i in range(len(batch)):
            row = {c: batch.column(c).slice(i, 1) for c in batch.schema.names}
            ends = np.append(0, np.cumsum(row["links"].flatten().to_numpy()))
            which, times = (np.frombuffer(row[c][0].as_py(), "<i4") for c in ("link_pairs", "link_times"))
            rated = row["rated"].flatten()
            n, best = np.zeros((2, len(rated)), np.int64)
            n[rated.field("pos")], best[rated.field("pos")] = rated.field("n"), rated.field("best")
            sums = [np.append(0, np.cumsum(values[which] * times)) for values in (best, n)]
            row |= {c: pa.array(s[ends[1:]] - s[ends[:-1]]) for c, s in zip(("n_best", "count_sum"), sums, strict=True)}
            columns = [row[c] if c in ("n_best", "count_sum") else row[c].flatten() for c in RESULT]
            yield pa.RecordBatch.from_arrays(columns, RESULT)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    ``n_a`` and ``n_b`` tokens fall into ``n_groups`` groups between ends that both
    have, and ``n_links`` pairs of tokens share a group. A link counts as many
    documents as hold its pair of ids linked; ``count_sum`` adds these up, and
    ``n_best`` links have the highest number of their first id. ``groups_sha256``
    is a hash of all groups as text.

    Documents are aligned in blocks, and a block asks for the numbers of its own
    distinct pairs only. A null or empty text, or one whose bytes a tokenizer
    does not keep, has zeros and an empty hash. Repeated rows count as documents.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(_align(byte_level, pieces), BLOCK.format(id_type=id_type)), "aligned-blocks")

    held = blocks.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p")).select("p.*")
    counts = held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_docs").alias("n"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", ID_BITS)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    rated = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    asked = blocks.select("block", F.posexplode("pairs").alias("pos", "pair"))
    answers = asked.join(rated, "pair").groupBy("block").agg(F.collect_list(F.struct("pos", "n", "best")).alias("rated"))
    none = F.array().cast("array<struct<pos:int,n:bigint,best:bigint>>")
    together = blocks.drop("pairs", "pair_docs").join(answers, "block", "left").withColumn("rated", F.coalesce("rated", none))
    longs = ", ".join(f"{c} long" for c in RESULT[1:-1])
    return together.mapInArrow(_weigh, f"doc_id {id_type}, {longs}, groups_sha256 string")
