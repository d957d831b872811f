"""Language of texts by a linear-chain conditional random field over words.

The field labels every word of a text, so a text may switch between languages.
Words speak through hashed character n-grams (which include prefixes and
suffixes) and as a whole, as in a lexicon; learned transitions say how readily
one language follows another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.hashing import mix

#: Weights of features, shared by hash. Feature 0 says nothing.
BUCKETS = 1 << 18
NGRAMS = (2, 3, 4)
#: Labelled documents of each language that the field is fitted on. Of a long text it
#: takes passages from beginning to end, so many and of so many characters.
SAMPLE_DOCUMENTS = 1000
PASSAGES, PASSAGE_CHARS = 8, 125
#: Words labelled at once; each window also reads this many words on either side.
WINDOW, MARGIN = 96, 16
#: Distinct words whose scores one worker remembers, and words handled as one array.
REMEMBERED_WORDS = 1_000_000
SLICE_CHARS = 1 << 21
#: For texts without a letter.
UNDETERMINED = "und"

_runs = re.compile(r"[^\W\d_]+").findall


def find_words(text: str) -> list[str]:
    """Runs with a letter. Fractions and raised numbers also pass for letters in a pattern."""
    words = _runs(text)
    return words if text.isascii() else [w for w in words if w.isalpha() or any(map(str.isalpha, w))]


def word_features(words: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Features of words: arrays with one entry per byte of ``^word$``, and where each word starts."""
    marked = [f"^{w}$".encode() for w in words]
    text = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(text))  # bytes to the word's end
    hashed, arrays = text + np.uint64(1), []
    for n in range(2, max(NGRAMS) + 1):
        hashed = hashed * np.uint64(0x100000001B3)
        hashed[: 1 - n] += text[n - 1 :] + np.uint64(1)
        if n in NGRAMS:
            arrays.append(np.where(left >= n, mix(hashed) % np.uint64(BUCKETS - 1) + np.uint64(1), 0).astype(np.int64))
    powers = np.arange(len(text)) - np.repeat(starts, sizes)
    whole = np.add.reduceat(mix(text + (powers.astype(np.uint64) << np.uint64(8))), starts)
    lexicon = np.zeros(len(text), np.int64)
    lexicon[starts] = mix(whole) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return [*arrays, lexicon], starts


def marginals(scores: np.ndarray, moves: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences of equal length, padded where not ``present``.

    ``scores`` is sequence by word by label. Returns each word's label
    probabilities and the summed probabilities of label pairs in a row.
    """
    n, length, labels = scores.shape
    jump = np.exp(moves)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead = np.empty_like(local)
    state = np.ones((n, labels))
    for t in range(length):
        state = (state @ jump if t else state) * local[:, t]
        state = np.where(present[:, t, None], state / state.sum(axis=1, keepdims=True), 1 / labels)
        # What stands before a text's first word says nothing about it.
        if t and (fresh := present[:, t] & ~present[:, t - 1]).any():
            state[fresh] = local[fresh, t] / local[fresh, t].sum(axis=1, keepdims=True)
        ahead[:, t] = state
    back = np.ones((n, labels))
    out, pairs = np.empty_like(local), np.zeros((labels, labels))
    for t in range(length - 1, -1, -1):
        out[:, t] = ahead[:, t] * back
        out[:, t] /= out[:, t].sum(axis=1, keepdims=True)
        if t:
            message = local[:, t] * back
            both = present[:, t] & present[:, t - 1]
            joint = ahead[both, t - 1, :, None] * jump * message[both, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = message @ jump.T
            back = np.where(both[:, None], back / back.sum(axis=1, keepdims=True), 1.0)
    return out, pairs


@dataclass
class Field:
    """A fitted field: its labels, feature weights and transition weights."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, words: Sequence[str]) -> np.ndarray:
        """Each word's score for each label, apart from its neighbours."""
        arrays, starts = word_features(words)
        return sum(np.add.reduceat(self.weights[a], starts, axis=0) for a in arrays)


def fit(texts: Sequence[tuple[str, str]], length: int = 32, passes: int = 3, seed: int = 7) -> Field:
    """A field from ``(text, language)`` rows.

    Documents have one language each. To learn what a switch looks like, the
    training sequences splice runs of words of different documents.
    """
    labels = sorted({lang for _, lang in texts})
    field = Field(labels, np.zeros((BUCKETS, len(labels)), np.float32), np.zeros((len(labels), len(labels))))
    chance = np.random.default_rng(seed)
    runs = []
    for text, lang in texts:
        words, at = find_words(text.lower()), 0
        while at < len(words):
            size = int(chance.geometric(1 / 24))
            runs.append((words[at : at + size], labels.index(lang)))
            at += size
    if len(labels) < 2 or not runs:
        return field
    power = np.full((BUCKETS, 1), 1e-2, np.float32)
    for _ in range(passes):
        order = chance.permutation(len(runs))
        words = [w for r in order for w in runs[r][0]]
        truth = np.repeat([runs[r][1] for r in order], [len(runs[r][0]) for r in order])
        for a in range(0, len(words) - length + 1, 256 * length):
            part = words[a : a + 256 * length]
            part = part[: len(part) // length * length]
            gold = np.eye(len(labels))[truth[a : a + len(part)]].reshape(-1, length, len(labels))
            arrays, starts = word_features(part)
            scores = sum(np.add.reduceat(field.weights[f], starts, axis=0) for f in arrays)
            found, pairs = marginals(scores.reshape(gold.shape), field.moves, np.ones(gold.shape[:2], bool))
            error = (gold - found).reshape(len(part), -1).astype(np.float32)
            sizes = np.diff(np.append(starts, len(arrays[0])))
            features, error = np.concatenate(arrays), np.tile(np.repeat(error, sizes, axis=0), (len(arrays), 1))
            steps = np.stack([np.bincount(features, e, BUCKETS) for e in error.T], axis=1).astype(np.float32)
            steps[0] = 0
            power += (steps**2).mean(axis=1, keepdims=True)
            field.weights += 0.2 * steps / np.sqrt(power)
            seen = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
            field.moves += 2.0 * (seen - pairs) / len(part)
    return field


class Labeller:
    """Labels texts with a field, remembering the scores of words."""

    def __init__(self, field: Field):
        self.field = field
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, len(self.field.labels)), np.float32)

    def _rows(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.rows))
        if new:
            first = len(self.rows)
            while first + len(new) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[first : first + len(new)] = self.field.scores(new)
            self.rows.update(zip(new, range(first, first + len(new)), strict=True))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Each text's share of every language, by its words' probabilities; zeros without words."""
        if not self.field.labels:
            return np.zeros((len(texts), 0))
        if len(self.rows) > REMEMBERED_WORDS:
            self.forget()
        parts = [self._rows(find_words(t.lower())) for t in texts]
        sizes = np.array([len(p) for p in parts])
        words, ends = np.concatenate(parts), np.cumsum(sizes)
        windows = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(texts)), windows)
        first = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * WINDOW
        place = first[:, None] + np.arange(-MARGIN, WINDOW + MARGIN)
        present = (place >= 0) & (place < sizes[text, None])
        at = np.where(present, place + (ends - sizes)[text, None], 0)
        total = np.zeros((len(texts), len(self.field.labels)))
        if len(text):
            found, _ = marginals(self.table[words[at]].astype(float), self.field.moves, present)
            own = (found * present[..., None])[:, MARGIN : MARGIN + WINDOW].sum(axis=1)
            np.add.at(total, text, own)
        return total / np.maximum(sizes, 1)[:, None]


def _label(shared):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        names = np.array([*shared.value.labels, UNDETERMINED], object)
        for batch in batches:
            texts, first = batch.column("text").to_pylist(), 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and (last == first or size + len(texts[last]) <= SLICE_CHARS):
                    size += len(texts[last])
                    last += 1
                shares = labeller.shares(texts[first:last])
                score = np.minimum(shares.max(axis=1, initial=0), 1)
                best = np.where(score > 0, shares.argmax(axis=1) if shares.size else 0, len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(names[best], pa.string()),
                        pa.array(score, pa.float64()),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )
                first = last

    return label


def _passages(text: Column) -> Column:
    """The whole of a short text, evenly spread passages of a long one."""
    last = F.length(text) - PASSAGE_CHARS
    starts = [F.floor(last * k / (PASSAGES - 1)).cast("int") + 1 for k in range(PASSAGES)]
    spread = F.concat_ws("\n", *(F.substr(text, start, F.lit(PASSAGE_CHARS)) for start in starts))
    return F.when(last < PASSAGE_CHARS * (PASSAGES - 1), text).otherwise(spread)


def labelled_sample(docs: DataFrame) -> list[tuple[str, str]]:
    """``text, lang`` of about ``SAMPLE_DOCUMENTS`` documents of each language, all of a rarer one."""
    totals = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("total"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(0)), 11) * F.lit(2.0**-53)
    chosen = docs.join(F.broadcast(totals), "lang").filter(place * F.col("total") < SAMPLE_DOCUMENTS)
    rows = chosen.select("doc_id", _passages(F.col("text")).alias("text"), "lang").collect()
    return [(text, lang) for _, text, lang in sorted(map(tuple, rows))]


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document.

    Documents whose id's CRC-32 is a multiple of ``folds`` are held out. The
    field is fitted on about ``SAMPLE_DOCUMENTS`` others of each ``lang``, and
    predicts from the whole text alone. ``score`` is the share of the text
    in the language. A text that is null or has no letter is ``und`` with score
    0; so is every text if no document has a language.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    field = fit(labelled_sample(labelled.filter("doc_id is not null")))
    shared = docs.sparkSession.sparkContext.broadcast(field)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    predicted = rows.mapInArrow(_label(shared), f"doc_id {id_type}, lang_pred string, score double")
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
