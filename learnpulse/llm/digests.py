"""Fingerprints of documents from their least probable byte strings.

Every window of a text has an entropy. How rare each entropy is over all
documents ranks the windows, and those that are the rarest of their neighbourhood
are the text's features. A fingerprint is a chain of Bloom filters that take the
features in order, so texts that share a passage share bits.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.llm.hashing import mix

#: Bytes of a window, and neighbouring windows of which the rarest is chosen.
WINDOW, NEIGHBOURS = 16, 16
#: Choices out of ``NEIGHBOURS`` that make a window a feature.
CHOSEN = 6
#: Steps in which entropies are told apart.
LEVELS = 1_000
#: Features in one filter, its bits, and the bits of a feature.
FEATURES, BITS, HASHES = 160, 2_048, 5
#: Overlap of two filters, as a share of what is possible beyond chance, that counts as none.
NOISE = 0.2
#: Bytes handled as one array.
PIECE = 1 << 20


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of ``data``, from 0 (one byte repeated) to ``LEVELS`` (all different).

    Bytes leave and enter the window one by one, which changes a sum of whole
    numbers, so a window's level does not depend on where it stands.
    """
    n = len(data) - WINDOW + 1
    after, before = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        after[:-k] += same
        before[k:] += same
    counts = np.arange(WINDOW + 1)
    weight = np.rint(counts * np.log2(np.maximum(counts, 1)) * 1e6).astype(np.int64)
    step = np.append(0, np.diff(weight))
    # ``after`` counts a byte in the window that it starts, ``before`` in the one that it ends.
    total = np.cumsum(np.concatenate([[weight[np.bincount(data[:WINDOW])].sum()], step[before[WINDOW:]] - step[after[: n - 1]]]))
    return LEVELS - (total * LEVELS) // weight[WINDOW]


def _pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts laid end to end in arrays of bounded size: bytes, which text each window is of, and which windows count.

    A window that reaches into the next text is of none (-1), and so are the zeros at both ends.
    A long text is continued in the next piece, which repeats enough of it for
    every window to see all its neighbours; each window counts once.
    """
    gap, reach = bytes(WINDOW), NEIGHBOURS + WINDOW
    parts, of, own, size = [gap], [np.full(WINDOW, -1)], [np.zeros(WINDOW, bool)], 0

    def piece():
        return np.frombuffer(b"".join(parts) + gap, np.uint8), np.concatenate([*of, [-1]]), np.concatenate([*own, [False]])

    for i, text in enumerate(texts):
        text = text.ljust(WINDOW, b"\0") if text else text
        for start in range(0, len(text) - WINDOW + 1, PIECE):
            if size and size + min(len(text) - start, PIECE) > PIECE:
                yield piece()
                parts, of, own, size = parts[:1], of[:1], own[:1], 0
            end = min(start + PIECE, len(text) - WINDOW + 1)
            part = text[max(start - reach, 0) : end + reach]
            windows = np.arange(len(part)) + max(start - reach, 0)
            inside = windows <= max(start - reach, 0) + len(part) - WINDOW
            parts.append(part)
            of.append(np.where(inside, i, -1))
            own.append(inside & (windows >= start) & (windows < end))
            size += len(part)
    if size:
        yield piece()


def _rarest(ranks: np.ndarray) -> np.ndarray:
    """How many runs of ``NEIGHBOURS`` windows each window is the rarest of, the first one if several are."""
    keys = ranks.astype(np.int64) * len(ranks) + np.arange(len(ranks))
    done = 1
    while done < NEIGHBOURS:
        step = min(done, NEIGHBOURS - done)
        keys = np.minimum(keys[:-step], keys[step:])
        done += step
    return np.bincount(keys % len(ranks), minlength=len(ranks))


def digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The filters of each text, one after another; none for an empty text.

    ``ranks`` has a rank for each entropy level, small for rare ones. A text
    shorter than a window is filled up with zeros. Runs reach over both ends of
    a text, so every text has a feature.
    """
    found = [(np.empty(0, int), np.empty(0, np.uint64))]
    for data, of, own in _pieces(texts):
        levels = entropy_levels(data)
        chosen = _rarest(np.where(of < 0, LEVELS + 1, ranks[levels]))
        at = np.flatnonzero(own & (chosen >= CHOSEN))
        words = np.ascontiguousarray(data[at[:, None] + np.arange(WINDOW)]).view("<u8")
        code = np.zeros(len(at), np.uint64)
        for k in range(words.shape[1]):
            code = mix(code * np.uint64(0x9E3779B97F4A7C15) + words[:, k] + np.uint64(1))
        found.append((of[at], code))
    of, code = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((code, of))
    new = (np.diff(of[order], prepend=-1) != 0) | (np.diff(code[order], prepend=np.uint64(0)) != 0)
    first = np.sort(order[new])  # repeated features count once, in the order of the text
    of, code = of[first], code[first]
    place = np.arange(len(of)) - np.searchsorted(of, of)
    per_text = -(-np.bincount(of, minlength=len(texts)) // FEATURES)
    start = np.append(0, np.cumsum(per_text))
    filters = np.zeros((start[-1], BITS), bool)
    for k in range(HASHES):
        filters[start[of] + place // FEATURES, (code >> np.uint64(11 * k)) % np.uint64(BITS)] = True
    packed = np.packbits(filters, axis=1)
    return [packed[a:b].tobytes() for a, b in zip(start[:-1], start[1:], strict=True)]


def likeness(x: bytes, y: bytes) -> float:
    """How alike two fingerprints are, from 0 to 1.

    Each filter of the shorter chain is compared with all of the longer one and
    counts by its bits. Shared bits are measured between what chance gives and
    the most there can be. Two empty fingerprints are alike.
    """
    if x == y:
        return 1.0
    if not x or not y:
        return 0.0
    x, y = sorted((x, y), key=lambda c: (len(c), c))
    x, y = (np.frombuffer(c, np.uint64).reshape(-1, BITS // 64) for c in (x, y))
    of_x, of_y = (np.bitwise_count(c).sum(axis=1, dtype=np.int64) for c in (x, y))
    total = 0.0
    for filter_x, n in zip(x, of_x, strict=True):
        shared = np.bitwise_count(filter_x & y).sum(axis=1, dtype=np.int64)
        chance, most = n * of_y / BITS, np.minimum(n, of_y)
        none = chance + NOISE * (most - chance)
        total += n * max(((shared - none) / np.maximum(most - none, 1e-9)).max(), 0.0)
    return min(total / of_x.sum(), 1.0)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return batch.column("text").to_pylist()


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LEVELS + 1, np.int64)
    for batch in batches:
        for data, _, own in _pieces([t.encode() for t in _texts(batch)]):
            counts += np.bincount(entropy_levels(data)[own], minlength=LEVELS + 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(counts)], ["level", "n"])


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """A rank for each entropy level, 0 for the one that fewest windows of all documents have."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_levels, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(LEVELS + 1, np.int64)
    n[counted["level"].to_numpy()] = counted["n"].to_numpy()
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.argsort(n, kind="stable")] = np.arange(LEVELS + 1)
    return ranks


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(texts: list[str], ranks: np.ndarray) -> list[list]:
    """Results of all ``texts`` but the last, each with the one after it."""
    changed = [edited(a, b).encode() for a, b in zip(texts[:-1], texts[1:], strict=True)]
    own = digests([t.encode() for t in texts], ranks)
    theirs = digests(changed, ranks)
    return [
        [len(t) for t in texts[:-1]],
        [sha256(c).hexdigest() for c in changed],
        [b64encode(d).decode() for d in own[:-1]],
        [b64encode(d).decode() for d in theirs],
        [likeness(a, b) for a, b in zip(own[:-1], theirs, strict=True)],
        [likeness(a, b) for a, b in zip(own[:-1], own[1:], strict=True)],
    ]


def _neighbours(ranks: np.ndarray, id_type: pa.DataType):
    """Compare each text of a block with the next; the text that follows the block comes last."""
    names = [c.split()[0] for c in RESULT.split(", ")]

    def rows(ids: list, texts: list[str]) -> pa.RecordBatch:
        columns = [pa.array(ids[:-1], id_type), *map(pa.array, _compare(texts, ranks))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for whole in batches:
            for batch in (whole.slice(i, 1_000) for i in range(0, len(whole), 1_000)):
                columns = batch.column("doc_id").to_pylist(), _texts(batch), batch.column("follows").to_pylist()
                for doc_id, text, follows in zip(*columns, strict=True):
                    if follows and not texts:
                        continue  # rows with the same id as the one that follows
                    ids.append(doc_id)
                    texts.append(text)
                    if follows:
                        yield rows(ids, texts)
                        ids, texts = [], []
                if len(texts) > 1:
                    yield rows(ids, texts)
                    ids, texts = ids[-1:], texts[-1:]

    return run


def compare_with_edits(docs: DataFrame, ranks: np.ndarray | None = None) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are.

    The edited copy has the last third of its characters replaced by the
    beginning of the next document, in descending order of ``doc_id``; the first
    follows the last. ``near_edited`` compares a document with its copy,
    ``near_next`` with the next document.

    A null text is an empty one. Rows with the same ``doc_id`` follow each other
    by text, null ids come last, and a lone document follows itself. Fingerprints
    can be compared with others made with the same ``ranks``, by default those of
    the given documents.

    Documents are sorted in blocks of neighbouring ids, and each block gets a copy
    of the row that follows it.
    """
    if ranks is None:
        ranks = entropy_ranks(docs)
    n_blocks = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rounding to a double keeps the order, which is all that blocks need.
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    limits = rows.filter("doc_id is not null").approxQuantile("place", [i / n_blocks for i in range(1, n_blocks)], 0.1 / n_blocks)
    splits = [float("-inf"), *(sorted(set(limits)) or [0.0]), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="block").transform(rows).drop("place")

    from_last = Window.orderBy(F.desc("block"))
    before = F.coalesce(F.lag("block").over(from_last), F.min("block").over(Window.partitionBy()))
    heads = rows.groupBy("block").agg(F.max("doc_id").alias("head")).select("head", before.alias("before"))
    # One row for each block; shuffling for this join would move all texts once more.
    following = rows.join(F.broadcast(heads), rows["doc_id"].eqNullSafe(heads["head"])).select(
        "doc_id", "text", F.col("before").alias("block")
    )
    together = rows.withColumn("follows", F.lit(False)).unionByName(following.withColumn("follows", F.lit(True)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        together.repartition("block")
        .sortWithinPartitions("block", "follows", F.desc_nulls_last("doc_id"), "text")
        .select("doc_id", "text", "follows")
        .mapInArrow(_neighbours(ranks, pa.int32() if id_type == "int" else pa.int64()), f"doc_id {id_type}, {RESULT}")
    )
