"""Near duplicates by BagMinHash signatures of word shingles.

A document is the multiset of its shingles. Two documents are linked when the
weighted Jaccard similarity of their multisets reaches a threshold, and linked
documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.components import components
from learnpulse.llm.hashing import mix, runs, slices
from learnpulse.llm.similarity_join import similar_candidates
from learnpulse.llm.storage import kept_documents, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents at the threshold share none of 24 bands of 4 in 3 cases of a million.
BANDS, ROWS = 24, 4


def _shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all documents in a slice and each one's document.

    A document with fewer words has one shingle of them all, an empty one none.
    """
    sizes = np.diff(starts)
    every = runs(words, SHINGLE_WORDS)
    doc = np.repeat(np.arange(len(sizes)), sizes)[: len(every)]
    inside = np.arange(len(every)) + SHINGLE_WORDS <= starts[doc + 1]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    whole = [runs(words[starts[i] : starts[i + 1]], sizes[i])[0] for i in short]
    return np.concatenate([every[inside], np.array(whole, np.uint64)]), np.concatenate([doc[inside], short])


def _counted(shingles: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document, the document, and how often each occurs."""
    order = np.lexsort((shingles, docs))
    shingles, docs = shingles[order], docs[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (docs[1:] != docs[:-1])
    at = np.flatnonzero(new)
    return shingles[at], docs[at], np.diff(np.append(at, len(order)))


def signatures(shingles: np.ndarray, docs: np.ndarray, counts: np.ndarray, n_docs: int) -> np.ndarray:
    """BagMinHash signatures, ``BANDS * ROWS`` numbers for each document.

    Weights are cut into the levels 0, 1, 2, 4, 8 and so on. Each shingle has a
    Poisson process on every stretch between levels, as dense as the stretch is
    long; its points carry a time, a place in the stretch and a signature entry.
    Points at places below the shingle's weight count, and an entry is the time
    of its first point. Two documents agree in an entry with the probability of
    their weighted Jaccard similarity. Only points up to a document's horizon
    are made, which is later the less it weighs; where an entry is still open,
    the horizon is doubled. Documents without shingles get infinite entries.
    """
    size = BANDS * ROWS
    first = np.full((n_docs, size), np.inf)
    weight = np.bincount(docs, counts, n_docs)
    levels = np.ceil(np.log2(counts)).astype(int) + 1  # stretches that the weight reaches into
    item = np.repeat(np.arange(len(shingles)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level, 1 << np.maximum(level - 1, 0), 0)
    length = np.maximum(low, 1)
    seed = mix(shingles[item] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    doc, above = docs[item], counts[item] - low
    horizon = 6 * size / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        live = np.flatnonzero(todo[doc])
        time, state = np.zeros(len(live)), seed[live]
        while len(live):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / length[live]
            early = time < horizon[doc[live]]
            live, time, state = live[early], time[early], state[early]
            draw = mix(state ^ np.uint64(0xD1B54A32D192ED03))
            place = (draw >> np.uint64(32)) % length[live].astype(np.uint64)
            counted = place < above[live]
            entry = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(size)
            np.minimum.at(first, (doc[live][counted], entry[counted].astype(int)), time[counted])
        todo &= np.isinf(first).any(axis=1)
        horizon *= 2
    return first


def _nodes(texts: list[str], words: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """A key of each document's words in order, or of its text if it has none."""
    own = [words[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
    return [
        blake2b(w or text.encode(), digest_size=16, person=b"words" if w else b"text").digest()
        for w, text in zip(own, texts, strict=True)
    ]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, node, bands``: the document's key and a hash of each band of its signature."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, words, starts in slices(texts):
            n = len(starts) - 1
            entries = signatures(*_counted(*_shingles(words, starts)), n).view(np.uint64)
            bands = mix(runs(entries.ravel(), ROWS)[::ROWS].reshape(n, BANDS) + np.arange(BANDS, dtype=np.uint64))
            offsets = np.append(0, np.cumsum(np.where(np.diff(starts) > 0, BANDS, 0)))
            filled = bands[np.diff(starts) > 0].ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(start, n),
                    pa.array(_nodes(texts[start : start + n], words, starts), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(filled)),
                ],
                ["doc_id", "node", "bands"],
            )


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, grams``: sorted short hashes of a document's shingles, repeats told apart by number."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, words, starts in slices(texts):
            shingles, docs, counts = _counted(*_shingles(words, starts))
            number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            marks = (mix(np.repeat(shingles, counts) + number.astype(np.uint64)) >> np.uint64(32)).astype("<u4")
            of_doc = np.split(marks, np.searchsorted(np.repeat(docs, counts), np.arange(1, len(starts) - 1)))
            nodes = _nodes(texts[start : start + len(starts) - 1], words, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.binary()), pa.array([np.unique(m).tobytes() for m in of_doc], pa.binary())],
                ["node", "grams"],
            )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for x, y in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
            x, y = (np.frombuffer(v.as_py(), "<u4") for v in (x, y))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            alike.append(shared >= SIMILARITY * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for every document.

    ``class_id`` is the smallest ``doc_id`` of the class, whose document is
    kept. Case and punctuation do not count. Texts without words are alike only
    if they are equal, and a null text is an empty one. Of repeated rows one is
    kept.

    Documents with the same words are one node. In each band's bucket the node
    that shares most buckets with others leads, and the rest is compared with
    it. Those that are still in other classes then choose a leader of their own,
    until a turn links no classes, which gathers large groups at little cost.
    Then all members of buckets that still hold several classes are joined by
    their rarest shingles, so that every similar pair in a bucket is linked.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(_sign, f"doc_id {id_type}, node binary, bands array<long>"), "signatures")

    banded = signed.dropDuplicates(["node"]).select("node", F.explode("bands").alias("bucket"))
    crowds = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(banded.join(crowds, "bucket"), "bucket-members")
    standing = members.groupBy("node").agg(F.sum("n").alias("standing"))
    ranked = stored(members.select("bucket", "node").join(standing, "node"), "ranked-members")

    known = standing.select("node").join(signed.select("node", "doc_id"), "node").groupBy("node")
    wanted = stored(known.agg(F.min("doc_id").alias("wanted_id")).select("wanted_id").distinct(), "compared-ids")
    texts = rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi").select("text")
    grams = stored(texts.mapInArrow(_grams, "node binary, grams binary").dropDuplicates(["node"]), "shingles")
    grams_a, grams_b = (grams.select(F.col("node").alias(c), F.col("grams").alias(f"grams_{c}")) for c in "ab")

    def alike(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(grams_a, "a").join(grams_b, "b").mapInArrow(_verify, "a binary, b binary")
        return stored(compared, "links")

    links, classes = None, None
    waiting = ranked.withColumn("class", F.col("node"))
    while True:
        best = F.max(F.struct("standing", "node", "class")).alias("best")
        leaders = waiting.groupBy("bucket").agg(best).select("bucket", "best.node", "best.class").toDF(
            "bucket", "leader", "leaders_class"
        )
        led = waiting.join(leaders, "bucket").filter("class != leaders_class")
        new = alike(led.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct())
        if new.isEmpty():
            break
        links = new if links is None else links.unionByName(new)
        classes = components(links)
        own = classes.select("node", F.col("component").alias("own"))
        of_leader = classes.select(F.col("node").alias("leader"), F.col("component").alias("leaders"))
        waiting = stored(
            led.join(own, "node", "left")
            .join(of_leader, "leader", "left")
            .withColumns({"class": F.coalesce("own", "node"), "leaders": F.coalesce("leaders", "leader")})
            .filter("class != leaders")
            .select("bucket", "node", "standing", "class"),
            "unlinked-members",
        )

    placed = ranked.select("bucket", "node").withColumn("class", F.col("node"))
    if classes is not None:
        placed = ranked.join(classes, "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("class")
        )
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low != high")
    unsettled = placed.join(mixed, "bucket", "left_semi").select("node", "class").distinct()
    new = alike(similar_candidates(stored(unsettled.join(grams, "node"), "unsettled-documents"), SIMILARITY))
    if not new.isEmpty():
        links = new if links is None else links.unionByName(new)
        classes = components(links)

    placed = signed.select("doc_id", "node")
    if classes is not None:
        placed = placed.join(classes, "node", "left").select("doc_id", F.coalesce("component", "node").alias("node"))
    counted = placed.groupBy("node", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    sizes = placed.groupBy("node").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return (
        counted.join(sizes, "node")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select(
            "doc_id",
            "class_id",
            "class_size",
            (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("copy") == 1)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each class only, all columns as they were."""
    return kept_documents(docs, near_duplicates(docs))
