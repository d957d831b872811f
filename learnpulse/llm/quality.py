"""Choosing documents that resemble good ones, by importance resampling.

Two generative models of hashed n-grams are counted, one over labelled good
documents and one over the whole corpus. Their ratio weighs every document, and
Gumbel noise on the logarithm of the weight makes the top k a sample drawn in
proportion to the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.hashing import REMEMBERED_WORDS, mix, word_hashes
from learnpulse.llm.storage import sampled, stored, without_documents

#: Size of both models.
BUCKETS = 1 << 16
#: Most good documents that the model is fitted on; at least half of all are left to judge it.
GOOD_SAMPLE = 10_000
#: Share of good documents whose weight must lie above the worst that is kept.
GOOD_KEPT = 0.999
#: Rows from which the last step of a selection takes its limit.
LAST_ROWS = 10_000

_tokens = re.compile(r"[^\W_]+|[^\w\s]+|_+").findall


def _shape(token: str) -> int:
    """Lower case, capitalised, upper case, digits or signs."""
    if not token[0].isalnum():
        return 4
    return 3 if token.isdigit() else 0 if token.islower() else 2 if len(token) > 1 and token.isupper() else 1


class _Shapes(dict):
    def __missing__(self, token: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[token] = _shape(token)
        return value


_shapes = _Shapes()


def features(text: str) -> np.ndarray:
    """Buckets of a text's n-grams: words, pairs of words, and triples of their shapes.

    A shape also tells if a word repeats the one before it.
    """
    tokens = _tokens(text)
    if not tokens:
        return np.empty(0, np.int64)
    words = np.fromiter(map(word_hashes().__getitem__, tokens), np.uint64, len(tokens))
    shapes = np.fromiter(map(_shapes.__getitem__, tokens), np.uint64, len(tokens))
    shapes[1:] += np.uint64(8) * (words[1:] == words[:-1])
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    triples = (shapes[:-2] * np.uint64(16) + shapes[1:-1]) * np.uint64(16) + shapes[2:] + np.uint64(1)
    return (mix(np.concatenate([words, pairs, triples])) % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, good in zip(batch.column("text"), batch.column("good").to_pylist(), strict=True):
            seen = np.bincount(features(text.as_py()), minlength=BUCKETS)
            counts[0] += seen
            if good:
                counts[1] += seen
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "raw", "target"]
    )


def _weigh(ratio):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratio.value[features(t.as_py())].sum()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(weights, pa.float64())], ["doc_id", "log_weight"]
            )

    return weigh


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value, found by counting in ever finer intervals."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    inside = df.select(column)
    while True:
        n = inside.count()
        if n <= LAST_ROWS or low == high:
            values = [r[0] for r in inside.orderBy(F.desc(column)).limit(min(k, LAST_ROWS)).collect()]
            return values[min(k, len(values)) - 1]
        step = (high - low) / 1024
        part = F.least(F.floor((F.col(column) - low) / step), F.lit(1023)).alias("part")
        counted = inside.groupBy(part).agg(F.count(F.lit(1)), F.min(column), F.max(column)).orderBy(F.desc("part"))
        for _, rows, part_low, part_high in counted.collect():
            if k <= rows:
                low, high = part_low, part_high
                break
            k -= rows
        inside = df.select(column).filter(F.col(column).between(low, high))


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """``doc_id, log_weight, draw, kept`` of every document.

    ``labels`` (``doc_id, quality``) names good documents by quality 1. The good
    model is fitted on about ``GOOD_SAMPLE`` of them; the raw model counts all
    documents. The ``k`` highest draws are kept. By default ``k`` is the number
    of documents that weigh at least as much as all but the lowest few
    (``GOOD_KEPT``) of all good ones not used to fit, so what resembles good
    text stays.

    A text without words, or null, weighs nothing either way (0). Repeated rows
    draw alike and stay or go together. Without good documents all are kept.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    good = stored(labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct(), "good-documents")
    fitted = stored(sampled(good, min(GOOD_SAMPLE, (good.count() + 1) // 2), seed), "fitted-documents")
    marked = rows.join(F.broadcast(fitted.withColumn("good", F.lit(True))), "doc_id", "left")
    model = np.zeros((2, BUCKETS))
    counts = marked.select("text", F.coalesce("good", F.lit(False)).alias("good")).mapInArrow(
        _count, "bucket long, raw long, target long"
    )
    for bucket, raw, target in counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        model[:, bucket] = raw, target
    raw, target = ((m + 1) / (m + 1).sum() for m in model)
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(target / raw) if model[1].any() else np.zeros(BUCKETS))

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed + 2)), 11).cast("double") + 0.5) * 2.0**-53
    weighed = stored(
        rows.mapInArrow(_weigh(ratio), f"doc_id {id_type}, log_weight double").withColumn(
            "draw", F.col("log_weight") - F.log(-F.log(uniform))
        ),
        "weighed-documents",
    )
    if k is None:
        others = good.join(F.broadcast(fitted), "doc_id", "left_anti")
        judged = stored(weighed.join(others, "doc_id").select("log_weight"), "judged-documents")
        n = judged.count()
        lowest = kth_largest(judged, "log_weight", n - int((n - 1) * (1 - GOOD_KEPT))) if n else float("-inf")
        k = weighed.filter(F.col("log_weight") >= lowest).count()
    limit = kth_largest(weighed, "draw", k) if k and not weighed.isEmpty() else float("inf")
    return weighed.withColumn("kept", F.col("draw") >= limit)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``resample`` leaves out, all columns as they were."""
    rejected = resample(docs, labels).filter("not kept").select("doc_id").distinct()
    return without_documents(docs, stored(rejected, "rejected-documents"))
