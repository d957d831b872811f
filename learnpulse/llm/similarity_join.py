"""Pairs of similar sets by their rarest entries.

Sets are put in one order of entries, the rarest first. If two sets are similar
enough, the first entry they share stands near the start of both, so it is
enough to join these starts. No similar pair is missed, and entries that a
crowd of sets has in common come too late to bring the crowd together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.storage import stored

#: Counters for how common entries are. Entries that share one only change the order.
COUNTERS_LOG2 = 20
#: Sizes of sets are told apart in steps of this ratio.
SIZE_STEP = 1.05


def _counter(entries: np.ndarray) -> np.ndarray:
    return entries >> np.uint32(32 - COUNTERS_LOG2)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.frombuffer(b"".join(batch.column("grams").to_pylist()), "<u4")
        counters, n = np.unique(_counter(entries), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(counters.astype(np.int32)), pa.array(n)], ["counter", "n"])


def _step(size: np.ndarray | float) -> np.ndarray:
    return np.floor(np.log(np.maximum(size, 1)) / np.log(SIZE_STEP)).astype(np.int64)


def starts(entries: np.ndarray, common: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which a set meets others, the largest size of a partner there, and the set's part.

    Two sets of sizes m and n share at least ``(m + n) * s / (1 + s)`` entries at
    similarity s. If the first one shared has i entries before it in the set of
    size n, at most n - i are shared, which bounds m. A key is an entry with a
    step of the smaller set's size: a set takes the part of the smaller one under
    its own step, and that of the larger one under each step it allows.
    """
    n = len(entries)
    entries = entries[np.lexsort((entries, common[_counter(entries)]))][: int(n * (1 - similarity) + 1e-6) + 1]
    most = (n - np.arange(len(entries))) * (1 + similarity) / similarity - n + 1e-6
    least = similarity * n - 1e-6
    first = _step(least)
    steps = np.where(most >= least, _step(np.minimum(most, n)) - first + 1, 0)
    at = np.repeat(np.arange(len(entries)), steps)
    step = first + np.arange(len(at)) - np.repeat(np.cumsum(steps) - steps, steps)
    small = np.flatnonzero(most >= n)
    keys = entries.astype(np.int64) << 16
    return (
        np.concatenate([keys[at] | step, keys[small] | _step(n)]),
        np.concatenate([most[at], most[small]]).astype(np.int64),
        np.repeat([True, False], [len(at), len(small)]),
    )


def similar_candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: pairs of nodes in different classes that may reach the similarity, all that do among them.

    ``sets`` has ``node, class, grams``, the last a sorted array of distinct
    32-bit entries. Under each key the largest class is joined with the others
    only, so a large class costs no comparisons within itself.
    """
    counted = sets.mapInArrow(_count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << COUNTERS_LOG2, np.int64)
    common[counted["counter"].to_numpy()] = counted["n"].to_numpy()

    def start_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, len(whole), 500)):
                sizes = [len(g.as_py()) // 4 for g in batch.column("grams")]
                found = [starts(np.frombuffer(g.as_py(), "<u4"), common, similarity) for g in batch.column("grams")]
                of = np.repeat(np.arange(len(found)), [len(keys) for keys, _, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(np.concatenate(column)) for column in zip(*found, strict=True)),
                        pa.array(np.array(sizes, np.int64)[of]),
                        batch.column("node").take(pa.array(of)),
                        batch.column("class").take(pa.array(of)),
                    ],
                    ["key", "most", "larger", "size", "node", "class"],
                )

    schema = "key long, most long, larger boolean, size long, node binary, class binary"
    rows = stored(sets.mapInArrow(start_rows, schema), "rare-entries")
    by_class = rows.groupBy("key", "class").agg(F.count(F.lit(1)).alias("n"))
    main = by_class.groupBy("key").agg(F.max(F.struct("n", "class"))["class"].alias("main"), F.count("*").alias("classes"))
    met = stored(
        rows.join(main.filter("classes > 1"), "key").withColumn("in_main", F.expr("class = main")).drop("main", "classes"),
        "shared-entries",
    )
    larger = met.filter("larger").drop("larger").toDF("key", "most_a", "size_a", "a", "class_a", "main_a")
    smaller = met.filter("not larger").drop("larger").toDF("key", "most_b", "size_b", "b", "class_b", "main_b")
    pairs = larger.filter("not main_a").join(smaller, "key").unionByName(
        larger.filter("main_a").join(smaller.filter("not main_b"), "key")
    )
    fits = "class_a != class_b and size_b <= size_a and size_b <= most_a and size_a <= most_b"
    return pairs.filter(fits).select("a", "b").distinct()
