"""Hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

A score is an inner product. All vectors lie in R-trees packed by sort-tile-recursive
cuts: the first cut spreads them over tasks, the others fill leaves of neighbours.
The box around a node's vectors bounds every score in it, so a search takes the most
promising nodes first and leaves out those that cannot hold a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.llm.storage import stored

#: Most vectors in one tree, and in one of its leaves; children of an inner node.
TREE_ROWS, LEAF_ROWS, CHILDREN = 65_536, 64, 16
#: Searches that go through a tree together.
SEARCHES = 2_048


def _tiles(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> list[np.ndarray]:
    """``rows`` in leaves: sorted and cut along one axis after the other."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves < 2:
        return [rows]
    left = vectors.shape[1] - axis
    per_cut = -(-leaves // int(np.ceil(leaves ** (1 / left)))) * LEAF_ROWS
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    cuts = [rows[i : i + per_cut] for i in range(0, len(rows), per_cut)]
    return cuts if left == 1 else [leaf for cut in cuts for leaf in _tiles(vectors, cut, axis + 1)]


class Tree:
    """An R-tree whose nodes are numbered level by level, leaves first and the root last."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        leaves = _tiles(vectors, np.arange(len(ids)))
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.first = np.append(0, np.cumsum([len(x) for x in leaves]))  # a leaf's first row, then a node's first child
        self.leaves = len(leaves)
        starts = self.first[:-1]
        low, high = [np.minimum.reduceat(self.vectors, starts)], [np.maximum.reduceat(self.vectors, starts)]
        children, below = [np.empty((0, 2), int)], 0
        while len(low[-1]) > 1:
            n = len(low[-1])
            starts = np.arange(0, n, CHILDREN)
            children.append(below + np.column_stack([starts, np.minimum(starts + CHILDREN, n)]))
            below += n
            low.append(np.minimum.reduceat(low[-1], starts))
            high.append(np.maximum.reduceat(high[-1], starts))
        self.low, self.high, self.children = map(np.concatenate, (low, high, children))

    def bounds(self, vectors: np.ndarray, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and largest score that each vector can have in each node."""
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        low, high = self.low[nodes].T, self.high[nodes].T
        return up @ low + down @ high, up @ high + down @ low


@dataclass
class Searches:
    """Vectors to search with, their own ids and labels, and the scores that count."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray


def _by_node(nodes: np.ndarray, searches: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(nodes, kind="stable")
    nodes, searches = nodes[order], searches[order]
    cuts = np.append(np.flatnonzero(np.diff(nodes, prepend=-1)), len(nodes))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(nodes[start]), searches[start:end]


def _place(who: np.ndarray) -> np.ndarray:
    """Each entry's place among those of its search; ``who`` is sorted."""
    starts = np.flatnonzero(np.diff(who, prepend=-1))
    return np.arange(len(who)) - np.repeat(starts, np.diff(np.append(starts, len(who))))


def best(tree: Tree, asked: Searches, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each search among rows of the same or of other labels.

    Returns the search, the row's id and the score. Ties go to smaller ids. All
    searches have queues of nodes and take their best few in each turn, more with
    every turn. A node leaves the queue when its scores lie outside those that
    count or strictly below the ``k``-th found so far.
    """
    n = len(asked.ids)
    found = (np.empty(0, int), np.empty(0, np.int64), np.empty(0))
    enough = asked.least.astype(float)  # scores below this no longer matter
    queue = (np.arange(n), np.full(n, len(tree.low) - 1), np.full(n, np.inf))
    take = 1
    while len(queue[0]):
        order = np.lexsort((-queue[2], queue[0]))
        who, node, bound = (c[order] for c in queue)
        now = _place(who) < take
        take *= 2
        waiting = [tuple(c[~now] for c in (who, node, bound))]
        leaf = node < tree.leaves
        hits = [found]
        for at, who_at in _by_node(node[now & leaf], who[now & leaf]):
            rows = slice(tree.first[at], tree.first[at + 1])
            scores = asked.vectors[who_at] @ tree.vectors[rows].T
            ok = (scores >= enough[who_at, None]) & (scores <= asked.most[who_at, None])
            i, j = np.nonzero(ok)
            same = tree.labels[rows][j] == asked.labels[who_at][i]
            other = (same == same_label) & (tree.ids[rows][j] != asked.ids[who_at][i])
            i, j = i[other], j[other]
            hits.append((who_at[i], tree.ids[rows][j], scores[i, j].astype(float)))
        for at, who_at in _by_node(node[now & ~leaf], who[now & ~leaf]):
            first, end = tree.children[at - tree.leaves]
            least, most = tree.bounds(asked.vectors[who_at], slice(first, end))
            i, j = np.nonzero((most >= enough[who_at, None]) & (least <= asked.most[who_at, None]))
            waiting.append((who_at[i], first + j, most[i, j]))
        found = tuple(map(np.concatenate, zip(*hits, strict=True)))
        order = np.lexsort((found[1], -found[2], found[0]))
        found = tuple(c[order] for c in found)
        place = _place(found[0])
        found = tuple(c[place < k] for c in found)
        last = place[place < k] == k - 1
        enough[found[0][last]] = found[2][last]
        queue = tuple(map(np.concatenate, zip(*waiting, strict=True)))
        queue = tuple(c[queue[2] >= enough[queue[0]]] for c in queue)
    return found


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = batch.column("vector")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return (
        batch.column("id").to_numpy(),
        batch.column("label").to_numpy(),
        values.reshape(len(batch), -1),
    )


def _search_trees(k: int, same_label: bool):
    """Search each tree's rows, which come first in a partition, with the searches that follow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, tree = None, [], None
        for whole in batches:
            kinds = whole.column("tree").to_numpy() * 2 + whole.column("search").to_numpy(zero_copy_only=False)
            cuts = [*np.flatnonzero(np.diff(kinds, prepend=-1)), len(whole)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = whole.slice(start, end - start)
                number, search = divmod(int(kinds[start]), 2)
                if number != current:
                    current, rows, tree = number, [], None
                if not search:
                    rows.append(_columns(part))
                    continue
                if tree is None:
                    if not rows:
                        continue
                    tree, rows = Tree(*map(np.concatenate, zip(*rows, strict=True))), []
                for i in range(0, len(part), SEARCHES):
                    some = part.slice(i, SEARCHES)
                    limits = (some.column(c).to_numpy() for c in ("least", "most"))
                    who, ids, scores = best(tree, Searches(*_columns(some), *limits), k, same_label)
                    who = pa.array(who)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("id").take(who), some.column("positive_id").take(who), pa.array(ids), pa.array(scores)],
                        ["id", "positive_id", "found_id", "score"],
                    )

    return run


def _best_rows(trees: DataFrame, n_trees: int, searches: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``id, positive_id, found_id, score, rank``: the ``k`` best rows of all trees for each search."""
    nothing = {"positive_id": F.lit(0).cast("long"), "least": F.lit(0.0), "most": F.lit(0.0)}
    everywhere = searches.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    together = (
        trees.withColumns(nothing)
        .withColumn("search", F.lit(False))
        .unionByName(everywhere.withColumn("search", F.lit(True)))
        .repartition(n_trees, "tree")
        .sortWithinPartitions("tree", "search")
    )
    schema = "id long, positive_id long, found_id long, score double"
    order = Window.partitionBy("id", "positive_id").orderBy(F.desc("score"), "found_id")
    found = together.mapInArrow(_search_trees(k, same_label), schema)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, vector``, the last of whole numbers, whose inner
    products are exact; ``is_anchor`` is a condition on them. An anchor's
    positives are its best rows of the same label. Negatives are the best rows of
    other labels that score no more than the positive and at least
    ``least_percent`` of it. Ties go to the smaller ``vec_id``.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part. Of rows with the same id the one with the smallest label, then
    vector, does. A shorter vector counts as filled up with zeros.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<double>").alias("vector"),
    ).filter("id is not null and label is not null and vector is not null").filter(finite)
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"), "vectors")
    n, width = usable.agg(F.count("id"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    width = max(width, 1)
    n_trees = max(-(-n // TREE_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // LEAF_ROWS)), 1)
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    even = usable.withColumn("vector", F.when(F.size("vector") == width, F.col("vector")).otherwise(F.concat("vector", missing)))
    placed = even.repartitionByRange(n_trees, F.col("vector")[0], "id").withColumn("tree", F.spark_partition_id())
    trees = stored(placed, "placed-vectors")
    n_trees = trees.agg(F.coalesce(F.max("tree"), F.lit(0))).first()[0] + 1

    anchors = trees.withColumnRenamed("id", "vec_id").filter(is_anchor).withColumnRenamed("vec_id", "id").drop("tree")
    every_score = {"positive_id": F.lit(0).cast("long"), "least": F.lit(float("-inf")), "most": F.lit(float("inf"))}
    positive = stored(
        _best_rows(trees, n_trees, anchors.withColumns(every_score), positives, same_label=True).select(
            "id", F.col("found_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score")
        ),
        "positives",
    )
    # The smallest whole number that reaches the share of a positive's score; below zero none does.
    least = F.expr(f"({int(least_percent)} * positive_score + 99) div 100").cast("double")
    limits = {"least": least, "most": F.col("positive_score").cast("double")}
    windows = anchors.join(positive, "id").withColumns(limits).filter("positive_score >= 0 and least <= most")
    found = _best_rows(trees, n_trees, windows.drop("positive_score"), negatives, same_label=False)
    return found.join(positive, ["id", "positive_id"]).select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").cast("long").alias("negative_score"),
    )
