"""Hard negatives against a search through all rows."""

import numpy as np
import pytest

from learnpulse.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>"


def brute_force(rows, anchors, k=5):
    rows = sorted(rows)
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    vectors = np.array([r[2] for r in rows])
    found = []
    for i in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[i]
        ranked = np.lexsort((ids, -scores))
        for p in [j for j in ranked if labels[j] == labels[i] and j != i][:k]:
            fits = [j for j in ranked if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found += [(ids[i], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(fits[:k])]
    return sorted(tuple(map(int, f)) for f in found)


def mined(spark, rows, **options):
    df = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", **options)
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, monkeypatch, seed):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-6, 7, (8, 5))
    # A third of all rows have the same vector, and small whole numbers give many equal scores.
    rows = [
        (i, int(rng.integers(3)), [float(x) for x in (centres[0] if i % 3 == 0 else centres[rng.integers(8)] + rng.integers(-1, 2, 5))])
        for i in range(400)
    ]
    expected = brute_force(rows, range(0, 400, 10))
    assert expected and mined(spark, rows) == expected


def test_tree_finds_the_best_and_skips_boxes(monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "CHILDREN", 3)
    vectors = rng.integers(-50, 51, (500, 3)).astype(float)
    ids, labels = np.arange(500), np.zeros(500, int)
    tree = hard_negatives.Tree(ids, labels, vectors)
    least, most = tree.bounds(vectors[:9], slice(0, tree.leaves))
    for leaf in range(tree.leaves):
        scores = vectors[:9] @ tree.vectors[tree.first[leaf] : tree.first[leaf + 1]].T
        assert (least[:, leaf] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most[:, leaf]).all()
    asked = hard_negatives.Searches(ids[:9] + 1_000, labels[:9], vectors[:9], np.full(9, -np.inf), np.full(9, 900.0))
    who, found, scores = hard_negatives.best(tree, asked, 4, same_label=True)
    for i in range(9):
        every = vectors @ vectors[i]
        expected = [j for j in np.lexsort((ids, -every)) if every[j] <= 900][:4]
        assert found[who == i].tolist() == expected and scores[who == i].tolist() == every[expected].tolist()


def test_odd_rows(spark):
    rows = [
        (0, 1, [2.0, 0.0]), (1, 1, [2.0, 0.0]), (1, 1, [2.0, 0.0]), (2, 0, [2.0]), (3, 0, [1.0, 9.0]),
        (4, None, [2.0, 0.0]), (5, 0, None), (6, 0, [None, 2.0]), (7, 0, [float("nan"), 1.0]), (8, 0, [float("inf"), 1.0]),
        (None, 0, [2.0, 0.0]),
    ]
    assert mined(spark, rows) == [(0, 1, 1, 2, 4, 4)]
    assert mined(spark, []) == []
    assert mined(spark, [(0, 1, [1.0])]) == []
