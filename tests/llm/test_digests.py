"""Fingerprints: features against a plain search, edited copies against plain strings."""

from base64 import b64encode
from collections import Counter
from hashlib import sha256
from math import log2

import numpy as np
import pytest

from learnpulse.llm import digests


def plain_features(text: bytes, ranks) -> int:
    """How many different windows are the rarest of enough runs of neighbours, one by one."""
    text = text.ljust(digests.WINDOW, b"\0")
    windows = [text[i : i + digests.WINDOW] for i in range(len(text) - digests.WINDOW + 1)]
    order = [ranks[digests.entropy_levels(np.frombuffer(w, np.uint8))[0]] for w in windows]
    chosen = Counter()
    for start in range(1 - digests.NEIGHBOURS, len(windows)):
        run = range(max(start, 0), min(start + digests.NEIGHBOURS, len(windows)))
        chosen[min(run, key=lambda i: (order[i], i))] += 1
    return len({windows[i] for i, n in chosen.items() if n >= digests.CHOSEN})


def test_entropy_of_sliding_windows():
    data = np.random.default_rng(1).integers(0, 9, 300).astype(np.uint8)
    levels = digests.entropy_levels(data)
    for i, level in enumerate(levels):
        counts = Counter(data[i : i + digests.WINDOW].tolist()).values()
        entropy = -sum(c / digests.WINDOW * log2(c / digests.WINDOW) for c in counts) / log2(digests.WINDOW)
        assert abs(level - entropy * digests.LEVELS) <= 1


def test_features_and_pieces(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [bytes(rng.integers(97, 105, n).tolist()) for n in (1, 15, 16, 17, 40, 900, 0, 333)]
    ranks = rng.permutation(digests.LEVELS + 1)
    monkeypatch.setattr(digests, "FEATURES", 1)  # a filter for each feature, so that they can be counted
    whole = digests.digests(texts, ranks)
    assert [len(d) * 8 // digests.BITS for d in whole] == [plain_features(t, ranks) if t else 0 for t in texts]
    monkeypatch.setattr(digests, "PIECE", 50)
    assert digests.digests(texts, ranks) == whole


def test_likeness():
    rng = np.random.default_rng(3)
    a, b = (bytes(rng.integers(97, 123, 60_000).tolist()) for _ in "ab")
    ranks = rng.permutation(digests.LEVELS + 1)
    x, y, part, none = digests.digests([a, b, a[:40_000] + b[:20_000], b""], ranks)
    assert digests.likeness(x, x) == digests.likeness(none, none) == 1
    assert digests.likeness(x, none) == 0
    assert digests.likeness(x, y) < 0.05 < 0.5 < digests.likeness(x, part) < 1
    assert digests.likeness(x, part) == digests.likeness(part, x)


@pytest.mark.parametrize("partitions", [1, 5])
def test_edited_copies(spark, partitions):
    texts = {9: "nine " * 40, 8: None, 7: "sieben é " * 30, 5: "x", 4: "nine " * 40, 2: "", None: "no id " * 9}
    docs = spark.createDataFrame(
        [(t, i, "kept out") for i, t in texts.items()], "text string, doc_id long, fingerprint string"
    ).repartition(partitions)
    rows = {r.doc_id: r for r in digests.compare_with_edits(docs).collect()}
    assert len(rows) == len(texts)
    order = list(texts)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        text, after = texts[i] or "", texts[following] or ""
        third = len(text) // 3
        changed = text[: len(text) - third] + after[:third]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == sha256(changed.encode()).hexdigest()
        assert changed != text or rows[i].edited_fingerprint == rows[i].fingerprint
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[9].fingerprint == rows[4].fingerprint != b64encode(b"").decode() == rows[2].fingerprint


def test_no_documents_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert digests.compare_with_edits(docs).collect() == []
    twice = spark.createDataFrame([(1, "the same text"), (1, "the same text")], docs.schema)
    assert [r.near_next for r in digests.compare_with_edits(twice).collect()] == [1, 1]
