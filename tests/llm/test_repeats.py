"""Operators that compare documents, against brute force on small tables."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnpulse.llm import decontamination, near_dedup, substring_dedup
from learnpulse.llm.components import components
from learnpulse.llm.suffix_array import common_prefixes, suffix_array

WORDS = re.compile(r"[^\W_]+")


def sentence(chance, n):
    """Made-up words."""
    return " ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(n))


def near_copy(chance, text, changes):
    words = text.split()
    for i in chance.sample(range(len(words)), changes):
        words[i] = sentence(chance, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def family(spark):
    """One text with many near copies, short and long ones, and odd rows."""
    chance = random.Random(4)
    origin, rows = sentence(chance, 120), []
    rows += [(i, near_copy(chance, origin, chance.choice((1, 2, 3)))) for i in range(60)]
    rows += [(100, origin), (101, origin.upper() + "!"), (102, sentence(chance, 400)), (103, None), (104, ""), (105, "?!")]
    rows += [(106, "one two"), (107, "One, two."), (108, "two one"), (109, "?!"), (110, "spam " * 3000), (110, "spam " * 3000)]
    return rows, spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, n int").cache()


def classes_by_brute_force(rows):
    bags = {}
    for i, t in rows:
        words = WORDS.findall((t or "").lower())
        n = min(5, len(words))
        bags[i] = Counter(tuple(words[k : k + n]) for k in range(len(words) - n + 1)) if words else Counter({t or "": 1})
    parent = {i: i for i in bags}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in bags:
        for b in bags:
            if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: find(i) for i in bags}


def test_near_duplicates(family):
    rows, docs = family
    got = near_dedup.near_duplicates(docs).collect()
    expected = classes_by_brute_force(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == expected
    sizes = Counter(expected[i] for i, _ in rows)
    assert all(r.class_size == sizes[r.class_id] for r in got)
    assert sum(r.kept for r in got) == len(sizes)
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and near_dedup.near_duplicates(docs.limit(0)).count() == 0


def assert_classes_of_brute_force(spark, texts):
    rows = list(enumerate(texts))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == classes_by_brute_force(rows)


def test_near_duplicates_among_pages_of_one_template(spark):
    """Pages share 86 % of their shingles with all others; each has one near copy."""
    chance = random.Random(4)
    template, texts = sentence(chance, 170), []
    for _ in range(150):
        page = f"{template} {sentence(chance, 26)}"
        texts += [page, near_copy(chance, page, 4)]
    assert_classes_of_brute_force(spark, texts)


def test_near_duplicates_in_a_chain_of_versions(spark):
    """Each version is like the next one, but not like those further on."""
    chance = random.Random(1)
    texts = [sentence(chance, 150)]
    for _ in range(39):
        texts.append(near_copy(chance, texts[-1], 3))
    assert_classes_of_brute_force(spark, texts)


def test_signatures_estimate_weighted_similarity():
    chance = np.random.default_rng(2)
    shingles = np.arange(1, 401, dtype=np.uint64)
    a, b = chance.integers(1, 9, 400), chance.integers(1, 9, 400)
    docs = np.repeat([0, 1], 400)
    total = 0
    for turn in range(30):
        own = shingles + np.uint64(1000 * turn)
        s = near_dedup.signatures(np.tile(own, 2), docs, np.concatenate([a, b]), 2)
        assert np.isfinite(s).all()
        total += (s[0] == s[1]).mean()
    assert total / 30 == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 201), (201, 200)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 150)), [200, 201]]


def test_leaks_with_replaced_words(spark):
    chance = random.Random(8)
    items = [(i, sentence(chance, n)) for i, n in enumerate((40, 13, 12, 9, 8, 5))] + [(9, None)]
    text = lambda part: f"{sentence(chance, 50)} {part} {sentence(chance, 50)}"
    swap = lambda t, *places: " ".join(sentence(chance, 1) if i in places else w for i, w in enumerate(t.split()))
    docs = [(k, text(t)) for k, t in items[:6]] + [
        (10, text(swap(items[1][1], 4, 9))),  # two of thirteen words replaced
        (11, text(swap(items[1][1], 2, 6, 10))),  # three
        (12, text(swap(items[0][1], *range(0, 40, 5)))),  # every fifth word
        (13, items[1][1].upper().replace(" ", ", ")),
        (14, None), (15, ""), (16, sentence(chance, 3000)), (None, items[0][1]),
        (17, text(swap(items[3][1], 4))),  # a short item must be whole
    ]
    docs = [*docs, docs[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, seed string")
    expected = {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (10, 1), (12, 0), (13, 1), (None, 0)}
    for most in (decontamination.BROADCAST_BYTES, 20_000):
        before, decontamination.BROADCAST_BYTES = decontamination.BROADCAST_BYTES, most
        try:
            found = decontamination.find_leaks(docs, benchmark).collect()
        finally:
            decontamination.BROADCAST_BYTES = before
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {11, 14, 15, 16, 17}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def most_equal(text, item):
    """The most equal words in line in any window, by trying every way to lay the item on the text."""
    best = 0
    for shift in range(-len(item) + 1, len(text)):
        same = [0 <= i + shift < len(text) and text[i + shift] == w for i, w in enumerate(item)]
        best = max(best, *(sum(same[i : i + decontamination.WINDOW]) for i in range(len(same))))
    return best


def test_leaks_are_those_of_brute_force(spark):
    chance = random.Random(12)
    items = [chance.choices("abcdefghijklmnopqrst", k=n) for n in (1, 2, 4, 7, 8, 10, 12, 13, 14, 20, 30)]
    docs = [[]]
    for item in items * 12:
        swapped = [chance.choice("uvw") if chance.random() < 0.15 else w for w in item]
        docs.append(chance.choices("uvwxyz", k=chance.randint(0, 9)) + swapped + chance.choices("uvwxyz", k=chance.randint(0, 9)))
    found = decontamination.find_leaks(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id int, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string"),
    )
    needed = decontamination.WINDOW - decontamination.SUBSTITUTIONS
    expected = {
        (d, i): n
        for d, text in enumerate(docs)
        for i, item in enumerate(items)
        if (n := most_equal(text, item)) >= (min(needed, len(item)))
    }
    assert {(r.doc_id, r.item_id): r.equal_words for r in found.collect()} == expected


def test_leaks_of_a_very_long_item(spark):
    chance = random.Random(9)
    item = sentence(chance, 50_000)
    docs = [(1, " ".join(item.split()[30_000:30_040])), (2, sentence(chance, 500))]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(1, item)], "item_id int, text string")
    )
    assert [(r.doc_id, r.item_id, r.equal_words) for r in found.collect()] == [(1, 1, 13)]


def test_leaks_of_a_long_text_carry_only_the_words_around_them(spark):
    """A passage is found wherever it stands, also across the parts of a text."""
    item = [f"w{i}" for i in range(13)]
    docs = [(n, " ".join(["x"] * n + item + ["y"] * 300)) for n in range(45, 135)]
    texts = spark.createDataFrame(docs, "doc_id int, text string")
    found = decontamination.find_leaks(texts, spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(n, 1, 13, n) for n, _ in docs]
    places = decontamination._text_seeds(texts.select("doc_id", decontamination.words(F.col("text")).alias("words")), [])
    most, rows = places.selectExpr("max(size(words))", "count(*)").first()
    assert most < 100 and rows == sum(2 * (n + 313) for n, _ in docs)


def test_leak_search_runs_no_python(spark, small_dir):
    docs, benchmark = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    plan = decontamination.find_leaks(docs, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_suffix_arrays():
    chance = random.Random(1)
    for _ in range(150):
        text = bytes(chance.choices(range(chance.choice((1, 2, 4, 256))), k=chance.randint(1, 60))) * chance.choice((1, 3))
        array = np.frombuffer(text, np.uint8)
        order = suffix_array(array, 1000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(array, order, np.array([0]), 1000)
        for a, b in zip(order, order[1:]):
            n = 0
            while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
                n += 1
            assert shared[b] == n


def strings_by_brute_force(rows):
    seen, out = set(), {}
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        text = (t or "").encode()
        gone = np.zeros(len(text), bool)
        for a in range(len(text) - 99):
            if text[a : a + 100] in seen:
                gone[a : a + 100] = True
            seen.add(text[a : a + 100])
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        left = bytes(np.frombuffer(text, np.uint8)[~gone])
        out[i] = (len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())
    return out


def test_repeated_strings(spark):
    chance = random.Random(6)
    passage, line = sentence(chance, 60), sentence(chance, 17)[:100]
    rows = [(i, f"{sentence(chance, 30)} {passage[i:]} é {sentence(chance, 30)}") for i in range(30)]
    rows += [(40, passage * 3), (41, None), (42, ""), (43, "a" * 99), (44, "a" * 350), (45, "ab" * 200), (None, passage)]
    rows += [(46, line), (47, line), (48, line[1:] + "x"), (49, "ü" * 120), (50, near_copy(chance, rows[3][1], 3))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, place string")
    got = {r[0]: tuple(r[1:]) for r in substring_dedup.repeated_strings(docs).collect()}
    assert got == strings_by_brute_force(rows)
    assert substring_dedup.repeated_strings(docs.limit(0)).count() == 0


def test_repeated_rows_do_not_erase_each_other(spark):
    text = sentence(random.Random(3), 50)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in substring_dedup.repeated_strings(docs).collect())
    assert got == [(1, 0), (1, 0), (2, len(text))]


def test_strings_of_a_real_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").filter("length(text) < 3000 or text is null")
    got = {r[0]: tuple(r[1:]) for r in substring_dedup.repeated_strings(docs).collect()}
    assert got == strings_by_brute_force([(r.doc_id, r.text) for r in docs.collect()])
