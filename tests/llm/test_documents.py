"""Operators that decide on single documents or their places: checks on small made-up tables."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from learnpulse.llm import exact_dedup, language_id, packing, quality, sharding, token_counts, url_rules
from learnpulse.llm.url_rules import Rule

SCHEMA = "doc_id long, text string, size string, shard string, kept string, key string"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z", "k") for i, t in rows], SCHEMA)


#: Made-up texts: nulls, empty and blank ones, ties, repeated rows, null and shared ids, a very long one.
ODD = [
    (1, "The cat sat."), (2, "The  cat\nsat."), (3, None), (4, ""), (5, " \n"), (6, "Größe ▁ 中文 <s> <|endoftext|>  end "),
    (7, "\n a\n\nb \n"), (7, "\n a\n\nb \n"), (8, "word " * 30000), (9, "1 2 3 ..."), (None, "no id"), (None, "no id"),
    (10, "one"), (10, "two"), (11, "x" * 5000), (12, "İstanbul ΣΑΣ don't stop., now!."),
]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).cache()


def tokenizer(file):
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def test_shards_are_gapless_and_grow_into_the_new_one(spark, odd):
    rows = sharding.shard_documents(odd, [1.0] * 4).collect()
    assert len(rows) == len(ODD)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[3].size, by_id[3].text_crc32) == (16, 0)
    assert (by_id[1].size, by_id[1].text_crc32) == (28, zlib.crc32(b"The cat sat."))
    assert sharding.shard_documents(odd.limit(0), [1.0] * 4).count() == 0


def test_shards_follow_their_weights(spark):
    ids = spark.range(20000)
    counts = ids.groupBy(sharding.rendezvous_shard(ids.id, [1, 2, 1]).alias("s")).count().collect()
    share = {r.s: r["count"] / 20000 for r in counts}
    assert share[1] == pytest.approx(0.5, abs=0.02) and share[0] == pytest.approx(0.25, abs=0.02)


def test_token_counts_equal_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = token_counts.count_tokens(odd, tokenizer("piece_bpe_32k.model"), limit=100).collect()
    expected = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in ODD]
    key = lambda r: (r[0] or 0, r[1], r[2])
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in rows), key=key) == sorted(expected, key=key)
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)


def test_packing_holds_every_token_once(spark, odd):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode
    rows = packing.pack_documents(odd, tokenizer("word_bpe_49k.json"), 64).collect()
    expected = []
    for i, t in ODD:
        ids = [*encode(t or "", add_special_tokens=False).ids, 0]
        for k, at in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[at : at + 64], "<u4")
            expected.append((i or 0, k, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_search_beats_best_fit():
    chance = np.random.default_rng(3)
    sizes = chance.integers(200, 1500, 3000).tolist()
    bins = packing.pack(sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert max(sum(sizes[i] for i in b) for b in bins) <= 2048
    search, packing.PATIENCE = packing.PATIENCE, 0
    try:
        assert len(bins) < len(packing.pack(sizes, 2048))
    finally:
        packing.PATIENCE = search
    assert packing.pack([], 2048) == []


def test_golomb_codes_round_trip():
    chance = np.random.default_rng(1)
    for n, bits in ((1, 0), (1, 9), (500, 3), (2000, 12)):
        values = np.unique(chance.integers(0, 1 << 22, n))
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values, bits), len(values), bits) == values).all()


def test_exact_duplicates(spark, odd):
    rows = exact_dedup.exact_duplicates(odd).collect()
    groups = defaultdict(list)
    for i, t in ODD:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), -1 if i is None else i))
    expected = sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    none = lambda x: -1 if x is None else x
    assert sorted((none(r.doc_id), none(r.keep_id), r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)
    left = exact_dedup.drop_exact_duplicates(odd)
    assert left.columns == odd.columns and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0


def test_url_rules(spark):
    urls = [
        None, "no scheme", "http://Example.NET/en/1", "http://a.b.example.net/fr", "https://badexample.net", "x://net/?q",
        "http://org/fr/", "http://m.org/fr", "http://example.com/de/#x", "http://example.com/DE/", "http://example.com",
        "http://example.com?/de/", "http://example.org/a://b/c", "://", "http://net.", "http://example.net/en/1",
    ]
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")

    def expected(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [
            (len(r.host + r.path), r.host + r.path, r.verdict)
            for r in rules
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)
        ]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    block, url_rules.BLOCK_RULES = url_rules.BLOCK_RULES, 3
    try:
        got = {r[0]: tuple(r[1:]) for r in url_rules.judge_urls(pages, rules).collect()}
    finally:
        url_rules.BLOCK_RULES = block
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_languages_of_held_out_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = language_id.identify_languages(docs).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    fair = [r for r in rows if r.held_out and r.lang and r.text]
    assert len(fair) > 100 and sum(r.lang_pred == r.lang for r in fair) >= 0.97 * len(fair)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    assert all(r.lang_pred == "und" and r.score == 0 for r in rows if not r.text)


def test_language_field_labels_a_switch_between_languages():
    # Made-up words of two made-up languages.
    chance = np.random.default_rng(5)
    make = lambda parts: " ".join("".join(chance.choice(parts, 3)) for _ in range(60))
    texts = [(make(["ka", "to", "mi"]), "a") for _ in range(40)] + [(make(["sch", "ung", "ber"]), "b") for _ in range(40)]
    labeller = language_id.Labeller(language_id.fit(texts))
    share = labeller.shares([make(["ka", "to", "mi"]) + " " + make(["sch", "ung", "ber"]) * 3, "", "123"])
    assert share[0] == pytest.approx([0.25, 0.75], abs=0.03)
    assert not share[1:].any()


def test_languages_without_labels_are_undetermined(spark, odd):
    unlabelled = odd.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.lang_pred for r in language_id.identify_languages(unlabelled).collect()} == {"und"}


def test_language_sample_reads_whole_texts_and_rare_languages(spark):
    # Made-up texts: long ones that change after a notice, and one document in a rare language.
    long = [(i, "notice " * 200 + "body " * 2000 + "end", "a") for i in range(3000)]
    docs = spark.createDataFrame([*long, (9999, "rare words", "b"), (9998, "", "b")], "doc_id long, text string, lang string")
    sample = language_id.labelled_sample(docs)
    assert ("rare words", "b") in sample and 800 < len(sample) < 1200
    text = next(t for t, lang in sample if lang == "a")
    assert len(text) < 1100 and text.endswith("end") and text.count("body") > 3 * text.count("notice")


def test_quality_keeps_good_documents(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.resample(docs, labels).join(labels, "doc_id").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.3 * len(bad)
    assert sum(r.kept for r in quality.resample(docs, labels, k=100).collect()) == 100


def test_quality_of_odd_tables(spark, odd):
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 1), (9, None)], "doc_id long, quality int")
    assert quality.resample(odd, labels).count() == len(ODD)
    assert quality.keep_good(odd, labels.limit(0)).count() == len(ODD)
    assert quality.resample(odd.limit(0), labels).count() == 0


def test_kth_largest_with_ties(spark):
    values = [float(i % 50) for i in range(30000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 600, 601, 15000, 30000):
        assert quality.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]
