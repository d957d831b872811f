"""Alignment of two tokenizers against a plain walk through each text's tokens."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from learnpulse.llm import token_alignment


def plain_groups(a, b):
    """Groups of token numbers between common ends; ``a`` and ``b`` are token sizes."""
    ends_a, ends_b = np.cumsum(a), np.cumsum(b)
    common = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
    return np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)


@pytest.mark.parametrize("work", [1, 3, 256])
def test_merged_groups(monkeypatch, work):
    monkeypatch.setattr(token_alignment, "WORK", work)
    rng = np.random.default_rng(work)
    for total in (1, 2, 40, 700):
        a, b = ([*np.diff(np.unique(rng.integers(1, total + 1, total // 3)), prepend=0)] for _ in "ab")
        a, b = (x + [total - sum(x)] if sum(x) < total else x for x in (a, b))
        found = token_alignment.groups(np.cumsum(a), np.cumsum(b))
        assert all(np.array_equal(x, y) for x, y in zip(found, plain_groups(a, b), strict=True))


def test_large_groups_are_counted_before_they_are_linked(monkeypatch):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 4, 60), rng.integers(0, 4, 50)
    group_a, group_b = np.sort(rng.integers(0, 3, 60)), np.sort(rng.integers(0, 3, 50))

    def total():
        counts = Counter()
        for g, pair, n in zip(*token_alignment.links(a, b, group_a, group_b), strict=True):
            counts[int(g), int(pair)] += int(n)
        return counts

    small = total()
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 0)
    assert total() == small


def plain_rows(texts, byte_level, pieces):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    one, two = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    one.encode_special_tokens = True
    rows, holds = {}, Counter()
    for i, text in texts.items():
        rows[i] = [0, 0, 0, [], ""]
        if not text:
            continue
        code, ids = one.encode(" " + text, add_special_tokens=False), two.encode(text)
        names = [two.id_to_piece(x) for x in ids]
        b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in names]
        assert ByteLevel().decode(code.tokens) == " " + text
        if b"".join(b) != (" " + text).encode():
            continue
        group_a, group_b = plain_groups([len(t) for t in code.tokens], [len(x) for x in b])
        members = defaultdict(lambda: ([], []))
        for side, (tokens, group) in enumerate(((code.ids, group_a), (ids, group_b))):
            for token, g in zip(tokens, group, strict=True):
                members[int(g)][side].append(token)
        linked = [(x, y) for left, right in members.values() for x in left for y in right]
        holds.update(set(linked))
        shown = ";".join("|".join(",".join(map(str, side)) for side in members[g]) for g in sorted(members))
        rows[i] = [len(code.ids), len(ids), len(members), linked, sha256(shown.encode()).hexdigest()]
    most = defaultdict(int)
    for (x, _), n in holds.items():
        most[x] = max(most[x], n)
    return {
        (i, a, b, g, len(linked), sum(holds[p] == most[p[0]] for p in linked), sum(holds[p] for p in linked), text)
        for i, (a, b, g, linked, text) in rows.items()
    }


def check(spark, texts, partitions):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(t, i, 7) for i, t in texts.items()], "text string, doc_id long, n_a int")
    found = token_alignment.align_tokens(docs.repartition(partitions), *files)
    assert found.columns == token_alignment.RESULT
    assert {tuple(r) for r in found.collect()} == plain_rows(texts, *files)


def test_odd_texts(spark):
    texts = [
        None, "", " ", "a", " a", "a ", "a  b", "a \n b\n\nc \t d", "\n", "naïve café — “quoted” 日本語 текст 🤷🏽‍♀️", "a▁b", "▁ x",
        "it's <|endoftext|> and <s> </s>", "aaaaaaaaaaaaaaaaaaaaaaa" * 300, "x\x1c y \x85 z　w 　v", "don't don't 's",
        "the same text", "the same text", "1234567890 3.14", "a\x00b",
    ]
    check(spark, dict(enumerate(texts)), 3)


def test_tables(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 20_000)
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").dropDuplicates(["doc_id"]).select("doc_id", "text").collect()
    check(spark, {r.doc_id: r.text for r in rows if r.doc_id is not None}, 4)


def test_no_documents(spark):
    check(spark, {}, 1)
