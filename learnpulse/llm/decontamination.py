"""Benchmark passages in training text, found with spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.storage import stored, without_documents

#: A passage leaks if this many words in line with a benchmark item hold at most two others.
WINDOW = 13
SUBSTITUTIONS = 2
#: Word positions that a seed hashes (1) and ignores (0). However two words of a
#: window are replaced, one of the masks fits between them somewhere.
MASKS = ("11010111", "11110011")
SPAN = len(MASKS[0])
#: Places from the first to the last word of any window that holds a seed, counted from the seed's first word.
NEAR = range(SPAN - WINDOW, WINDOW)
#: Word positions of a text that are looked up together. Each find carries the words of its part only.
PART = 64
#: Memory for the benchmark seeds that are sent to all executors at once.
BROADCAST_BYTES = 100_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _run_hash(length: int) -> Column:
    """A hash of the ``length`` words from ``at`` on, for items too short for a mask."""
    return F.xxhash64(F.lit(-length), *(F.get("words", F.col("at") + i) for i in range(length)))


def _mask_hashes() -> list[Column]:
    """A hash for each mask laid on the words from ``at`` on."""
    return [
        F.xxhash64(F.lit(k), *(F.get("words", F.col("at") + i) for i, used in enumerate(mask) if used == "1"))
        for k, mask in enumerate(MASKS)
    ]


def _item_seeds(items: DataFrame) -> DataFrame:
    """``seed, item_id, n_words, near``: all seeds of the benchmark, each with the words around it only."""
    n = F.size("words")
    placed = items.withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(n - SPAN, F.lit(0)))))
    seeds = F.array(*_mask_hashes())
    for length in range(1, SPAN):
        seeds = F.when(n == length, F.array(_run_hash(length))).otherwise(seeds)
    near = F.array(*(F.get("words", F.col("at") + k) for k in NEAR))
    return placed.select("item_id", n.alias("n_words"), near.alias("near"), F.explode(seeds).alias("seed"))


def _parts(docs: DataFrame) -> DataFrame:
    """``doc_id, start, skip, words``: ``PART`` positions of a text each, with the words that windows around them need.

    ``start`` is the place of the first of ``words`` in the text; the positions
    begin ``skip`` words later.
    """
    n = F.size("words")

    def part(at: Column) -> Column:
        start = F.greatest(at + NEAR.start, F.lit(0))
        end = F.least(at + PART + NEAR.stop, n)
        return F.struct(start.alias("start"), (at - start).alias("skip"), F.slice("words", start + 1, end - start).alias("words"))

    places = F.sequence(F.lit(0), n - 1, F.lit(PART))
    return docs.filter(n > 0).select("doc_id", F.inline(F.transform(places, part)))


def _text_seeds(docs: DataFrame, short: list[int]) -> DataFrame:
    """``doc_id, start, words, at, seed`` for each mask, and each of the ``short`` lengths, at each word.

    ``words`` are those around ``at`` and begin at ``start``, from where ``at`` counts.
    """
    last = F.least(F.col("skip") + PART, F.size("words")) - 1
    placed = _parts(docs).select("doc_id", "start", "words", F.explode(F.sequence("skip", last)).alias("at"))
    return placed.select("*", F.explode(F.array(*_mask_hashes(), *map(_run_hash, short))).alias("seed"))


def _same_words() -> Column:
    """Where document and item agree (1 or 0), from the first to the last window that holds the seed."""

    def same(word: Column, i: Column) -> Column:
        equal = F.get("words", F.col("at") + i + NEAR.start) == word
        return F.coalesce(equal, F.lit(False)).cast("int")

    return F.transform("near", same)


def _best_window(same: Column) -> Column:
    """The most agreements in any ``WINDOW`` places in a row."""
    starts = F.sequence(F.lit(1), F.lit(WINDOW - SPAN + 1))
    return F.array_max(
        F.transform(starts, lambda s: F.aggregate(F.slice(same, s, WINDOW), F.lit(0), lambda a, b: a + b))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, equal_words, at_word`` for each item that a document holds.

    A document (``doc_id, text``) holds an item (``item_id, text``) if some
    ``WINDOW`` words of both are in line with at most ``SUBSTITUTIONS``
    replaced, which leaves ``WINDOW - SUBSTITUTIONS`` equal ones. As many are
    needed of an item with fewer words, or all if it has no more. So an item of
    one word is in every text with this word; leave such items out.
    ``equal_words`` is the best window's, ``at_word`` where its seed starts.
    Null texts and items without words hold nothing; repeated rows give one
    result.

    Every word position of every document is looked up in the benchmark's seeds
    where it is read. A seed carries the words around it, so its size does not
    depend on the item's. Seeds that need more than ``BROADCAST_BYTES`` are taken
    in blocks, one after the other, each with a pass over the documents.
    """
    items = stored(
        benchmark.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0).distinct(),
        "benchmark-words",
    )
    lengths = items.filter(F.size("words") < SPAN).select(F.size("words")).distinct()
    positions = _text_seeds(
        docs.select("doc_id", words(F.col("text")).alias("words")), sorted(n for (n,) in lengths.collect())
    )
    seeds = stored(_item_seeds(items), "benchmark-seeds")
    row_bytes = F.lit(64) + 16 * len(NEAR) + F.octet_length(F.array_join("near", ""))
    blocks = -(-(seeds.agg(F.sum(row_bytes)).first()[0] or 0) // BROADCAST_BYTES) or 1
    found = None
    for block in range(blocks):
        part = seeds.filter(F.pmod(F.xxhash64("seed", "item_id", "near"), F.lit(blocks)) == block)
        hits = (
            positions.join(F.broadcast(part), "seed")
            # The generator keeps this check out of the join, which every position passes.
            .select("doc_id", "item_id", (F.col("start") + F.col("at")).alias("at_word"), "n_words", F.explode(F.array(_best_window(_same_words()))).alias("equal_words"))
            .filter(F.col("equal_words") >= F.least(F.lit(WINDOW - SUBSTITUTIONS), "n_words"))
        )
        if blocks > 1:
            hits = stored(hits, "benchmark-hits")
        found = hits if found is None else found.unionByName(hits)
    return (
        found.groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("equal_words", (-F.col("at_word")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", "best.equal_words", (-F.col("best.before")).alias("at_word"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns as they were."""
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return without_documents(docs, stored(leaks, "leaking-documents"))
