"""Sharding by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.llm.storage import stored

#: Rows of a shard are numbered in this many independent blocks.
SLOT_BLOCKS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that a key belongs to.

    Each shard bids an exponential variate, fixed by key and shard, whose rate
    is the shard's weight. The lowest bid wins, which falls on each shard in
    proportion to its weight. Only the key's text and the weights decide, so
    appending a weight moves keys to the new shard only, and no more than its
    share of them. A null key is a key like any other.
    """
    key_hash = F.xxhash64(F.coalesce(key.cast("string"), F.lit("")))

    def bid(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key_hash, shard), 11)
        uniform = (bits.cast("double") + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.log(uniform) / weight).alias("bid"), shard.alias("shard"))

    return F.array_min(F.transform(F.array(*(F.lit(float(w)) for w in weights)), bid))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Place every document in a shard and give it a slot there.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size``
    is the text's UTF-8 bytes plus 16 (a null text has no bytes and the
    checksum of empty text); ``grown_shard`` is the document's place once a
    shard of ``new_weight`` is added. Slots count from 0 without gaps in each
    shard. Repeated rows each get a slot of their own.

    Slots come from two small steps, not one sort per shard: rows are numbered
    within hashed blocks, and each block starts where the ones before it end.
    Rows that are alike are counted first, so no repeated key fills one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + F.lit(16)).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = rows.groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies")).select(
        "*",
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, new_weight]).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(SLOT_BLOCKS)).alias("block"),
    )
    placed = stored(placed, "placed-documents")  # used twice below; the texts are read once
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("shard", "block").agg(F.sum("copies").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("block_start")
    )
    earlier = (
        Window.partitionBy("shard", "block")
        .orderBy("doc_id", "size", "text_crc32")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        placed.withColumn("start", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
        .join(blocks, ["shard", "block"])
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("block_start") + F.col("start") + F.col("copy")).alias("slot"),
            "grown_shard",
        )
    )
