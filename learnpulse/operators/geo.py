"""Clicks by province: locating IPv4 addresses in a table of address ranges.

The lookup is a range join. Each range is expanded to the /16 buckets it
covers, so an address meets only the ranges of its own bucket through an
equality join and ``between`` then picks the one range holding it. For
non-overlapping ranges the expanded table has at most ranges + 65,536 rows,
whatever the traffic. Spark picks the join from the table's size, and splits the
partition of a frequent address if it has to shuffle; where only counts are
needed, clicks are counted per address first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions.ip import BUCKET_BITS, ip_bucket, ip_to_long
from learnpulse.functions.text import pipe_field_count, region_field

MAX_IP = 4_294_967_295


def _good_bounds() -> Column:
    s, e = F.col("start_ip"), F.col("end_ip")
    return (s >= 0) & (e <= MAX_IP) & (s <= e)


def range_lookup(ranges: DataFrame) -> DataFrame:
    """``(bucket, start_ip, end_ip, province)`` for every bucket a range covers.

    A range that reaches past the address space counts for the part inside.
    """
    inside = ranges.select(
        F.greatest("start_ip", F.lit(0).cast("long")).alias("start_ip"),
        F.least("end_ip", F.lit(MAX_IP).cast("long")).alias("end_ip"),
        "region",
    )
    buckets = F.sequence(ip_bucket("start_ip"), ip_bucket("end_ip"))
    return inside.where("start_ip <= end_ip").select(
        F.explode(buckets).alias("bucket"),
        "start_ip",
        "end_ip",
        region_field("region").alias("province"),
    )


def locate(events: DataFrame, ranges: DataFrame, ip_num: str = "ip_num") -> DataFrame:
    """Left join each event to the range holding ``ip_num``; adds ``province`` and ``located``.

    ``ranges`` is the table of ranges, or a ``range_lookup`` of it made before.

    ``province`` is the third '|'-separated field of the range's region (empty
    text when the region is shorter), NULL when the address is NULL or in no
    range. Every event appears once, provided the ranges do not overlap
    (``range_problems`` checks that).
    """
    lookup = ranges if "bucket" in ranges.columns else range_lookup(ranges)
    lookup = lookup.withColumn("located", F.lit(True))
    ev = events.withColumn("_bucket", ip_bucket(ip_num))
    cond = (ev["_bucket"] == lookup["bucket"]) & ev[ip_num].between(
        lookup["start_ip"], lookup["end_ip"]
    )
    joined = ev.join(lookup, cond, "left")
    return joined.select(
        *[ev[c] for c in events.columns],
        lookup["province"],
        F.coalesce(lookup["located"], F.lit(False)).alias("located"),
    )


def with_ip_number(events: DataFrame, ip: str = "ip") -> DataFrame:
    return events.withColumn("ip_num", ip_to_long(ip))


def province_clicks(events: DataFrame, ranges: DataFrame, ip: str = "ip", weight: str | None = None) -> DataFrame:
    """Resolved clicks per province. ``events`` is one row per click, or counted rows with a ``weight`` column.

    Clicks are first counted per address (combined map-side), then the distinct
    addresses are located and the counts summed per province.
    """
    per_ip = (
        with_ip_number(events, ip)
        .where(F.col("ip_num").isNotNull())
        .groupBy("ip_num")
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("clicks"))
    )
    located = locate(per_ip, ranges).where(F.col("located"))
    return located.groupBy("province").agg(F.sum("clicks").cast("long").alias("num"))


def top_provinces(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` provinces with most clicks; ties by province, by code point."""
    return clicks.orderBy(F.desc("num"), F.asc("province")).limit(n).select("province", "num")


def unresolved_report(events: DataFrame, ranges: DataFrame, ip: str = "ip") -> DataFrame:
    """Unlocatable views by cause: ``bad_text`` (not a dotted quad) or ``no_range``."""
    per_ip = with_ip_number(events, ip).groupBy(ip, "ip_num").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    located = locate(per_ip, ranges)
    reason = F.when(F.col("ip_num").isNull(), F.lit("bad_text")).when(
        ~F.col("located"), F.lit("no_range")
    )
    return (
        located.select(ip, "clicks", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.sum("clicks").cast("long").alias("num"),
            F.count(ip).cast("long").alias("distinct_ips"),
        )
    )


def range_problems(ranges: DataFrame) -> DataFrame:
    """Ranges with a problem: ``bad_bounds``, then ``overlap``, then ``short_region``.

    Overlaps are found without comparing pairs: ranges sorted by start overlap
    an earlier one when their start is at most the largest earlier end, and a
    later one when the next start is at most their end. Sorting runs within
    /8 blocks of the start address in parallel; a summary of at most 256 rows
    per block carries the largest end and the next start across blocks.
    """
    # A range past the address space counts for the part inside, as in the lookup.
    start, end = F.greatest("start_ip", F.lit(0).cast("long")), F.least("end_ip", F.lit(MAX_IP).cast("long"))
    own = [F.col(c).alias(f"own_{c}") for c in ("start_ip", "end_ip")]
    inside = ranges.select(*own, start.alias("start_ip"), end.alias("end_ip")).where("start_ip <= end_ip")
    good = inside.withColumn("block", F.shiftright("start_ip", 24))
    in_block = Window.partitionBy("block").orderBy("start_ip", "end_ip")
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    local = good.select(
        "own_start_ip",
        "own_end_ip",
        "start_ip",
        "end_ip",
        "block",
        F.max("end_ip").over(earlier).alias("prev_end"),
        F.lead("start_ip").over(in_block).alias("next_start"),
    )
    blocks = good.groupBy("block").agg(
        F.max("end_ip").alias("block_end"), F.min("start_ip").alias("block_start")
    )
    across = Window.orderBy("block")
    carry = blocks.select(
        "block",
        F.max("block_end").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("carry_end"),
        F.lead("block_start").over(across).alias("carry_start"),
    )
    flagged = local.join(carry, "block").select(
        F.col("own_start_ip").alias("start_ip"),
        F.col("own_end_ip").alias("end_ip"),
        (
            (F.col("start_ip") <= F.greatest("prev_end", "carry_end"))
            | (F.col("end_ip") >= F.coalesce("next_start", "carry_start"))
        ).alias("overlaps"),
    )
    problem = (
        F.when(~_good_bounds(), F.lit("bad_bounds"))
        .when(F.coalesce(F.col("overlaps"), F.lit(False)), F.lit("overlap"))
        .when(pipe_field_count("region") < 5, F.lit("short_region"))
    )
    all_ranges = ranges.select("start_ip", "end_ip", "region")
    return (
        all_ranges.join(flagged, ["start_ip", "end_ip"], "left")
        .select("start_ip", "end_ip", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


__all__ = [
    "BUCKET_BITS",
    "locate",
    "province_clicks",
    "range_lookup",
    "range_problems",
    "top_provinces",
    "unresolved_report",
    "with_ip_number",
]
