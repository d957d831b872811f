"""Consumer positions: resuming from a ledger, writing it, and measuring lag.

The ledger (``offset_manager``) holds, per consumer group, topic and
partition, the next offset the group would read (``untilOffset``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.sources.tables import distinct_records

LEDGER_KEY = ["groupid", "topic", "partition"]
LEDGER_COLUMNS = [*LEDGER_KEY, "untilOffset"]


def saved_offsets(ledger: DataFrame, group: str, topic: str | None = None) -> DataFrame:
    """``(topic, partition, untilOffset)`` saved by one group, one row each."""
    rows = ledger.where(F.col("groupid") == group)
    if topic is not None:
        rows = rows.where(F.col("topic") == topic)
    return rows.groupBy("topic", "partition").agg(F.max("untilOffset").alias("untilOffset"))


def resume_from_offsets(
    records: DataFrame, ledger: DataFrame, group: str, topic: str | None = None
) -> DataFrame:
    """Records at or after the group's saved offset of their partition.

    A partition without a saved offset is read whole; a saved offset below the
    first record present starts at the first record, one past the end reads
    nothing. The saved offsets are one row per partition, so the join is a
    broadcast hash join chosen by the optimizer from their size.
    """
    saved = saved_offsets(ledger, group, topic)
    kept = records.join(saved, ["topic", "partition"], "left").where(
        F.col("untilOffset").isNull() | (F.col("offset") >= F.col("untilOffset"))
    )
    return distinct_records(kept.drop("untilOffset"))


def next_offsets(records: DataFrame, group: str) -> DataFrame:
    """Ledger rows for everything read: ``untilOffset`` is the largest offset + 1."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + F.lit(1)).alias("untilOffset")
    ).select(F.lit(group).alias("groupid"), "topic", "partition", "untilOffset")


def upsert_ledger(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """The ledger after writing ``updates``: their rows replace or add, others stay.

    Writing the same updates twice gives the same table.
    """
    kept = ledger.select(*LEDGER_COLUMNS).join(
        updates.select(*LEDGER_KEY), LEDGER_KEY, "left_anti"
    )
    return kept.unionByName(updates.select(*LEDGER_COLUMNS))


def partition_bounds(records: DataFrame) -> DataFrame:
    """First offset present and end offset (largest + 1) per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + F.lit(1)).alias("end_offset"),
    )


def consumer_lag(ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    """How far each saved position trails the end of its partition.

    ``lag = end_offset - max(untilOffset, first_offset)``, floored at 0. Ledger
    rows whose partition has no records are left out.
    """
    start = F.greatest(F.col("untilOffset"), F.col("first_offset"))
    return (
        ledger.select(*LEDGER_COLUMNS)
        .join(bounds, ["topic", "partition"], "inner")
        .select(
            "groupid",
            "topic",
            "partition",
            "untilOffset",
            "end_offset",
            F.greatest(F.col("end_offset") - start, F.lit(0)).cast("long").alias("lag"),
        )
    )


RANGE_COLUMNS = ["topic", "partition", "first", "last"]
#: Offsets whose runs are found in one group.
BLOCK_OFFSETS = 100_000


def join_ranges(ranges: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Ranges of offsets that touch or overlap in a topic partition as one."""
    keys = ["topic", "partition", *within]
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("_opens", opens).withColumn(
        "_run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def offset_ranges(records: DataFrame) -> DataFrame:
    """``topic, partition, first, last``: the runs of consecutive offsets among the records.

    Runs are found within blocks of offsets first, so a busy topic partition is
    spread over many tasks, and then joined across blocks.
    """
    each = records.select(
        "topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last"),
        F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block"),
    )
    return join_ranges(join_ranges(each, ("block",)).drop("block"))


def saved_ranges(ledger: DataFrame, group: str) -> DataFrame:
    """What a group has read by its saved positions: everything before them."""
    first, last = F.lit(0).cast("long").alias("first"), (F.col("untilOffset") - 1).alias("last")
    return saved_offsets(ledger, group).select("topic", "partition", first, last)


def outside_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the ranges of their topic partition."""
    known = ranges.toDF("_topic", "_partition", "_first", "_last")
    same = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
    return records.join(known, same & F.col("offset").between(F.col("_first"), F.col("_last")), "left_anti")


def next_of_ranges(ranges: DataFrame, group: str) -> DataFrame:
    """Ledger rows of a group that has read the ranges."""
    next_offset = (F.max("last") + 1).alias("untilOffset")
    return ranges.groupBy("topic", "partition").agg(next_offset).select(F.lit(group).alias("groupid"), "topic", "partition", "untilOffset")
