"""Keyed writes expressed as joins: upsert, update-only and snapshot replacement.

These produce the table *after* the write, so the same code serves a Parquet
serving table (which is rewritten as a new version) and a check of what a
database ``MERGE`` would leave behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_upsert(
    target: DataFrame, rows: DataFrame, keys: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """New keys are inserted; existing keys take ``update_cols`` from ``rows``.

    Other columns of an existing key keep their stored value, so a first value
    (such as a creation time) survives later writes. Keys only in the target
    are unchanged. Upserting the same rows twice gives the same table.
    """
    keys = list(keys)
    others = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in others], F.lit(True).alias("_in_t"))
    r = rows.select(
        *keys,
        *[F.col(c).alias(f"_r_{c}") for c in others if c in rows.columns],
        F.lit(True).alias("_in_r"),
    )
    j = t.join(r, keys, "full")
    in_t, in_r = F.col("_in_t").isNotNull(), F.col("_in_r").isNotNull()
    out = []
    for c in others:
        old = F.col(f"_t_{c}")
        new = F.col(f"_r_{c}") if c in rows.columns else F.lit(None).cast(target.schema[c].dataType)
        if c in update_cols:
            out.append(F.when(in_r, new).otherwise(old).alias(c))
        else:
            out.append(F.when(in_t, old).otherwise(new).alias(c))
    return j.select(*keys, *out)


def keyed_update(target: DataFrame, rows: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Set ``cols`` on keys that already exist; never insert or remove rows."""
    keys = list(keys)
    r = rows.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in cols], F.lit(True).alias("_in_r"))
    j = target.join(r, keys, "left")
    hit = F.col("_in_r").isNotNull()
    return j.select(
        *[
            (F.when(hit, F.col(f"_r_{c}")).otherwise(F.col(c)) if c in cols else F.col(c)).alias(c)
            for c in target.columns
        ]
    )
