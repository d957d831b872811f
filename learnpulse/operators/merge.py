"""Folding new totals into stored tables.

Used when a job takes over tables written by an earlier run: the stored rows
are a frozen copy and the new side holds absolute totals over the new records
only, so merging is repeat-safe. Every merge is an equi-join on the table key;
both sides are one row per key, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.functions.text import decode_id_list, encode_id_list
from learnpulse.operators.quiz import KEY, with_rates


def merge_counts(history: DataFrame, delta: DataFrame, key: str = "province", value: str = "num") -> DataFrame:
    """Full outer join of stored and new counts, adding them (a missing side is 0)."""
    h = history.select(key, F.col(value).alias("_h"))
    d = delta.select(key, F.col(value).alias("_d"))
    total = F.coalesce(F.col("_h"), F.lit(0)) + F.coalesce(F.col("_d"), F.lit(0))
    return h.join(d, key, "full").select(key, total.cast("long").alias(value))


def merge_with_history(delta: DataFrame, stored: DataFrame, columns=("qz_sum", "qz_istrue")) -> DataFrame:
    """Stored totals plus new totals, only for keys with new rows (stored keys are unique)."""
    s = stored.select(*KEY, *[F.col(c).alias(f"_s_{c}") for c in columns])
    j = delta.select(*KEY, *columns).join(s, KEY, "left")
    return j.select(
        *KEY,
        *[(F.col(c) + F.coalesce(F.col(f"_s_{c}"), F.lit(0))).cast("long").alias(c) for c in columns],
    )


def stored_questions(history: DataFrame) -> DataFrame:
    """``(key, stored_ids)``: the stored id list split at every comma, empties kept."""
    return history.select(*KEY, decode_id_list("questionids").alias("stored_ids"))


def union_questions(new_ids: str, stored_ids: str) -> F.Column:
    """Distinct union of two id arrays, sorted by code point."""
    empty = F.array().cast("array<string>")
    return F.array_sort(
        F.array_union(F.coalesce(F.col(new_ids), empty), F.coalesce(F.col(stored_ids), empty))
    )


def question_set_union(new_sets: DataFrame, history: DataFrame) -> DataFrame:
    """Stored question set of each key with new answers, united with the new questions."""
    j = new_sets.select(*KEY, "questions").join(stored_questions(history), KEY, "left")
    ids = union_questions("questions", "stored_ids")
    return j.select(
        *KEY,
        encode_id_list(ids).alias("questionids"),
        F.size(ids).cast("long").alias("qz_count"),
    )


def take_over_quiz(new_totals: DataFrame, history: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per key stored or new: stored totals plus new ones, rates recomputed.

    ``new_totals`` comes from ``quiz_totals`` over the new answers. The id set
    is the union of the stored list and the new questions; ``createtime`` is the
    smallest of the stored time (detail, else history) and the new one.
    """
    d = detail.select(
        *KEY,
        F.col("qz_sum").alias("_d_sum"),
        F.col("qz_istrue").alias("_d_true"),
        F.col("createtime").alias("_d_time"),
    )
    h = history.select(
        *KEY, decode_id_list("questionids").alias("stored_ids"), F.col("createtime").alias("_h_time")
    )
    n = new_totals.select(
        *KEY,
        F.col("qz_sum").alias("_n_sum"),
        F.col("qz_istrue").alias("_n_true"),
        "questions",
        F.col("createtime").alias("_n_time"),
    )
    j = d.join(h, KEY, "full").join(n, KEY, "full")
    ids = union_questions("questions", "stored_ids")
    stored_time = F.coalesce("_d_time", "_h_time")
    merged = j.select(
        *KEY,
        encode_id_list(ids).alias("questionids"),
        (F.coalesce("_d_sum", F.lit(0)) + F.coalesce("_n_sum", F.lit(0))).cast("long").alias("qz_sum"),
        F.size(ids).cast("long").alias("qz_count"),
        (F.coalesce("_d_true", F.lit(0)) + F.coalesce("_n_true", F.lit(0))).cast("long").alias("qz_istrue"),
        F.least(stored_time, F.col("_n_time")).alias("createtime"),
    )
    return with_rates(merged).select(
        *KEY,
        "questionids",
        "qz_sum",
        "qz_count",
        "qz_istrue",
        "correct_rate",
        "mastery_rate",
        "createtime",
    )


def take_over_pages(stored: DataFrame, new_views: DataFrame) -> DataFrame:
    """Stored page totals plus new views; the stored neighbour pair wins, else the new one."""
    s = stored.select(
        "page_id",
        F.col("last_page_id").alias("_s_last"),
        F.col("next_page_id").alias("_s_next"),
        F.col("num").alias("_s_num"),
    )
    n = new_views.select(
        F.col("page_id").cast(stored.schema["page_id"].dataType).alias("page_id"),
        F.col("last_page_id").alias("_n_last"),
        F.col("next_page_id").alias("_n_next"),
        F.col("num").alias("_n_num"),
    )
    j = s.join(n, "page_id", "full")
    has_stored = F.col("_s_num").isNotNull()
    id_type = stored.schema["last_page_id"].dataType
    return j.select(
        "page_id",
        F.when(has_stored, F.col("_s_last")).otherwise(F.col("_n_last").cast(id_type)).alias("last_page_id"),
        F.when(has_stored, F.col("_s_next")).otherwise(F.col("_n_next").cast(id_type)).alias("next_page_id"),
        (F.coalesce("_s_num", F.lit(0)) + F.coalesce("_n_num", F.lit(0))).cast("long").alias("num"),
    )
