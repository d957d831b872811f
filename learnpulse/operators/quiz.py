"""Quiz answers: line checks, parsing, quarantine and the mastery aggregates.

A quiz log line has six tab-separated fields
``uid, courseid, pointid, questionid, istrue, createtime``. Trailing tabs are
ignored, interior empty fields count. The first three must be integers
(optional sign, ASCII digits, 32-bit range) and become the key
``(userid, courseid, pointid)``. Only ``istrue == '1'`` is a correct answer and
``createtime`` is compared as text, never parsed.

All aggregates here are built from mergeable parts (counts, minimum, set), so
Spark combines them map-side before the shuffle: a learner holding a large
share of all answers costs one partial row per input partition, not one hot
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions.text import field_count, is_strict_int, strict_int, tab_fields
from learnpulse.sources.tables import RECORD_ID, distinct_records

KEY = ["userid", "courseid", "pointid"]
QUIZ_FIELDS = ["uid", "courseid", "pointid", "questionid", "istrue", "createtime"]
ID_FIELDS = QUIZ_FIELDS[:3]
QUESTIONS_PER_POINT = 30


def six_field_lines(records: DataFrame, n: int = 6) -> DataFrame:
    """Records whose value has exactly ``n`` tab-separated fields (trailing tabs ignored)."""
    return records.where(F.col("value").isNotNull() & (field_count("value") == n))


def _fields(value: Column) -> list[Column]:
    parts = tab_fields(value)
    return [F.get(parts, i).alias(name) for i, name in enumerate(QUIZ_FIELDS)]


def parse_quiz_lines(records: DataFrame) -> DataFrame:
    """Kept lines split into their six text fields, verbatim."""
    kept = six_field_lines(records)
    return kept.select(*[c for c in kept.columns if c != "value"], *_fields(F.col("value")))


def _valid_ids() -> Column:
    return is_strict_int("uid") & is_strict_int("courseid") & is_strict_int("pointid")


def _typed_ids() -> list[Column]:
    return [
        strict_int("uid").alias("userid"),
        strict_int("courseid").alias("courseid"),
        strict_int("pointid").alias("pointid"),
    ]


def typed_ids(parsed: DataFrame) -> DataFrame:
    """Parsed lines with integer ids; a bad id drops only its own row."""
    rest = [c for c in parsed.columns if c not in ID_FIELDS]
    return parsed.where(_valid_ids()).select(*_typed_ids(), *rest)


def _split(records: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """The columns to ``keep``, ``_ok`` (a valid answer), ``_reason`` if not, and the typed fields, splitting each line once."""
    once = records.select(
        *keep, F.col("value").isNotNull().alias("_has"), tab_fields("value").alias("_f")
    )
    f = [F.get(F.col("_f"), i) for i in range(6)]
    typed = once.select(
        *keep,
        "_has",
        (F.col("_has") & (F.size("_f") == 6)).alias("_six"),
        strict_int(f[0]).alias("userid"),
        strict_int(f[1]).alias("courseid"),
        strict_int(f[2]).alias("pointid"),
        f[3].alias("questionid"),
        f[4].alias("istrue"),
        f[5].alias("createtime"),
    )
    ok = F.col("_six") & F.col("userid").isNotNull() & F.col("courseid").isNotNull() & F.col("pointid").isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    reason = F.when(~F.col("_has"), F.lit("null_value")).when(~F.col("_six"), F.lit("field_count")).when(~ok, F.lit("bad_id"))
    # The generator keeps the optimizer from copying the split into later filters.
    row = F.struct(ok.alias("_ok"), reason.alias("_reason"), *KEY, "questionid", "istrue", "createtime")
    return typed.select(*keep, F.inline(F.array(row)))


def answer_learners(records: DataFrame) -> DataFrame:
    """Every record with its ``timestamp`` and its answer's ``userid``, or the ``reason`` of ``quiz_rejects``; copies stay."""
    keep = [*RECORD_ID, "timestamp"]
    return _split(records, keep).select(*keep, F.when(F.col("_ok"), F.col("userid")).alias("userid"), F.col("_reason").alias("reason"))


ANSWER_FIELDS = (*KEY, "questionid", "istrue", "createtime")


def quiz_answers(records: DataFrame, dedup: bool = True, fields: Sequence[str] = ANSWER_FIELDS) -> DataFrame:
    """Valid answers with the chosen fields, each record once.

    Each line is split once, and invalid lines are dropped before the
    de-duplicating shuffle. A source that already delivers each record once (a
    topic stream) passes ``dedup=False``.
    """
    answers = _split(records.select(*RECORD_ID, "value")).where("_ok").select(*RECORD_ID, *fields)
    return distinct_records(answers) if dedup else answers


def quiz_rejects(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Unusable records with the first failing reason, each record once.

    ``null_value``: no value; ``field_count``: not six fields after removing
    trailing tabs; ``bad_id``: uid, courseid or pointid not a 32-bit integer.
    """
    value = F.col("value")
    fields = tab_fields(value)
    ids_ok = F.forall(F.slice(fields, 1, 3), lambda x: is_strict_int(x))
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.size(fields) != 6, F.lit("field_count"))
        .when(~ids_ok, F.lit("bad_id"))
    )
    rejected = records.select(*RECORD_ID, "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return distinct_records(rejected) if dedup else rejected


def quiz_totals(answers: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    """Per key: attempts, correct answers, distinct questions, rates, first time.

    ``qz_sum`` counts answers, ``qz_istrue`` those with ``istrue == '1'``,
    ``questions`` is the sorted set of distinct question texts and ``qz_count``
    its size. ``correct_rate = qz_istrue / qz_sum`` and
    ``mastery_rate = (qz_count / questions_per_point) * correct_rate``, not
    capped. Columns a caller does not select are pruned from the aggregate.
    """
    totals = answers.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.array_sort(F.collect_set("questionid")).alias("questions"),
        F.min("createtime").alias("createtime"),
    )
    return with_rates(
        totals.withColumn("qz_count", F.size("questions").cast("long")), questions_per_point
    )


def with_rates(totals: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    """Add ``correct_rate`` and ``mastery_rate`` from ``qz_sum``, ``qz_istrue``, ``qz_count``.

    A key without answers (``qz_sum == 0``) gets rate 0.
    """
    correct = F.coalesce(F.try_divide(F.col("qz_istrue").cast("double"), F.col("qz_sum")), F.lit(0.0))
    mastery = (F.col("qz_count") / F.lit(float(questions_per_point))) * F.col("correct_rate")
    return totals.withColumn("correct_rate", correct).withColumn("mastery_rate", mastery)


def point_leaders(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` learners with the highest mastery of each knowledge point; of equals the smaller id.

    Mastery is compared as one correctly rounded quotient of whole numbers, so
    equal fractions tie whatever their parts.
    """
    exact = F.col("qz_count") * F.col("qz_istrue") / F.col("qz_sum")
    order = Window.partitionBy("courseid", "pointid").orderBy(exact.desc(), "userid")
    return totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "courseid", "pointid", "rank", "userid", "mastery_rate"
    )


def mastery_table(totals: DataFrame) -> DataFrame:
    """The serving layout of the mastery table (detail columns, no stamps)."""
    return totals.select(
        *KEY, "qz_sum", "qz_count", "qz_istrue", "correct_rate", "mastery_rate", "createtime"
    )
