"""Course-learning progress records: typed parsing and quarantine.

A record is a JSON object with integer ids ``userId, cwareId, videoId,
chapterId, edutypeId, subjectId``, ``sourceType`` text, ``speed``, the start
and end times ``ts, te`` (epoch milliseconds) and positions ``ps, pe``
(seconds into the video). Integers may arrive as JSON integers or as strings
of digits; anything else is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions.json import is_json_object, text_fields_schema
from learnpulse.functions.text import strict_int
from learnpulse.sources.tables import RECORD_ID, distinct_records

LEARN_TYPES = {
    "userId": "int",
    "cwareId": "int",
    "videoId": "int",
    "chapterId": "int",
    "edutypeId": "int",
    "subjectId": "int",
    "sourceType": "string",
    "speed": "int",
    "ts": "bigint",
    "te": "bigint",
    "ps": "int",
    "pe": "int",
}
LEARN_FIELDS = list(LEARN_TYPES)


def _typed(records: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """The columns to ``keep`` of each record with ``is_object`` and the twelve typed fields, parsing its value once."""
    # Absent keys and JSON null are both NULL. Text that is no JSON string is NULL too.
    parsed = records.select(
        *keep,
        F.when(is_json_object("value"), F.from_json("value", text_fields_schema(LEARN_FIELDS))).alias("j"),
        F.schema_of_variant(
            F.try_variant_get(F.try_parse_json("value"), "$.sourceType", "variant")
        ).alias("source_kind"),
    )
    j, text = F.col("j"), F.coalesce(F.col("source_kind") == "STRING", F.lit(True))
    typed = [
        (F.when(text, j.getField(n)) if t == "string" else strict_int(j.getField(n), t)).alias(n)
        for n, t in LEARN_TYPES.items()
    ]
    # The generator keeps the optimizer from copying the parse into later filters.
    row = F.struct(j.isNotNull().alias("is_object"), *typed)
    return parsed.select(*keep, F.inline(F.array(row)))


def _reason() -> Column:
    """Why a typed record cannot be used, or NULL."""
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.greatest(*(F.col(n).isNull() for n in LEARN_FIELDS)), F.lit("bad_field"))
        .when((F.col("te") < F.col("ts")) | (F.col("pe") < F.col("ps")), F.lit("bad_range"))
    )


def parse_learn_log(records: DataFrame) -> DataFrame:
    """One row per JSON-object record with its twelve typed fields."""
    parsed = _typed(records).where("is_object").drop("is_object")
    return distinct_records(parsed).select("partition", "offset", *LEARN_FIELDS)


def rejected(records: DataFrame) -> DataFrame:
    """Unusable records: ``bad_json``, then ``bad_field`` (a NULL field), then ``bad_range``."""
    return distinct_records(_typed(records).select(*RECORD_ID, _reason().alias("reason")).where("reason is not null"))


def learn_rejects(records: DataFrame) -> DataFrame:
    """``rejected`` records by their place in the topic."""
    return rejected(records).select("partition", "offset", "reason")


def judged_plays(records: DataFrame) -> DataFrame:
    """Every record with its ``timestamp``, its typed fields and the ``reason`` of ``rejected``; copies stay."""
    return _typed(records, [*RECORD_ID, "timestamp"]).withColumn("reason", _reason())


def usable_plays(records: DataFrame, fields: Sequence[str] = ("userId", "videoId", "ps", "pe")) -> DataFrame:
    """The chosen fields of records that ``learn_rejects`` does not reject, each record once."""
    return distinct_records(_typed(records).where(_reason().isNull()).select(*RECORD_ID, *fields))


def progress(records: DataFrame, videos: DataFrame) -> DataFrame:
    """Watched seconds, distinct seconds and completion per learner and video.

    A usable record plays the seconds ``ps`` to ``pe`` (excluded).
    ``watched_seconds`` counts repeats, ``covered_seconds`` does not, and
    ``completion`` is the covered share of the video's length in ``videos``
    (NULL if that is unknown or not positive).

    Equal plays are counted first. Plays sorted by start then each add what lies
    past the furthest second so far, so no second becomes a row.
    """
    plays = usable_plays(records).groupBy("userId", "videoId", "ps", "pe").agg(F.count(F.lit(1)).alias("n"))
    lengths = videos.select(F.col("videoid").alias("videoId"), F.col("length").cast("long").alias("length"))
    earlier = (
        Window.partitionBy("userId", "videoId").orderBy("ps", "pe").rowsBetween(Window.unboundedPreceding, -1)
    )
    start, end, none = F.greatest("ps", F.max("pe").over(earlier)).cast("long"), F.col("pe").cast("long"), F.lit(0)
    fresh = plays.withColumns({"from": start, "to": end}).join(lengths, "videoId", "left")
    inside = F.least("to", "length") - F.greatest("from", none.cast("long"))
    return (
        fresh.groupBy("userId", "videoId")
        .agg(
            F.sum((F.col("to") - F.col("ps")) * F.col("n")).alias("watched_seconds"),
            F.sum(F.greatest(F.col("to") - F.col("from"), none)).alias("covered_seconds"),
            F.sum(F.greatest(inside, none)).alias("seen"),
            F.first("length").alias("length"),
        )
        .select(
            "userId",
            "videoId",
            "watched_seconds",
            "covered_seconds",
            F.when(F.col("length") > 0, F.col("seen") / F.col("length")).alias("completion"),
        )
    )
