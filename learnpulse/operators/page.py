"""Page views: JSON parsing, quarantine, path and view counts, and the funnel.

A page-view record is a JSON object with text fields
``uid, app_id, device_id, ip, last_page_id, page_id, next_page_id``. Funnel
rows are records whose three page ids are 32-bit integers; a record with bad
page ids still counts for its province (see ``learnpulse.operators.geo``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from learnpulse.functions.json import is_json_object, numbers_as_text, object_keys, text_fields_schema
from learnpulse.functions.numbers import percent_text, safe_ratio
from learnpulse.functions.text import is_strict_int, strict_int
from learnpulse.sources.tables import RECORD_ID, distinct_records

PAGE_FIELDS = ["uid", "app_id", "device_id", "ip", "last_page_id", "page_id", "next_page_id"]
PAGE_IDS = ["last_page_id", "page_id", "next_page_id"]
FUNNEL_STEPS = (1, 2, 3)


def json_validity(records: DataFrame) -> DataFrame:
    """Each record once with ``valid``: its value is one JSON object."""
    return distinct_records(records.select(*RECORD_ID, "value")).select(
        "partition", "offset", is_json_object("value").alias("valid")
    )


def _parsed(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Record identity plus ``_object`` and the chosen fields, parsing each value once.

    The key list and the parsed object are projected on their own, and every
    field is derived from them in the next projection; as both are used more
    than once, the optimizer keeps them as single evaluations.
    """
    keep = [c for c in records.columns if c != "value"]
    once = records.select(
        *keep,
        object_keys("value").alias("_keys"),
        F.from_json(numbers_as_text("value"), text_fields_schema(list(fields))).alias("_j"),
    )
    # The generator keeps the optimizer from copying the parse into later filters.
    row = F.struct(
        F.coalesce(F.col("_keys").isNotNull(), F.lit(False)).alias("_object"),
        *[
            F.when(F.array_contains("_keys", n), F.col("_j").getField(n)).otherwise(F.lit("")).alias(n)
            for n in fields
        ],
    )
    return once.select(*keep, F.inline(F.array(row)))


def _valid_ids() -> Column:
    return is_strict_int("last_page_id") & is_strict_int("page_id") & is_strict_int("next_page_id")


def parse_page_log(records: DataFrame, fields: Sequence[str] = PAGE_FIELDS) -> DataFrame:
    """JSON-object records with the chosen fields as text, before de-duplication.

    Absent keys give empty text and JSON null gives NULL.
    """
    return _parsed(records, fields).where("_object").drop("_object")


def page_events(records: DataFrame, fields: Sequence[str] = PAGE_FIELDS, dedup: bool = True) -> DataFrame:
    """Parsed page views, each record once.

    Each value is parsed once and non-objects are dropped before the
    de-duplicating shuffle.
    """
    parsed = _parsed(records.select(*RECORD_ID, "value"), fields).where("_object").drop("_object")
    return distinct_records(parsed) if dedup else parsed


def view_learners(records: DataFrame) -> DataFrame:
    """Every record with its ``timestamp`` and the ``userid`` of its view, NULL if it has none; copies stay."""
    keep = [*RECORD_ID, "timestamp"]
    userid = F.when(F.col("_object"), strict_int("uid")).alias("userid")
    return _parsed(records.select(*keep, "value"), ["uid"]).select(*keep, userid)


def funnel_rows(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Page views with integer ``last_page_id, page_id, next_page_id``, each record once."""
    parsed = _parsed(records.select(*RECORD_ID, "value"), PAGE_IDS)
    typed = parsed.where(F.col("_object") & _valid_ids()).select(
        *RECORD_ID, *[strict_int(c).alias(c) for c in PAGE_IDS]
    )
    return distinct_records(typed) if dedup else typed


def page_rejects(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Records unusable for the funnel with the first failing reason.

    ``bad_json``: the value is not a JSON object; ``bad_page_id``: a page id is
    NULL, absent or not a 32-bit integer.
    """
    parsed = _parsed(records.select(*RECORD_ID, "value", F.col("value").alias("_line")), PAGE_IDS)
    reason = F.when(~F.col("_object"), F.lit("bad_json")).when(~_valid_ids(), F.lit("bad_page_id"))
    rejected = parsed.select(*RECORD_ID, F.col("_line").alias("value"), reason.alias("reason"))
    rejected = rejected.where(F.col("reason").isNotNull())
    return distinct_records(rejected) if dedup else rejected


def checked_views(records: DataFrame) -> DataFrame:
    """Every record parsed once: ``value``, ``reason``, ``located``, ``ip`` and the three page ids.

    ``reason`` says why a record is unusable for the funnel, and then its page ids
    are NULL. ``located`` tells if its address counts, which takes a JSON object.
    """
    parsed = _parsed(records.select(*RECORD_ID, "value", F.col("value").alias("_line")), ["ip", *PAGE_IDS])
    reason = F.when(~F.col("_object"), F.lit("bad_json")).when(~F.coalesce(_valid_ids(), F.lit(False)), F.lit("bad_page_id"))
    flagged = parsed.withColumn("reason", reason)
    ids = [F.when(F.col("reason").isNull(), strict_int(c)).alias(c) for c in PAGE_IDS]
    return flagged.select(*RECORD_ID, F.col("_line").alias("value"), "reason", F.col("_object").alias("located"), "ip", *ids)


def path_counts(funnel: DataFrame) -> DataFrame:
    """Views per distinct ``(last_page_id, page_id, next_page_id)``."""
    return funnel.groupBy(*PAGE_IDS).agg(F.count(F.lit(1)).alias("num"))


def view_counts(funnel: DataFrame, weight: str | None = None) -> DataFrame:
    """Views per page and its smallest ``(last_page_id, next_page_id)`` pair.

    ``funnel`` is one row per view, or pre-aggregated rows with a ``weight``
    count column (path counts); both give the same totals.
    """
    num = F.count(F.lit(1)) if weight is None else F.sum(weight)
    pair = F.min(F.struct("last_page_id", "next_page_id"))
    return funnel.groupBy("page_id").agg(num.cast("long").alias("num"), pair.alias("pair")).select(
        "page_id", "pair.last_page_id", "pair.next_page_id", "num"
    )


def exit_rates(funnel: DataFrame) -> DataFrame:
    """Views per page, those that end a session (next page 0), and their share."""
    counted = funnel.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("num"), F.count_if(F.col("next_page_id") == 0).alias("exits")
    )
    return counted.select("*", (F.col("exits") / F.col("num")).alias("exit_rate"))


def merge_views(stored: DataFrame, new_views: DataFrame) -> DataFrame:
    """Add new view counts to stored ones; the neighbour pair is the smaller of the two."""
    s = stored.select(
        "page_id", F.struct("last_page_id", "next_page_id").alias("_s_pair"), F.col("num").alias("_s_num")
    )
    n = new_views.select(
        "page_id", F.struct("last_page_id", "next_page_id").alias("_n_pair"), F.col("num").alias("_n_num")
    )
    j = s.join(n, "page_id", "full")
    pair = F.least("_s_pair", "_n_pair")
    num = F.coalesce("_s_num", F.lit(0)) + F.coalesce("_n_num", F.lit(0))
    return j.select(
        "page_id",
        pair.getField("last_page_id").alias("last_page_id"),
        pair.getField("next_page_id").alias("next_page_id"),
        num.cast("long").alias("num"),
    )


def funnel_rates(views: DataFrame, steps: Sequence[int] = FUNNEL_STEPS) -> DataFrame:
    """Add ``jump_rate``: '100%' on the first step, then each step's views over the previous.

    A step without a row counts 0 and a zero denominator gives '0%'; the rate
    can pass 100%. Pages outside the steps get NULL. Each step is compared with
    the step before it in ``steps``, so a missing page is never skipped.
    """
    spark = views.sparkSession
    id_type = views.schema["page_id"].dataType
    step_rows = [(s, steps[i - 1] if i else None, i == 0) for i, s in enumerate(steps)]
    step_schema = StructType(
        [
            StructField("step_id", IntegerType()),
            StructField("prev_id", IntegerType()),
            StructField("is_first", BooleanType()),
        ]
    )
    step_table = spark.createDataFrame(step_rows, step_schema).select(
        F.col("step_id").cast(id_type), F.col("prev_id").cast(id_type), "is_first"
    )
    prev = views.select(F.col("page_id").alias("prev_id"), F.col("num").alias("prev_num"))
    joined = views.join(
        F.broadcast(step_table), views["page_id"] == step_table["step_id"], "left"
    ).join(prev, "prev_id", "left")
    rate = (
        F.when(F.col("is_first"), F.lit("100%"))
        .when(F.col("step_id").isNotNull(), percent_text(safe_ratio("num", "prev_num")))
        .otherwise(F.lit(None).cast("string"))
    )
    return joined.select(
        "page_id", "last_page_id", "next_page_id", "num", rate.alias("jump_rate")
    )


def page_funnel(funnel: DataFrame, steps: Sequence[int] = FUNNEL_STEPS) -> DataFrame:
    """The page table: views per page, a neighbour pair, and the funnel rates."""
    return funnel_rates(view_counts(funnel), steps)
