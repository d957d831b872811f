"""Jobs over the stored serving tables: scans, stamps, checks, merges and take-overs.

Writes go to serving tables under a new run folder of the state root (see
``learnpulse.session``); the stored input tables are only ever read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnpulse.functions.numbers import percent_text, safe_ratio
from learnpulse.functions.text import (
    composite_key as label_of,
)
from learnpulse.functions.text import (
    decode_id_list,
    encode_id_list,
)
from learnpulse.functions.times import format_stamp
from learnpulse.operators import geo, merge, offsets, page, quiz
from learnpulse.operators.quiz import KEY
from learnpulse.session import run_folder
from learnpulse.sinks.tables import ServingTable
from learnpulse.sources.tables import (
    PAGE_GROUP,
    PAGE_TOPIC,
    QUIZ_GROUP,
    QUIZ_TOPIC,
    read_records,
    read_table,
)

HISTORY = "qz_point_history"
DETAIL = "qz_point_detail"
PAGE_TABLE = "page_jump_rate"
PROVINCE_TABLE = "tmp_city_num_detail"
TOP_TABLE = "top_city_num"
LEDGER = "offset_manager"
DETAIL_UPDATE_COLUMNS = ["qz_sum", "qz_count", "qz_istrue", "correct_rate", "mastery_rate", "updatetime"]


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable ``userid_courseid_pointid`` label per stored key."""
    d = read_table(spark, data_dir, DETAIL)
    return d.select(*KEY, label_of(*KEY).alias("label"))


def id_list_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored question id text to a list and back; the round trip is exact."""
    h = read_table(spark, data_dir, HISTORY)
    ids = decode_id_list("questionids")
    return h.select(
        *KEY, ids.alias("ids"), F.size(ids).cast("long").alias("n"), encode_id_list(ids).alias("rejoined")
    )


def percent_format(spark: SparkSession, data_dir: str) -> DataFrame:
    d = read_table(spark, data_dir, DETAIL)
    return d.select(*KEY, "correct_rate", percent_text("correct_rate").alias("pct"))


def safe_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored page's views over the views of the page before it (0 when absent or 0)."""
    p = read_table(spark, data_dir, PAGE_TABLE)
    prev = p.select((F.col("page_id") + F.lit(1)).alias("page_id"), F.col("num").alias("prev_num"))
    return p.select("page_id", "num").join(prev, "page_id", "left").select(
        "page_id", safe_ratio("num", "prev_num").alias("ratio")
    )


def state_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen detail columns for course 12; the filter reaches the Parquet scan."""
    d = read_table(spark, data_dir, DETAIL)
    return d.where(F.col("courseid") == 12).select(*KEY, "qz_sum", "qz_istrue")


def update_timestamp(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Every stored key with the same write stamp ``yyyy-MM-dd HH:mm:ss``, by default of now."""
    d = read_table(spark, data_dir, DETAIL)
    return d.select(*KEY, F.lit(format_stamp(clock, "UTC")).alias("updatetime"))


def stored_quiz_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose stored history and detail rows disagree or exist on one side only."""
    h = read_table(spark, data_dir, HISTORY)
    d = read_table(spark, data_dir, DETAIL)
    hs = h.select(*KEY, F.size(F.array_distinct(decode_id_list("questionids"))).alias("n_ids"), F.lit(True).alias("_h"))
    ds = d.select(*KEY, "qz_sum", "qz_count", "qz_istrue", "correct_rate", "mastery_rate", F.lit(True).alias("_d"))
    j = hs.join(ds, KEY, "full")

    def off(actual, expected):
        return F.abs(actual - expected) > F.lit(1e-9) * F.greatest(F.abs(actual), F.abs(expected))

    exp_rate = F.try_divide(F.col("qz_istrue").cast("double"), F.col("qz_sum"))
    exp_mastery = (F.col("qz_count") / F.lit(30.0)) * F.col("correct_rate")
    rate_bad = F.coalesce(off(F.col("correct_rate"), exp_rate), F.lit(True)) | off(
        F.col("mastery_rate"), exp_mastery
    )
    problem = (
        F.when(F.col("_d").isNull(), F.lit("history_only"))
        .when(F.col("_h").isNull(), F.lit("detail_only"))
        .when(F.col("qz_count") != F.col("n_ids"), F.lit("count_mismatch"))
        .when(rate_bad, F.lit("rate_mismatch"))
    )
    return j.select(*KEY, problem.alias("problem")).where(F.col("problem").isNotNull())


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored province totals plus clicks located in the page topic."""
    events = page.page_events(read_records(spark, data_dir, "page_records"), ["ip"])
    delta = geo.province_clicks(events, read_table(spark, data_dir, "ip_ranges"))
    return merge.merge_counts(read_table(spark, data_dir, PROVINCE_TABLE), delta)


def merge_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals plus the totals of new answers, for keys with new answers."""
    delta = quiz.quiz_totals(quiz.quiz_answers(read_records(spark, data_dir, "qz_records")))
    return merge.merge_with_history(delta, read_table(spark, data_dir, DETAIL))


def question_set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    new_sets = quiz.quiz_totals(quiz.quiz_answers(read_records(spark, data_dir, "qz_records")))
    return merge.question_set_union(new_sets, read_table(spark, data_dir, HISTORY))


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the funnel rates of existing pages 2 and 3 in the stored page table."""
    stored = read_table(spark, data_dir, PAGE_TABLE)
    rated = page.funnel_rates(stored.select("page_id", "last_page_id", "next_page_id", "num"))
    rows = rated.where(F.col("page_id").isin(2, 3)).select("page_id", "jump_rate")
    table = ServingTable(spark, run_folder(spark, "keyed_update"), PAGE_TABLE)
    table.update(rows, ["page_id"], ["jump_rate"], version=0, seed=stored)
    return table.read()


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the top-provinces table with the top 3 of the stored province totals."""
    top = geo.top_provinces(read_table(spark, data_dir, PROVINCE_TABLE), 3)
    table = ServingTable(spark, run_folder(spark, "snapshot_overwrite"), TOP_TABLE)
    table.replace(top, table.next_version())
    return table.read()


def keyed_upsert(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Upsert the mastery of the quiz topic into the stored detail table."""
    stored = read_table(spark, data_dir, DETAIL)
    rows = quiz.mastery_table(quiz.quiz_totals(quiz.quiz_answers(read_records(spark, data_dir, "qz_records"))))
    stamp = format_stamp(clock, "UTC")
    rows = rows.withColumn("updatetime", F.lit(stamp))
    table = ServingTable(spark, run_folder(spark, "keyed_upsert"), DETAIL)
    table.upsert(rows, KEY, DETAIL_UPDATE_COLUMNS, version=0, seed=stored)
    return table.read()


def _new_records(spark: SparkSession, data_dir: str, name: str, group: str, topic: str) -> DataFrame:
    recs = read_records(spark, data_dir, name)
    return offsets.resume_from_offsets(recs, read_table(spark, data_dir, LEDGER), group, topic)


def quiz_mastery_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stream of the same name arrives at, from the landed answers in one batch."""
    new = _new_records(spark, data_dir, "qz_records", QUIZ_GROUP, QUIZ_TOPIC)
    totals = quiz.quiz_totals(quiz.quiz_answers(new, dedup=False))
    return merge.take_over_quiz(
        totals, read_table(spark, data_dir, HISTORY), read_table(spark, data_dir, DETAIL)
    )


def province_totals_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stream of the same name arrives at, from the landed clicks in one batch."""
    new = _new_records(spark, data_dir, "page_records", PAGE_GROUP, PAGE_TOPIC)
    delta = geo.province_clicks(page.page_events(new, ["ip"], dedup=False), read_table(spark, data_dir, "ip_ranges"))
    return merge.merge_counts(read_table(spark, data_dir, PROVINCE_TABLE), delta)


def page_totals_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stream of the same name arrives at, from the landed views in one batch."""
    new = _new_records(spark, data_dir, "page_records", PAGE_GROUP, PAGE_TOPIC)
    views = page.view_counts(page.funnel_rows(new, dedup=False))
    merged = merge.take_over_pages(read_table(spark, data_dir, PAGE_TABLE), views)
    return page.funnel_rates(merged)


COMPOSITE_KEY_SQL = """
SELECT userid, courseid, pointid, concat_ws('_', userid, courseid, pointid) AS label FROM qz_point_detail
"""

PERCENT_FORMAT_SQL = """
SELECT userid, courseid, pointid, correct_rate,
       format('{:,}', CAST(round_even(correct_rate * 100, 0) AS BIGINT)) || '%' AS pct
FROM qz_point_detail
"""

SAFE_RATIO_SQL = """
SELECT a.page_id, coalesce(CASE WHEN b.num = 0 THEN NULL ELSE a.num::DOUBLE / b.num END, 0.0) AS ratio
FROM page_jump_rate a LEFT JOIN page_jump_rate b ON b.page_id = a.page_id - 1
"""

STATE_TABLE_SCAN_SQL = """
SELECT userid, courseid, pointid, qz_sum, qz_istrue FROM qz_point_detail WHERE courseid = 12
"""

# With the clock at 2026-04-01 08:30:15.
UPDATE_TIMESTAMP_SQL = """
SELECT userid, courseid, pointid, '2026-04-01 08:30:15' AS updatetime FROM qz_point_detail
"""

SNAPSHOT_OVERWRITE_SQL = """
SELECT province, num FROM tmp_city_num_detail ORDER BY num DESC, province LIMIT 3
"""

KEYED_UPDATE_SQL = """
WITH n AS (SELECT page_id, num FROM page_jump_rate),
r AS (
  SELECT p.page_id,
    CASE WHEN p.page_id = 2 THEN coalesce((SELECT num FROM n WHERE page_id = 1), 0)
         WHEN p.page_id = 3 THEN coalesce((SELECT num FROM n WHERE page_id = 2), 0) END AS den,
    p.num
  FROM page_jump_rate p
)
SELECT p.page_id, p.last_page_id, p.next_page_id, p.num,
  CASE WHEN p.page_id IN (2, 3) THEN
         format('{:,}', CAST(round_even(CASE WHEN r.den = 0 THEN 0.0 ELSE r.num::DOUBLE / r.den END * 100, 0) AS BIGINT)) || '%'
       ELSE p.jump_rate END AS jump_rate
FROM page_jump_rate p JOIN r ON p.page_id = r.page_id
"""

STORED_QUIZ_CONSISTENCY_SQL = """
WITH h AS (SELECT DISTINCT userid, courseid, pointid,
             len(list_distinct(string_split(questionids, ','))) AS n_ids FROM qz_point_history),
d AS (SELECT DISTINCT * FROM qz_point_detail),
j AS (SELECT coalesce(h.userid, d.userid) AS userid, coalesce(h.courseid, d.courseid) AS courseid,
             coalesce(h.pointid, d.pointid) AS pointid, h.n_ids, d.qz_sum, d.qz_count, d.qz_istrue,
             d.correct_rate, d.mastery_rate, h.userid IS NOT NULL AS has_h, d.userid IS NOT NULL AS has_d
      FROM h FULL JOIN d ON h.userid = d.userid AND h.courseid = d.courseid AND h.pointid = d.pointid)
SELECT userid, courseid, pointid,
  CASE WHEN NOT has_d THEN 'history_only'
       WHEN NOT has_h THEN 'detail_only'
       WHEN qz_count <> n_ids THEN 'count_mismatch'
       WHEN qz_sum = 0
         OR abs(correct_rate - qz_istrue::DOUBLE / qz_sum) > 1e-9 * greatest(abs(correct_rate), abs(qz_istrue::DOUBLE / qz_sum))
         OR abs(mastery_rate - (qz_count::DOUBLE / 30) * correct_rate) > 1e-9 * greatest(abs(mastery_rate), abs((qz_count::DOUBLE / 30) * correct_rate))
       THEN 'rate_mismatch' END AS problem
FROM j WHERE problem IS NOT NULL
"""
