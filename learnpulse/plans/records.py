"""Jobs about records themselves: identity, payload, day folders, positions and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnpulse.functions.text import strip_numbering as clean_numbering
from learnpulse.functions.times import day_bucket as day_of, epoch_millis
from learnpulse.operators import learn, offsets, signup, study
from learnpulse.session import run_folder
from learnpulse.sinks.tables import written
from learnpulse.sources.tables import (
    QUIZ_GROUP,
    RECORD_COLUMNS,
    RECORD_ID,
    distinct_records,
    read_records,
    read_table,
)
from learnpulse.sources.tables import record_payload as payload

QUIZ_RECORDS = "qz_records"
PAGE_RECORDS = "page_records"
LEDGER = "offset_manager"


def record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quiz record once, all columns, when the landing wrote some runs twice."""
    return distinct_records(read_records(spark, data_dir, QUIZ_RECORDS)).select(*RECORD_COLUMNS)


def record_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload(read_records(spark, data_dir, QUIZ_RECORDS))


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch milliseconds of each record and its ``yyyyMMdd`` day in the session zone."""
    recs = distinct_records(read_records(spark, data_dir, QUIZ_RECORDS).select(*RECORD_ID, "timestamp"))
    ms = epoch_millis("timestamp")
    return recs.select("partition", "offset", ms.alias("ms"), day_of(ms).alias("day"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each saved quiz and page position trails the end of its partition."""
    bounds = offsets.partition_bounds(
        read_records(spark, data_dir, QUIZ_RECORDS)
        .select("topic", "partition", "offset")
        .unionByName(read_records(spark, data_dir, PAGE_RECORDS).select("topic", "partition", "offset"))
    )
    return offsets.consumer_lag(read_table(spark, data_dir, LEDGER), bounds)


def offset_ledger(spark: SparkSession, data_dir: str, group: str = QUIZ_GROUP) -> DataFrame:
    """The ledger after consuming the whole quiz topic under ``group``."""
    recs = read_records(spark, data_dir, QUIZ_RECORDS).select("topic", "partition", "offset")
    updates = offsets.next_offsets(recs, group)
    ledger = offsets.upsert_ledger(read_table(spark, data_dir, LEDGER), updates)
    return written(spark, ledger, run_folder(spark, "offset_ledger"), LEDGER)


def strip_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration lines with leading numbering and stray dots removed."""
    recs = distinct_records(read_records(spark, data_dir, "register_records").select(*RECORD_ID, "value"))
    return recs.where(F.col("value").isNotNull()).select(
        "partition", "offset", clean_numbering("value").alias("cleaned")
    )


def parse_learn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return learn.parse_learn_log(read_records(spark, data_dir, "learn_records"))


def learn_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable course-learning records with one reason each, as written to a quarantine table."""
    rejects = learn.learn_rejects(read_records(spark, data_dir, "learn_records"))
    return written(spark, rejects, run_folder(spark, "learn_log_quarantine"), "learn_quarantine")


def learn_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched seconds and completion per learner and video."""
    return learn.progress(read_records(spark, data_dir, "learn_records"), read_table(spark, data_dir, "videos"))


def video_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many learners watched each minute of each video."""
    return study.video_audience(read_records(spark, data_dir, "learn_records"), read_table(spark, data_dir, "videos"))


def signup_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """New learners who watch a video and answer a quiz within a week, per sign-up day and channel."""
    tables = (read_records(spark, data_dir, t) for t in ("register_records", QUIZ_RECORDS, "learn_records"))
    return study.signup_activation(*tables)


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, how long and with what each learner studies."""
    tables = (read_records(spark, data_dir, t) for t in (PAGE_RECORDS, QUIZ_RECORDS, "learn_records"))
    return study.study_sessions(*tables)


def register_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per day and channel."""
    return signup.daily(read_records(spark, data_dir, "register_records"))


RECORD_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
FROM qz_records
"""

RECORD_PAYLOAD_SQL = """
SELECT DISTINCT "partition", "offset", key, value FROM qz_records
"""

DAY_BUCKET_SQL = """
SELECT DISTINCT "partition", "offset", epoch_us("timestamp") // 1000 AS ms,
       strftime(make_timestamp((epoch_us("timestamp") // 1000) * 1000), '%Y%m%d') AS day
FROM qz_records
"""

CONSUMER_LAG_SQL = """
WITH b AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM (SELECT topic, "partition", "offset" FROM qz_records
        UNION ALL SELECT topic, "partition", "offset" FROM page_records)
  GROUP BY topic, "partition"
), l AS (SELECT DISTINCT groupid, topic, "partition", untilOffset FROM offset_manager)
SELECT l.groupid, l.topic, l."partition", l.untilOffset, b.end_offset,
       CAST(greatest(b.end_offset - greatest(l.untilOffset, b.first_offset), 0) AS BIGINT) AS lag
FROM l JOIN b ON l.topic = b.topic AND l."partition" = b."partition"
"""

OFFSET_LEDGER_SQL = """
WITH n AS (
  SELECT 'qz_point_group' AS groupid, topic, "partition", max("offset") + 1 AS untilOffset
  FROM qz_records GROUP BY topic, "partition"
)
SELECT * FROM n
UNION ALL
SELECT DISTINCT o.groupid, o.topic, o."partition", o.untilOffset FROM offset_manager o
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.groupid = o.groupid AND n.topic = o.topic
                  AND n."partition" = o."partition")
"""

STRIP_NUMBERING_SQL = r"""
SELECT DISTINCT "partition", "offset",
  CASE WHEN regexp_matches(value, '^[0-9]')
       THEN replace(regexp_replace(value, '^[0-9]+', ''), '.', '')
       WHEN starts_with(value, '.') THEN '.' || replace(substr(value, 2), '.', '')
       ELSE replace(value, '.', '') END AS cleaned
FROM register_records WHERE value IS NOT NULL
"""
