"""Quiz jobs over the landed quiz topic (``qz_records``).

Each job reads whole tables from ``data_dir`` and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the tables
registered as views under their names; the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnpulse.functions.text import field_count
from learnpulse.operators import quiz
from learnpulse.operators.quiz import KEY
from learnpulse.session import run_folder
from learnpulse.sinks.tables import written
from learnpulse.sources.tables import RECORD_ID, distinct_records, read_records

QUIZ_RECORDS = "qz_records"


def _answers(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Valid answers; naming the ``fields`` a job needs keeps the others out of the shuffle."""
    return quiz.quiz_answers(read_records(spark, data_dir, QUIZ_RECORDS), fields=fields or quiz.ANSWER_FIELDS)


def field_count_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz lines with exactly six tab-separated fields; the value is returned unchanged."""
    recs = read_records(spark, data_dir, QUIZ_RECORDS).select(*RECORD_ID, "value")
    return distinct_records(quiz.six_field_lines(recs)).select("partition", "offset", "value")


def parse_quiz_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept quiz lines split into their six text fields."""
    recs = read_records(spark, data_dir, QUIZ_RECORDS).select(*RECORD_ID, "value")
    parsed = distinct_records(quiz.parse_quiz_lines(recs))
    return parsed.select("partition", "offset", *quiz.QUIZ_FIELDS)


def typed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer user, course and point ids of kept lines whose ids are valid."""
    recs = read_records(spark, data_dir, QUIZ_RECORDS).select(*RECORD_ID, "value")
    typed = quiz.typed_ids(quiz.parse_quiz_lines(recs))
    return distinct_records(typed.select(*RECORD_ID, *KEY)).select("partition", "offset", *KEY)


def quiz_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected quiz records with their first failing reason, as written to a quarantine table."""
    rejects = quiz.quiz_rejects(read_records(spark, data_dir, QUIZ_RECORDS))
    rejects = rejects.select("partition", "offset", "value", "reason")
    return written(spark, rejects, run_folder(spark, "quiz_log_quarantine"), "quiz_quarantine")


def quiz_point_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` learners of each knowledge point by mastery."""
    return quiz.point_leaders(quiz.quiz_totals(_answers(spark, data_dir)), n)


def quiz_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _answers(spark, data_dir, *KEY).groupBy(*KEY).agg(F.count(F.lit(1)).alias("qz_sum"))


def quiz_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = _answers(spark, data_dir, *KEY, "istrue")
    return answers.groupBy(*KEY).agg(F.count_if(F.col("istrue") == "1").alias("qz_istrue"))


def quiz_correct_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = quiz.quiz_totals(_answers(spark, data_dir))
    return totals.select(*KEY, "qz_sum", "qz_istrue", "correct_rate")


def quiz_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return quiz.quiz_totals(_answers(spark, data_dir)).select(*KEY, "createtime")


def quiz_question_history(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = quiz.quiz_totals(_answers(spark, data_dir))
    return totals.select(*KEY, F.array_join("questions", ",").alias("questionids"), "qz_count")


def quiz_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, distinct questions, correct answers, accuracy and mastery per key."""
    return quiz.mastery_table(quiz.quiz_totals(_answers(spark, data_dir)))


# Valid answers, each record once, in SQL: six fields after trailing tabs are
# stripped, and integer ids.
QUIZ_ANSWERS_SQL = r"""
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM qz_records
), split AS (
  SELECT *, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM recs WHERE value IS NOT NULL
), answers AS (
  SELECT "partition", "offset",
         TRY_CAST(f[1] AS INTEGER) AS userid, TRY_CAST(f[2] AS INTEGER) AS courseid,
         TRY_CAST(f[3] AS INTEGER) AS pointid, f[4] AS questionid, f[5] AS istrue,
         f[6] AS createtime
  FROM split
  WHERE len(f) = 6
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)
"""

QUIZ_TOTALS_SQL = (
    QUIZ_ANSWERS_SQL
    + r"""
, totals AS (
  SELECT userid, courseid, pointid,
         CAST(count(*) AS BIGINT) AS qz_sum,
         CAST(count(DISTINCT questionid) AS BIGINT) AS qz_count,
         CAST(count(*) FILTER (WHERE istrue = '1') AS BIGINT) AS qz_istrue,
         array_to_string(list_sort(list(DISTINCT questionid)), ',') AS questionids,
         min(createtime) AS createtime
  FROM answers GROUP BY userid, courseid, pointid
), rated AS (
  SELECT *, qz_istrue::DOUBLE / qz_sum AS correct_rate FROM totals
), mastery AS (
  SELECT *, (qz_count::DOUBLE / 30) * correct_rate AS mastery_rate FROM rated
)
"""
)

QUIZ_MASTERY_SQL = QUIZ_TOTALS_SQL + """
SELECT userid, courseid, pointid, qz_sum, qz_count, qz_istrue, correct_rate, mastery_rate, createtime
FROM mastery
"""
QUIZ_ATTEMPTS_SQL = QUIZ_TOTALS_SQL + "SELECT userid, courseid, pointid, qz_sum FROM mastery"
QUIZ_CORRECT_SQL = QUIZ_TOTALS_SQL + "SELECT userid, courseid, pointid, qz_istrue FROM mastery"
QUIZ_CORRECT_RATE_SQL = (
    QUIZ_TOTALS_SQL + "SELECT userid, courseid, pointid, qz_sum, qz_istrue, correct_rate FROM mastery"
)
QUIZ_FIRST_SEEN_SQL = QUIZ_TOTALS_SQL + "SELECT userid, courseid, pointid, createtime FROM mastery"
QUIZ_QUESTION_HISTORY_SQL = (
    QUIZ_TOTALS_SQL + "SELECT userid, courseid, pointid, questionids, qz_count FROM mastery"
)
TYPED_IDS_SQL = QUIZ_ANSWERS_SQL + 'SELECT "partition", "offset", userid, courseid, pointid FROM answers'

SIX_FIELD_LINES_SQL = r"""
SELECT DISTINCT "partition", "offset", value FROM qz_records
WHERE value IS NOT NULL AND len(string_split(regexp_replace(value, '\t+$', ''), chr(9))) = 6
"""

PARSE_QUIZ_LOG_SQL = r"""
WITH kept AS (
  SELECT DISTINCT "partition", "offset",
         string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM qz_records WHERE value IS NOT NULL
)
SELECT "partition", "offset", f[1] AS uid, f[2] AS courseid, f[3] AS pointid,
       f[4] AS questionid, f[5] AS istrue, f[6] AS createtime
FROM kept WHERE len(f) = 6
"""

QUIZ_QUARANTINE_SQL = r"""
WITH recs AS (
  SELECT DISTINCT "partition", "offset", value,
         string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM qz_records
), classified AS (
  SELECT "partition", "offset", value,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN len(f) <> 6 THEN 'field_count'
      WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
            AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
            AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
        THEN 'bad_id'
    END AS reason
  FROM recs
)
SELECT * FROM classified WHERE reason IS NOT NULL
"""
