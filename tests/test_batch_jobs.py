"""Batch jobs against their SQL statements of the same result, run in DuckDB."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnpulse.plans import pages, quiz, records, state, streams
from tests.helpers import assert_same_rows



def stamped_rows(spark, data_dir):
    return state.update_timestamp(spark, data_dir, dt.datetime(2026, 4, 1, 8, 30, 15, 750000, tzinfo=dt.timezone.utc))


CASES = [
    (quiz.quiz_mastery, quiz.QUIZ_MASTERY_SQL),
    (quiz.quiz_attempts, quiz.QUIZ_ATTEMPTS_SQL),
    (quiz.quiz_correct, quiz.QUIZ_CORRECT_SQL),
    (quiz.quiz_correct_rate, quiz.QUIZ_CORRECT_RATE_SQL),
    (quiz.quiz_first_seen, quiz.QUIZ_FIRST_SEEN_SQL),
    (quiz.quiz_question_history, quiz.QUIZ_QUESTION_HISTORY_SQL),
    (quiz.field_count_filter, quiz.SIX_FIELD_LINES_SQL),
    (quiz.parse_quiz_log, quiz.PARSE_QUIZ_LOG_SQL),
    (quiz.typed_ids, quiz.TYPED_IDS_SQL),
    (quiz.quiz_log_quarantine, quiz.QUIZ_QUARANTINE_SQL),
    (pages.ip_range_check, pages.IP_RANGE_CHECK_SQL),
    (pages.region_field, pages.REGION_FIELD_SQL),
    (records.record_dedup, records.RECORD_DEDUP_SQL),
    (records.record_payload, records.RECORD_PAYLOAD_SQL),
    (records.day_bucket, records.DAY_BUCKET_SQL),
    (streams.stream_preview, streams.STREAM_PREVIEW_SQL),
    (records.consumer_lag, records.CONSUMER_LAG_SQL),
    (streams.resume_from_offsets, streams.RESUME_FROM_OFFSETS_SQL),
    (records.offset_ledger, records.OFFSET_LEDGER_SQL),
    (records.strip_numbering, records.STRIP_NUMBERING_SQL),
    (state.composite_key, state.COMPOSITE_KEY_SQL),
    (state.percent_format, state.PERCENT_FORMAT_SQL),
    (state.safe_ratio_job, state.SAFE_RATIO_SQL),
    (state.state_table_scan, state.STATE_TABLE_SCAN_SQL),
    (stamped_rows, state.UPDATE_TIMESTAMP_SQL),
    (state.stored_quiz_consistency, state.STORED_QUIZ_CONSISTENCY_SQL),
    (state.keyed_update, state.KEYED_UPDATE_SQL),
    (state.snapshot_overwrite, state.SNAPSHOT_OVERWRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, duck, job, sql):
    assert_same_rows(job(spark, small_dir), duck.execute(sql).df())


def test_quiz_mastery_counts_each_record_once_and_hot_key_whole(spark, small_dir):
    m = quiz.quiz_mastery(spark, small_dir)
    hot = m.where((F.col("userid") == 88888) & (F.col("courseid") == 12) & (F.col("pointid") == 1207)).first()
    assert hot is not None and hot.qz_sum > 1000
    assert m.where(F.col("mastery_rate") > 1).count() >= 1


def test_mastery_split_and_merged_equals_whole(spark, small_dir):
    """Totals of two halves of the records, merged, equal the totals of all records."""
    from learnpulse.operators import merge
    from learnpulse.operators import quiz as q
    from learnpulse.sources.tables import read_records

    recs = read_records(spark, small_dir, "qz_records")
    whole = q.quiz_totals(q.quiz_answers(recs))
    a = q.quiz_totals(q.quiz_answers(recs.where(F.col("offset") % 2 == 0)))
    b = q.quiz_totals(q.quiz_answers(recs.where(F.col("offset") % 2 == 1)))
    merged = merge.merge_with_history(a, b.select("userid", "courseid", "pointid", "qz_sum", "qz_istrue"))
    only_b = b.join(a, ["userid", "courseid", "pointid"], "left_anti").select(
        "userid", "courseid", "pointid", "qz_sum", "qz_istrue"
    )
    cols = ["userid", "courseid", "pointid", "qz_sum", "qz_istrue"]
    got = sorted(map(tuple, merged.unionByName(only_b).select(*cols).collect()))
    assert got == sorted(map(tuple, whole.select(*cols).collect()))


def test_province_merge_law(spark, small_dir):
    """Merging deltas one by one equals merging their union."""
    from learnpulse.operators import geo, merge, page
    from learnpulse.sources.tables import read_records, read_table

    recs = read_records(spark, small_dir, "page_records")
    ranges = read_table(spark, small_dir, "ip_ranges")
    hist = read_table(spark, small_dir, "tmp_city_num_detail")

    def clicks(r):
        return geo.province_clicks(page.page_events(r, ["ip"]), ranges)

    step = merge.merge_counts(merge.merge_counts(hist, clicks(recs.where(F.col("partition") < 3))),
                              clicks(recs.where(F.col("partition") >= 3)))
    once = merge.merge_counts(hist, clicks(recs))
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, once.collect()))


def test_keyed_upsert_is_repeat_safe(spark, small_dir):
    from learnpulse.sinks.upsert import keyed_upsert
    from learnpulse.sources.tables import read_table

    target = read_table(spark, small_dir, "qz_point_detail")
    rows = quiz.quiz_mastery(spark, small_dir).withColumn("updatetime", F.lit("2026-04-01 00:00:00"))
    cols = ["qz_sum", "qz_count", "qz_istrue", "correct_rate", "mastery_rate", "updatetime"]
    once = keyed_upsert(target, rows, ["userid", "courseid", "pointid"], cols)
    twice = keyed_upsert(once, rows, ["userid", "courseid", "pointid"], cols)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    kept = once.join(target.select("userid", "courseid", "pointid", "createtime"), ["userid", "courseid", "pointid", "createtime"])
    assert kept.count() == target.count()
