"""Hand-worked cases on small record tables the tests build, odd rows included.

All records here are made up for the tests; some are deliberately malformed
(cut-off JSON, bad ids, wrong field counts) to exercise the quarantine rules.
"""

import datetime as dt

from pyspark.sql import functions as F

from learnpulse.operators import geo, page, quiz
from learnpulse.sources.tables import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def records(spark, values, topic="t", partition=0, copies=()):
    """Record rows for ``values`` at offsets 0.., plus identical copies of the offsets in ``copies``."""
    rows = [(topic, partition, i, T0, None, v) for i, v in enumerate(values)]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_quiz_mastery_two_batches(spark):
    t = "\t"
    batch1 = [
        t.join(["1", "10", "100", "q1", "1", "2024-01-01 10:00:05"]),
        t.join(["1", "10", "100", "q2", "0", "2024-01-01 10:00:01"]),
        t.join(["1", "10", "100", "q1", "1", "2024-01-01 10:00:09"]),
        t.join(["2", "10", "100", "q1", "0", "2024-01-01 10:00:02"]),
    ]
    batch2 = [
        t.join(["1", "10", "100", "q2", "1", "2024-01-01 09:59:00"]),
        t.join(["1", "10", "100", "q3", "true", "2024-01-01 10:01:00"]),
    ]
    first = quiz.quiz_totals(quiz.quiz_answers(records(spark, batch1, copies=[0, 0])))
    r = first.where("userid = 1").first()
    assert (r.qz_sum, r.qz_count, r.qz_istrue, r.createtime) == (3, 2, 2, "2024-01-01 10:00:01")
    assert abs(r.correct_rate - 2 / 3) < 1e-12 and abs(r.mastery_rate - (2 / 30) * (2 / 3)) < 1e-15
    both = quiz.quiz_totals(quiz.quiz_answers(records(spark, batch1 + batch2)))
    r = both.where("userid = 1").first()
    assert (r.qz_sum, r.qz_count, r.qz_istrue, list(r.questions)) == (5, 3, 3, ["q1", "q2", "q3"])
    assert r.createtime == "2024-01-01 09:59:00" and r.correct_rate == 0.6
    r2 = both.where("userid = 2").first()
    assert (r2.qz_sum, r2.qz_istrue, r2.correct_rate, r2.mastery_rate) == (1, 0, 0.0, 0.0)


def test_mastery_is_not_capped(spark):
    t = "\t"
    lines = [t.join(["7", "1", "1", f"q{i}", "1", "2024-01-01 00:00:00"]) for i in range(33)]
    r = quiz.quiz_totals(quiz.quiz_answers(records(spark, lines))).first()
    assert r.qz_count == 33 and abs(r.mastery_rate - 1.1) < 1e-12


def test_quiz_line_validity_and_reasons(spark):
    t = "\t"
    values = [
        t.join(["1", "2", "3", "q", "1", "t"]),
        t.join(["1", "2", "3", "q", "1", "t"]) + t + t,
        t.join(["1", "2", "3", "", "1", "t"]),
        t.join(["1", "2", "3", "q", "1", ""]),
        t.join(["1", "2", "3", "q", "1", "t", "x"]),
        t.join(["u", "2", "3", "q", "1", "t"]),
        None,
        "",
        t.join(["+1", "-2", "003", "q", "1", "t"]),
    ]
    recs = records(spark, values, copies=[5, 6])
    kept = {r.offset for r in quiz.quiz_answers(recs).collect()}
    assert kept == {0, 1, 2, 8}
    reasons = {r.offset: r.reason for r in quiz.quiz_rejects(recs).collect()}
    assert reasons == {3: "field_count", 4: "field_count", 5: "bad_id", 6: "null_value", 7: "field_count"}
    typed = quiz.quiz_answers(recs).where("offset = 8").first()
    assert (typed.userid, typed.courseid, typed.pointid) == (1, -2, 3)


def test_page_json_rules(spark):
    values = [
        '{"page_id": 1}',
        '{"page_id": "1"}',
        '{"page_id": null}',
        "{bad",
        "[1]",
        "",
        None,
        "{'page_id': '2', 'ip': '1.0.0.1'}",
        '{"Page_id": 3, "x": 1}',
    ]
    recs = records(spark, values, copies=[0])
    ev = {r.offset: r for r in page.page_events(recs).collect()}
    assert set(ev) == {0, 1, 2, 7, 8}
    assert ev[0].page_id == "1" and ev[0].uid == "" and ev[0].ip == ""
    assert ev[1].page_id == "1"
    assert ev[2].page_id is None
    assert ev[7].page_id == "2" and ev[7].ip == "1.0.0.1"
    assert ev[8].page_id == ""
    valid = {r.offset: r.valid for r in page.json_validity(recs).collect()}
    assert valid == {0: True, 1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: True, 8: True}
    reasons = {r.offset: r.reason for r in page.page_rejects(recs).collect()}
    assert reasons == {2: "bad_page_id", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "bad_json",
                       0: "bad_page_id", 1: "bad_page_id", 7: "bad_page_id", 8: "bad_page_id"}


def _views(spark, counts):
    rows = [(p, 0, 0, n) for p, n in counts.items()]
    return spark.createDataFrame(rows, "page_id int, last_page_id int, next_page_id int, num long")


def test_funnel_rates(spark):
    cases = [
        ({1: 8, 2: 1}, {1: "100%", 2: "12%"}),
        ({1: 8, 2: 3, 3: 2}, {1: "100%", 2: "38%", 3: "67%"}),
        ({2: 2, 3: 25}, {2: "0%", 3: "1,250%"}),
        ({1: 4, 3: 1, 9: 5}, {1: "100%", 3: "0%", 9: None}),
    ]
    for counts, expected in cases:
        got = {r.page_id: r.jump_rate for r in page.funnel_rates(_views(spark, counts)).collect()}
        assert got == expected


def test_view_counts_keep_smallest_neighbour_pair(spark):
    rows = [(1, 2, 9), (0, 2, 5), (0, 2, 3), (4, 2, 0), (-1, 3, 2)]
    df = spark.createDataFrame(rows, "last_page_id int, page_id int, next_page_id int")
    got = {r.page_id: (r.last_page_id, r.next_page_id, r.num) for r in page.view_counts(df).collect()}
    assert got == {2: (0, 3, 4), 3: (-1, 2, 1)}


def test_ip_lookup_across_buckets(spark):
    ranges = spark.createDataFrame(
        [(16777216, 16843007, "A|0|P1|c|i"), (16843008, 16843263, "B|0"), (200, 100, "bad|0|x|y|z")],
        "start_ip long, end_ip long, region string",
    )
    ips = ["1.0.0.0", "1.1.0.255", "1.0.200.7", "1.1.1.0", "1.2.3", "1.0.0.256", "", None, "9.9.9.9"]
    events = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "offset long, ip string")
    located = geo.locate(geo.with_ip_number(events), ranges)
    got = {r.offset: r.province for r in located.collect()}
    assert got == {0: "P1", 1: "P1", 2: "P1", 3: "", 4: None, 5: None, 6: None, 7: None, 8: None}
    assert located.count() == len(ips)
    report = {r.reason: (r.num, r.distinct_ips) for r in geo.unresolved_report(events, ranges).collect()}
    assert report == {"bad_text": (4, 3), "no_range": (1, 1)}


def test_range_problems(spark):
    ranges = spark.createDataFrame(
        [
            (0, 10, "a|b|c|d|e"),
            (5, 20, "a|b|c|d|e"),
            (30, 25, "a|b|c|d|e"),
            (40, 50, "a|b|c"),
            (16777216 * 3, 16777216 * 5, "a|b|c|d|e"),
            (16777216 * 4 + 7, 16777216 * 4 + 9, "a|b|c|d|e"),
            (4294967290, 4294967296, "a|b|c|d|e"),
        ],
        "start_ip long, end_ip long, region string",
    )
    got = {r.start_ip: r.problem for r in geo.range_problems(ranges).collect()}
    assert got == {
        0: "overlap",
        5: "overlap",
        30: "bad_bounds",
        40: "short_region",
        16777216 * 3: "overlap",
        16777216 * 4 + 7: "overlap",
        4294967290: "bad_bounds",
    }


def test_top_provinces_ties_by_name(spark):
    clicks = spark.createDataFrame([("B", 5), ("A", 5), ("C", 4), ("D", 4), ("É", 5)], "province string, num long")
    assert [r.province for r in geo.top_provinces(clicks, 3).collect()] == ["A", "B", "É"]


def test_plans_stay_in_the_jvm(spark, small_dir):
    from learnpulse.plans import pages, quiz as quiz_jobs

    for job in (quiz_jobs.quiz_mastery, pages.page_funnel, pages.province_clicks, pages.ip_to_province):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoopJoin" not in plan
    top = pages.top_provinces(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top
    located = pages.ip_to_province(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in located


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    from learnpulse.plans import state

    plan = state.state_table_scan(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(courseid), EqualTo(courseid,12)]" in plan
    assert "mastery_rate" not in plan.split("ReadSchema")[1]


def test_odd_tables_run(spark, odd_dir):
    """Every batch job runs over the small tables with nulls, copies and repeated keys."""
    from learnpulse.plans import pages, quiz as quiz_jobs, records as rec, state

    jobs = [
        quiz_jobs.quiz_mastery, quiz_jobs.quiz_log_quarantine, pages.page_funnel, pages.page_log_quarantine,
        pages.province_clicks, pages.unresolved_ip_report, pages.ip_range_check, rec.consumer_lag,
        rec.offset_ledger, rec.parse_learn_log, rec.learn_log_quarantine, state.stored_quiz_consistency,
        state.quiz_mastery_takeover, state.page_totals_takeover, state.province_totals_takeover,
    ]
    for job in jobs:
        job(spark, odd_dir).collect()
    m = quiz_jobs.quiz_mastery(spark, odd_dir)
    assert m.groupBy("userid", "courseid", "pointid").count().where(F.col("count") > 1).count() == 0
