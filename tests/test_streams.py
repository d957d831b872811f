"""Streams equal batches, across several landings, late copies and restarts.

The landed records are made up for the tests, with deliberately malformed ones.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from learnpulse.operators import activity, geo, offsets, page, quiz, study
from learnpulse.plans import streams
from learnpulse.sinks.tables import ChangeTable, ServingTable
from learnpulse.sources.tables import RECORD_SCHEMA, distinct_records, read_records
from learnpulse.sources.topic_stream import read_landed_stream
from learnpulse.streaming import jobs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
FAST = jobs.Pace(1, None)
QUIZ_COLUMNS = ["userid", "courseid", "pointid", "qz_sum", "qz_count", "qz_istrue", "correct_rate", "mastery_rate", "createtime"]


class Landing:
    """A topic folder that records land in, file by file; ``run`` gives what is new to a job."""

    def __init__(self, spark, folder, topic):
        self.spark, self.topic, self.path = spark, topic, f"{folder}/{topic}.parquet"

    def land(self, values, partition=0, start=0, days=0):
        rows = [
            (self.topic, partition, start + i, T0 + dt.timedelta(days=days, seconds=start + i), None, v) for i, v in enumerate(values)
        ]
        self.spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def run(self, writer, root, name="job"):
        stream = read_landed_stream(self.spark, self.path, files_per_batch=1)
        jobs.run_until_caught_up([jobs.start_batches(stream, writer, root, name, FAST)])

    def records(self):
        return distinct_records(self.spark.read.parquet(self.path))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def quiz_lines(n, user):
    parts = lambda i: (user + i % 3, 1, i % 2, f"q{i % 5}", i % 2, f"2026-03-0{1 + i % 9} 00:00:00")
    return ["\t".join(map(str, parts(i))) for i in range(n)]


def test_offset_ranges(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK_OFFSETS", 4)
    held = [*range(3, 15), 20, 21, 40]
    records = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in held[p:] * 2], "topic string, partition int, offset long")
    ranges = offsets.offset_ranges(records)
    assert {tuple(r) for r in ranges.select(*offsets.RANGE_COLUMNS).collect()} == {
        (t, p, first + (p == 1 and first == 3), last) for t, p in (("t", 0), ("t", 1)) for first, last in ((3, 14), (20, 21), (40, 40))
    }
    asked = spark.createDataFrame([("t", 0, o) for o in range(2, 42)], records.schema)
    assert {r.offset for r in offsets.outside_ranges(asked, ranges).collect()} == set(range(2, 42)) - set(held)


def test_quiz_stream_counts_late_copies_once_across_restarts(spark, tmp_path):
    topic, root = Landing(spark, tmp_path, "qz_log"), str(tmp_path / "run")
    new_writer = lambda: jobs.QuizTablesWriter(spark, root, jobs.ReadPositions(spark, root, "g"))
    first = [*quiz_lines(9, 1), None, "bad"]
    topic.land(first, start=5)
    topic.land(quiz_lines(6, 5), partition=1)
    topic.run(new_writer(), root)
    written = ChangeTable(spark, root, "qz_point_history", [*quiz.KEY, "questionid"])
    assert written.written(0).count() <= 9
    topic.land(first[3:7], start=8)  # a run lands again, long after it was counted
    topic.land(quiz_lines(12, 1)[9:], start=16)
    topic.run(new_writer(), root)
    assert written.written(2).count() == 0
    batch = quiz.quiz_totals(quiz.quiz_answers(topic.records()))
    streamed = jobs.read_quiz_tables(spark, root)
    assert rows_of(streamed.select(*QUIZ_COLUMNS)) == rows_of(batch.select(*QUIZ_COLUMNS))
    questions = batch.select("userid", "courseid", "pointid", F.array_join("questions", ","))
    assert rows_of(streamed.select("userid", "courseid", "pointid", "questionids")) == rows_of(questions)
    ledger = {(r.partition, r.untilOffset) for r in ServingTable(spark, root, "offset_manager").read().collect()}
    assert ledger == {(0, 19), (1, 6)}
    rejects = spark.read.parquet(f"{root}/quiz_quarantine").collect()
    assert {(r.offset, r.reason) for r in rejects} == {(14, "null_value"), (15, "field_count")}


def test_a_batch_that_fails_half_way_is_counted_once(spark, tmp_path, monkeypatch):
    topic, root = Landing(spark, tmp_path, "qz_log"), str(tmp_path / "run")
    new_writer = lambda: jobs.QuizTablesWriter(spark, root, jobs.ReadPositions(spark, root, "g"))
    topic.land(quiz_lines(5, 1))
    topic.run(new_writer(), root)
    topic.land(quiz_lines(9, 1)[5:], start=5)
    with monkeypatch.context() as broken:
        broken.setattr(jobs.ReadPositions, "save", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            topic.run(new_writer(), root)
    topic.run(new_writer(), root)
    batch = quiz.quiz_totals(quiz.quiz_answers(topic.records()))
    assert rows_of(jobs.read_quiz_tables(spark, root).select(*QUIZ_COLUMNS)) == rows_of(batch.select(*QUIZ_COLUMNS))


def test_page_job_equals_batch(spark, tmp_path):
    topic, root = Landing(spark, tmp_path, "page_topic"), str(tmp_path / "run")
    topic.land([
        '{"uid":"1","ip":"1.0.0.1","last_page_id":"0","page_id":"1","next_page_id":"2"}',
        '{"ip":"1.0.0.2","last_page_id":1,"page_id":2,"next_page_id":3}',
        '{"ip":"9.9.9.9","last_page_id":"2","page_id":"3","next_page_id":"0"}', "{cut", "[1]", "",
    ])
    topic.land([
        '{"ip":"1.0.0.1","last_page_id":"0","page_id":"1","next_page_id":"0"}',
        '{"ip":"bad","last_page_id":"x","page_id":"2","next_page_id":"0"}',
        '{"ip":"1.0.1.1","page_id":"4","last_page_id":"0","next_page_id":"0"}', '{"ip":"1.0.1.1","page_id":null}',
    ], partition=1)
    topic.land(["{cut"], start=3)
    ranges = spark.createDataFrame(
        [(16777216, 16777471, "A|0|Alpha|x|y"), (16777472, 16843007, "B|0|Beta|x|y")],
        "start_ip long, end_ip long, region string",
    )
    topic.run(jobs.PageTablesWriter(spark, root, ranges, jobs.ReadPositions(spark, root, "g")), root)
    table = topic.records()
    assert rows_of(ServingTable(spark, root, "page_jump_rate").read()) == rows_of(page.page_funnel(page.funnel_rows(table)))
    clicks = geo.province_clicks(page.page_events(table, ["ip"]), ranges)
    assert rows_of(ServingTable(spark, root, "tmp_city_num_detail").read()) == rows_of(clicks)
    assert rows_of(ServingTable(spark, root, "top_city_num").read()) == rows_of(geo.top_provinces(clicks, 3))
    rejects = spark.read.parquet(f"{root}/page_quarantine").groupBy("reason").count()
    assert rows_of(rejects) == [("bad_json", 3), ("bad_page_id", 2)]


def test_learner_activity_by_hand(spark, tmp_path):
    topics = {"page": "page_topic", "quiz": "qz_log", "learn": "course_learn"}
    root, landings = str(tmp_path / "run"), {kind: Landing(spark, tmp_path, t) for kind, t in topics.items()}
    fields = ("cwareId", "videoId", "chapterId", "edutypeId", "subjectId", "speed", "ts", "te")
    play = lambda user, ps, pe: json.dumps(dict.fromkeys(fields, 1) | {"userId": user, "sourceType": "APP", "ps": ps, "pe": pe})

    def run():
        page_stream, *others = (read_landed_stream(spark, x.path, files_per_batch=1) for x in landings.values())
        for stream in others:
            page_stream = page_stream.unionByName(stream)
        writer = jobs.LearnerTableWriter(spark, root, jobs.ReadPositions(spark, root, "g"), topics)
        jobs.run_until_caught_up([jobs.start_batches(page_stream, writer, root, "activity", FAST)])

    landings["page"].land(['{"uid":"1"}', '{"uid":2}', '{"uid":"x"}', "{}"])
    landings["quiz"].land(["1\t1\t1\tq\t1\t2026", "bad"])
    landings["learn"].land([play(1, 10, 25), play(3, 5, 4)])
    run()
    landings["page"].land(['{"uid":"1"}', '{"uid":"1"}'], start=4, days=-2)  # arrives late
    landings["learn"].land([play(1, 10, 25)])  # a copy
    landings["learn"].land([play(2, 0, 7)], start=2, days=1)
    run()
    at = lambda days, seconds: (T0 + dt.timedelta(days=days, seconds=seconds)).replace(tzinfo=None)
    learners = ChangeTable(spark, root, "learners", ["userid"]).read().select(*jobs.LEARNER_COLUMNS)
    assert rows_of(learners) == [(1, 3, 1, 1, 15, at(0, 0), 2), (2, 1, 0, 1, 7, at(1, 2), 2)]
    reasons = {(r.topic, r.offset): r.reason for r in spark.read.parquet(f"{root}/activity_quarantine").collect()}
    assert reasons == {
        ("page_topic", 2): "no_learner", ("page_topic", 3): "no_learner", ("qz_log", 1): "field_count", ("course_learn", 1): "bad_range",
    }


def test_activities_are_judged_without_a_shuffle(spark):
    none = spark.createDataFrame([], RECORD_SCHEMA)
    plan = activity.judged_records(none, none, none)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_learner_activity_equals_sessions(spark, odd_dir):
    """The sessions of each learner hold the same activities."""
    rows = streams.learner_activity_stream(spark, odd_dir)
    counts = ["page_views", "answers", "plays"]
    sessions = study.study_sessions(*(read_records(spark, odd_dir, t) for t in ("page_records", "qz_records", "learn_records")))
    expected = sessions.groupBy("userid").agg(*[F.sum(c) for c in counts])
    assert rows_of(rows.select("userid", *counts)) == rows_of(expected)
    assert rows.where("active_days < 1 or last_seen is null or watched_seconds < 0").isEmpty()


def test_a_new_archive_goes_on_from_the_saved_offsets(spark, tmp_path):
    topic, base, ledger = Landing(spark, tmp_path, "qz_log"), str(tmp_path / "archive"), None
    for run, (start, values) in enumerate([(0, ["a", None, ""]), (3, ["b", "a"]), (5, [])]):
        if values:
            topic.land(values, start=start)
        root = str(tmp_path / f"run{run}")
        writer = jobs.ArchiveWriter(base, f"run{run}", jobs.ReadPositions(spark, root, "g", ledger, resume=True), clock=T0)
        topic.run(writer, root)
        ledger = ServingTable(spark, root, "offset_manager").read()
        assert [r.untilOffset for r in ledger.collect()] == [start + len(values)]
    assert rows_of(jobs.read_archive(spark, base)) == [("qz_log", "20260301", v) for v in ("", "a", "a", "b")]


def test_preview_prints_the_first_values(spark, tmp_path, capsys):
    topic = Landing(spark, tmp_path, "qz_log")
    topic.land(["b", "a", "c"], start=4)
    jobs.run_until_caught_up([jobs.start_preview(read_landed_stream(spark, topic.path), str(tmp_path / "run"), 2, FAST)])
    assert capsys.readouterr().out.splitlines() == ["Batch 0", "0:4 b", "0:5 a"]


def test_stuck_learners_follow_late_answers_across_restarts(spark, tmp_path):
    topic, root, chance = Landing(spark, tmp_path, "qz_log"), str(tmp_path / "run"), random.Random(2)
    line = lambda: (chance.randrange(4), 1, chance.randrange(2), f"q{chance.randrange(4)}", int(chance.random() < 0.12), f"2026-{chance.randrange(10, 40)}")
    answers, stuck = {}, set()
    for start in (0, 50, 100):
        new = [line() for _ in range(50)]
        topic.land(["\t".join(map(str, a)) for a in new] + [None, "bad"], start=start)
        for i, (user, course, point, question, right, time) in enumerate(new):
            answers.setdefault((user, course, point), {})[start + i] = (time, start + i, question, right)
        # The last two records of a landing share their offsets with the next one's first and keep them.
        for key in answers:
            if start:
                for offset in (start, start + 1):
                    answers[key].pop(offset, None)
        topic.run(jobs.StuckLearnersWriter(spark, root, jobs.ReadPositions(spark, root, "g")), root)
        expected = set()
        for key, own in answers.items():
            streak = []
            for time, _, question, right in sorted(own.values()):
                streak = [] if right else [*streak, (time, question)]
            if len(streak) >= 5:
                expected.add((*key, len(streak), len({q for _, q in streak}), streak[0][0]))
        assert set(map(tuple, jobs.read_stuck_learners(spark, root).collect())) == expected
        stuck |= {e[:3] for e in expected}
    assert stuck - {e[:3] for e in expected}  # some are stuck no longer
