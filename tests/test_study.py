"""Hand-worked tables: learning progress, sign-ups, leaders, exits, parsing rules and written tables.

All records are made up, with deliberately malformed ones among them.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from learnpulse import replay
from learnpulse.functions.json import is_json_object
from learnpulse.functions.text import strip_numbering
from learnpulse.functions.times import day_bucket
from learnpulse.operators import geo, learn, merge, page, quiz, signup, study
from learnpulse.plans import state, streams
from learnpulse.sinks.tables import ChangeTable, ServingTable
from learnpulse.streaming import jobs

RECORD = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def records(spark, values, topic="t"):
    """Landed records, the first two written twice."""
    rows = [(topic, 0, i, T0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows + rows[:2], RECORD)


def play(user, video, ps, pe, **more):
    ids = dict(userId=user, cwareId=1, videoId=video, chapterId=1, edutypeId=1, subjectId=1)
    return json.dumps({**ids, "sourceType": "PC", "speed": 1, "ts": 5, "te": 9, "ps": ps, "pe": pe, **more})


def test_progress_counts_each_second_once(spark):
    values = [
        play(1, 7, 0, 30), play(1, 7, 20, 50), play(1, 7, 20, 50), play(1, 7, 90, 130), play(1, 7, 40, 45),
        play(2, 7, -5, 10), play(1, 8, 3, 9), play(1, 9, 0, 5), play(1, 7, 60, 55), play(1, 7, 0, 99, te=1),
        play(1, 7, 0, 99, sourceType=5), play("2", 7, 10, 12), play(3, 10, 4, 4), "{cut",
    ]
    videos = spark.createDataFrame([(7, 100), (8, None), (10, 20)], "videoid long, length int")
    got = {(r[0], r[1]): tuple(r[2:]) for r in learn.progress(records(spark, values), videos).collect()}
    assert got == {
        (1, 7): (135, 90, 0.6), (2, 7): (17, 17, 0.12), (1, 8): (6, 6, None), (1, 9): (5, 5, None), (3, 10): (0, 0, 0.0),
    }


def test_learn_records_are_typed_and_rejected(spark):
    values = [
        play(1, 2, 0, 1), play(1, 2, 0, 1, sourceType=5), play(1, 2, 0, 1, sourceType={"a": 1}), play(1, 2, 0, 1, speed=1.5),
        play("+7", 2, 0, 1, sourceType="5"), play(1, 2, 3, 1), "[1]", None, play(1, 2, 0, 1) + " x", play(2**31, 2, 0, 1),
    ]
    table = records(spark, values)
    typed = {r.offset: (r.userId, r.sourceType, r.speed) for r in learn.parse_learn_log(table).collect()}
    assert typed == {
        0: (1, "PC", 1), 1: (1, None, 1), 2: (1, None, 1), 3: (1, "PC", None), 4: (7, "5", 1), 5: (1, "PC", 1), 9: (None, "PC", 1),
    }
    reasons = {r.offset: r.reason for r in learn.learn_rejects(table).collect()}
    field, bad = "bad_field", "bad_json"
    assert reasons == {1: field, 2: field, 3: field, 5: "bad_range", 6: bad, 7: bad, 8: bad, 9: field}


def test_signups_per_day_and_channel(spark):
    values = [
        "1\ta\tapp\t2026-03-01 23:59:59", "01\tb\tapp\t2026-03-01 00:00:00", "2\ta\tapp\t2026-03-01 10:00:00",
        "2\ta\t App\t2026-03-01 10:00:00", "3\ta\t\t2026-03-02 10:00:00", "uid\tapp id\tchannel\ttime", "", None,
        "4\ta\tapp\t2026-02-30 10:00:00", "4\ta\tapp\t2026-03-01 24:00:00", "4\ta\tapp\t2026-03-01 10:00:00\t",
    ]
    got = {(str(r.day), r.channel): r.signups for r in signup.daily(records(spark, values)).collect()}
    assert got == {("2026-03-01", "app"): 2, ("2026-03-01", " App"): 1, ("2026-03-02", ""): 1}


def test_video_audience(spark):
    values = [play(1, 7, 0, 61), play(1, 7, 0, 10), play(2, 7, 60, 60), play(3, 7, 119, 500), play(4, 8, 0, 9), play(4, 9, 0, 9)]
    videos = spark.createDataFrame([(7, 130), (8, None), (10, 60)], "videoid long, length int")
    got = {tuple(r) for r in study.video_audience(records(spark, values), videos).collect()}
    assert got == {(7, 0, 1, 1 / 3), (7, 1, 2, 2 / 3), (7, 2, 1, 1 / 3)}


def test_activation_within_a_week(spark):
    at = lambda day, value: ("t", 0, day * 10 + len(value) % 10, dt.datetime(2026, 3, day, 23, 59, tzinfo=dt.timezone.utc), None, value)
    table = lambda *rows: spark.createDataFrame([*rows, rows[0]], RECORD)
    new = table(at(9, "1\ta\tapp\t2026-03-01 10:00:00"), at(8, "22\ta\tapp\t2026-03-01 10:00:00"), at(7, "1\ta\tweb\t2026-03-05 10:00:00"))
    answer = lambda user: f"{user}\t1\t1\tq\t1\tx"
    answers = table(at(7, answer(1)), at(8, answer(22)), at(6, answer(1)))
    plays = table(at(8, play(1, 7, 0, 1)), at(2, play(22, 7, 0, 1, te=0)))
    got = {(str(r[0]), *r[1:]) for r in study.signup_activation(new, answers, plays).collect()}
    assert got == {("2026-03-01", "app", 2, 0, 1), ("2026-03-05", "web", 1, 1, 1)}


def test_sessions_join_activities_across_hours(spark):
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    ms = lambda m: int(minute(m).timestamp() * 1000)
    table = lambda rows: spark.createDataFrame([("t", 0, i, minute(m), None, v) for i, (m, v) in enumerate([*rows])], RECORD)
    pages = table([(0, '{"uid":1}'), (30, '{"uid":"1"}'), (61, '{"uid":"1"}'), (400, '{"uid":"x"}')])
    answers = table([(200, "1\t1\t1\tq\t1\tx"), (5, "2\t1\t1\tq\t1\tx")])
    plays = table([(0, play(1, 7, 0, 1, ts=ms(70), te=ms(175))), (0, play(1, 7, 0, 1, ts=ms(80), te=ms(81)))])
    got = study.study_sessions(pages, answers, plays).select("userid", F.unix_millis("session_start"), F.unix_millis("session_end"), "page_views", "answers", "plays")
    assert {tuple(r) for r in got.collect()} == {
        (1, ms(0), ms(30), 2, 0, 0), (1, ms(61), ms(200), 1, 1, 2), (2, ms(5), ms(5), 0, 1, 0),
    }


def test_sessions_need_one_sort_for_each_level(spark):
    """No task keeps a table of its records or sessions; copies are dropped where records are sorted."""
    none = records(spark, [])
    plan = study.study_sessions(none, none, none)._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan and "Join" not in plan


def test_broker_cap_covers_all_partitions():
    assert jobs.Pace(3, 100).broker_options(10) == {"maxOffsetsPerTrigger": "3000"}
    assert jobs.Pace(3, None).broker_options(10) == {}


def test_point_leaders_compare_exact_fractions(spark):
    totals = [(5, 1, 1, 6, 1, 2), (4, 1, 1, 3, 1, 1), (6, 1, 1, 3, 3, 2), (7, 1, 1, 2, 0, 1), (9, 1, 2, 1, 0, 1)]
    table = quiz.with_rates(spark.createDataFrame(totals, "userid int, courseid int, pointid int, qz_sum long, qz_istrue long, qz_count long"))
    got = sorted((r.pointid, r["rank"], r.userid) for r in quiz.point_leaders(table, 3).collect())
    assert got == [(1, 1, 6), (1, 2, 4), (1, 3, 5), (2, 1, 9)]


def test_page_paths_and_exits(spark):
    views = [("0", "1", "2"), (0, 1, 0), ("0", "1", "00"), ("1", "2", "3"), ("x", "1", "0")]
    lines = [json.dumps(dict(zip(("last_page_id", "page_id", "next_page_id"), v, strict=True))) for v in views]
    funnel = page.funnel_rows(records(spark, lines))
    assert {tuple(r) for r in page.exit_rates(funnel).collect()} == {(1, 3, 2, 2 / 3), (2, 1, 0, 0.0)}
    assert {tuple(r) for r in page.path_counts(funnel).collect()} == {(0, 1, 2, 1), (0, 1, 0, 2), (1, 2, 3, 1)}


def test_one_json_object_and_nothing_else(spark):
    good = ['{"a":1}', ' {"a":1} \n', "{}", '{"a":"} x"}', '{"a":{"b":[1]}}']
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},{"b":2}', "[1]", "5", "", None, '{"a":', '{"a":1}, 2']
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").select(is_json_object("v")).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)


def test_numbering_goes_but_a_first_dot_stays(spark):
    cases = {"12a.b.": "ab", ".a.1": ".a1", "..a": ".a", "1.2": "2", "a1": "a1", "": "", "007": "", "...": "."}
    rows = spark.createDataFrame([(v,) for v in cases], "v string").select("v", strip_numbering("v")).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_days_follow_the_zone(spark):
    ms = int(dt.datetime(2026, 2, 28, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp() * 1000)
    row = spark.createDataFrame([(ms,)], "ms long")
    zones = {"UTC": "20260228", "America/New_York": "20260228", "Asia/Shanghai": "20260301"}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in zones:
            spark.conf.set("spark.sql.session.timeZone", session)
            assert row.select(day_bucket("ms")).first()[0] == zones[session]
            assert {z: row.select(day_bucket("ms", z)).first()[0] for z in zones} == zones
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ranges_past_the_address_space_still_locate(spark):
    ranges = [(4294967000, 4294967296, "a|0|End|x|y"), (-5, 10, "a|0|Start|x|y"), (20, 10, "a|0|None|x|y")]
    clicks = spark.createDataFrame([("255.255.255.250",), ("0.0.0.3",), ("0.0.0.15",)], "ip string")
    table = spark.createDataFrame(ranges, "start_ip long, end_ip long, region string")
    assert {tuple(r) for r in geo.province_clicks(clicks, table).collect()} == {("End", 1), ("Start", 1)}
    assert {tuple(r) for r in geo.province_clicks(clicks, geo.range_lookup(table)).collect()} == {("End", 1), ("Start", 1)}


def test_ranges_past_the_address_space_overlap(spark):
    schema = "start_ip long, end_ip long, region string"
    ranges = spark.createDataFrame([(-5, 10, "a|0|A|x|y"), (3, 8, "a|0|B|x|y"), (20, 30, "a|0|C|x|y")], schema)
    assert {tuple(r) for r in geo.range_problems(ranges).collect()} == {(-5, 10, "bad_bounds"), (3, 8, "overlap")}


def test_numbers_keep_their_spelling(spark):
    line = r'{"uid":1.50,"app_id": 1e3,"device_id":"a: 1.50 \"2","ip":-0.10,"page_id":7,"x":{"uid":2.0},"last_page_id":true}'
    row = page.page_events(records(spark, [line])).first()
    assert (row.uid, row.app_id, row.device_id, row.ip) == ("1.50", "1e3", 'a: 1.50 "2', "-0.10")
    assert (row.page_id, row.last_page_id, row.next_page_id) == ("7", "true", "")


def test_plays_that_never_end_are_in_a_session(spark):
    fields = ("userId", "cwareId", "videoId", "chapterId", "edutypeId", "subjectId", "speed", "ps", "pe", "ts")
    line = json.dumps(dict.fromkeys(fields, 1) | {"sourceType": "APP", "te": 10**16})
    rows = study.study_sessions(records(spark, []), records(spark, []), records(spark, [line]))
    assert [tuple(r) for r in rows.selectExpr("userid", "plays", "year(session_end)").collect()] == [(1, 1, 9999)]


def test_question_sets_join_stored_and_new(spark):
    new = spark.createDataFrame([(1, 1, 1, ["b", "c"]), (2, 1, 1, ["x"])], "userid int, courseid int, pointid int, questions array<string>")
    old = spark.createDataFrame([(1, 1, 1, "c,,a")], "userid int, courseid int, pointid int, questionids string")
    rows = merge.question_set_union(new, old).collect()
    ids = {r.userid: next(v for v in r if isinstance(v, str)) for r in rows}
    assert ids == {1: ",a,b,c", 2: "x"}


def test_changes_keep_the_latest_row_of_each_key(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), "totals", ["id"])
    rows = lambda *r: spark.createDataFrame(r, "id int, n int")
    assert table.read() is None
    table.seed(rows((1, 1), (2, 1)))
    table.write(rows((2, 2), (3, 2)), 0)
    table.write(rows((3, 9)), 1)
    table.write(rows((3, 3)), 1)  # the batch is replayed
    expected = {(1, 1), (2, 2), (3, 3)}
    assert {tuple(r) for r in table.read().collect()} == expected
    table.compact()
    assert {tuple(r) for r in table.read().collect()} == expected
    table.write(rows((1, 4)), 2)
    assert {tuple(r) for r in table.read().collect()} == {(1, 4), (2, 2), (3, 3)}


def test_storage_errors_are_not_an_empty_table(spark, tmp_path):
    assert ServingTable(spark, str(tmp_path), "none").read() is None
    with pytest.raises(Exception, match="nosuchstore"):
        ServingTable(spark, "nosuchstore://host/path", "totals").read()


def test_a_failed_read_stops_the_stream_and_loses_nothing(spark, tmp_path, monkeypatch):
    source, root = str(tmp_path / "in"), str(tmp_path / "run")
    lines = [json.dumps({"ip": "0.0.0.3", "last_page_id": 0, "page_id": 1, "next_page_id": 0})] * 3
    ranges = spark.createDataFrame([(0, 10, "a|0|Start|x|y")], "start_ip long, end_ip long, region string")

    def run():
        stream = spark.readStream.schema(RECORD).parquet(source)
        writer = jobs.PageTablesWriter(spark, root, ranges, jobs.ReadPositions(spark, root, "g"))
        jobs.run_until_caught_up([jobs.start_page_job(stream, writer, jobs.Pace(1, None))])

    spark.createDataFrame([("t", 0, i, T0, None, v) for i, v in enumerate(lines)], RECORD).write.parquet(source)
    run()
    spark.createDataFrame([("t", 0, 3 + i, T0, None, v) for i, v in enumerate(lines)], RECORD).write.mode("append").parquet(source)
    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("storage is away")

        broken.setattr("learnpulse.sinks.tables.complete_folders", fail)
        with pytest.raises(Exception):
            run()
    run()
    assert [tuple(r) for r in ServingTable(spark, root, "tmp_city_num_detail").read().collect()] == [("Start", 6)]


def test_takeover_starts_at_saved_offsets(spark, tmp_path):
    line = lambda user, q, flag: f"{user}\t1\t1\t{q}\t{flag}\t2026-03-01 00:00:00"
    rows = [("qz_log", p, o, T0, None, line(p, f"q{o}", o % 2)) for p in (1, 2, 3) for o in range(5, 10)]
    folder = str(tmp_path)
    save = lambda name, r, schema: spark.createDataFrame(r, schema).write.parquet(f"{folder}/{name}.parquet")
    save("qz_records", rows + rows[:3], RECORD)
    # Partition 1 resumes in the middle, 2 past its end, and 3 has no saved offset.
    save("offset_manager", [("qz_point_group", "qz_log", 1, 8), ("qz_point_group", "qz_log", 2, 50)],
         "groupid string, topic string, partition int, untilOffset long")
    key = "userid int, courseid int, pointid int"
    save("qz_point_history", [(1, 1, 1, "q9,z", "2026-02-01", ""), (2, 1, 1, "a", "2026-02-01", "")],
         f"{key}, questionids string, createtime string, updatetime string")
    save("qz_point_detail", [(1, 1, 1, 4, 2, 3, 0.75, 0.1, "2026-02-01", ""), (2, 1, 1, 1, 1, 1, 1.0, 0.1, "2026-02-01", "")],
         f"{key}, qz_sum long, qz_count long, qz_istrue long, correct_rate double, mastery_rate double, createtime string, updatetime string")
    got = {r.userid: (r.questionids, r.qz_sum, r.qz_istrue, r.createtime) for r in streams.quiz_mastery_takeover(spark, folder).collect()}
    assert got == {
        1: ("q8,q9,z", 6, 4, "2026-02-01"),
        2: ("a", 1, 1, "2026-02-01"),
        3: ("q5,q6,q7,q8,q9", 5, 3, "2026-03-01 00:00:00"),
    }


@pytest.mark.parametrize("job", ["page_totals_takeover", "province_totals_takeover"])
def test_takeover_stream_equals_one_batch(spark, odd_dir, job):
    streamed, batch = (getattr(plans, job)(spark, odd_dir) for plans in (streams, state))
    assert sorted(map(tuple, streamed.select(*batch.columns).collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


@pytest.mark.parametrize("codec", jobs.ARCHIVE_CODECS)
def test_archive_keeps_every_value(spark, tmp_path, codec):
    records(spark, ["a", "", None, "é\tb"], "qz_log").distinct().write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(RECORD).parquet(str(tmp_path / "in"))
    base = str(tmp_path / "out")
    root = str(tmp_path / "run")
    writer = jobs.ArchiveWriter(base, "first", jobs.ReadPositions(spark, root, "g"), codec, T0)
    jobs.run_until_caught_up([jobs.start_raw_archive(stream, writer, root, jobs.Pace(1, None))])
    assert sorted(map(tuple, jobs.read_archive(spark, base).collect())) == [("qz_log", "20260301", v) for v in ("", "a", "é\tb")]


@pytest.mark.parametrize("preset", [replay.QUIZ_REPLAY, replay.PAGE_REPLAY, replay.LEARN_REPLAY, replay.REGISTER_REPLAY])
def test_replay_publishes_every_line(spark, tmp_path, preset):
    (tmp_path / "log").write_bytes("one\n\nthree\té\nlast".encode())
    replay.replay_log(spark, str(tmp_path / "log"), preset, landing_path=str(tmp_path / "landed"))
    rows = replay.read_landed(spark, str(tmp_path / "landed")).select("value").collect()
    assert sorted(r.value for r in rows) == ["", "last", "one", "three\té"]
    assert replay.scan_log(spark, str(tmp_path / "log")).select(F.count("*")).first()[0] == 4
