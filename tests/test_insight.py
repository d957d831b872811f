"""Learners, questions, videos and accounts against brute force. All records are made up."""

import datetime as dt
import json
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from learnpulse.operators import ability, questions, usage

RECORD = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def landed(spark, values, times=None):
    """Records in two partitions, some written twice."""
    times = times or [T0] * len(values)
    rows = [("t", i % 2, i // 2, t, None, v) for i, (v, t) in enumerate(zip(values, times, strict=True))]
    return spark.createDataFrame(rows + rows[:5], RECORD)


@pytest.fixture(scope="module")
def quizzes(spark):
    """Quiz records of learners of different strength, two of whom share no question with the rest."""
    chance = random.Random(3)
    lines, times = [], []
    for _ in range(400):
        user = chance.randrange(12)
        question = chance.randrange(9) + (20 if user > 9 else 0)
        right = int(chance.random() < (user % 10 + 1) / 12)
        lines.append(f"{user}\t1\t{question % 3}\tq{question}\t{right}\t2026-01-0{chance.randrange(1, 6)}")
        times.append(T0 + dt.timedelta(seconds=chance.randrange(1000)))
    lines[7:10] = ["x\t1\t1\tq\t1\tz", None, "1\t2\t3"]
    firsts = {}
    for i, line in enumerate(lines):
        if i not in (7, 8, 9):
            user, course, point, question, right, created = line.split("\t")
            key = (int(user), (int(course), int(point), question))
            firsts[key] = min(firsts.get(key, ("~",)), (created, i % 2, i // 2, right == "1", times[i]))
    return landed(spark, lines, times), {k: v[3:] for k, v in firsts.items()}


def test_abilities_are_those_of_an_exact_fit(quizzes):
    records, firsts = quizzes
    users, asked = sorted({u for u, _ in firsts}), sorted({q for _, q in firsts})
    a = np.array([users.index(u) for u, _ in firsts])
    q = np.array([asked.index(x) for _, x in firsts]) + len(users)
    right = np.array([r for r, _ in firsts.values()], float)
    design = np.zeros((len(firsts), len(users) + len(asked)))
    design[np.arange(len(a)), a], design[np.arange(len(a)), q] = 1, -1
    x = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ x))
        x += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.eye(len(x)), design.T @ (right - p) - x)
    learners, difficulties = ability.abilities(records)
    got = {r.userid: (r.questions, r.ability_rate) for r in learners.collect()}
    assert got == {
        u: ((a == i).sum(), pytest.approx(1 / (1 + np.exp(-x[i])), rel=0.01)) for i, u in enumerate(users)
    }
    hard = {(r.courseid, r.pointid, r.questionid): r.difficulty for r in difficulties.collect()}
    assert hard == {k: pytest.approx(x[len(users) + i], abs=0.01) for i, k in enumerate(asked)}
    assert ability.abilities(records.limit(0))[0].count() == 0


def test_ability_fit_writes_its_links_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ability, "run_folder", lambda *_: str(tmp_path))
    links = [(u, f"q{q}", (u * q) % 3 == 0) for u in range(40) for q in range(10)]
    learners, questions = ability.fit(spark.createDataFrame(links, "learner int, question string, right boolean"))
    assert {r.questions for r in learners.collect()} == {10} and questions.count() == 10
    sizes = sorted(spark.read.parquet(str(table)).count() for table in tmp_path.iterdir())
    assert sizes[-2:] == [40, 400] and set(sizes[:-2]) == {10}


def test_question_quality_compares_all_pairs_of_learners(quizzes):
    records, firsts = quizzes
    expected = {}
    for question in {q for _, q in firsts}:
        groups = ([], [])
        for (user, q), (right, _) in firsts.items():
            if q == question:
                others = [r for (u, o), (r, _) in firsts.items() if u == user and o != question]
                groups[right].append(Fraction(sum(others), len(others)) if others else None)
        wrong, good = ([s for s in g if s is not None] for g in groups)
        won = sum((g > w) + Fraction(g == w, 2) for g in good for w in wrong)
        share = float(won / (len(good) * len(wrong))) if good and wrong else None
        n = len(groups[0]) + len(groups[1])
        expected[question] = (n, len(groups[1]) / n, share if share is None else pytest.approx(share))
    assert {tuple(r[:3]): tuple(r[3:]) for r in questions.question_quality(records).collect()} == expected


def play(user, chapter, ts, te):
    ids = dict(userId=user, cwareId=1, videoId=1, chapterId=chapter, edutypeId=1, subjectId=1)
    return json.dumps({**ids, "sourceType": "PC", "speed": 1, "ts": ts, "te": te, "ps": 0, "pe": 1})


def test_video_effect_splits_first_answers(spark, quizzes):
    records, firsts = quizzes
    chance, start = random.Random(4), int(T0.timestamp() * 1000)
    plays = [(chance.randrange(12), chance.randrange(3), start + 1000 * chance.randrange(1000)) for _ in range(25)]
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for (user, (course, point, _)), (right, at) in firsts.items():
        prepared = any(u == user and c == point and te <= at.timestamp() * 1000 for u, c, te in plays)
        counts = expected[course, point]
        counts[0 if prepared else 2] += 1
        counts[1 if prepared else 3] += right
    rate = lambda right, n: right / n if n else None
    table = questions.video_effect(records, landed(spark, [play(u, c, 0, te) for u, c, te in plays] + ["{cut"]))
    assert {tuple(r[:2]): tuple(r[2:]) for r in table.collect()} == {
        k: (a, rate(b, a), c, rate(d, c)) for k, (a, b, c, d) in expected.items()
    }


def test_peak_plays_of_any_times(spark):
    chance, hour = random.Random(5), 3_600_000
    plays = [(-(2**63), 2**63 - 1), (2**63 - 1, 2**63 - 1), (-(2**63), -(2**63)), (-1, 0), (0, 0), (0, 5)]
    for _ in range(150):
        start = chance.randrange(-3 * hour, 6000 * hour, hour // 2)
        plays.append((start, start + chance.choice((0, 1, hour // 2, 5 * hour, 5000 * hour))))
    expected = {}
    for start, _ in plays:
        running = sum(a <= start <= b for a, b in plays)
        n, most = expected.get(start // hour, (0, 0))
        expected[start // hour] = n + 1, max(most, running)
    table = usage.peak_plays(landed(spark, [play(1, 1, a, b) for a, b in plays] + [play(1, 1, 9, 3)]))
    assert {r.hour: (r.starts, r.peak) for r in table.collect()} == expected


def test_shared_accounts_are_those_of_all_pairs(spark):
    chance = random.Random(6)
    ranges = [(i << 24, (i << 24) + 0xFFFFFF, f"c|0|{p}|x|y") for i, p in enumerate(("", "A", "B", "C", "0", "A"))]
    views = [
        (chance.choice((1, 1, 1, 2, 3, 4)), chance.randrange(7), T0 + dt.timedelta(minutes=10 * chance.randrange(1500)))
        for _ in range(300)
    ]
    values = [json.dumps({"uid": str(u), "ip": f"{net}.0.0.1"}) for u, net, _ in views] + ['{"ip": "1.0.0.1"}', "{"]
    provinces = dict(enumerate(("", "A", "B", "C", "0", "A")))
    located = [(u, provinces[net], t) for u, net, t in views if provinces.get(net, "") not in ("", "0")]
    expected = {}
    for user in {u for u, _, _ in located}:
        own = [(p, t) for u, p, t in located if u == user]
        bad = [(p, t) for p, t in own if any(p != q and abs(t - s) <= dt.timedelta(minutes=60) for q, s in own)]
        if bad:
            times = [t.replace(tzinfo=None) for _, t in bad]
            expected[user] = (len(own), len(bad), len({p for p, _ in bad}), min(times), max(times))
    table = usage.shared_accounts(
        landed(spark, values, [t for _, _, t in views] + [T0, T0]),
        spark.createDataFrame(ranges, "start_ip long, end_ip long, region string"),
    ).selectExpr("userid", "views", "conflicting_views", "provinces", "string(first_conflict)", "string(last_conflict)")
    got = {r[0]: (*r[1:4], *map(dt.datetime.fromisoformat, r[4:])) for r in table.collect()}
    assert expected and got == expected
