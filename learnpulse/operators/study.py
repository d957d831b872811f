"""What learners do, across the page, quiz, course-learning and registration logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions.text import strict_int
from learnpulse.functions.times import bounded_time
from learnpulse.operators import learn, page, quiz, signup
from learnpulse.sources.tables import RECORD_ID


def video_audience(records: DataFrame, videos: DataFrame) -> DataFrame:
    """Learners who watched each minute of each video, and their share of its audience.

    Covers videos with a usable record and a known length, every minute of them.
    A play becomes one row per minute it touches, so rows are bounded by the
    lengths of videos, and each learner counts once per minute.
    """
    lengths = videos.where("length > 0").select(F.col("videoid").cast("int").alias("videoId"), "length")
    plays = learn.usable_plays(records).select("userId", "videoId", "ps", "pe").distinct().join(lengths, "videoId")
    audience = plays.groupBy("videoId", "length").agg(F.count_distinct("userId").alias("audience"))
    first = F.greatest("ps", F.lit(0))
    last = F.least("pe", "length") - 1
    minutes = F.sequence(F.floor(first / 60).cast("int"), F.floor(last / 60).cast("int"))
    watched = (
        plays.where(first <= last)
        .select("userId", "videoId", F.explode(minutes).alias("minute"))
        .groupBy("videoId", "minute")
        .agg(F.count_distinct("userId").alias("viewers"))
    )
    every = F.sequence(F.lit(0), F.floor((F.col("length") - 1) / 60).cast("int"))
    viewers = F.coalesce("viewers", F.lit(0).cast("long"))
    return (
        audience.select("videoId", "audience", F.explode(every).alias("minute"))
        .join(watched, ["videoId", "minute"], "left")
        .select("videoId", "minute", viewers.alias("viewers"), (viewers / F.col("audience")).alias("audience_rate"))
    )


def signup_activation(
    registrations: DataFrame, answers: DataFrame, plays: DataFrame, days: int = 7
) -> DataFrame:
    """New learners per sign-up day and channel, and how many watch and answer in their first ``days`` days.

    A record counts for the UTC day of its timestamp. Learners' active days are
    made distinct first, so a busy account is a few rows.
    """
    signups = signup.signups(registrations).select("day", "channel", "uid").distinct()

    def active(users: DataFrame, records: DataFrame, name: str) -> DataFrame:
        date = F.date_from_unix_date(F.floor(F.unix_millis("timestamp") / 86_400_000).cast("int"))
        dates = records.select(*RECORD_ID, date.alias("date")).distinct()
        seen = users.join(dates, RECORD_ID).select("uid", "date").distinct()
        within = F.col("date").between(F.col("day"), F.date_add("day", days - 1))
        found = signups.join(seen, "uid").where(within).select("day", "channel", "uid").distinct()
        return found.withColumn(name, F.lit(1))

    answered = quiz.quiz_answers(answers, fields=["userid"]).withColumnRenamed("userid", "uid")
    watched = learn.usable_plays(plays).withColumnRenamed("userId", "uid")
    key = ["day", "channel", "uid"]
    return (
        signups.join(active(watched, plays, "w"), key, "left")
        .join(active(answered, answers, "a"), key, "left")
        .groupBy("day", "channel")
        .agg(F.count(F.lit(1)).alias("signups"), F.count("w").alias("watched"), F.count("a").alias("answered"))
    )


SESSION_COUNTS = ("page_views", "answers", "plays")


def _sessions(activities: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join activities of a key that start within the gap after all earlier ones have ended.

    Everything is read off the activities in one order, so a task sorts them and
    keeps no table of sessions: the last activity of a session knows its start,
    its end and the counts so far, from which those of earlier sessions are taken.
    """
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    limit = F.max("end").over(before) + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    opens = F.coalesce(F.col("start") > limit, F.lit(True))
    numbered = activities.withColumn("opens", opens).select(
        *keys,
        "start",
        "end",
        F.max(F.when(F.col("opens"), F.col("start"))).over(so_far).alias("first"),
        F.max("end").over(so_far).alias("last"),
        *[F.sum(c).over(so_far).alias(c) for c in SESSION_COUNTS],
        F.lead("opens", 1, True).over(order).alias("closes"),
    )
    counts = [(F.col(c) - F.lag(c, 1, 0).over(order)).alias(c) for c in SESSION_COUNTS]
    return numbered.where("closes").select(*keys, F.col("first").alias("start"), F.col("last").alias("end"), *counts)


def study_sessions(pages: DataFrame, answers: DataFrame, plays: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each learner's sessions with their page views, quiz answers and video plays.

    An activity that starts more than the gap after the latest end of all
    earlier ones opens a session. A play's time outside the years 1 to 9999 counts
    as the nearest one inside. Activities are first joined within hours, and
    the few results of each hour then across them, so the busiest account is
    spread over many tasks and sorted as a few rows. Copies of a record have the
    same learner and times, so they are neighbours in that order and need no
    shuffle of their own.
    """

    def kind(users: DataFrame, start, end, name: str) -> DataFrame:
        counts = [F.lit(int(c == name)).cast("long").alias(c) for c in SESSION_COUNTS]
        return users.select("userid", start.alias("start"), end.alias("end"), *RECORD_ID, *counts)

    stamp = F.col("timestamp")
    watched = learn.judged_plays(plays).where("reason is null").withColumnRenamed("userId", "userid")
    all_kinds = (
        kind(page.view_learners(pages).where("userid is not null"), stamp, stamp, "page_views")
        .unionByName(kind(quiz.answer_learners(answers).where("reason is null"), stamp, stamp, "answers"))
        .unionByName(kind(watched, bounded_time("ts"), bounded_time("te"), "plays"))
    )
    keys, ties = ["userid", "hour"], [*RECORD_ID, *SESSION_COUNTS]
    order = Window.partitionBy(*keys).orderBy("start", "end", *ties)
    row = F.struct("start", "end", *ties)
    marked = all_kinds.withColumn("hour", F.date_trunc("hour", "start")).withColumn("copy", F.lag(row).over(order).eqNullSafe(row))
    hourly = _sessions(marked.where("not copy").drop("copy"), keys, gap_seconds)
    return _sessions(hourly.drop("hour"), ["userid"], gap_seconds).select(
        "userid", F.col("start").alias("session_start"), F.col("end").alias("session_end"), *SESSION_COUNTS
    )
