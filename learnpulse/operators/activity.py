"""What learners did, from the page, quiz and course-learning logs together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.operators import learn, page, quiz
from learnpulse.sources.tables import RECORD_ID

COUNTS = ("page_views", "answers", "plays", "watched_seconds")


def judged_records(pages: DataFrame, answers: DataFrame, plays: DataFrame) -> DataFrame:
    """Every record with its ``userid, timestamp`` and counts, or the ``reason`` why it is no activity.

    Each record is parsed once; copies stay. An activity has one of the counts;
    ``watched_seconds`` is the length of a play in the video.
    """

    def counted(rows: DataFrame, **counts) -> DataFrame:
        columns = [counts.get(name, F.lit(0)).cast("long").alias(name) for name in COUNTS]
        return rows.select(*RECORD_ID, "timestamp", "userid", "reason", *columns)

    views = page.view_learners(pages).withColumn("reason", F.when(F.col("userid").isNull(), F.lit("no_learner")))
    watched = F.col("pe").cast("long") - F.col("ps")
    return (
        counted(views, page_views=F.lit(1))
        .unionByName(counted(quiz.answer_learners(answers), answers=F.lit(1)))
        .unionByName(counted(learn.judged_plays(plays).withColumnRenamed("userId", "userid"), plays=F.lit(1), watched_seconds=watched))
    )


def per_learner_and_day(activities: DataFrame) -> DataFrame:
    """Counts and the last time of each learner and UTC day."""
    day = F.floor(F.unix_seconds("timestamp") / 86_400).alias("day")
    sums = [F.sum(c).alias(c) for c in COUNTS]
    return activities.groupBy("userid", day).agg(*sums, F.max("timestamp").alias("last_seen"))


def per_learner(daily: DataFrame) -> DataFrame:
    return daily.groupBy("userid").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("last_seen").alias("last_seen"))


def add_up(totals: DataFrame) -> DataFrame:
    """Totals of each learner from several rows of totals for different records and days."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in (*COUNTS, "active_days")]
    return totals.groupBy("userid").agg(*sums, F.max("last_seen").alias("last_seen"))
