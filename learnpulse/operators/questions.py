"""How well quiz questions work, and whether videos help with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.operators import learn
from learnpulse.operators.ability import QUESTION, first_answers
from learnpulse.sources.tables import RECORD_ID


def question_quality(records: DataFrame) -> DataFrame:
    """Share of right first answers to each question, and how well it tells strong learners from weak ones.

    A learner's strength at a question is the share of right ones among its first
    answers to all others. ``discrimination`` is the chance that a learner who was
    right is stronger than one who was wrong, equal ones counting half. Learners
    of equal strength are counted together before they are ranked, so a popular
    question is ranked by its different strengths only. A quotient of two counts
    is rounded correctly, so equal fractions are equal numbers.
    """
    firsts = first_answers(records).select("userid", *QUESTION, F.col("right").cast("long").alias("right"))
    totals = firsts.groupBy("userid").agg(F.count(F.lit(1)).alias("n"), F.sum("right").alias("n_right"))
    strength = F.try_divide(F.col("n_right") - F.col("right"), F.col("n") - 1)
    level = (
        firsts.join(totals, "userid")
        .groupBy(*QUESTION, strength.alias("strength"))
        .agg(F.count(F.lit(1)).alias("learners"), F.sum("right").alias("right"))
        .withColumn("ranked", F.col("strength").isNotNull().cast("long"))
        .withColumn("wrong", (F.col("learners") - F.col("right")) * F.col("ranked"))
    )
    weaker = Window.partitionBy(*QUESTION).orderBy("strength").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("wrong").over(weaker), F.lit(0))
    ranked_right = F.col("right") * F.col("ranked")
    won = ranked_right * (below + F.col("wrong") / 2)
    pairs = F.sum("ranked_right").cast("double") * F.sum("wrong")
    return (
        level.withColumns({"won": won, "ranked_right": ranked_right})
        .groupBy(*QUESTION)
        .agg(
            F.sum("learners").alias("learners"),
            (F.sum("right") / F.sum("learners")).alias("right_rate"),
            F.try_divide(F.sum("won"), pairs).alias("discrimination"),
        )
    )


def video_effect(answers: DataFrame, plays: DataFrame) -> DataFrame:
    """First answers per knowledge point with and without having watched its chapter before, and how many are right.

    A learner's first complete play of a chapter decides, so plays are one row
    per learner and chapter before they meet the answers.
    """
    watched = learn.usable_plays(plays, ["userId", "chapterId", "te"]).groupBy(
        F.col("userId").alias("userid"), F.col("chapterId").alias("pointid")
    )
    times = answers.select(*RECORD_ID, F.unix_millis("timestamp").alias("answered")).distinct()
    firsts = first_answers(answers).join(times, RECORD_ID)
    prepared = F.coalesce(F.col("watched") <= F.col("answered"), F.lit(False))
    right = F.col("right")
    known = firsts.join(watched.agg(F.min("te").alias("watched")), ["userid", "pointid"], "left")
    counted = known.withColumn("prepared", prepared).groupBy("courseid", "pointid").agg(
        F.count_if("prepared").alias("prepared_answers"),
        F.count_if(F.col("prepared") & right).alias("prepared_right"),
        F.count_if(~F.col("prepared")).alias("other_answers"),
        F.count_if(~F.col("prepared") & right).alias("other_right"),
    )
    return counted.select(
        "courseid",
        "pointid",
        "prepared_answers",
        F.try_divide("prepared_right", "prepared_answers").alias("prepared_right_rate"),
        "other_answers",
        F.try_divide("other_right", "other_answers").alias("other_right_rate"),
    )
