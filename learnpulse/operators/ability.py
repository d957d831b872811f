"""How able learners are and how hard questions are, judged from first answers.

A learner of ability a answers a question of difficulty d right with chance
``1 / (1 + exp(d - a))``. Abilities and difficulties are those that maximise the
log-likelihood of all first answers minus half the sum of their squares, which
also keeps learners comparable who answered different questions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.operators import quiz
from learnpulse.session import run_folder
from learnpulse.sinks.tables import write_folder

QUESTION = ["courseid", "pointid", "questionid"]
#: The fit ends when the gradient is no longer than this. No value is then further from the maximum.
TOLERANCE = 0.005
#: Up to so many questions, about 50 MB of values, are sent to all executors at once; more are joined by a shuffle.
BROADCAST_QUESTIONS = 1_000_000
#: Links that one task goes through in a pass.
PART_LINKS = 500_000


def first_answers(records: DataFrame) -> DataFrame:
    """``userid``, question, whether the learner's first answer to it was ``right``, and its record's ``partition, offset``.

    The first answer has the smallest ``createtime`` text, then partition, then
    offset. Records that landed twice do not change it.
    """
    answer = F.struct("createtime", "partition", "offset", "topic", (F.col("istrue") == "1").alias("right"))
    answers = quiz.quiz_answers(records, dedup=False).groupBy("userid", *QUESTION).agg(F.min(answer).alias("first"))
    return answers.select("userid", *QUESTION, "first.right", "first.topic", "first.partition", "first.offset")


def fit(links: DataFrame, tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """Learners (``learner, questions, value``) and questions (``question, value``) of ``links`` (``learner, question, right``).

    The value of a question is its easiness, so that each link's chance depends on
    the sum of its two values. ``questions`` counts a learner's links.

    Newton's method. Learners do not meet each other, so each step of a learner
    follows from its own links, and conjugate gradients find those of the questions
    alone. The links are dealt by learner once and stay on the executors' disks: a
    pass brings them the values of the questions and takes sums for each question
    back. As the squares bend the target by at least 1 everywhere, the length of
    the gradient bounds the distance from the maximum.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "abilities")
    tables = 0

    def stored(rows: DataFrame) -> DataFrame:
        nonlocal tables
        tables += 1
        write_folder(rows, f"{folder}/{tables}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{tables}")

    links = stored(links)
    names = stored(links.select("question").distinct().withColumn("q", F.monotonically_increasing_id()))
    few = names.count() <= BROADCAST_QUESTIONS
    known = lambda questions: F.broadcast(questions) if few else questions
    own = Window.partitionBy("learner")
    # Each part gives back one row per question and pass, so there are no more parts than the links need.
    parts = max(spark.sparkContext.defaultParallelism, links.count() // PART_LINKS)
    dealt = (
        links.join(known(names), "question")
        .select("learner", "q", "right", F.lit(0.0).alias("a"), F.lit(0.0).alias("a_step"))
        .repartition(parts, "learner")
        .sortWithinPartitions("learner")
        .persist(StorageLevel.DISK_ONLY)
    )
    easiness = names.select("q", F.lit(0.0).alias("e"), F.lit(0.0).alias("e_step"))
    best, part = None, 1.0
    while True:
        # The links at the point to try, with the sums of their learner.
        at = easiness.select("q", (F.col("e") + part * F.col("e_step")).alias("e"))
        moved = dealt.select("learner", "q", "right", (F.col("a") + part * F.col("a_step")).alias("a"))

        def met(questions: DataFrame) -> DataFrame:
            total = F.col("a") + F.col("e")
            chance = 1 / (1 + F.exp(-total))
            rows = moved.join(known(questions), "q").withColumns(
                {"total": total, "bend": chance * (1 - chance), "miss": F.col("right").cast("double") - chance}
            )
            return rows.withColumns(
                {
                    "a_scale": 1 + F.sum("bend").over(own),
                    "a_rest": F.sum("miss").over(own) - F.col("a"),
                    "share": 1 / F.count(F.lit(1)).over(own),
                }
            )

        loss = F.log1p(F.exp(F.when(F.col("right"), -F.col("total")).otherwise(F.col("total"))))
        sums = met(at).groupBy("q").agg(
            F.first("e").alias("e"),
            (F.sum("miss") - F.first("e")).alias("e_rest"),
            (1 + F.sum("bend")).alias("e_scale"),
            F.sum(F.col("bend") * F.col("a_rest") / F.col("a_scale")).alias("taken"),
            F.sum(F.col("bend") ** 2 / F.col("a_scale")).alias("tied"),
            (F.sum(loss + F.col("share") * F.col("a") ** 2 / 2) + F.first("e") ** 2 / 2).alias("loss"),
            F.sum(F.col("share") * F.col("a_rest") ** 2).alias("a_square"),
        )
        state = stored(sums)
        now, square = state.agg(F.sum("loss"), F.sum(F.col("a_square") + F.col("e_rest") ** 2)).first()
        if best is not None and now > best + 1e-9 * abs(best):
            part /= 2
            continue
        if square is None or square <= tolerance**2:
            learners = stored(moved.groupBy("learner").agg(F.count(F.lit(1)).alias("questions"), F.first("a").alias("value")))
            dealt.unpersist()
            return learners, names.join(state, "q").select("question", F.col("e").alias("value"))
        best = now
        # The closer to the maximum, the more exact the step.
        enough = square * min(0.1, square**0.5) ** 2
        scale = F.col("e_scale") - F.col("tied")
        rest = F.col("e_rest") - F.col("taken")
        cg = state.select("q", "e", "e_scale", scale.alias("scale"), rest.alias("rest"), F.lit(0.0).alias("move"), (rest / scale).alias("way"))
        while True:
            pull = F.sum(F.col("bend") * F.col("way")).over(own) / F.col("a_scale")
            pulled = met(cg.select("q", "e", "way")).withColumn("pull", pull).groupBy("q").agg(F.sum(F.col("bend") * F.col("pull")).alias("pulled"))
            push = F.col("e_scale") * F.col("way") - F.col("pulled")
            cg = stored(cg.join(pulled, "q").withColumn("push", push).drop("pulled"))
            old, along = cg.agg(F.sum(F.col("rest") ** 2 / F.col("scale")), F.sum(F.col("way") * F.col("push"))).first()
            size = old / along if along else 0.0
            cg = cg.withColumns(
                {"move": F.col("move") + size * F.col("way"), "rest": F.col("rest") - size * F.col("push")}
            )
            new, left = cg.agg(F.sum(F.col("rest") ** 2 / F.col("scale")), F.sum(F.col("rest") ** 2)).first()
            if left <= max(enough, tolerance**2 / 16):
                break
            cg = cg.withColumn("way", F.col("rest") / F.col("scale") + new / old * F.col("way")).drop("push")
        easiness = stored(cg.select("q", "e", F.col("move").alias("e_step")))
        a_step = (F.col("a_rest") - F.sum(F.col("bend") * F.col("e_step")).over(own)) / F.col("a_scale")
        stepped = met(easiness).select("learner", "q", "right", "a", a_step.alias("a_step")).persist(StorageLevel.DISK_ONLY)
        stepped.count()
        dealt.unpersist()
        dealt, part = stepped, 1.0


def abilities(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learners (``userid, questions, ability_rate``) and questions (``difficulty``).

    ``ability_rate`` is the chance to answer a question of difficulty 0 right.
    """
    links = first_answers(records).select(F.col("userid").alias("learner"), F.concat_ws("\t", *QUESTION).alias("question"), "right")
    learners, questions = fit(links)
    parts = F.split("question", "\t", 3)
    return (
        learners.select(F.col("learner").alias("userid"), "questions", (1 / (1 + F.exp(-F.col("value")))).alias("ability_rate")),
        questions.select(
            parts[0].cast("int").alias("courseid"),
            parts[1].cast("int").alias("pointid"),
            parts[2].alias("questionid"),
            (-F.col("value")).alias("difficulty"),
        ),
    )
