"""Jobs that judge learners, questions, videos and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnpulse.operators import ability, questions, usage
from learnpulse.session import run_folder
from learnpulse.sinks.tables import written
from learnpulse.sources.tables import read_records, read_table


def learner_ability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's chance at a question of average difficulty; difficulties go to the table ``question_difficulty``."""
    learners, difficulties = ability.abilities(read_records(spark, data_dir, "qz_records"))
    written(spark, difficulties, run_folder(spark, "learner_ability"), "question_difficulty")
    return learners


def question_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many learners get each question right, and whether stronger ones do so more often."""
    return questions.question_quality(read_records(spark, data_dir, "qz_records"))


def video_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often learners are right with and without having watched the chapter before."""
    return questions.video_effect(*(read_records(spark, data_dir, t) for t in ("qz_records", "learn_records")))


def peak_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most course videos that play at once in each hour."""
    return usage.peak_plays(read_records(spark, data_dir, "learn_records"))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts used from different provinces within an hour."""
    return usage.shared_accounts(read_records(spark, data_dir, "page_records"), read_table(spark, data_dir, "ip_ranges"))
