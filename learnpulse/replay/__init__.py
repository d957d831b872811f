"""Replaying raw log files into topics.

A replay job reads a log file as lines (at least ten partitions, as the
producers asked for) and publishes every line unchanged with a null key. With
a broker it uses Spark's own topic writer, which batches sends, waits for the
acknowledgements it was asked for, flushes before the job ends and fails the
job on a failed send. Without a broker (tests, offline runs) the lines land in
a topic table with the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_PARTITIONS = 10
# Producer settings of the replay jobs: 16 KiB batches, 10 ms linger, 32 MiB buffer.
PRODUCER_OPTIONS = {
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
    "kafka.buffer.memory": "33554432",
}


@dataclass(frozen=True)
class Replay:
    """Where a log goes and how strongly its sends are acknowledged."""

    topic: str
    acks: str  # "all": every in-sync replica; "1": the leader only


# The four replay presets: quiz and course-learning logs wait for all replicas,
# page views and registrations for the leader.
QUIZ_REPLAY = Replay("qz_log", "all")
LEARN_REPLAY = Replay("course_learn", "all")
PAGE_REPLAY = Replay("page_topic", "1")
REGISTER_REPLAY = Replay("register_topic", "1")


def scan_log(spark: SparkSession, path: str, min_partitions: int = MIN_PARTITIONS) -> DataFrame:
    """A raw log file as lines (``value``), in at least ``min_partitions`` partitions.

    Lines end at a line feed, a carriage return, or both; terminators are not
    part of a line. Large files already split into more partitions than asked;
    a small file is spread round-robin so the publish runs in parallel.
    """
    lines = spark.read.text(path)
    if lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def publish_lines(
    lines: DataFrame,
    replay: Replay,
    *,
    servers: str | None = None,
    landing_path: str | None = None,
) -> None:
    """Publish each line unchanged with a null key to ``replay.topic``."""
    records = lines.select(
        F.lit(replay.topic).alias("topic"), F.lit(None).cast("string").alias("key"), F.col("value")
    )
    if servers:
        writer = (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", replay.topic)
            .option("kafka.acks", replay.acks)
        )
        for k, v in PRODUCER_OPTIONS.items():
            writer = writer.option(k, v)
        writer.save()
    elif landing_path:
        records.write.mode("append").parquet(landing_path)
    else:
        raise ValueError("give broker servers or a landing path")


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    return spark.read.schema("topic string, key string, value string").parquet(landing_path)


def replay_log(
    spark: SparkSession,
    log_path: str,
    replay: Replay,
    *,
    servers: str | None = None,
    landing_path: str | None = None,
) -> None:
    publish_lines(scan_log(spark, log_path), replay, servers=servers, landing_path=landing_path)
