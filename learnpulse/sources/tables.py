"""Landed topic tables and stored state tables.

A landed topic table holds one row per broker record with the columns
``topic, partition, offset, timestamp, key, value``; a record is identified by
``(topic, partition, offset)``. The landing may have written some runs of
records twice as identical rows, so every job reads records through
``distinct_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_ID = ["topic", "partition", "offset"]
RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Topic names used by the jobs (one setting per job, shared by producer and consumer).
QUIZ_TOPIC = "qz_log"
PAGE_TOPIC = "page_topic"
LEARN_TOPIC = "course_learn"
REGISTER_TOPIC = "register_topic"

# Consumer groups whose positions the ledger keeps.
QUIZ_GROUP = "qz_point_group"
PAGE_GROUP = "page_groupid"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed topic table with the record columns in their fixed order."""
    return read_table(spark, data_dir, name).select(*RECORD_COLUMNS)


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once: copies written by the landing share their identity.

    ``records`` must carry the identity columns, and its other columns must be
    functions of the record. Copies are identical rows, so removing repeated
    rows keeps one row per ``(topic, partition, offset)``; unlike keeping the
    first row per identity this runs as a hash aggregate. Equal values at
    different offsets are different records and all stay. The shuffle hashes
    whole rows, including the identity, so it spreads evenly whatever the skew
    of users or keys.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"records lack identity columns {missing}")
    return records.distinct()


def record_payload(records: DataFrame) -> DataFrame:
    """Key and value of each record as text; NULL stays NULL, empty stays empty."""
    return distinct_records(records.select(*RECORD_ID, "key", "value")).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
