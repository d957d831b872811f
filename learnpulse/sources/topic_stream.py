"""Topics as streams with the record columns: landed files or a live broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnpulse.sources.tables import RECORD_SCHEMA


def read_landed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of a landed topic as they are, the oldest first.

    ``path`` is a folder of Parquet files or one file. A batch takes all new files,
    or at most ``files_per_batch``. Copies of records are in the stream; jobs count
    each record once.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern also takes a single file, which a plain path does not.
    return reader.parquet(f"{path.rstrip('/')}*")


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """The same record columns from a live broker (positions kept in the checkpoint).

    Spark's broker source never commits positions to the broker and starts a
    new checkpoint from ``startingOffsets`` (``earliest`` here). A job's
    ``Pace.broker_options`` caps its batches.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "earliest"))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().selectExpr(
        "topic", "partition", "offset", "timestamp", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value"
    )
