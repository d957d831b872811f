"""Streaming jobs over landed topic tables, run until they have caught up.

Each job streams the files of a topic as they landed, writes its serving tables
under a new run folder of the state root, stops gracefully once everything
available has been processed, and returns the final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from learnpulse.operators import page
from learnpulse.session import run_folder
from learnpulse.sinks.tables import ChangeTable, ServingTable
from learnpulse.sources.tables import (
    LEARN_TOPIC,
    PAGE_GROUP,
    PAGE_TOPIC,
    QUIZ_GROUP,
    QUIZ_TOPIC,
    RECORD_COLUMNS,
    read_table,
    table_path,
)
from learnpulse.sources.topic_stream import read_landed_stream
from learnpulse.streaming import jobs

#: Landed files that one micro-batch takes.
FILES_PER_BATCH = 16
ARCHIVE_GROUP = "raw_archive_group"
ACTIVITY_GROUP = "learner_activity_group"
STUCK_GROUP = "stuck_learners_group"
PREVIEW_ROWS = 10


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_landed_stream(spark, table_path(data_dir, name), FILES_PER_BATCH)


def _positions(spark: SparkSession, data_dir: str, root: str, group: str, resume: bool = False) -> jobs.ReadPositions:
    return jobs.ReadPositions(spark, root, group, read_table(spark, data_dir, "offset_manager"), resume)


def _deliver(spark: SparkSession, data_dir: str, label: str, resume: bool) -> DataFrame:
    """Deliver the quiz topic, then start again from the job's own checkpoint, as after a stop."""
    root = run_folder(spark, label)
    for _ in range(2):
        writer = jobs.RecordWriter(root, _positions(spark, data_dir, root, QUIZ_GROUP, resume))
        jobs.run_until_caught_up([jobs.start_batches(_stream(spark, data_dir, "qz_records"), writer, root, "records", jobs.Pace())])
    return jobs.read_delivered(spark, root).select(*RECORD_COLUMNS)


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the quiz topic from the earliest offsets, delivered unchanged."""
    return _deliver(spark, data_dir, "topic_source", resume=False)


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quiz records that a first start reads: from each partition's saved offset on."""
    return _deliver(spark, data_dir, "resume_from_offsets", resume=True)


def stream_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Print the first values of each micro-batch of the quiz topic; returns the first ``n`` of all."""
    root = run_folder(spark, "stream_preview")
    stream = _stream(spark, data_dir, "qz_records")
    jobs.run_until_caught_up([jobs.start_preview(stream, root, n)])
    rows = spark.read.parquet(table_path(data_dir, "qz_records")).select("partition", "offset", "value")
    return rows.distinct().orderBy("partition", "offset").limit(n)


def quiz_mastery_stream(spark: SparkSession, data_dir: str, pace: jobs.Pace = jobs.Pace()) -> DataFrame:
    """Quiz totals, accuracy and mastery per key, kept current from the quiz topic."""
    root = run_folder(spark, "quiz_mastery_stream")
    writer = jobs.QuizTablesWriter(spark, root, _positions(spark, data_dir, root, QUIZ_GROUP))
    jobs.run_until_caught_up([jobs.start_batches(_stream(spark, data_dir, "qz_records"), writer, root, "mastery", pace)])
    return jobs.read_quiz_tables(spark, root)


def quiz_mastery_takeover(spark: SparkSession, data_dir: str, pace: jobs.Pace = jobs.Pace()) -> DataFrame:
    """Resume the quiz topic at the saved offsets and add new answers to the stored totals."""
    root = run_folder(spark, "quiz_mastery_takeover")
    writer = jobs.QuizTablesWriter(spark, root, _positions(spark, data_dir, root, QUIZ_GROUP, resume=True))
    writer.take_over(*(read_table(spark, data_dir, t) for t in ("qz_point_history", "qz_point_detail")))
    jobs.run_until_caught_up([jobs.start_batches(_stream(spark, data_dir, "qz_records"), writer, root, "mastery", pace)])
    return jobs.read_quiz_tables(spark, root).drop("updatetime")


def _page_job(spark, data_dir, label, funnel, provinces, pace: jobs.Pace, stored=None) -> str:
    """Run the page job until it has caught up; with ``stored`` tables it takes over from them."""
    root = run_folder(spark, label)
    writer = jobs.PageTablesWriter(
        spark,
        root,
        read_table(spark, data_dir, "ip_ranges"),
        _positions(spark, data_dir, root, PAGE_GROUP, resume=bool(stored)),
        funnel=funnel,
        provinces=provinces,
        seeds=stored,
    )
    jobs.run_until_caught_up([jobs.start_page_job(_stream(spark, data_dir, "page_records"), writer, pace)])
    return root


def page_stream_fanout(spark: SparkSession, data_dir: str, pace: jobs.Pace = jobs.Pace()) -> DataFrame:
    """The whole page job from one read: funnel table, province totals, top 3, ledger."""
    root = _page_job(spark, data_dir, "page_stream_fanout", True, True, pace)
    return ServingTable(spark, root, "page_jump_rate").read()


def page_funnel_stream(spark: SparkSession, data_dir: str, pace: jobs.Pace = jobs.Pace()) -> DataFrame:
    """Views and conversion rates per page."""
    root = _page_job(spark, data_dir, "page_funnel_stream", True, False, pace)
    return ServingTable(spark, root, "page_jump_rate").read()


def province_top_stream(spark: SparkSession, data_dir: str, pace: jobs.Pace = jobs.Pace()) -> DataFrame:
    """The three provinces with most clicks."""
    root = _page_job(spark, data_dir, "province_top_stream", False, True, pace)
    return ServingTable(spark, root, "top_city_num").read()


def page_totals_takeover(spark: SparkSession, data_dir: str, pace: jobs.Pace = jobs.Pace()) -> DataFrame:
    """Resume the page topic at the saved offsets and add new views to the stored page table."""
    stored = read_table(spark, data_dir, "page_jump_rate")
    root = _page_job(spark, data_dir, "page_totals_takeover", True, False, pace, {"page_jump_rate": stored})
    pages = ServingTable(spark, root, "page_jump_rate").read()
    return page.funnel_rates(stored.drop("jump_rate")) if pages is None else pages


def province_totals_takeover(spark: SparkSession, data_dir: str, pace: jobs.Pace = jobs.Pace()) -> DataFrame:
    """Resume the page topic at the saved offsets and add new clicks to the stored province totals."""
    stored = read_table(spark, data_dir, "tmp_city_num_detail")
    root = _page_job(spark, data_dir, "province_totals_takeover", False, True, pace, {"tmp_city_num_detail": stored})
    totals = ServingTable(spark, root, "tmp_city_num_detail").read()
    return stored if totals is None else totals


def learner_activity_stream(spark: SparkSession, data_dir: str, pace: jobs.Pace = jobs.Pace()) -> DataFrame:
    """Each learner's activity totals and last sign of life, from three topics."""
    root = run_folder(spark, "learner_activity_stream")
    topics = {"page": PAGE_TOPIC, "quiz": QUIZ_TOPIC, "learn": LEARN_TOPIC}
    writer = jobs.LearnerTableWriter(spark, root, _positions(spark, data_dir, root, ACTIVITY_GROUP), topics)
    first, *others = (_stream(spark, data_dir, t) for t in ("page_records", "qz_records", "learn_records"))
    for stream in others:
        first = first.unionByName(stream)
    jobs.run_until_caught_up([jobs.start_batches(first, writer, root, "activity", pace)])
    return ChangeTable(spark, root, "learners", ["userid"]).read().select(*jobs.LEARNER_COLUMNS)


def stuck_learners_stream(spark: SparkSession, data_dir: str, pace: jobs.Pace = jobs.Pace()) -> DataFrame:
    """Learners with five or more wrong answers in a row at a knowledge point."""
    root = run_folder(spark, "stuck_learners_stream")
    writer = jobs.StuckLearnersWriter(spark, root, _positions(spark, data_dir, root, STUCK_GROUP))
    jobs.run_until_caught_up([jobs.start_batches(_stream(spark, data_dir, "qz_records"), writer, root, "stuck", pace)])
    return jobs.read_stuck_learners(spark, root)


def raw_log_archive(
    spark: SparkSession,
    data_dir: str,
    codec: str = "snappy",
    clock: dt.datetime | None = None,
    pace: jobs.Pace = jobs.Pace(3, 20),
) -> DataFrame:
    """Raw quiz values archived as compressed text by topic and processing day, read back."""
    root = run_folder(spark, "raw_log_archive")
    base, positions = f"{root}/archive", _positions(spark, data_dir, root, ARCHIVE_GROUP, resume=True)
    writer = jobs.ArchiveWriter(base, root.rsplit("-", 1)[-1], positions, codec, clock)
    jobs.run_until_caught_up([jobs.start_raw_archive(_stream(spark, data_dir, "qz_records"), writer, root, pace)])
    return jobs.read_archive(spark, base)


STREAM_PREVIEW_SQL = """
SELECT DISTINCT "partition", "offset", value FROM qz_records ORDER BY "partition", "offset" LIMIT 10
"""

RESUME_FROM_OFFSETS_SQL = """
WITH s AS (
  SELECT topic, "partition", max(untilOffset) AS u FROM offset_manager
  WHERE groupid = 'qz_point_group' AND topic = 'qz_log' GROUP BY topic, "partition"
)
SELECT DISTINCT ON (r.topic, r."partition", r."offset")
       r.topic, r."partition", r."offset", r."timestamp", r.key, r.value
FROM qz_records r LEFT JOIN s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE s.u IS NULL OR r."offset" >= s.u
"""
