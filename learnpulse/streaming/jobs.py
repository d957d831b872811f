"""Structured Streaming jobs: quiz mastery, the page fan-out, learner activity, archiving.

Every job reads a stream with the record columns (a broker topic, or the files of
a landed topic) and keeps its position in its checkpoint. Each micro-batch goes
through ``ReadPositions``, which knows the ranges of offsets counted so far: a
record that was landed twice counts once, however late its copy comes.

A batch writes absolute totals of the keys it has, computed from the newest
tables before it. Tables are numbered by batch, so a batch replayed after a
failure writes the same again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnpulse.functions.times import format_day, format_stamp
from learnpulse.operators import activity, geo, offsets, page, quiz
from learnpulse.operators.merge import merge_counts, stored_questions, take_over_pages, take_over_quiz
from learnpulse.operators.quiz import KEY
from learnpulse.sinks.tables import ChangeTable, ServingTable, write_folder
from learnpulse.sources.tables import RECORD_ID, RECORD_SCHEMA, distinct_records


@dataclass(frozen=True)
class Pace:
    """Trigger interval and per-partition rate cap of a job."""

    trigger_seconds: int = 3
    records_per_second: int | None = 100

    @property
    def max_offsets_per_partition(self) -> int | None:
        if self.records_per_second is None:
            return None
        return self.records_per_second * self.trigger_seconds

    def broker_options(self, partitions: int) -> dict[str, str]:
        """The cap as a broker source takes it: offsets per batch over all ``partitions``."""
        cap = self.max_offsets_per_partition
        return {} if cap is None else {"maxOffsetsPerTrigger": str(cap * partitions)}

    @property
    def trigger(self) -> dict:
        return {"processingTime": f"{self.trigger_seconds} seconds"}


def stop_gracefully(query: StreamingQuery, poll_seconds: float = 0.1) -> None:
    """Stop after the running micro-batch has finished; nothing is left half-written."""
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(poll_seconds)
    query.stop()


def run_until_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """Process everything available now, then stop each query gracefully."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            stop_gracefully(q)
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed") from q.exception()


# ---------------------------------------------------------------- quiz mastery

DETAIL_SCHEMA = """
userid int, courseid int, pointid int, qz_sum long, qz_count long, qz_istrue long,
correct_rate double, mastery_rate double, createtime string, updatetime string
"""
DETAIL_COLUMNS = [c.split()[0] for c in DETAIL_SCHEMA.split(",")]


class ReadPositions:
    """Which offsets a job has counted, and the ledger of its consumer group.

    With ``resume`` a first start begins at the positions that ``ledger`` has for
    the group; the rest of the ledger is carried over either way.
    """

    def __init__(self, spark: SparkSession, root: str, group: str, ledger: DataFrame | None = None, resume: bool = False):
        self.counted = ServingTable(spark, root, "counted_offsets")
        self.ledger = ServingTable(spark, root, "offset_manager")
        self.group = group
        self.first_ledger = ledger
        self.first_ranges = offsets.saved_ranges(ledger, group) if resume and ledger is not None else None

    def _ranges(self, batch_id: int) -> DataFrame | None:
        ranges = self.counted.read(before=batch_id)
        return self.first_ranges if ranges is None else ranges

    def new_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records of a batch that have not been counted, each once."""
        records, ranges = distinct_records(batch), self._ranges(batch_id)
        return records if ranges is None else offsets.outside_ranges(records, ranges)

    def save(self, records: DataFrame, batch_id: int) -> None:
        """Count ``records``, which ``new_records`` gave, after their outputs are written."""
        ranges, known = offsets.offset_ranges(records), self._ranges(batch_id)
        self.counted.write(ranges if known is None else offsets.join_ranges(known.unionByName(ranges)), batch_id)
        positions = offsets.next_of_ranges(self.counted.read(before=batch_id + 1), self.group)
        self.ledger.upsert(positions, offsets.LEDGER_KEY, ["untilOffset"], batch_id, seed=self.first_ledger)


def start_batches(
    records: DataFrame, write: Callable[[DataFrame, int], None], root: str, name: str, pace: Pace
) -> StreamingQuery:
    """Give each micro-batch of ``records`` to ``write``, with the job's checkpoint under ``root``."""
    return (
        records.writeStream.queryName(f"{name}_{abs(hash(root))}")
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(**pace.trigger)
        .foreachBatch(write)
        .start()
    )


class QuizTablesWriter:
    """``foreachBatch`` sink: quarantine, new questions of each key, totals of the batch's keys, ledger.

    A question that a key has answered is one row of ``qz_point_history``, written
    when it is new. ``qz_point_detail`` has the totals of each key.
    """

    def __init__(
        self, spark: SparkSession, root: str, positions: ReadPositions, clock: dt.datetime | None = None
    ):
        self.root, self.positions, self.clock = root, positions, clock
        self.questions = ChangeTable(spark, root, "qz_point_history", [*KEY, "questionid"])
        self.detail = ChangeTable(spark, root, "qz_point_detail", KEY)

    def take_over(self, history: DataFrame, detail: DataFrame) -> None:
        """Start from the tables of an earlier run."""
        ids = stored_questions(history).select(*KEY, F.explode("stored_ids").alias("questionid"))
        self.questions.seed(ids.distinct())
        nothing_new = quiz.quiz_totals(quiz.quiz_answers(history.sparkSession.createDataFrame([], RECORD_SCHEMA)))
        totals = take_over_quiz(nothing_new, history, detail).withColumn("updatetime", F.lit(None).cast("string"))
        self.detail.seed(totals.select(*DETAIL_COLUMNS))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = self.positions.new_records(batch, batch_id).persist()
        try:
            write_folder(quiz.quiz_rejects(records, dedup=False), f"{self.root}/quiz_quarantine/batch={batch_id}")
            answered = quiz.quiz_answers(records, dedup=False).groupBy(*KEY, "questionid").agg(
                F.count(F.lit(1)).alias("n"), F.count_if(F.col("istrue") == "1").alias("right"), F.min("createtime").alias("time")
            )
            known = self.questions.read(before=batch_id)
            fresh = answered.select(*KEY, "questionid")
            self.questions.write(fresh if known is None else fresh.join(known, [*KEY, "questionid"], "left_anti"), batch_id)
            counted = self.questions.written(batch_id).groupBy(*KEY).agg(F.count(F.lit(1)).alias("questions"))
            totals = answered.groupBy(*KEY).agg(F.sum("n").alias("n"), F.sum("right").alias("right"), F.min("time").alias("time"))
            totals = totals.join(counted, KEY, "left")
            before = self.detail.read(before=batch_id)
            if before is None:
                before = batch.sparkSession.createDataFrame([], DETAIL_SCHEMA)
            plus = lambda old, new: (F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))).cast("long").alias(old)
            merged = totals.join(before.select(*KEY, "qz_sum", "qz_count", "qz_istrue", "createtime"), KEY, "left").select(
                *KEY, plus("qz_sum", "n"), plus("qz_count", "questions"), plus("qz_istrue", "right"),
                F.least("createtime", "time").alias("createtime"),
                F.lit(format_stamp(self.clock, "UTC")).alias("updatetime"),
            )
            self.detail.write(quiz.with_rates(merged).select(*DETAIL_COLUMNS), batch_id)
            self.positions.save(records, batch_id)
        finally:
            records.unpersist()


def read_quiz_history(spark: SparkSession, root: str) -> DataFrame:
    """The questions of each key as one text, sorted by code point."""
    rows = ChangeTable(spark, root, "qz_point_history", [*KEY, "questionid"]).read()
    return rows.groupBy(*KEY).agg(F.array_join(F.array_sort(F.collect_set("questionid")), ",").alias("questionids"))


def read_quiz_tables(spark: SparkSession, root: str) -> DataFrame:
    """History and detail serving tables joined into the full mastery view."""
    d = ChangeTable(spark, root, "qz_point_detail", KEY).read()
    return d.join(read_quiz_history(spark, root), KEY, "left").select(
        *KEY,
        F.coalesce("questionids", F.lit("")).alias("questionids"),
        "qz_sum",
        "qz_count",
        "qz_istrue",
        "correct_rate",
        "mastery_rate",
        "createtime",
        "updatetime",
    )


# ---------------------------------------------------------------- stuck learners

ANSWER_ORDER = ["createtime", "partition", "offset"]
STUCK_COLUMNS = [*KEY, "wrong_answers", "questions", "stuck_since"]


class StuckLearnersWriter:
    """``foreachBatch`` sink: learners with ``n`` or more wrong answers in a row at a knowledge point.

    A key keeps the place of its last right answer, and its wrong answers one row
    each. A late answer takes its place by time, so a late right one can end a
    streak; the key's row then says 0 wrong answers and is not read any more.
    """

    def __init__(self, spark: SparkSession, root: str, positions: ReadPositions, n: int = 5):
        self.root, self.positions, self.n = root, positions, n
        self.wrong = ChangeTable(spark, root, "wrong_answers", [*KEY, *ANSWER_ORDER, "questionid"])
        self.right = ChangeTable(spark, root, "last_right_answers", KEY)
        self.stuck = ChangeTable(spark, root, "stuck_learners", KEY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = self.positions.new_records(batch, batch_id).persist()
        try:
            write_folder(quiz.quiz_rejects(records, dedup=False), f"{self.root}/stuck_quarantine/batch={batch_id}")
            answers, right = quiz.quiz_answers(records, dedup=False), F.col("istrue") == "1"
            self.wrong.write(answers.where(~right).select(*self.wrong.keys), batch_id)
            place = F.struct(*ANSWER_ORDER)
            last = answers.groupBy(*KEY).agg(F.max(F.when(right, place)).alias("last"))
            before = self.right.read(before=batch_id)
            if before is not None:
                last = last.join(before.withColumnRenamed("last", "earlier"), KEY, "left").select(
                    *KEY, F.greatest("last", "earlier").alias("last")
                )
            self.right.write(last, batch_id)
            last = self.right.written(batch_id)
            since = self.wrong.read(before=batch_id + 1).join(last, KEY).where(F.col("last").isNull() | (place > F.col("last")))
            streaks = since.groupBy(*KEY).agg(
                F.count(F.lit(1)).alias("wrong_answers"),
                F.count_distinct("questionid").alias("questions"),
                F.min("createtime").alias("stuck_since"),
            )
            rows = last.select(*KEY).join(streaks.where(F.col("wrong_answers") >= self.n), KEY, "left")
            self.stuck.write(rows.fillna(0, ["wrong_answers", "questions"]).select(*STUCK_COLUMNS), batch_id)
            self.positions.save(records, batch_id)
        finally:
            records.unpersist()


def read_stuck_learners(spark: SparkSession, root: str) -> DataFrame:
    return ChangeTable(spark, root, "stuck_learners", KEY).read().where("wrong_answers > 0").select(*STUCK_COLUMNS)


# ---------------------------------------------------------------- page fan-out


class PageTablesWriter:
    """``foreachBatch`` sink over raw page records: quarantine, funnel, provinces, top 3, ledger."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ranges: DataFrame,
        positions: ReadPositions,
        steps: Sequence[int] = page.FUNNEL_STEPS,
        top_n: int = 3,
        funnel: bool = True,
        provinces: bool = True,
        seeds: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.lookup = geo.range_lookup(ranges).persist()
        self.positions = positions
        self.steps = steps
        self.top_n = top_n
        self.funnel = funnel
        self.provinces = provinces
        self.seeds = seeds or {}
        self.pages = ServingTable(spark, root, "page_jump_rate")
        self.new_views = ServingTable(spark, root, "new_page_views")
        self.totals = ServingTable(spark, root, "tmp_city_num_detail")
        self.top = ServingTable(spark, root, "top_city_num")

    def _previous(self, table: ServingTable, batch_id: int) -> DataFrame | None:
        prev = table.read(before=batch_id)
        return prev if prev is not None else self.seeds.get(table.name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Parse every record once and count equal views once; all tables come from these counts."""
        views = page.checked_views(self.positions.new_records(batch, batch_id)).persist()
        counted = (
            views.where("located").groupBy("ip", *page.PAGE_IDS).agg(F.count(F.lit(1)).alias("num")).persist()
        )
        try:
            rejects = views.where("reason is not null").select(*RECORD_ID, "value", "reason")
            write_folder(rejects, f"{self.root}/page_quarantine/batch={batch_id}")
            if self.funnel:
                new = page.view_counts(counted.where("page_id is not null"), "num")
                stored = self.seeds.get(self.pages.name)
                prev = (self.pages if stored is None else self.new_views).read(before=batch_id)
                merged = new if prev is None else page.merge_views(prev, new)
                if stored is not None:
                    # A stored page keeps its neighbours, so new views are added up apart from it.
                    self.new_views.write(merged, batch_id)
                    merged = take_over_pages(stored, self.new_views.read())
                self.pages.write(page.funnel_rates(merged, self.steps), batch_id)
            if self.provinces:
                delta = geo.province_clicks(counted, self.lookup, weight="num")
                prev = self._previous(self.totals, batch_id)
                self.totals.write(delta if prev is None else merge_counts(prev, delta), batch_id)
                self.top.replace(geo.top_provinces(self.totals.read(), self.top_n), batch_id)
            self.positions.save(views, batch_id)
        finally:
            counted.unpersist()
            views.unpersist()


def start_page_job(records: DataFrame, writer: PageTablesWriter, pace: Pace = Pace()) -> StreamingQuery:
    return start_batches(records, writer, writer.root, "pages", pace)


# ---------------------------------------------------------------- learner activity

LEARNER_SCHEMA = """
userid int, page_views long, answers long, plays long, watched_seconds long, last_seen timestamp, active_days long
"""
LEARNER_COLUMNS = [c.split()[0] for c in LEARNER_SCHEMA.split(",")]


class LearnerTableWriter:
    """``foreachBatch`` sink over records of the page, quiz and course-learning topics together.

    Totals of a learner are upserted by ``userid``. A day on which a learner was
    active is one row of ``learner_days``, written when it is new.
    """

    def __init__(self, spark: SparkSession, root: str, positions: ReadPositions, topics: dict[str, str]):
        self.root, self.positions, self.topics = root, positions, topics
        self.learners = ChangeTable(spark, root, "learners", ["userid"])
        self.days = ChangeTable(spark, root, "learner_days", ["userid", "day"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = self.positions.new_records(batch, batch_id).persist()
        try:
            of = {kind: records.where(F.col("topic") == topic) for kind, topic in self.topics.items()}
            judged = activity.judged_records(of["page"], of["quiz"], of["learn"]).persist()
            rejects = judged.where("reason is not null").select(*RECORD_ID, "reason")
            write_folder(rejects, f"{self.root}/activity_quarantine/batch={batch_id}")
            daily = activity.per_learner_and_day(judged.where("reason is null")).persist()
            known, fresh = self.days.read(before=batch_id), daily.select("userid", "day")
            self.days.write(fresh if known is None else fresh.join(known, ["userid", "day"], "left_anti"), batch_id)
            new_days = self.days.written(batch_id).groupBy("userid").agg(F.count(F.lit(1)).alias("active_days"))
            totals = activity.per_learner(daily).join(new_days, "userid", "left").select(*LEARNER_COLUMNS)
            before = self.learners.read(before=batch_id)
            if before is not None:
                seen = before.join(totals.select("userid"), "userid", "left_semi")
                totals = totals.unionByName(seen)
            self.learners.write(activity.add_up(totals).select(*LEARNER_COLUMNS), batch_id)
            self.positions.save(records, batch_id)
            daily.unpersist()
            judged.unpersist()
        finally:
            records.unpersist()


# ---------------------------------------------------------------- delivery, archive, preview


class RecordWriter:
    """``foreachBatch`` sink that delivers every record once, unchanged."""

    def __init__(self, root: str, positions: ReadPositions):
        self.root, self.positions = root, positions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = self.positions.new_records(batch, batch_id).persist()
        try:
            write_folder(records, f"{self.root}/records/batch={batch_id}")
            self.positions.save(records, batch_id)
        finally:
            records.unpersist()


def read_delivered(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/records/batch=*")


ARCHIVE_CODECS = ("snappy", "gzip", "none")


class ArchiveWriter:
    """``foreachBatch`` sink: raw values as text under ``base/topic=<t>/dt=<yyyyMMdd>/batch=<run and number>``.

    ``dt`` is the processing day in UTC, or that of the fixed ``clock``. A replayed
    batch replaces its own files only, so the files of other batches and earlier
    archives stay as they are.
    """

    def __init__(self, base: str, run: str, positions: ReadPositions, codec: str = "snappy", clock: dt.datetime | None = None):
        if codec not in ARCHIVE_CODECS:
            raise ValueError(f"codec must be one of {ARCHIVE_CODECS}")
        self.base, self.run, self.positions, self.codec, self.clock = base, run, positions, codec, clock

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = self.positions.new_records(batch, batch_id).persist()
        try:
            day, part = F.lit(format_day(self.clock, "UTC")), F.lit(f"{self.run}-{batch_id}")
            lines = records.where(F.col("value").isNotNull()).select("value", "topic", day.alias("dt"), part.alias("batch"))
            writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", self.codec)
            writer.partitionBy("topic", "dt", "batch").text(self.base)
            self.positions.save(records, batch_id)
        finally:
            records.unpersist()


def start_raw_archive(records: DataFrame, writer: ArchiveWriter, root: str, pace: Pace = Pace(3, 20)) -> StreamingQuery:
    """Archive a topic; a new archive with the ledger of an earlier one goes on where that ended."""
    return start_batches(records, writer, root, "archive", pace)


def read_archive(spark: SparkSession, base: str) -> DataFrame:
    rows = spark.read.schema("value string, topic string, dt string, batch string").text(base)
    return rows.select("topic", "dt", "value")


def start_preview(records: DataFrame, root: str, n: int = 10, pace: Pace = Pace()) -> StreamingQuery:
    """Print up to ``n`` values of each micro-batch, those with the smallest partition and offset."""

    def show(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*RECORD_ID, "value").distinct().orderBy("partition", "offset").limit(n).collect()
        print(f"Batch {batch_id}", *(f"{r.partition}:{r.offset} {r.value}" for r in rows), sep="\n")

    return start_batches(records, show, root, "preview", pace)
