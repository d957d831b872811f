"""Serving tables kept as numbered Parquet versions.

A write never touches the folder it reads from: version ``n`` is computed
from the newest complete version below ``n`` and written to its own folder, and
only folders marked as complete after the write count. A streaming batch writes the
version numbered by its batch id, so a batch replayed after a failure
recomputes the same version from the same input and overwrites it: writes are
safe to repeat. Readers take the newest complete version.

This rewrites the whole table per version, which suits the fixed-size page
and province tables. ``ChangeTable`` is for large keyed tables such as
per-learner totals: a batch writes only the keys it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnpulse.sinks.upsert import keyed_update, keyed_upsert

_PREFIX = "v="
_COMPLETE = "_COMPLETE"


def _storage(spark: SparkSession, path: str):
    """The file system that Spark writes ``path`` to, and the path as it takes it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def write_folder(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a folder and mark it as complete; an earlier content is replaced."""
    rows.write.mode("overwrite").parquet(path)
    files, mark = _storage(rows.sparkSession, f"{path}/{_COMPLETE}")
    files.create(mark, True).close()


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` in ``path`` that were written whole.

    Listed by the file system that Spark writes ``path`` to. Only a missing
    folder means there are none; any other storage error is raised, so a caller
    never takes a full table for an empty one.
    """
    files, folder = _storage(spark, path)
    if not files.exists(folder):
        return []
    found = []
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith(prefix) and files.exists(_storage(spark, f"{path}/{name}/{_COMPLETE}")[1]):
            found.append(int(name[len(prefix) :]))
    return sorted(found)


class ServingTable:
    """A table as numbered versions. Of those that this object wrote, it keeps the last ``KEPT``."""

    KEPT = 3

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.written: list[int] = []
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:012d}"

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return complete_folders(self.spark, self.path, _PREFIX)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (below ``before`` when given), or None."""
        vs = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(self._version_path(vs[-1])) if vs else None

    def write(self, df: DataFrame, version: int) -> None:
        write_folder(df, self._version_path(version))
        self.written = sorted({*self.written, version})
        while len(self.written) > self.KEPT:
            files, folder = _storage(self.spark, self._version_path(self.written.pop(0)))
            files.delete(folder, True)

    def next_version(self) -> int:
        vs = self.versions()
        return vs[-1] + 1 if vs else 0

    def _base(self, version: int, seed: DataFrame | None) -> DataFrame | None:
        prev = self.read(before=version)
        return prev if prev is not None else seed

    def upsert(self, rows: DataFrame, keys, update_cols, version: int, seed: DataFrame | None = None) -> None:
        """Write version ``version``: the previous version (or ``seed``) upserted with ``rows``."""
        base = self._base(version, seed)
        if base is None:
            out = rows
        else:
            out = keyed_upsert(base, rows.select(*[c for c in base.columns if c in rows.columns]), keys, update_cols)
        self.write(out, version)

    def update(self, rows: DataFrame, keys, cols, version: int, seed: DataFrame | None = None) -> None:
        base = self._base(version, seed)
        if base is not None:
            self.write(keyed_update(base, rows, keys, cols), version)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the whole contents (nothing of earlier versions remains)."""
        self.write(rows, version)


class ChangeTable:
    """A keyed table kept as the rows that each batch changed.

    A batch writes the new values of its keys to its own folder, which a replay
    overwrites. Readers take each key's row from the latest batch. ``seed``
    stores what was there before the first batch, and ``compact`` all current
    rows together, from which readers then start. Every ``COMPACT`` batches this
    happens by itself. A table of keys alone is given new keys only.
    """

    COMPACT = 50

    def __init__(self, spark: SparkSession, root: str, name: str, keys: Sequence[str]):
        self.spark = spark
        self.keys = list(keys)
        self.changes = f"{root.rstrip('/')}/{name}/changes"
        self.whole = f"{root.rstrip('/')}/{name}/whole"

    def seed(self, rows: DataFrame) -> None:
        self.write(rows, -1)

    def write(self, rows: DataFrame, batch: int) -> None:
        turn = batch + 1
        write_folder(rows.withColumn("_turn", F.lit(turn)), f"{self.changes}/{_PREFIX}{turn:012d}")
        if turn and turn % self.COMPACT == 0:
            self.compact()

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current row of every key, or that before a batch; None if there was nothing yet."""
        end = float("inf") if before is None else before + 1
        whole = [b for b in complete_folders(self.spark, self.whole, _PREFIX) if b < end][-1:]
        later = [b for b in complete_folders(self.spark, self.changes, _PREFIX) if b < end and (not whole or b > whole[0])]
        parts = [(self.whole, b) for b in whole] + [(self.changes, b) for b in later]
        if not parts:
            return None
        rows = self.spark.read.parquet(*(f"{folder}/{_PREFIX}{b:012d}" for folder, b in parts))
        columns = [c for c in rows.columns if c not in (*self.keys, "_turn")]
        if not columns:
            return rows.select(*self.keys)
        latest = F.max_by(F.struct(*columns), "_turn").alias("latest")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")

    def written(self, batch: int) -> DataFrame:
        """The rows that a batch has written."""
        return self.spark.read.parquet(f"{self.changes}/{_PREFIX}{batch + 1:012d}").drop("_turn")

    def compact(self) -> None:
        """Store all current rows together, so that reading need not go through every batch."""
        batches = complete_folders(self.spark, self.changes, _PREFIX)
        if batches:
            write_folder(self.read().withColumn("_turn", F.lit(batches[-1])), f"{self.whole}/{_PREFIX}{batches[-1]:012d}")


def written(spark: SparkSession, rows: DataFrame, folder: str, name: str) -> DataFrame:
    """``rows`` written as the table ``name`` under ``folder``, and the table read back."""
    table = ServingTable(spark, folder, name)
    table.replace(rows, table.next_version())
    return table.read()
