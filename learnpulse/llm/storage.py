"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read again.

    Cuts the lineage, so a lost executor costs no recomputation of what came
    before, and later readers load only the columns they use.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``, where null equals null."""
    marked = ids.select(F.col("doc_id").alias("marked_id"))
    return docs.join(marked, docs["doc_id"].eqNullSafe(marked["marked_id"]), "left_anti")


def kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (``doc_id, kept``) keeps, all columns as they were.

    An id with decisions of both kinds stands for repeated rows; one of each
    text stays.
    """
    by_id = decisions.groupBy("doc_id").agg(F.bool_or("kept").alias("stays"), F.bool_and("kept").alias("all_stay"))
    marked = stored(by_id.filter("not all_stay"), "dropped-documents")
    mixed = marked.filter("stays").select(F.col("doc_id").alias("marked_id"))
    several = docs.join(mixed, docs["doc_id"].eqNullSafe(mixed["marked_id"]), "left_semi")
    return without_documents(docs, marked).unionByName(several.dropDuplicates(["doc_id", "text"]))


def sampled(rows: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """About ``n`` of the rows with a ``doc_id``, chosen by its hash; all if there are fewer.

    Each task picks its own rows, so what is collected does not grow with the table.
    """
    share = n / max(rows.count(), n, 1)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) * F.lit(2.0**-53)
    return rows.filter(F.col("doc_id").isNotNull() & (place < share))
