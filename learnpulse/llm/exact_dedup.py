"""Exact duplicates, found by exchanging compressed fingerprints.

Tasks hold many fingerprints, of which few occur twice. They send them sorted
and Golomb-coded to owners, each owner answers with one bit per fingerprint,
and only the texts of suspects are shuffled and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.storage import kept_documents, stored

#: The ASCII white space that two equal texts may differ in.
BLANKS = " \t\n\v\f\r"
#: Chance matches only send a text to be compared, so fingerprints can be short.
FINGERPRINT_BITS = 48
#: Documents whose fingerprints go out together, and about as many per owner.
PACKET_DOCUMENTS = 1 << 20


def golomb_encode(values: np.ndarray, low_bits: int) -> bytes:
    """Sorted distinct integers as gaps: quotients in unary, then ``low_bits`` of each."""
    gaps = np.diff(values, prepend=0)
    ends = np.cumsum((gaps >> low_bits) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(low_bits)) & 1
    return np.packbits(np.concatenate([unary, low.astype(np.uint8).ravel()])).tobytes()


def golomb_decode(code: bytes, count: int, low_bits: int) -> np.ndarray:
    """The ``count`` integers of ``golomb_encode``."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count] + 1
    first = ends[-1] if count else 0
    low = bits[first : first + count * low_bits].reshape(count, low_bits).astype(np.int64)
    gaps = ((np.diff(ends, prepend=0) - 1) << low_bits) + low @ (1 << np.arange(low_bits, dtype=np.int64))
    return np.cumsum(gaps)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blanks = BLANKS.encode()
    for batch in batches:
        text = batch.column("text")
        hashes = [
            hashlib.sha256(t.as_py().translate(None, blanks)).hexdigest() for t in text.cast(pa.binary())
        ]
        n_chars = pc.utf8_length(text).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), n_chars, pa.array(hashes, pa.string())], ["doc_id", "n_chars", "text_sha256"]
        )


def _packets(owners: int):
    """Tasks' fingerprints by owner, with what stays at home: the documents behind each."""
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, held, size, sent = TaskContext.get().partitionId(), [], 0, 0

        def packet() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            marks = np.array([int(h[: FINGERPRINT_BITS // 4], 16) for h in table["text_sha256"].to_pylist()], np.int64)
            order = np.argsort(marks, kind="stable")
            ids = table["doc_id"].combine_chunks().take(pa.array(order))
            values, entry, copies = np.unique(marks[order], return_inverse=True, return_counts=True)
            owner = values // width
            rows = []
            for o in np.unique(owner):
                a, b = np.searchsorted(owner, [o, o + 1])
                docs = slice(*np.searchsorted(entry, [a, b]))
                own = values[a:b] - o * width
                low_bits = max(0, int(np.log2(width / len(own))))
                rows.append(
                    {
                        "sender": (task << 32) + sent,
                        "owner": int(o),
                        "count": len(own),
                        "low_bits": low_bits,
                        "code": golomb_encode(own, low_bits),
                        "repeated": np.packbits(copies[a:b] > 1).tobytes(),
                        "entries": (entry[docs] - a).astype("<i4").tobytes(),
                        "doc_ids": ids[docs].to_pylist(),
                    }
                )
            columns = {k: [r[k] for r in rows] for k in rows[0]}
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            types.append(pa.list_(ids.type))
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(columns.values(), types, strict=True)], list(columns)
            )

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PACKET_DOCUMENTS:
                yield packet()
                held, size, sent = [], 0, sent + 1
        if size:
            yield packet()

    return send


def _answer(packets: pa.Table) -> pa.Table:
    """For each sender, which of its fingerprints another sender has too."""
    values = [
        golomb_decode(p["code"], p["count"], p["low_bits"])
        for p in packets.select(["code", "count", "low_bits"]).to_pylist()
    ]
    seen, times = np.unique(np.concatenate(values), return_counts=True)
    shared = seen[times > 1]
    bitmaps = [np.packbits(np.isin(v, shared)).tobytes() for v in values]
    return packets.select(["sender", "owner"]).append_column("shared", pa.array(bitmaps, pa.binary()))


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            repeated, shared = (np.frombuffer(batch.column(c)[i].as_py(), np.uint8) for c in ("repeated", "shared"))
            entries = np.frombuffer(batch.column("entries")[i].as_py(), "<i4")
            hit = np.unpackbits(repeated | shared)[entries].astype(bool)
            yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[i].values.filter(pa.array(hit))], ["doc_id"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when they are the same bytes without ``BLANKS``; a null text
    counts as empty. Of equal texts the one with the most characters stays, then
    the smallest ``doc_id`` (null before all). Of repeated rows, which share id
    and text, one is kept.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    digests = stored(
        rows.mapInArrow(_digests, f"doc_id {id_type}, n_chars long, text_sha256 string"), "text-digests"
    )
    owners = max(1, digests.count() // PACKET_DOCUMENTS)
    packets = stored(
        digests.select("doc_id", "text_sha256").mapInArrow(
            _packets(owners),
            "sender long, owner int, count int, low_bits int, code binary, repeated binary, entries binary, "
            f"doc_ids array<{id_type}>",
        ),
        "fingerprint-packets",
    )
    answers = (
        packets.select("sender", "owner", "count", "low_bits", "code")
        .groupBy("owner")
        .applyInArrow(_answer, "sender long, owner int, shared binary")
    )
    suspects = stored(
        packets.select("sender", "owner", "repeated", "entries", "doc_ids")
        .join(answers, ["sender", "owner"])
        .mapInArrow(_suspects, f"doc_id {id_type}")
        .distinct(),
        "suspects",
    )

    best = F.min(F.struct((-F.length("text")).alias("fewer"), F.col("doc_id").alias("keep_id"))).alias("best")
    groups = (
        rows.join(suspects, rows["doc_id"].eqNullSafe(suspects["doc_id"]), "left_semi")
        .groupBy(F.translate("text", BLANKS, "").alias("body"))
        .agg(best, F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("body", 256).alias("text_sha256"), "best", "group_size")
    )
    is_best = F.col("doc_id").eqNullSafe(F.col("best.keep_id")) & (F.col("n_chars") == -F.col("best.fewer"))
    return (
        digests.groupBy("doc_id", "n_chars", "text_sha256")
        .agg(F.count(F.lit(1)).alias("copies"))
        .join(groups, "text_sha256", "left")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select(
            "doc_id",
            F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            (F.col("best").isNull() | (is_best & (F.col("copy") == 1))).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns as they were."""
    return kept_documents(docs, exact_duplicates(docs))
