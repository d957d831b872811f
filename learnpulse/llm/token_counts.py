"""Token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.tokenization import byte_batches, piece_counts


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    Tokens are those of the ``sentencepiece`` model at ``model_path``, a file
    that every executor has, without begin or end tokens. Null and empty texts
    have none. Repeated rows are counted each.

    Only lengths leave the workers. Texts are handled in groups of equal bytes,
    and within a group as words, so a very long text needs no more memory than
    its own words.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_counts(model_path)
        for batch in batches:
            counts: list[int] = []
            for texts in byte_batches(batch.column("text").to_pylist()):
                counts += model.count(texts)
            n_tokens = pa.array(counts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.binary_length(batch.column("text")).cast(pa.int64()),
                    n_tokens,
                    pc.greater(n_tokens, limit),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
