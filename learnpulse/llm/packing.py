"""Packing token sequences into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.tokenization import word_ids

#: Documents that are packed together; more would hardly fill sequences better.
GROUP_DOCUMENTS = 1 << 16
#: Underfull bins that one document may look into for a better place.
PARTNERS = 1024
#: Bins in a row that the search fails to empty before it ends.
PATIENCE = 16


class Bins:
    """Bins of equal capacity, found by how much room they have."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []
        self.room: list[int] = []
        self.by_room: dict[int, set[int]] = defaultdict(set)
        self.rooms = 0  # bit r is set if some bin has room r

    def _file(self, b: int, room: int) -> None:
        if b < len(self.room):
            old = self.room[b]
            self.by_room[old].discard(b)
            if not self.by_room[old]:
                self.rooms &= ~(1 << old)
            self.room[b] = room
        else:
            self.room.append(room)
        self.by_room[room].add(b)
        self.rooms |= 1 << room

    def best_fit(self, size: int) -> int | None:
        """The fullest bin with room for ``size``."""
        fits = self.rooms >> size
        return min(self.by_room[size + (fits & -fits).bit_length() - 1]) if fits else None

    def open(self) -> int:
        self.items.append([])
        self._file(len(self.items) - 1, self.capacity)
        return len(self.items) - 1

    def exchange(self, a: int, out: Sequence[tuple[int, int]], b: int, back: Sequence[tuple[int, int]]) -> None:
        """Move ``out`` (item, size) from bin ``a`` to ``b`` and ``back`` the other way."""
        for source, target, moved in ((a, b, out), (b, a, back)):
            for item, _ in moved:
                self.items[source].remove(item)
                self.items[target].append(item)
        gain = sum(s for _, s in out) - sum(s for _, s in back)
        self._file(a, self.room[a] + gain)
        self._file(b, self.room[b] - gain)


def _better_place(bins: Bins, sizes: Sequence[int], a: int, partners: list[int]) -> bool:
    """Make the exchange that takes most out of bin ``a``; false if none is left.

    Exchanges are one document for none, for one or for two, or two for one,
    always into a bin at least as full. Each makes the sum of squared fills
    grow, so the search ends.
    """
    own = sorted(((i, sizes[i]) for i in bins.items[a]), key=lambda x: -x[1])
    gives = [[x] for x in own] + [[x, y] for k, x in enumerate(own[:8]) for y in own[k + 1 : 8]]
    best: tuple[int, int, list, list] | None = None
    for b in partners:
        room = bins.room[b]
        if b == a or not room or room > bins.room[a] or best and best[0] >= room:
            continue
        theirs = [(i, sizes[i]) for i in bins.items[b][:16]]
        takes = [[]] + [[x] for x in theirs]
        pairs = [[x, y] for k, x in enumerate(theirs) for y in theirs[k + 1 :]]
        for out in gives:
            weight = sum(s for _, s in out)
            for back in takes + pairs if len(out) == 1 else takes:
                gain = weight - sum(s for _, s in back)
                if 0 < gain <= room and (not best or gain > best[0]):
                    best = gain, b, out, back
    if best:
        bins.exchange(a, best[2], best[1], best[3])
    return best is not None


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Items (by position) in as few bins of ``capacity`` as a local search finds.

    Starts from best fit by falling size. Then the emptiest bins hand their
    documents to other underfull ones by exchanges until they are empty, and the
    search ends when ``PATIENCE`` of them in a row keep something.
    """
    bins = Bins(capacity)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        b = bins.best_fit(sizes[i])
        b = bins.open() if b is None else b
        bins.items[b].append(i)
        bins._file(b, bins.room[b] - sizes[i])
    least = -(-sum(sizes) // capacity)
    underfull = sorted((b for b, room in enumerate(bins.room) if room), key=lambda b: -bins.room[b])
    filled, failures = len(bins.items), 0
    for a in underfull:
        if filled <= least or failures == PATIENCE:
            break
        partners = [b for b in underfull[: PARTNERS] if bins.items[b]]
        while bins.items[a] and _better_place(bins, sizes, a, partners):
            pass
        filled, failures = (filled, failures + 1) if bins.items[a] else (filled - 1, 0)
    return [items for items in bins.items if items]


def _pieces(tokenizer_path: str, end_id: int, capacity: int, groups: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_ids(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, crc, group = [], [], [], [], [], []
            seen: Counter = Counter()
            for row, (doc_id, text) in enumerate(
                zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
            ):
                ids = tokenizer.encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    check = zlib.crc32(part)
                    key = f"{doc_id} {k} {check}"
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(check)
                    # Repeated rows go to different groups.
                    group.append((zlib.crc32(key.encode()) + seen[key]) % groups)
                    seen[key] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc, group)),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "group"],
            )

    return cut


def _fill(capacity: int):
    def fill(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
        sizes = pieces["length"].to_pylist()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        first = pieces["group"][0].as_py() << 32
        for k, items in enumerate(pack(sizes, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = first + k, at
                at += sizes[i]
        return (
            pieces.drop_columns(["group"])
            .append_column("sequence_id", pa.array(sequence))
            .append_column("offset", pa.array(offset))
        )

    return fill


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Places of all documents in training sequences of at most ``capacity`` tokens.

    A document is its token ids, by the ``tokenizers`` file that every executor
    has at ``tokenizer_path``, then ``end_id``; a null text is empty. Only a
    document over ``capacity`` is cut, into full pieces and a rest. Returns
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` per piece.

    Only lengths are shuffled, into groups of about ``GROUP_DOCUMENTS``
    documents that are packed apart; a sequence never spans two groups.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = max(1, round(docs.count() / GROUP_DOCUMENTS))
    columns = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    pieces = rows.mapInArrow(_pieces(tokenizer_path, end_id, capacity, groups), f"{columns}, group long")
    return pieces.groupBy("group").applyInArrow(_fill(capacity), f"{columns}, sequence_id long, offset long")
