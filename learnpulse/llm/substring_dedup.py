"""Removing long strings that repeat anywhere in a corpus.

Every ``LENGTH``-byte string has an anchor, the ``GRAM`` bytes in it with the
smallest hash, so equal strings have equal anchors. Neighbouring strings mostly
share theirs, and together they form a segment. Segments meet by anchor; equal
ones are settled by their hashes, and suffix arrays over the few that differ
find which of their strings are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.hashing import mix
from learnpulse.llm.storage import stored
from learnpulse.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 100
GRAM = 24
#: Bytes hashed as one array; fits the position bits of ``_anchors``.
SLICE_BYTES = 1 << 21
POSITION_BITS = 22
#: Bytes of segments in one suffix array.
ARRAY_BYTES = 1 << 22
#: A place is a start in the text, the number of strings that start there, and
#: bits that tell apart different texts under one id.
COUNT_BITS, START_BITS = 7, 32

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


POWERS, INVERSES = _powers(BASE, SLICE_BYTES + LENGTH + 1), _powers(INVERSE, SLICE_BYTES + LENGTH + 1)


def _anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of joined texts: anchor hash, hash of the bytes, first start and number of starts.

    ``ends`` holds the end of each byte's text.
    """
    n = len(text) - LENGTH + 1
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * POWERS[: len(text)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * INVERSES[: len(text) - GRAM + 1])
    # The smallest hash, and of equal ones the first: its place is in the low bits.
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach :][:n])
    place = (least & low).astype(np.int64)
    whole = np.arange(n) + LENGTH <= ends[:n]
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    stops = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole) + 1
    count = stops - first
    hashes = mix((sums[stops + LENGTH - 1] - sums[first]) * INVERSES[first] + count.astype(np.uint64))
    return grams[place[first]], hashes, first, count


def _pieces(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts (number, start, bytes) in lists of bounded size; long ones in overlapping parts."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), SLICE_BYTES // 2):
            part = text[at : at + SLICE_BYTES // 2 + LENGTH - 1]
            if size + len(part) > SLICE_BYTES:
                yield held
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield held


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``anchor, segment, key, place`` of every segment.

    Of equal segments in one slice only the first goes to the anchor's task. The
    others are settled: they have segment 0 and travel under a random anchor, so
    a passage that very many texts share does not crowd one task.
    """
    for batch in batches:
        keys = batch.column("key").to_numpy()
        tags = batch.column("tag").to_numpy() << (COUNT_BITS + START_BITS)
        for held in _pieces(batch.column("text").cast(pa.binary()).to_pylist()):
            rows, offsets, parts = zip(*held, strict=True)
            sizes = np.array([len(p) for p in parts])
            ends = np.cumsum(sizes)
            anchor, segment, first, count = _anchors(
                np.frombuffer(b"".join(parts), np.uint8), np.repeat(ends, sizes)
            )
            part = np.searchsorted(ends, first, side="right")
            row = np.array(rows)[part]
            start = first - (ends - sizes)[part] + np.array(offsets)[part]
            key, place = keys[row], tags[row] | (start << COUNT_BITS) | count
            order = np.lexsort((place, key, segment, anchor))
            again = np.zeros(len(order), bool)
            a, b = order[1:], order[:-1]
            again[a] = (
                (anchor[a] == anchor[b])
                & (segment[a] == segment[b])
                & ((key[a] != key[b]) | (place[a] != place[b]))
            )
            segment[again] = 0
            anchor[again] = mix(place[again].astype(np.uint64) + key[again].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in (anchor, segment, key, place)],
                ["anchor", "segment", "key", "place"],
            )


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of segments sorted by anchor, those that repeat an equal one and those to compare."""
    rest = np.empty((4, 0), np.int64)

    def settle(rows: np.ndarray) -> pa.RecordBatch:
        anchor, segment, key, place = rows[:, np.lexsort((rows[3], rows[2], rows[1], rows[0]))]
        new_anchor, new = np.ones(len(anchor), bool), np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new[1:] = new_anchor[1:] | (segment[1:] != segment[:-1])
        same_row = np.zeros(len(anchor), bool)
        same_row[1:] = ~new[1:] & (key[1:] == key[:-1]) & (place[1:] == place[:-1])
        settled = segment == 0
        kinds = np.bincount(np.cumsum(new_anchor) - 1, new & ~settled)[np.cumsum(new_anchor) - 1]
        compare = new & ~settled & (kinds > 1)
        chosen = compare | settled | ~(new | same_row)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(anchor[chosen], mask=~compare[chosen]),
                pa.array(key[chosen]),
                pa.array(place[chosen]),
            ],
            ["anchor", "key", "place"],
        )

    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("anchor", "segment", "key", "place")])
        rest = np.concatenate([rest, rows], axis=1)
        cut = np.searchsorted(rest[0], rest[0, -1]) if rest.shape[1] else 0
        if cut:
            yield settle(rest[:, :cut])
            rest = rest[:, cut:]
    if rest.shape[1]:
        yield settle(rest)


def _spans(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First start and number of starts."""
    return (place >> COUNT_BITS) & ((1 << START_BITS) - 1), place & ((1 << COUNT_BITS) - 1)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each segment to compare, from its document."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = batch.column("text")[i].as_py().encode()
            wanted = batch.column("segments")[i].values
            places = wanted.field("place").to_numpy()
            parts = [text[s : s + n + LENGTH - 1] for s, n in zip(*_spans(places), strict=True)]
            key = pa.array(np.full(len(parts), batch.column("key")[i].as_py()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [wanted.field("anchor"), key, wanted.field("place"), pa.array(parts, pa.binary())],
                ["anchor", "key", "place", "bytes"],
            )


def _repeats(keys: np.ndarray, places: np.ndarray, parts: list[bytes]) -> pa.RecordBatch:
    """Strings in these segments that an earlier one repeats, by suffix array, as runs of starts."""
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    heads = np.cumsum(sizes) - sizes
    start, count = _spans(places)
    order = suffix_array(text, LENGTH)
    shared = common_prefixes(text, order, heads, 2 * LENGTH + (1 << COUNT_BITS))
    part = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(len(text)) - heads[part]
    group = np.cumsum(shared[order] < LENGTH)
    inside = (offset < count[part])[order]
    at, group = order[inside], group[inside]
    tag = places[part[at]] >> (COUNT_BITS + START_BITS)
    where = start[part[at]] + offset[at]
    by = np.lexsort((where, tag, keys[part[at]], group))
    at, group, tag, where, key = at[by], group[by], tag[by], where[by], keys[part[at]][by]
    again = np.zeros(len(at), bool)
    # The same string of one text may stand in two segments only if rows repeat; that is no repeat.
    again[1:] = group[1:] == group[:-1]
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))
    again &= (key != key[first]) | (tag != tag[first]) | (where != where[first])
    found = np.zeros(len(text), bool)
    found[at[again]] = True
    edge = np.flatnonzero(found & ~np.append(False, found[:-1] & (part[1:] == part[:-1])))
    stop = np.flatnonzero(found & ~np.append(found[1:] & (part[1:] == part[:-1]), False)) + 1
    owner = part[edge]
    run = ((places[owner] >> (COUNT_BITS + START_BITS)) << (COUNT_BITS + START_BITS)) | (
        (start[owner] + offset[edge]) << COUNT_BITS
    ) | (stop - edge)
    return pa.RecordBatch.from_arrays([pa.array(keys[owner]), pa.array(run)], ["key", "place"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over whole anchors, sorted by anchor, of about ``ARRAY_BYTES``."""
    held, size = [], 0

    def flush(table: pa.Table) -> pa.RecordBatch:
        return _repeats(table["key"].to_numpy(), table["place"].to_numpy(), table["bytes"].to_pylist())

    for batch in batches:
        held.append(batch)
        size += batch.column("bytes").nbytes
        if size >= ARRAY_BYTES:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield flush(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.column("bytes").nbytes for b in held)
    if size:
        yield flush(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated strings."""
    for batch in batches:
        out = []
        for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
            text, at, kept, removed, spans = text.as_py().encode(), 0, [], 0, 0
            if places.is_valid and len(places):
                start, count = _spans(places.values.to_numpy())
                order = np.argsort(start)
                start, stop = start[order], np.maximum.accumulate((start + count + LENGTH - 1)[order])
                new = np.append(True, start[1:] > stop[:-1])
                for a, b in zip(start[new], stop[np.append(new[1:], True)], strict=True):
                    kept.append(text[at:a])
                    removed, spans, at = removed + int(b - a), spans + 1, b
            kept.append(text[at:])
            rest = b"".join(kept)
            out.append((len(text), removed, spans, hashlib.sha256(rest).hexdigest()))
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts
    earlier in the corpus: in a document with a smaller ``doc_id`` (null before
    all), or before in the same one. Strings overlap and are judged on the texts
    as given; none crosses documents. A null text is empty. Repeated rows are
    one document, which does not repeat itself. Different texts under one
    ``doc_id`` are ordered by a hash.
    """
    tag = F.shiftrightunsigned(F.xxhash64("text"), 64 - (63 - COUNT_BITS - START_BITS))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", key.alias("key"), tag.alias("tag")
    )
    met = stored(
        rows.select("key", "tag", "text")
        .mapInArrow(_segments, "anchor long, segment long, key long, place long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_meet, "anchor long, key long, place long"),
        "met-segments",
    )
    tag_of = F.shiftright("place", COUNT_BITS + START_BITS).alias("tag")
    wanted = met.filter("anchor is not null").groupBy("key", tag_of)
    compared = stored(
        rows.dropDuplicates(["key", "tag"])
        .join(wanted.agg(F.collect_list(F.struct("anchor", "place")).alias("segments")), ["key", "tag"])
        .select("key", "text", "segments")
        .mapInArrow(_cut_out, "anchor long, key long, place long, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare, "key long, place long"),
        "repeated-strings",
    )
    removed = met.filter("anchor is null").select("key", "place").unionByName(compared)
    places = removed.groupBy("key", tag_of).agg(F.collect_list("place").alias("places"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(places, ["key", "tag"], "left")
        .select("doc_id", "text", "places")
        .mapInArrow(_remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    )
