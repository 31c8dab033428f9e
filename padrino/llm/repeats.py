"""Find every window of a corpus that occurs more than once, without comparing documents.

A window is ``k`` consecutive units (words or bytes) of one document.  Its minimiser is the
least hash among its runs of ``m`` units, so equal windows have equal minimisers, and
consecutive windows mostly share one.  Such a stretch travels as one packed string to the
bucket of its minimiser, where an operator decides about its windows exactly.

Two things keep the exchange small.  Minimisers that occur once in the corpus cannot belong
to a repeated window: a first pass marks the others in a bitmap of fixed size, which lets
through all repeated ones and, once it fills up, more of the rest; results do not depend on
it.  And copies of a stretch inside one block of text are settled on the spot, so however
many documents share a passage, a bucket gets at most one copy from each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padrino.llm.arrays import Block, blocks, mix, pack, ranges, sliding_min, span_hashes, span_numbers, unpack, window_hashes
from padrino.llm.frequent import frequent_values, may_hold

BLOCK_BYTES = 2 << 20
#: Bytes of packed strings that are decided about together.
SETTLED_AT_ONCE = 3 << 20


@dataclass
class Units:
    """What windows are made of: a hash per unit (or the bytes themselves), each row's range, and byte spans."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class Stretches:
    """Runs of windows with one minimiser: ``count`` windows from unit ``start`` on."""

    value: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray


def stretches(windows: np.ndarray, offsets: np.ndarray, k: int, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, row, first unit (in the block) and number of windows of each stretch.

    ``windows`` holds the hash of every run of ``m`` units, ``offsets`` each row's range of units.
    """
    n = np.maximum(np.diff(offsets) - k + 1, 0)
    if not n.sum():
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    start = ranges(offsets[:-1], n)
    least = sliding_min(windows, k - m + 1)[start]
    new = np.ones(len(start), bool)
    new[1:] = (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    row = np.searchsorted(np.cumsum(n), first, "right")
    # Minima are small numbers; bucket numbers are taken from the leading bits.
    return mix(least[first]), row, start[first], np.diff(np.append(first, len(start)))


def recurring(windows: np.ndarray, k: int, m: int, value: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which stretches hold their minimiser more than once, and so may repeat a window themselves."""
    length = count + k - m
    hit = mix(windows[ranges(start, length)]) == np.repeat(value, length)
    return np.add.reduceat(hit.astype(np.int64), np.cumsum(length) - length) > 1 if len(value) else np.zeros(0, bool)


def doc_part(ids: np.ndarray, n: int) -> np.ndarray:
    return (ids ^ (ids >> 15) ^ (ids >> 31)) & (n - 1)


def doc_part_column(doc: Column, n: int) -> Column:
    """As :func:`doc_part`; rows without an id go to the first part."""
    mixed = doc.bitwiseXOR(F.shiftright(doc, 15)).bitwiseXOR(F.shiftright(doc, 31))
    return F.coalesce(mixed.bitwiseAND(n - 1), F.lit(0)).cast("int")


def marked_runs(found: Stretches, which: np.ndarray, place: np.ndarray, repeat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join marked windows that follow each other in a stretch: document, first unit, number of windows.

    Windows are listed stretch by stretch (``which``) and in order of ``place``.
    """
    on = np.flatnonzero(repeat)
    new = np.ones(len(on), bool)
    new[1:] = (on[1:] != on[:-1] + 1) | (which[on][1:] != which[on][:-1])
    first = np.flatnonzero(new)
    return found.doc[which[on[first]]], place[on[first]], np.diff(np.append(first, len(on)))


MARKS = "part int, doc binary, start binary, count binary"


def packed_marks(doc: np.ndarray, start: np.ndarray, count: np.ndarray, n: int) -> list[pa.Array]:
    return pack(doc_part(doc, n), doc=doc.astype(np.int64), start=start.astype(np.int64), count=count.astype(np.int32))


def repeated_windows(
    docs: DataFrame,
    units: Callable[[Block], Units],
    k: int,
    m: int,
    settle: Callable[[Stretches, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    within_document: bool,
    n: int,
) -> DataFrame:
    """Runs of windows that repeat an earlier one, packed by document into ``n`` parts (see ``MARKS``).

    ``docs`` has ``doc_id`` and ``text``.  ``settle`` gets the stretches of a bucket with their
    texts (bytes and offsets) and returns document, first unit and number of the windows to mark.
    ``within_document``: whether an earlier place in the same document counts.
    """
    spark = docs.sparkSession
    log = n.bit_length() - 1

    def minimisers(block: Block) -> np.ndarray:
        own = units(block)
        windows = window_hashes(own.values, m)
        value, _, start, count = stretches(windows, own.offsets, k, m)
        return np.append(value, value[recurring(windows, k, m, value, start, count)]) if within_document else value

    filter_ = spark.sparkContext.broadcast(frequent_values(docs, minimisers, n)[0])
    names = ["part", "doc", "start", "count", "value", "size", "body"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = filter_.value
        for block in blocks(batches, size=BLOCK_BYTES):
            own = units(block)
            windows = window_hashes(own.values, m)
            value, row, start, count = stretches(windows, own.offsets, k, m)
            ids = block.rows.column(0)
            keep = may_hold(seen, value) & ids.is_valid().to_numpy(zero_copy_only=False)[row]
            value, row, start, count = (x[keep] for x in (value, row, start, count))
            if not len(value):
                continue
            doc = ids.fill_null(0).to_numpy(zero_copy_only=False)[row]
            low, high = own.starts[start], own.ends[start + count + k - 2]
            same = span_numbers(block.data, low, high, span_hashes(windows, m, start, start + count + k - 1))
            place = start - own.offsets[row]
            order = np.lexsort((place, doc, same))
            group = np.flatnonzero(np.concatenate([[True], same[order][1:] != same[order][:-1]]))
            first = np.repeat(order[group], np.diff(np.append(group, len(order))))
            later, twin = np.zeros((2, len(value)), bool)
            later[order] = doc[order] > doc[first]
            if within_document:
                # A document given twice holds the same place twice: neither is earlier, and one speaks for both.
                again = (doc[order] == doc[first]) & (order != first)
                twin[order] = again & (place[order] == place[first])
                later[order] |= again & (place[order] != place[first])
            if later.any():
                marks = packed_marks(doc[later], place[later], count[later], n)
                empty = pa.nulls(len(marks[0]), pa.binary())
                yield pa.RecordBatch.from_arrays([*marks, empty, empty, empty], names)
            value, doc, place, count, low, high = (x[~(later | twin)] for x in (value, doc, place, count, low, high))
            yield pa.RecordBatch.from_arrays(
                pack(
                    (value >> np.uint64(64 - log)).astype(np.int32), doc=doc.astype(np.int64), start=place.astype(np.int64),
                    count=count.astype(np.int32), value=value, size=(high - low).astype(np.int32), body=(block.data, low, high),
                ),
                names,
            )

    def decide(table: pa.Table) -> pa.Table:
        # Windows that were settled on the spot come along and go on as they are.
        ready = table.filter(table["value"].is_null()).select(["part", "doc", "start", "count"])
        table = table.filter(table["value"].is_valid())
        if not table.num_rows:
            return ready
        found = Stretches(*(unpack(table[c], t) for c, t in (("value", np.uint64), ("doc", np.int64), ("start", np.int64), ("count", np.int32))))
        ends = np.concatenate([[0], np.cumsum(unpack(table["size"], np.int32).astype(np.int64))])
        body = unpack(table["body"], np.uint8)
        del table
        # A few megabytes at a time, all strings of a minimiser together.
        slices = np.uint64(len(body) // SETTLED_AT_ONCE + 1)
        turn = mix(found.value) % slices
        out = [ready]
        for k in range(int(slices)):
            pick = np.flatnonzero(turn == k)
            if len(pick):
                size = ends[pick + 1] - ends[pick]
                part = Stretches(found.value[pick], found.doc[pick], found.start[pick], found.count[pick])
                marks = packed_marks(*settle(part, body[ranges(ends[pick], size)], np.concatenate([[0], np.cumsum(size)])), n)
                out.append(pa.table(marks, ready.column_names).cast(ready.schema))
        return pa.concat_tables(out)

    moved = docs.mapInArrow(extract, "part int, doc binary, start binary, count binary, value binary, size binary, body binary")
    return moved.groupBy("part").applyInArrow(decide, MARKS)


def with_marks(docs: DataFrame, marks: DataFrame, finish: Callable[[Block, Callable[[np.ndarray], np.ndarray]], pa.RecordBatch], schema: str, n: int) -> DataFrame:
    """Bring each document together with its marks.

    ``finish`` gets a block of documents and a function that turns the rows' unit offsets into
    the covered units, and returns rows of ``schema``.
    """
    names = [x.split()[0] for x in schema.split(",")]

    def join(rows: pa.Table, found: pa.Table) -> pa.Table:
        doc, start, count = (unpack(found[c], t) for c, t in (("doc", np.int64), ("start", np.int64), ("count", np.int32)))
        order = np.argsort(doc, kind="stable")
        doc, start, count = doc[order], start[order], count[order]
        out = []
        for block in blocks(iter(rows.select(["doc_id", "text"]).combine_chunks().to_batches()), size=BLOCK_BYTES):
            ids = block.rows.column(0)
            low, high = (np.where(ids.is_valid(), np.searchsorted(doc, ids.fill_null(0), side), 0) for side in ("left", "right"))
            own = ranges(low, high - low)

            def covered(offsets: np.ndarray, k: int) -> np.ndarray:
                at = start[own] + np.repeat(offsets[:-1], high - low)
                size = int(offsets[-1]) + 1
                change = np.bincount(at, minlength=size) - np.bincount(at + count[own] + k - 1, minlength=size)
                return np.cumsum(change)[:-1] > 0

            out.append(finish(block, covered))
        return pa.Table.from_batches(out) if out else pa.table({c: [] for c in names})

    left = docs.select("doc_id", "text", doc_part_column(F.col("doc_id"), n).alias("part"))
    return left.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(join, schema)
