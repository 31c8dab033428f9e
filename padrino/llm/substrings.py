"""Remove byte strings that also occur in an earlier document, found with suffix arrays."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.llm.arrays import Block, ranges, span_hashes, span_numbers, window_hashes
from padrino.llm.repeats import Stretches, Units, marked_runs, repeated_windows, with_marks
from padrino.llm.storage import parts
from padrino.llm.suffix_array import suffix_arrays

LENGTH, RUN = 50, 16
#: Symbols sorted at once; only the strings of a single minimiser can exceed it.
SORTED_AT_ONCE = 1 << 18

SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _units(block: Block) -> Units:
    at = np.arange(len(block.data))
    return Units(block.data, block.offsets, at, at + 1)


def earliest(data: np.ndarray, starts: np.ndarray, count: np.ndarray, text: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each ``LENGTH``-byte window, the smallest document of an equal window in its text.

    Strings ``data[start : start + count + LENGTH - 1]`` with the same number ``text`` follow each
    other there and form one text to sort.  The result lists the windows string by string.
    """
    size = count + LENGTH - 1
    at = np.cumsum(size + 1) - size - 1
    flat = np.zeros(int((size + 1).sum()), np.uint8)
    inside = ranges(at, size)
    flat[inside] = data[ranges(starts, size)]
    symbols = np.ones(len(flat), np.int64)
    symbols[inside] = flat[inside].astype(np.int64) + 2
    last = np.append(text[1:] != text[:-1], True)
    symbols[(at + size)[last]] = 0
    order = suffix_arrays(symbols, np.concatenate([[0], (at + size + 1)[last]]), LENGTH)

    windows = ranges(at, count)
    string = np.full(len(flat), -1)
    string[windows] = np.repeat(np.arange(len(count)), count)
    order = order[string[order] >= 0]
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(flat, 8)).view(np.uint64).ravel()
    new = np.ones(len(order), bool)
    new[1:] = text[string[order[1:]]] != text[string[order[:-1]]]
    for k in (*range(0, LENGTH - 7, 8), LENGTH - 8):
        part = eight[order + k]
        new[1:] |= part[1:] != part[:-1]
    first = np.flatnonzero(new)
    least = np.empty(len(flat), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(doc[string[order]], first), np.diff(np.append(first, len(order))))
    return least[windows]


def _repeated(found: Stretches, body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the distinct strings of every minimiser and mark the windows with an earlier document.

    A minimiser with one distinct string needs no sorting: the earliest document of the string is
    that of all its windows.
    """
    same = span_numbers(body, ends[:-1], ends[1:], span_hashes(window_hashes(body, RUN), RUN, ends[:-1], ends[1:]))
    order = np.lexsort((found.doc, same, found.value))
    value = found.value[order]
    new = np.concatenate([[True], (same[order][1:] != same[order][:-1]) | (value[1:] != value[:-1])])
    one = order[new]  # of equal strings, the one of the smallest document
    string = np.empty(len(order), np.int64)
    string[order] = np.cumsum(new) - 1
    text = np.cumsum(np.concatenate([[True], found.value[one][1:] != found.value[one][:-1]])) - 1
    count = found.count[one].astype(np.int64)
    first = np.cumsum(count) - count
    least = np.repeat(found.doc[one], count)

    turn = np.flatnonzero(np.bincount(text)[text] > 1)
    run = np.cumsum(count[turn] + LENGTH)
    edge = np.flatnonzero(np.append(text[turn][1:] != text[turn][:-1], True)) + 1
    at = 0
    while at < len(turn):
        # As many whole texts as fit, one at least.
        full = (run[at - 1] if at else 0) + SORTED_AT_ONCE
        k = np.searchsorted(edge, at, "right")
        to = int(edge[max(k, np.searchsorted(run[edge - 1], full, "right") - 1)])
        pick = turn[at:to]
        least[ranges(first[pick], count[pick])] = earliest(body, ends[one[pick]], count[pick], text[pick], found.doc[one[pick]])
        at = to
    n = found.count.astype(np.int64)
    which = np.repeat(np.arange(len(n)), n)
    place = ranges(found.start, n)
    return marked_runs(found, which, place, least[ranges(first[string], n)] < found.doc[which])


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Drop each byte covered by a ``LENGTH``-byte string that also starts in a smaller ``doc_id``.

    Texts are taken as UTF-8 bytes; strings never cross documents, may overlap, and are judged on
    the input, not on what is left.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  A null, empty or short text loses nothing; neither does a row without an id, and it
    makes no other row lose bytes.  Rows with equal ids don't affect each other.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the
    other bytes, joined) and its ``kept_sha256``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = parts(rows)
    marks = repeated_windows(rows, _units, LENGTH, RUN, _repeated, within_document=False, n=n)

    def finish(block: Block, covered) -> pa.RecordBatch:
        gone = covered(block.offsets, LENGTH)
        before = np.concatenate([[False], gone[:-1]])
        before[block.offsets[:-1][block.offsets[:-1] < len(gone)]] = False
        lost, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[block.offsets]).astype(np.int64) for x in (gone, gone & ~before))
        size = np.diff(block.offsets)
        edge = np.concatenate([[0], np.cumsum(size - lost)]).tolist()
        raw = block.data[~gone].tobytes()
        texts = [raw[a:b] for a, b in zip(edge[:-1], edge[1:])]
        return pa.RecordBatch.from_arrays(
            [block.rows.column(0), pa.array(size), pa.array(lost), pa.array(spans), pa.array([hashlib.sha256(x).hexdigest() for x in texts]), pa.array(texts, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )

    return with_marks(rows, marks, finish, SCHEMA, n)


def document_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the removal of repeated 50-byte strings leaves of each of the ``documents``."""
    return remove_repeated_substrings(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("kept")
