"""Remove passages that occur earlier in the corpus, by exact counts of word windows."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.llm.arrays import Block, ranges, span_numbers, window_hashes, word_hashes, words
from padrino.llm.repeats import Stretches, Units, marked_runs, repeated_windows, with_marks
from padrino.llm.storage import parts

WINDOW, RUN = 20, 8

SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def _units(block: Block) -> Units:
    found = words(block)
    return Units(word_hashes(block, found), found.offsets, found.starts, found.ends)


def _window_numbers(own: Units, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number the windows that start at words ``at`` so that exactly those with equal words have equal numbers."""
    word = span_numbers(data, own.starts, own.ends, own.values)
    _, first, number = np.unique(window_hashes(own.values, WINDOW)[at], return_index=True, return_inverse=True)
    to = at[first][number]
    if all(np.array_equal(word[at + k], word[to + k]) for k in range(WINDOW)):
        return number
    # Different windows share a hash: number windows of one word, then of two, four and so on.
    number, have = word, 1
    while have < WINDOW:
        step = min(have, WINDOW - have)
        number = np.unique(number[:-step] * (len(word) + 1) + number[step:], return_inverse=True)[1]
        have += step
    return number[at]


def _repeated(found: Stretches, body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort a bucket's windows; all but the first of equal ones are repeats."""
    own = _units(Block(pa.RecordBatch.from_pydict({}), body, ends))
    n = found.count.astype(np.int64)
    at = ranges(own.offsets[:-1], n)
    which = np.repeat(np.arange(len(n)), n)
    place = at - own.offsets[:-1][which] + found.start[which]
    doc = found.doc[which]
    same = _window_numbers(own, body, at)
    order = np.lexsort((place, doc, same))
    equal = np.zeros(len(order), bool)
    equal[1:] = same[order][1:] == same[order][:-1]
    # A document given twice holds the same place twice: neither is earlier.
    twin = np.zeros(len(order), bool)
    twin[1:] = equal[1:] & (doc[order][1:] == doc[order][:-1]) & (place[order][1:] == place[order][:-1])
    first = np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))
    again = equal & ~(twin & (doc[order] == doc[order][first]) & (place[order] == place[order][first]))
    repeat = np.zeros(len(order), bool)
    repeat[order[again]] = True
    return marked_runs(found, which, place, repeat)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop each word covered by a ``WINDOW``-word passage that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document further up.  Passages are judged on
    the input, not on what is left.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  Words are separated by ASCII white space.  A null, empty or short text loses nothing;
    neither does a row without an id, and it makes no other row lose words.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the other words joined by one space)
    and its ``kept_sha256``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = parts(rows)
    marks = repeated_windows(rows, _units, WINDOW, RUN, _repeated, within_document=True, n=n)

    def finish(block: Block, covered) -> pa.RecordBatch:
        own = words(block)
        gone = covered(own.offsets, WINDOW)
        kept = np.flatnonzero(~gone)
        length = own.ends[kept] - own.starts[kept] + 1
        text = np.append(block.data, np.uint8(0x20))[ranges(own.starts[kept], length)]
        to = np.cumsum(length)
        text[to - 1] = 0x20
        edge = np.concatenate([[0], to])[np.searchsorted(kept, own.offsets)]
        raw = text.tobytes()
        texts = [raw[a : max(a, b - 1)] for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]
        lost = np.concatenate([[0], np.cumsum(gone)])[own.offsets]
        return pa.RecordBatch.from_arrays(
            [
                block.rows.column(0), pa.array(np.diff(own.offsets)), pa.array(np.diff(lost).astype(np.int64)),
                pa.array([hashlib.sha256(x).hexdigest() for x in texts]), pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
        )

    return with_marks(rows, marks, finish, SCHEMA, n)


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the removal of repeated 20-word passages leaves of each of the ``documents``."""
    return remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("kept")
