"""Vectorised text helpers for Arrow batches inside Spark tasks.

Texts stay in their Arrow buffers: a :class:`Block` is a few megabytes of
consecutive rows seen as one byte array plus row offsets, so word boundaries and
hashes are numpy operations over the whole block, never per-word Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_BYTE = np.arange(256)
#: Bytes of words split at ASCII white space, ``[^\x20\x09-\x0D]+``.
SPACED = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
#: Bytes of words made of ASCII letters, digits and every non-ASCII character.
ALNUM = (
    (_BYTE >= 0x80)
    | ((_BYTE >= 0x30) & (_BYTE <= 0x39))
    | ((_BYTE >= 0x41) & (_BYTE <= 0x5A))
    | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
)
#: Byte map that lower-cases A-Z only.
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)
SAME = _BYTE.astype(np.uint8)


@dataclass
class Block:
    """Consecutive rows of a batch with their texts as one byte array."""

    rows: pa.RecordBatch
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, len(rows) + 1


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about ``size`` text bytes; a null text is empty.

    A single longer text makes a block of its own; texts are never cut.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        if column.null_count:
            column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
        kind = np.int64 if wide else np.int32
        if not len(column):
            continue
        _, where, raw = column.buffers()
        ends = np.frombuffer(where, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            to = min(to, len(column))
            yield Block(batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to


@dataclass
class Words:
    """Words of a block: byte spans, plus each row's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # len(rows) + 1, into starts

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words(block: Block, kind: np.ndarray = SPACED) -> Words:
    """Maximal runs of word bytes; a word never continues into the next row."""
    inside = kind[block.data]
    cut = np.zeros(len(inside) + 1, bool)
    cut[block.offsets] = True
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blend(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two hashes, in this order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD1342543DE82EF95)
    x ^= x >> np.uint64(29)
    return x


def _eights(data: np.ndarray) -> np.ndarray:
    """Every eight consecutive bytes as one number."""
    out = np.empty(max(len(data) - 7, 0), np.uint64)
    for k in range(min(8, len(out))):
        out[k::8] = data[k : k + (len(data) - k) // 8 * 8].view(np.uint64)
    return out


#: Values hashed at once, few enough to stay in the processor's cache.
_WINDOWS_AT_ONCE = 1 << 15


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values: 64-bit hashes, or bytes (then at least eight)."""
    out = np.empty(max(len(values) - width + 1, 0), np.uint64)
    for at in range(0, len(out), _WINDOWS_AT_ONCE):
        part = values[at : at + _WINDOWS_AT_ONCE + width - 1]
        part, have = (_eights(part), 8) if values.dtype == np.uint8 else (part, 1)
        while have < width:
            step = min(have, width - have)
            part = blend(part[:-step], part[step:])
            have += step
        out[at : at + len(part)] = part
    return out


def span_hashes(windows: np.ndarray, width: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of at least ``width`` values, from the hashes of windows that cover it."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    length = ends - starts
    number = -(-length // width)
    place = ranges(np.zeros_like(number), number) * width
    value = windows[np.minimum(place + np.repeat(starts, number), np.repeat(ends - width, number))]
    value = mix(value + mix(place.astype(np.uint64)))
    return mix(np.add.reduceat(value, np.cumsum(number) - number) + length.astype(np.uint64))


def span_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Number each byte span so that exactly the equal ones have equal numbers.

    Spans with equal hashes are compared with the first of them, byte by byte.
    """
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    size, to = ends - starts, first[number]
    wrong = size != size[to]
    check = np.flatnonzero(~wrong & (to != np.arange(len(to))) & (size > 0))
    if len(check):
        same = data[ranges(starts[check], size[check])] == data[ranges(starts[to[check]], size[check])]
        wrong[check] = ~np.logical_and.reduceat(same, np.cumsum(size[check]) - size[check])
    others: dict[bytes, int] = {}
    for i in np.flatnonzero(wrong):
        number[i] = len(first) + others.setdefault(data[starts[i] : ends[i]].tobytes(), len(others))
    return number


#: Hash of a byte at one of the first places of a word; others are computed.
_PLACED = mix(np.arange(1, 1 + (32 << 8), dtype=np.uint64))
#: Bytes of words hashed at once.
_HASHED_AT_ONCE = 1 << 20


def word_hashes(block: Block, found: Words, fold: np.ndarray = SAME, most: int | None = None) -> np.ndarray:
    """64-bit hash of each word, or of its first ``most`` bytes: the mixed sum of its bytes' hashes, each with its place."""
    size = found.ends - found.starts
    if most is not None:
        size = np.minimum(size, most)
    out = np.zeros(len(size), np.uint64)
    done = np.concatenate([[0], np.cumsum(size)])
    at = 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(done, done[at] + _HASHED_AT_ONCE, "right")) - 1)
        own, first = size[at:to], done[at:to] - done[at]
        place = np.arange(done[to] - done[at]) - np.repeat(first, own)
        key = place << 8 | fold[block.data[place + np.repeat(found.starts[at:to], own)]]
        value = _PLACED[np.minimum(key, len(_PLACED) - 1)]
        far = np.flatnonzero(key >= len(_PLACED))
        value[far] = mix(key[far].astype(np.uint64) + np.uint64(1))
        out[at:to] = mix(np.add.reduceat(value, first))
        at = to
    return out


def shingles(hashes: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``k``-word shingle hashes of each row, sorted, and their row offsets.

    A row with fewer than ``k`` words, but at least one, has its whole sequence
    as its single shingle.
    """
    count = np.diff(offsets)
    n = np.where(count >= k, count - k + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(n)), n)
    starts = ranges(offsets[:-1], n)
    found = np.zeros(len(starts), np.uint64)
    whole = count[row] >= k
    found[whole] = window_hashes(hashes, k)[starts[whole]]
    short = np.flatnonzero(~whole)
    found[short] = span_hashes(hashes, 1, starts[short], offsets[1:][row[short]])
    order = np.argsort(found, kind="stable")
    order = order[np.argsort(row[order], kind="stable")]
    found, row = found[order], row[order]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[keep], np.concatenate([[0], np.cumsum(np.bincount(row[keep], minlength=len(n)))])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out


def ragged(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Byte spans of ``data`` as an Arrow string or binary array."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    body = data[ranges(starts, lengths)] if len(starts) else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(kind, len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(body))])


def pack(part: np.ndarray, **columns: np.ndarray | tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[pa.Array]:
    """Group rows by ``part`` and store each part's values as one binary value per column.

    A column is an array, or (data, starts, ends) of byte spans that are joined.  Thousands
    of small rows so travel through Spark as one; :func:`unpack` reads them back.
    """
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else order
    edges = np.append(first, len(part))
    out = [pa.array(part[first].astype(np.int32))]
    for column in columns.values():
        if isinstance(column, tuple):
            data, starts, ends = column
            lengths = (ends - starts)[order]
            raw = data[ranges(starts[order], lengths)]
            at = np.concatenate([[0], np.cumsum(lengths)])[edges]
        else:
            raw = np.ascontiguousarray(column[order]).view(np.uint8)
            at = edges * column.dtype.itemsize
        out.append(pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(raw)]))
    return out


def unpack(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)
