"""Bitmaps of the hash values that occur often in a corpus, of a fixed size.

They tell which values can be ignored early.  A clear bit is certain; a set bit may belong to
another value, ever more often as the corpus grows, so results must never depend on one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from padrino.llm.arrays import Block, blocks, pack, unpack

#: log2 of the bits of a bitmap: 32 MB, whatever the corpus.
FILTER_BITS = 28
BLOCK_BYTES = 2 << 20


class Bitmap(np.ndarray):
    """Bits packed into bytes, compressed when pickled.

    Every machine keeps a file of what is broadcast to it.  In a small corpus most bits are
    clear, and a compressed bitmap takes room in proportion to the corpus.
    """

    def __reduce__(self) -> tuple:
        return _restored, (zlib.compress(self.tobytes(), 1),)


def _restored(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed), np.uint8)


def frequent_values(docs: DataFrame, values: Callable[[Block], np.ndarray], n: int, least: Sequence[int] = (2,)) -> list[Bitmap]:
    """For each count in ``least``, a bitmap set for every value that occurs at least so often.

    ``values`` gives a block's 64-bit hash values, spread evenly over ``n`` (a power of two) parts.  Tasks sort and pack them by
    leading bits, so a few rows per block are exchanged and each part fills its own stretch of
    the bitmaps; only these reach the driver.
    """
    log = n.bit_length() - 1
    most = max(least)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            value = np.sort(values(block))
            more = np.zeros(len(value), bool)
            more[most:] = value[most:] == value[:-most]
            value = value[~more]
            if len(value):
                low = (value << np.uint64(log) >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(pack((value >> np.uint64(64 - log)).astype(np.int32), low=low), ["part", "low"])

    def mark(table: pa.Table) -> pa.Table:
        low = np.sort(unpack(table["low"], np.uint32))
        found = []
        for count in least:
            bits = np.zeros(1 << (FILTER_BITS - log), bool)
            bits[low[count - 1 :][low[count - 1 :] == low[: len(low) - count + 1]] >> np.uint32(32 - FILTER_BITS + log)] = True
            found.append(np.packbits(bits, bitorder="little"))
        return pa.table({"part": table["part"][:1].cast(pa.int32()), "bits": [zlib.compress(np.concatenate(found).tobytes(), 1)]})

    marked = docs.mapInArrow(collect, "part int, low binary").groupBy("part").applyInArrow(mark, "part int, bits binary")
    out = np.zeros((len(least), n, 1 << (FILTER_BITS - log - 3)), np.uint8)
    for row in marked.toLocalIterator():
        out[:, row.part] = np.frombuffer(zlib.decompress(row.bits), np.uint8).reshape(len(least), -1)
    return list(out.reshape(len(least), -1).view(Bitmap))


def may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = (values >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
