"""Find benchmark items inside long documents: size-partitioned MinHash containment search.

Comparing a whole long document with a short item by MinHash fails, because their
similarity is tiny however complete the overlap.  Items are therefore partitioned by
size, and a document is compared window by window, each window as long as the items of
the partition.  A window whose minimum under one of the hash functions equals an item's
minimum makes the pair a candidate; exact containment of the item's word shingles in the
whole document then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.llm.arrays import ALNUM, LOWER, blocks, mix, ranges, shingles, window_hashes, word_hashes, words

SHINGLE, CONTAINMENT = 5, 0.8
#: Hash functions per item.  An item found at the least containment in a window of twice its
#: size agrees with it in each one with probability 0.36 or more, and many windows are tried.
HASHES = 32
#: Benchmark items searched in one pass over the documents, which bounds the broadcast index.
ITEMS_PER_PASS = 20_000


@dataclass
class Index:
    """MinHash index of a block of items, ready to broadcast."""

    ids: np.ndarray
    shingles: np.ndarray  # of all items, each sorted
    offsets: np.ndarray
    keys: np.ndarray  # sorted shingles that are an item's minimum
    which: np.ndarray  # hash function of each key
    item: np.ndarray
    window: np.ndarray  # shingles in a window of the item's size partition


def _seeds() -> np.ndarray:
    return mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def build_index(items: pa.Table) -> Index:
    """Index of ``item_id`` and ``text``; partition p holds the items of 2**p to 2**(p+1) - 1 shingles."""
    found, lengths = [], []
    for block in blocks(iter(items.combine_chunks().to_batches())):
        w = words(block, ALNUM)
        values, at = shingles(word_hashes(block, w, LOWER), w.offsets, SHINGLE)
        enough = np.diff(w.offsets) >= SHINGLE
        found.append(values[np.repeat(enough, np.diff(at))])
        lengths.append(np.where(enough, np.diff(at), 0))
    sizes = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
    flat = np.concatenate(found) if found else np.zeros(0, np.uint64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    keys, which, item = [], [], []
    for i in np.flatnonzero(sizes):
        own = flat[offsets[i] : offsets[i + 1]]
        least = np.argmin(mix(own[None, :] ^ _seeds()[:, None]), axis=1)
        keys.append(own[least])
        which.append(np.arange(HASHES))
        item.append(np.full(HASHES, i))
    keys, which, item = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, which, item))
    order = np.argsort(keys)
    window = 1 << (np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64) + 1)
    return Index(items["item_id"].to_numpy(), flat, offsets, keys[order].astype(np.uint64), which[order], item[order], window)


def _is_minimum(values: np.ndarray, at: int, first: int, last: int, seed: np.uint64, window: int) -> bool:
    """Whether ``values[at]`` has the least hash in some window of ``window`` values of its document."""
    low, high = max(first, at - window + 1), min(last, at + window)
    hashed = mix(values[low:high] ^ seed)
    less = np.flatnonzero(hashed < hashed[at - low]) + low
    k = np.searchsorted(less, at)
    left = less[k - 1] if k else low - 1
    right = less[k] if k < len(less) else high
    return right - left - 1 >= min(window, last - first)


def matches(index: Index, block) -> Iterator[tuple[int, int, int]]:
    """Row, item and shared shingles of every pair that reaches the containment threshold."""
    w = words(block, ALNUM)
    count = np.diff(w.offsets)
    n = np.maximum(count - SHINGLE + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    starts = ranges(w.offsets[:-1], n)
    values = window_hashes(word_hashes(block, w, LOWER), SHINGLE)[starts]
    edges = np.concatenate([[0], np.cumsum(n)])
    left = np.searchsorted(index.keys, values, "left")
    hits = np.flatnonzero(index.keys[np.minimum(left, len(index.keys) - 1)] == values) if len(index.keys) else []
    tried: set[tuple[int, int]] = set()
    sets: dict[int, np.ndarray] = {}
    for at in hits:
        r, key = int(row[at]), left[at]
        while key < len(index.keys) and index.keys[key] == values[at]:
            item = int(index.item[key])
            if (r, item) not in tried and _is_minimum(values, at, edges[r], edges[r + 1], _seeds()[index.which[key]], int(index.window[item])):
                tried.add((r, item))
                if r not in sets:
                    sets[r] = np.unique(values[edges[r] : edges[r + 1]])
                own = index.shingles[index.offsets[item] : index.offsets[item + 1]]
                place = np.minimum(np.searchsorted(sets[r], own), len(sets[r]) - 1)
                shared = int(np.count_nonzero(sets[r][place] == own))
                if shared >= CONTAINMENT * len(own):
                    yield r, item, shared
            key += 1


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``.
    Words are runs of letters and digits, compared without regard to A-Z case.  An item
    counts as contained when at least 80% of its distinct five-word shingles occur in the
    document.  Items with fewer than five words, and null or empty texts, match nothing.

    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared`` and ``containment``; a
    repeated document row or item gives its pairs again.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))

    def search(items_in_pass: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(build_index(items_in_pass.toArrow()))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for block in blocks(batches):
                if found := list(matches(index, block)):
                    r, item, common = map(np.array, zip(*found))
                    size = np.diff(index.offsets)[item]
                    yield pa.RecordBatch.from_arrays(
                        [block.rows.column(0).take(pa.array(r)), pa.array(index.ids)[0:].take(pa.array(item)), pa.array(size), pa.array(common), pa.array(common / size)],
                        ["doc_id", "item_id", "item_shingles", "shared", "containment"],
                    )

        return rows.mapInArrow(find, "doc_id long, item_id long, item_shingles long, shared long, containment double")

    out = search(items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == 0))
    for k in range(1, passes):
        out = out.unionByName(search(items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)))
    return out


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item, whether they have an id or not."""
    # Never null, and different for different texts under one id.
    row = F.xxhash64("doc_id", "text")
    found = contaminated(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(found, row == F.col("_hit"), "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in the whole ``documents`` table."""
    return contaminated(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
