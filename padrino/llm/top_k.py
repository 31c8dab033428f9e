"""Exact nearest vectors by inner product, from an impact-ordered index.

The components of a block of vectors are its postings, and their magnitude is their impact.
They are cut into segments of similar size, highest impact first.  Queries add segment after
segment to their running scores and stop only when what is left of a vector, bounded by its
length, cannot lift it into the best ``k``; those it still could lift are scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K, QUERY_EVERY, SCALE = 10, 100, 1024
SEGMENTS = 3
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 2048
#: Queries scored together, which bounds the running scores in memory.
QUERIES_AT_ONCE = 64

RESULT = "query_id long, vec_id long, score long"


def quantised(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Components as floor(1024 x), one row per vector, shorter vectors padded with zeros."""
    flat = vectors.combine_chunks()
    lengths = flat.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(flat), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return out


class ImpactIndex:
    """Postings of a block of vectors in segments of descending impact.

    ``left`` holds, after each segment, the length of what is left of every vector.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        postings = vectors.astype(np.float64)
        impact = np.abs(postings)
        edges = [np.inf, *np.quantile(impact, np.arange(SEGMENTS - 1, 0, -1) / SEGMENTS), -1.0]
        self.segments = [np.where((impact <= high) & (impact > low), postings, 0.0).T for high, low in zip(edges, edges[1:])]
        self.left = [np.sqrt((np.where(impact <= low, postings, 0.0) ** 2).sum(1)) for low in edges[1:]]
        self.length = np.sqrt((postings**2).sum(1))

    def possible(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """For each query, which vectors may be among its ``k`` best; never the one with its own id."""
        asked = queries.astype(np.float64)
        length = np.sqrt((asked**2).sum(1))[:, None]
        score = np.where(self.ids == own[:, None], -np.inf, 0.0)
        open_ = score == 0
        if len(self.ids) <= k:
            return open_
        for segment, left in zip(self.segments, self.left):
            score += asked @ segment
            # The second term covers rounding of very long vectors.
            slack = length * (left + 1e-12 * self.length)
            least = np.partition(score - slack, -k, axis=1)[:, -k, None]
            open_ = (score + slack >= least) & (score > -np.inf)
            if open_.sum(1).max() <= 4 * k:
                break
        return open_

    def best(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query id, vector id and exact score of each query's ``k`` best; ties go to smaller ids."""
        for first in range(0, len(queries), QUERIES_AT_ONCE):
            some = slice(first, first + QUERIES_AT_ONCE)
            for query, query_id, open_ in zip(queries[some], own[some], self.possible(queries[some], own[some], k)):
                rows = np.flatnonzero(open_)
                exact = self.vectors[rows] @ query
                pick = np.lexsort((self.ids[rows], -exact))[:k]
                yield np.full(len(pick), query_id), self.ids[rows[pick]], exact[pick]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest integer inner product for each query.

    Both have ``vec_id`` and ``embedding``; other columns are ignored.  Rows without an id, and
    embeddings that are null or hold a null or non-finite component, take no part.  A row is no
    candidate for a query of its own id.  A query id given twice counts once, with the smaller
    vector.  Fewer than ``k`` candidates are all returned; an empty table gives no rows.

    Blocks of vectors meet blocks of queries, so a task's memory does not depend on the data.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    sound = F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False)
    )
    vectors = vectors.where(sound).select("vec_id", "embedding")
    queries = queries.where(sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_v = max(1, -(-vectors.count() // VECTORS_PER_BLOCK))
    n_q = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    left = vectors.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(n_v)).alias("v"), F.explode(F.sequence(F.lit(0), F.lit(n_q - 1))).alias("q"))
    right = queries.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(n_q)).cast("int").alias("q"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_v - 1).cast("long"))).alias("v"))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and asked.num_rows:
            width = max(int(t["embedding"].combine_chunks().value_lengths().to_numpy().max()) for t in (block, asked))
            index = ImpactIndex(block["vec_id"].to_numpy(), quantised(block["embedding"], width))
            out = list(index.best(quantised(asked["embedding"], width), asked["vec_id"].to_numpy(), k))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = left.groupBy("v", "q").cogroup(right.groupBy("v", "q")).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth row of ``embeddings``, searched among all rows."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
