"""Join documents whose sets of word shingles are alike, and group what is linked.

Equal sets are one class from the start.  With its shingles in the order of their hashes, a set
is a ring of neighbouring pairs.  A shingle that only one of two sets has breaks at most one pair
they would share, so similar sets share many pairs, while unrelated texts with a few common
phrases share next to none.  Two different sets can only reach the threshold if they share one
of the pairs that come first in a common order, rare ones first; pairs that occur once are never
exchanged.  Sets connected by such pairs form small neighbourhoods, however large the corpus.  In each, shingles are hashed into groups and a set becomes the point of its
group counts.  A packed R-tree over these points bounds the overlap of two sets by the sum of
the smaller coordinates, and pairs that pass are compared exactly.  A pair that is connected
already needs no comparison, so many copies of one text cost little more than one each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.llm.arrays import LOWER, Block, blend, blocks, mix, pack, shingles, unpack, word_hashes, words
from padrino.llm.components import connected_components
from padrino.llm.frequent import frequent_values, may_hold
from padrino.llm.storage import parts, stored

BLOCK_BYTES = 1 << 20
NOT_SPACE = r"[^\x20\x09-\x0D]"
#: Pair counts are taken for one in so many hash values; the others come last in the order.
COUNTED = 2
GROUPS, LEAF = 32, 64
#: Shingles of a neighbourhood handled by one task; larger ones are split and each pair of parts compared.
SHINGLES_PER_PART = 4_000_000


def _sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, row offsets and a key per row, equal for equal sets."""
    own = words(block)
    flat, at = shingles(word_hashes(block, own, LOWER), own.offsets, size)
    total = np.concatenate([[0], np.cumsum(mix(flat), dtype=np.uint64)]).astype(np.uint64)
    return flat, at, mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def _single(flat: np.ndarray, at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row per non-empty set: its row, and for every shingle whether it is kept."""
    first = np.zeros(len(key), bool)
    first[np.unique(key, return_index=True)[1]] = True
    first &= np.diff(at) > 0
    return first, np.repeat(first, np.diff(at)), np.repeat(np.arange(len(key)), np.diff(at))


def ring(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of each shingle with the next one of its row's sorted shingles; the last is followed by the first."""
    following = np.append(flat[1:], flat[:1])
    filled = np.diff(at) > 0
    following[at[1:][filled] - 1] = flat[at[:-1][filled]]
    return blend(flat, following)


def prefix_edges(docs: DataFrame, size: int, percent: int, n: int) -> DataFrame:
    """Pairs of set keys (``a``, ``b``) that connect all sets of similar length sharing a prefix element, found in ``n`` parts.

    Elements are neighbouring shingles (see :func:`ring`): of a union of u shingles, sets that share s
    have at least s - (u - s) in common.  At 50 percent or less this may be none, and single shingles serve.
    """
    spark = docs.sparkSession
    least = 2 * percent - 100 if percent > 50 else percent

    def elements(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Elements of the block's different sets, the row of each, and the rows' keys."""
        flat, at, key = _sets(block, size)
        _, keep, row = _single(flat, at, key)
        return (ring(flat, at) if percent > 50 else flat)[keep], row[keep], key

    def counted(block: Block) -> np.ndarray:
        value = elements(block)[0]
        return mix(value[value % np.uint64(COUNTED) == 0])

    shared = spark.sparkContext.broadcast(frequent_values(docs, counted, n, (2, 9)))
    log = n.bit_length() - 1

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice, often = shared.value
        for block in blocks(batches, size=BLOCK_BYTES):
            element, row, key = elements(block)
            if not len(element):
                continue
            value = mix(element)
            rank = may_hold(twice, value).astype(np.int8) + may_hold(often, value)
            rank[element % np.uint64(COUNTED) != 0] = 3
            order = np.lexsort((value, rank, row))
            value, rank, row = value[order], rank[order], row[order]
            first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            count = np.diff(np.append(first, len(row)))
            prefix = count - -(-count * least // 100) + 1
            place = np.arange(len(row)) - np.repeat(first, count)
            use = (place < np.repeat(prefix, count)) & (rank > 0)
            value, own, length = value[use], key[row[use]], np.repeat(count, count)[use].astype(np.int32)
            if len(value):
                yield pa.RecordBatch.from_arrays(pack((value >> np.uint64(64 - log)).astype(np.int32), value=value, key=own, length=length), ["part", "value", "key", "length"])

    def star(table: pa.Table) -> pa.Table:
        value, key, length = (unpack(table[c], t) for c, t in (("value", np.uint64), ("key", np.int64), ("length", np.int32)))
        order = np.lexsort((key, length, value))
        value, key, length = value[order], key[order], length[order].astype(np.int64)
        # Similar sets are of similar length, so a gap in the sorted lengths separates what shares the element.
        first = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (100 * length[:-1] < percent * length[1:])]))
        centre = np.repeat(key[first], np.diff(np.append(first, len(key))))
        pairs = np.unique(np.column_stack([key, centre])[key != centre], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    packed = docs.mapInArrow(emit, "part int, value binary, key binary, length binary")
    edges = stored(packed.groupBy("part").applyInArrow(star, "a long, b long"), "prefix-edges")
    shared.destroy()
    return edges


class PointTree:
    """Packed R-tree over group counts: leaves of ``LEAF`` points with their largest coordinates."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.size = points.sum(1)
        self.order = np.lexsort((points[:, 0], self.size))
        first = np.arange(0, len(points), LEAF)
        self.high = np.maximum.reduceat(points[self.order], first)
        self.least = self.size[self.order][first]

    def near(self, i: int, percent: int) -> np.ndarray:
        """Points whose bound on the overlap with point ``i`` allows the similarity."""
        point = self.points[i]
        leaf = np.minimum(self.high, point).sum(1) * (100 + percent) >= percent * (self.least + self.size[i])
        rows = (np.flatnonzero(leaf)[:, None] * LEAF + np.arange(LEAF)).ravel()
        rows = self.order[rows[rows < len(self.order)]]
        return rows[np.minimum(self.points[rows], point).sum(1) * (100 + percent) >= percent * (self.size[rows] + self.size[i])]


def links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets that similar pairs connect.

    With ``side``, only pairs with different sides count.  Sets close to the middle of their
    neighbourhood are expanded first: copies of one text mostly differ less from the original
    than from each other.
    """
    flat = np.concatenate(sets)
    length = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), length)
    points = np.bincount(row * GROUPS + (mix(flat) % np.uint64(GROUPS)).astype(np.int64), minlength=len(sets) * GROUPS).reshape(-1, GROUPS)
    tree = PointTree(points)
    distance = np.abs(points - np.median(points, axis=0)).sum(1)
    root = np.arange(len(sets))
    found = []
    for i in np.argsort(distance, kind="stable"):
        near = tree.near(i, percent)
        near = near[(root[near] != root[i]) & (True if side is None else side[near] != side[i])]
        for j in near[np.argsort(distance[near], kind="stable")]:
            if root[i] != root[j]:
                shared = np.intersect1d(sets[i], sets[j], assume_unique=True).size
                if shared * (100 + percent) >= percent * (length[i] + length[j]):
                    found.append((int(i), int(j)))
                    root[root == root[j]] = root[i]
    return found


def similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are separated by ASCII
    white space and compared without regard to A-Z case.  A document's set holds its distinct
    shingles of ``size`` words; one with fewer words has its whole sequence as one shingle, and one
    without words (or a null text) has an empty set and is linked with nothing.

    Returns, for each row, ``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that links
    lead to, its own included.  Rows without an id take part and get the smallest id of their group.
    """
    return _linked(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), size, percent).select("doc_id", "n_shingles", "component_id")


def _linked(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """As :func:`similar_groups`, with the other (long) columns of ``docs`` and ``root``, a number that only linked rows share."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    own = [c for c in docs.columns if c != "text"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            _, at, key = _sets(block, size)
            n = np.diff(at)
            carried = [block.rows.column(block.rows.schema.get_field_index(c)) for c in own]
            yield pa.RecordBatch.from_arrays([*carried, pa.array(n), pa.array(key, mask=n == 0)], [*own, "n", "key"])

    info = stored(docs.mapInArrow(describe, ", ".join(f"{c} long" for c in [*own, "n", "key"])), "sets")
    n = parts(rows)
    near = stored(connected_components(prefix_edges(rows, size, percent, n)), "neighbourhoods")

    # One document stands for each set of a neighbourhood.
    weight = info.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"), F.max("n").alias("n"))
    members = near.join(weight, F.col("node") == F.col("key")).select("key", "root", "n")
    volume = members.groupBy("root").agg(F.ceil(F.sum("n") / SHINGLES_PER_PART).cast("int").alias("cuts"))
    members = stored(members.join(volume, "root").select("key", "root", "cuts"), "members")

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            flat, at, key = _sets(block, size)
            pick = np.flatnonzero(_single(flat, at, key)[0] & may_hold(bits.value, mix(key.view(np.uint64))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[pick]), pa.array([flat[at[i] : at[i + 1]].tobytes() for i in pick], pa.binary())], ["key", "shingles"]
            )

    def keys(batch_block: Block) -> np.ndarray:
        return mix(batch_block.rows.column(0).to_numpy().view(np.uint64))

    bits = spark.sparkContext.broadcast(frequent_values(members.select("key", F.lit("").alias("text")), keys, n, (1,))[0])
    sets = rows.mapInArrow(wanted, "key long, shingles binary").join(members, "key").groupBy("key", "root", "cuts").agg(F.first("shingles").alias("shingles"))
    part = F.pmod(F.xxhash64("key"), F.col("cuts")).cast("int")
    whole = F.col("cuts") == 1
    tasks = sets.withColumn("side", F.when(whole, 0).otherwise(part)).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    tasks = tasks.select(
        "key", "root", "shingles", "side",
        F.when(whole, F.pmod(F.xxhash64("root"), F.lit(n))).otherwise(F.col("root")).alias("task"),
        F.when(whole, -1).otherwise(F.least("side", "other")).alias("i"),
        F.when(whole, -1).otherwise(F.greatest("side", "other")).alias("j"),
    )

    def connect(table: pa.Table) -> pa.Table:
        key, root, side = (table[c].to_numpy() for c in ("key", "root", "side"))
        own = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        order = np.argsort(root, kind="stable")
        out = []
        for group in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
            if len(group) > 1:
                split = side[group] if len(set(side[group].tolist())) > 1 else None
                out += [(key[group[a]], key[group[b]]) for a, b in links([own[g] for g in group], percent, split)]
        a, b = zip(*out) if out else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    linked = connected_components(tasks.groupBy("task", "i", "j").applyInArrow(connect, "a long, b long"))
    bits.destroy()
    classes = weight.join(linked, F.col("key") == F.col("node"), "left").select("key", "first", F.coalesce("root", "key").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component"))
    named = classes.join(smallest, "root").select(F.col("key").alias("set"), "component", "root")
    return info.join(named, F.col("key") == F.col("set"), "left").select(
        *own, F.col("n").alias("n_shingles"), F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"), "root"
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of the whole ``documents`` table: three-word shingles, similarity 0.9 or more."""
    return similar_groups(spark.read.parquet(f"{base_dir}/documents.parquet"), 3, 90)


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of linked documents: the one with the smallest id.

    Documents without words are linked with nothing and all stay.  Rows without an id are told
    apart by their text; of rows with equal ids and a linked or equal text, any one stays, and
    rows with equal ids and unlinked texts are different documents.
    """
    text = F.xxhash64("text")
    row = F.coalesce(F.col("doc_id").cast("long"), text)
    groups = stored(_linked(docs.select(row.alias("doc_id"), "text", text.alias("hash")), size, percent), "groups")
    filled = groups.where((F.col("n_shingles") > 0) & (F.col("doc_id") == F.col("component_id")))
    keep = filled.groupBy("root", F.col("doc_id").alias("_row")).agg(F.min("hash").alias("_hash"), F.count("*").alias("_rows")).drop("root")
    empty = docs.where(~F.coalesce(F.col("text").rlike(NOT_SPACE), F.lit(False)))
    met = docs.withColumn("_own", row).withColumn("_text", text).join(keep, (F.col("_own") == F.col("_row")) & (F.col("_text") == F.col("_hash")))
    met = met.where(F.col("text").rlike(NOT_SPACE))
    single = met.where("_rows = 1").unionByName(met.where("_rows > 1").dropDuplicates(["_row", "_hash"]))
    return single.select(*[single[c] for c in docs.columns]).unionByName(empty)
