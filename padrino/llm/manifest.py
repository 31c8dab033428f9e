"""Merkle manifest of a table: one root digest that vouches for every row, and a proof per row.

Every row is a leaf.  Runs of ``ARITY`` neighbouring digests are hashed into their parent until
one is left per tree, and the trees' roots are folded in the same way into the manifest's root.
An aligned block of digests keeps each of its levels as one string of fixed-width hex digests:
substrings of a level hash to the next one, and what stands to the left and right of a digest
in its run is the sibling segment of its proof.  A block's top is a single digest, so the tops
form the next, much shorter sequence of blocks, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padrino.functions.sequence import with_row_index
from padrino.llm.storage import stored

ARITY, LEVELS, DIGEST = 8, 3, 64
#: Digests of a block: its levels above the leaves reduce them to one.
BLOCK = ARITY**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NO_PATH = "array<struct<left:string,right:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of all values, each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _parents(level: Column) -> Column:
    """The level above: the digests of each run of ``ARITY`` digests, joined."""
    width = ARITY * DIGEST
    runs = F.ceil(F.octet_length(level) / width).cast("int")
    digests = F.transform(F.sequence(F.lit(0), runs - 1), lambda i: F.sha2(F.substr(level, i * width + 1, F.lit(width)), 256))
    return F.array_join(digests, "").cast("binary")


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of the node above ``place`` in its run, for each level but the top."""

    def around(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(float(ARITY)), height)).cast("int")
        first = at - at % ARITY
        left = F.substr(level, first * DIGEST + 1, (at - first) * DIGEST)
        right = F.substr(level, (at + 1) * DIGEST + 1, (first + ARITY - 1 - at) * DIGEST)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), around)


def _fold(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every round, from the given nodes to one block per tree.

    ``nodes`` has ``tree``, ``place`` (0, 1, ... in each tree), ``total`` (nodes of the tree),
    ``node`` and ``own``, a struct that :func:`_spread` gives back.
    """
    rounds = []
    own = nodes.schema["own"].dataType
    while True:
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "total").agg(
            F.array_sort(F.collect_list(F.struct("place", "node", "own"))).alias("items")
        )
        height = sum(((F.col("total") > ARITY**k).cast("int") for k in range(LEVELS)), F.lit(0))
        leaves = F.array_join(F.transform("items", lambda x: x.node), "").cast("binary")
        levels = F.aggregate(
            F.slice(F.array(*[F.lit(k) for k in range(LEVELS)]), F.lit(1), height),
            F.array(leaves),
            lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))),
        )
        rounds.append(stored(blocks.withColumn("levels", levels), "manifest"))
        most = rounds[-1].agg(F.max("total")).first()[0]
        if most is None or most <= BLOCK:
            return rounds
        nodes = rounds[-1].select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), _top().alias("node"), F.lit(None).cast(own).alias("own")
        )


def _top() -> Column:
    return F.element_at("levels", -1).cast("string")


def _spread(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every node given to :func:`_fold` with its siblings on the way up.

    ``above`` has ``tree``, ``place`` (0), the ``path`` from the tree's top on, and columns to hand down.
    """
    handed = [c for c in above.columns if c not in ("tree", "place", "path")]
    for blocks in reversed(rounds):
        up = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "path", *handed)
        met = blocks.join(up, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_place")))
        items = F.transform(
            "items", lambda x, i: F.struct(x.place.alias("place"), x.node.alias("node"), x.own.alias("own"), F.concat(_siblings(F.col("levels"), i), F.col("path")).alias("path"))
        )
        above = met.select("tree", *handed, F.inline(items))
    return above


def dataset_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, by: str = "lang", received: Mapping[str, str] | None = None) -> DataFrame:
    """Manifest of ``docs``: a tree for each value of ``by``, its rows in the order of ``doc_id``.

    A leaf vouches for the columns in ``fields``; other columns are ignored.  Trees are ordered by
    ``by``, null first, then by UTF-8 bytes.  Rows without an id come first in their tree, and rows
    with equal ids are ordered by their leaf.  An empty table gives no rows.

    ``received`` names, for some fields, the column that holds the value as it came back from
    elsewhere.  The leaf of the received row is folded with the proof kept here, and the row is
    ``verified`` if that leads to the root.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the tree), ``root``, ``path`` (per level what stands
    left and right in the run, from the leaf to the root), ``proof_sha256`` of all siblings in that
    order, ``folded_root`` and ``verified``.
    """
    received = received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        row_digest([F.col(c) for c in fields]).alias("node"),
        row_digest([F.col(received.get(c, c)) for c in fields]).alias("claimed"),
    )
    leaves = with_row_index(leaves, ["tree", "doc_id", "node", "claimed"], "row")
    trees = leaves.groupBy("tree").agg(F.min("row").alias("first"), F.count("*").alias("total"))
    own = F.struct("doc_id", "claimed")
    rounds = _fold(leaves.join(trees, "tree").select("tree", (F.col("row") - F.col("first")).alias("place"), "total", "node", own.alias("own")))

    tops = rounds[-1].select("tree", _top().alias("node"))
    number = tops.count()
    ordered = with_row_index(tops, ["tree"], "place")
    top_rounds = _fold(ordered.select(F.lit("").alias("tree"), "place", F.lit(number).cast("long").alias("total"), "node", F.struct("tree").alias("own")))
    root = top_rounds[-1].select("tree", F.lit(0).alias("place"), F.array().cast(NO_PATH).alias("path"), _top().alias("root"))
    subroots = _spread(top_rounds, root).select(F.col("own.tree").alias("tree"), F.lit(0).alias("place"), "path", F.col("node").alias("subroot"), "root")

    proof = F.array_join(F.transform("path", lambda s: F.concat(s.left, s.right)), "")
    folded = F.aggregate("path", F.col("own.claimed"), lambda node, s: F.sha2(F.concat(s.left, node, s.right), 256))
    found = _spread(rounds, subroots).select(
        F.col("own.doc_id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "path", F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
