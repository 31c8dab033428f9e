"""Mix sources to target weights by capped water-filling.

Each source's share of the words follows its weight, but no source may be repeated
more than ``max_epochs`` times.  Sources that would exceed this are clamped, and the
excess is shared among the others by weight until every target is feasible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padrino.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
SEED = 17
SPACE = r"[\x20\x09-\x0D]+"
#: Bits of the seeded document order resolved per level, and the number of levels.
LEVEL_BITS, LEVELS = 10, 2


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float) -> list[float]:
    """Targets that sum to ``total`` in proportion to ``weights``, none above ``max_epochs`` times its size.

    If the clamped sources cannot hold ``total``, every target is its cap.
    """
    caps = [max_epochs * s for s in sizes]
    targets = [0.0] * len(caps)
    left, free = float(total), {i for i in range(len(caps)) if weights[i] > 0}
    while free:
        level = left / sum(weights[i] for i in free)
        full = {i for i in free if caps[i] <= weights[i] * level}
        if not full:
            for i in free:
                targets[i] = weights[i] * level
            break
        for i in full:
            targets[i] = caps[i]
            left -= caps[i]
        free -= full
    return targets


def source_targets(sized: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """One row per source: its size and target.  ``sized`` has ``source`` and ``size``.

    Sources take ``weights`` in code point order, null last, starting over as often as
    needed.  Only the per-source totals reach the driver.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(sizes))], sum(sizes), max_epochs)
    rows = [(r.source, s, t) for r, s, t in zip(totals, sizes, targets)]
    return sized.sparkSession.createDataFrame(rows, "source string, source_size long, target double")


def _cut(rows: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Decide documents by the sums of one level's slices of the seeded order.

    Slices wholly below the source's ``rest`` of words are taken, later ones are not,
    and the slice where the sum passes ``rest`` goes on to the next level.
    """
    rows = rows.withColumn("slice", F.shiftrightunsigned("draw", 63 - LEVEL_BITS * (level + 1)).bitwiseAND((1 << LEVEL_BITS) - 1))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (
        rows.groupBy("source", "slice")
        .agg(F.sum("size").alias("in_slice"), F.first("rest").alias("now"))
        .withColumn("upto", F.sum("in_slice").over(running))
        .select(
            F.col("source").alias("s"), F.col("slice").alias("k"), (F.col("now") - F.col("upto") + F.col("in_slice")).alias("left"), "in_slice"
        )
    )
    met = rows.join(sums, rows.source.eqNullSafe(sums.s) & (rows.slice == sums.k))
    columns = [c for c in rows.columns if c not in ("slice", "rest")]
    decided = met.where((F.col("left") >= F.col("in_slice")) | (F.col("left") <= 0))
    open_ = met.where((F.col("left") < F.col("in_slice")) & (F.col("left") > 0))
    return (
        decided.select(*columns, (F.col("left") > 0).cast("long").alias("extra")),
        open_.select(*columns, F.col("left").alias("rest")),
    )


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often the mix repeats each document.

    Needs ``doc_id``, ``text``, ``source``; other columns are ignored.  A target of 2.3
    times the source takes each document twice, and once more the first documents of a
    seeded random order until 0.3 of the source's words are reached.  A text that is null
    or empty has size 0.  Rows with the same id and text share one draw and so are treated
    alike up to the last slice.  Reruns with the same seed give the same plan.

    Returns ``doc_id``, ``draw`` (the row's place in the random order), ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (= copies * size).
    """
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")).cast("long").alias("size"),
            draw_of(seed).alias("draw"),
        ),
        "sizes",
    )
    targets = source_targets(sized, weights, max_epochs).withColumnRenamed("source", "name")
    rows = sized.join(targets, sized.source.eqNullSafe(targets.name)).drop("name")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(ratio + 1e-12)).withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    parts, open_ = [], rows
    for level in range(LEVELS):
        decided, open_ = _cut(open_, level)
        parts.append(decided)
        open_ = stored(open_, "undecided")
    # What is still open is a handful of rows per source: take them while at least half of one fits.
    order = Window.partitionBy("source").orderBy("draw", "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    parts.append(open_.withColumn("extra", (F.col("rest") - before >= F.col("size") / 2).cast("long")).drop("rest"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    copies = F.col("whole") + F.col("extra")
    return out.select("doc_id", "draw", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def draw_of(seed: int):
    """A row's place in the seeded random order: 63 bits from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text"), 1)


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of ``docs`` repeated, or left out, as the plan says."""
    plan = mix_plan(docs, weights, max_epochs, seed).where("copies > 0")
    plan = plan.groupBy(F.col("draw").alias("_draw"), F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    rows = docs.withColumn("_row_draw", draw_of(seed))
    met = rows.join(plan, (F.col("_row_draw") == F.col("_draw")) & rows.doc_id.cast("long").eqNullSafe(F.col("_id")))
    return met.withColumn("_repeat", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan of the whole ``documents`` table mixed to the default weights."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", "taken")
