"""Licence notices in documents, by exact set-similarity join against notice templates.

A text block matches a template when it holds at least ``THRESHOLD`` of the template's
distinct words.  Blocks are the lines and sentences of a text and, as notices are often
wrapped over several lines, all runs of words a little longer than the template.  Words are
ranked by their document frequency in the whole corpus, rarest first.  A block can only reach
the threshold if it shares a word with the template's prefix of rare words, is long enough,
and has enough words left after the shared one; only pairs that pass these filters are
compared, and only runs around such a rare word are looked at.  Everything is DataFrame
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.9
#: What separates words in lower-cased text.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: Where a line or a sentence ends.
BLOCK_END = r"\n|[.!?]\s"
#: A run of words compared with a template has one word more for every so many of the template.
WORDS_PER_EXTRA = 5

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version"),
    ("gpl", "licensed under the gnu general public license"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
)


def _words(lowered: Column) -> Column:
    return F.array_remove(F.split(lowered, f"{GAP}+"), "")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), use)[0]


def _places(words: Column) -> Column:
    """Start and label of every place where a phrase's words stand one after the other."""

    def at(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in PHRASES.items():
            first, *rest = phrase.split()
            same = word == first
            for k, other in enumerate(rest, 1):
                same = same & F.coalesce(F.get(words, i + k) == other, F.lit(False))
            found = F.when(same, F.lit(label)).otherwise(found)
        return F.struct(i.cast("long").alias("at"), found.alias("label"))

    return F.filter(F.transform(words, at), lambda p: p["label"].isNotNull())


def word_ranks(lowered: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Rank of each template word by ascending document frequency; the result has one entry per word."""
    seen = F.explode(F.array_intersect(_words(F.col("lowered")), F.array(*map(F.lit, vocabulary))))
    count = {r.word: r["count"] for r in lowered.select(seen.alias("word")).groupBy("word").count().collect()}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (count.get(w, 0), w)))}


def matching_runs(lowered: DataFrame, templates: DataFrame, rare: list[str], longest: int) -> DataFrame:
    """Templates found in runs of words that may cross line ends: ``key``, ``label``, ``containment``.

    ``templates`` has a row for each rare word of a template: ``word``, ``label``, ``words``, ``need``
    and ``length``, the number of words in a run, which is at most ``longest``.
    """

    def around(words: Column) -> Column:
        def at(word: Column, i: Column) -> Column:
            near = F.slice(words, F.greatest(i - longest + 2, F.lit(1)), F.least(i, F.lit(longest - 1)) + longest)
            return F.when(word.isin(rare), F.struct(word.alias("word"), F.least(i, F.lit(longest - 1)).alias("at"), near.alias("near")))

        return F.filter(F.transform(words, at), lambda x: x.isNotNull())

    places = lowered.select("key", F.inline(_bound(_words(F.col("lowered")), around)))
    pairs = places.join(F.broadcast(templates), "word")

    def held(start: Column, length: Column) -> Column:
        return F.size(F.array_intersect(F.slice("near", start + 1, length), F.col("words")))

    start = F.greatest(F.col("at") - F.col("length") + 1, F.lit(0))
    pairs = pairs.where(held(start, F.col("at") - start + F.col("length")) >= F.col("need"))
    most = F.array_max(F.transform(F.sequence(start, F.col("at")), lambda i: held(i, F.col("length"))))
    return pairs.select("key", "label", "need", most.alias("most"), F.size("words").alias("size")).where("most >= need").select(
        "key", "label", (F.col("most") / F.col("size")).alias("containment")
    )


def matching_blocks(lowered: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """The templates that blocks of ``lowered`` (``key``, ``lowered``) contain: ``key``, ``label``, ``containment``."""
    spark = lowered.sparkSession
    vocabulary = sorted({w for _, text in templates for w in text.split()})
    rank = word_ranks(lowered, vocabulary)
    by_rank = {r: w for w, r in rank.items()}
    sets = [(label, len(text.split()), sorted({rank[w] for w in text.split()})) for label, text in templates]
    need = [math.ceil(threshold * len(ranks) - 1e-9) for *_, ranks in sets]
    # One row per rare word of a template: a few rows, whatever the corpus.
    prefix = [
        (ranks[p], by_rank[ranks[p]], label, ranks, [by_rank[r] for r in ranks], p, least, n + n // WORDS_PER_EXTRA)
        for (label, n, ranks), least in zip(sets, need)
        for p in range(len(ranks) - least + 1)
    ]
    index = spark.createDataFrame(prefix, "rank int, word string, label string, ranks array<int>, words array<string>, place int, need int, length int")
    rare = sorted({p[1] for p in prefix})
    lowered = lowered.where(F.col("lowered").rlike(f"(?:^|{GAP})(?:{'|'.join(rare)})(?:{GAP}|$)"))
    runs = matching_runs(lowered, index.select("word", "label", "words", "need", "length"), rare, max(p[-1] for p in prefix))

    known = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    blocks = lowered.select("key", F.explode(F.split("lowered", BLOCK_END)).alias("text"))
    own = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    blocks = blocks.select("key", F.array_sort(F.transform(own, lambda w: known[w])).alias("own")).where(F.size("own") >= min(need))
    probes = blocks.select("key", "own", F.posexplode(F.slice("own", F.lit(1), F.size("own") - min(need) + 1)).alias("at", "rank"))
    pairs = probes.join(F.broadcast(index), "rank").where(
        (F.size("own") - F.col("at") >= F.col("need")) & (F.size("ranks") - F.col("place") >= F.col("need"))
    )
    shared = F.size(F.array_intersect("own", "ranks"))
    lines = pairs.where(shared >= F.col("need")).select("key", "label", (shared / F.size("ranks")).alias("containment"))
    return lines.unionByName(runs).distinct()


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document (``doc_id``, ``text``; other columns are ignored).

    A null text is empty: no words, no labels, score 0.  Rows with equal id and text give equal results.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, null without any), ``base_labels``,
    ``labels`` (with those of matching notices) and ``score``: 1 with a phrase, else the largest
    containment of a notice, else 0.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.struct("doc_id", F.xxhash64(text).alias("hash")).alias("key"))
    found = matching_blocks(keyed.select("key", F.lower("text").alias("lowered")))
    found = found.groupBy("key").agg(F.collect_set("label").alias("notices"), F.max("containment").alias("containment"))
    words = _words(F.lower("text"))
    nowhere = F.array().cast("array<struct<at:bigint,label:string>>")
    base = keyed.select(
        "doc_id",
        "key",
        F.size(words).cast("long").alias("n_words"),
        F.when(F.lower("text").contains("license"), _bound(words, _places)).otherwise(nowhere).alias("places"),
    )
    joined = base.join(found.withColumnRenamed("key", "found"), F.col("key").eqNullSafe(F.col("found")), "left")
    base_labels = F.array_sort(F.array_distinct("places.label"))
    labels = F.array_sort(F.array_union(base_labels, F.coalesce("notices", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence scan of the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
