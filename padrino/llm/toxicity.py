"""Toxicity scores from a small convolutional text classifier, trained in numpy.

Words are hashed to embeddings, each the sum of one for the word and one for its first
letters, so that inflected forms share what is learned; filters of several widths slide over them, each filter
keeps its largest response over the whole text, and a logistic layer turns these into a
score.  The network learns from every labelled row: these are dealt out in parts of bounded
size, each part improves the same weights on its own, and the mean of their changes starts the
next pass.  Only sums of weights and counts reach the driver.  Texts are scored inside Spark
tasks too, a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from padrino.llm.arrays import ALNUM, LOWER, blocks, mix, word_hashes, words
from padrino.llm.frequent import frequent_values, may_hold
from padrino.llm.storage import stored

BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 16, 8, (1, 2, 3), 6
PREFIX_BYTES = 4
#: Passes over the labelled rows, and the text bytes of a part that learns on its own during a pass.
PASSES, PART_BYTES = 8, 8 << 20
#: Parts in which the bitmap of labelled rows is put together (a power of two).
BITMAP_PARTS = 256
#: Rows in which a sum of weights is exchanged.
SLICES = 16
#: Thresholds to choose from.
GRID = np.linspace(0.5, 0.95, 46)
WORDS_AT_ONCE = 1 << 18


@dataclass
class Network:
    """Weights; ``thresholds`` holds the calibrated score threshold of each language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def pooled(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each text, and the word where it stands.

        Texts are padded with one blank word per side of the widest filter, so an empty
        text has the response of blanks only.
        """
        n, pad = len(offsets) - 1, max(WIDTHS) - 1
        padded = np.full((len(ids) + pad * (n + 1), 2), BUCKETS, np.int32)
        shift = np.repeat(np.arange(1, n + 1), np.diff(offsets)) * pad
        padded[np.arange(len(ids)) + shift] = ids
        return self.responses(padded, offsets[:-1] + np.arange(n) * pad)

    def responses(self, padded: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter from each start up to the next one, and the word where it stands."""
        n = len(starts)
        best = np.empty((n, len(WIDTHS) * FILTERS), np.float32)
        where = np.empty(best.shape, np.int64)
        x = self.embedding[padded[:, 0]] + self.embedding[padded[:, 1]]
        for k, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            rows = len(padded) - width + 1
            value = sum(x[i : i + rows] @ weights[i] for i in range(width))
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            best[:, part] = np.maximum.reduceat(value, starts, axis=0)
            if self._training:
                ends = np.append(starts[1:], rows)
                for r in range(n):
                    where[r, part] = starts[r] + np.argmax(value[starts[r] : ends[r]], axis=0)
        self._padded = padded
        return best, where

    _training = False

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scores of all texts.

        A long text is pooled in pieces that overlap by a filter's width.  Blank words stand
        only at its own start and end, so its score does not depend on where it is cut.
        """
        out = np.empty(len(offsets) - 1)
        blank = np.full((max(WIDTHS) - 1, 2), BUCKETS, np.int32)
        at = 0
        while at < len(out):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + WORDS_AT_ONCE, "right")) - 1)
            first, last = offsets[at], offsets[to]
            if last - first > WORDS_AT_ONCE:
                padded = np.concatenate([blank, ids[first:last], blank])
                pieces = (padded[c : c + WORDS_AT_ONCE + len(blank)] for c in range(0, len(padded) - len(blank), WORDS_AT_ONCE))
                best = np.max([self.responses(piece, np.zeros(1, np.int64))[0] for piece in pieces], axis=0)
            else:
                best, _ = self.pooled(ids[first:last], offsets[at : to + 1] - first)
            out[at:to] = 1 / (1 + np.exp(-np.clip(np.maximum(best + self.bias, 0) @ self.output + self.intercept, -30, 30)))
            at = to
        return out


def word_ids(texts: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Hashed ids of the lower-cased words of column ``text`` and of their first letters, with row offsets, per block."""
    half = np.uint64(BUCKETS // 2)
    for block in blocks(iter([texts])):
        found = words(block, ALNUM)
        first = word_hashes(block, found, LOWER, PREFIX_BYTES)
        ids = np.column_stack([word_hashes(block, found, LOWER) % half, first % half + half])
        yield ids.astype(np.int32), found.offsets, block.rows


def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts as packed word ids, with the least hash of two neighbouring words."""
    for batch in batches:
        for ids, offsets, rows in word_ids(batch):
            following = np.append(ids[1:, 0], 0)
            following[offsets[1:][offsets[1:] > 0] - 1] = 0
            pairs = mix(ids[:, 0].astype(np.uint64) << np.uint64(32) | following.astype(np.uint64))
            filled = np.flatnonzero(np.diff(offsets) > 0)
            least = np.zeros(len(rows), np.uint64)
            if len(filled):
                least[filled] = np.minimum.reduceat(pairs, offsets[filled])
            packed = [ids[i:j].astype(np.uint16).tobytes() for i, j in zip(offsets[:-1], offsets[1:])]
            rows = rows.drop_columns(["text"])
            columns = [*rows.columns, pa.array(packed, pa.binary()), pa.array(least.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "words", "least"])


CODED = "part int, label double, lang string, words binary, least long"
PART = "part int, label array<double>, lang array<string>, size array<int>, held array<boolean>, words binary"


def gathered(table: pa.Table) -> pa.Table:
    """One row for all labelled texts of a part, none without texts.

    A fifth of them is held back to choose thresholds.  Near copies mostly share their least
    word-pair hash, which decides about it, so they are held back together.
    """
    names = ["part", "label", "lang", "size", "held", "words"]
    kinds = [pa.int32(), pa.list_(pa.float64()), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.binary()]
    if not len(table):
        return pa.schema(zip(names, kinds)).empty_table()
    size = pc.binary_length(table["words"]).to_numpy() // 4
    least = table["least"].to_numpy().view(np.uint64)
    table = table.take(np.lexsort((table["label"].to_numpy(), size, least)))
    size = pc.binary_length(table["words"]).to_numpy() // 4
    held = mix(table["least"].to_numpy().view(np.uint64) + np.uint64(1)) % np.uint64(5) == 0
    values = [table["part"][0].as_py(), table["label"].to_pylist(), table["lang"].to_pylist(), size, held, b"".join(table["words"].to_pylist())]
    return pa.table([pa.array([x], kind) for x, kind in zip(values, kinds)], names)


@dataclass
class Part:
    """Labelled texts that learn together."""

    number: int
    label: np.ndarray
    lang: np.ndarray
    texts: list[np.ndarray]

    @staticmethod
    def read(batches: Iterator[pa.RecordBatch], held: bool) -> Iterator[Part]:
        """The parts in ``batches``, with the texts held back or the others."""
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                texts = np.split(np.frombuffer(row["words"], np.uint16).reshape(-1, 2), np.cumsum(row["size"])[:-1])
                pick = np.flatnonzero(np.array(row["held"], bool) == held)
                yield Part(row["part"], np.array(row["label"])[pick], np.array(row["lang"], object)[pick], [texts[i] for i in pick])


def total(parts: DataFrame, values: Callable[[Part], np.ndarray]) -> np.ndarray:
    """Sum over all parts of the numbers that ``values`` finds in the texts to learn from."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(values(part) for part in Part.read(batches, held=False))
        if np.ndim(found):
            cuts = [x.astype(np.float32).tobytes() for x in np.array_split(found, SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(cuts, pa.binary())], ["slice", "sums"])

    def join(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in sorted(table["sums"].to_pylist()))
        return pa.table({"slice": table["slice"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    rows = parts.mapInArrow(add, "slice int, sums binary").groupBy("slice").applyInArrow(join, "slice int, sums binary").collect()
    return np.concatenate([np.zeros(0), *(np.frombuffer(r.sums) for r in sorted(rows))])


def class_counts(texts: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """For either label, in how many texts each id occurs, and the number of texts."""
    hits = np.zeros((2, BUCKETS + 1))
    for y, text in zip(label.astype(int), texts):
        hits[y, np.unique(text)] += 1
        hits[y, BUCKETS] += 1
    return hits.ravel()


def untrained(counts: np.ndarray, seed: int = 5) -> Network:
    """The network that training starts from, given :func:`class_counts`.

    Embeddings start from small random values plus the smoothed log-odds of the document
    frequency in either class, of the word in the first place and of its first letters in
    the second, which the first two filters of each width read.
    """
    rng = np.random.default_rng(seed)
    hits, texts = counts.reshape(2, -1)[:, :-1], counts.reshape(2, -1)[:, -1]
    odds = np.log((hits[1] + 0.5) / (texts[1] + 1)) - np.log((hits[0] + 0.5) / (texts[0] + 1))
    embedding = np.zeros((BUCKETS + 1, SIZE), np.float32)
    embedding[:-1] = rng.normal(0, 0.1, (BUCKETS, SIZE))
    odds = np.where(hits[0] + hits[1] >= 8, np.clip(odds, -4, 4), 0) / 4
    embedding[: BUCKETS // 2, 0] = odds[: BUCKETS // 2]
    embedding[BUCKETS // 2 : -1, 1] = odds[BUCKETS // 2 :]
    filters = [rng.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, 0] += 1.0
        f[:, 1, 1] += 1.0
    net = Network(embedding, filters, np.zeros(len(WIDTHS) * FILTERS, np.float32), rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), 0.0)
    net.output[::FILTERS] = net.output[1::FILTERS] = 1.0
    return net


def train(texts: list[np.ndarray], label: np.ndarray, epochs: int = PASSES, seed: int = 5) -> Network:
    """Fit a network on labelled texts, given as word ids."""
    net = untrained(class_counts(texts, label), seed)
    improve(net, texts, label, range(epochs), np.random.default_rng(seed))
    return net


def improve(net: Network, texts: list[np.ndarray], label: np.ndarray, passes: range, rng: np.random.Generator) -> None:
    """Go through labelled texts by stochastic gradients (Adam) and change the network's weights in place."""
    n, filters = len(label), net.filters
    net._training = True
    dense = [*filters, net.bias, net.output]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in dense]
    moment = np.zeros(BUCKETS + 1, np.float32)
    step = 0
    for epoch in passes:
        rate = 0.02 * (1 - epoch / PASSES) + 0.001
        order = rng.permutation(n)
        for at in range(0, n, 64):
            pick = order[at : at + 64]
            best, where = net.pooled(*_joined([texts[r] for r in pick]))
            hidden = np.maximum(best + net.bias, 0)
            score = 1 / (1 + np.exp(-np.clip(hidden @ net.output + net.intercept, -30, 30)))
            error = ((score - label[pick]) / len(pick)).astype(np.float32)
            inner = error[:, None] * net.output * (hidden > 0)
            grads = []
            touched, change = [], []
            for k, width in enumerate(WIDTHS):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                word = net._padded[where[:, part, None] + np.arange(width)]  # text, filter, place
                grads.append(np.einsum("tf,tfws->wsf", inner[:, part], net.embedding[word].sum(3)))
                touched.append(word.reshape(-1))
                change.append(np.repeat(np.einsum("tf,wsf->tfws", inner[:, part], net.filters[k]).reshape(-1, SIZE), 2, axis=0))
            grads += [inner.sum(0), hidden.T @ error + 1e-4 * net.output]
            step += 1
            for p, g, (m, v) in zip(dense, grads, state):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            net.intercept -= rate * float(error.sum())
            touched, change = np.concatenate(touched), np.concatenate(change)
            np.add.at(moment, touched, (change**2).mean(1))
            change = rate * change / (np.sqrt(moment[touched]) + 1e-6)[:, None]
            change[touched == BUCKETS] = 0
            np.add.at(net.embedding, touched, -change)
    net._training = False


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of several texts in one array, and where each text starts."""
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return np.concatenate([np.zeros((0, 2), np.int32), *texts]), offsets


def fit(labelled: DataFrame, seed: int = 5) -> Network:
    """Train on all rows of ``labelled`` (``text``, ``label``, ``lang``), see :func:`learn`."""
    n = 1 + (labelled.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    part = F.pmod(F.xxhash64(*labelled.columns), F.lit(n)).cast("int").alias("part")
    rows = labelled.select(part, F.col("label").cast("double").alias("label"), "lang", "text").mapInArrow(coded, CODED)
    return learn(stored(rows.groupBy("part").applyInArrow(gathered, PART), "labelled"), seed)


def learn(parts: DataFrame, seed: int = 5) -> Network:
    """Train on labelled texts dealt out in parts.

    A fifth of them is set aside to calibrate, for each language, the threshold
    that separates the labels best; languages with few toxic rows share a common one.
    Without rows of both labels every score is 0.
    """
    spark = parts.sparkSession
    counts = total(parts, lambda part: class_counts(part.texts, part.label))
    if not len(counts) or not counts.reshape(2, -1)[:, -1].all():
        blank = [np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS]
        zeros = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        return Network(np.zeros((BUCKETS + 1, SIZE), np.float32), blank, zeros, zeros, -30.0, {None: 0.5})
    net = untrained(counts, seed)
    for epoch in range(PASSES):
        shared = spark.sparkContext.broadcast(net)
        net = moved(net, total(parts, lambda part: changes(shared.value, part, epoch, seed)))
        shared.destroy()
    net.thresholds = thresholds(parts, net)
    return net


def changes(net: Network, part: Part, epoch: int, seed: int) -> np.ndarray:
    """How one pass over a part changes the weights: embeddings, which of them changed, the other weights, and a one."""
    own = deepcopy(net)
    improve(own, part.texts, part.label, range(epoch, epoch + 1), np.random.default_rng([seed, epoch, part.number]))
    embedding = own.embedding - net.embedding
    dense = [a - b for a, b in zip([*own.filters, own.bias, own.output], [*net.filters, net.bias, net.output])]
    return np.concatenate([embedding.ravel(), embedding.any(axis=1), *(x.ravel() for x in dense), [own.intercept - net.intercept, len(part.texts) > 0]])


def moved(net: Network, change: np.ndarray) -> Network:
    """The network after the mean change of all parts; an embedding takes the mean of those that changed it."""
    embedding, often, rest = np.split(change, np.cumsum([net.embedding.size, len(net.embedding)]))
    embedding = embedding.reshape(net.embedding.shape) / np.maximum(often, 1)[:, None]
    rest, out = rest[:-1] / rest[-1], []
    for old in (*net.filters, net.bias, net.output):
        out.append((old + rest[: old.size].reshape(old.shape)).astype(np.float32))
        rest = rest[old.size :]
    return Network((net.embedding + embedding).astype(np.float32), out[:-2], out[-2], out[-1], net.intercept + float(rest[0]))


def thresholds(parts: DataFrame, net: Network) -> dict[str | None, float]:
    """Calibrated threshold of each language, and under None that of all texts held back."""
    shared = parts.sparkSession.sparkContext.broadcast(net)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in Part.read(batches, held=True):
            above = np.searchsorted(GRID, shared.value.score(*_joined(part.texts)), "right")
            yield pa.RecordBatch.from_arrays([pa.array(part.lang, pa.string()), pa.array(part.label.astype(np.int32)), pa.array(above.astype(np.int32))], ["lang", "label", "above"])

    found = parts.mapInArrow(place, "lang string, label int, above int").groupBy("lang", "label", "above").count().collect()
    shared.destroy()
    counts: dict[str | None, np.ndarray] = {None: np.zeros((2, len(GRID) + 1))}
    for lang, label, above, n in found:
        for name in {None, lang or None}:
            counts.setdefault(name, np.zeros((2, len(GRID) + 1)))[label, above] += n
    return {name: _threshold(x) for name, x in counts.items() if name is None or x.sum(1).min() >= 20}


def _threshold(counts: np.ndarray) -> float:
    """The threshold with the fewest errors, a false alarm counting twice, between 0.5 and 0.95.

    ``counts`` has, for either label, how many texts reach none, one, two, ... of the thresholds.
    """
    if not counts.any():
        return 0.5
    cost = 2 * (counts[0].sum() - np.cumsum(counts[0])[:-1]) + np.cumsum(counts[1])[:-1]
    return float(np.median(GRID[cost == cost.min()]))


def training_rows(docs: DataFrame, labels: DataFrame, allowed: Column) -> DataFrame:
    """All labelled documents with their texts; one with several labels is toxic if any says so."""
    labels = labels.where(allowed & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return docs.join(labels, "doc_id")


def labelled_parts(docs: DataFrame, labels: DataFrame, allowed: Column) -> DataFrame:
    """All :func:`training_rows` dealt out in parts, as :func:`fit` deals them.

    Each labelled text moves once, straight to its part, and few others move at all.  Which part a
    row belongs to follows from a hash of the row with its label.  Ids and hashes are joined with the
    labels first; a bitmap of these hashes then tells which texts may be labelled, and within
    the part the joined ids decide.
    """
    docs = docs.select("doc_id", "text", "lang")
    hashes = [F.xxhash64(*docs.columns, F.lit(y).cast(labels.schema["toxic"].dataType)).alias(f"hash{y}") for y in (0, 1)]
    short = training_rows(docs.select("doc_id", F.octet_length("text").alias("size"), *hashes), labels, allowed)
    own = F.when(F.col("label") == 1, F.col("hash1")).otherwise(F.col("hash0"))
    known = stored(short.select("doc_id", F.col("label").cast("double").alias("label"), own.alias("hash"), "size"), "labelled-ids")
    n = 1 + (known.agg(F.sum("size")).first()[0] or 0) // PART_BYTES
    hashed = known.select("hash", F.lit("").alias("text"))
    (bitmap,) = frequent_values(hashed, lambda block: block.rows.column(0).to_numpy().view(np.uint64), BITMAP_PARTS, least=(1,))
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for y in (0, 1):
                value = batch.column(3 + y).to_numpy()
                met = may_hold(shared.value, value.view(np.uint64))
                rows = batch.select(["doc_id", "lang", "text"]).filter(pa.array(met))
                part, label = pa.array((value[met] % n).astype(np.int32)), pa.array(np.full(len(rows), float(y)))
                yield pa.RecordBatch.from_arrays([part, label, *rows.columns], ["part", "label", *rows.schema.names])

    def match(texts: pa.Table, known: pa.Table) -> pa.Table:
        right = [
            pc.and_(pc.equal(texts["label"], y), pc.is_in(texts["doc_id"], known["doc_id"].filter(pc.equal(known["label"], y))))
            for y in (0.0, 1.0)
        ]
        return gathered(texts.filter(pc.or_(*right)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("*", *hashes).mapInArrow(lambda batches: coded(pick(batches)), f"part int, label double, doc_id {kind}, lang string, words binary, least long")
    known = known.select(F.pmod("hash", F.lit(n)).cast("int").alias("part"), "doc_id", "label")
    dealt = stored(texts.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(match, PART), "labelled")
    shared.destroy()
    return dealt


def score_documents(docs: DataFrame, net: Network) -> DataFrame:
    """Score every whole text.  A null or empty text has the score of no words at all.

    Returns ``docs`` with ``score`` (0 to 1) and ``toxic`` (score at or above the language's
    threshold); columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    rows = docs.drop("score", "toxic")
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType()), StructField("toxic", BooleanType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for ids, offsets, part in word_ids(batch):
                found = net.score(ids, offsets)
                lang = part.column(part.schema.get_field_index("lang")).to_pylist() if "lang" in part.schema.names else [None] * len(found)
                least = np.array([net.thresholds.get(x, net.thresholds[None]) for x in lang])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found), pa.array(found >= least)], [*part.schema.names, "score", "toxic"])

    return rows.mapInArrow(score, schema)


def held_out() -> Column:
    """The fifth of the documents that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_network(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> Network:
    """The network learned from the ``labels`` table, without the held-out fifth."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet") if docs is None else docs
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return learn(labelled_parts(docs, labels, ~held_out()))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    scored = score_documents(docs, toxicity_network(spark, base_dir, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.col("toxic").alias("above_threshold"))
