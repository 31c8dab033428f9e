"""Quality scores from supervised subword embeddings, trained in numpy.

A text is the average of learned vectors: one for each of its words and one for each run of a few
characters inside or at the edge of a word, all found by hash.  A softmax layer turns the average
into the probability of each label.  The model is trained on the driver from a bounded sample of
labelled rows.  As everything before the softmax is linear, a trained model comes down to one number
per vector, and whole texts are scored inside Spark tasks by averaging these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from padrino.llm.arrays import Block, blocks, mix, word_hashes, words

#: log2 of the vectors for words, and as many for character runs.
BITS, SIZE, RUNS = 18, 16, (3, 4)
#: At most so many labelled rows are used for training, none longer than MAX_TRAIN_CHARS.
TRAIN_ROWS, MAX_TRAIN_CHARS = 6_000, 20_000
EPOCHS, RATE = 8, 0.5
BLOCK_BYTES = 1 << 20
#: Vector of a repeated word.
AGAIN = 1 << BITS
SPACE = 0x20


@dataclass
class QualityModel:
    """``evidence`` of each vector for label 1 over label 0, and what an empty average gives."""

    evidence: np.ndarray
    intercept: float

    def score(self, block: Block) -> np.ndarray:
        total, count = np.zeros((2, len(block.offsets) - 1))
        for row, feature in features(block):
            total += np.bincount(row, self.evidence[feature], len(total))
            count += np.bincount(row, minlength=len(total))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.intercept, -30, 30)))


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and vector number of every word, then of every character run of each length.

    All words that repeat the one before them have the same vector.
    A run may start or end with the space around a word, but has none inside.
    """
    own = words(block)
    row = own.row
    value = word_hashes(block, own)
    again = np.zeros(len(value), bool)
    again[1:] = (value[1:] == value[:-1]) & (row[1:] == row[:-1])
    yield row, np.where(again, AGAIN, (mix(value) >> np.uint64(64 - BITS)).astype(np.int64) + (1 << BITS))

    leads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
    chars = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    chars = np.append(np.insert(chars, leads[:-1], SPACE), np.uint32(SPACE))
    row = np.append(np.repeat(np.arange(len(leads) - 1), np.diff(leads) + 1), 0)
    space = (chars == SPACE) | ((chars >= 0x09) & (chars <= 0x0D))
    code = np.where(space, SPACE, chars).astype(np.uint64)
    for length in RUNS:
        n = max(len(code) - length + 1, 0)
        whole = np.ones(n, bool)
        for k in range(1, length - 1):
            whole &= ~space[k : n + k]
        at = np.flatnonzero(whole)
        value = np.full(len(at), length, np.uint64)
        for k in range(length):
            value = mix(value + code[at + k])
        yield row[at], (value >> np.uint64(64 - BITS)).astype(np.int64)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct vector numbers with their counts, packed."""
    for block in blocks(batches, size=BLOCK_BYTES):
        row, feature = (np.concatenate(x) for x in zip(*features(block)))
        key, count = np.unique(row << BITS + 1 | feature, return_counts=True)
        edges = np.searchsorted(key >> BITS + 1, np.arange(len(block.rows) + 1)).tolist()
        feature, count = (key & (2 << BITS) - 1).astype(np.int32), count.astype(np.int32)
        packed = [pa.array([x[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:])], pa.binary()) for x in (feature, count)]
        yield pa.RecordBatch.from_arrays([block.rows.column(block.rows.schema.get_field_index("label")), *packed], ["label", "features", "counts"])


def train(texts: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit the vectors and the softmax layer by stochastic gradient descent, one text a step.

    ``texts`` holds each text's distinct vector numbers and their counts.  All vectors of a text
    take the same step, so that long texts teach as much as short ones.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (2 << BITS, SIZE)).astype(np.float32)
    output, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(texts)
    for step, i in enumerate(np.concatenate([rng.permutation(len(texts)) for _ in range(EPOCHS)])):
        feature, count = texts[i]
        own = vectors[feature]
        mean = count @ own / max(count.sum(), 1)
        logits = mean @ output + bias
        chance = np.exp(logits - logits.max())
        error = chance / chance.sum()
        error[label[i]] -= 1
        rate = np.float32(RATE * (1 - step / steps))
        vectors[feature] = own - rate * (output @ error)
        output -= rate * np.outer(mean, error)
        bias -= rate * np.float32(0.1) * error
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Train on the rows of ``labelled``: ``text`` and an integer ``label``, 0 or 1.

    Rows without words are left out.  With fewer than two labels, every score is that of the one
    label, or 0.5 without any.
    """
    sample = labelled.select("text", F.col("label").cast("int").alias("label")).mapInArrow(_coded, "label int, features binary, counts binary").toArrow()
    texts = [
        (np.frombuffer(f.as_buffer(), np.int32), np.frombuffer(c.as_buffer(), np.int32).astype(np.float32)) for f, c in zip(sample["features"], sample["counts"])
    ]
    filled = [i for i, (f, _) in enumerate(texts) if len(f)]
    label = sample["label"].to_numpy()[filled] if filled else np.zeros(0, int)
    if len(set(label.tolist())) < 2:
        return QualityModel(np.zeros(2 << BITS, np.float32), 60.0 * label[0] - 30 if len(label) else 0.0)
    return train([texts[i] for i in filled], label, seed)


def training_rows(docs: DataFrame, labels: DataFrame, allowed: Column, most: int = TRAIN_ROWS) -> DataFrame:
    """``text`` and ``label`` of a seeded sample of at most ``most`` labelled documents."""
    known = labels.where(allowed & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    ids = known.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).dropDuplicates(["doc_id"])
    texts = docs.where(F.length("text") <= MAX_TRAIN_CHARS).select("doc_id", "text")
    # At most ``most`` ids: small enough to broadcast.
    return texts.join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").select("text", "label")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; a column of this name is replaced.

    Only ``text`` is read, in full.  A null or empty text has the score of no words at all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(shared.value.score(block))], [*block.rows.schema.names, "score"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def held_out() -> Column:
    """The third of the documents that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = fit(training_rows(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), ~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
