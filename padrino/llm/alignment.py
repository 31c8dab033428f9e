"""Align the tokens of two tokenizers inside each text, and find which tokens go together.

One tokenizer is a byte-level BPE of the tokenizers library, the other a sentencepiece model that
puts a space before the text.  Neither joins a character with a space after it, so texts are cut
there and each distinct piece is aligned once.  The spans that the two libraries report, in
characters and in bytes, say where most tokens end; tokens that end inside a character and
byte-fallback tokens are placed by their decoded bytes.  Where tokens of both end, a group ends.

How often two tokens are linked is counted over the whole corpus.  Texts are worked on in chunks
of a few megabytes: each chunk asks once for every pair it holds, so a pair found in nearly every
document is exchanged once per chunk and not once per document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.llm.arrays import blocks, ragged, ranges
from padrino.llm.storage import stored

BLOCK_BYTES = 2 << 20
#: Text bytes whose pairs are looked up together.
CHUNK_BYTES = 16 << 20
#: Characters of new pieces encoded as one text.
JOINED_CHARS = 1 << 14
SPACE = 0x20


class Vocabulary:
    """The bytes and the decimal number of every token id, each in one array."""

    def __init__(self, entries: list[bytes]):
        self.size = len(entries)
        self.bytes = self._joined(entries)
        self.names = self._joined([b"%d," % i for i in range(len(entries))])

    @staticmethod
    def _joined(values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        length = np.array([len(x) for x in values], np.int64)
        return np.frombuffer(b"".join(values), np.uint8), np.cumsum(length) - length, length

    def spell(self, ids: np.ndarray, what: tuple) -> np.ndarray:
        data, start, length = what
        return data[ranges(start[ids], length[ids])]


@dataclass
class Tokens:
    """Tokens of consecutive pieces: id, end in the pieces' joined bytes, and piece."""

    ids: np.ndarray
    ends: np.ndarray
    piece: np.ndarray

    def of(self, pieces: np.ndarray) -> Tokens:
        pick = pieces[self.piece]
        return Tokens(self.ids[pick], self.ends[pick], self.piece[pick])


class Aligner:
    """Both tokenizers, and what is known about up to ``MOST`` pieces of text."""

    MOST = 300_000
    _by_definition: dict[tuple, Aligner] = {}

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.bpe = Tokenizer.from_str(definition)
        self.bpe.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=model)
        letters, entries = _byte_letters(), self.bpe.get_vocab()
        named = {i: bytes(letters.get(c, 0) for c in entry) for entry, i in entries.items()}
        self.a = Vocabulary([named.get(i, b"") for i in range(max(named, default=-1) + 1)])
        n = self.pieces.get_piece_size()
        self.fallback = np.array([self.pieces.is_byte(i) for i in range(n)])
        entries = [self.pieces.id_to_piece(i) for i in range(n)]
        entries = [bytes([int(x[3:5], 16)]) if raw else x.replace("▁", " ").encode() for x, raw in zip(entries, self.fallback)]
        self.b = Vocabulary(entries)
        #: Pairs are numbered by the id of A, then the id of B.
        self.pairs = self.a.size * self.b.size
        self.space = self.pieces.piece_to_id("▁")
        #: Whether texts may be cut before a space: no piece holds one behind another character.
        self.cuttable = not any(b" " in x.lstrip(b" ") for x in entries)
        self.known: dict[str, tuple[bytes, bytes]] = {}

    @classmethod
    def of(cls, definition: str, model: bytes) -> Aligner:
        """The aligner that this Python worker keeps between tasks."""
        key = hash(definition), hash(model)
        if key not in cls._by_definition:
            cls._by_definition.clear()
            cls._by_definition[key] = cls(definition, model)
        return cls._by_definition[key]

    def __call__(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each piece, which starts with a space, a record and its groups as text.

        The record holds int64: the tokens of A and of B, the groups and the linked pairs, then
        these pairs and how often each is linked.  A piece that the tokens don't spell has no groups.
        """
        new = [t for t in texts if t not in self.known]
        found = dict(zip(new, self._align(new))) if new else {}
        out = [self.known.get(t) or found[t] for t in texts]
        if len(self.known) < self.MOST:
            self.known.update(found)
        return out

    def _align(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of each character
        first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        starts = place[first]
        joined = self._joined(texts)
        a, b = self._bpe_tokens(joined, place, starts), self._model_tokens(joined, starts)
        good = _spelled(a, self.a, data, starts) & _spelled(b, self.b, data, starts)
        number = [np.bincount(x.piece[good[x.piece]], minlength=len(texts)) for x in (a, b)]
        a, b = a.of(good), b.of(good)

        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        groups = np.bincount(np.searchsorted(starts, cuts) - 1, minlength=len(texts))
        in_a, in_b = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)

        # Distinct ids of each group and side, and all pairs of them.
        left, times_left = np.unique(in_a * self.a.size + a.ids, return_counts=True)
        right, times_right = np.unique(in_b * self.b.size + b.ids, return_counts=True)
        edges = np.searchsorted(right, np.arange(len(cuts) + 1) * self.b.size)
        group = left // self.a.size
        width = np.diff(edges)[group]
        other = ranges(edges[:-1][group], width)
        pair = np.repeat(left % self.a.size, width) * self.b.size + right[other] % self.b.size
        times = np.repeat(times_left, width) * times_right[other]
        links = np.searchsorted(np.repeat(cuts[group], width), starts, "right")

        # Each group's ids in order, those of A first, each with the mark that follows it.
        names = [v.names[2][x.ids] for v, x in ((self.a, a), (self.b, b))]
        text = np.concatenate([v.spell(x.ids, v.names) for v, x in ((self.a, a), (self.b, b))])
        side = np.concatenate([in_a * 2, in_b * 2 + 1])
        length = np.concatenate(names)
        order = np.argsort(side, kind="stable")
        text = text[ranges((np.cumsum(length) - length)[order], length[order])]
        side, end = side[order], np.cumsum(length[order])
        last = np.append(side[1:] != side[:-1], True)[: len(side)]
        text[end[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
        told = np.concatenate([[0], end])[np.searchsorted(side, 2 * np.searchsorted(cuts, starts, "right"))].tolist()

        # Records one after the other: four numbers, the pairs, and how often each is linked.
        length = np.diff(links)
        head = np.arange(len(length)) * 4 + 2 * links[:-1]
        record = np.empty(4 * len(length) + 2 * len(pair), np.int64)
        record[head[:, None] + np.arange(4)] = np.column_stack([*number, groups, length])
        at = ranges(head + 4, length)
        record[at], record[at + np.repeat(length, length)] = pair, times
        raw, flat, edge = text.tobytes(), record.tobytes(), np.append(8 * head, 8 * len(record)).tolist()
        for k in range(len(texts)):
            yield flat[edge[k] : edge[k + 1]], raw[told[k] : told[k + 1]]

    def _joined(self, texts: list[str]) -> list[str]:
        """The pieces in longer texts, encoded together as they don't affect each other.

        White space at the end of a piece would join that of the next one, as would the model's mark for a space.
        """
        out, own, size = [], [], 0
        for text in texts:
            own.append(text)
            size += len(text)
            if size > JOINED_CHARS or text[-1].isspace() or text[-1] == "▁" or not self.cuttable:
                out.append("".join(own))
                own, size = [], 0
        return out + ["".join(own)] if own else out

    def _bpe_tokens(self, texts: list[str], place: np.ndarray, starts: np.ndarray) -> Tokens:
        """Tokens end where their last character does, or by their bytes if the next one starts inside it."""
        found = self.bpe.encode_batch(texts, add_special_tokens=False)
        number = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.int64, number.sum())
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(x.offsets for x in found)), np.int64, 2 * len(ids)).reshape(-1, 2)
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        spans = spans + np.repeat(np.cumsum(size) - size, number)[:, None]
        inside = np.append(spans[1:, 0] < spans[:-1, 1], False)[: len(ids)]
        return _placed(ids, place[spans[:, 1]], inside, self.a, starts)

    def _model_tokens(self, texts: list[str], starts: np.ndarray) -> Tokens:
        """Tokens end where their span does; byte-fallback tokens without a span end by their bytes."""
        ids, ends, inside, at = [], [], [], 0
        for text, x in zip(texts, self.pieces.encode([t[1:] for t in texts], return_type="proto", num_threads=1)):
            # Spans leave out the space that goes before each text; a text of this space alone has no tokens.
            found = [(p.id, p.begin, p.end) for p in x.pieces] or [(self.space, -1, 0)]
            own = np.fromiter(chain.from_iterable(found), np.int64, 3 * len(found)).reshape(-1, 3)
            ids.append(own[:, 0])
            ends.append(own[:, 2] + at + 1)
            inside.append(own[:, 1] == own[:, 2])
            at += len(text.encode())
        return _placed(*map(np.concatenate, (ids, ends, inside)), self.b, starts)


def _placed(ids: np.ndarray, ends: np.ndarray, inside: np.ndarray, vocabulary: Vocabulary, starts: np.ndarray) -> Tokens:
    """Tokens with exact ends: those ``inside`` a character follow the one before by their decoded bytes."""
    done = np.cumsum(vocabulary.bytes[2][ids])
    known = np.maximum.accumulate(np.where(inside, -1, np.arange(len(ids))))
    ends = np.where(inside, done + np.where(known < 0, 0, ends[known] - done[known]), ends)
    return Tokens(ids, ends, np.searchsorted(starts, ends) - 1)


def _spelled(tokens: Tokens, vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which pieces are exactly the joined bytes of their tokens."""
    size = np.diff(starts)
    good = np.bincount(tokens.piece, vocabulary.bytes[2][tokens.ids], len(size)).astype(np.int64) == size
    same = vocabulary.spell(tokens.of(good).ids, vocabulary.bytes) == data[np.repeat(good, size)]
    if good.any():
        own = size[good]
        good[good] = np.logical_and.reduceat(same, np.cumsum(own) - own)
    return good


def _byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for U+0100 onwards.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def _cuts(data: np.ndarray, offsets: np.ndarray, cuttable: bool) -> np.ndarray:
    """Where pieces start: at each row, and at spaces after a printable ASCII or Latin letter byte."""
    cut = np.zeros(len(data) + 1, bool)
    if cuttable:
        solid = (data > 0x20) & (data < 0x7F)
        solid[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
        cut[1:-1] = (data[1:] == SPACE) & solid[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, chunk long, pairs binary, times binary"


def _aligned(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Token and group numbers of each text, with its distinct pairs and how often each is linked."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(*shared.value)
        done, task = 0, TaskContext.get().partitionId()
        for block in blocks(batches, size=BLOCK_BYTES):
            size = np.diff(block.offsets)
            filled = np.flatnonzero(size)
            # A space goes before each text; empty ones are left out.
            data = np.insert(block.data, block.offsets[:-1][filled], SPACE)
            offsets = np.concatenate([[0], np.cumsum(size[filled] + 1)])
            at = _cuts(data, offsets, aligner.cuttable)
            pieces = ragged(data, at[:-1], at[1:], pa.large_string()).dictionary_encode()
            records, text = zip(*aligner(pieces.dictionary.to_pylist())) if len(filled) else ((), ())
            which, edges = pieces.indices.to_numpy(), np.searchsorted(at, offsets)
            flat = np.frombuffer(b"".join(records), np.int64)
            first = np.cumsum([0, *map(len, records)]) // 8
            head = flat[first[:-1, None] + np.arange(4)]
            good = np.zeros(len(size), bool)
            good[filled] = np.logical_and.reduceat(head[which, 2] > 0, edges[:-1]) if len(filled) else True
            totals = np.zeros((3, len(size)), np.int64)
            for k, total in enumerate(totals):
                total[filled] = np.diff(np.concatenate([[0], np.cumsum(head[which, k])])[edges])
            totals[:, ~good] = 0
            digest, place = [""] * len(size), which.tolist()
            for r, low, high in zip(filled.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
                if good[r]:
                    digest[r] = hashlib.sha256(b"".join([text[k] for k in place[low:high]])[:-1]).hexdigest()

            # Distinct pairs of each row, in order.
            use = np.repeat(good[filled], np.diff(edges))
            own = which[use]
            length = head[own, 3]
            row = np.repeat(np.repeat(filled, np.diff(edges))[use], length)
            own = ranges(first[own] + 4, length)
            key, number = flat[own] + row * aligner.pairs, flat[own + np.repeat(length, length)]
            order = np.argsort(key)
            key, number = key[order], number[order]
            new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
            number = np.add.reduceat(number, new) if len(new) else number
            row, key = np.divmod(key[new], aligner.pairs)
            bounds = np.searchsorted(row, np.arange(len(size) + 1))
            links = np.diff(np.concatenate([[0], np.cumsum(number)])[bounds])
            spans = [[x[i:j].tobytes() for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())] for x in (key, number)]
            chunk = pa.array(np.full(len(size), task << 32 | done // CHUNK_BYTES))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), *map(pa.array, totals), pa.array(links), pa.array(digest), chunk, *[pa.array(x, pa.binary()) for x in spans]],
                [x.split()[0] for x in ALIGNED.split(", ")],
            )
            done += len(block.data)

    return docs.mapInArrow(align, ALIGNED)


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of packed rows, and each row's number of values."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.int64), np.array([len(x) for x in rows], np.int64) // 8


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a chunk each pair is linked."""
    for batch in batches:
        chunk = batch.column(0).to_numpy()
        for c in np.unique(chunk):
            pair, n = np.unique(_pairs(batch.column(1).filter(pa.array(chunk == c)))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), c)), pa.array(pair), pa.array(n.astype(np.int64))], ["chunk", "pair", "docs"])


def align_tokenizers(docs: DataFrame, bpe_path: str, model_path: str) -> DataFrame:
    """Link the tokens of a byte-level BPE (A) and a sentencepiece model (B) in every text.

    A encodes the text with a space before it, B the text, before which the model puts the space;
    the names of special tokens are plain text.  Offsets where tokens of both end cut them into
    groups, and every token of A is linked with every token of B in its group.  The count of two
    token ids is the number of documents that hold them linked.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts, and
    those that the tokens of A or B don't spell in full, have no tokens and only zeros.  Each row
    is a document of its own, whether its id is null, repeated or not.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links with the highest
    count of their token of A), ``count_sum`` (over all links) and ``groups_sha256``, the digest of
    ``a1,a2|b1;a3|b2,b3`` (empty without tokens).
    """
    from sentencepiece import SentencePieceProcessor

    with open(bpe_path, encoding="utf-8") as file:
        definition = file.read()
    with open(model_path, "rb") as file:
        model = file.read()
    aligned = stored(_aligned(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), definition, model), "aligned")

    held = aligned.select("chunk", "pairs").mapInArrow(_held, "chunk long, pair long, docs long")
    held = stored(held.groupBy("chunk", "pair").agg(F.sum("docs").alias("docs")), "pairs")
    counts = held.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.floor(F.col("pair") / SentencePieceProcessor(model_proto=model).get_piece_size()))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = held.select("chunk", "pair").join(counts, "pair")

    def add_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        pair = found["pair"].to_numpy()
        order = np.argsort(pair)
        pair, count, best = pair[order], found["count"].to_numpy()[order], found["best"].to_numpy()[order]
        key, n = _pairs(rows["pairs"])
        times = _pairs(rows["times"])[0]
        at = np.searchsorted(pair, key)
        edges = np.concatenate([[0], np.cumsum(n)])
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * x[at])])[edges]) for x in (best, count)] if len(key) else [np.zeros(len(n), np.int64)] * 2
        out = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return out.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])).append_column("groups_sha256", rows["groups_sha256"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(add_up, schema)


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two public tokenizers aligned over the whole ``documents`` table."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
