"""Encode documents and store their token ids in flat, memory-mappable files.

Layout of a folder, one pair of files per part:

``part-NNNNNN.ids``   token ids, little-endian unsigned integers of ``id_bytes`` bytes, no header
``part-NNNNNN.docs``  per document two little-endian int64: document id and end offset in the part

``parts.parquet`` holds one row per part (documents, tokens, ``base``).  Parts follow the
document ids, so ``base``, the prefix sum of the earlier parts' tokens, plus the local offset
is a document's 64-bit position in the whole corpus.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.llm.arrays import Block, blocks, ranges
from padrino.llm.storage import new_folder, open_store

END_ID = 2
#: Text bytes encoded at once: distinct words of a block are encoded once.
ENCODE_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).min


def word_pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before white space that follows a printable ASCII or Latin letter byte.

    Byte-level BPE never joins a character with white space after it, so the pieces'
    ids, one after the other, are the ids of the whole text.  Returns cut positions
    and each row's range of pieces.
    """
    data = block.data
    space = (data == 0x20) | (data == 0x0A)
    solid = (data > 0x20) & (data < 0x7F)
    solid[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & solid[:-1]
    cut[block.offsets] = True
    at = np.flatnonzero(cut)
    return at, np.searchsorted(at, block.offsets)


class Encoder:
    """Encodes each distinct piece once and remembers the ids of up to ``MOST`` pieces."""

    MOST = 1_000_000
    #: Pieces given to the tokenizer at once; what it returns takes far more memory than their ids.
    AT_ONCE = 4096
    _by_definition: dict[str, Encoder] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The encoder that this Python worker keeps between tasks."""
        if definition not in cls._by_definition:
            cls._by_definition.clear()
            cls._by_definition[definition] = cls(definition)
        return cls._by_definition[definition]

    def __call__(self, pieces: list[str]) -> list[bytes]:
        new = [x for x in pieces if x not in self.known]
        found = {}
        for at in range(0, len(new), self.AT_ONCE):
            part = new[at : at + self.AT_ONCE]
            found.update((x, array("I", y.ids).tobytes()) for x, y in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))
        out = [self.known.get(x) or found.get(x, b"") for x in pieces]
        if len(self.known) < self.MOST:
            self.known.update(found)
        return out


def encode(block: Block, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the block's texts and each row's end offset."""
    at, rows = word_pieces(block)
    # The pieces follow each other without gaps, so the block's own bytes serve as their text.
    pieces = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(block.data)]).dictionary_encode()
    ids = encoder(pieces.dictionary.to_pylist())
    length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    start = np.cumsum(length) - length
    which = pieces.indices.to_numpy()
    done = np.concatenate([[0], np.cumsum(length[which])])
    return flat[ranges(start[which], length[which])], done[rows[1:]]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID, num_parts: int | None = None) -> list[dict]:
    """Write the ids of every text, in ascending document id order, and return the parts.

    ``docs`` needs ``doc_id`` and ``text``.  A null or empty text holds only the end id.
    Rows without an id come first; rows with equal ids are ordered by text.  Extra
    columns are ignored; an empty table writes an empty list of parts.  A part is
    written under a name of its own attempt and renamed, so a repeated task is harmless.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = json.loads(definition)["model"]["vocab"]
    width = np.dtype("<u2" if max(len(vocabulary), end_id + 1, max(vocabulary.values(), default=0) + 1) <= 1 << 16 else "<u4")
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(shared.value)
        task = TaskContext.get()
        part, attempt = task.partitionId(), task.taskAttemptId()
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name = f"{path}/part-{part:06d}"
        tokens = documents = 0
        with store.open_output_stream(f"{name}.ids.{attempt}") as ids_file, store.open_output_stream(f"{name}.docs.{attempt}") as docs_file:
            for block in blocks(batches, size=ENCODE_BYTES):
                ids, ends = encode(block, encoder)
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                ids_file.write(ids.astype(width).tobytes())
                doc = block.rows.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                docs_file.write(np.column_stack([doc, ends + tokens]).astype("<i8").tobytes())
                tokens += len(ids)
                documents += len(ends)
        for kind in ("ids", "docs"):
            store.move(f"{name}.{kind}.{attempt}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [part], "documents": [documents], "tokens": [tokens]})

    n = num_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(n, "doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
        .mapInArrow(write, "part long, documents long, tokens long")
        .collect()
    )
    base, listed = 0, []
    for row in sorted(rows, key=lambda r: r.part):
        listed.append({**row.asDict(), "base": base, "id_bytes": width.itemsize})
        base += row.tokens
    if listed:
        store, path = open_store(folder)
        pq.write_table(pa.Table.from_pylist(listed), f"{path}/parts.parquet", filesystem=store)
    return listed


def _read(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_documents(folder: str, part: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Document id, position in the corpus and token ids of each document of a part."""
    store, path = open_store(folder)
    name = f"{path}/part-{part['part']:06d}"
    ids = _read(store, f"{name}.ids", f"<u{part['id_bytes']}")
    start = 0
    for doc, end in _read(store, f"{name}.docs", "<i8").reshape(-1, 2).tolist():
        yield None if doc == NO_ID else doc, part["base"] + start, ids[start:end]
        start = end


def token_index(spark: SparkSession, folder: str, listed: list[dict]) -> DataFrame:
    """One row per stored document, read back from the files.

    Columns: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` (with the
    end id) and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                found = [(d, s, len(x), zlib.crc32(x.astype("<u4").tobytes())) for d, s, x in read_documents(folder, listed[k])]
                columns = list(zip(*found)) or [(), (), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spark.range(0, len(listed), 1, max(1, len(listed))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_id_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Store the token ids of ``docs`` and return the index read back from the files."""
    folder = folder or new_folder(docs.sparkSession, "token-ids")
    return token_index(docs.sparkSession, folder, write_token_files(docs, tokenizer_path, folder))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, with the 50k byte-level vocabulary."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return token_id_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
