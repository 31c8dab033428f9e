"""Versioned state stores on shared storage.

The programme's state tables are never updated in place.  A job reads the
newest committed version ``n`` of a snapshot and writes version ``n + 1`` to a
new folder; a version counts only once Spark's commit protocol has written
its ``_SUCCESS`` marker, so a job stopped half-way leaves an uncommitted
folder that readers ignore and the rerun simply writes a newer one.

The ledger is append-only: every run adds one committed part folder and
readers union the base table with all committed parts.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed_children(spark: SparkSession, root: str, prefix: str, committed: bool = True) -> list[str]:
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(prefix):
            if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                names.append(child.getName())
    return sorted(names)


class SnapshotStore:
    """Numbered, immutable versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def versions(self) -> list[int]:
        return [int(n.split("=", 1)[1]) for n in _committed_children(self.spark, self.root, "v=")]

    def latest(self) -> int | None:
        v = self.versions()
        return max(v) if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        df = self.spark.read.schema(self.schema).parquet(f"{self.root}/v={version:08d}")
        return df.select(*self.schema.fieldNames())

    def write_next(self, df: DataFrame, read_version: int | None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the version after ``read_version``; never over a read version.

        Any folder already present -- committed, or left by a stopped attempt
        without ``_SUCCESS`` -- keeps its number: the write takes the next free
        number and nothing existing is replaced or removed.
        """
        taken = {int(n.split("=", 1)[1]) for n in _committed_children(self.spark, self.root, "v=", committed=False)}
        nxt = (read_version or 0) + 1
        while nxt in taken:
            nxt += 1
        target = f"{self.root}/v={nxt:08d}"
        writer = df.select(*self.schema.fieldNames()).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return nxt


class AppendStore:
    """An append-only table: a base table plus committed part folders."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, base: DataFrame | None = None):
        self.spark, self.root, self.schema, self.base = spark, root.rstrip("/"), schema, base

    def parts(self) -> list[str]:
        return _committed_children(self.spark, self.root, "part=")

    def read(self) -> DataFrame:
        frames = [] if self.base is None else [self.base.select(*self.schema.fieldNames())]
        paths = [f"{self.root}/{p}" for p in self.parts()]
        if paths:
            frames.append(self.spark.read.schema(self.schema).parquet(*paths))
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        return reduce(DataFrame.unionByName, frames)

    def read_label(self, label: str) -> DataFrame | None:
        """Only the parts committed under ``label``; None if there are none."""
        paths = [f"{self.root}/{p}" for p in self.parts() if p.rsplit("-", 1)[0] == f"part={label}"]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None

    def append(self, df: DataFrame, label: str) -> str:
        """Commit ``df`` as a new part; each attempt writes its own folder."""
        name = f"part={label}-{uuid.uuid4().hex[:12]}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(f"{self.root}/{name}")
        return name


class LedgerStore(AppendStore):
    """The ledger: appended rows, plus marks that tell which of them the payment store has.

    Rows are never rewritten.  A run that hands rows over commits their marks as a part of their own,
    and reading fills them in, so each committed part of marks is a new version of the ledger.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, marks: StructType, base: DataFrame):
        super().__init__(spark, root, schema, base)
        self.marks = AppendStore(spark, f"{self.root}_marks", marks)

    def read(self) -> DataFrame:
        rows = super().read()
        if not self.marks.parts():
            return rows
        key = ["id", "referral_bonus_id"]
        filled = [c for c in self.marks.schema.fieldNames() if c not in key]
        marks = self.marks.read().dropDuplicates(key).select(*key, *[F.col(c).alias(f"_{c}") for c in filled])
        return rows.join(marks, key, "left").select(
            *[F.coalesce(F.col(c), F.col(f"_{c}")).alias(c) if c in filled else F.col(c) for c in self.schema.fieldNames()]
        )
