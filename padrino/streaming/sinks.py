"""Micro-batch sinks that make streaming results durable and restart-safe.

Spark's checkpoint keeps the operator state (counts, seen ids, per-key
heaps); these sinks keep the *results*.  Each micro-batch upserts its
updated rows into a versioned table (:class:`padrino.sources.SnapshotStore`),
so replaying a batch after a failure rewrites the same rows -- the upsert is
idempotent -- and readers always see the newest committed version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from padrino.sources.snapshots import AppendStore, SnapshotStore


class UpsertSink:
    """``foreachBatch`` target keeping one row per key in a versioned table."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: StructType):
        self.keys, self.schema = list(keys), schema
        self.store = SnapshotStore(spark, root, schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*self.schema.fieldNames())
        if updates.isEmpty():
            return
        version = self.store.latest()
        current = self.store.read(version)
        if current is None:
            merged = updates
        else:
            cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(updates[k]) for k in self.keys])
            merged = current.join(updates, cond, "left_anti").unionByName(updates)
        self.store.write_next(merged, version)

    def read(self, spark: SparkSession) -> DataFrame:
        df = self.store.read()
        return df if df is not None else spark.createDataFrame([], self.schema)


class AppendSink:
    """``foreachBatch`` target appending each batch as one committed part, once per batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.schema = schema
        self.store = AppendStore(spark, root, schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id:010d}"
        # A micro-batch replayed after a failure finds its own committed part and adds nothing.
        if any(p.startswith(f"part={label}-") for p in self.store.parts()):
            return
        rows = batch.select(*self.schema.fieldNames())
        if not rows.isEmpty():
            self.store.append(rows, label)

    def read(self) -> DataFrame:
        return self.store.read()
