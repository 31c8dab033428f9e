"""Where a deployment keeps its state, and how plans read and write it.

A state folder on shared storage holds the versioned participant snapshots,
the append-only ledger parts, the outboxes, staged tables, quarantines and
per-run tables.  Plans that must leave a durable result write it here and
return it read back, so what a caller sees is exactly what was committed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from padrino.session import work_dir
from padrino.sources import schemas
from padrino.sources.snapshots import AppendStore, LedgerStore, SnapshotStore
from padrino.sources.tables import Tables


class ProgrammeState:
    """Where one deployment keeps its state, and how to read its current version."""

    def __init__(self, spark: SparkSession, base_dir: str | Tables, state_dir: str):
        self.spark, self.state_dir = spark, state_dir.rstrip("/")
        self.tables = Tables.of(spark, base_dir)
        self.participants = SnapshotStore(spark, f"{self.state_dir}/referral_participants", schemas.REFERRAL_PARTICIPANTS)
        self.ledger = LedgerStore(spark, f"{self.state_dir}/referral_bonus_request", schemas.REFERRAL_BONUS_REQUEST,
                                  schemas.LEDGER_MARKS, base=self.tables.referral_bonus_request)
        self.outbox = AppendStore(spark, f"{self.state_dir}/outbox/campaigns", schemas.OUTBOX)

    def current_participants(self) -> tuple[DataFrame, int | None]:
        v = self.participants.latest()
        if v is None:
            return self.tables.referral_participants, None
        return self.participants.read(v), v

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Commit an intermediate table under a fresh folder and read it back (lineage cut)."""
        path = f"{self.state_dir}/runs/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, name: str, df: DataFrame, run: str) -> None:
        """Commit what a run hands to others as the next version of ``outputs/<name>``, with its run label."""
        labelled = df.withColumn("run", F.lit(run))
        store = SnapshotStore(self.spark, f"{self.state_dir}/outputs/{name}", labelled.schema)
        store.write_next(labelled, store.latest())

    def output(self, name: str) -> DataFrame:
        """The newest version of a published table; its ``run`` column tells which run wrote it."""
        root = f"{self.state_dir}/outputs/{name}"
        version = SnapshotStore(self.spark, root, StructType()).latest()
        if version is None:
            raise FileNotFoundError(f"no run has published {name} under {self.state_dir}")
        return self.spark.read.parquet(f"{root}/v={version:08d}")

    def replace_staged(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                       cluster_by: list[str] | None = None) -> DataFrame:
        """Write a new version of a staged table; readers take the newest committed one.

        With ``partition_by`` the rows are first range-partitioned on the
        partition columns plus ``cluster_by`` and sorted, so each task writes
        a few large files of contiguous partitions, a crowded partition value
        is split across tasks, and row-group statistics on ``cluster_by``
        let later scans skip row groups.
        """
        store = SnapshotStore(self.spark, f"{self.state_dir}/staged/{name}", df.schema)
        if partition_by:
            keys = list(partition_by) + list(cluster_by or [])
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        version = store.write_next(df, store.latest(), partition_by)
        return store.read(version)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows that failed a check to their own versioned table."""
        store = SnapshotStore(self.spark, f"{self.state_dir}/quarantine/{name}", df.schema)
        version = store.write_next(df, store.latest())
        return store.read(version)


def current_tables(spark: SparkSession, base_dir: str | Tables, state_dir: str | None = None) -> Tables:
    """The input tables; with ``state_dir``, participants and ledger as the jobs left them there."""
    if state_dir is None:
        return Tables.of(spark, base_dir)
    st = ProgrammeState(spark, base_dir, state_dir)
    now = st.tables.copy().override("referral_participants", st.current_participants()[0])
    return now.override("referral_bonus_request", st.ledger.read())


def open_state(spark: SparkSession, base_dir: str | Tables, state_dir: str | None) -> ProgrammeState:
    """The state at ``state_dir``, or a fresh folder under the shared checkpoint folder."""
    if state_dir is None:
        state_dir = os.path.join(work_dir(spark), f"padrino-{uuid.uuid4().hex[:12]}")
    return ProgrammeState(spark, base_dir, state_dir)


def run_label(as_of) -> str:
    return str(as_of).replace(" ", "T").replace(":", "")
