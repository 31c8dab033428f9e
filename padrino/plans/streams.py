"""Runnable streaming plans: start, drain what has landed, return the durable result.

Each plan starts its streaming query with ``trigger(availableNow=True)``: it
processes every file present, in micro-batches, and stops.  Operator state
and source progress live in the query's checkpoint folder under
``state_dir``, so running the same plan again later resumes where it
stopped -- new files only, no count lost or repeated.  A scheduler (or a
continuous trigger) drives production runs; these functions are the same
pipelines run to completion.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.functions.time import to_local
from padrino.operators import progress, reports
from padrino.plans.state import current_tables
from padrino.session import work_dir
from padrino.sources import schemas
from padrino.sources.snapshots import AppendStore, SnapshotStore
from padrino.sources.tables import Tables
from padrino.streaming import journeys as js
from padrino.streaming.daily_counts import DailyCounts, placed_stream, progress_from_counts, strange_stream
from padrino.streaming.sinks import AppendSink, UpsertSink


def _state_dir(spark: SparkSession, state_dir: str | None, name: str) -> str:
    if state_dir is None:
        state_dir = os.path.join(work_dir(spark), f"padrino-stream-{uuid.uuid4().hex[:12]}")
    return os.path.join(state_dir, name)


def run_available(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now through ``sink`` and wait for the query to stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _delivered(spark: SparkSession, t: Tables, root: str) -> Tables:
    """``t`` with the completed journeys that the stream has delivered so far as its journey fact."""
    arrivals = js.completed_stream(js.journey_stream(spark, t.path("ops_fac_journey")), t)
    kept = AppendSink(spark, f"{root}/journeys", schemas.OPS_FAC_JOURNEY)
    run_available(arrivals, kept, f"{root}/checkpoint", mode="append")
    return t.copy().override("ops_fac_journey", kept.read())


def streaming_progress(spark: SparkSession, base_dir: str, rule: str = "alerts", state_dir: str | None = None) -> DataFrame:
    """Participant drop-off counts kept current from the journey stream.

    Each run reads only journeys and alerts that arrived since the last one and adds them to stored
    counts per driver and day.  Journeys that arrived before their driver was enrolled count as well.
    """
    root = _state_dir(spark, state_dir, "daily_progress")
    t = current_tables(spark, base_dir, state_dir)
    placed = placed_stream(js.journey_stream(spark, t.path("ops_fac_journey")), t)
    completed = DailyCounts(spark, f"{root}/completed")
    run_available(placed.dropDuplicates(["sk_journey"]), completed, f"{root}/checkpoint-completed", mode="append")
    alerts = js.totals_stream(spark, t.path("ops_fac_journeytotals"))
    strange = DailyCounts(spark, f"{root}/strange-{rule}")
    matched = strange_stream(placed, alerts, rule).dropDuplicates(["sk_journey"])
    run_available(matched, strange, f"{root}/checkpoint-strange-{rule}", mode="append")
    return progress_from_counts(t, completed, strange)


def streaming_first_dropoffs(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each driver's first completed journey, maintained from the journey stream."""
    root = _state_dir(spark, state_dir, "first_dropoffs")
    t = current_tables(spark, base_dir)
    stream = js.first_dropoff_stream(js.journey_stream(spark, t.path("ops_fac_journey")), t)
    sink = UpsertSink(spark, f"{root}/result", ["fk_driver_id"], stream.schema)
    run_available(stream, sink, f"{root}/checkpoint")
    return (
        sink.read(spark)
        .join(progress.region_zones(t), "fk_region_id", "left")
        .select(
            "sk_journey",
            "fk_driver_id",
            to_local(F.col("tm_start_utc_at"), F.col("time_zone")).alias("tm_start_local_at"),
            F.col("dt_start_local_at").alias("first_dropoff_local_date"),
        )
    )


def streaming_goal_reached(spark: SparkSession, base_dir: str, rule: str = "alerts",
                           state_dir: str | None = None) -> DataFrame:
    """The moment each participant met its goal; one achievement message per participant row."""
    root = _state_dir(spark, state_dir, "goal_reached")
    t = _delivered(spark, current_tables(spark, base_dir, state_dir), root)
    reached = reports.time_to_goal(t, rule=rule)
    found = SnapshotStore(spark, f"{root}/result", reached.schema)
    reached = found.read(found.write_next(reached, found.latest()))
    # A late journey may move the moment, which is no new achievement.
    messages = AppendStore(spark, f"{root}/messages", reached.schema)
    keys = ["applicant_id", "dateline_dttm"]
    messages.append(reached.join(messages.read().select(*keys), keys, "left_anti").dropDuplicates(keys), "reached")
    return reached


def streaming_late_arrivals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Late journeys per region and arrival day, from the journey stream."""
    root = _state_dir(spark, state_dir, "late_arrivals")
    t = current_tables(spark, base_dir)
    stream = js.late_arrivals_stream(js.journey_stream(spark, t.path("ops_fac_journey")), t)
    sink = UpsertSink(spark, f"{root}/result", ["region_id", "arrival_date"], stream.schema)
    run_available(stream, sink, f"{root}/checkpoint")
    return sink.read(spark)


def streaming_ledger_dedup(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each bonus id passed on once, from the ledger read as a stream.

    Two queries share the source: one hands every bonus id downstream the
    first time it is seen (its seen-id state survives restarts in the
    checkpoint), the other keeps the table of first rows by creation time,
    then id, which is returned.  With ``state_dir`` the legs that payment runs
    appended there are part of the stream.
    """
    root = _state_dir(spark, state_dir, "ledger_dedup")
    t = current_tables(spark, base_dir)
    parts = f"{state_dir.rstrip('/')}/referral_bonus_request" if state_dir else None
    source = js.ledger_stream(spark, t.path("referral_bonus_request"), parts)
    first_seen = js.ledger_first_seen_stream(source)
    passed = AppendSink(spark, f"{root}/passed", first_seen.schema)
    run_available(first_seen, passed, f"{root}/checkpoint-passed", mode="append")
    stream = js.ledger_dedup_stream(source)
    sink = UpsertSink(spark, f"{root}/result", ["referral_bonus_id"], stream.schema)
    run_available(stream, sink, f"{root}/checkpoint")
    return sink.read(spark)


def streaming_region_dropoffs_hourly(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Completed journeys per region in hourly event-time windows."""
    root = _state_dir(spark, state_dir, "region_hourly")
    t = current_tables(spark, base_dir)
    stream = js.region_hourly_stream(js.journey_stream(spark, t.path("ops_fac_journey")), t)
    sink = UpsertSink(spark, f"{root}/result", ["region_id", "window_start"], stream.schema)
    run_available(stream, sink, f"{root}/checkpoint")
    return sink.read(spark)
