"""Drop-off counts per driver and local day, kept current from newly arrived rows only.

A journey belongs to the day it started on in its region's zone.  Whole days before a deadline are
added up from stored counts; only on the deadline's own day do single journeys decide.  So a refresh
reads the counts of open participants and the journeys of their deadline days, however long the
journey history is.

Strange journeys are counted the same way.  An alert can arrive before or after its journey, so the
two are matched by a stream-stream join, which passes each strange journey on once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from padrino.functions.time import to_local
from padrino.operators import progress
from padrino.sources import schemas
from padrino.sources.tables import Tables
from padrino.streaming.sinks import AppendSink

_PLACE = [StructField("local_start", TimestampNTZType()), StructField("local_date", DateType())]
PLACED = StructType([schemas.OPS_FAC_JOURNEY[c] for c in ("sk_journey", "fk_driver_id", "fk_region_id", "tm_start_utc_at")] + _PLACE)
DAYS = StructType([schemas.OPS_FAC_JOURNEY["fk_driver_id"], _PLACE[1], StructField("journeys", LongType())])


def placed_stream(journeys: DataFrame, t: Tables) -> DataFrame:
    """Completed journeys with their local start; copies are not removed yet."""
    local = to_local(F.col("tm_start_utc_at"), F.col("time_zone"))
    return (
        journeys.join(t.dropoff_states(), "fk_end_state_id", "left_semi")
        .join(progress.region_zones(t), "fk_region_id", "left")
        .withColumn("local_start", local)
        .withColumn("local_date", F.col("local_start").cast("date"))
        .select(*PLACED.fieldNames())
    )


def strange_stream(placed: DataFrame, totals: DataFrame, rule: str) -> DataFrame:
    """The journeys of ``placed`` that have a strange totals row, whichever of the two arrives first."""
    strange = totals.filter(progress.strange_flag(totals, rule)).select(F.col("fk_journey_id").alias("sk_journey"))
    return placed.join(strange, "sk_journey")


class DailyCounts:
    """``foreachBatch`` target for journeys that are new in each batch, and the counts they add up to.

    Both tables are append-only and take each batch once.  A batch holds few days, and its files are
    sorted by day, so a reader of some days skips most of the rest by the files' statistics.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.journeys = AppendSink(spark, f"{root}/journeys", PLACED)
        self.days = AppendSink(spark, f"{root}/days", DAYS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.sortWithinPartitions("local_date").persist()
        try:
            self.journeys(batch, batch_id)
            known = batch.filter(F.col("local_date").isNotNull())
            self.days(known.groupBy("fk_driver_id", "local_date").agg(F.count(F.lit(1)).alias("journeys")), batch_id)
        finally:
            batch.unpersist()

    def before_deadline(self, t: Tables, deadlines: DataFrame, span: tuple) -> DataFrame:
        """Journeys before each deadline, as rows to add up.

        ``deadlines`` holds fk_driver_id, applicant_id and dateline_dttm, and ``span`` the first and
        last day with a deadline.  A journey whose region had no known zone when it arrived is placed
        by the zone the region has now.
        """
        last_day = F.col("dateline_dttm").cast("date")
        key = ["applicant_id", "dateline_dttm"]
        whole = self.days.read().join(deadlines, "fk_driver_id").filter(F.col("local_date") < last_day).select(*key, "journeys")
        journeys = self.journeys.read()
        near = journeys.filter(F.col("local_date").between(*span))
        on_last_day = near.join(deadlines.withColumn("local_date", last_day), ["fk_driver_id", "local_date"])
        unplaced = (
            journeys.filter(F.col("local_date").isNull())
            .join(progress.region_zones(t), "fk_region_id")
            .withColumn("local_start", to_local(F.col("tm_start_utc_at"), F.col("time_zone")))
            .join(deadlines, "fk_driver_id")
        )
        single = [
            part.filter(F.col("local_start") < F.col("dateline_dttm")).select(*key, F.lit(1).cast("bigint").alias("journeys"))
            for part in (on_last_day, unplaced)
        ]
        return whole.unionByName(single[0]).unionByName(single[1])


def progress_from_counts(t: Tables, completed: DailyCounts, strange: DailyCounts) -> DataFrame:
    """Gross, strange and net drop-offs of each open participant before its deadline, from stored counts."""
    keys = progress.open_participants(t.referral_participants).select("applicant_id", "dateline_dttm").distinct()
    drivers = t.ops_dim_driver.select(F.col("sk_driver").alias("fk_driver_id"), F.col("id_driver").alias("applicant_id")).distinct()
    deadlines = drivers.join(keys, "applicant_id")
    day = F.col("dateline_dttm").cast("date")
    span = tuple(keys.agg(F.min(day), F.max(day)).first())
    rows = completed.before_deadline(t, deadlines, span).withColumn("strange", F.lit(0).cast("bigint"))
    odd = strange.before_deadline(t, deadlines, span).select(
        "applicant_id", "dateline_dttm", F.lit(0).cast("bigint").alias("journeys"), F.col("journeys").alias("strange")
    )
    return (
        rows.unionByName(odd)
        .groupBy("applicant_id", "dateline_dttm")
        .agg(F.sum("journeys").alias("do_gross"), F.sum("strange").alias("do_strange"))
        .withColumn("do_net", F.col("do_gross") - F.col("do_strange"))
    )
