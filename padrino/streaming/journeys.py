"""Structured Streaming views over the journey facts and the ledger.

Journeys land in the warehouse in arrival order (``tm_loaded_utc_at``), up to
14 days after they started, and a load can repeat rows.  Each view reads the
fact as a file stream, joins the small or slowly changing tables as static
DataFrames, and keeps its running result in Spark's state store:

* repeated rows are dropped by journey key without a watermark, so a row counts however
  late it arrives; the state keeps one key per completed journey;
* counts and minima are incremental aggregations emitted in update mode;
* goals are looked for in the completed journeys delivered so far, which are kept as a table:
  drivers are enrolled after their first journeys, and alerts can follow a journey days later.
  Progress is added up from counts per day instead, see :mod:`padrino.streaming.daily_counts`.

Every function returns the streaming DataFrame to run; see
:mod:`padrino.plans.streams` for running them to completion.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.functions.time import micros_between, to_local
from padrino.operators import progress
from padrino.sources import schemas
from padrino.sources.tables import Tables


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    New loads normally land as files in a folder, which is streamed as is.
    A single file is addressed through a one-file glob, because the stream
    source lists folders, not files.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def journey_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The journey fact read as a file stream with its declared schema."""
    reader = spark.readStream.schema(schemas.OPS_FAC_JOURNEY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def totals_stream(spark: SparkSession, path: str) -> DataFrame:
    """Journey totals, which carry the alerts, read as a file stream with their declared schema."""
    return spark.readStream.schema(schemas.OPS_FAC_JOURNEYTOTALS).parquet(stream_path(spark, path))


def ledger_stream(spark: SparkSession, path: str, parts: str | None = None) -> DataFrame:
    """The bonus ledger read as a file stream with its declared schema.

    ``parts`` is the folder where payment runs append their legs; it may not exist yet.
    """
    reader = spark.readStream.schema(schemas.REFERRAL_BONUS_REQUEST)
    columns = schemas.REFERRAL_BONUS_REQUEST.fieldNames()
    rows = reader.parquet(stream_path(spark, path)).select(*columns)
    return rows if parts is None else rows.unionByName(reader.parquet(f"{parts}/part=*").select(*columns))


def completed_stream(stream: DataFrame, t: Tables) -> DataFrame:
    """Completed journeys as they arrive, with every column of the fact (append mode)."""
    return stream.join(t.dropoff_states(), "fk_end_state_id", "left_semi").select(*schemas.OPS_FAC_JOURNEY.fieldNames())


def _unique_completed(stream: DataFrame, t: Tables) -> DataFrame:
    """Completed journeys, each ``sk_journey`` once (however late a row or its repeat arrives)."""
    return (
        stream.join(t.dropoff_states(), "fk_end_state_id", "left_semi")
        .dropDuplicates(["sk_journey"])
    )


def first_dropoff_stream(stream: DataFrame, t: Tables) -> DataFrame:
    """Running earliest completed journey per driver (update mode); a late earlier start wins."""
    completed = stream.join(t.dropoff_states(), "fk_end_state_id", "left_semi")
    return completed.groupBy("fk_driver_id").agg(
        F.min(F.struct(F.col("tm_start_utc_at").isNull().alias("_none"), "tm_start_utc_at", "sk_journey", "fk_region_id", "dt_start_local_at")).alias("_f")
    ).select("fk_driver_id", "_f.*").drop("_none")


def late_arrivals_stream(stream: DataFrame, t: Tables, late_hours: int = 24) -> DataFrame:
    """Journeys loaded more than ``late_hours`` after they started, per region and arrival day."""
    delay = micros_between(F.col("tm_start_utc_at"), F.col("tm_loaded_utc_at"))
    return (
        stream.dropDuplicates(["sk_journey"])
        .withColumn("_delay", delay)
        .filter(F.col("_delay") > F.lit(late_hours * 3_600_000_000))
        .join(progress.region_zones(t), "fk_region_id")
        .groupBy("region_id", F.col("tm_loaded_utc_at").cast("date").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("late"),
            (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )


def ledger_first_seen_stream(stream: DataFrame) -> DataFrame:
    """Ledger rows whose bonus id has not been seen before (append mode, one row per id)."""
    return stream.dropDuplicates(["referral_bonus_id"]).select(
        "id", "referral_bonus_id", "driver_id", "amount", "currency", "created_at_utc"
    )


def ledger_dedup_stream(stream: DataFrame) -> DataFrame:
    """One row per bonus id: its first row by creation time, then id (update mode)."""
    first = F.min(F.struct(F.col("created_at_utc").isNull(), "created_at_utc", "id", "driver_id", "amount", "currency")).alias("_f")
    return stream.groupBy("referral_bonus_id").agg(first).select(
        F.col("_f.id").alias("id"),
        "referral_bonus_id",
        F.col("_f.driver_id").alias("driver_id"),
        F.col("_f.amount").alias("amount"),
        F.col("_f.currency").alias("currency"),
        F.col("_f.created_at_utc").alias("created_at_utc"),
    )


def region_hourly_stream(stream: DataFrame, t: Tables) -> DataFrame:
    """Completed journeys per region and UTC hour of start, late rows included."""
    return (
        _unique_completed(stream, t)
        .join(progress.region_zones(t), "fk_region_id")
        .groupBy("region_id", F.window("tm_start_utc_at", "1 hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("dropoffs"))
        .select("region_id", F.col("window.start").alias("window_start"), "dropoffs")
    )


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")
