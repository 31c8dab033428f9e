"""Contiguous row numbers over a sorted DataFrame without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padrino.session import work_dir


def with_row_index(df: DataFrame, order: list[Column | str], name: str, start: Column | int = 0,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + position of the row in ``order`` (0-based).

    A global ``row_number()`` window would pull every row into one task.
    Instead the rows are range-partitioned and sorted in parallel, the sorted
    layout is checkpointed (so sampling the range bounds cannot change between
    the two passes), each partition's row count is taken -- one small row per
    partition -- and a running sum of those counts gives every partition its
    offset.  ``order`` must be a total order for the numbering to be
    deterministic.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, base + F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
