"""JDBC access to the operational databases that hold the programme's state.

The state tables and the ledger live in relational stores.  These helpers
read them in parallel slices and append to them; they take the URL and
credentials from the caller and never hold any of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table`` over JDBC and bind it by name to ``schema``.

    With ``partition_column`` (a numeric key such as ``id`` or ``sk_journey``)
    Spark issues ``num_partitions`` range queries in parallel instead of one
    single-connection scan.  Filters applied to the result are pushed into the
    generated SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 num_partitions: int = 8) -> None:
    """Append ``df`` to ``table`` over JDBC with a bounded number of connections."""
    writer = df.coalesce(num_partitions).write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
