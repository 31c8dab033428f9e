"""Tables and files that an operator keeps in the cluster's shared folder."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.session import work_dir


def new_folder(spark: SparkSession, what: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    return f"{work_dir(spark)}/{what}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` once and read it back: cuts the lineage and survives lost executors."""
    path = new_folder(df.sparkSession, what)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by URI or plain path."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


#: Text bytes dealt to one exchange part.
PART_BYTES = 16 << 20


def parts(docs: DataFrame) -> int:
    """Power of two of exchange parts for binary-packed rows.

    A few per shuffle partition, and more once the texts of ``docs`` need it, so that what one
    part holds doesn't grow with the corpus.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return 1 << int(np.ceil(np.log2(max(least, size / PART_BYTES))))
