"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the plans rely on.  AQE re-plans joins from runtime sizes (a
# size-checked broadcast), coalesces small shuffle partitions and splits
# skewed ones -- one fleet account holds a large share of all journeys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Starting point for a large cluster (about 1000 executors, journey facts in
# the hundreds of terabytes).  Shuffle partitions are an upper bound that AQE
# coalesces; input splits are large because scans read few columns.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64m",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str | None = None, app: str = "padrino", **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    On a cluster leave ``master`` unset and size ``spark.sql.shuffle.partitions``
    and ``spark.sql.files.maxPartitionBytes`` to the executors' memory.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut lineage and keep restartable intermediate tables here.  On a
    cluster the folder must be set and be on storage every executor reaches;
    it is never invented there.  Only a local-mode session, whose executors
    share the driver's disk, gets a fresh local folder when none is set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d and spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="padrino-work-")
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")
