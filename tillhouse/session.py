"""Spark session settings the warehouse jobs are designed for, and work folders.

Jobs that publish tables (the lake, the star schema) or cut lineage write
under the folder the cluster names in ``spark.checkpoint.dir``: a shared
file system or object store that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from the
# sizes it measures (broadcasting small sides, splitting skewed partitions and
# coalescing tiny ones); timestamps are kept zone-free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def builder(master: str | None = None, app_name: str = "tillhouse", conf: dict | None = None):
    """A session builder with :data:`RECOMMENDED_CONF` and ``conf`` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: publishing to a machine-local folder
    would lose data on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("Set spark.checkpoint.dir to a shared folder before running warehouse jobs.")
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tillhouse/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back.

    It is computed once however often it is read, a lost executor costs none of it, and the planner
    knows its real size, so joins with it are broadcast only when it is small.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
