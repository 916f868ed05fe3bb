"""Session conventions shared by every job.

Times are instants rendered and bucketed in UTC, so jobs pin the session time
zone. Durable intermediate output (staged stages, stream checkpoints, run
folders) lives under the shared folder the cluster names in
``spark.checkpoint.dir``; on a cluster that is a distributed file system path
visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Render and bucket timestamps in UTC for the rest of the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data.

    Taken from ``spark.checkpoint.dir``. Without it a local session uses its
    warehouse folder, and a cluster session is refused, since its executors
    might not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/eventmart-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the shared root, which cuts its lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
