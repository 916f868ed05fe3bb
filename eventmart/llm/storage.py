"""Reading tables and cutting lineage on storage that every executor sees."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The named table of a delivery folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written below the session's checkpoint folder.

    Spark takes that folder from ``spark.checkpoint.dir``. Without it a local
    session gets a temporary folder, and a cluster session is refused, since
    its executors would not see each other's files.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="eventmart-llm-"))
    return df.checkpoint()
