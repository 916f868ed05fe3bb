"""Publishing finished tables to a catalog database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.sources.files import read_table


def publish_tables(
    spark: SparkSession,
    sources: Mapping[str, str],
    database: str,
    fmt: str = "parquet",
    partitions: Mapping[str, list[str]] | None = None,
    options: Mapping[str, str] | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each catalog table ``database.name`` with the table at ``sources[name]``.

    The database is created if absent. Every column is kept (a partition column
    stays a column, and stays the partitioning). A source path that holds no
    table is skipped. ``columns`` gives the schemas of partitioned tables, which
    have no file that tells them while they are empty. ``options`` go to the writer of format ``fmt``; without any,
    files are compressed with ZSTD. Returns one row per published table with its row count.
    """
    partitions = dict(partitions or {})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for name, path in sources.items():
        try:
            df = read_table(spark, path, if_empty=(columns or {}).get(name))
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            continue
        writer = df.write.format(fmt).mode("overwrite").options(**(options or {"compression": "zstd"}))
        if partitions.get(name):
            writer = writer.partitionBy(*partitions[name])
        writer.saveAsTable(f"`{database}`.`{name}`")
        rows.append((name, spark.table(f"`{database}`.`{name}`").count()))
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
    )
    return spark.createDataFrame(rows, schema).withColumn("row_count", F.col("row_count").cast("bigint"))
