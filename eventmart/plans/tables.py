"""Input tables of a delivery folder and the derived tables most jobs start from.

A delivery folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import cleaning, dimensions, history
from eventmart.plans.warehouse import fact_rows
from eventmart.session import use_utc


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The named table of a delivery folder, spread over at least the default parallelism.

    A delivery written as one large file with one row group scans as a single
    task, which would run all row-wise typing on one core. Such an input is
    spread round-robin first; an input of many files already scans in
    parallel and is read as it is.
    """
    use_utc(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return balanced(df)


def balanced(df: DataFrame) -> DataFrame:
    """``df`` repartitioned round-robin when it has fewer partitions than the default parallelism."""
    try:
        want = df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) read the input as it is.
        return df
    return df.repartition(want) if have < want else df


def silver(spark: SparkSession, folder: str, name: str = "raw_events") -> DataFrame:
    """Silver rows cleaned from the folder's raw event lines."""
    return cleaning.clean_events(table(spark, folder, name))


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 product history built from the folder's silver rows."""
    return history.scd2(silver(spark, folder))


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows built from the folder's silver rows and product history."""
    s = silver(spark, folder)
    return fact_rows(s, history.scd2(s))


def users(spark: SparkSession, folder: str) -> DataFrame:
    """The first-seen user dimension built from the folder's silver rows."""
    return dimensions.first_seen(silver(spark, folder))


def categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category dimension built from the folder's silver rows."""
    return dimensions.category_dimension(silver(spark, folder))
