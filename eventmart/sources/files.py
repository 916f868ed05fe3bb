"""File-based layers.

Tables are Parquet directories compressed with ZSTD. Partitioned tables are
clustered on their partition column before the write, so each task writes few
files per partition value instead of one per value it happens to hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.functions.parsing import CSV_NULL_TOKENS


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    if_empty: StructType | str | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory, discovering partition columns.

    With ``schema`` the read needs no files, so an empty write reads back as
    an empty table. A partitioned table without rows has no file that tells its
    columns; ``if_empty`` gives them for that case only. ``merge_schema`` gives
    the columns of all files, NULL where one lacks them.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    try:
        return spark.read.option("mergeSchema", merge_schema).parquet(path)
    except AnalysisException as error:
        if if_empty is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(if_empty).parquet(path)


def _folder(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The file system of a path and the path as that system takes it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    files, folder = _folder(spark, path)
    if not files.exists(folder):
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: str = "all",
    cluster: str = "by_value",
    measures: Mapping[str, Column] | None = None,
    sort_by: Sequence[str] = (),
) -> dict[str, Any]:
    """Write ``df`` as ZSTD Parquet and return the ``measures``, named aggregates taken by the same job.

    ``replace='all'`` replaces the whole table; ``replace='partitions'`` replaces
    only the partition values present in ``df`` and keeps the others, which is
    how a reload of one date leaves the other dates untouched; ``replace='nothing'``
    adds the rows to the table.

    ``cluster`` decides the shuffle before a partitioned write: ``'by_value'``
    gathers rows by partition value so files are few and large (AQE splits a
    hot value over several tasks); ``'evenly'`` suits a constant partition
    value such as one load date; ``'as_is'`` writes without a shuffle, for
    input that is already clustered, such as a staged copy being published.
    ``sort_by`` orders the rows of each file, so that equal values lie together
    and take less space, here and in later shuffles.
    """
    writer_df = df
    if partition_by and cluster == "by_value":
        writer_df = df.hint("rebalance", *partition_by)
    elif partition_by and cluster == "evenly":
        writer_df = df.hint("rebalance")
    seen = Observation()
    if measures:
        # After the shuffle, so that a map task that runs again isn't counted twice.
        writer_df = writer_df.observe(seen, *[c.alias(name) for name, c in measures.items()])
    if sort_by:
        writer_df = writer_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = writer_df.write.mode("append" if replace == "nothing" else "overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        mode = "dynamic" if replace == "partitions" else "static"
        writer = writer.option("partitionOverwriteMode", mode)
    writer.parquet(path)
    return seen.get if measures else {}


def move_written(spark: SparkSession, path: str, target: str) -> bool:
    """Rename a staging folder that the same run has written, unless something is at ``target`` already."""
    files, folder = _folder(spark, path)
    place = _folder(spark, target)[1]
    return not files.exists(place) and files.rename(folder, place)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a staging folder. Only for folders that the same run has written itself."""
    files, folder = _folder(spark, path)
    files.delete(folder, True)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files after their header line, as text (``record``), read by many tasks.

    Files are read as lines, in blocks that several tasks share. A line feed lies
    inside a field if the number of quotes before it is odd. Each block counts
    its own quotes, and sums over a file's blocks, of which there are few, tell
    how each begins. Only records of several lines are put together again.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    block, file = Window.partitionBy("file", "block").orderBy("line"), Window.partitionBy("file").orderBy("block")
    earlier = F.sum("all").over(file.rowsBetween(Window.unboundedPreceding, -1))
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("all")).select("file", "block", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    lines = lines.withColumns({"number": F.row_number().over(block), "after": F.sum("quotes").over(block)})
    lines = lines.where("block > 0 OR number > 1").join(blocks, ["file", "block"])
    after = F.col("earlier") + F.col("after")
    lines = lines.withColumns({"begins": (after - F.col("quotes")) % 2 == 0, "ends": after % 2 == 0})
    whole = lines.where("begins AND ends").select(F.col("value").alias("record"))
    parts = lines.where("NOT (begins AND ends)").withColumn("first", F.when(F.col("begins"), F.col("line")))
    # A record may have begun in an earlier block.
    left = parts.groupBy("file", "block").agg(F.max("first").alias("last"))
    carried = F.last("last", ignorenulls=True).over(file.rowsBetween(Window.unboundedPreceding, -1))
    left = left.select("file", "block", carried.alias("carried"))
    parts = parts.withColumn("own", F.last("first", ignorenulls=True).over(block)).join(left, ["file", "block"])
    joined = parts.groupBy("file", F.coalesce("own", "carried").alias("start")).agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    records = whole.unionByName(joined.select(F.array_join("lines.value", "\n").alias("record")))
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).where(F.trim("record") != "")


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] | None = None,
    null_tokens: Sequence[str] = CSV_NULL_TOKENS,
    split: bool = True,
) -> DataFrame:
    """Read headed CSV with every field as text; empty fields and null tokens become NULL.

    The header, one line, decides the column names; ``columns``, when given, must
    be those. Quoted fields may hold separators, doubled quotes and line feeds.
    Large files are read by many tasks. That needs quotes to stand only around
    fields and doubled within them; for other files set ``split`` to False, and
    one task reads each.
    """
    options = {"escape": '"', "mode": "FAILFAST", "multiLine": "true"}
    reader = spark.read.options(**options).option("header", True).option("inferSchema", False)
    if split:
        found = spark.read.option("header", True).option("escape", '"').csv(path).columns
        if columns is not None and list(columns) != found:
            raise ValueError(f"the header has columns {found}")
        schema = ", ".join(f"`{c}` string" for c in found)
        df = csv_records(spark, path).select(F.from_csv("record", F.lit(schema), options).alias("row")).select("row.*")
    elif columns is not None:
        schema = ", ".join(f"`{c}` string" for c in columns)
        df = reader.schema(schema).option("enforceSchema", False).csv(path)
    else:
        df = reader.csv(path)
    tokens = F.array(*[F.lit(t) for t in null_tokens])
    return df.select(
        *[
            F.when(F.col(c).isNull() | (F.col(c) == "") | F.array_contains(tokens, F.col(c)), None)
            .otherwise(F.col(c))
            .alias(c)
            for c in df.columns
        ]
    )


def csv_to_parquet(
    spark: SparkSession,
    csv_path: str,
    parquet_path: str,
    columns: Iterable[str] | None = None,
    null_tokens: Sequence[str] = CSV_NULL_TOKENS,
    split: bool = True,
) -> DataFrame:
    """Convert headed CSV exports to ZSTD Parquet, every column as text; returns the written table."""
    df = read_csv_text(spark, csv_path, columns, null_tokens, split)
    write_table(df, parquet_path)
    return read_table(spark, parquet_path)
