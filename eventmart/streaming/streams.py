"""Streaming operators: sources, sinks and per-batch merges of arriving event lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventmart.operators import cleaning, dimensions, quality
from eventmart.operators.temporal import point_in_time_join
from eventmart.plans import incremental
from eventmart.session import use_utc
from eventmart.sources.files import path_exists, read_table, write_table


def line_stream(spark: SparkSession, pattern: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Event lines arriving as Parquet files under ``pattern`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def _start(df: DataFrame, checkpoint: str, once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    for k, v in sink.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    return writer.start()


def _each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    def run(df: DataFrame, batch_id: int) -> None:
        use_utc(df.sparkSession)
        df.persist()
        try:
            fn(df, batch_id)
        finally:
            df.unpersist()

    return run


def check_names(lines: DataFrame) -> None:
    """Fail before starting when a stream lacks one of the nine raw columns."""
    missing = sorted(set(quality.RAW_COLUMNS) - set(lines.columns))
    if missing:
        raise ValueError(f"stream lacks columns {missing}")


def land_bronze(lines: DataFrame, bronze_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append arriving lines to bronze, partitioned by their UTC arrival date.

    The file sink records committed files in its own log, so a restart neither
    loses nor repeats a line.
    """
    check_names(lines)
    stamped = lines.withColumn("ingestion_date", F.to_date("arrived_at"))
    return _start(
        stamped, checkpoint, once, format="parquet", partitionBy="ingestion_date", option=("path", bronze_path),
    )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """A file-sink table, read through its commit log."""
    return spark.read.parquet(path)


def dedup_into_silver(
    lines: DataFrame, silver_path: str, quarantine_path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Clean arriving lines into silver, dropping rows any earlier batch already wrote.

    The silver table itself is the memory of what was seen: each batch is
    compared with the silver partitions of the dates it touches, so state never
    grows in the stream and a replayed batch adds nothing. Rejected lines go to
    a quarantine table, one partition per batch, replaced if the batch replays.
    """
    check_names(lines)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rejected = cleaning.rejected_rows(df).withColumn("batch_id", F.lit(batch_id))
        write_table(rejected, quarantine_path, ["batch_id"], replace="partitions")
        if path_exists(spark, silver_path):
            fresh = incremental.new_silver_rows(read_table(spark, silver_path), df)
        else:
            fresh = cleaning.clean_events(df)
        fresh.write.mode("append").option("compression", "zstd").partitionBy("event_date").parquet(silver_path)

    return _start(lines, checkpoint, once, foreachBatch=_each_batch(batch))


def upsert_into_silver(lines: DataFrame, silver_path: str, staging_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge each batch of arriving lines into an existing silver table, rewriting touched dates only."""
    check_names(lines)

    def batch(df: DataFrame, batch_id: int) -> None:
        incremental.merge_silver(df.sparkSession, silver_path, df, f"{staging_root}/{batch_id}")

    return _start(lines, checkpoint, once, foreachBatch=_each_batch(batch))


def enrich_with_versions(
    lines: DataFrame, versions: DataFrame, out_path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Attach to cleaned arriving events every version in force at their time; append.

    Cleaned rows already enriched by an earlier batch are skipped (compared on
    the full silver row, kept in the output), so each event appears once per
    matching version however often its line arrives.
    """
    check_names(lines)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        cleaned = cleaning.clean_events(df)
        if path_exists(spark, out_path):
            done = read_table(spark, out_path).select(*cleaned.columns)
            cleaned = cleaned.subtract(incremental.on_days_of(done, cleaned))
        enriched = point_in_time_join(cleaned, versions, columns=("product_sk", "price AS version_price", "valid_from"))
        enriched.write.mode("append").option("compression", "zstd").partitionBy("event_date").parquet(out_path)

    return _start(lines, checkpoint, once, foreachBatch=_each_batch(batch))


USER_BUCKETS = 64
USER_COLUMNS = "user_id bigint, first_event_date date, first_event_ts timestamp, user_bucket int"


def first_seen_upsert(lines: DataFrame, users_path: str, staging_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep a first-seen user table current: an earlier instant replaces the stored one.

    The table is partitioned by a hash bucket of the user id and each batch
    rewrites only the buckets its users fall in; ``min`` makes a replay harmless.
    """
    check_names(lines)
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        firsts = dimensions.first_seen(cleaning.clean_events(df)).withColumn("user_bucket", bucket)
        if path_exists(spark, users_path):
            stored = read_table(spark, users_path)
            touched = firsts.select("user_bucket").distinct()
            stored = stored.join(touched, "user_bucket", "left_semi").select(*firsts.columns)
            both = stored.unionByName(firsts)
            firsts = (
                both.groupBy("user_id", "user_bucket")
                .agg(F.min("first_event_ts").alias("first_event_ts"))
                .select("user_id", F.to_date("first_event_ts").alias("first_event_date"), "first_event_ts", "user_bucket")
            )
        staging = f"{staging_root}/{batch_id}"
        write_table(firsts, staging, ["user_bucket"])
        write_table(read_table(spark, staging, firsts.schema), users_path, ["user_bucket"], replace="partitions")

    return _start(lines, checkpoint, once, foreachBatch=_each_batch(batch))


def maintain_history(lines: DataFrame, store: incremental.HistoryStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain the type-2 product history from arriving lines on top of an existing store.

    Each batch is folded into the store's observation log and the history of
    the product buckets it touches is rewritten (see ``HistoryStore``); the
    invariants (one open version, no overlaps, consistent flags) are checked
    after every batch. A replayed batch changes nothing.
    """
    check_names(lines)

    def batch(df: DataFrame, batch_id: int) -> None:
        store.apply(df)
        bad = quality.history_invariants(store.history()).where(~F.col("passed")).count()
        if bad:
            raise quality.GateFailure("dim_products_scd2", [("invariants", "product_id", bad, False)])

    return _start(lines, checkpoint, once, foreachBatch=_each_batch(batch))


def hourly_counts(lines: DataFrame, out_path: str, checkpoint: str, lateness: str = "2 days", once: bool = True) -> StreamingQuery:
    """Hourly event counts by type over event time, each window closed after ``lateness``.

    Rows are typed and cleaned as for silver; exact repeats within the lateness
    allowance are dropped, so a replayed line is counted once.
    """
    check_names(lines)
    rows = (
        lines.drop("arrived_at")
        .transform(cleaning.cast_columns)
        .transform(cleaning.fill_defaults)
        .transform(cleaning.require_columns)
        .transform(cleaning.normalize_text)
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark()
    )
    counts = rows.groupBy(F.window("event_time", "1 hour"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    flat = counts.select(
        F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "event_type", "events"
    )
    return _start(flat, checkpoint, once, format="parquet", outputMode="append", option=("path", out_path))


def rejects_by_arrival(lines: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per batch, lines accepted and rejected by UTC arrival day, stored per batch id.

    A replayed batch replaces its own partition, so ``arrival_totals`` over the
    stored partials is exact after any restart.
    """
    check_names(lines)

    def batch(df: DataFrame, batch_id: int) -> None:
        typed = cleaning.cast_columns(df)
        reject = typed["event_time"].isNull() | typed["user_id"].isNull() | typed["product_id"].isNull()
        partial = typed.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(reject).alias("rejected")
        ).withColumn("batch_id", F.lit(batch_id))
        write_table(partial, out_path, ["batch_id"], replace="partitions")

    return _start(lines, checkpoint, once, foreachBatch=_each_batch(batch))


def arrival_totals(partials: DataFrame) -> DataFrame:
    """Totals of the per-batch partials written by ``rejects_by_arrival``."""
    return (
        partials.groupBy("arrival_date")
        .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("rejected").cast("bigint").alias("rejected"))
        .withColumn("accepted", F.col("lines") - F.col("rejected"))
    )
