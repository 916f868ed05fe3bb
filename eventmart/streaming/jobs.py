"""Streaming jobs over a delivery folder: the late lines replayed as a file stream.

Each job streams the folder's ``late_events`` files with an available-now
trigger (process what is there, then stop), keeps its checkpoint in a fresh
run folder under the shared root, and returns the table its sink wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.plans import incremental, tables
from eventmart.plans.build_jobs import write_silver
from eventmart.plans.sql_parts import TYPED_SQL, silver_sql
from eventmart.plans.warehouse import COLUMNS
from eventmart.session import new_run_folder, use_utc
from eventmart.sources.files import read_table
from eventmart.streaming import streams

SILVER_COLUMNS = (
    "event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price",
    "user_id", "user_session", "event_date",
)


def late_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The folder's late lines as a stream of Parquet files."""
    schema = tables.table(spark, folder, "late_events").schema
    return streams.line_stream(use_utc(spark), f"{folder.rstrip('/')}/late_events*.parquet", schema, files_per_batch)


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Late lines landed in bronze by arrival date, exactly once."""
    root = new_run_folder(spark, "stream_bronze_ingest")
    streams.land_bronze(late_stream(spark, folder), f"{root}/bronze", f"{root}/_checkpoint").awaitTermination()
    return streams.read_landed(spark, f"{root}/bronze")


def stream_silver_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Late lines cleaned into silver with duplicates removed across the whole stream."""
    root = new_run_folder(spark, "stream_silver_dedup")
    streams.dedup_into_silver(
        late_stream(spark, folder), f"{root}/silver", f"{root}/quarantine", f"{root}/_checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{root}/silver", if_empty=COLUMNS["silver"]).select(*SILVER_COLUMNS)


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The silver table of the first delivery with the late stream merged in."""
    root = new_run_folder(spark, "stream_silver_upsert")
    write_silver(spark, folder, f"{root}/silver")
    streams.upsert_into_silver(
        late_stream(spark, folder), f"{root}/silver", f"{root}/_staging", f"{root}/_checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{root}/silver", if_empty=COLUMNS["silver"]).select(*SILVER_COLUMNS)


def stream_fact_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned late events with every published version in force at their time."""
    root = new_run_folder(spark, "stream_fact_enrichment")
    versions = tables.table(spark, folder, "product_history").distinct()
    streams.enrich_with_versions(
        late_stream(spark, folder), versions, f"{root}/enriched", f"{root}/_checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{root}/enriched").select(
        "user_id", "product_id", "event_time", "event_type", "price", "user_session",
        "product_sk", "version_price", "valid_from",
    )


def stream_first_seen_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's earliest event instant over the cleaned late stream."""
    root = new_run_folder(spark, "stream_first_seen_users")
    streams.first_seen_upsert(
        late_stream(spark, folder), f"{root}/users", f"{root}/_staging", f"{root}/_checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{root}/users", if_empty=streams.USER_COLUMNS).select("user_id", "first_event_date", "first_event_ts")


def stream_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """The product history of the first delivery, maintained from the late stream."""
    root = new_run_folder(spark, "stream_product_history")
    store = incremental.HistoryStore(spark, f"{root}/store")
    store.create(tables.silver(spark, folder))
    streams.maintain_history(late_stream(spark, folder), store, f"{root}/_checkpoint").awaitTermination()
    return store.history()


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts by event type from the late stream, windows closed after two days."""
    root = new_run_folder(spark, "stream_hourly_counts")
    streams.hourly_counts(late_stream(spark, folder), f"{root}/hourly", f"{root}/_checkpoint").awaitTermination()
    return streams.read_landed(spark, f"{root}/hourly")


def stream_rejects_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: late lines, rejected lines and accepted lines."""
    root = new_run_folder(spark, "stream_rejects_by_arrival")
    streams.rejects_by_arrival(late_stream(spark, folder), f"{root}/partials", f"{root}/_checkpoint").awaitTermination()
    return streams.arrival_totals(read_table(spark, f"{root}/partials"))




_LATE_SILVER = f"({silver_sql('late_events')})"

# The late lines landed as they came, dated by UTC arrival.
STREAM_BRONZE_INGEST_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       timezone('UTC', arrived_at) AS arrived_at, CAST(timezone('UTC', arrived_at) AS DATE) AS ingestion_date
FROM late_events
"""

# First instant per user over the cleaned late lines.
STREAM_FIRST_SEEN_USERS_SQL = f"""
SELECT user_id, CAST(min(event_time) AS DATE) AS first_event_date, min(event_time) AS first_event_ts
FROM {_LATE_SILVER} s GROUP BY user_id
"""

# Cleaned late events with every published version in force at their time.
STREAM_FACT_ENRICHMENT_SQL = f"""
WITH s AS {_LATE_SILVER}, h AS (SELECT DISTINCT product_sk, product_id, price, timezone('UTC', valid_from) AS vf,
                                          timezone('UTC', valid_to) AS vt FROM product_history)
SELECT s.user_id, s.product_id, s.event_time, s.event_type, s.price, s.user_session,
       h.product_sk, h.price AS version_price, h.vf AS valid_from
FROM s LEFT JOIN h ON s.product_id = h.product_id AND h.vf <= s.event_time AND (h.vt IS NULL OR s.event_time < h.vt)
"""

# Lines, rejected lines and accepted lines per UTC arrival day.
STREAM_REJECTS_BY_ARRIVAL_SQL = f"""
WITH t AS (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
                  ({TYPED_SQL['event_time']}) IS NULL OR ({TYPED_SQL['user_id']}) IS NULL
                  OR ({TYPED_SQL['product_id']}) IS NULL AS rejected
           FROM late_events)
SELECT arrival_date, count(*) AS lines, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE NOT rejected) AS accepted
FROM t GROUP BY arrival_date
"""
