"""Warehouse jobs over a delivery folder: each builds its stage into a fresh run folder.

Every function takes a Spark session and the folder holding the delivery's
tables and returns the job's result as a DataFrame read back from what it
wrote. Run folders live under the session's shared folder (see
``eventmart.session``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import cleaning, dimensions, history
from eventmart.plans import tables
from eventmart.plans.sql_parts import RAW_NINE, SILVER_SQL, TYPED_SQL
from eventmart.plans.warehouse import COLUMNS, SORTED, STAGES, Warehouse, fact_rows
from eventmart.session import new_run_folder, use_utc
from eventmart.sources.catalog import publish_tables
from eventmart.sources.files import read_table, write_table

LOAD_DATE = "2024-04-01"


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(use_utc(spark), new_run_folder(spark, name), LOAD_DATE)


def _built(spark: SparkSession, folder: str, name: str, *stages: str) -> Warehouse:
    """A fresh warehouse with these stages built from the folder's raw lines; a gate that stops one is raised."""
    wh = _warehouse(spark, name)
    for stage in stages:
        wh.run_stage(stage, tables.table(spark, folder, "raw_events"))
    return wh


def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw lines in bronze under the load date, after the name and row checks."""
    wh = _built(spark, folder, "ingest_bronze", "bronze")
    return wh.read("bronze")


def clean_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze to the gated, date-partitioned silver table."""
    wh = _built(spark, folder, "clean_silver", "bronze", "silver")
    return wh.read("silver")


def build_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """The gated first-seen user dimension."""
    wh = _built(spark, folder, "build_dim_users", "bronze", "silver", "dim_users")
    return wh.read("dim_users")


def build_dim_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category dimension; returned whether or not its key gate lets it publish."""
    wh = _warehouse(spark, "build_dim_categories")
    wh.build(tables.table(spark, folder, "raw_events"), ["bronze", "silver", "dim_categories"])
    return wh.input("dim_categories")


def build_dim_products_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The gated type-2 product dimension."""
    wh = _built(spark, folder, "build_dim_products_scd2", "bronze", "silver", "dim_products_scd2")
    return wh.read("dim_products_scd2")


def build_fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """The gated, date-partitioned fact table."""
    wh = _built(spark, folder, "build_fact_events", "bronze", "silver", "dim_products_scd2", "fact_events")
    return wh.read("fact_events")


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end gated build, stopping at the first failed gate; one row per stage that ran."""
    wh = _warehouse(spark, "build_warehouse")
    return wh.build(tables.table(spark, folder, "raw_events"), STAGES)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage evaluated (a failing stage just does not publish); all saved check rows."""
    wh = _warehouse(spark, "quality_report")
    wh.build(tables.table(spark, folder, "raw_events"), STAGES, stop_on_failure=False)
    return wh.reports()


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The run records a gated build appends, one per stage that ran."""
    wh = _warehouse(spark, "stage_audit")
    wh.build(tables.table(spark, folder, "raw_events"), STAGES)
    return wh.audit().select(
        "job_name", "start_time", "end_time", "duration_seconds", "status", "rows_processed", "error_message"
    )


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the raw lines cleaning drops, with the failing required columns."""
    out = new_run_folder(spark, "rejected_rows")
    write_table(cleaning.rejected_rows(tables.table(spark, folder, "raw_events")), f"{out}/quarantine")
    return read_table(spark, f"{out}/quarantine")


def write_silver(spark: SparkSession, folder: str, path: str) -> None:
    """Write the silver rows of the folder's raw lines by date."""
    rows = cleaning.clean_events_by_date(tables.table(spark, folder, "raw_events"))
    write_table(rows, path, ["event_date"], cluster="as_is", sort_by=SORTED["silver"])


GOLD = ("dim_users", "dim_categories", "dim_products_scd2", "fact_events")


def gold_tables(spark: SparkSession, folder: str, root: str, names: Sequence[str] = GOLD) -> dict[str, str]:
    """Write these gold tables as built from the folder's raw lines; returns their paths.

    Silver is materialised once and every gold table is built from that copy.
    Facts need the product versions, so ``names`` must hold those too.
    """
    write_silver(spark, folder, f"{root}/silver")
    silver = read_table(spark, f"{root}/silver", if_empty=COLUMNS["silver"])
    paths = {name: f"{root}/{name}" for name in GOLD if name in names}
    if "dim_users" in paths:
        write_table(dimensions.first_seen(silver), paths["dim_users"])
    if "dim_categories" in paths:
        write_table(dimensions.category_dimension(silver), paths["dim_categories"])
    if "dim_products_scd2" in paths:
        write_table(history.scd2(silver), paths["dim_products_scd2"])
    if "fact_events" in paths:
        versions = read_table(spark, paths["dim_products_scd2"])
        write_table(fact_rows(silver, versions), paths["fact_events"], ["event_date"], cluster="as_is", sort_by=SORTED["fact_events"])
    return paths


def read_gold(spark: SparkSession, paths: Mapping[str, str], name: str) -> DataFrame:
    """One of the ``gold_tables``, which may be empty."""
    return read_table(spark, paths[name], if_empty=COLUMNS.get(name))


def publish_gold(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the four gold tables as catalog tables of ``database``; their row counts.

    Tables that it already holds are replaced. Without a name, the database is a
    fresh one. ``fmt`` and ``options`` go to Spark's writer.
    """
    root = new_run_folder(use_utc(spark), "publish_gold")
    paths = gold_tables(spark, folder, root)
    database = database or "gold_" + root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/catalog'")
    return publish_tables(spark, paths, database, fmt, {"fact_events": ["event_date"]}, options, COLUMNS)


def fact_date_range_scan(spark: SparkSession, folder: str, from_date: str = "2024-02-01", to_date: str = "2024-02-07") -> DataFrame:
    """Facts of an inclusive date range; the date filter prunes the fact table's partitions."""
    wh = _built(spark, folder, "fact_date_range_scan", "bronze", "silver", "dim_products_scd2", "fact_events")
    return date_range(wh.read("fact_events"), from_date, to_date)


def date_range(facts: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Rows with ``from_date <= event_date <= to_date`` (a partition filter on a partitioned table)."""
    d = F.col("event_date")
    return facts.where((d >= F.lit(from_date).cast("date")) & (d <= F.lit(to_date).cast("date")))


# What clean_silver returns over the raw lines.
CLEAN_SILVER_SQL = SILVER_SQL

# What the bronze landing returns: every line as it came, stamped with the load date.
INGEST_BRONZE_SQL = f"SELECT *, DATE '{LOAD_DATE}' AS ingestion_date FROM raw_events"

# Raw lines whose typed time, user or product is NULL, with the failing columns.
REJECTED_ROWS_SQL = f"""
SELECT {RAW_NINE}, reason FROM (
  SELECT *, concat_ws(',', CASE WHEN ({TYPED_SQL['event_time']}) IS NULL THEN 'event_time' END,
                           CASE WHEN ({TYPED_SQL['user_id']}) IS NULL THEN 'user_id' END,
                           CASE WHEN ({TYPED_SQL['product_id']}) IS NULL THEN 'product_id' END) AS reason
  FROM raw_events) r
WHERE reason <> ''
"""
