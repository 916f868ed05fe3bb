"""Data-quality jobs over a delivery folder: typing health, gates and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import cleaning, quality
from eventmart.plans import tables
from eventmart.plans.build_jobs import gold_tables, read_gold
from eventmart.plans.sql_parts import RAW_NINE, TYPED_SQL, typed_sql
from eventmart.session import new_run_folder, use_utc
from eventmart.sources.files import read_table, write_table

INPUTS = ("raw_events", "late_events", "product_history", "user_first_seen", "category_tree")


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines with time, price and ids typed; unreadable values NULL, every line kept."""
    return cleaning.cast_columns(tables.table(spark, folder, "raw_events"))


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed raw column: NULL texts, unparseable texts and the line count."""
    return cleaning.cast_failures(tables.table(spark, folder, "raw_events"))


def check_row_count(spark: SparkSession, folder: str, min_rows: int = 1) -> DataFrame:
    """Row-count gate of every input table."""
    return quality.row_counts({n: tables.table(spark, folder, n) for n in INPUTS}, min_rows)


def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names of both deliveries against the nine raw columns."""
    return quality.schema_check(
        spark, {n: tables.table(spark, folder, n) for n in ("raw_events", "late_events")}
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs of the required typed columns, in one scan."""
    typed = cleaning.cast_columns(tables.table(spark, folder, "raw_events"))
    return quality.not_null(typed, cleaning.REQUIRED)


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate whole raw lines, and duplicate keys of the published product history."""
    raw = quality.duplicates(tables.table(spark, folder, "raw_events"), list(quality.RAW_COLUMNS))
    hist = quality.duplicates(tables.table(spark, folder, "product_history"), ["product_sk"])
    return raw.select(F.lit("raw_events").alias("table_name"), "*").unionByName(
        hist.select(F.lit("product_history").alias("table_name"), "*")
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Key uniqueness and completeness of the three published dimensions."""
    out = None
    for name, key in (("product_history", "product_sk"), ("user_first_seen", "user_id"), ("category_tree", "category_id")):
        r = quality.primary_key(tables.table(spark, folder, name), key).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*"
        )
        out = r if out is None else out.unionByName(r)
    return out


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans between the built gold tables: facts to users and versions, versions to categories."""
    paths = gold_tables(spark, folder, new_run_folder(spark, "check_foreign_keys"))
    g = {n: read_gold(spark, paths, n) for n in paths}
    rels = (
        ("fact_user", g["fact_events"], "user_id", g["dim_users"], "user_id"),
        ("fact_product_version", g["fact_events"], "product_sk", g["dim_products_scd2"], "product_sk"),
        ("version_category", g["dim_products_scd2"], "category_id", g["dim_categories"], "category_id"),
    )
    out = None
    for name, child, ck, parent, pk in rels:
        r = quality.foreign_key(child, ck, parent, pk).select(F.lit(name).alias("relation"), "*")
        out = r if out is None else out.unionByName(r)
    return out


def check_dimension_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Per product of the published history: open rows, flag mismatches, empty intervals, overlaps."""
    return quality.history_invariants(tables.table(spark, folder, "product_history"))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every raw column in one scan."""
    return quality.profile(tables.table(spark, folder, "raw_events"))


def renew_profiles(spark: SparkSession, path: str, silver: DataFrame) -> None:
    """Store daily profiles of these silver rows; those of other days stay as they are."""
    write_table(quality.daily_profiles(silver), path, ["event_date"], replace="partitions")


def profile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Silver profiled month by month, put together from stored daily profiles."""
    path = new_run_folder(use_utc(spark), "profile_by_month") + "/daily_profiles"
    renew_profiles(spark, path, tables.silver(spark, folder))
    return quality.merged_profiles(read_table(spark, path), F.trunc("event_date", "month").alias("month"))


def profile_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the raw lines, from a 5% sample above two million rows."""
    return quality.profile_sampled(tables.table(spark, folder, "raw_events"))


CAST_COLUMNS_SQL = typed_sql("raw_events")

CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_text, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({TYPED_SQL[c]}) IS NULL) AS unparseable, count(*) AS total FROM raw_events"
    for c in ("event_time", "product_id", "category_id", "price", "user_id")
)

CHECK_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, 1::BIGINT AS min_rows, count(*) >= 1 AS passed FROM {t}"
    for t in INPUTS
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({typed_sql('raw_events')})"
    for c in ("event_time", "user_id", "product_id")
)

CHECK_DUPLICATES_SQL = f"""
SELECT 'raw_events' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {RAW_NINE} FROM raw_events)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {RAW_NINE} FROM raw_events)) AS duplicates,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT {RAW_NINE} FROM raw_events)) AS passed
FROM raw_events
UNION ALL
SELECT 'product_history', count(*), count(DISTINCT product_sk),
       count(*) - count(DISTINCT product_sk), count(*) = count(DISTINCT product_sk)
FROM product_history
"""

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS total,
       (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS "distinct",
       count(*) FILTER (WHERE {k} IS NULL) AS nulls,
       (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) = count(*) AS is_unique,
       count(*) FILTER (WHERE {k} IS NULL) = 0 AS is_non_null,
       (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) = count(*) AND count(*) FILTER (WHERE {k} IS NULL) = 0 AS passed
FROM {t}"""
    for t, k in (("product_history", "product_sk"), ("user_first_seen", "user_id"), ("category_tree", "category_id"))
)

# Overlaps stated directly as pairs of rows, which is fine for a test oracle.
CHECK_DIMENSION_INVARIANTS_SQL = """
WITH h AS (SELECT DISTINCT * FROM product_history),
live AS (SELECT *, row_number() OVER () AS rid FROM h WHERE NOT (valid_to IS NOT NULL AND valid_to <= valid_from)),
pairs AS (
  SELECT a.product_id, count(*) AS overlaps FROM live a JOIN live b
    ON a.product_id = b.product_id AND a.rid < b.rid
   AND a.valid_from < coalesce(b.valid_to, 'infinity'::TIMESTAMPTZ)
   AND b.valid_from < coalesce(a.valid_to, 'infinity'::TIMESTAMPTZ)
  GROUP BY a.product_id)
SELECT product_id,
       count(*) FILTER (WHERE valid_to IS NULL) AS open_rows,
       count(*) FILTER (WHERE is_current <> (valid_to IS NULL)) AS flag_mismatches,
       count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS empty_intervals,
       coalesce(max(p.overlaps), 0) AS overlaps,
       count(*) FILTER (WHERE valid_to IS NULL) = 1
         AND count(*) FILTER (WHERE is_current <> (valid_to IS NULL)) = 0
         AND count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) = 0
         AND coalesce(max(p.overlaps), 0) = 0 AS passed
FROM h LEFT JOIN pairs p USING (product_id)
GROUP BY product_id
"""
