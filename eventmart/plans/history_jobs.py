"""Product-history jobs: versions from events, repairs and snapshots of a published history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.keys import surrogate_key
from eventmart.functions.parsing import parse_instant
from eventmart.operators import history, quality, temporal
from eventmart.plans import incremental, tables
from eventmart.plans.warehouse import table_checks
from eventmart.session import new_run_folder, use_utc
from eventmart.plans.sql_parts import FLAGGED_SQL, SILVER_SQL


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return history.observations(tables.silver(spark, folder))


def change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the instants where price, category or brand change, with the new values."""
    cp = history.change_points(_observations(spark, folder))
    return cp.select("product_id", "first_seen", "price", "category_id", "brand")


def version_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every product observation numbered by its run of unchanged attributes."""
    vn = history.version_numbers(_observations(spark, folder))
    return vn.select("product_id", "event_time", "price", "category_id", "brand", "version_no")


def collapse_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product version: attributes, first and last instant, observation count."""
    vn = history.version_numbers(_observations(spark, folder))
    cv = history.collapse_versions(vn)
    return cv.select("product_id", "version_no", "price", "category_id", "brand", "valid_from", "last_seen", "observations")


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """The version of each product in force now, and its number of versions."""
    return history.current_versions(tables.versions(spark, folder))


def rebuild_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The published history with ends and current flags recomputed from the next start."""
    return history.rebuild_intervals(tables.table(spark, folder, "product_history"))


def surrogate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed version keys of the published history, flagged where the stored key differs."""
    rows = tables.table(spark, folder, "product_history").select("product_sk", "product_id", "valid_from").distinct()
    return rows.withColumn("computed_sk", surrogate_key("product_id", "valid_from")).withColumn(
        "matches", F.col("computed_sk") == F.col("product_sk")
    )


def history_as_of(spark: SparkSession, folder: str, instant: str = "2023-10-01 00:00:00") -> DataFrame:
    """The published history as it stood at ``instant`` (UTC)."""
    return history.as_of(tables.table(spark, folder, "product_history"), instant)


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change of the built history, with old and new price and relative change."""
    return history.price_changes(tables.versions(spark, folder))


def scd2_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The published history extended with the versions the new silver events open or close.

    The merged history replaces the table only after its primary-key gate and
    the per-product invariants (one open version, no overlaps) pass on the
    staged copy.
    """
    root = new_run_folder(use_utc(spark), "scd2_incremental_merge")
    merged = history.merge_history(tables.table(spark, folder, "product_history"), tables.silver(spark, folder))

    def gates(t: DataFrame):
        bad = quality.history_invariants(t).where(~F.col("passed")).count()
        return [*table_checks(t, key="product_sk"), ("invariants", "product_id", bad, bad == 0)]

    out, _ = incremental.gated_replace(spark, merged, f"{root}/dim_products_scd2", f"{root}/_quality/dim_products_scd2", gates)
    return out


def _days(spark: SparkSession, folder: str) -> list[int]:
    """Days of the folder's events, read off the raw times alone."""
    return temporal.event_days(tables.table(spark, folder, "raw_events").select(parse_instant("event_time").alias("event_time")))


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver event with each published version in force at its time (or NULLs)."""
    events = tables.silver(spark, folder).select(
        "user_id", "product_id", "event_time", "event_type", "price", "user_session"
    )
    versions = tables.table(spark, folder, "product_history").distinct()
    return temporal.point_in_time_join(
        events, versions, columns=("product_sk", "price AS version_price", "valid_from"), days=_days(spark, folder)
    ).select(
        "user_id", "product_id", "event_time", "event_type", "price", "user_session",
        "product_sk", "version_price", "valid_from",
    )


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Silver events without a published version, and those with two or more."""
    versions = tables.table(spark, folder, "product_history")
    return temporal.join_coverage(tables.silver(spark, folder), versions, days=_days(spark, folder))


CHANGE_POINTS_SQL = f"""
SELECT product_id, event_time AS first_seen, price, category_id, brand
FROM ({FLAGGED_SQL}) f WHERE chg = 1
"""

VERSION_NUMBERS_SQL = f"""
SELECT product_id, event_time, price, category_id, brand,
       sum(chg) OVER (PARTITION BY product_id ORDER BY event_time) AS version_no
FROM ({FLAGGED_SQL}) f
"""

COLLAPSE_VERSIONS_SQL = f"""
SELECT product_id, version_no, arg_min(price, event_time) AS price, arg_min(category_id, event_time) AS category_id,
       arg_min(brand, event_time) AS brand, min(event_time) AS valid_from, max(event_time) AS last_seen,
       count(DISTINCT event_time) AS observations
FROM ({VERSION_NUMBERS_SQL}) v GROUP BY product_id, version_no
"""

REBUILD_INTERVALS_SQL = """
WITH h AS (SELECT DISTINCT * FROM product_history),
s AS (SELECT DISTINCT product_id, valid_from FROM h),
n AS (SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS nxt FROM s)
SELECT h.product_sk, h.product_id, h.category_id, h.brand, h.price, h.valid_from,
       timezone('UTC', n.nxt) AS valid_to, n.nxt IS NULL AS is_current
FROM h JOIN n USING (product_id, valid_from)
"""

HISTORY_AS_OF_SQL = """
SELECT DISTINCT product_id, product_sk, category_id, brand, price, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', valid_to) AS valid_to
FROM product_history
WHERE valid_from <= TIMESTAMPTZ '2023-10-01 00:00:00+00:00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2023-10-01 00:00:00+00:00' < valid_to)
"""

POINT_IN_TIME_JOIN_SQL = f"""
WITH s AS ({SILVER_SQL}), h AS (SELECT DISTINCT product_sk, product_id, price, timezone('UTC', valid_from) AS vf,
                                         timezone('UTC', valid_to) AS vt FROM product_history)
SELECT s.user_id, s.product_id, s.event_time, s.event_type, s.price, s.user_session,
       h.product_sk, h.price AS version_price, h.vf AS valid_from
FROM s LEFT JOIN h ON s.product_id = h.product_id AND h.vf <= s.event_time AND (h.vt IS NULL OR s.event_time < h.vt)
"""

JOIN_COVERAGE_SQL = f"""
WITH s AS ({SILVER_SQL}), h AS (SELECT DISTINCT * FROM product_history),
m AS (SELECT s.*, count(h.product_sk) AS k FROM s LEFT JOIN h
        ON s.product_id = h.product_id AND timezone('UTC', h.valid_from) <= s.event_time
       AND (h.valid_to IS NULL OR s.event_time < timezone('UTC', h.valid_to))
      GROUP BY ALL)
SELECT count(*) AS total_events, count(*) FILTER (WHERE k = 0) AS unmatched_events,
       count(*) FILTER (WHERE k >= 2) AS multi_matched_events,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE k = 0)) / count(*) ELSE 0 END AS unmatched_share
FROM m
"""

# Product versions without their key: start, end and attributes.
VERSIONS_SQL = f"""
SELECT product_id, first_seen AS valid_from,
       lead(first_seen) OVER (PARTITION BY product_id ORDER BY first_seen) AS valid_to,
       price, category_id, brand
FROM ({CHANGE_POINTS_SQL}) cp
"""

PRICE_CHANGE_LOG_SQL = f"""
WITH v AS ({VERSIONS_SQL}),
p AS (SELECT product_id, valid_from, price,
             lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price,
             row_number() OVER (PARTITION BY product_id ORDER BY valid_from) AS n
      FROM v)
SELECT product_id, valid_from AS changed_at, old_price, price AS new_price,
       CASE WHEN old_price IS NOT NULL AND price IS NOT NULL AND old_price <> 0
            THEN 100 * (price - old_price) / old_price END AS change_pct
FROM p WHERE n > 1 AND old_price IS DISTINCT FROM price
"""
