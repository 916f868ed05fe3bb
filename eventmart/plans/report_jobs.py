"""Analytics reports over the silver and gold tables built from a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.functions.keys import digest_key, utc_text
from eventmart.operators import analytics, cleaning, dimensions
from eventmart.plans import incremental, tables
from eventmart.plans.warehouse import COLUMNS, SORTED, table_checks
from eventmart.plans.build_jobs import gold_tables, read_gold
from eventmart.plans.history_jobs import VERSIONS_SQL
from eventmart.plans.sql_parts import RAW_NINE, SILVER_ALL_SQL, SILVER_SQL, TYPED_SQL, silver_sql
from eventmart.session import new_run_folder, use_utc
from eventmart.sources.files import read_table, write_table


def daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: views, carts, purchases, their distinct users and buyers / viewers."""
    return analytics.daily_funnel(tables.silver(spark, folder))


def conversion_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category id: views, carts, purchases, products and purchases / views."""
    return analytics.conversion_by_category(tables.silver(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: exact distinct users and sessions, and events."""
    return analytics.daily_active_users(tables.silver(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: sketched distinct users and sessions, and exact events."""
    return analytics.approx_daily_active_users(tables.silver(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per browsing session: span, events, products, purchases and their value."""
    return analytics.session_summary(tables.silver(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: carting sessions, those that bought nothing and the abandonment rate."""
    return analytics.cart_abandonment(tables.silver(spark, folder))


def top_products_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most purchased products of each day."""
    return analytics.top_products_daily(tables.silver(spark, folder), 10)


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts by first event and their active users in each later week."""
    s = tables.silver(spark, folder)
    return analytics.cohort_retention(dimensions.first_seen(s), s)


def category_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Category ids that silver shows with more than one code."""
    return analytics.category_code_conflicts(tables.silver(spark, folder))


def event_id(spark: SparkSession, folder: str) -> DataFrame:
    """The content-derived id of every silver event."""
    return analytics.event_ids(tables.silver(spark, folder))


def event_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids that several facts share."""
    event_id = digest_key("user_id", "product_id", utc_text("event_time"))
    return analytics.event_id_collisions(tables.silver(spark, folder).withColumn("event_id", event_id))


def _gold(spark: SparkSession, folder: str, name: str, *more: str):
    """Product versions, facts and ``more`` gold tables, and their paths."""
    paths = gold_tables(spark, folder, new_run_folder(spark, name), ["dim_products_scd2", "fact_events", *more])
    return {n: read_gold(spark, paths, n) for n in paths}, paths


def silver_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date: silver rows against fact rows, and facts without a version."""
    g, paths = _gold(spark, folder, "silver_fact_reconciliation")
    silver = read_table(spark, paths["fact_events"].rsplit("/", 1)[0] + "/silver", if_empty=COLUMNS["silver"])
    return analytics.silver_fact_reconciliation(silver, g["fact_events"])


def version_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Views, purchases and revenue while each product version was in force."""
    g, _ = _gold(spark, folder, "version_sales")
    return analytics.version_sales(g["dim_products_scd2"], g["fact_events"])


def revenue_by_category_brand_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase revenue by top-level category and brand of the version in force at each purchase."""
    g, _ = _gold(spark, folder, "revenue_by_category_brand_asof", "dim_categories")
    return analytics.revenue_by_category_brand(g["fact_events"], g["dim_products_scd2"], g["dim_categories"])


def flat_events(spark: SparkSession, folder: str) -> DataFrame:
    """One wide table for dashboards, written by date: facts with their version, category and user."""
    g, paths = _gold(spark, folder, "flat_events", "dim_categories", "dim_users")
    flat = analytics.flat_events(g["fact_events"], g["dim_products_scd2"], g["dim_categories"], g["dim_users"])
    path = paths["fact_events"].rsplit("/", 1)[0] + "/flat_events"
    write_table(flat, path, ["event_date"], cluster="as_is", sort_by=SORTED["fact_events"])
    return read_table(spark, path, flat.schema).select(*flat.columns)


def restated_days(spark: SparkSession, folder: str) -> DataFrame:
    """How the late delivery changes each day's figures, and when each day settled."""
    return analytics.restated_days(tables.table(spark, folder, "raw_events"), tables.table(spark, folder, "late_events"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that sell together, and how much more often than chance."""
    path = f"{new_run_folder(spark, 'bought_together')}/items"
    write_table(analytics.basket_items(tables.silver(spark, folder)), path)
    return analytics.bought_together(read_table(spark, path))


def history_category_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Categories the published history uses that the published category dimension lacks."""
    return analytics.history_category_orphans(
        tables.table(spark, folder, "product_history"), tables.table(spark, folder, "category_tree")
    )


def user_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Published users whose first-event date is not the UTC date of their first instant."""
    return analytics.user_date_mismatch(tables.table(spark, folder, "user_first_seen"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late lines by arrival day and lateness band."""
    late = cleaning.cast_columns(tables.table(spark, folder, "late_events"), {"event_time": "instant"})
    return analytics.late_arrival_report(late)


def late_replay_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: late lines, replays of delivered lines and new lines."""
    return analytics.replay_counts(
        tables.table(spark, folder, "late_events"), tables.table(spark, folder, "raw_events"),
        list(RAW_NINE.split(", ")),
    )


def merge_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """The published user dimension upserted with the new silver events, replaced after its key gate."""
    root = new_run_folder(use_utc(spark), "merge_dim_users")
    merged = dimensions.merge_first_seen(tables.table(spark, folder, "user_first_seen"), tables.silver(spark, folder))
    out, _ = incremental.gated_replace(
        spark, merged, f"{root}/dim_users", f"{root}/_quality/dim_users", lambda t: table_checks(t, key="user_id")
    )
    return out


def merge_dim_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The published category dimension upserted with the new silver pairs; its key gate is reported."""
    root = new_run_folder(use_utc(spark), "merge_dim_categories")
    merged = dimensions.merge_categories(tables.table(spark, folder, "category_tree"), tables.categories(spark, folder))
    out, _ = incremental.gated_replace(
        spark, merged, f"{root}/dim_categories", f"{root}/_quality/dim_categories",
        lambda t: table_checks(t, key="category_id"), enforce=False,
    )
    return out


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, sessions that viewed, carted and bought it in this order within half an hour."""
    return analytics.ordered_funnel(tables.silver(spark, folder))


def user_dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Published users whose first event moves earlier or whose date is wrong."""
    published = tables.table(spark, folder, "user_first_seen")
    merged = dimensions.merge_first_seen(published, tables.silver(spark, folder))
    return analytics.user_dimension_drift(published, merged)


def user_activity_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: first and last event, recency in days, events, active days, sessions, purchases, value."""
    return analytics.user_activity(tables.silver(spark, folder))


_S = f"({SILVER_SQL})"

DAILY_FUNNEL_SQL = f"""
SELECT event_date,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE event_type = 'view') > 0
            THEN (count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')) / (count(DISTINCT user_id) FILTER (WHERE event_type = 'view')) END AS conversion
FROM {_S} s GROUP BY event_date
"""

CONVERSION_BY_CATEGORY_SQL = f"""
SELECT category_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
            THEN (count(*) FILTER (WHERE event_type = 'purchase')) / (count(*) FILTER (WHERE event_type = 'view')) END AS conversion
FROM {_S} s GROUP BY category_id
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT event_date, count(DISTINCT user_id) AS active_users, count(DISTINCT user_session) AS sessions, count(*) AS events
FROM {_S} s GROUP BY event_date
"""

SESSION_SUMMARY_SQL = f"""
SELECT user_session, user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds,
       count(*) AS events, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(CAST(sum(CAST(price AS DECIMAL(28, 8))) FILTER (WHERE event_type = 'purchase') AS DOUBLE), 0) AS purchase_value
FROM {_S} s WHERE user_session IS NOT NULL GROUP BY user_session, user_id
"""

CART_ABANDONMENT_SQL = f"""
WITH ss AS (
  SELECT user_session, user_id, CAST(min(event_time) AS DATE) AS d,
         bool_or(event_type = 'cart') AS c, bool_or(event_type = 'purchase') AS p
  FROM {_S} s WHERE user_session IS NOT NULL GROUP BY user_session, user_id)
SELECT d AS session_date, count(*) AS carting_sessions, count(*) FILTER (WHERE NOT coalesce(p, false)) AS abandoned,
       (count(*) FILTER (WHERE NOT coalesce(p, false))) / count(*) AS abandonment_rate
FROM ss WHERE c GROUP BY d
"""

TOP_PRODUCTS_DAILY_SQL = f"""
WITH c AS (SELECT event_date, product_id, count(*) AS purchases FROM {_S} s WHERE event_type = 'purchase' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY purchases DESC, product_id) AS rank FROM c)
SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, purchases FROM r WHERE rank <= 10
"""

USER_COHORT_RETENTION_SQL = f"""
WITH s AS {_S},
u AS (SELECT user_id, CAST(date_trunc('week', CAST(min(event_time) AS DATE)) AS DATE) AS cohort_week FROM s GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY cohort_week),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS wk FROM s),
o AS (SELECT u.cohort_week, CAST((a.wk - u.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
      FROM a JOIN u USING (user_id) GROUP BY ALL)
SELECT o.cohort_week, o.week_offset, o.active_users, sz.cohort_size, o.active_users / sz.cohort_size AS retention
FROM o JOIN sz USING (cohort_week) WHERE o.week_offset >= 0
"""

CATEGORY_CODE_CONFLICTS_SQL = f"""
SELECT category_id, count(DISTINCT category_code) AS n_codes, list_sort(list(DISTINCT category_code)) AS codes,
       count(*) AS events
FROM {_S} s WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(DISTINCT category_code) >= 2
"""

EVENT_ID_SQL = f"""
SELECT user_id, product_id, event_time, event_type,
       sha256(CAST(user_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) || '|' || strftime(event_time, '%Y-%m-%d %H:%M:%S')) AS event_id
FROM {_S} s
"""

EVENT_ID_COLLISIONS_SQL = f"""
WITH e AS (SELECT event_type, user_session,
                  sha256(CAST(user_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) || '|' || strftime(event_time, '%Y-%m-%d %H:%M:%S')) AS event_id
           FROM {_S} s)
SELECT event_id, count(*) AS n_rows, list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)) AS event_types,
       count(DISTINCT user_session) AS sessions
FROM e GROUP BY event_id HAVING count(*) >= 2
"""

HISTORY_CATEGORY_ORPHANS_SQL = """
SELECT category_id, count(*) AS history_rows, count(DISTINCT product_id) AS products
FROM product_history WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category_tree)
GROUP BY category_id
"""

USER_DATE_MISMATCH_SQL = """
SELECT user_id, first_event_date, timezone('UTC', first_event_ts) AS first_event_ts,
       CAST(timezone('UTC', first_event_ts) AS DATE) AS utc_date,
       CAST(first_event_date - CAST(timezone('UTC', first_event_ts) AS DATE) AS INTEGER) AS day_shift
FROM user_first_seen
WHERE first_event_ts IS NOT NULL AND first_event_date <> CAST(timezone('UTC', first_event_ts) AS DATE)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS (SELECT ({TYPED_SQL['event_time']}) AS et, timezone('UTC', arrived_at) AS arr FROM late_events),
b AS (SELECT CAST(arr AS DATE) AS arrival_date, et,
             (epoch_us(arr) - epoch_us(et)) AS us FROM l)
SELECT arrival_date,
       CASE WHEN et IS NULL THEN 'unreadable_time' WHEN us < 0 THEN 'early' WHEN us < 3600000000 THEN 'under_1h'
            WHEN us < 86400000000 THEN '1h_to_1d' WHEN us < 604800000000 THEN '1d_to_7d' ELSE 'over_7d' END AS band,
       count(*) AS lines, max(us / 3600000000.0) AS max_lateness_hours
FROM b GROUP BY ALL
"""

LATE_REPLAY_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT {RAW_NINE} FROM raw_events),
l AS (SELECT l.*, EXISTS (SELECT 1 FROM r WHERE {' AND '.join(f'r.{c} IS NOT DISTINCT FROM l.{c}' for c in RAW_NINE.split(', '))}) AS seen
      FROM late_events l)
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, count(*) AS lines,
       count(*) FILTER (WHERE seen) AS replays, count(*) FILTER (WHERE NOT seen) AS new_lines
FROM l GROUP BY ALL
"""

MERGE_DIM_USERS_SQL = f"""
WITH x AS (
  SELECT user_id, timezone('UTC', first_event_ts) AS ts, first_event_date AS d FROM user_first_seen
  UNION ALL SELECT user_id, event_time, NULL FROM {_S} s)
SELECT user_id, coalesce(CAST(min(ts) AS DATE), min(d)) AS first_event_date, min(ts) AS first_event_ts
FROM x GROUP BY user_id
"""

BUILD_DIM_USERS_SQL = f"""
SELECT user_id, CAST(min(event_time) AS DATE) AS first_event_date, min(event_time) AS first_event_ts
FROM {_S} s GROUP BY user_id
"""

BUILD_DIM_CATEGORIES_SQL = f"""
SELECT DISTINCT category_id, category_code,
       coalesce(string_split(category_code, '.')[1], 'unknown') AS category_l1,
       coalesce(string_split(category_code, '.')[2], 'unknown') AS category_l2
FROM {_S} s
"""

MERGE_DIM_CATEGORIES_SQL = f"""
WITH pub AS (SELECT DISTINCT category_id, category_code, category_l1, category_l2, 'published' AS origin FROM category_tree),
new AS ({BUILD_DIM_CATEGORIES_SQL})
SELECT * FROM pub
UNION ALL
SELECT n.*, 'new' FROM new n
WHERE NOT EXISTS (SELECT 1 FROM pub p WHERE p.category_id IS NOT DISTINCT FROM n.category_id
                                         AND p.category_code IS NOT DISTINCT FROM n.category_code)
"""

USER_ACTIVITY_SEGMENTS_SQL = f"""
WITH s AS {_S}
SELECT user_id, min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(floor((epoch((SELECT max(event_time) FROM s)) - epoch(max(event_time))) / 86400) AS BIGINT) AS recency_days,
       count(*) AS events, count(DISTINCT event_date) AS active_days, count(DISTINCT user_session) AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(CAST(sum(CAST(price AS DECIMAL(28, 8))) FILTER (WHERE event_type = 'purchase') AS DOUBLE), 0) AS purchase_value
FROM s GROUP BY user_id
"""

REVENUE_BY_CATEGORY_BRAND_ASOF_SQL = f"""
WITH s AS {_S}, v AS ({VERSIONS_SQL}),
f AS (SELECT v.price AS vprice, v.category_id AS vcat, v.brand AS vbrand
      FROM s JOIN v ON s.product_id = v.product_id AND v.valid_from <= s.event_time
                   AND (v.valid_to IS NULL OR s.event_time < v.valid_to)
      WHERE s.event_type = 'purchase'),
c AS (SELECT category_id, min(category_code) FILTER (WHERE category_code <> 'unknown') AS code
      FROM (SELECT DISTINCT category_id, category_code FROM s) d WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT coalesce(string_split(c.code, '.')[1], 'unknown') AS category_l1, f.vbrand AS brand, count(*) AS purchases,
       coalesce(CAST(round(sum(CAST(f.vprice AS DECIMAL(28, 8))), 2) AS DOUBLE), 0) AS revenue
FROM f LEFT JOIN c ON f.vcat = c.category_id
GROUP BY ALL
"""

FLAT_EVENTS_SQL = f"""
WITH s AS {_S}, v AS ({VERSIONS_SQL}), d AS ({BUILD_DIM_CATEGORIES_SQL}),
c AS (SELECT category_id, arg_min(category_l1, category_code) AS l1, arg_min(category_l2, category_code) AS l2, min(category_code) AS code
      FROM d WHERE category_code <> 'unknown' GROUP BY category_id),
u AS (SELECT user_id, CAST(min(event_time) AS DATE) AS first_event_date FROM s GROUP BY user_id)
SELECT sha256(CAST(s.user_id AS VARCHAR) || '|' || CAST(s.product_id AS VARCHAR) || '|' || strftime(s.event_time, '%Y-%m-%d %H:%M:%S')) AS event_id,
       s.user_id, s.user_session, s.event_time, s.event_type, s.price AS price_at_event, s.event_date,
       v.product_id, v.brand, v.category_id, v.price AS version_price,
       coalesce(c.code, 'unknown') AS category_code, coalesce(c.l1, 'unknown') AS category_l1,
       coalesce(c.l2, 'unknown') AS category_l2, u.first_event_date
FROM s LEFT JOIN v ON s.product_id = v.product_id AND v.valid_from <= s.event_time AND (v.valid_to IS NULL OR s.event_time < v.valid_to)
LEFT JOIN c ON v.category_id = c.category_id
LEFT JOIN u ON s.user_id = u.user_id
"""

_FIGURES = """SELECT event_date, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(CAST(sum(CAST(price AS DECIMAL(28, 8))) FILTER (WHERE event_type = 'purchase') AS DOUBLE), 0) AS revenue"""

_SAME_ROW = " AND ".join(f"b.{c} IS NOT DISTINCT FROM n.{c}" for c in [*RAW_NINE.split(", "), "event_date"])

RESTATED_DAYS_SQL = f"""
WITH b AS {_S}, a AS ({SILVER_ALL_SQL}),
arrivals AS (SELECT * EXCLUDE (arrived_at), min(timezone('UTC', arrived_at)) AS arrived
             FROM ({silver_sql("late_events", "arrived_at")}) l GROUP BY ALL),
settled AS (SELECT event_date, CAST(max(arrived) AS DATE) AS settled_on
            FROM arrivals n WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_SAME_ROW}) GROUP BY event_date),
before AS ({_FIGURES} FROM b GROUP BY event_date), after AS ({_FIGURES} FROM a GROUP BY event_date)
SELECT event_date, coalesce(before.events, 0) AS events_before, after.events AS events_after,
       coalesce(before.purchases, 0) AS purchases_before, after.purchases AS purchases_after,
       coalesce(before.revenue, 0) AS revenue_before, after.revenue AS revenue_after, settled_on
FROM after LEFT JOIN before USING (event_date) LEFT JOIN settled USING (event_date)
"""

BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT user_session, user_id, product_id FROM {_S} s WHERE event_type = 'purchase' AND user_session IS NOT NULL),
c AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
      FROM i x JOIN i y ON x.user_session = y.user_session AND x.user_id = y.user_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, baskets, ca.n AS baskets_a, cb.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT user_session, user_id FROM i) b) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b
"""

ORDERED_FUNNEL_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_SQL}) WHERE user_session IS NOT NULL),
j AS (SELECT DISTINCT user_session, user_id, product_id FROM s WHERE event_type = 'view'),
c AS (SELECT DISTINCT v.user_session, v.user_id, v.product_id, v.event_time AS t1, c.event_time AS t2
      FROM s v JOIN s c USING (user_session, user_id, product_id)
      WHERE v.event_type = 'view' AND c.event_type = 'cart' AND c.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 MINUTE),
p AS (SELECT DISTINCT user_session, user_id, product_id
      FROM c JOIN s USING (user_session, user_id, product_id)
      WHERE event_type = 'purchase' AND event_time BETWEEN t2 AND t1 + INTERVAL 30 MINUTE)
SELECT product_id, count(*) AS viewed,
       count(*) FILTER (WHERE (user_session, user_id, product_id) IN (SELECT (user_session, user_id, product_id) FROM c)) AS carted,
       count(*) FILTER (WHERE (user_session, user_id, product_id) IN (SELECT (user_session, user_id, product_id) FROM p)) AS purchased,
       purchased / viewed AS conversion
FROM j GROUP BY product_id
"""
