"""Each job compared, at sf0.01, with the DuckDB statement of what it returns."""

import pytest

from eventmart.plans import check_jobs, history_jobs, report_jobs
from eventmart.plans.sql_parts import SILVER_SQL, silver_sql
from tests.conftest import assert_same


def test_facts_take_version_in_force(spark, sf01, duck):
    from eventmart.plans import tables

    facts = tables.facts(spark, sf01)
    versions = tables.versions(spark, sf01).select("product_sk", "product_id", "valid_from")
    got = facts.join(versions, "product_sk", "left").select(
        "event_id", "user_id", "product_id", "event_time", "event_type", "price_at_event", "user_session", "event_date", "valid_from"
    )
    sql = f"""
    WITH s AS (SELECT *, sha256(CAST(user_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) || '|'
                                || strftime(event_time, '%Y-%m-%d %H:%M:%S')) AS event_id FROM ({SILVER_SQL})),
    v AS ({history_jobs.VERSIONS_SQL})
    SELECT s.event_id, s.user_id, s.product_id, s.event_time, s.event_type, s.price, s.user_session, s.event_date, v.valid_from
    FROM s LEFT JOIN v ON s.product_id = v.product_id AND v.valid_from <= s.event_time
                       AND (v.valid_to IS NULL OR s.event_time < v.valid_to)
    """
    assert_same(got, duck, sql)


def test_approx_users_within_ten_percent(spark, sf01):
    exact = {r.event_date: r for r in report_jobs.daily_active_users(spark, sf01).collect()}
    for r in report_jobs.approx_daily_active_users(spark, sf01).collect():
        e = exact[r.event_date]
        assert abs(r.approx_users - e.active_users) <= 0.1 * e.active_users
        assert abs(r.approx_sessions - e.sessions) <= 0.1 * e.sessions
        assert r.events == e.events


def test_profile_distinct_within_ten_percent(spark, sf01, duck):
    for r in check_jobs.profile_columns(spark, sf01).collect():
        exact = duck.sql(f"SELECT count(DISTINCT {r.column_name}), count(*) FILTER (WHERE {r.column_name} IS NULL) FROM raw_events").fetchall()[0]
        assert abs(r.approx_distinct - exact[0]) <= 0.1 * exact[0]
        assert r.null_count == exact[1]


def test_months_add_up_from_daily_profiles(spark, sf01, duck):
    """Counts are exact, distinct values within a tenth, and quantiles within a percent of the rows."""
    duck.sql(f"CREATE OR REPLACE TEMP TABLE silver AS {SILVER_SQL}")
    rows = check_jobs.profile_by_month(spark, sf01).collect()
    assert len(rows) == 9 * duck.sql("SELECT count(DISTINCT date_trunc('month', event_date)) FROM silver").fetchall()[0][0]
    for r in rows:
        c, month = r.column_name, f"FROM silver WHERE date_trunc('month', event_date) = DATE '{r.month}'"
        n, nulls, distinct = duck.sql(f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) {month}").fetchall()[0]
        assert (r.row_count, r.null_count) == (n, nulls) and abs(r.approx_distinct - distinct) <= 0.1 * distinct
        assert (r.median is None) == (r.p95 is None) == (c != "price")
        for value, share in ((r.median, 0.5), (r.p95, 0.95)) if c == "price" else ():
            below, above = duck.sql(f"SELECT avg((price < {value})::INT), avg((price > {value})::INT) {month} AND price IS NOT NULL").fetchall()[0]
            assert below <= share + 0.01 and above <= 1 - share + 0.01


def test_odd_tables_clean_like_sql(spark):
    import duckdb

    from tests.conftest import data_dir

    odd = data_dir("odd")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW raw_events AS SELECT * FROM '{odd}/raw_events.parquet'")
    from eventmart.plans import tables

    assert_same(tables.silver(spark, odd), con, silver_sql("raw_events"))
