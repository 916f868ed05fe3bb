"""Deliveries that hold no usable line, and single lines with extreme prices."""

import datetime as dt

import pytest

from eventmart.operators.quality import GateFailure
from eventmart.plans import build_jobs, check_jobs, report_jobs
from eventmart.session import new_run_folder
from eventmart.streaming import jobs as stream_jobs

LINE = "event_time string, event_type string, product_id string, category_id string, category_code string, brand string, price string, user_id string, user_session string"


def delivery(spark, raw, late=()):
    """A folder with these lines; late ones all arrive on one day."""
    folder = new_run_folder(spark, "delivery")
    spark.createDataFrame(raw, LINE).write.parquet(f"{folder}/raw_events.parquet")
    late = [(*line, dt.datetime(2024, 2, 1)) for line in late]
    spark.createDataFrame(late, LINE + ", arrived_at timestamp").write.parquet(f"{folder}/late_events.parquet")
    return folder


@pytest.fixture(scope="module")
def unusable(spark):
    """Every line lacks a readable time."""
    lines = [("not a time", "view", "1", "2", "a.b", "x", "1.00", "3", "s")] * 3
    return delivery(spark, lines, lines)


def test_every_stage_is_reported_without_a_usable_line(spark, unusable):
    report = {(r.stage, r.check_name, r.subject): (r.observed, r.passed) for r in build_jobs.quality_report(spark, unusable).collect()}
    assert {stage for stage, _, _ in report} == {"bronze", "silver", "dim_users", "dim_categories", "dim_products_scd2", "fact_events"}
    assert report["bronze", "row_count", "*"] == (3, True)
    assert report["silver", "row_count", "*"] == report["fact_events", "row_count", "*"] == (0, False)
    assert report["silver", "not_null", "user_id"] == report["dim_users", "primary_key", "user_id"] == (0, True)


def test_a_failed_gate_is_named(spark, unusable):
    with pytest.raises(GateFailure, match=r"silver: row_count on \* \(observed 0\)"):
        build_jobs.clean_silver(spark, unusable)


def test_jobs_without_gates_give_empty_tables(spark, unusable):
    assert report_jobs.flat_events(spark, unusable).count() == 0
    assert {r.table_name: r.row_count for r in build_jobs.publish_gold(spark, unusable).collect()} == dict.fromkeys(build_jobs.GOLD, 0)
    assert [(r.checked, r.orphans) for r in check_jobs.check_foreign_keys(spark, unusable).collect()] == [(0, 0)] * 3
    assert stream_jobs.stream_silver_dedup(spark, unusable).count() == 0
    assert stream_jobs.stream_first_seen_users(spark, unusable).count() == 0


def test_extreme_and_fine_prices(spark):
    """A price of twenty digits counts, one of thirty is left out, and only totals are rounded."""
    prices = {"a": ["0.12345", "0.12345"], "b": ["99999999999999999999"[:20], "1"], "c": ["9" * 30, "2.5"]}
    lines = [(f"2024-01-05 10:0{i}:00 UTC", "purchase", str(i + 1), "7", "x.y", session, price, "3", session) for session, both in prices.items() for i, price in enumerate(both)]
    folder = delivery(spark, lines, lines[:1])
    value = {r.user_session: r.purchase_value for r in report_jobs.session_summary(spark, folder).collect()}
    assert value["a"] == pytest.approx(0.2469, abs=1e-12)
    assert value["c"] == 2.5
    for job in (report_jobs.revenue_by_category_brand_asof, report_jobs.restated_days, report_jobs.version_sales, report_jobs.user_activity_segments):
        assert job(spark, folder).count() > 0
