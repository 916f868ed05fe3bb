
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from eventmart.operators import quality
from eventmart.plans import tables
from eventmart.plans.build_jobs import publish_gold
from eventmart.plans.warehouse import STAGES, Warehouse, resume_warehouse
from eventmart.session import new_run_folder
from eventmart.sources.files import write_table
from tests.conftest import data_dir
from tests.plans import plan_text


@pytest.fixture(scope="module")
def raw(spark, sf01):
    return tables.table(spark, sf01, "raw_events")


@pytest.fixture(scope="module")
def built(spark, raw):
    wh = Warehouse(spark, new_run_folder(spark, "wh-test"), "2024-04-01")
    result = {r.table_name: (r.row_count, r.gate_passed) for r in wh.build(raw, STAGES, stop_on_failure=False).collect()}
    return wh, result


def test_all_stages_evaluated_and_category_gate_fails(built):
    wh, result = built
    assert result["bronze"] == (30633, True)
    assert result["silver"] == (29834, True)
    assert result["dim_categories"][1] is False
    assert result["fact_events"] == (29834, True)
    with pytest.raises(Exception):
        wh.read("dim_categories").count()


def test_reports_saved_with_overall_verdict(built):
    wh, _ = built
    rep = {(r.stage, r.check_name, r.subject): r for r in wh.reports().collect()}
    assert rep[("dim_categories", "overall", "*")].passed is False
    assert rep[("silver", "overall", "*")].passed is True
    assert rep[("fact_events", "coverage", "product_sk")].passed is True


def test_audit_records_failure(built):
    wh, _ = built
    audit = {r.job_name: r for r in wh.audit().collect()}
    assert audit["dim_categories"].status == "failed" and audit["dim_categories"].error_message
    assert audit["silver"].status == "success" and audit["silver"].rows_processed == 29834
    assert all(r.start_time <= r.end_time for r in audit.values())


def test_fact_table_is_date_partitioned_and_pruned(built):
    wh, _ = built
    facts = wh.read("fact_events")
    scan = facts.where(F.col("event_date") == F.lit("2024-02-01").cast("date"))
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(scan)
    assert scan.count() == facts.where("event_date = '2024-02-01'").count() > 0


def test_failed_gate_keeps_old_table(spark, raw):
    wh = Warehouse(spark, new_run_folder(spark, "wh-gate"), "2024-04-01")
    wh.build(raw, ["bronze", "silver", "dim_users"])
    before = wh.read("dim_users").count()
    bad = raw.limit(0)
    wh2 = Warehouse(spark, wh.layout.root, "2024-04-02")
    with pytest.raises(quality.GateFailure):
        wh2.run_stage("bronze", bad)
    assert wh.read("dim_users").count() == before
    assert spark.read.json(wh.layout.report("bronze")).where("check_name = 'overall'").first().passed is False


def test_stop_and_resume_equals_uninterrupted(spark, raw, sf01):
    root = new_run_folder(spark, "wh-resume")
    Warehouse(spark, root, "2024-04-01").build(raw, ["bronze", "silver"])
    resumed = {r.table_name: (r.row_count, r.gate_passed) for r in resume_warehouse(spark, f"{sf01}/raw_events.parquet", root, "2024-04-01").collect()}
    again = {r.table_name: (r.row_count, r.gate_passed) for r in resume_warehouse(spark, f"{sf01}/raw_events.parquet", root, "2024-04-01").collect()}
    assert resumed == again
    assert list(resumed) == ["bronze", "silver", "dim_users", "dim_categories"]
    wh = Warehouse(spark, root, "2024-04-01")
    assert wh.read("silver").count() == 29834
    assert wh.read("bronze").count() == 30633


def test_resume_redoes_a_stage_that_was_killed_in_its_second_run(spark, raw, sf01):
    root = new_run_folder(spark, "wh-killed")
    wh = Warehouse(spark, root, "2024-04-01")
    wh.build(raw, ["bronze", "silver", "dim_users"])
    # A second run of the same load date dies while it replaces silver.
    wh.mark_start("silver", dt.datetime.now(dt.timezone.utc))
    part = spark.createDataFrame(wh.read("silver").limit(1000).collect(), wh.read("silver").schema)
    write_table(part, wh.layout.table("silver"), ["event_date"])
    out = {r.table_name: r.row_count for r in resume_warehouse(spark, f"{sf01}/raw_events.parquet", root, "2024-04-01").collect()}
    assert out["silver"] == wh.read("silver").count() == 29834


def test_resume_skips_ingestion_when_raw_is_gone(spark, raw):
    root = new_run_folder(spark, "wh-gone")
    Warehouse(spark, root, "2024-04-01").build(raw, ["bronze"])
    out = {r.table_name: r.row_count for r in resume_warehouse(spark, f"{root}/no-such-input", root, "2024-04-01").collect()}
    assert out["bronze"] == 30633 and out["silver"] == 29834


def test_publishing_twice_to_one_database_replaces_its_tables(spark):
    folder = data_dir("sf0.001")
    database = "shop_" + uuid.uuid4().hex[:8]
    first = publish_gold(spark, folder, database, "orc", {"compression": "zlib"}).collect()
    assert publish_gold(spark, folder, database, "orc", {"compression": "zlib"}).collect() == first
    counts = {r.table_name: r.row_count for r in first}
    assert len(counts) == 4 and {t.name for t in spark.catalog.listTables(database)} == set(counts)
    facts = spark.table(f"{database}.fact_events")
    assert facts.count() == counts["fact_events"] > 0 and "event_date" in facts.columns
