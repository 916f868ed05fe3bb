"""Incremental jobs end where a full rebuild over every delivery ends."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.operators import cleaning, history
from eventmart.plans import history_jobs, incremental, tables
from eventmart.session import new_run_folder
from eventmart.sources.files import read_table, write_table
from tests import brute
from tests.conftest import data_dir, rows_of
from tests.plans import plan_text


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def both_deliveries(spark, folder):
    raw = tables.table(spark, folder, "raw_events")
    late = tables.table(spark, folder, "late_events").drop("arrived_at")
    return cleaning.clean_events(raw.unionByName(late))


def test_history_log_keeps_only_what_later_lines_can_lie_next_to(spark):
    """Prices of a product over 200 days, most of them repeated, and lines that arrive later between them."""
    root, start = new_run_folder(spark, "history-log"), dt.datetime(2024, 1, 1)
    names = ["event_time", "product_id", "category_id", "brand", "price", "user_id"]

    def lines(prices):
        rows = [(str(start + dt.timedelta(hours=h)), "7", "1", "x", str(price), "5") for h, price in prices]
        return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))

    first = lines([(24 * day, day // 50) for day in range(200)])
    # Between two days, at the same instant with a higher price, before all others and after them.
    batches = [lines([(24 * 20 + 5, 9), (24 * 70, 9)]), lines([(-5, 0), (24 * 300, 3), (24 * 120 + 1, 2)])]
    store = incremental.HistoryStore(spark, root, buckets=2)
    store.create(cleaning.typed_events(first), batches[0].unionByName(batches[1]))
    assert read_table(spark, store.obs_path).count() < 20
    so_far = first
    for batch in batches:
        so_far = so_far.unionByName(batch)
        want = rows_of(history.scd2(cleaning.typed_events(so_far)).collect())
        for _ in range(2):
            store.apply(batch)
            assert rows_of(store.history().select("product_sk", "product_id", "category_id", "brand", "price", "valid_from", "valid_to", "is_current").collect()) == want


def test_history_merge_matches_rule(spark, small):
    got = history_jobs.scd2_incremental_merge(spark, small)
    hist = tables.table(spark, small, "product_history").distinct().collect()
    silver = tables.silver(spark, small).collect()
    obs = [(h.product_id, h.valid_from, h.price, h.brand, h.category_id) for h in hist]
    obs += [(r.product_id, r.event_time, r.price, r.brand, r.category_id) for r in silver]
    kept = {}
    for h in hist:
        k = (h.product_id, h.valid_from.replace(tzinfo=None))
        kept[k] = min(kept.get(k, h.product_sk), h.product_sk)
    obs = [(p, t.replace(tzinfo=None), *rest) for p, t, *rest in obs]
    want = [(kept.get((v[1], v[5]), v[0]), *v[1:]) for v in brute.versions(obs)]
    assert rows_of(got.collect()) == rows_of(want)


def test_rows_left_are_moved_once(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    schema = "event_time timestamp, user_session string"
    rows = spark.createDataFrame([(day[0], "a"), (day[0], "a"), (day[0], None), (day[1], "b")], schema)
    left = incremental.rows_left(rows, spark.createDataFrame([(day[0], None), (day[2], "c")], schema))
    plan = plan_text(left)
    assert plan.count("hashpartitioning(") == 1 and "Join" not in plan
    assert sorted(r.user_session for r in left.collect()) == ["a", "b"]


def test_merge_keeps_sessions_together(spark):
    """A merged date is written as it was read, ordered by session."""
    root = new_run_folder(spark, "merge-order")
    names = ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"]

    def lines(*sessions):
        rows = [("2024-01-01 00:00:00", "view", "1", "1", "a.b", "x", "1.5", "7", s) for s in sessions]
        return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).coalesce(1)

    write_table(cleaning.derive_date(cleaning.typed_events(lines("d", "b", "c", "a"))), f"{root}/silver", ["event_date"], cluster="as_is")
    new = incremental.merge_silver(spark, f"{root}/silver", lines("b", "e"), f"{root}/_staging")
    assert [r.user_session for r in new.collect()] == ["e"]
    files = read_table(spark, f"{root}/silver").inputFiles()
    orders = [[r.user_session for r in spark.read.parquet(f).collect()] for f in files]
    assert sorted(s for o in orders for s in o) == ["a", "b", "c", "d", "e"] and all(o == sorted(o) for o in orders)


def test_a_forbidden_null_leaves_the_dates_of_a_table_as_they_were(spark):
    path = new_run_folder(spark, "checked") + "/table"
    rows = spark.sql("SELECT * FROM VALUES (1L, DATE'2024-01-01'), (2L, DATE'2024-01-02') AS t(user_id, event_date)")
    write_table(rows, path, ["event_date"])
    measures = {"_rows": F.count(F.lit(1))}
    broken = rows.withColumn("user_id", F.expr("nullif(user_id, 2)"))
    assert incremental.write_checked(broken, path, "event_date", measures, ["user_id"]) == ({"_rows": 2}, [])
    assert sorted(r.user_id for r in read_table(spark, path).collect()) == [1, 2]
    seen, days = incremental.write_checked(rows.where("user_id = 2").selectExpr("user_id + 1 AS user_id", "event_date"), path, "event_date", measures, ["user_id"])
    assert seen == {"_rows": 1} and [str(d) for d in days] == ["2024-01-02"]
    assert sorted(r.user_id for r in read_table(spark, path).collect()) == [1, 3]
