"""Physical plans: pushed filters, pruned columns, no pair-producing joins."""

from pyspark.sql import functions as F

from eventmart.operators import history, temporal
from eventmart.plans import tables
from eventmart.plans.warehouse import fact_rows
from tests.plans import plan_text


def test_scan_prunes_columns(spark, sf01):
    s = tables.silver(spark, sf01).select("event_date", "user_id")
    text = plan_text(s.groupBy("event_date").count())
    assert "ReadSchema: struct<event_time:string,event_type:string" in text


def test_point_in_time_join_has_no_nested_loop(spark, sf01):
    events = tables.silver(spark, sf01)
    versions = tables.table(spark, sf01, "product_history")
    for strategy in ("broadcast", "shuffle"):
        text = plan_text(temporal.point_in_time_join(events, versions, strategy=strategy))
        assert "NestedLoop" not in text and "Cartesian" not in text
    assert "BroadcastHashJoin" in plan_text(temporal.point_in_time_join(events, versions, strategy="broadcast"))


def test_change_points_window_is_per_product_and_day_first(spark, sf01):
    obs = history.observations(tables.silver(spark, sf01))
    text = plan_text(history.change_points(obs))
    assert "hashpartitioning(product_id#" in text and "date_trunc(day" in text


def test_late_filter_pushed_to_scan(spark, sf01):
    late = tables.table(spark, sf01, "late_events").where(F.col("arrived_at") >= F.lit("2024-02-01").cast("timestamp"))
    assert "PushedFilters: [IsNotNull(arrived_at), GreaterThanOrEqual(arrived_at" in plan_text(late)


def test_facts_move_every_event_once(spark, sf01):
    """Events are dealt by time with the versions in force, and their long ids are made only afterwards."""
    silver = tables.silver(spark, sf01).limit(1000).localCheckpoint()
    versions = tables.table(spark, sf01, "product_history")
    steps = plan_text(fact_rows(silver, versions, strategy="slice")).split("\n\n")
    moved = [s for s in steps if ") Exchange" in s and "_event#" in s.split("Arguments")[0]]
    assert len(moved) == 1 and "hashpartitioning(_slice" in moved[0]
    assert not any("sha2" in s for s in steps[: steps.index(moved[0])])
