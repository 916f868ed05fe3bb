"""Reports over a few rows, with results worked out by hand."""

import datetime as dt
import hashlib

from eventmart.operators import analytics
from tests.conftest import rows_of
from tests.plans import plan_text

JAN = [dt.datetime(2024, 1, day) for day in range(1, 32)]
VERSION = "product_sk long, product_id long, price double, valid_from timestamp, valid_to timestamp"
FACT = "product_sk long, event_type string, price_at_event double, event_date date"


def test_version_sales_counts_what_sold_while_each_version_was_in_force(spark):
    versions = spark.createDataFrame([(11, 1, 5.0, JAN[0], JAN[1] + dt.timedelta(hours=12)), (12, 1, 6.0, JAN[2], None)], VERSION)
    facts = [(11, "view", 5.0), (11, "purchase", 5.0), (11, "purchase", None), (11, "purchase", 0.105), (None, "purchase", 9.0)]
    facts = spark.createDataFrame([(*f, JAN[0].date()) for f in facts], FACT)
    assert rows_of(analytics.version_sales(versions, facts).collect()) == rows_of([
        (11, 1, 5.0, JAN[0], 1, 3, 5.105, 1.5),
        (12, 1, 6.0, JAN[2], 0, 0, 0.0, None),
    ])


def test_reconciliation_covers_dates_that_one_table_lacks(spark):
    days = [t.date() for t in JAN]
    silver = spark.createDataFrame([(days[0],), (days[0],), (days[1],)], "event_date date")
    facts = spark.createDataFrame([(1, "view", 1.0, days[0]), (None, "view", 1.0, days[0]), (1, "view", 1.0, days[2])], FACT)
    assert rows_of(analytics.silver_fact_reconciliation(silver, facts).collect()) == rows_of([
        (days[0], 2, 2, 1, True), (days[1], 1, 0, 0, False), (days[2], 0, 1, 0, False),
    ])


def test_drift_lists_users_with_any_published_row_that_is_wrong(spark):
    user = "user_id long, first_event_date date, first_event_ts timestamp"
    day = [t.date() for t in JAN]
    published = [(1, day[4], JAN[4]), (2, day[4], JAN[4]), (2, day[7], JAN[7]), (3, day[3], JAN[4]), (4, day[5], None)]
    merged = [(1, day[4], JAN[4]), (2, day[4], JAN[4]), (3, day[4], JAN[4]), (4, day[5], JAN[5]), (5, day[0], JAN[0])]
    got = analytics.user_dimension_drift(spark.createDataFrame(published, user), spark.createDataFrame(merged, user))
    assert rows_of(got.collect()) == rows_of([
        (2, JAN[4], day[4], JAN[4], day[4], 2), (3, JAN[4], day[3], JAN[4], day[4], 1), (4, None, day[5], JAN[5], day[5], 1),
    ])


def test_flat_events_keep_every_fact_and_shuffle_facts_once(spark):
    def digest(user, product, time):
        return hashlib.sha256(f"{user}|{product}|{time}".encode()).hexdigest()

    early, late, third, other = digest(1, 7, JAN[0]), digest(1, 8, JAN[5]), digest(3, 8, JAN[5]), digest(2, 9, JAN[0])
    fact = "event_id string, user_id long, product_sk long, event_time timestamp, event_type string, price_at_event double, user_session string, event_date date"
    rows = [(early, 1, 11, JAN[0]), (early, 1, 11, JAN[0]), (other, 2, None, JAN[0]), (late, 1, 12, JAN[5]), (third, 3, 12, JAN[5])]
    facts = spark.createDataFrame([(i, u, sk, t, "view", 1.0, "s", t.date()) for i, u, sk, t in rows], fact)
    versions = spark.createDataFrame([(11, 7, "b", 5, 2.0), (12, 8, "c", None, 3.0)], "product_sk long, product_id long, brand string, category_id long, price double")
    categories = spark.createDataFrame(
        [(5, "x.z", "x", "z"), (5, "x.y", "x", "y"), (5, "unknown", "unknown", "unknown")], "category_id long, category_code string, category_l1 string, category_l2 string"
    )
    users = spark.createDataFrame([(1, JAN[0].date()), (2, JAN[0].date())], "user_id long, first_event_date date")
    flat = analytics.flat_events(facts, versions, categories, users)
    got = rows_of(flat.select("event_id", "user_id", "product_id", "version_price", "category_code", "category_l2", "first_event_date").collect())
    none, first = ("unknown", "unknown"), JAN[0].date()
    assert got == rows_of([
        (early, 1, 7, 2.0, "x.y", "y", first), (early, 1, 7, 2.0, "x.y", "y", first), (other, 2, None, None, *none, first),
        (late, 1, 8, 3.0, *none, first), (third, 3, 8, 3.0, *none, None),
    ])
    # No join takes whole facts, whose session only the rows dealt by time still hold.
    joins = [line for line in plan_text(flat).split("\n\n") if "Join" in line.split("\n")[0]]
    assert joins and not any("user_session" in line or "_event" in line for line in joins)
