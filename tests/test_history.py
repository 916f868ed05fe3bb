import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from eventmart.operators import history
from tests import brute
from tests.conftest import rows_of

SCHEMA = "product_id long, event_time timestamp, price double, brand string, category_id long"


def T(day, hour=0, minute=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour, minutes=minute)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_price_a_b_a_gives_three_versions(spark):
    prices = [4.5, 6.0, 6.0, 6.0, 4.5, 4.5]
    kettle = [(101, T(3 * i, 10), price, "kettlewell", 31) for i, price in enumerate(prices)]
    steady = [(7, T(i, 2 * i), 18.25, None, 55) for i in range(4)]
    v = history.scd2(frame(spark, kettle + steady)).orderBy("product_id", "valid_from").collect()
    assert [(r.product_id, r.valid_from, r.valid_to, r.is_current) for r in v] == [
        (7, T(0), None, True),
        (101, T(0, 10), T(3, 10), False),
        (101, T(3, 10), T(12, 10), False),
        (101, T(12, 10), None, True),
    ]
    assert v[1].product_sk == 555997366742052939
    assert len({r.product_sk for r in v}) == 4


def test_current_versions_are_those_in_force_now(spark):
    rows = [(3, T(0), 2.0, "b", 1), (3, T(4), 2.5, "b", 1), (8, T(1), 9.0, "c", 2)]
    now = history.current_versions(history.scd2(frame(spark, rows))).collect()
    assert sorted((r.product_id, r.price) for r in now) == [(3, 2.5), (8, 9.0)]


def test_conflicting_tie_takes_greatest_in_any_order(spark):
    a = [(1, T(0), 10.0, "b", 1), (1, T(0), 12.0, "b", 1), (1, T(1), 10.0, "b", 1)]
    for rows in (a, list(reversed(a))):
        v = history.scd2(frame(spark, rows)).orderBy("valid_from").collect()
        assert [(r.price, r.valid_from) for r in v] == [(12.0, T(0)), (10.0, T(1))]


def test_null_to_null_is_no_change_unless_asked(spark):
    rows = [(1, T(0), None, "b", 1), (1, T(1), None, "b", 1), (1, T(2), None, "b", 1)]
    assert history.scd2(frame(spark, rows)).count() == 1
    assert history.scd2(frame(spark, rows), null_opens_version=True).count() == 3


def test_value_to_null_and_brand_or_category_change_open_versions(spark):
    rows = [
        (1, T(0), 5.0, "b", 1), (1, T(1), None, "b", 1), (1, T(2), None, "c", 1), (1, T(3), None, "c", 2),
    ]
    assert history.scd2(frame(spark, rows)).count() == 4


def test_version_numbers_and_collapse(spark):
    rows = [(1, T(0), 1.0, "b", 1), (1, T(1), 1.0, "b", 1), (1, T(2), 2.0, "b", 1), (1, T(5), 1.0, "b", 1)]
    obs = history.observations(frame(spark, rows))
    vn = [r.version_no for r in history.version_numbers(obs).orderBy("event_time").collect()]
    assert vn == [1, 1, 2, 3]
    cv = history.collapse_versions(history.version_numbers(obs)).orderBy("version_no").collect()
    assert [(r.valid_from, r.last_seen, r.observations) for r in cv] == [(T(0), T(1), 2), (T(2), T(2), 1), (T(5), T(5), 1)]


def test_change_points_across_day_buckets(spark):
    # Changes exactly at and across bucket boundaries, and a repeat of the value at the end of the day before.
    rows = [
        (7, T(0, 23, 59), 1.0, "b", 1), (7, T(1, 0, 0), 1.0, "b", 1), (7, T(1, 0, 1), 2.0, "b", 1),
        (7, T(3, 12), 2.0, "b", 1), (7, T(4), 1.0, "b", 1), (7, T(4, 1), 1.0, "b", 1),
    ]
    got = rows_of(history.change_points(history.observations(frame(spark, rows))).collect())
    want = rows_of(brute.change_points(rows))
    assert [g[:2] for g in got] == [w[:2] for w in want]


def test_rebuild_intervals_equal_starts_share_end(spark):
    h = spark.createDataFrame(
        [
            (1, 9, 1, "b", 1.0, T(0), T(9), False),
            (2, 9, 1, "b", 2.0, T(0), None, True),
            (3, 9, 1, "b", 3.0, T(2), T(3), True),
            (3, 9, 1, "b", 3.0, T(2), T(3), True),
        ],
        "product_sk long, product_id long, category_id long, brand string, price double, valid_from timestamp, valid_to timestamp, is_current boolean",
    )
    got = {r.product_sk: (r.valid_to, r.is_current) for r in history.rebuild_intervals(h).collect()}
    assert got == {1: (T(2), False), 2: (T(2), False), 3: (None, True)}


events = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 200).map(lambda m: T(0) + dt.timedelta(hours=m * 7)),
        st.sampled_from([None, 1.0, 2.0]),
        st.sampled_from([None, "x", "y"]),
        st.sampled_from([None, 1, 2]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None)
@given(events)
def test_history_matches_brute_force(spark, rows):
    got = rows_of(history.scd2(frame(spark, rows)).collect())
    assert got == rows_of(brute.versions(rows))


@settings(max_examples=10, deadline=None)
@given(events)
def test_history_ignores_partitioning(spark, rows):
    a = rows_of(history.scd2(frame(spark, rows)).collect())
    b = rows_of(history.scd2(frame(spark, list(reversed(rows))).repartition(5)).collect())
    assert a == b


def test_intervals_tile_without_gaps(spark, sf01):
    from eventmart.plans import tables

    v = tables.versions(spark, sf01).select("product_id", "valid_from", "valid_to").collect()
    by = {}
    for r in v:
        by.setdefault(r.product_id, []).append((r.valid_from, r.valid_to))
    for lst in by.values():
        lst.sort()
        for (a_from, a_to), (b_from, _) in zip(lst, lst[1:]):
            assert a_to == b_from
        assert lst[-1][1] is None
