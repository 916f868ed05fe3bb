import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from eventmart.operators import temporal
from tests import brute
from tests.conftest import rows_of
from tests.plans import plan_text

EV = "product_id long, event_time timestamp, user_id long"
VER = "product_sk long, product_id long, valid_from timestamp, valid_to timestamp, price double"


def T(h):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


def test_boundary_takes_new_version_and_unmatched_kept(spark):
    ev = spark.createDataFrame([(1, T(5), 1), (1, T(0), 2), (1, T(1), 3), (2, T(3), 4)], EV)
    ver = spark.createDataFrame([(10, 1, T(1), T(5), 1.0), (11, 1, T(5), None, 2.0)], VER)
    got = {r.user_id: r.product_sk for r in temporal.point_in_time_join(ev, ver).collect()}
    assert got == {1: 11, 2: None, 3: 10, 4: None}


def test_overlaps_give_one_row_per_version(spark):
    ev = spark.createDataFrame([(1, T(3), 1)], EV)
    ver = spark.createDataFrame([(10, 1, T(1), T(5), 1.0), (11, 1, T(2), None, 2.0)], VER)
    assert sorted(r.product_sk for r in temporal.point_in_time_join(ev, ver).collect()) == [10, 11]


def test_events_meet_only_versions_of_their_day(spark):
    """A product with a new price every hour for 40 days: each event is compared with a day's versions."""
    ver = spark.range(960).selectExpr(
        "id AS product_sk", "id div 960 AS product_id", "timestamp_seconds(1704067200 + id * 3600) AS valid_from",
        "timestamp_seconds(1704067200 + (id + 1) * 3600) AS valid_to", "1D AS price",
    )
    ev = ver.selectExpr("product_id", "valid_from AS event_time", "product_sk AS user_id")
    joined = temporal.point_in_time_join(ev, ver, strategy="shuffle")
    assert joined.count() == joined.filter("product_sk = user_id").count() == 960
    assert re.search(r"Left keys \[3\]: \[_key#\d+L, _day#\d+L, _salt", plan_text(joined))


intervals = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 30), st.one_of(st.none(), st.integers(-6, 12))),
    max_size=12,
)
points = st.lists(st.tuples(st.integers(1, 4), st.integers(-2, 45)), min_size=1, max_size=25)


def _frames(spark, ivs, pts):
    ver = [(i, p, T(a), None if d is None else T(a + d), float(i)) for i, (p, a, d) in enumerate(ivs)]
    ev = [(p, T(t), i) for i, (p, t) in enumerate(pts)]
    return spark.createDataFrame(ev, EV), spark.createDataFrame(ver, VER), ver, ev


@settings(max_examples=20, deadline=None)
@given(intervals, points)
def test_strategies_agree_with_brute_force(spark, ivs, pts):
    ev, ver, ver_rows, ev_rows = _frames(spark, ivs, pts)
    simple = [(v[1], v[2], v[3], v[0]) for v in ver_rows]
    want = []
    for p, t, u in ev_rows:
        hits = brute.in_force(simple, p, t)
        want += [(p, t, u, h[3]) for h in hits] or [(p, t, u, None)]
    cols = ["product_id", "event_time", "user_id", "product_sk"]
    for strategy in ("broadcast", "shuffle"):
        got = temporal.point_in_time_join(ev, ver, strategy=strategy, hot_events=2, salts=3).select(*cols)
        assert rows_of(got.collect()) == rows_of(want)


@settings(max_examples=20, deadline=None)
@given(intervals, points)
def test_coverage_matches_brute_force(spark, ivs, pts):
    ev, ver, ver_rows, ev_rows = _frames(spark, ivs, pts)
    simple = [(v[1], v[2], v[3], v[0]) for v in ver_rows]
    counts = [len(brute.in_force(simple, p, t)) for p, t, _ in ev_rows]
    for strategy in ("broadcast", "shuffle", "carry"):
        r = temporal.join_coverage(ev, ver, strategy=strategy, hot_events=2, salts=3).first()
        assert (r.total_events, r.unmatched_events) == (len(ev_rows), counts.count(0))
    assert r.total_events == len(ev_rows)
    assert r.unmatched_events == sum(1 for c in counts if c == 0)
    assert r.multi_matched_events == sum(1 for c in counts if c >= 2)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 99), st.booleans()), max_size=20, unique_by=lambda v: v[:2]), points)
def test_carried_versions_equal_the_plain_join(spark, starts, pts):
    """Versions that never overlap, with gaps where one ends early; events without a product or time stay unmatched."""
    starts, ver = sorted(starts), []
    for i, (p, a, gap) in enumerate(starts):
        after = starts[i + 1][1] if i + 1 < len(starts) and starts[i + 1][0] == p else None
        end = T(a + 0.5) if gap else None if after is None else T(after)
        ver.append((i, p, T(a), end, None))
    ver.append((99, 1, T(50), T(50), None))
    ev = spark.createDataFrame([(p, T(t), i) for i, (p, t) in enumerate(pts)] + [(None, T(1), -1), (1, None, -2)], EV)
    want = temporal.point_in_time_join(ev, spark.createDataFrame(ver, VER), strategy="broadcast")
    got = temporal.point_in_time_join(ev, spark.createDataFrame(ver, VER), strategy="carry")
    assert got.columns == want.columns and rows_of(got.collect()) == rows_of(want.collect())


def test_hot_key_is_carried_by_the_hour(spark):
    """One product with all events: they are spread over its hours, and versions reach across empty ones."""
    ev = spark.range(20_000).selectExpr("1L AS product_id", "timestamp_seconds(1704067200 + id * 60) AS event_time", "id AS user_id")
    ver = spark.createDataFrame([(i, 1, T(i * 50), T(i * 50 + 50), None) for i in range(6)], VER)
    joined = temporal.point_in_time_join(ev, ver, overlapping=False, broadcast_max_bytes=0)
    assert "windowspecdefinition(_key" in plan_text(joined) and "_hour" in plan_text(joined)
    assert joined.where("product_sk = user_id div 3000").count() == 18_000 and joined.where("product_sk IS NULL").count() == 2_000


def test_versions_reach_every_slice_of_time(spark):
    """Dealt by slices, events find the version that a broadcast join finds: across days without events, at ends, and for missing values."""
    ev = spark.range(3000).selectExpr(
        "nullif(id % 4, 3) AS product_id", "timestamp_seconds(1704067200 + nullif(id % 700, 5) * 5000) AS event_time", "id AS user_id"
    )
    ver = spark.createDataFrame([(10 * p + i, p, T(i * 150), T(i * 150 + 150) if i < 5 else None, None) for p in (0, 1) for i in range(1, 6)], VER)
    sliced, broadcast = (rows_of(temporal.point_in_time_join(ev, ver, strategy=s).collect()) for s in ("slice", "broadcast"))
    assert sliced == broadcast and len(sliced) == 3000
    assert len({r[-1] for r in sliced}) == 11
