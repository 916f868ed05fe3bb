import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmart.operators import quality
from tests.plans import plan_text


@pytest.fixture
def clean(spark):
    return spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", None)], "id long, name string, value double")


@pytest.fixture
def with_nulls(spark):
    """Seven rows of which every third lacks its id, and every fifth its name."""
    rows = [(None if i % 3 == 2 else i, None if i % 5 == 4 else f"shelf {i}", i / 4) for i in range(7)]
    return spark.createDataFrame(rows, "id long, name string, value double")


def test_row_count(spark, clean):
    empty = spark.createDataFrame([], "id long")
    rows = {r.table_name: r for r in quality.row_counts({"clean": clean, "empty": empty}).collect()}
    assert rows["clean"].row_count == 3 and rows["clean"].passed
    assert rows["empty"].row_count == 0 and not rows["empty"].passed


def test_schema_only_missing_fails(spark, clean):
    r = quality.schema_check(spark, {"t": clean}, ["id", "name", "missing"]).first()
    assert r.missing == ["missing"] and r.extra == ["value"] and not r.passed
    r = quality.schema_check(spark, {"t": clean}, ["id", "name"]).first()
    assert r.passed and r.actual == ["id", "name", "value"]


def test_not_null(clean, with_nulls):
    assert all(r.passed for r in quality.not_null(clean, ["id", "name"]).collect())
    got = {r.column_name: r.null_count for r in quality.not_null(with_nulls, ["id", "name"]).collect()}
    assert got == {"id": 2, "name": 1}
    with pytest.raises(ValueError):
        quality.not_null(clean, ["nope"])


def test_profile_counts_the_empty_string_as_a_value(spark):
    df = spark.createDataFrame([("a",), ("",), ("b",), (None,)], "v string")
    assert quality.profile(df).first().approx_distinct == 3


def test_duplicates_and_primary_key_count_null_once(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "k long")
    d = quality.duplicates(df, ["k"]).first()
    assert (d.total_rows, d.distinct_keys, d.duplicates, d.passed) == (3, 2, 1, False)
    p = quality.primary_key(df, "k").first()
    assert (p.total, p.distinct, p.nulls, p.is_unique, p.is_non_null) == (3, 2, 2, False, False)


def test_primary_key_passes_on_clean(clean):
    assert quality.primary_key(clean, "id").first().passed


def test_foreign_key_ignores_null_and_counts_repeats(spark):
    child = spark.createDataFrame([(1,), (1,), (5,), (5,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    r = quality.foreign_key(child, "k", parent, "k").first()
    assert (r.checked, r.orphans, r.passed) == (4, 2, False)


def test_profile_of_empty_table_is_zeros(spark):
    empty = spark.createDataFrame([], "a string, b long")
    rows = quality.profile(empty).collect()
    assert [(r.null_count, r.null_pct, r.non_null_pct, r.approx_distinct, r.row_count) for r in rows] == [(0, 0.0, 0.0, 0, 0)] * 2
    assert [r.column_count for r in rows] == [2, 2]


def test_profile_shares(spark, with_nulls):
    got = {r.column_name: (r.null_count, r.null_pct, r.non_null_pct) for r in quality.profile(with_nulls).collect()}
    assert got["id"] == (2, 28.57, 71.43)


def test_profile_sampled_scales_nulls(spark):
    df = spark.range(0, 4000).selectExpr("CASE WHEN id % 4 = 0 THEN NULL ELSE id END AS v")
    full = quality.profile_sampled(df, threshold=10_000).first()
    assert not full.sampled and full.null_count == 1000
    s = quality.profile_sampled(df, threshold=100, fraction=0.5).first()
    assert s.sampled and s.row_count == 4000 and 700 <= s.null_count <= 1300


def test_stage_report_overall(spark):
    rep = quality.stage_report(spark, "s", [("row_count", "*", 3, True), ("not_null", "a", 0, True)]).collect()
    assert rep[-1].check_name == "overall" and rep[-1].passed and rep[-1].observed == 0


H = "product_sk long, product_id long, category_id long, brand string, price double, valid_from timestamp, valid_to timestamp, is_current boolean"
ivs = st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.integers(-1, 8))), min_size=1, max_size=8)


@settings(max_examples=25, deadline=None)
@given(ivs)
def test_overlap_sweep_matches_pairs(spark, spans):
    t0 = dt.datetime(2023, 7, 1)
    rows = []
    for i, (a, d) in enumerate(spans):
        start = t0 + dt.timedelta(days=a)
        end = None if d is None else start + dt.timedelta(days=d)
        rows.append((i, 1, 1, "b", 1.0, start, end, end is None))
    live = [(r[5], r[6]) for r in rows if not (r[6] is not None and r[6] <= r[5])]
    far = dt.datetime(9999, 1, 1)
    want = sum(
        1
        for i in range(len(live))
        for j in range(i + 1, len(live))
        if live[i][0] < (live[j][1] or far) and live[j][0] < (live[i][1] or far)
    )
    r = quality.history_invariants(spark.createDataFrame(rows, H)).first()
    assert r.overlaps == want
    assert r.open_rows == sum(1 for x in rows if x[6] is None)


def test_duplicates_of_several_texts_are_told_apart_and_held_as_digests(spark):
    rows = [("a", "bc", 1), ("ab", "c", 1), ("", None, 1), (None, "", 1), (None, None, 1), ("a", "bc", 2), ("a", "bc", 1), (None, None, 1), ("-", "-", 1)]
    got = quality.duplicates(spark.createDataFrame(rows, "x string, y string, n long"), ["x", "y", "n"])
    assert got.first()[:3] == (9, 7, 2)
    assert "sha2" in plan_text(got)
