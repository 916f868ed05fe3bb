import datetime as dt

from pyspark.sql import functions as F

from eventmart.functions import hierarchy_level, parse_decimal, parse_instant, parse_integer
from eventmart.functions.keys import digest_key, surrogate_key, utc_text


def one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_instants_all_shapes(spark):
    got = one(spark, parse_instant, [
        "2024-01-05 10:00:00 UTC", "2024-01-05T10:00:00Z", "2024-01-05 12:00:00+02:00",
        "2024-01-05 10:00:00", "2024-01-01 01:00:00+02:00",
    ])
    assert got[:4] == [dt.datetime(2024, 1, 5, 10, 0)] * 4
    assert got[4] == dt.datetime(2023, 12, 31, 23, 0)


def test_unreadable_instants_are_null(spark):
    got = one(spark, parse_instant, ["not a time", "", None, "2024-02-30 10:00:00", "2024-1-5 10:00:00", " 2024-01-05 10:00:00"])
    assert got == [None] * 6


def test_integers(spark):
    got = one(spark, parse_integer, ["12", "+12", "-3", "12.7", "x", "", None, "n/a", "99999999999999999999", " 1"])
    assert got == [12, 12, -3, None, None, None, None, None, None, None]


def test_decimals(spark):
    got = one(spark, parse_decimal, ["129.99", "1.", ".5", "-2", "free", "", "1e5", "NaN", None])
    assert got == [129.99, 1.0, 0.5, -2.0, None, None, None, None, None]


def test_a_final_line_feed_makes_text_unreadable(spark):
    assert one(spark, parse_integer, ["12\n"]) == one(spark, parse_decimal, ["1.5\n"]) == [None]
    assert one(spark, parse_instant, ["2024-01-05 10:00:00\n", "2024-01-05T10:00:00Z\n"]) == [None, None]


def test_hierarchy_levels(spark):
    codes = ["unknown", "a", "a.b.c", "a.", "tools.hand"]
    l1 = one(spark, lambda c: hierarchy_level(c, 0), codes)
    l2 = one(spark, lambda c: hierarchy_level(c, 1), codes)
    assert l1 == ["unknown", "a", "a", "a", "tools"]
    assert l2 == ["unknown", "unknown", "b", "", "hand"]


def test_key_vectors(spark):
    df = spark.createDataFrame([(1, 101, dt.datetime(2024, 1, 1, 10, 0))], "u long, p long, t timestamp")
    r = df.select(
        surrogate_key("p", "t").alias("sk"), digest_key("u", "p", utc_text("t")).alias("eid")
    ).first()
    assert r.sk == 555997366742052939
    assert r.eid == "099176094f4dd223ed963cc21ef328186aea70317f3278064b3ed96823ecf1fc"


def test_surrogate_key_matches_xxh64_chain(spark):
    import xxhash

    seed = xxhash.xxh64_intdigest(b"101", seed=42)
    want = xxhash.xxh64_intdigest(b"2024-01-01 10:00:00", seed=seed)
    want = want - (1 << 64) if want >= (1 << 63) else want
    assert want == 555997366742052939


def test_packed_hex_gives_back_any_text(spark):
    from eventmart.functions.keys import UUID_TEXT, pack_hex, unpack_hex

    uuid, digest = "205fc789-6dbb-d6d9-b0ae-df3917c439f4", "0a" * 32
    texts = [uuid, uuid + "\n", uuid.upper(), uuid.replace("-", ""), uuid[:-1], digest, "sixteen letters!", "", " ", "é" * 8, "\0" * 17, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for groups, packed in ((UUID_TEXT, uuid), ((64,), digest)):
        rows = df.select("t", pack_hex("t", groups).alias("p")).select("*", unpack_hex("p", groups).alias("back")).collect()
        assert [r.back for r in rows] == texts
        assert len({bytes(r.p) for r in rows if r.p is not None}) == len(texts) - 1
        assert next(len(r.p) for r in rows if r.t == packed) == sum(groups) // 2
