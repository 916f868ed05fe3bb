"""Groups of linked members against a plain search."""

import random

from eventmart.operators.components import linked


def brute(rows):
    group = {m: {m} for m, _ in rows if m is not None}
    first = {}
    for member, place in rows:
        if member is None or place is None:
            continue
        a, b = group[member], group[first.setdefault(place, member)]
        if a is not b:
            a |= b
            for m in b:
                group[m] = a
    return sorted((m, min(g), len(g)) for m, g in group.items())


def test_linked_members_equal_a_plain_search(spark):
    """Random places, a chain of 400, a place with 300 members, members without any place, and rows without members."""
    random.seed(6)
    rows = [(random.randrange(200), f"r{random.randrange(150)}") for _ in range(160)]
    rows += [(1000 + i + d, f"c{i}") for i in range(400) for d in (0, 1)]
    rows += [(3000 + i, "hub") for i in range(300)] + [(5000, None), (5001, None), (None, "hub"), (None, "r1"), (3000, None)]
    random.shuffle(rows)
    df = spark.createDataFrame([(*r, 1) for r in rows], "user_id long, device string, size int")
    assert sorted(map(tuple, linked(df, "user_id", "device").collect())) == brute(rows)
    assert linked(df.limit(0), "user_id", "device").count() == 0
