"""Plain-Python statements of the history and join rules, for comparison in tests."""

import xxhash


def _key(v):
    # NULL lowest, then the value.
    return (v is not None, v if v is not None else 0)


def _tuple_key(t):
    price, brand, cat = t
    return (_key(price), (brand is not None, brand or ""), _key(cat))


def observations(rows):
    """rows: (product, time, price, brand, category) -> {product: [(time, (price, brand, cat))]}"""
    best = {}
    for p, t, price, brand, cat in rows:
        cur = best.get((p, t))
        cand = (price, brand, cat)
        if cur is None or _tuple_key(cand) > _tuple_key(cur):
            best[(p, t)] = cand
    out = {}
    for (p, t), a in best.items():
        out.setdefault(p, []).append((t, a))
    for p in out:
        out[p].sort(key=lambda x: x[0])
    return out


def change_points(rows):
    res = []
    for p, obs in observations(rows).items():
        prev = None
        for i, (t, a) in enumerate(obs):
            if i == 0 or a != prev:
                res.append((p, t, *a))
            prev = a
    return res


def sk(product, start):
    seed = xxhash.xxh64_intdigest(str(product).encode(), seed=42)
    h = xxhash.xxh64_intdigest(start.strftime("%Y-%m-%d %H:%M:%S").encode(), seed=seed)
    return h - (1 << 64) if h >= (1 << 63) else h


def versions(rows):
    """(sk, product, category, brand, price, valid_from, valid_to, is_current)"""
    cps = {}
    for p, t, price, brand, cat in change_points(rows):
        cps.setdefault(p, []).append((t, price, brand, cat))
    out = []
    for p, lst in cps.items():
        lst.sort()
        for i, (t, price, brand, cat) in enumerate(lst):
            end = lst[i + 1][0] if i + 1 < len(lst) else None
            out.append((sk(p, t), p, cat, brand, price, t, end, end is None))
    return out


def in_force(versions_rows, product, t):
    """Versions (product, start, end, sk) of ``product`` containing instant t."""
    return [v for v in versions_rows if v[0] == product and v[1] <= t and (v[2] is None or t < v[2])]
