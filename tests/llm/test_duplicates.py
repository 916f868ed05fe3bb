"""Exact and near deduplication and fingerprints against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tests.llm.rows import WORDS, documents, empty, odd_documents, prose

from eventmart.llm import exact_dedup, simhash_dedup, sketches
from eventmart.operators.components import components


def test_chunks_join_to_the_text_and_survive_an_insertion():
    text = " ".join(prose(i, 200) for i in range(30))
    chunks = exact_dedup.chunks_of(text)
    assert b"".join(chunks).decode() == text
    assert all(len(c) <= exact_dedup.MOST for c in chunks)
    assert len(set(chunks) & set(exact_dedup.chunks_of("new words " + text))) > len(set(chunks)) / 2


@pytest.mark.parametrize("width", [1, 16])
def test_exact_duplicates_are_groups_of_equal_texts(spark, width):
    """One-byte identifiers stand for several chunks each, which the verification must notice."""
    texts = [prose(i % 300, 40) for i in range(500)]
    docs = odd_documents(spark).filter("doc_id is not null").distinct().union(documents(spark, texts, 100))
    groups = {}
    for r in docs.collect():
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    want = sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    )
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, width).collect())) == want
    kept = exact_dedup.one_of_each_text(docs, width)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(max, groups.values()))


def test_one_of_each_text_takes_repeated_rows_and_missing_ids(spark):
    docs = odd_documents(spark)
    kept = [r["text"] or "" for r in exact_dedup.one_of_each_text(docs).collect()]
    assert sorted(kept) == sorted({r["text"] or "" for r in docs.collect()})
    assert exact_dedup.one_of_each_text(empty(spark)).count() == exact_dedup.exact_duplicates(empty(spark)).count() == 0


def plain_fingerprint(text, width=4):
    words = bytes(text, "utf-8").lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    """Smallest reachable node by repeated search."""
    found = {}
    for n in sorted(nodes):
        queue = [] if n in found else [n]
        while queue:
            at = queue.pop()
            if at not in found:
                found[at] = n
                queue += [m for m in nodes if m not in found and linked(at, m)]
    return found


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(i, 150).split() for i in range(12)]
    texts = [" ".join(w[: 150 - k] + ["changed"] * (k % 3)) for w in base for k in range(8)]
    docs = odd_documents(spark).filter("doc_id is not null").distinct().union(documents(spark, texts, 100))
    prints = {r["doc_id"]: plain_fingerprint(r["text"] or "") for r in docs.collect()}
    want = roots(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert len(set(want.values())) < len(want)
    kept = simhash_dedup.one_of_each_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_near_duplicates_take_odd_rows(spark):
    assert simhash_dedup.near_duplicates(odd_documents(spark)).count() == odd_documents(spark).count()
    assert simhash_dedup.near_duplicates(empty(spark)).count() == 0


def test_fingerprints_within_four_bits_always_share_a_key():
    random = np.random.default_rng(3)
    a = random.integers(-(2**63), 2**63 - 1, 3000, dtype=np.int64)
    b = a.copy()
    for _ in range(4):  # near places, so that one segment often holds all four
        b ^= np.int64(1) << (random.integers(0, 64, 1) + random.integers(0, 12, len(a))) % 64
    shared = [set(), set()]
    for keys, prints in zip(shared, (a, b), strict=True):
        found, owners = simhash_dedup.joint_keys(prints)
        keys.update(zip(found.tolist(), np.searchsorted(np.sort(prints), owners).tolist(), strict=True))
    order = [np.argsort(np.argsort(x)) for x in (a, b)]
    keys = [{}, {}]
    for side in (0, 1):
        for key, owner in shared[side]:
            keys[side].setdefault(owner, set()).add(key)
    assert all(keys[0][i] & keys[1][j] for i, j in zip(order[0].tolist(), order[1].tolist(), strict=True))


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(102, 101), (103, 102), (101, 103), (7, 7), (201, 200), (200, 201), (-5, 300)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots({x for link in links for x in link}, lambda a, b: (a, b) in links or (b, a) in links)
    assert {n: got.get(n, n) for n in want} == want


def shingles(text):
    width = sketches.SHINGLE
    return {text[i : i + width] for i in range(max(1, len(text) - width + 1))} if text else set()


def test_resemblance_is_near_that_of_all_shingles(spark):
    """Every text keeps a quarter of its shingles, so the error falls with the length of the texts."""
    texts = [prose(i, 3 + 4 * i) for i in range(120)]
    edits = [t[: len(t) - len(t) // (2 + i % 7)] + prose(i + 1, i) for i, t in enumerate(texts)]
    rows = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(zip(texts, edits, strict=True))], "doc_id long, text string, edit string, size string")
    for r in sketches.compared(rows, "text", ["edit"]).collect():
        a, b = shingles(texts[r["doc_id"]]), shingles(edits[r["doc_id"]])
        exact = len(a & b) / len(a | b)
        # Four standard deviations of a share among the kept shingles.
        assert abs(r["near_edit"] - exact) <= 4 * (exact * (1 - exact) * 4 / len(a | b)) ** 0.5 + 0.01
        assert len(sketches.read(r["text_fingerprint"])) == pytest.approx(len(a) / 4, abs=2 * len(a) ** 0.5)


def test_compared_takes_odd_texts(spark):
    docs = odd_documents(spark)
    same = sketches.compared(docs.withColumn("edited", F.col("text")), "text", ["edited"])
    assert same.columns == [c for c in docs.columns if c != "text"] + ["text_fingerprint", "edited_fingerprint", "near_edited"]
    assert [r["near_edited"] for r in same.collect()] == [1.0] * docs.count()
    assert sketches.compared(empty(spark), "text", []).count() == 0



def test_sketches_merge_and_estimate_containment():
    short, long = (" ".join(f"{prose(i, 30)} {i}" for i in part) for part in (range(40), range(400)))
    a, b = sketches.sketch(short), sketches.sketch(long)
    assert sketches.containment(a, b) > 0.95
    few, many = ({t[i : i + sketches.SHINGLE] for i in range(len(t) - sketches.SHINGLE + 1)} for t in (short, long))
    assert abs(sketches.containment(b, a) - len(few & many) / len(many)) < 0.1
    halves = [sketches.sketch(x) for x in (long[:20_000], long[20_000 - sketches.SHINGLE + 1 :])]
    assert (sketches.merged(*halves) == b).all()
    assert (sketches.read(sketches.written(a)) == a).all()


def test_near_copies_go_by_row_not_by_id(spark):
    """A clean text that shares its id with a near copy stays; of near copies without ids one stays."""
    first, clean, last = (" ".join(random.Random(i).choices(WORDS, k=300)) for i in range(3))
    texts = [first, first + " end", clean, last, last + " end"]
    rows = [(i, t, "en", "a", 1, 1, "a", "b", "c") for i, t in zip([1, 2, 2, None, None], texts, strict=True)]
    kept = [(r["doc_id"], r["text"]) for r in simhash_dedup.one_of_each_group(spark.createDataFrame(rows, documents(spark, []).schema)).collect()]
    assert len(kept) == 3 and (1, texts[0]) in kept and (2, texts[2]) in kept
