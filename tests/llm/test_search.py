"""Ranked search against scores computed one by one."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
from tests.llm.rows import documents, empty, odd_documents, prose

from eventmart.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEM = "item_id long, text string, doc_id long, score long"


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def brute(docs, items, most=10):
    docs = [(i, Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(d) for _, d in docs), sum(d.total() for _, d in docs)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, counts in docs:
            m = 25 + 75 * counts.total() * n // max(1, total)
            score = 0
            for term in terms(text):
                held = sum(term in d for _, d in docs)
                weight = floor(1000 * log((2 * n + 2) / (2 * held + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m)) if counts[term] else 0
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows, key=str)


def found(docs, items, **kw):
    return sorted(map(tuple, lexical_search.ranked(docs, items, **kw).collect()), key=str)


def test_ranks_and_scores_equal_brute_force(spark, monkeypatch):
    """Small blocks of queries, tasks that merge several batches, copies that tie, and odd rows on both sides."""
    monkeypatch.setattr(lexical_search, "BLOCK", 150)
    monkeypatch.setattr(lexical_search, "CELLS", 2000)
    docs = odd_documents(spark).union(documents(spark, [prose(i % 37, 10 + i % 50) for i in range(300)], 100)).repartition(3)
    texts = [prose(3, 12), prose(3, 12), prose(4, 30) + " mills mills", None, "", "...", "nowhere", "İé 日本語 END", "Word the", prose(9, 80)]
    rows = [*enumerate(texts), (None, "mills"), (4, "old barges")]
    items = spark.createDataFrame([(*r, 1, 1) for r in rows], ITEM)
    assert found(docs, items) == brute([(r["doc_id"], r["text"]) for r in docs.collect()], rows)
    assert found(docs, items, most=2) == brute([(r["doc_id"], r["text"]) for r in docs.collect()], rows, 2)


def test_empty_tables_give_no_ranks(spark):
    items = spark.createDataFrame([(1, "mills", 1, 1)], ITEM)
    assert lexical_search.ranked(empty(spark), items).count() == 0
    assert lexical_search.ranked(documents(spark, ["mills"]), items.limit(0)).count() == 0


def test_shared_sets_add_up_to_every_query():
    """Sums over the graph equal plain sums, and overlapping queries need fewer additions than they have terms."""
    random.seed(5)
    passages = [[random.randrange(50) for _ in range(12)] for _ in range(6)]
    queries = [random.choice(passages) + random.choice(passages) + [random.randrange(50)] for _ in range(40)] + [[7], [7, 7]]
    sets = lexical_search.shared_sets(queries)
    single = np.arange(sets.n_terms * 3).reshape(-1, 3) ** 2
    values = np.zeros((sets.size, 3), np.int64)
    values[: sets.n_terms] = single
    assert (sets.scores(values) == [single[q].sum(0) for q in queries]).all()
    assert sets.size - sets.n_terms + len(sets.parts) < sum(map(len, queries)) / 2
