"""Spelling variants against brute force over all pairs of words."""

import random
import re
from collections import Counter

import pytest
from tests.llm.rows import documents, empty, odd_documents

from eventmart.llm import spelling_groups

WORD = re.compile(r"[A-Za-z\u00C0-\u00FF]+")


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts, shortest=6, least=5, factor=5):
    counts = Counter()
    for text in texts:
        for word in WORD.findall(text or ""):
            counts[word.translate({c: c + 32 for c in range(65, 91)})] += 1
    counts = {w: n for w, n in counts.items() if n >= least and len(w) >= shortest}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word in counts:
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= factor * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows, key=str)


@pytest.mark.parametrize("tile", [4096, 7])
def test_variants_equal_brute_force(spark, monkeypatch, tile):
    """Random words of few letters, so that edits, anagrams and chains abound; small tiles split every block."""
    monkeypatch.setattr(spelling_groups, "TILE", tile)
    random.seed(3)
    words = ["".join(random.choices("abéÿ×o", k=random.randint(5, 8))) for _ in range(250)]
    words += ["barges", "bargess", "bargesss", "Barges", "ÉTABLES", "étables", "q" * 9000, "q" * 9001]
    sizes = [1, 4, 5, 9, 30, 200]
    uses = [w for i, w in enumerate(words) for _ in range(sizes[i % 6])] + ["barges"] * 2000 + ["bargesss"] * 9
    random.shuffle(uses)
    texts = [" ".join(uses[i::40]) + ". 12-" for i in range(40)]
    docs = documents(spark, texts).union(odd_documents(spark)).repartition(3)
    want = brute([r["text"] for r in docs.collect()])
    assert sorted(map(tuple, spelling_groups.variants(docs).collect()), key=str) == want
    assert {r[2] for r in want if r[0] == "bargesss"} == {"barges"}


def test_no_words_give_no_rows(spark):
    assert spelling_groups.variants(empty(spark)).count() == 0
    assert spelling_groups.variants(documents(spark, [None, "", "1 2"])).count() == 0
