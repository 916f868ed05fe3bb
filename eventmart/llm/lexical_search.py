"""Ranked lexical search of many queries at once, with their common parts scored once.

Queries share words, so their scores share sums. Frequent pairs of terms are
joined into term sets, pairs of sets into larger ones, and so on, until no two
queries have a pair in common. What comes out is a graph in which every set's
partial score of a document is the sum of two earlier ones, and a query's
score is the sum of the few sets it has left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.storage import checkpointed

#: Turns UTF-8 bytes of ASCII marks and white space into blanks and A-Z into a-z. All other bytes belong to terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Query terms, repeats included, that are searched for in one go over the documents.
BLOCK = 200_000

#: Partial scores held at once.
CELLS = 4_000_000

#: Sorts documents without an id after all others.
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """Terms of a text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class SharedSets:
    """Term sets of several queries and what each query is the sum of.

    Numbers below ``n_terms`` are single terms. ``rounds`` holds the sets found
    after each other, as pairs of earlier numbers; ``parts`` are the numbers of
    all queries in a row, and ``begins`` is where each query's start.
    """

    n_terms: int
    rounds: list[np.ndarray]
    parts: np.ndarray
    begins: np.ndarray

    @property
    def size(self) -> int:
        return self.n_terms + sum(map(len, self.rounds))

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Scores (queries, documents); the first rows of ``values`` hold those of the single terms, the rest is scratch."""
        at = self.n_terms
        for pairs in self.rounds:
            np.add(values[pairs[:, 0]], values[pairs[:, 1]], out=values[at : at + len(pairs)])
            at += len(pairs)
        return np.add.reduceat(values[self.parts], self.begins, axis=0)


def shared_sets(queries: list[list[int]]) -> SharedSets:
    """Mine the term sets that queries share. A query is a non-empty list of term numbers, repeats included."""
    uses = Counter(t for query in queries for t in query)
    rows = [sorted(query, key=lambda t: (-uses[t], t)) for query in queries]
    n_terms = size = max(uses) + 1
    rounds = []
    while True:
        common = Counter(pair for row in rows for pair in zip(row, row[1:], strict=False))
        found: dict[tuple[int, ...], int] = {}
        for i, row in enumerate(rows):
            joined, at = [], 0
            while at < len(row):
                pair, after = tuple(row[at : at + 2]), tuple(row[at + 1 : at + 3])
                if common[pair] > 1 and common[pair] >= common[after]:
                    joined.append(found.setdefault(pair, size + len(found)))
                    at += 2
                else:
                    joined.append(row[at])
                    at += 1
            rows[i] = joined
        if not found:
            break
        size += len(found)
        rounds.append(np.array(list(found)))
    return SharedSets(n_terms, rounds, np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])]))


def term_uses(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Each document's number of terms, and which terms of the vocabulary it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, numbers, counts, ends = [], [], [], [0]
            for text in batch["text"]:
                found = Counter(terms(text.as_py()))
                sizes.append(found.total())
                for term in known.keys() & found.keys():
                    numbers.append(known[term])
                    counts.append(found[term])
                ends.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (numbers, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "uses"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, size long, terms array<int>, uses array<int>")


def best_of_tasks(found: DataFrame, sets: Broadcast, weights: np.ndarray, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """The ``most`` best documents of every query within each task, as query (its place), doc_id and score."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sets.value
        step = max(1, CELLS // (own.size + len(own.parts)))
        best = np.zeros((len(own.begins), most), np.int64)
        owner = np.full_like(best, NO_ID)
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                lengths = np.diff(batch["terms"].offsets.to_numpy())
                term, uses = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "uses"))
                damping = 25 + 75 * batch["size"].to_numpy() * n_docs // n_terms
                doc = np.repeat(np.arange(len(batch)), lengths)
                values = np.zeros((own.size, len(batch)), np.int64)
                values[term, doc] = weights[term] * (1_000_000_000 * uses // (1000 * uses + 8 * damping[doc]))
                scores = np.c_[best, own.scores(values)]
                ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
                owners = np.c_[owner, np.broadcast_to(ids, (len(best), len(ids)))]
                first = np.lexsort((owners, -scores))[:, :most]
                best, owner = (np.take_along_axis(x, first, 1) for x in (scores, owners))
        query, place = np.nonzero(best)
        ids = owner[query, place]
        columns = [pa.array(query), pa.array(ids, mask=ids == NO_ID), pa.array(best[query, place])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return found.mapInArrow(search, "query long, doc_id long, score long")


def search_block(docs: DataFrame, block: list[tuple[int | None, list[bytes]]], most: int) -> DataFrame:
    """``ranked`` for a list of queries (id, terms) that all have terms."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for _, query in block for t in query))}
    found = checkpointed(term_uses(docs, spark.sparkContext.broadcast(vocabulary)))
    n_docs, n_terms = found.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One count for each term of this block's queries.
    for term, holders in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = floor(1000 * log((2 * n_docs + 2) / (2 * holders + 1)))
    sets = spark.sparkContext.broadcast(shared_sets([[vocabulary[t] for t in query] for _, query in block]))
    best = best_of_tasks(found, sets, weights, n_docs, max(1, n_terms), most)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query long, item_id long")
    return best.join(ids, "query").select("item_id", "rank", "doc_id", "score")


def ranked(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents that match each item's text best, by BM25 in whole numbers.

    ``items`` has item_id and text, ``docs`` doc_id and text. Returns item_id,
    rank (from 1), doc_id and score. Scores are above 0; equal ones are ranked
    by doc_id, documents without one last. Every row of either side counts on
    its own, repeats included. Null texts have no terms; an item without terms
    or matches has no rows. Items are read in blocks of about ``BLOCK`` terms,
    and each block passes over the documents once.
    """
    results, block, held = [], [], 0
    for item, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        query = terms(text)
        if query:
            block.append((item, query))
            held += len(query)
        if held >= BLOCK:
            results.append(search_block(docs, block, most))
            block, held = [], 0
    if block:
        results.append(search_block(docs, block, most))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results)
