"""Spelling variants of words, found by products of letter counts.

Two words that differ in one letter have letter counts at a squared distance
of two or less. The distances of a whole block of words come from one matrix
product, and only the pairs it keeps are compared letter by letter. Blocks hold
words of one length and of equal counts in a few groups of letters. One edit
changes such counts by one at most, so each block is compared with itself and
a few neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.storage import checkpointed

#: Lower-cased words consist of these letters, which are single bytes in Latin-1.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))

#: Turns Latin-1 bytes into words with blanks between them. Only A-Z are lower-cased.
WORD_BYTES = bytes(b if chr(b) in LETTERS else 32 for b in bytes(range(256)).lower())

#: Number of each letter in the count vectors, by its Latin-1 byte.
PLACE = np.zeros(256, np.intp)
PLACE[np.frombuffer(LETTERS.encode("latin-1"), np.uint8)] = np.arange(len(LETTERS))

#: Letter groups whose counts part the words of one length.
GROUPS = [LETTERS[i::4] for i in range(4)]

#: Words that a block's other words are compared with at once; larger blocks are split.
TILE = 4096

#: How a word comes to a block: it lives there, is compared with the others that do, or an edit of it would live there.
RESIDENT, AT_HOME, REPLACED, SHORTENED = range(4)

#: Distinct words a task counts before it passes them on.
COUNTED = 100_000


def word_counts(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """How often each word of ``shortest`` or more letters occurs in all texts: word, n. Only A-Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            words = [w for w in held if len(w) >= shortest]
            columns = [pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([held[w] for w in words], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for at in range(0, len(batch), 200):
                texts = batch["text"].slice(at, 200).fill_null("").to_pylist()
                held.update(" ".join(texts).encode("latin-1", "replace").translate(WORD_BYTES).split())
                if len(held) > COUNTED:
                    yield counts()
                    held.clear()
        yield counts()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row of letter counts for each word."""
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    cells = owner * len(LETTERS) + PLACE[np.frombuffer(b"".join(words), np.uint8)]
    return np.bincount(cells, minlength=len(words) * len(LETTERS)).reshape(len(words), -1).astype(np.float64)


def one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Which rows of letters differ in exactly one inserted or replaced letter; the widths differ by one or not at all."""
    if longer.shape[1] == shorter.shape[1]:
        return (longer != shorter).sum(1) == 1
    ahead = longer[:, :-1] != shorter
    behind = longer[:, 1:] != shorter
    # The letters behind the first difference must be equal once one letter of the longer word is skipped.
    return ~(behind & np.logical_or.accumulate(ahead, axis=1)).any(1)


def near_pairs(visitors: list[bytes], residents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places of visitors and residents that are one edit apart; visitors have the residents' length or one letter more."""
    own = letter_counts(residents)
    norms = (own**2).sum(1)
    letters = np.frombuffer(b"".join(residents), np.uint8).reshape(len(residents), -1)
    left, right = [], []
    for at in range(0, len(visitors), 1024):
        part = visitors[at : at + 1024]
        counts = letter_counts(part)
        distances = (counts**2).sum(1)[:, None] + norms - 2 * counts @ own.T
        a, b = np.nonzero(distances <= 2)
        read = np.frombuffer(b"".join(part), np.uint8).reshape(len(part), -1)
        step = max(1, 4_000_000 // letters.shape[1])
        for i in range(0, len(a), step):
            near = one_edit(read[a[i : i + step]], letters[b[i : i + step]])
            left.append(a[i : i + step][near] + at)
            right.append(b[i : i + step][near])
    none = np.zeros(0, np.intp)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, in both directions: word, near, near_n.

    ``words`` has distinct words and their counts n. Every word resides in the
    block of its letter-group counts and visits that block and those an edit
    may lead to, each pair of blocks in one direction only. A block with more
    than ``TILE`` residents is split, and its visitors go to every part.
    """
    counts = [F.length("word") - F.length(F.translate("word", group, "")) for group in GROUPS]
    words = words.select("word", "n", F.array(*counts).alias("counts"))

    def block(less: int | None = None, more: int | None = None) -> Column:
        changed = [F.col("counts")[i] - int(i == less) + int(i == more) for i in range(len(GROUPS))]
        return F.concat_ws(",", *[c.cast("string") for c in changed])

    def visit(kind: int, place: Column) -> Column:
        return F.struct(F.lit(kind).alias("visit"), place.alias("block"))

    places = range(len(GROUPS))
    replaced = [visit(REPLACED, block(i, j)) for i in places for j in places if i < j]
    visits = F.explode(F.array(visit(AT_HOME, block()), *replaced, *[visit(SHORTENED, block(i)) for i in places]))
    sizes = words.groupBy(block().alias("block")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    residents = words.select("word", "n", F.lit(RESIDENT).alias("visit"), block().alias("block")).join(sizes, "block")
    residents = residents.withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    visitors = words.select("word", "n", visits.alias("to")).select("word", "n", "to.*").join(sizes, "block")
    visitors = visitors.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = residents.unionByName(visitors).select("block", "part", "visit", "word", "n")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, held, held_n = None, [], []
        for batch in batches:
            blocks, parts, kinds, words, n = batch.to_pydict().values()
            runs = list(zip(blocks, parts, kinds, strict=True))
            words = np.array([w.encode("latin-1") for w in words], object)
            begins = [i for i in range(len(runs)) if not i or runs[i] != runs[i - 1]]
            for begin, end in zip(begins, [*begins[1:], len(runs)], strict=True):
                *place, kind = runs[begin]
                if place != home:
                    home, held, held_n = place, [], []
                if kind == RESIDENT:
                    held.extend(words[begin:end])
                    held_n.extend(n[begin:end])
                elif held:
                    a, b = near_pairs(words[begin:end].tolist(), held)
                    found = [(words[begin + i], held[j], held_n[j]) for i, j in zip(a, b, strict=True)]
                    if kind != AT_HOME:  # at home, both words visit each other
                        found += [(held[j], words[begin + i], n[begin + i]) for i, j in zip(a, b, strict=True)]
                    word, near, near_n = zip(*found, strict=True) if found else ([], [], [])
                    columns = [pa.array([w.decode("latin-1") for w in x], pa.string()) for x in (word, near)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(near_n, pa.int64())], ["word", "near", "near_n"])

    met = met.repartition("block", "part").sortWithinPartitions("block", "part", "visit")
    return met.mapInArrow(compare, "word string, near string, near_n long")


def followed(forms: DataFrame) -> DataFrame:
    """The last word of every chain of forms: word, root. ``forms`` has word and form, each word once and no cycles.

    Every round doubles the steps taken, so that long chains need few.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        further = checkpointed(roots.join(ahead, "root", "left"))
        if further.filter("ahead is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("ahead", "root").alias("root"))


def variants(docs: DataFrame, shortest: int = 6, least: int = 5, factor: int = 5) -> DataFrame:
    """The words of all texts, each with the more common word it may be a misspelling of.

    Words have ``shortest`` or more letters and occur ``least`` times or more.
    Two are near if they differ by one inserted, deleted or replaced letter.
    Returns word, form (its most frequent near word, if that occurs ``factor``
    times as often; of equally frequent ones the first by code point), root
    (the end of the chain of forms, the word itself without one), n, n_near
    and form_n. Null and empty texts have no words; repeated rows count each
    time. Only the text is read.
    """
    words = checkpointed(word_counts(docs, shortest).filter(F.col("n") >= least))
    best = F.min_by("near", F.struct(-F.col("near_n"), F.col("near")))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("near"), F.max("near_n").alias("near_n"))
    common = F.col("near_n") >= factor * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")
    )
    rows = checkpointed(rows)
    roots = followed(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
