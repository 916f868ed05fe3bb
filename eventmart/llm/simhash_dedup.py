"""Near-duplicate groups by SimHash, found through Golay-code keys.

A 64-bit fingerprint is cut into three segments that each fit the perfect
Golay code of length 23, in which every word lies within three bits of exactly
one codeword. The codewords nearest to a segment and to its one-bit
neighbours, at most six, are its keys: segments that differ in one or two bits
always share one. Of four differing bits, by the pigeonhole principle,

- either no segment holds more than two, and all three segments share a key,
- or one segment holds three or four, so that of the others one is equal and
  the next differs in one bit at most.

Both cases give joint keys of 33 bits or more, so that few unrelated
fingerprints meet, and every meeting is verified on the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.storage import checkpointed
from eventmart.operators.components import components

#: Bits of each segment, lowest first.
WIDTHS = (22, 21, 21)

#: The most differing bits for which the keys above miss no link.
MOST_BITS = 4

#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011

SEED = 42


def fingerprint(text: str, width: int) -> int:
    """SimHash of a text's lower-cased word shingles as a signed 64-bit number.

    Only A-Z are lower-cased and only ASCII white space parts words. A bit is
    set if over half of the shingles' XXH64 values have it. A text of fewer
    words is one shingle; without words the fingerprint is zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = [0, *(ends + 1).tolist()]
    ends = ends[width - 1 :].tolist() or [len(joined)]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), 65536):
        part = ends[at : at + 65536]
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins[at:], part, strict=False)], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view(np.int64)[0])


def remainder(words: np.ndarray) -> np.ndarray:
    """Syndrome: the remainder of 23-bit words modulo the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def nearest_shifts() -> np.ndarray:
    """For each syndrome, what turns a word's upper 12 bits into those of the nearest codeword.

    Those 12 bits number the codeword, as the code is systematic in them.
    """
    single = 1 << np.arange(23)
    pairs = single[:, None] | single
    errors = np.unique(np.r_[0, pairs.ravel(), (pairs[:, :, None] | single).ravel()])
    shifts = np.zeros(2048, np.int64)
    shifts[remainder(errors)] = errors >> 11
    return shifts


def neighbour_shifts(width: int) -> np.ndarray:
    """For each syndrome, the shifts to the codewords nearest to the word's one-bit neighbours.

    A row holds up to five that differ from the word's own, then -1. Only the
    lowest ``width`` bits of a word may differ.
    """
    nearest, syndromes = nearest_shifts(), np.arange(2048)
    flips = 1 << np.arange(width)
    shifts = nearest[syndromes[:, None] ^ remainder(flips)] ^ (flips >> 11)
    shifts[shifts == nearest[:, None]] = -1
    shifts = -np.sort(-shifts, axis=1)
    shifts[:, 1:][shifts[:, 1:] == shifts[:, :-1]] = -1
    return -np.sort(-shifts, axis=1)[:, :5]


NEAREST = nearest_shifts()
NEIGHBOURS = [neighbour_shifts(width) for width in WIDTHS]


def joint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of signed 64-bit fingerprints, and the fingerprint of each key."""
    bits = fingerprints.view(np.uint64)
    segments, own, near = [], [], []
    for i, width in enumerate(WIDTHS):
        segment = (bits >> np.uint64(sum(WIDTHS[:i]))).astype(np.int64) & ((1 << width) - 1)
        syndrome = remainder(segment)
        segments.append(segment)
        own.append((segment >> 11) ^ NEAREST[syndrome])
        shifts = NEIGHBOURS[i][syndrome]
        near.append(np.where(shifts >= 0, (segment >> 11)[:, None] ^ shifts, -1))
    columns = []

    def add(kind: int, first: np.ndarray, *rest: np.ndarray) -> None:
        key, valid = first, first >= 0
        for part in rest:
            key, valid = key << 12 | part, valid & (part >= 0)
        columns.append(np.where(valid, np.int64(kind) << 40 | key, -1))

    # Two segments with two differing bits meet half way: each side changes one bit in two segments at most.
    add(0, *own)
    for i in range(3):
        for a in near[i].T:
            add(0, *(a if k == i else own[k] for k in range(3)))
            for j in range(i + 1, 3):
                for b in near[j].T:
                    add(0, *(a if k == i else b if k == j else own[k] for k in range(3)))
    for i in range(3):
        for j in range(3):
            if i != j:
                for part in (own[j], *near[j].T):
                    add(1 + 3 * i + j, segments[i], part)
    keys = np.stack(columns, axis=1)
    row, column = np.nonzero(keys >= 0)
    return keys[row, column], fingerprints[row]


def linked(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that share a key (sorted) and differ in ``most`` bits or fewer, each tied to one root.

    Groups of links come out as one tie for each fingerprint, not as all their
    pairs. Neighbours at every distance within a run of equal keys are compared.
    """
    left, right = [], []
    at = np.arange(len(keys))
    for step in range(1, len(keys)):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        close = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= most]
        left.append(prints[close])
        right.append(prints[close + step])
    if not sum(map(len, left)):
        return prints[:0], prints[:0]
    nodes, ends = np.unique(np.r_[np.concatenate(left), np.concatenate(right)], return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        if (least == root[a]).all() and (least == root[b]).all():
            return nodes, nodes[root]
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]


def near_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links a, b that connect all distinct fingerprints ``fp`` within ``most`` differing bits."""
    if not 0 <= most <= MOST_BITS:
        raise ValueError(f"the keys find links of up to {MOST_BITS} bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = joint_keys(batch["fp"].to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(owners)], ["key", "fp"])

    def tied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def ties() -> pa.RecordBatch:
            found = linked(*map(np.concatenate, zip(*held, strict=True)), most)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

        for batch in batches:
            keys, owners = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "fp"))
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])  # the run of the last key may go on in the next batch
            if last:
                held.append((keys[:last], owners[:last]))
                yield ties()
                held.clear()
            held.append((keys[last:], owners[last:]))
        if held:
            yield ties()

    keys = prints.mapInArrow(keyed, "key long, fp long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(tied, "a long, b long").filter("a <> b")


def near_duplicates(docs: DataFrame, width: int = 4, most: int = MOST_BITS) -> DataFrame:
    """Groups of texts whose fingerprints link at ``most`` or fewer differing bits.

    Returns one row for each input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that is reachable over links. A null text
    counts as empty, and all texts without words share fingerprint zero. Rows
    that repeat a doc_id link like any others. A group whose rows all lack an id
    has none either. Links run between distinct fingerprints, so that copies,
    however many, add none.
    """

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, width) for text in texts], dtype="int64")

    rows = checkpointed(docs.select("doc_id", printed(F.coalesce("text", F.lit(""))).alias("fp")))
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = components(near_links(prints.select("fp"), most)).withColumnRenamed("node", "fp")
    grouped = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = grouped.join(least, "root").select("fp", "component_id")
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, width: int = 4, most: int = MOST_BITS) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of every near-duplicate group, all columns kept.

    Rows without an id come after all others, and rows that share one are told
    apart by their texts; only rows equal in both stay or go together.
    """

    def row_id(doc_id: Column, text: Column) -> Column:
        return F.struct(doc_id.isNull().alias("missing"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64(text).alias("text"))

    groups = near_duplicates(docs.select(row_id(docs["doc_id"], docs["text"]).alias("doc_id"), "text"), width, most)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, row_id(docs["doc_id"], docs["text"]) == F.col("dropped"), "left_anti")
