"""Exact deduplication by recipes of content-defined chunks.

Every text is cut where its own content says so, and each chunk gets an
identifier. One shuffle brings the distinct chunks together, each at most once
from every task, and verifies that no identifier stands for two contents. Two
texts are then equal exactly when their ordered identifier lists are, and only
those short lists move from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.token_counts import in_pieces

#: A cut lies where the rolling hash of the last 32 bytes has these bits at zero: every 1,024 bytes on average.
CUT_MASK = np.uint32(0x3FF << 22)
LEAST, MOST = 256, 8192

#: Random words of the rolling hash, one for each byte value.
GEAR = np.random.default_rng(20240229).integers(0, 2**32, 256, dtype=np.uint32)


def cuts(data: bytes) -> list[int]:
    """End offsets of the content-defined chunks of ``data``.

    The hash at a byte covers the 32 bytes up to it, so a cut depends on nothing
    before them. Cuts closer than LEAST to the last are passed over, and a
    stretch of MOST bytes without a cut is cut there.
    """
    if len(data) <= LEAST:
        return [len(data)] if data else []
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        shifted = rolling[:-width] << np.uint32(width)
        rolling = rolling.copy()
        rolling[width:] += shifted
    ends, last = [], 0
    for end in (np.flatnonzero((rolling & CUT_MASK) == 0) + 1).tolist():
        while end - last > MOST:
            last += MOST
            ends.append(last)
        if end - last >= LEAST:
            last = end
            ends.append(end)
    while len(data) - last > MOST:
        last += MOST
        ends.append(last)
    return ends + [len(data)] * (last < len(data))


def chunks_of(text: str) -> list[bytes]:
    """The chunks of a text's UTF-8 bytes, in order."""
    data = text.encode()
    ends = cuts(data)
    return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def identifier(chunk: bytes, width: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=width).digest()


def recipe(text: Column, width: int) -> Column:
    """The text's chunk identifiers of ``width`` bytes each, in order and end to end."""

    @F.pandas_udf("binary")
    def listed(texts: pd.Series) -> pd.Series:
        return pd.Series([b"".join(identifier(c, width) for c in chunks_of(t)) for t in texts], dtype=object)

    return listed(text)


def chunk_rows(docs: DataFrame, width: int) -> DataFrame:
    """Every chunk of every text with its identifier, once for each run of texts."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in in_pieces(batch["text"]):
                found = list({c for text in run for c in chunks_of(text)})
                yield pd.DataFrame({"id": [identifier(c, width) for c in found], "chunk": found}, dtype=object)

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(rows, "id binary, chunk binary")


def verified_width(docs: DataFrame, width: int = 16) -> int:
    """The least doubling of ``width`` at which no identifier stands for two different chunks."""
    while True:
        distinct = chunk_rows(docs, width).distinct()
        shared = distinct.groupBy("id").count().filter("count > 1")
        if shared.isEmpty():
            return width
        if width >= 64:
            raise ValueError("different chunks share a 64-byte identifier")
        width = min(2 * width, 64)


def exact_duplicates(docs: DataFrame, width: int = 16) -> DataFrame:
    """The group of equal texts of every row, and the row that stays of each.

    Returns one row for each input row: doc_id, keep_id (the largest doc_id of
    the group), group_size (its rows), kept and text_sha256. A null text counts
    as empty, and all empty texts are equal. Rows that repeat a doc_id and its
    text are one document delivered again, so they share its verdict. A row
    without an id is kept only if its whole group has none. ``width`` is the
    length in bytes that identifiers start with.
    """
    width = verified_width(docs, width)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", recipe(text, width).alias("recipe"), F.sha2(text, 256).alias("text_sha256"))
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.filter("group_size > 1")
    joined = rows.join(groups, "recipe", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def one_of_each_text(docs: DataFrame, width: int = 16) -> DataFrame:
    """``docs`` with exactly one row of every distinct text, all columns kept.

    The row with the largest doc_id stays; of rows that share it, any one.
    Every text moves once, and rows of the same text combine before they do.
    """
    width = verified_width(docs, width)
    text = F.coalesce(F.col("text"), F.lit(""))
    last = F.max_by(F.struct(*[docs[c] for c in docs.columns]), F.coalesce(docs["doc_id"], F.lit(-(2**63))))
    return docs.groupBy(recipe(text, width).alias("recipe")).agg(last.alias("row")).select("row.*")
