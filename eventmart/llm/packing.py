"""Packing of documents into training sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are the powers of two
in n, with as many full-length pieces first as fit. Every piece is a sequence
of its own, so that no sequence crosses documents and none needs padding, and
sequences of equal length lie together, ready for batches of one shape.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmart.llm.token_counts import LATIN_END, REMEMBERED, byte_letters, in_pieces

#: The split pattern of byte-level vocabularies with leading spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space within or at the end of a run of white space. Elsewhere a text can be cut before any space.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


class WordEncoder:
    """Token ids of texts under a byte-level BPE vocabulary, by remembered words.

    A text is cut before its spaces, where its tokens never reach across, and
    each new word is encoded once. Texts where that doesn't hold, or with a
    special string, go whole to the vocabulary's own library.
    """

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts["added_tokens"]]
        to_byte = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(to_byte.__getitem__, w)): i for w, i in parts["model"]["vocab"].items() if w not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, encode = self.known, self.words.encode_ordinary
        for text in texts:
            if INNER_SPACE.search(text) or any(s in text for s in self.special):
                yield self.encode_whole(text)
                continue
            words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
            for word in set(words).difference(known):
                known[word] = (
                    np.array(encode(word), "<u4").tobytes() if max(word, default="") < LATIN_END else self.encode_whole(word)
                )
            yield b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder for each worker process and vocabulary, so that known words last."""
    return WordEncoder(definition)


def piece_lengths(n: int, longest: int) -> list[int]:
    """Lengths of a document's pieces: full ones, then the powers of two of the rest, largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << i for i in range(longest.bit_length() - 1, -1, -1) if rest >> i & 1]


def packed(docs: DataFrame, tokenizer_file: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Every document's tokens, with ``end_id`` after them, as sequences of power-of-two length.

    Returns doc_id, start (tokens of the document before the piece), length,
    ids (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and
    offset (always 0, as each piece is a sequence). Within each partition
    sequences are ordered and numbered by length. A null text counts as empty
    and gives one sequence that holds ``end_id`` alone; rows that repeat or lack
    a doc_id are packed like any others. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(definition.value)
        for batch in batches:
            names = iter(batch["doc_id"])
            for run in in_pieces(batch["text"]):
                out = []
                for ids in own.encode(run):
                    doc_id, ids, start = next(names), ids + end, 0
                    total = len(ids) // 4
                    for length in piece_lengths(total, longest):
                        out.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total))
                        start += length
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens"]).astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.mapInPandas(pieces, "doc_id long, start long, length long, ids binary, doc_tokens long")
    rows = rows.sortWithinPartitions("length")
    return rows.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
