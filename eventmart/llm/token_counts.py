"""Token counts of whole texts under a lower-casing word BPE vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmart.llm.merging import MergeTable, merge_all

#: Words whose counts a worker remembers, at most; it forgets all of them beyond that.
REMEMBERED = 600_000

#: Words of characters below this one are the same letters and digits in every version of Unicode.
LATIN_END = "\u0250"

#: Information separators: Python's split() treats them as white space, the vocabulary's rules do not.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordCounter:
    """Counts the tokens of words by merging all new words of a batch together.

    Built from the text of a tokenizer file whose words end in a marked symbol
    and whose white space is dropped. The file's own normaliser prepares words
    beyond ASCII, and its own split pattern cuts them into pre-tokens.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        end = parts["model"]["end_of_word_suffix"]
        self.normalizer = Tokenizer.from_str(definition).normalizer
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]))
        letters = byte_letters()
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self.bytes = {letter: byte for byte, letter in enumerate(letters)}
        self.inner = np.array([vocabulary[c] for c in letters])
        self.last = np.array([vocabulary[c + end] for c in letters])
        left, right = ([vocabulary[m[i]] for m in merges] for i in (0, 1))
        self.table = MergeTable.build(left, right, range(len(merges)), [vocabulary["".join(m)] for m in merges])
        self.known: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Count the tokens of new words, all at once."""
        words = list(words)
        pre_tokens, owner = [], []
        for i, word in enumerate(words):
            word = word.lower() if word.isascii() else self.normalizer.normalize_str(word)
            if max(word) < LATIN_END:
                found = [x.encode() for x in self.pattern.findall(word)]
            else:  # the file's own splitter knows its version of Unicode
                found = [bytes(map(self.bytes.__getitem__, x)) for x, _ in self.splitter.pre_tokenize_str(word)]
            pre_tokens += found
            owner += [i] * len(found)
        counts = np.zeros(len(words), np.int64)
        if pre_tokens:
            lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
            data = np.frombuffer(b"".join(pre_tokens), np.uint8)
            symbols = self.inner[data]
            ends = np.cumsum(lengths) - 1
            symbols[ends] = self.last[data[ends]]
            counts = np.bincount(owner, merge_all(symbols, lengths, self.table)[1], len(words)).astype(np.int64)
        self.known.update(zip(words, counts.tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string inside a text is one token."""
        split, extra = [], []
        for text in texts:
            found = self.special.split(text)
            extra.append(len(found) - 1)
            text = " ".join(found) if extra[-1] else text
            split.append(re.split(r"[^\S\x1c-\x1f]+", text) if SEPARATORS.search(text) else text.split())
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self.learn(new)
        return [sum(map(self.known.__getitem__, words)) + more for words, more in zip(split, extra, strict=True)]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as one Latin-1 character stand for themselves; the others
    take the characters from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def counter(definition: str) -> WordCounter:
    """One counter for each worker process and vocabulary, so that known words last."""
    return WordCounter(definition)


def in_pieces(texts: pd.Series, size: int = 4_000_000) -> Iterator[list[str]]:
    """The texts in runs of about ``size`` characters, so that a batch of long texts needs no more memory."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Tokens of every whole text, and whether they exceed ``limit``.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit, one row for each
    input row, repeated rows and rows without an id included. A null text
    counts as empty: 0 bytes, 0 tokens. Other columns are ignored. The
    vocabulary file is read here and sent along, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = counter(definition.value)
        for texts in batches:
            yield pd.Series([n for run in in_pieces(texts) for n in own.count(run)], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
