"""SentencePiece encoding with seeded merge-dropout, and decoding.

Texts are encoded by merging characters, best piece first, as the model's BPE
does. With dropout every candidate merge of every use of a word is skipped with
a given probability, decided by a keyed hash, so that a word's uses get pieces
of their own, one text gets other pieces under other seeds, always the same ones
under the same seed, and decodes to itself under all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.merging import MergeTable, merge_all
from eventmart.llm.sketches import mixed
from eventmart.llm.token_counts import in_pieces

SPACE = "▁"

#: Stands in for a text's own "▁", which is written as bytes, as its piece would decode to a space. No valid text has it.
OWN_MARK = "\udfff"

#: Segmentations that a worker remembers; it forgets all of them beyond that.
REMEMBERED = 1_000_000

#: Words are remembered up to this length and with up to so many skips; longer words and more skips seldom come again.
SHORT, SKIPS = 16, 1

#: Characters encoded at once; merging needs about a hundred times as many bytes.
RUN = 1_000_000

#: Runs of spaces with the word after them. No piece of the model reaches across.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encodes texts with dropout by merging all new words of a batch together."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        plain = {
            p: i
            for i, p in enumerate(pieces)
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))
        }
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in plain):
            raise ValueError("the model has pieces that reach across words")
        cuts = [(p[:i], p[i:], p) for p in plain for i in range(1, len(p)) if p[:i] in plain and p[i:] in plain]
        left, right, whole = (np.array([plain[c[i]] for c in cuts], np.int64) for i in range(3))
        scores = np.array([self.model.get_score(i) for i in range(size)])
        place = np.empty(size, np.int64)
        place[np.argsort(-scores, kind="stable")] = np.arange(size)
        self.table = MergeTable.build(left, right, place[whole], whole)
        self.letters = {p: i for p, i in plain.items() if len(p) == 1}
        self.bytes = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "<u4")
        self.size, self.seed = size, mixed(np.array([seed], np.int64).view(np.uint64))
        self.limit = np.uint64(min(2**64 - 1, int(dropout * 2**64)))
        self.forget()

    def forget(self) -> None:
        """Start with no segmentations."""
        self.words: dict[str, int] = {}
        self.branches: dict[int, int] = {}
        self.ids: list[bytes] = []
        self.merges = np.empty(0, np.int64)

    def skipped(self, uses: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Whether uses of words, given by their hashes, skip the candidate merges of these numbers."""
        return mixed(uses + numbers.astype(np.uint64)) < self.limit

    def first_skips(self, uses: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of the first candidate merge from ``begins`` to before ``ends`` that each use skips, or -1."""
        counts = ends - begins
        owner = np.repeat(np.arange(len(uses)), counts)
        numbers = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - begins, counts)
        at = np.flatnonzero(self.skipped(uses[owner], numbers))
        first = np.full(len(uses), -1)
        first[owner[at[::-1]]] = numbers[at[::-1]]
        return first

    def segment(self, words: list[str], skips) -> tuple[list[bytes], np.ndarray]:
        """Ids of words, merged all at once, and how many candidate merges each had.

        ``skips(word, number)`` says which candidates are skipped; each word's
        are numbered as they come up. Characters without a piece become their bytes.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        distinct, at = np.unique(codes, return_inverse=True)
        symbols = np.array([self.letters.get(chr(c), self.size + c) for c in distinct], np.int64)[at]
        merges = np.zeros(len(words), np.int64)

        def skip(word: np.ndarray, place: np.ndarray, pair: np.ndarray) -> np.ndarray:
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[heads, len(word)])
            numbers = merges[word] + np.arange(len(word)) - np.repeat(heads, sizes)
            merges[word[heads]] += sizes
            return skips(word, numbers)

        found, counts = merge_all(symbols, lengths, self.table, skip if self.limit else None)
        single = (found >= self.size) & (found < self.size + 128)
        found[single] = self.bytes[found[single] - self.size]
        ends = np.cumsum(counts)
        rare = np.unique(np.searchsorted(ends, np.flatnonzero(found >= self.size), "right"))
        data = found.astype("<u4").tobytes()
        ids = [data[4 * a : 4 * b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]
        for i in rare.tolist():
            parts = [
                self.bytes[list(chr(s - self.size).replace(OWN_MARK, SPACE).encode())] if s >= self.size else np.array([s], "<u4")
                for s in found[ends[i] - counts[i] : ends[i]].tolist()
            ]
            ids[i] = np.concatenate(parts).tobytes()
        return ids, merges

    def remember(self, known: dict, keys: list, words: list[str], skips) -> None:
        """Segment words and note under ``keys`` where their segmentations lie."""
        ids, merges = self.segment(words, skips)
        known.update(zip(keys, range(len(self.ids), len(self.ids) + len(ids)), strict=True))
        self.ids += ids
        self.merges = np.concatenate([self.merges, merges])

    def encode(self, texts: list[str], names: np.ndarray) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers.

        ``names`` are unsigned 64-bit hashes that tell documents apart. With a
        word's position they decide its skips, whatever else is encoded or remembered.
        """
        if len(self.ids) > REMEMBERED:
            self.forget()
        split = [WORDS.findall(SPACE + t.replace(SPACE, OWN_MARK).replace(" ", SPACE)) if t else [] for t in texts]
        words = [w for own in split for w in own]
        if not words:
            return [b""] * len(texts)
        counts = np.fromiter(map(len, split), np.int64, len(split))
        ends = np.cumsum(counts)
        positions = np.arange(len(words)) - np.repeat(ends - counts, counts)
        uses = mixed(np.repeat(mixed(names ^ self.seed), counts) + positions.astype(np.uint64))

        new = [w for w in set(words).difference(self.words) if len(w) <= SHORT]
        if new:
            self.remember(self.words, new, new, lambda word, number: np.zeros(len(word), bool))
        at = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        alone, some = np.flatnonzero(at < 0), np.flatnonzero(at >= 0)
        begins = np.zeros(len(some), np.int64)
        for level in range(SKIPS + 1 if self.limit else 0):
            # A use whose next skip lies beyond its candidates has its segmentation.
            skip = self.first_skips(uses[some], begins, self.merges[at[some]])
            some, skip = some[skip >= 0], skip[skip >= 0]
            if level == SKIPS or not len(some):
                break
            keys = (at[some] << 32 | skip).tolist()
            first = dict(zip(keys, range(len(keys)), strict=True))
            new = list(first.keys() - self.branches.keys())
            if new:
                chosen = np.array([first[k] for k in new])
                own, last = uses[some[chosen]], skip[chosen]
                self.remember(
                    self.branches,
                    new,
                    [words[i] for i in some[chosen].tolist()],
                    lambda word, number, own=own, last=last: (number <= last[word]) & self.skipped(own[word], number),
                )
            at[some] = np.fromiter(map(self.branches.__getitem__, keys), np.int64, len(keys))
            begins = skip + 1
        rest = np.concatenate([alone, some]) if self.limit else alone
        at[rest] = 0
        ids = list(map(self.ids.__getitem__, at.tolist())) if self.ids else [b""] * len(words)
        if len(rest):
            own = uses[rest]
            found, _ = self.segment([words[i] for i in rest.tolist()], lambda word, number: self.skipped(own[word], number))
            for i, x in zip(rest.tolist(), found, strict=True):
                ids[i] = x
        return [b"".join(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]


@lru_cache(maxsize=2)
def encoder(model: bytes, dropout: float, seed: int) -> PieceEncoder:
    """One encoder for each worker process and setting, so that known words last."""
    return PieceEncoder(model, dropout, seed)


@lru_cache(maxsize=1)
def decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 1, verify: bool = False) -> DataFrame:
    """Piece ids of every whole text: doc_id, ids and n_pieces, one row for each input row.

    ``ids`` are little-endian unsigned 32-bit numbers. Without dropout they are
    the library's own, except that a text's own "▁" is kept apart from a space.
    A null text counts as empty and has no pieces. Skips depend on the doc_id, the
    text and the word's position in it. For other segmentations, as in another
    epoch, give another ``seed``. With ``verify`` each worker decodes
    what it encoded, and column lossless says whether that gave the text.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.pandas_udf("ids binary, lossless boolean")
    def pieces(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        own = encoder(model.value, dropout, seed)
        for texts, names in batches:
            names = names.to_numpy(np.int64).view(np.uint64)
            # A run's ids leave the worker before the next run is encoded.
            for run in in_pieces(texts, RUN):
                ids = own.encode(run, names[: len(run)])
                names = names[len(run) :]
                same = [text_of(own.model, i) == t for i, t in zip(ids, run, strict=True)] if verify else None
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "lossless": same})

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", pieces(text, F.xxhash64("doc_id", text)).alias("pieces"))
    n_pieces = (F.octet_length("pieces.ids") / 4).cast("long").alias("n_pieces")
    return rows.select("doc_id", "pieces.ids", n_pieces, *(["pieces.lossless"] if verify else []))


def text_of(model: sentencepiece.SentencePieceProcessor, ids: bytes) -> str:
    """The text that ids stand for."""
    return model.decode(np.frombuffer(ids, "<u4").tolist())


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` with the text of their ids in column text; null ids give a null text."""
    model = rows.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = decoder(model.value)
        for ids in batches:
            yield ids.map(lambda x: text_of(own, x), na_action="ignore")

    return rows.withColumn("text", text("ids"))
