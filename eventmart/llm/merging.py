"""Byte-pair merging of many short sequences at once, as ragged numpy arrays.

All sequences lie end to end in one array of symbol ids. In each step every
unfinished sequence merges its lowest-ranked adjacent pair, so the number of
numpy passes follows the longest chain of merges, not the number of sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NONE = np.int64(1) << 62


@dataclass(frozen=True)
class MergeTable:
    """Mergeable pairs: sorted keys, and each pair's rank and merged symbol.

    ``together[i]`` says that all occurrences of pair i in a sequence may merge
    in one step: no merge of the symbol it makes ranks below it, so that doing
    them one by one, leftmost first, would give the same result.
    """

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    together: np.ndarray

    @staticmethod
    def build(left, right, ranks, merged) -> MergeTable:
        left, right, ranks, merged = (np.asarray(x, np.int64) for x in (left, right, ranks, merged))
        order = np.argsort((left << 32) | right, kind="stable")
        left, right, ranks, merged = left[order], right[order], ranks[order], merged[order]
        first = np.full(int(max(left.max(), right.max(), merged.max())) + 1, NONE)
        np.minimum.at(first, left, ranks)
        np.minimum.at(first, right, ranks)
        return MergeTable((left << 32) | right, ranks, merged, first[merged] > ranks)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table, or -1."""
        key = (left << 32) | right
        at = np.searchsorted(self.keys, key)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == key, at, -1)


def merge_all(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable, skip=None) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence to its end.

    ``symbols`` holds the sequences end to end, ``lengths`` their lengths (at
    least 1). ``skip(sequence, position, pair)`` may reject candidate merges:
    it gets each candidate's sequence number, the offset of its left symbol in
    the sequence as first given, and its pair's index, and returns a mask. A
    rejected candidate never comes up again, but the merges beside it still
    make new ones. Returns the surviving symbols end to end and their counts.
    """
    total = np.int64(len(symbols))
    symbols = symbols.astype(np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    begins = np.cumsum(lengths) - lengths
    place = np.arange(total) - begins[owner]
    done_at, done_symbols = [], []
    at = np.arange(total)
    pair = np.full(total, -1)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    pair[inner] = table.find(symbols[inner], symbols[inner + 1])
    while len(symbols):
        rank = np.where(pair >= 0, table.ranks[pair], NONE)
        heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[heads, len(owner)])
        best = np.minimum.reduceat(rank, heads)
        live = np.repeat(best < NONE, sizes)
        if not live.all():
            done_at.append(at[~live])
            done_symbols.append(symbols[~live])
            symbols, owner, place, at, pair, rank = (x[live] for x in (symbols, owner, place, at, pair, rank))
            sizes, best = sizes[best < NONE], best[best < NONE]
            if not len(symbols):
                break
        hits = np.flatnonzero(rank == np.repeat(best, sizes))
        # Hits that overlap share a symbol: of each chain take every other one, from the left.
        chain = np.r_[True, hits[1:] != hits[:-1] + 1]
        start = np.maximum.accumulate(np.where(chain, np.arange(len(hits)), 0))
        taken = (np.arange(len(hits)) - start) % 2 == 0
        first = np.r_[True, owner[hits[1:]] != owner[hits[:-1]]]
        hits = hits[taken & (first | table.together[pair[hits]])]
        if skip is not None:
            rejected = skip(owner[hits], place[hits], pair[hits])
            pair[hits[rejected]] = -1
            hits = hits[~rejected]
            if not len(hits):
                continue
        symbols[hits] = table.merged[pair[hits]]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        moved = np.cumsum(keep) - 1
        symbols, owner, place, at, pair = (x[keep] for x in (symbols, owner, place, at, pair))
        hits = moved[hits]
        beside = np.zeros(len(symbols), bool)
        beside[hits] = beside[hits[hits > 0] - 1] = True
        fresh = np.flatnonzero(beside)
        pair[fresh] = -1
        fresh = fresh[fresh < len(symbols) - 1]
        fresh = fresh[owner[fresh] == owner[fresh + 1]]
        pair[fresh] = table.find(symbols[fresh], symbols[fresh + 1])
    if not done_at:
        return symbols, np.zeros(len(lengths), np.int64)
    at, symbols = np.concatenate(done_at), np.concatenate(done_symbols)
    order = np.argsort(at, kind="stable")
    counts = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[at], minlength=len(lengths))
    return symbols[order], counts
