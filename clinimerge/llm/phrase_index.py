"""An FM-index over the words of one shard of texts, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            zeros = np.append(0, np.cumsum(~ones)).astype("int32")
            self.levels.append((shift, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = np.zeros_like(ends)
        for shift, zeros in self.levels:
            one = (symbols >> shift & 1).astype(bool)
            starts = np.where(one, zeros[-1] + starts - zeros[starts], zeros[starts])
            ends = np.where(one, zeros[-1] + ends - zeros[ends], zeros[ends])
        return ends - starts


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there.

    Symbol 0 is a break. Breaks differ from each other, in text order, so suffixes compare up
    to their next break only. The last symbol must be a break. Sorted prefixes double in
    length each round; only suffixes that are still tied take part.
    """
    breaks = symbols == 0
    first = np.where(breaks, np.cumsum(breaks) - 1, breaks.sum() + symbols)
    order = first.argsort(kind="stable")
    fresh = np.append(True, np.diff(first[order]) != 0)
    slots = np.arange(len(symbols))
    head = np.maximum.accumulate(np.where(fresh, slots, 0))
    rank = np.empty_like(order)
    rank[order] = head
    tied = order[~(fresh & np.append(fresh[1:], True))]
    length = 1
    while len(tied):
        key = rank[tied] << 32 | rank[tied + length]
        by_key = key.argsort(kind="stable")
        tied, key = tied[by_key], key[by_key]
        slots, group = np.arange(len(tied)), key >> 32
        group_start = np.maximum.accumulate(np.where(np.append(True, np.diff(group) != 0), slots, 0))
        fresh = np.append(True, np.diff(key) != 0)
        order[group + slots - group_start] = tied
        rank[tied] = group + np.maximum.accumulate(np.where(fresh, slots, 0)) - group_start
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        length *= 2
    return order


class PhraseIndex:
    """Finds phrases (rows of word numbers from 1 up) in a sequence of word numbers.

    0 marks what no phrase contains: other words and the ends of texts. The sequence must end
    with 0. Every ``step``-th position is stored; an occurrence's position follows by walking
    back to a stored one.
    """

    def __init__(self, symbols: np.ndarray, n_words: int, step: int = 16):
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.before[order == 0] = 0
        self.starts = np.append(0, np.bincount(symbols, minlength=n_words + 1).cumsum())
        self.ranks = WaveletMatrix(self.before, max(1, int(n_words).bit_length()))
        # A walk never crosses a break: what follows one is stored too.
        stored = (order % step == 0) | (self.before == 0)
        self.stored_before = np.append(0, np.cumsum(stored))
        self.stored, self.positions = stored, order[stored]

    def _back(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.starts[words] + self.ranks.rank(words, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases found, one for each occurrence, and the positions where they start."""
        phrase = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), "int64"), np.full(len(phrases), len(self.before))
        for column in range(phrases.shape[1] - 1, -1, -1):
            words = phrases[phrase, column]
            low, high = self._back(words, low), self._back(words, high)
            found = high > low
            phrase, low, high = phrase[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.append(0, counts.cumsum()[:-1]), counts) + np.arange(counts.sum())
        return np.repeat(phrase, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        at, steps, open_ = np.zeros(len(rows), "int64"), 0, np.arange(len(rows))
        while len(open_):
            known = self.stored[rows]
            at[open_[known]] = self.positions[self.stored_before[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            rows, steps = self._back(self.before[rows], rows), steps + 1
        return at
