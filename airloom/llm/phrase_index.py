"""Phrase search in a sequence of symbols by its FM-index, many phrases at once."""

from __future__ import annotations

import numpy as np

# Every so many symbols of a run the index knows where it is.
_SAMPLED = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text`` start, in sorted order; its last symbol occurs only there.

    Suffixes are sorted by their first symbol, then by twice as many each
    time.  Only those still tied are sorted again.
    """
    order = np.argsort(text, kind="stable")
    rank, slots, key, width = np.empty(len(text), np.int64), np.arange(len(text)), text[order], 1
    while len(slots):
        new = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~(new & np.append(new[1:], True))]
        at = order[slots]
        key = rank[at] * len(text) + rank[at + width]
        again = np.argsort(key, kind="stable")
        order[slots], key, width = at[again], key[again], 2 * width
    return order


class Wavelets:
    """Counts of any symbol in any prefix of a sequence, from one bit row per binary digit (wavelet matrix)."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = []
        for digit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (sequence >> digit) & 1 == 1
            self.levels.append((digit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int(len(ones) - ones.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def count(self, symbol: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before its ``stop``."""
        start = np.zeros_like(stop)
        for digit, ones, zeros in self.levels:
            one = (symbol >> digit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            stop = np.where(one, zeros + ones[stop], stop - ones[stop])
        return stop - start


class PhraseIndex:
    """FM-index of runs of symbols (1 and up) that phrases never cross.

    ``text`` holds the runs with a 0 after each.
    """

    def __init__(self, text: np.ndarray, symbols: int):
        ends = np.flatnonzero(text == 0)
        # Every run ends in its own way, so no comparison goes past one.
        apart = text.astype(np.int64) + len(ends) - 1
        apart[ends] = np.arange(len(ends))
        order = suffix_order(apart)
        self.before = text[order - 1]
        self.ranks = Wavelets(self.before, symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        run = np.repeat(np.append(-1, ends[:-1]), np.diff(np.append(-1, ends)))
        known = ((np.arange(len(text)) - run - 1) % _SAMPLED == 0)[order]
        self.known, self.sample, self.place = known, order[known], np.cumsum(known) - 1

    def search(self, words: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases ``words[start : start + length]``: the number of the phrase and where it begins."""
        last = words[start + length - 1]
        low, high = self.first[last], self.first[last + 1]
        alive = np.flatnonzero(low < high)
        low, high, done = low[alive], high[alive], 1
        found = [], []
        while len(alive):
            whole = length[alive] == done
            times = (high - low)[whole]
            rows = np.repeat(low[whole] - np.cumsum(times) + times, times) + np.arange(times.sum())
            found[0].append(np.repeat(alive[whole], times))
            found[1].append(self.locate(rows))
            alive, low, high, done = alive[~whole], low[~whole], high[~whole], done + 1
            symbol = words[start[alive] + length[alive] - done]
            low, high = (self.first[symbol] + self.ranks.count(symbol, r) for r in (low, high))
            left = low < high
            alive, low, high = alive[left], low[left], high[left]
        empty = np.zeros(0, np.int64)
        return np.concatenate([empty, *found[0]]), np.concatenate([empty, *found[1]])

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes at these ``rows`` of the sorted order start: step back to a sampled one and count."""
        out, open_, back = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            known = self.known[rows]
            out[open_[known]] = self.sample[self.place[rows[known]]] + back
            open_, rows, back = open_[~known], rows[~known], back + 1
            symbol = self.before[rows]
            rows = self.first[symbol] + self.ranks.count(symbol, rows)
        return out
