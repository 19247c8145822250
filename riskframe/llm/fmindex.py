"""FM-index over a sequence of word numbers, searched for many phrases at once.

Zeros in the sequence are walls: words that no phrase holds, and ends of documents. They differ
from each other, so suffixes are compared only up to their next wall and long repeated documents
cost no more to sort than others.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(words: np.ndarray, symbols: int) -> np.ndarray:
    """Order of all suffixes of ``words``, whose last entry is 0; walls sort first, by position."""
    n, bits = len(words), max(1, int(symbols).bit_length())
    width = max(1, 62 // bits)
    padded = np.concatenate([words, np.zeros(width, words.dtype)])
    key, open_ = np.zeros(n, np.int64), np.ones(n, bool)
    for k in range(width):
        open_ &= padded[k:n + k] != 0
        key = (key << bits) | np.where(open_, padded[k:n + k], 0)
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    head = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
    start = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    ended = ~open_[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.where(ended, np.arange(n), start)
    single = head & np.concatenate([head[1:], [True]])
    slots = np.flatnonzero(~ended & ~single)
    reach = width
    while len(slots):
        places = order[slots]
        pair = rank[places] * n + rank[places + reach]
        by = np.argsort(pair, kind="stable")
        places, pair = places[by], pair[by]
        order[slots] = places
        head = np.concatenate([[True], pair[1:] != pair[:-1]])
        rank[places] = np.maximum.accumulate(np.where(head, slots, 0))
        slots = slots[~(head & np.concatenate([head[1:], [True]]))]
        reach *= 2
    return order


class WaveletTree:
    """Ranks and values of a sequence, one bit of its numbers a level."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.bits = max(1, int(symbols).bit_length())
        self.zeros_before, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(zero, out=counts[1:])
            self.zeros_before.append(counts)
            self.zeros.append(int(counts[-1]))
            values = np.concatenate([values[zero], values[~zero]])
        #: Where each symbol's run starts in the last level.
        self.first = self.down(np.arange(symbols + 1), np.zeros(symbols + 1, np.int64))

    def down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, counts in enumerate(self.zeros_before):
            one = (symbols >> (self.bits - 1 - level)) & 1 == 1
            before = counts[places]
            places = np.where(one, self.zeros[level] + places - before, before)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self.down(symbols, places) - self.first[symbols]

    def value_and_rank(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place and how often it occurs before."""
        symbols = np.zeros(len(places), np.int64)
        for level, counts in enumerate(self.zeros_before):
            before = counts[places]
            one = counts[places + 1] == before
            places = np.where(one, self.zeros[level] + places - before, before)
            symbols = symbols << 1 | one
        return symbols, places - self.first[symbols]


class FMIndex:
    def __init__(self, words: np.ndarray, symbols: int):
        """``words``: numbers from 0 to ``symbols``; the last is 0."""
        order = suffix_array(words, symbols)
        previous = words[order - 1]
        self.tree = WaveletTree(previous, symbols)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=symbols + 1))])
        # Every eighth place is sampled, and each place behind a wall, so that no walk meets one.
        sampled = (order % SAMPLE_EVERY == 0) | (previous == 0)
        self.samples_before = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each phrase, read from its last word on.

        ``phrases`` has one row each, padded on the left.
        """
        last = phrases[:, -1]
        low, high = self.starts[last].copy(), self.starts[last + 1].copy()
        for k in range(2, phrases.shape[1] + 1):
            live = np.flatnonzero((low < high) & (lengths >= k))
            if not len(live):
                break
            word = phrases[live, -k]
            low[live] = self.starts[word] + self.tree.rank(word, low[live])
            high[live] = self.starts[word] + self.tree.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the sequence of the suffixes in ``rows``: walk back to the nearest sample."""
        found, steps = np.empty(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            sampled = self.samples_before[rows + 1] > self.samples_before[rows]
            found[waiting[sampled]] = self.samples[self.samples_before[rows[sampled]]] + steps
            waiting, rows = waiting[~sampled], rows[~sampled]
            word, rank = self.tree.value_and_rank(rows)
            rows, steps = self.starts[word] + rank, steps + 1
        return found
