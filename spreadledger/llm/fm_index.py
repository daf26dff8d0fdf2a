"""A compressed full-text index over sequences of words, searched backwards.

The index is the Burrows-Wheeler transform of all sequences in a bit-packed wavelet matrix. It
answers, for every window of a sequence at once, which sequences hold the same words.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            blocks = np.concatenate([packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64)])[:-1]
            self.levels.append((bit, blocks, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = np.zeros(n_symbols, dtype=np.int64)
        self.first = self.count(np.arange(n_symbols), np.zeros(n_symbols, dtype=np.int64))

    def count(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        at = positions
        for bit, blocks, before, zeros in self.levels:
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(blocks[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at - self.first[symbols]


class FMIndex:
    """Index of word sequences laid end to end; ``bounds[i]:bounds[i + 1]`` are the words of one."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, window: int) -> None:
        n = len(bounds) - 1
        _, codes = np.unique(words, return_inverse=True)
        self.codes, self.bounds, self.window = codes + 1, bounds, window
        # An end mark follows each sequence. Marks differ in the sort, so no window spans two of them.
        lengths = np.diff(bounds)
        place = np.arange(len(words)) + np.repeat(np.arange(n), lengths)
        marks = bounds[1:] + np.arange(n)
        text = np.zeros(len(words) + n, dtype=np.int64)
        text[place] = self.codes
        ranks = np.zeros(len(text), dtype=np.int64)
        ranks[place], ranks[marks] = codes + n, np.arange(n)
        self.sequence = np.repeat(np.arange(n), lengths + 1)

        order, by_window = self._sort(ranks)
        symbols = text[order - 1]  # the word in front of each suffix
        n_symbols = int(self.codes.max(initial=0)) + 1
        self.transform = WaveletMatrix(symbols, n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])[:-1]
        # Suffixes that start with the same window lie together.
        starts = np.flatnonzero(np.concatenate([[True], np.diff(by_window[order]) != 0]))
        sizes = np.diff(np.append(starts, len(order)))
        self.low, self.high = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
        self.order = order

    def _sort(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix array by prefix doubling, and each suffix's rank by its first window."""
        length, by_window = 1, ranks if self.window == 1 else None
        while True:
            if by_window is None and 2 * length > self.window:
                by_window = self._pair(ranks, self.window - length)[1]
            order, following = self._pair(ranks, length)
            ranks, length = following, 2 * length
            if ranks[order[-1]] == len(ranks) - 1 and by_window is not None:
                return order, by_window

    @staticmethod
    def _pair(ranks: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """Sort by a rank and the one ``shift`` places on; equal pairs get equal new ranks."""
        keys = (ranks + 1) << 32
        if shift < len(ranks):
            keys[: len(ranks) - shift] += ranks[shift:] + 1
        order = np.argsort(keys)
        new = np.empty_like(ranks)
        new[order] = np.cumsum(np.concatenate([[0], np.diff(keys[order]) != 0]))
        return order, new

    def earliest(self, owners: np.ndarray) -> np.ndarray:
        """For every window of every sequence the smallest owner of a sequence that holds it.

        All sequences are streamed through the index in step, last word first. A match grows by one
        word at a time and is cut back to the window's length, so its interval always holds exactly
        the places of the current window. Words that start no window get the largest integer.
        """
        least = np.minimum.reduceat(owners[self.sequence[self.order]], np.unique(self.low))
        block = np.cumsum(np.concatenate([[0], np.diff(self.low) != 0]))
        found = np.full(len(self.codes), np.iinfo(np.int64).max)
        lengths = np.diff(self.bounds)
        by_length = np.argsort(-lengths)
        low = np.zeros(len(lengths), dtype=np.int64)
        high = np.full(len(lengths), len(self.order), dtype=np.int64)
        n_active = np.searchsorted(-lengths[by_length], -np.arange(lengths.max(initial=0)), "left")
        for step, n in enumerate(n_active):
            active = by_length[:n]
            at = self.bounds[active + 1] - 1 - step
            word = self.codes[at]
            both = self.transform.count(np.tile(word, 2), np.concatenate([low[active], high[active]]))
            new_low, new_high = self.smaller[word] + both[:n], self.smaller[word] + both[n:]
            if step + 1 >= self.window:
                found[at] = least[block[new_low]]
                new_low, new_high = self.low[new_low], self.high[new_low]
            low[active], high[active] = new_low, new_high
        return found
