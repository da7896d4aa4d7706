"""A compressed full-text index of word sequences, searched backwards through a wavelet tree."""

from __future__ import annotations

import numpy as np


class BitRank:
    """A bit vector, packed, that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]))

    def ones(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)


class FmIndex:
    """Indexes sequences of symbols, each with an owner, for searches of patterns up to ``depth`` symbols.

    ``symbols`` are integers from 1 on with a 0 after each sequence.  The Burrows-Wheeler transform is kept as a wavelet
    tree with one packed bit vector per bit of a symbol.  ``least`` holds the smallest owner for each run of suffixes
    that agree in their first ``depth`` symbols.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, depth: int):
        n = len(symbols)
        # Suffixes are ordered by at least depth + 1 symbols, doubling the length that ranks stand for.
        rank, length = symbols.astype(np.int64), 1
        while length <= depth:
            half, short = length, rank
            rank = np.unique(self._joined(rank, rank, length, n), return_inverse=True)[1]
            length *= 2
        suffixes = np.argsort(rank, kind="stable")
        exact = self._joined(short, short, depth - half, n)[suffixes]
        starts = np.flatnonzero(np.concatenate(([True], exact[1:] != exact[:-1])))
        self.run = np.cumsum(np.concatenate(([0], exact[1:] != exact[:-1])))
        self.run_start = starts
        self.run_end = np.append(starts[1:], n)
        self.least = np.minimum.reduceat(owners[suffixes], starts)

        last = symbols[suffixes - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (last >> bit) & 1
            self.levels.append((bit, BitRank(ones), n - int(ones.sum())))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        self.origin = self._descend(np.arange(len(self.smaller) - 1), np.zeros(len(self.smaller) - 1, np.int64))

    @staticmethod
    def _joined(a: np.ndarray, b: np.ndarray, shift: int, n: int) -> np.ndarray:
        """Each position's rank in ``a`` together with the rank in ``b`` of the position ``shift`` further on."""
        further = np.zeros(n, np.int64)
        further[:n - shift] = b[shift:] + 1
        return a * (int(b.max()) + 2) + further

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones.ones(at)
            at = np.where((symbol >> bit) & 1, zeros + before, at - before)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals of patterns after one more symbol in front of each."""
        base = self.smaller[symbol] - self.origin[symbol]
        return base + self._descend(symbol, low), base + self._descend(symbol, high)

    def earliest(self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray, depth: int):
        """Streams sequences against the index, all at once and from their last symbol back.

        ``ends`` are the positions after each sequence in ``symbols``.  Yields (sequences, position, owners): the
        smallest owner of a match of the ``depth`` symbols from that position of these sequences on.
        """
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.run), np.int64)
        order = np.argsort(-lengths, kind="stable")
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = order[:np.searchsorted(-lengths[order], -step, "right")]
            a, b = self.extend(symbols[ends[active] - step], low[active], high[active])
            if step >= depth:
                run = self.run[a]  # a match longer than depth is widened to all that share its first symbols
                a, b = self.run_start[run], self.run_end[run]
                found = self.least[run]
                yield active, lengths[active] - step, np.where(b > a, found, np.iinfo(np.int64).max)
            low[active], high[active] = a, b
