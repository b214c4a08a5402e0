"""An FM-index over the words of a shard of texts: finds phrases without a scan per phrase.

The index holds the word before every suffix, in suffix order, as a wavelet matrix.  A phrase
is matched backwards, one word at a time, each step narrowing a range of suffixes by two rank
queries.  Where its occurrences lie is known for every ``SAMPLE``th word only; others walk back
to the next sampled one.  All steps run over arrays of phrases or occurrences at once.
"""

from __future__ import annotations

import numpy as np

#: Distance of the words whose positions the index keeps.
SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order.

    Each round compares several ranks of the round before at once, and only suffixes that
    are still tied take part.  The last symbol must occur once, so that ties end.
    """
    size = len(symbols)
    order = np.empty(size, dtype="int64")
    rank = np.append(symbols, 0).astype("int64")
    rows = positions = np.arange(size)
    depth, bits = 1, max(1, int(rank.max()).bit_length())
    while len(rows):
        width = 63 // bits
        key = rank[positions]
        for step in range(1, width):
            key = key << bits | rank[np.minimum(positions + step * depth, size)]
        by_key = np.argsort(key)
        positions, key = positions[by_key], key[by_key]
        order[rows] = positions
        first = np.append(True, key[1:] != key[:-1])
        rank[positions] = rows[np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))]
        tied = ~(first & np.append(first[1:], True))
        rows, positions = rows[tied], positions[tied]
        depth, bits = depth * width, size.bit_length()
    return order


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, dtype="u1")).view("<u8")
        counts = np.bitwise_count(self.words).astype("int64")
        self.before = np.cumsum(counts) - counts

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = at >> 6, (at & 63).astype("u8")
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype("u8") & np.uint64(1)).astype(bool)


class WaveletRanks:
    """Symbols from 0 to ``largest`` that can be counted up to any position."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for level in reversed(range(max(1, largest.bit_length()))):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append((level, Bits(ones), int(len(ones) - np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(largest + 1)
        self.begin = self._follow(every, np.zeros_like(every))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        return self._follow(symbols, at) - self.begin[symbols]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at positions, and how often each occurs before its own."""
        symbols = np.zeros_like(at)
        for level, bits, zeros in self.levels:
            set_here = bits.get(at)
            ones = bits.ones(at)
            symbols |= set_here.astype("int64") << level
            at = np.where(set_here, zeros + ones, at - ones)
        return symbols, at - self.begin[symbols]


class PassageIndex:
    """The index of one shard.

    ``words`` holds numbers from 1 to ``largest`` and 0 for words that no phrase contains;
    ``starts`` marks the first word of every text.  Unknown words and the ends of texts break
    the shard into runs, each closed by a symbol of its own, since no phrase crosses them.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, largest: int):
        known = np.nonzero(words)[0]
        opens = starts[known] | np.append(True, known[1:] != known[:-1] + 1)[: len(known)]
        runs = int(np.count_nonzero(opens))
        at = np.arange(len(known)) + np.cumsum(opens) - 1
        text = np.zeros(len(known) + runs, dtype="int64")
        text[at] = words[known]
        self.origin = np.zeros(len(text), dtype="int64")
        self.origin[at] = known
        closing = text == 0
        order = suffix_order(np.where(closing, np.cumsum(closing) - 1, text + runs)) if len(text) else text
        sizes = np.bincount(text, minlength=largest + 1)
        self.first = np.cumsum(sizes) - sizes
        self.before = WaveletRanks(text[order - 1], largest)
        sampled = (order % SAMPLE == 0) | (text[order - 1] == 0)
        self.sampled, self.samples = Bits(sampled), order[sampled]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as the number of a phrase and the position of its first word.

        ``phrases`` has a row per phrase, filled up with zeros on the left.
        """
        low = np.zeros(len(phrases), dtype="int64")
        high = np.full(len(phrases), len(self.origin), dtype="int64")
        for step in range(1, phrases.shape[1] + 1):
            active = np.nonzero((lengths >= step) & (low < high))[0]
            word = phrases[active, -step].astype("int64")
            low[active] = self.first[word] + self.before.rank(word, low[active])
            high[active] = self.first[word] + self.before.rank(word, high[active])
        counts = high - low
        which = np.repeat(np.arange(len(phrases)), counts)
        rows = np.arange(len(which)) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return which, self.origin[self._locate(rows)]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start: walks back to sampled ones."""
        found, waiting, steps = np.empty(len(rows), dtype="int64"), np.arange(len(rows)), 0
        while len(rows):
            known = self.sampled.get(rows)
            found[waiting[known]] = self.samples[self.sampled.ones(rows[known])] + steps
            waiting, rows = waiting[~known], rows[~known]
            symbols, rank = self.before.read(rows)
            rows, steps = self.first[symbols] + rank, steps + 1
        return found
