"""Exact lookup of phrases, runs of words of any length, by 64-bit rolling hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from casemill.llm.passages import Passages

_HASH_BASE = 0xD1342543DE82EF95

# The filter in front of the index has at least 2**5 slots per phrase.
_SPARE_BITS = 5


class PhraseHashes(NamedTuple):
    """Prefix ``sums`` over the words of some texts, from which any run's hash follows at once."""

    sums: np.ndarray
    unshift: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Passages) -> PhraseHashes:
        powers, unshift = (
            np.cumprod(
                np.full(len(texts.words) + 1, pow(_HASH_BASE, sign, 1 << 64), np.uint64)
            )
            for sign in (1, -1)
        )
        sums = np.cumsum(np.insert(texts.words, 0, 0) * powers)
        return cls(sums, unshift, texts.word_bounds)

    def hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.unshift[starts]

    def whole_texts(self) -> np.ndarray:
        """The hash of all words of each text."""
        return self.hashes(self.bounds[:-1], self.bounds[1:])

    def text_ends(self, starts: np.ndarray) -> np.ndarray:
        """Where the text of each of these words ends."""
        return self.bounds[np.searchsorted(self.bounds, starts, side="right")]


class PhraseIndex(NamedTuple):
    """The sorted ``hashes`` of some phrases, with where each ``starts`` in the indexed texts."""

    lengths: list[int]
    hashes: np.ndarray
    starts: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, texts: Passages, length: int) -> PhraseIndex:
        """Index every run of ``length`` words, and the whole of each text that is shorter."""
        phrases = PhraseHashes.of(texts)
        sizes = np.diff(texts.word_bounds)
        lengths = np.minimum(sizes, length)
        ends = np.arange(len(texts.words)) + np.repeat(lengths, sizes)
        starts = np.flatnonzero(ends <= np.repeat(texts.word_bounds[1:], sizes))
        hashes = phrases.hashes(starts, ends[starts])
        slot_bits = len(hashes).bit_length() + _SPARE_BITS
        slots = np.zeros(1 << slot_bits, bool)
        slots[hashes >> 64 - slot_bits] = True
        order = np.argsort(hashes)
        packed = np.packbits(slots, bitorder="little")
        return cls(
            np.setdiff1d(lengths, 0).tolist(), hashes[order], starts[order], packed
        )

    def find(self, corpus: PhraseHashes) -> np.ndarray:
        """Two rows: where a phrase starts in one text of ``corpus``, and in the indexed texts."""
        slot_bits = len(self.slots).bit_length() + 2
        found = [np.zeros((2, 0), int)]
        for length in self.lengths:
            hashes = corpus.hashes(slice(-length), slice(length, None))
            slots = (hashes >> 64 - slot_bits).view(np.int64)
            starts = np.flatnonzero(self.slots.take(slots >> 3) >> (slots & 7) & 1 > 0)
            starts = starts[starts + length <= corpus.text_ends(starts)]
            first, end = (
                self.hashes.searchsorted(hashes[starts], s) for s in ("left", "right")
            )
            counts = end - first
            entries = np.arange(counts.sum()) + np.repeat(
                end - np.cumsum(counts), counts
            )
            found.append((np.repeat(starts, counts), self.starts[entries]))
        return np.hstack(found)
