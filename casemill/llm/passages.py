"""Texts as overlapping passages of hashed words, and how rare those words are in a corpus.

A passage is two strides of ``STRIDE`` words, and one starts at every stride. Words are
lower-cased runs of letters and digits, so case, punctuation and layout play no part; each Chinese
or Japanese character is a word of its own. A word counts once per stride, so that a run of one
repeated word cannot drown the rest of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casemill.llm.batches import iter_slices, sum_over_tasks, to_terminated_bytes

STRIDE_WORDS = 16

# A word's term is this many bits of its hash. Term 0 pads the last passage of a text.
TERM_BITS = 20

# A word's surprise per byte before the corpus is seen, and how many passages that guess is worth.
_BITS_PER_BYTE, _PRIOR_PASSAGES = 3, 4096

# So many of a word's passages may be the very copies that are searched for, and don't count.
_OWN_PASSAGES = 64

_HASH_BASE = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])

# The first two bytes, as ranges, and the length in UTF-8 of the Latin-1, general and CJK
# punctuation marks.
_UTF8_PUNCTUATION_RANGES = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)

# The first bytes in UTF-8 of kana and of the common ideographs.
_FIRST_IDEOGRAPH, _LAST_IDEOGRAPH = 0xE3, 0xE9


class Passages(NamedTuple):
    """The terms of some texts as rows of ``strides``, and each row without repeats in ``bags``.

    Text ``t`` has the rows from ``bounds[t]`` up to ``bounds[t + 1]``, at least two. Passage ``p``
    belongs to text ``owners[p]`` and starts at row ``firsts[p]``. ``words`` has the whole 64-bit
    hashes in order, and ``word_bounds`` says where each text's lie.
    """

    strides: np.ndarray
    bags: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray

    def terms(self) -> np.ndarray:
        """The terms that count, one row per passage."""
        return np.hstack([self.bags[self.firsts], self.bags[self.firsts + 1]])

    def only(self, chosen: np.ndarray | slice) -> Passages:
        """Some of the passages, over the same strides."""
        return self._replace(owners=self.owners[chosen], firsts=self.firsts[chosen])

    def batches(self, size: int) -> Iterator[Passages]:
        return map(self.only, iter_slices(len(self.owners), size))

    def holding(self, words: np.ndarray) -> np.ndarray:
        """For each of these positions in ``words``, the last passage that holds it."""
        texts = np.searchsorted(self.word_bounds, words, side="right") - 1
        rows = self.bounds[texts] + (words - self.word_bounds[texts]) // STRIDE_WORDS
        return np.minimum(rows, self.bounds[texts + 1] - 2) - texts


class PassageFrequencies(NamedTuple):
    """How many ``passages`` a corpus has, and how many of them are ``holding`` each term."""

    passages: int
    holding: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> PassageFrequencies:
        """Count in every whole ``text``."""
        counts = sum_over_tasks(docs.select("text"), _count_passages, (1 << TERM_BITS,))
        return cls(int(counts[0]), counts)

    def idf(self) -> np.ndarray:
        """Each term's inverse frequency; the padding term weighs nothing."""
        idf = np.log1p((self.passages + 1) / (self.holding + 1)).astype(np.float32)
        idf[0] = 0
        return idf

    def bits(self, texts: pa.Array) -> np.ndarray:
        """How surprising it is to meet each text's words in a row at a given place, in bits.

        Short words count as common even where the corpus is too small to show it.
        """
        content, in_word, starts, word_counts = _split_words(texts)
        elsewhere = np.maximum(
            self.holding[_to_term_ids(_hash_words(content, starts))] - _OWN_PASSAGES, 0
        )
        guessed_bits = np.minimum(
            _BITS_PER_BYTE * np.add.reduceat(in_word, starts, dtype=int), 64
        )
        seen = elsewhere / (2 * STRIDE_WORDS) + _PRIOR_PASSAGES * np.exp2(-guessed_bits)
        bits = np.log2((self.passages + _PRIOR_PASSAGES) / seen)
        return np.bincount(
            np.repeat(np.arange(len(texts)), word_counts), bits, len(texts)
        )


def cut_passages(texts: pa.Array) -> Passages:
    content, _, starts, word_counts = _split_words(texts)
    words = _hash_words(content, starts)
    word_bounds = np.append(0, np.cumsum(word_counts))
    rows = np.maximum(-(-word_counts // STRIDE_WORDS), 2)
    bounds = np.append(0, np.cumsum(rows))
    strides = np.zeros((bounds[-1], STRIDE_WORDS), np.int32)
    shifts = bounds[:-1] * STRIDE_WORDS - word_bounds[:-1]
    strides.ravel()[np.arange(len(words)) + np.repeat(shifts, word_counts)] = (
        _to_term_ids(words)
    )
    owners = np.repeat(np.arange(len(texts)), rows - 1)
    ordered, is_new = _sort_and_flag_distinct(strides)
    firsts = np.arange(len(owners)) + owners
    return Passages(
        strides, ordered * is_new, bounds, owners, firsts, words, word_bounds
    )


def _split_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The texts' bytes, zero outside words; which are in words; the words' starts and counts."""
    content, text_starts = to_terminated_bytes(pc.utf8_lower(texts), 0)
    in_word = _IS_WORD_BYTE.take(content)
    leads = np.flatnonzero(content >= 0xC2)
    lead, second = content[leads], content[leads + 1]
    for first, lowest, highest, length in _UTF8_PUNCTUATION_RANGES:
        marks = leads[(lead == first) & (second >= lowest) & (second <= highest)]
        in_word[marks[:, None] + np.arange(length)] = False
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_start[leads[(lead >= _FIRST_IDEOGRAPH) & (lead <= _LAST_IDEOGRAPH)]] = True
    starts = np.flatnonzero(is_start & in_word)
    word_counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    return content * in_word, in_word, starts, word_counts


def _hash_words(content: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word."""
    powers = np.cumprod(np.full(len(content), _HASH_BASE, np.uint64))
    sums = np.add.reduceat(powers * content, starts)
    # Bring every word's powers to the same start, wherever the word lies.
    return (
        sums * powers[::-1][starts] * np.uint64(pow(_HASH_BASE, -len(content), 1 << 64))
    )


def _to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> (64 - TERM_BITS), 1).astype(np.int32)


def _sort_and_flag_distinct(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row sorted, and which of its cells differ from the one before."""
    terms = np.sort(terms, axis=1)
    is_new = np.ones(terms.shape, bool)
    is_new[:, 1:] = terms[:, 1:] != terms[:, :-1]
    return terms, is_new


def _count_passages(counts: np.ndarray, rows: pa.RecordBatch) -> None:
    """Count the passages that hold each term, and all passages under the padding term."""
    terms, is_new = _sort_and_flag_distinct(cut_passages(rows["text"]).terms())
    np.add.at(counts, terms[is_new & (terms > 0)].astype(np.intp), 1)
    counts[0] += len(terms)
