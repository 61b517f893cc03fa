"""Task-level search for one block of benchmark items in a batch of texts.

Candidates are retrieved from the latent space cell index, then rechecked against the same cosine
threshold using exact TF-IDF vectors. A candidate is confirmed if enough of the item's words appear
in order around it, measured by longest common subsequence (LCS). A lower threshold applies if the
item's answer follows. Verbatim quotes and complete short items are also found by exact lookup,
since a few matching words in a passage may not reach the cosine threshold.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casemill.llm.batches import iter_slices
from casemill.llm.cell_index import CellIndex
from casemill.llm.latent_space import LatentSpace
from casemill.llm.passages import STRIDE_WORDS, Passages, cut_passages
from casemill.llm.phrase_index import PhraseIndex, PhraseHashes

# Number of trailing words used as the answer when an item has no explicit one, as in a cloze item.
CLOSING_WORDS = 4

# Number of consecutive item words that count as a quote. Any such span fits within one passage.
QUOTE_WORDS = 13

# Maximum number of words, such as "the answer is", between a short item and its answer.
MAX_ANSWER_GAP = 8

# Batch size for cell index searches (in passages) and exact cosine computation (in pairs).
_SEARCH_ROWS = 8192

# Maximum ratio of a paraphrase's word count and TF-IDF norm to those of the original.
_DILUTION_RATIO = 2

MATCH_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("is_decided", pa.bool_()),
        ("overlap", pa.float64()),
        ("cosine", pa.float64()),
        ("has_answer", pa.bool_()),
        ("near_word", pa.int64()),
    ]
)


class MatchThresholds(NamedTuple):
    """Thresholds for selecting candidates, confirming them and ruling out chance matches.

    ``cosine`` is the minimum cosine similarity of a candidate. It is scaled down proportionally
    for passages with more than twice the item's TF-IDF norm, because the cosine of a verbatim copy
    inside such a passage drops in the same way.

    ``overlap`` is the fraction of an item passage's words that must appear in order within a
    window of twice its length. ``overlap_with_answer`` applies instead if the answer follows.
    A paraphrase must retain at least ``words`` words, so shorter items only match verbatim.

    ``bits`` is the minimum surprisal of an item's words, plus those of its explicit answer if that
    follows. Matches below it are undecided. At 32 bits, an item occurs by chance in one of four
    million 1,000-word documents.
    """

    cosine: float = 0.25
    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    words: int = 6
    bits: float = 32.0


class ItemIndex(NamedTuple):
    """A search index over benchmark ``items`` and their explicit ``answers``.

    ``bits`` holds item surprisal in its first row and answer surprisal in its second. ``cells``
    indexes the item passages listed in ``queries``, and ``norms`` holds the TF-IDF norm of every
    item passage.
    """

    item_ids: list[int | None]
    items: Passages
    answers: Passages
    bits: np.ndarray
    answer_hashes: np.ndarray
    phrases: PhraseIndex
    space: LatentSpace
    cells: CellIndex
    queries: np.ndarray
    norms: np.ndarray
    thresholds: MatchThresholds

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list of ``MATCH_TYPE`` structs per text, with the best match per item found."""
        corpus = cut_passages(texts)
        phrases = PhraseHashes.of(corpus)
        starts, item_starts = self.phrases.find(phrases)
        pairs = np.stack([corpus.holding(starts), self.items.holding(item_starts)])
        is_short = _word_counts(self.items, self.items.owners[pairs[1]]) < QUOTE_WORDS
        confirmed = chain(
            self._whole_items(corpus, phrases, starts[is_short], pairs[:, is_short]),
            self._in_order(
                corpus, np.unique(pairs[:, ~is_short], axis=1), are_quotes=True
            ),
            self._in_order(corpus, self._candidates(corpus), are_quotes=False),
        )
        best_matches = [{} for _ in range(len(texts))]
        for passage, item, overlap, cosine, has_answer in confirmed:
            text_idx = corpus.owners[passage]
            bits = self.bits[: 1 + has_answer, item].sum()
            near_word = (
                int(corpus.firsts[passage] - corpus.bounds[text_idx]) * STRIDE_WORDS
            )
            match = (
                bool(bits >= self.thresholds.bits),
                overlap,
                cosine,
                has_answer,
                near_word,
            )
            best_matches[text_idx][item] = max(
                best_matches[text_idx].get(item, match), match
            )
        results = [
            [(self.item_ids[item], *match) for item, match in matches.items()]
            for matches in best_matches
        ]
        return pa.array(results, pa.list_(MATCH_TYPE))

    def _candidates(self, corpus: Passages) -> np.ndarray:
        """Return (corpus, item) passage pairs that pass both the latent and exact cosine checks."""
        min_cosine = self.thresholds.cosine
        vocabulary = self.space.vocabulary
        candidates = []
        item_cutoffs = (min_cosine * _DILUTION_RATIO * self.norms).astype(np.float32)
        for batch in iter_slices(len(corpus.owners), _SEARCH_ROWS):
            passages = corpus.only(batch)
            passage_cutoffs = (min_cosine * vocabulary.norms(passages.terms())).astype(
                np.float32
            )
            pairs = self.cells.search(
                self.space.project(passages),
                passage_cutoffs,
                item_cutoffs[self.queries],
            )
            pairs[1] = self.queries[pairs[1]]
            pair_cutoffs = np.minimum(passage_cutoffs[pairs[0]], item_cutoffs[pairs[1]])
            pairs[0] += batch.start
            candidates.append(
                pairs[:, self._projections(corpus, pairs) >= pair_cutoffs]
            )
        return np.hstack([np.zeros((2, 0), int), *candidates])

    def _projections(self, corpus: Passages, pairs: np.ndarray) -> np.ndarray:
        """Return each pair's scalar projection of the passage's TF-IDF vector onto the item's."""
        dot_products = np.empty(pairs.shape[1])
        for batch in iter_slices(len(dot_products), _SEARCH_ROWS):
            pair_terms = (
                corpus.only(pairs[0, batch]).terms(),
                self.items.only(pairs[1, batch]).terms(),
            )
            dot_products[batch] = self.space.vocabulary.products(*pair_terms)
        return dot_products / self.norms[pairs[1]]

    def _cosines(self, corpus: Passages, pairs: np.ndarray) -> list[float]:
        passages, inverse_indices = np.unique(pairs[0], return_inverse=True)
        norms = self.space.vocabulary.norms(corpus.only(passages).terms())
        return (
            (self._projections(corpus, pairs) / norms[inverse_indices])
            .round(3)
            .tolist()
        )

    def _in_order(
        self, corpus: Passages, pairs: np.ndarray, are_quotes: bool
    ) -> Iterator[tuple]:
        """Yield ``(passage, item, overlap, cosine, has_answer)`` for each pair confirmed by LCS."""
        items, thresholds = self.items, self.thresholds
        for passage, query, cosine in zip(
            *pairs.tolist(), self._cosines(corpus, pairs)
        ):
            text_idx = corpus.owners[passage]
            row = corpus.firsts[passage]
            item = items.owners[query]
            item_row = items.firsts[query]
            query_terms = _get_terms(items, item, item_row, item_row + 2).tolist()
            context_terms = _get_terms(corpus, text_idx, row - 1, row + 3).tolist()
            min_length = max(
                thresholds.words, thresholds.overlap_with_answer * len(query_terms)
            )
            if match_length := _windowed_lcs_length(
                query_terms, context_terms, QUOTE_WORDS if are_quotes else min_length
            ):
                overlap = match_length / len(query_terms)
                item_end = row + items.bounds[item + 1] - item_row
                answer_window = _get_terms(
                    corpus, text_idx, row - 1, item_end + 2
                ).tobytes()
                item_suffix = _get_terms(items, item)[-CLOSING_WORDS:].tobytes()
                has_answer = (
                    _get_terms(self.answers, item).tobytes() or item_suffix
                ) in answer_window
                if are_quotes or has_answer or overlap >= thresholds.overlap:
                    yield passage, item, overlap, cosine, has_answer

    def _whole_items(
        self,
        corpus: Passages,
        phrases: PhraseHashes,
        starts: np.ndarray,
        pairs: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the best exact match of each short item per text, in the format of ``_in_order``.

        A common item can match at many positions, so the check over ``starts`` is vectorized.
        """
        text_indices = corpus.owners[pairs[0]]
        items = self.items.owners[pairs[1]]
        answer_lengths = _word_counts(self.answers, items)
        text_ends = phrases.text_ends(starts)
        ends = starts + _word_counts(self.items, items)
        has_answer = answer_lengths == 0
        for gap in range(MAX_ANSWER_GAP + 1):
            answer_spans = np.minimum(
                [ends + gap, ends + gap + answer_lengths], text_ends
            )
            has_answer |= phrases.hashes(*answer_spans) == self.answer_hashes[items]
        order = np.argsort(~has_answer, kind="stable")
        best_hits = order[
            np.unique(
                (text_indices * len(self.item_ids) + items)[order], return_index=True
            )[1]
        ]
        for hit, cosine in zip(best_hits, self._cosines(corpus, pairs[:, best_hits])):
            yield pairs[0, hit], items[hit], 1.0, cosine, bool(has_answer[hit])


def lcs_length(pattern: list[int], text: list[int]) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-parallel algorithm (2004)."""
    position_masks: dict[int, int] = defaultdict(int)
    for i, term in enumerate(pattern):
        position_masks[term] |= 1 << i
    unmatched = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(pattern) - unmatched.bit_count()


def _windowed_lcs_length(pattern: list[int], text: list[int], min_length: float) -> int:
    """Return the maximum ``lcs_length`` over sliding windows, or 0 if it is below ``min_length``.

    The window size is the maximum length of a paraphrase. Without this limit, the few common words
    of a short item would appear in order by chance.
    """
    upper_bound = lcs_length(pattern, text)
    best = 0
    window_size = _DILUTION_RATIO * len(pattern)
    if upper_bound < min_length:
        return 0
    for start in range(max(len(text) - window_size, 0) + 1):
        best = max(best, lcs_length(pattern, text[start : start + window_size]))
        if best == upper_bound:
            break
    return best if best >= min_length else 0


def _word_counts(passages: Passages, text_indices: np.ndarray) -> np.ndarray:
    return passages.word_bounds[text_indices + 1] - passages.word_bounds[text_indices]


def _get_terms(
    passages: Passages, text_idx: int, start_row: int = 0, end_row: float = math.inf
) -> np.ndarray:
    """Return the terms of one text, optionally limited to strides in ``[start_row, end_row)``."""
    text_start, text_end = passages.bounds[text_idx : text_idx + 2]
    terms = passages.strides[max(start_row, text_start) : min(end_row, text_end)]
    return terms[terms > 0]
