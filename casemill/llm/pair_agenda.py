"""Merging characters into the pieces of a vocabulary, best-scoring adjacent pair first.

A text's agenda holds its adjacent pairs of symbols that form a piece, by that piece's score. The
best pair is taken off and merged, the leftmost on a tie, and the new symbol's two pairs are put
on, until none is left. One long text keeps its agenda in a heap. Many short ones keep theirs in the
rows of an array, and take their turns together.

Pieces are ranked by falling score, and equal scores share a rank.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

# The id of a place where no piece starts.
NO_PIECE = -1

_NO_RANK = np.iinfo(np.int32).max


def merge_pairs(text: str, ranks: Mapping[str, int]) -> list[str]:
    """The symbols that are left of one text, in n log n time and about 200 bytes per character.

    Pairs that a merge has outdated stay on the agenda, and are skipped when they come up.
    """
    length, rank_of = len(text), ranks.get
    # A symbol is known by its start, and has no end once it is merged into its left neighbour.
    ends = list(range(1, length + 1))
    previous = list(range(-1, length))
    agenda = [
        (rank, start, start + 1, start + 2)
        for start in range(length - 1)
        if (rank := rank_of(text[start : start + 2])) is not None
    ]
    heapify(agenda)
    while agenda:
        _, start, middle, end = heappop(agenda)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := rank_of(text[previous[start] : end])) is not None:
            heappush(agenda, (rank, previous[start], start, end))
        if end < length and (rank := rank_of(text[start : ends[end]])) is not None:
            heappush(agenda, (rank, start, end, ends[end]))
    return [text[start:end] for start, end in enumerate(ends) if end]


class PairTable(NamedTuple):
    """The sorted ``keys`` of all pairs of ids that form a piece, with its id and its rank.

    The last entry stands for every other pair.
    """

    keys: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ids: Mapping[str, int], ranks: Mapping[str, int]) -> PairTable:
        entries = [
            (ids[piece[:cut]] << 32 | ids[piece[cut:]], own, ranks[piece])
            for piece, own in ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in ids and piece[cut:] in ids
        ]
        entries = np.array([*entries, (np.iinfo(np.int64).max, NO_PIECE, _NO_RANK)])
        keys, *others = entries[entries[:, 0].argsort()].T
        return cls(keys.copy(), *[values.astype(np.int32) for values in others])

    def merge_rows(self, characters: np.ndarray) -> np.ndarray:
        """Merge each row of ids. A piece's id is left where it starts, and ``NO_PIECE`` behind."""
        # A last column without a piece keeps the rows apart.
        symbols = np.pad(characters, ((0, 0), (0, 1)), constant_values=NO_PIECE).astype(
            np.int64
        )
        agendas = np.full(symbols.shape, _NO_RANK, np.int32)
        cells = symbols.ravel()
        ranks = agendas.ravel()
        merged = np.empty(symbols.size, np.int32)
        previous = np.arange(-1, len(cells) - 1)
        following = np.arange(1, len(cells) + 1)

        def put_on(left: np.ndarray | slice, right: np.ndarray | slice) -> None:
            keys = cells[left] << 32 | cells[right]
            entries = self.keys.searchsorted(keys)
            entries[self.keys[entries] != keys] = -1
            merged[left], ranks[left] = self.ids[entries], self.ranks[entries]

        put_on(slice(-1), slice(1, None))
        rows = np.arange(len(symbols))
        while len(rows):
            best = rows * symbols.shape[1] + agendas.take(rows, axis=0).argmin(axis=1)
            has_pair = ranks[best] != _NO_RANK
            rows, best = rows[has_pair], best[has_pair]
            absorbed = following[best]
            after = following[absorbed]
            cells[best], cells[absorbed], ranks[absorbed] = (
                merged[best],
                NO_PIECE,
                _NO_RANK,
            )
            following[best], previous[after] = after, best
            put_on(previous[best], best)
            put_on(best, after)
        return symbols[:, :-1]
