"""Language identification with error-correcting output codes.

Each language gets a codeword of +1 and -1. For every bit, a binary linear classifier over hashed
byte n-grams is fitted by least squares to tell the languages of one sign from those of the other.
A text's margins are decoded to the nearest codeword under the loss-weighted rule of Escalera,
Pujol and Radeva (2010): a bit's exponential loss counts for a language as much as that bit is
reliable for it. If the runner-up is nearly as close, the text is flagged as ambiguous.

A prediction depends on the whole text and nothing else. A null text or one without a letter is
``und`` with score 0, as is every text if there was nothing to learn from. Training ignores rows
without a language or a letter. Repeated rows each get their prediction, and ties go to the
language that comes first by code point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    get,
    isnotnull,
    lit,
    xxhash64,
)

from casemill.errors import ConfigError
from casemill.llm.batches import (
    pack_histories,
    map_texts,
    iter_slices,
    sum_over_tasks,
    to_terminated_bytes,
)
from casemill.operators.groups import top_per_key
from casemill.storage import materialize

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 16

# More labels than this are refused, which bounds the counts that are collected.
MAX_LANGUAGES = 256

# Margins are averaged as if a text had this many more n-grams that say nothing.
_SMOOTHING_NGRAMS = 12

# How steeply the score falls with the decoding loss.
_SHARPNESS = 4.0

_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageIdModel:
    """``codewords`` and ``reliability`` have a row per language; ``weights`` has one per bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, documents_per_language: int = 5_000
    ) -> LanguageIdModel:
        """Learn from the ``text`` and ``lang`` of ``labelled``.

        Of each language's distinct texts, the ``documents_per_language`` with the lowest hashes are
        drawn. Every language weighs the same, however many rows it has, and a text counts once
        however often it was copied.
        """
        usable = labelled.select("text", "lang").where(
            isnotnull("lang") & col("text").rlike(r"\p{L}")
        )
        cutoffs = dict(
            _compute_hash_cutoffs(usable, documents_per_language)
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(cutoffs) > MAX_LANGUAGES:
            raise ConfigError(f"The labels name more than {MAX_LANGUAGES} languages")
        languages = sorted(cutoffs)
        code = codewords(len(languages))
        if not languages:
            return cls([], code, np.zeros((1, 1 << BUCKET_BITS), np.float32), code)

        label = (array_position(lit(languages), col("lang")) - 1).cast("int")
        cutoff = get(lit([cutoffs[language] for language in languages]), label)
        drawn = usable.where(xxhash64("text") <= cutoff).select(
            "text", label.alias("label")
        )
        sample = materialize(drawn.distinct(), "sample")

        counts = sum_over_tasks(
            sample, _count_ngrams, (len(languages), 1 << BUCKET_BITS)
        )
        weights = _fit_bit_classifiers(counts, code)
        hits = (
            sum_over_tasks(
                sample, partial(_count_correct_bits, weights, code), code.shape
            )
            + 1
        )
        return cls(languages, code, weights, hits / hits.sum(axis=1, keepdims=True))

    def predict(self, text: Column | str, min_lead: float = 0.25) -> Column:
        """A struct of ``lang_pred``, its ``score`` from 0 to 1, and ``is_ambiguous``.

        A text is ambiguous unless its best loss is below the runner-up's by the share ``min_lead``.
        """
        names = np.array([*self.languages, UNDETERMINED])
        code = self.codewords
        weights = self.weights
        reliability = self.reliability

        def decode(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            is_known = has_letter & (len(code) > 0)
            losses = compute_decoding_losses(
                _compute_margins(weights, texts), code, reliability
            )
            # Two hopeless codewords give even a model of no or one language a runner-up.
            losses = np.pad(losses, ((0, 0), (0, 2)), constant_values=1e6)
            best, second = np.sort(losses, axis=1)[:, :2].T
            score = 1 / np.exp(_SHARPNESS * (best[:, None] - losses)).sum(axis=1)
            columns = {
                "lang_pred": names[np.where(is_known, losses.argmin(axis=1), -1)],
                "score": score * is_known,
                "is_ambiguous": ~is_known | (best > (1 - min_lead) * second),
            }
            return pa.record_batch(columns).to_struct_array()

        return map_texts(
            text, decode, "lang_pred string, score double, is_ambiguous boolean"
        )


def codewords(languages: int) -> np.ndarray:
    """Every split of up to five languages; for more, the best separated of some random codes."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = [(1, *rest) for rest in product((-1, 1), repeat=languages - 1)]
        return np.array(splits[:-1], float).T
    shape = (languages, math.ceil(6 * math.log2(languages)))
    drawn = np.random.default_rng(0).choice((-1.0, 1.0), (200, *shape))
    return min(
        drawn, key=lambda code: (code @ code.T)[np.triu_indices(languages, 1)].max()
    )


def compute_decoding_losses(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Per text and language, the weighted mean of ``exp(-bit * margin)``.

    Margins are capped at the value of a sure bit, so no single classifier outvotes the others.
    """
    margins = np.clip(margins, -1, 1)
    positive = (reliability * (code > 0)).T
    negative = (reliability * (code < 0)).T
    return np.exp(-margins) @ positive + np.exp(margins) @ negative


def _compute_hash_cutoffs(labelled: DataFrame, count: int) -> DataFrame:
    """Each language with the highest of the ``count`` lowest hashes of its distinct texts.

    Hashes are spread evenly, so only a bottom range that holds over twice as many is ranked.
    """
    draws = labelled.select("lang", xxhash64("text").alias("draw")).distinct()
    draws = materialize(draws, "draws")
    sizes = broadcast(draws.groupBy("lang").count().limit(MAX_LANGUAGES + 1))
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    bottom = draws.join(sizes, "lang").where(expected_rank <= 2 * count + 100)
    return (
        top_per_key(bottom, ["lang"], ["draw"], count, "rank")
        .groupBy("lang")
        .max("draw")
    )


def _iter_ngram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Per stretch: the n-grams' buckets, a row per length; their texts; each text's first column.

    Texts are lower-cased, and each run of ASCII characters other than letters becomes one space.
    """
    content, starts = to_terminated_bytes(pc.utf8_lower(texts), _SPACE)
    # With the space as zero, the start of a text looks like the start of any other word.
    symbols = _LETTER_OR_SPACE.take(content) - _SPACE
    is_kept = symbols > 0
    is_kept[1:] |= symbols[:-1] > 0
    is_kept[starts] = True
    starts = starts - np.searchsorted(np.flatnonzero(~is_kept), starts)
    history = pack_histories(symbols[is_kept], starts, 8)
    for part in iter_slices(len(history)):
        hashes = [((history[part] & 256**n - 1) + n) * 0x9E3779B1 for n in NGRAM_BYTES]
        first, end = np.searchsorted(starts, [part.start + 1, part.stop]) - [1, 0]
        columns = np.maximum(starts[first:end] - part.start, 0)
        yield (np.stack(hashes) >> 32 - BUCKET_BITS).astype(np.intp), slice(
            first, end
        ), columns


def _count_ngrams(counts: np.ndarray, rows: pa.RecordBatch) -> None:
    for buckets, owners, starts in _iter_ngram_buckets(rows["text"]):
        sizes = np.diff(starts, append=buckets.shape[1])
        labels = np.repeat(rows["label"].to_numpy()[owners], sizes)
        np.add.at(counts.ravel(), (buckets + (labels << BUCKET_BITS)).ravel(), 1)


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Per bit, the least noisy n-gram weights whose mean over each language is that language's bit.

    An n-gram's noise is taken to be its mean frequency, as for Poisson counts.
    """
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    scaled = frequencies / (frequencies.mean(axis=0) + 1 / (counts.sum() + 1))
    overlap = scaled @ frequencies.T + 1e-3 * np.eye(len(code))
    return (np.linalg.solve(overlap, code).T @ scaled).astype(np.float32)


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(weights), len(texts)))
    ngrams = np.full(len(texts), _SMOOTHING_NGRAMS)
    for buckets, owners, starts in _iter_ngram_buckets(texts):
        sums[:, owners] += [
            np.add.reduceat(w.take(buckets).sum(axis=0), starts) for w in weights
        ]
        ngrams[owners] += len(NGRAM_BYTES) * np.diff(starts, append=buckets.shape[1])
    return (sums / ngrams).T


def _count_correct_bits(
    weights: np.ndarray, code: np.ndarray, hits: np.ndarray, rows: pa.RecordBatch
) -> None:
    labels = rows["label"].to_numpy()
    np.add.at(hits, labels, _compute_margins(weights, rows["text"]) * code[labels] > 0)
