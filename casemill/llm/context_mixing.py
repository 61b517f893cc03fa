"""A byte-level language model using online logistic context mixing (Mahoney, 2005).

Bytes are encoded with a Huffman code over hexadecimal digits, so a common byte takes four binary
decisions instead of eight. Each bit is predicted in three steps:

1. Contexts of several orders (the preceding digits) are looked up in a table of corpus counts, and
   each gives the log-odds of the bit. Every context in the corpus has its own slot.
2. A mixer computes their weighted sum. A gate selects the weight set from the bit's position in
   its digit and the count of the highest-order context.
3. An adaptive probability map (APM), piecewise linear in the log-odds, refines the result.

The executors aggregate byte and context counts over all training texts, and the initial mixer and
APM weights are fitted to those counts. Both keep adapting during scoring: after each block they
take a gradient step on its coding cost. Every text starts from the same weights and is predicted
only from its own prefix, so its score is a true probability that is independent of partitioning
and of other rows.

A null text is treated as empty and costs only its terminator. Duplicate rows are counted each time.
With no training texts, every byte costs eight bits.
"""

from __future__ import annotations

import heapq
import math
import zlib
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from casemill.llm.batches import (
    pack_histories,
    map_texts,
    iter_slices,
    sum_over_tasks,
    to_terminated_bytes,
)

# Context lengths, in Huffman code digits.
ORDERS = (1, 2, 3, 5)

# Exclusive upper bound on context ids. An id is a leading one followed by the context's digits.
_CONTEXT_NUMBERS = 2 * 16 ** ORDERS[-1]

# Text terminator; this byte never occurs in valid UTF-8.
END = 0xFF

# Number of digits between weight updates, and number of texts scored per batch.
BLOCK_DIGITS = 256
_SIDE_BY_SIDE = 24

_LEARNING_RATE = 0.002
_LARGEST_STEP = 0.1

# Counts of the highest-order context at which the gate switches to the next weight set.
_GATE_COUNTS = (1, 16, 256)

# Knots of the APM, in log-odds; the last one also bounds the cost of a bit.
_KNOTS = np.array([1.0, 3.0, 16.0], np.float32)

# Quantization step for storing log-odds as int8, and the additive smoothing for both bit counts.
_ODDS_UNIT = np.float32(1 / 12)
_PSEUDO_COUNT = 0.4

# L2 penalty pulling the initial weights toward their defaults, which dominate when counts are low.
_RIDGE = 10.0

# A fit has converged once no weight changes by more than this.
_TOLERANCE = 1e-4

_NO_DIGIT = 16


class Predictors(NamedTuple):
    """Prediction lookup tables: the code of each byte, the slot of each context, the log-odds of a
    digit's four bits packed into one integer per slot and digit, and the gate of each slot.
    """

    code: np.ndarray
    slots: np.ndarray
    odds: np.ndarray
    gates: np.ndarray


class Weights(NamedTuple):
    """Mixer weights indexed by (order, text, gate, bit) and APM slopes indexed by (knot, text)."""

    mixer: np.ndarray
    slopes: np.ndarray


class _BitOutcomes(NamedTuple):
    """Regression ``inputs``, with the ``counts`` of zero and one bits observed for each row."""

    inputs: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ContextMixingModel:
    """A language model of raw texts or, with ``as_words``, of their ASCII-lowercased words.

    Word mode normalizes whitespace, so its scores are comparable with those of word-level models.
    """

    predictors: Broadcast
    start: Weights
    as_words: bool

    @classmethod
    def fit(cls, training_df: DataFrame, as_words: bool = False) -> ContextMixingModel:
        """Fit a model on exact context counts of the ``text`` column, one slot per context.

        Texts are split into two folds, with all duplicates of a text in the same fold. The initial
        weights are chosen to best predict each fold from the other; evaluated on its own counts,
        the highest-order context would overfit.
        """
        texts_df = training_df.select("text")

        def count_bytes(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            content, _ = to_terminated_bytes(
                _preprocess_texts(batch["text"], as_words), END
            )
            counts += np.bincount(content, minlength=256)

        def find_contexts(occurrences: np.ndarray, batch: pa.RecordBatch) -> None:
            history, _, _ = _encode_digits(
                code, _preprocess_texts(batch["text"], as_words)
            )
            for chunk in iter_slices(len(history)):
                np.add.at(
                    occurrences,
                    _context_ids(history[chunk], ORDERS[-1]).astype(np.intp),
                    1,
                )

        def count_contexts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            _count_contexts(
                code, slots, counts, _preprocess_texts(batch["text"], as_words)
            )

        code = build_huffman_code(sum_over_tasks(texts_df, count_bytes, (256,)))
        slots = _assign_slots(
            np.flatnonzero(sum_over_tasks(texts_df, find_contexts, (_CONTEXT_NUMBERS,)))
        )
        counts = sum_over_tasks(texts_df, count_contexts, (2, int(slots.max()) + 1, 16))
        _aggregate_lower_orders(slots, counts)

        start = _fit_initial_weights(code, slots, counts)
        predictors = _build_predictors(code, slots, counts.sum(axis=0))
        return cls(
            training_df.sparkSession.sparkContext.broadcast(tuple(predictors)),
            start,
            as_words,
        )

    def score(self, text: Column | str) -> Column:
        """Return a struct of the text's ``bits``, ``bits_per_byte`` and ``log10_probability``.

        The terminator counts as one byte.
        """
        predictors_bc = self.predictors
        start = self.start
        as_words = self.as_words

        def score_batch(texts: pa.Array) -> pa.Array:
            texts = _preprocess_texts(texts, as_words)
            bits = compute_code_lengths(Predictors(*predictors_bc.value), start, texts)
            columns = {
                "bits": bits,
                "bits_per_byte": bits / (pc.binary_length(texts).to_numpy() + 1),
                "log10_probability": -bits * math.log10(2),
            }
            return pa.record_batch(columns).to_struct_array()

        return_type = "bits double, bits_per_byte double, log10_probability double"
        return map_texts(text, score_batch, return_type, chunk_bytes=2 << 20)


def build_huffman_code(byte_counts: np.ndarray) -> np.ndarray:
    """Build a complete 16-ary Huffman code, with one right-padded row of digits per byte."""
    smoothing = 1 + byte_counts.sum() // 8192
    subtrees = [
        (int(count + smoothing), [byte]) for byte, count in enumerate(byte_counts)
    ]
    heapq.heapify(subtrees)
    codewords: list[list[int]] = [[] for _ in byte_counts]
    while len(subtrees) > 1:
        counts, members = zip(*[heapq.heappop(subtrees) for _ in range(16)])
        for digit, member_bytes in enumerate(members):
            for byte in member_bytes:
                codewords[byte].insert(0, digit)
        heapq.heappush(subtrees, (sum(counts), sum(members, [])))
    width = max(map(len, codewords))
    return np.array(
        [row + [_NO_DIGIT] * (width - len(row)) for row in codewords], np.uint8
    )


def compute_code_lengths(
    predictors: Predictors, start: Weights, texts: pa.Array
) -> np.ndarray:
    """Return each text's code length in bits, batching texts by length to minimize padding."""
    history, starts, sizes = _encode_digits(predictors.code, texts)
    bits = np.empty(len(texts))
    longest_first = np.argsort(-sizes)
    for offset in range(0, len(texts), _SIDE_BY_SIDE):
        batch = longest_first[offset : offset + _SIDE_BY_SIDE]
        bits[batch], _ = _read(predictors, start, history, starts[batch], sizes[batch])
    return bits


def _preprocess_texts(texts: pa.Array, as_words: bool) -> pa.Array:
    if not as_words:
        return texts
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return pc.binary_join(words, pa.scalar(" ", texts.type))


def _encode_digits(
    code: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each digit packed with the previous seven, plus each text's offset and length."""
    content, starts = to_terminated_bytes(texts, END)
    lengths = (code != _NO_DIGIT).sum(axis=1, dtype=np.uint8)
    sizes = np.add.reduceat(lengths.take(content), starts, dtype=np.int64)
    digits = code.take(content, axis=0).tobytes().translate(None, bytes([_NO_DIGIT]))
    starts = np.cumsum(sizes) - sizes
    return pack_histories(np.frombuffer(digits, np.uint8), starts, 4), starts, sizes


def _context_ids(history: np.ndarray, order: int) -> np.ndarray:
    """Return the id of each digit's context of the given order."""
    return (history >> 4) & ((1 << 4 * order) - 1) | (1 << 4 * order)


def _assign_slots(max_order_ids: np.ndarray) -> np.ndarray:
    """Assign slots to the given contexts and their suffixes; unseen contexts get empty slot 0."""
    seen = np.unique([_context_ids(max_order_ids << 4, order) for order in ORDERS])
    slots = np.zeros(_CONTEXT_NUMBERS, np.uint32)
    slots[seen] = np.arange(1, len(seen) + 1)
    return slots


def _cells(history: np.ndarray, order: int, slots: np.ndarray) -> np.ndarray:
    """Return each digit's flat table index: 16 times the slot of its context, plus the digit."""
    return (slots.take(_context_ids(history, order)) << 4) | (history & 15)


def _count_contexts(
    code: np.ndarray, slots: np.ndarray, counts: np.ndarray, texts: pa.Array
) -> None:
    """Add each text's highest-order contexts to the fold of ``counts`` selected by its checksum."""
    history, _, sizes = _encode_digits(code, texts)
    contents = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    fold_ids = np.repeat(
        np.array([zlib.crc32(text) % 2 for text in contents], np.uint8), sizes
    )
    for chunk in iter_slices(len(history)):
        fold_offsets = fold_ids[chunk].astype(np.intp) * counts[0].size
        np.add.at(
            counts.ravel(), fold_offsets + _cells(history[chunk], ORDERS[-1], slots), 1
        )


def _slots_by_order(slots: np.ndarray) -> np.ndarray:
    """Return one row per observed highest-order context: its suffixes' slots, then its own."""
    max_order_ids = np.flatnonzero(slots[16 ** ORDERS[-1] :])
    return np.stack(
        [slots[_context_ids(max_order_ids << 4, order)] for order in ORDERS], axis=1
    )


def _aggregate_lower_orders(slots: np.ndarray, fold_counts: np.ndarray) -> None:
    """Roll up the counts of the highest-order contexts into their suffixes, in place."""
    *lower_order_slots, max_order_slots = _slots_by_order(slots).T
    for counts, suffix_slots in product(fold_counts, lower_order_slots):
        np.add.at(counts, suffix_slots, counts[max_order_slots])


def _build_predictors(
    code: np.ndarray, slots: np.ndarray, counts: np.ndarray
) -> Predictors:
    log_odds = np.empty((len(counts), 16, 4), np.int8)
    branch_counts = counts.astype(np.float32)
    for bit in reversed(range(4)):
        zeros = branch_counts[:, 0::2]
        ones = branch_counts[:, 1::2]
        log_odds_one = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        log_odds_one = np.clip(np.rint(log_odds_one / _ODDS_UNIT), -127, 127).astype(
            np.int8
        )
        branch_log_odds = np.stack([-log_odds_one, log_odds_one], axis=2).reshape(
            len(counts), -1
        )
        log_odds[:, :, bit] = np.repeat(branch_log_odds, 8 >> bit, axis=1)
        branch_counts = zeros + ones
    gates = np.digitize(branch_counts[:, 0], _GATE_COUNTS).astype(np.uint8)
    return Predictors(code, slots, log_odds.view(np.uint32).ravel(), gates)


def _fit_initial_weights(
    code: np.ndarray, slots: np.ndarray, fold_counts: np.ndarray
) -> Weights:
    """Fit the mixer and then the APM to minimize the total coding cost of the training texts.

    With fixed weights, a bit's cost depends only on its digit and its highest-order context. The
    counts therefore give the exact total cost without another pass over the texts.
    """
    num_gates = len(_GATE_COUNTS) + 1
    order_slots = _slots_by_order(slots)
    folds = [
        (held_out, _build_predictors(code, slots, train))
        for held_out, train in zip(fold_counts, fold_counts[::-1])
    ]

    mixer = np.full((len(ORDERS), 1, num_gates, 4), 1 / len(ORDERS), np.float32)
    apm_outcomes = []
    for gate, bit in product(range(num_gates), range(4)):
        outcomes = [
            _collect_outcomes(held_out, predictors, order_slots, gate, bit)
            for held_out, predictors in folds
        ]
        weights = mixer[:, 0, gate, bit]
        weights[:] = _fit_logistic_regression(outcomes, weights)
        for inputs, counts in outcomes:
            apm_outcomes.append(
                _BitOutcomes(
                    np.clip((inputs @ weights)[:, None], -_KNOTS, _KNOTS), counts
                )
            )
    slopes = _fit_logistic_regression(
        apm_outcomes, (_KNOTS == _KNOTS[-1]).astype(np.float32)
    )
    return Weights(mixer, slopes[:, None])


def _collect_outcomes(
    counts: np.ndarray,
    predictors: Predictors,
    order_slots: np.ndarray,
    gate: int,
    bit: int,
) -> _BitOutcomes:
    """Return one weight set's training data: each order's log-odds of a one, and the bit counts."""
    order_slots = order_slots[predictors.gates[order_slots[:, -1]] == gate]
    branch_counts = (
        counts[order_slots[:, -1]].reshape(-1, 1 << bit, 2, 8 >> bit).sum(axis=3)
    )
    contexts, bit_prefixes = np.nonzero(branch_counts.any(axis=2))
    digits_with_bit_set = (2 * bit_prefixes + 1) * (8 >> bit)
    log_odds = predictors.odds.view(np.int8).reshape(-1, 16, 4)
    inputs = (
        log_odds[order_slots[contexts], digits_with_bit_set[:, None], bit] * _ODDS_UNIT
    )
    return _BitOutcomes(
        inputs, branch_counts[contexts, bit_prefixes].astype(np.float32)
    )


def _fit_logistic_regression(
    outcomes: list[_BitOutcomes], default: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, halving each step until the loss decreases."""

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        deviation = weights - default
        loss = _RIDGE * deviation @ deviation / 2
        gradient = _RIDGE * deviation
        hessian = _RIDGE * np.eye(len(deviation))
        for samples in outcomes:
            for chunk in iter_slices(len(samples.inputs), 1 << 14):
                inputs, (zeros, ones) = (
                    samples.inputs[chunk].astype(float),
                    samples.counts[chunk].T,
                )
                log_odds = inputs @ weights
                loss_one = np.logaddexp(0, -log_odds)
                p_one = np.exp(-loss_one)
                loss += (ones * loss_one + zeros * (loss_one + log_odds)).sum()
                gradient += (zeros * p_one - ones * (1 - p_one)) @ inputs
                hessian += inputs.T * ((zeros + ones) * p_one * (1 - p_one)) @ inputs
        return loss, np.linalg.solve(hessian, -gradient)

    weights = default.astype(float)
    loss, step = compute_loss_and_step(weights)
    while np.abs(step).max() > _TOLERANCE:
        next_loss, next_step = compute_loss_and_step(weights + step)
        if next_loss < loss:
            weights, loss, step = weights + step, next_loss, next_step
        else:
            step /= 2
    return weights.astype(np.float32)


def _read(
    predictors: Predictors,
    start: Weights,
    history: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, Weights]:
    """Return the code length and final weights of each text. Texts must be sorted longest first."""
    weights = Weights(*[np.repeat(param, len(sizes), axis=1) for param in start])
    bits = np.zeros(len(sizes))
    for block_start in range(0, sizes[0], BLOCK_DIGITS):
        num_active = np.count_nonzero(sizes > block_start)
        offsets = np.arange(block_start, block_start + BLOCK_DIGITS)
        block = history.take(starts[:num_active, None] + offsets, mode="clip")
        is_digit = offsets < sizes[:num_active, None]
        active_weights = Weights(*[param[:, :num_active] for param in weights])
        bits[:num_active] += _predict_and_update(
            predictors, active_weights, block, is_digit
        )
    return bits, weights


def _predict_and_update(
    predictors: Predictors, weights: Weights, block: np.ndarray, is_digit: np.ndarray
) -> np.ndarray:
    """Return the code length of one block of each text, and update ``weights`` in place.

    All log-odds are those of the observed bit. The mixer and APM are odd functions, so this gives
    the same probabilities as predicting a one.
    """
    cells = np.stack([_cells(block, order, predictors.slots) for order in ORDERS])
    packed = predictors.odds.take(cells) * is_digit
    log_odds = packed.view(np.int8).reshape(*cells.shape, 4).astype(np.float32)
    gates = np.eye(len(_GATE_COUNTS) + 1, dtype=np.float32) * _ODDS_UNIT
    gates = gates.take(predictors.gates.take(cells[-1] >> 4), axis=0)

    mixed = np.einsum("otdb,otdb->tdb", log_odds, gates @ weights.mixer)
    ramps = np.stack([np.clip(mixed, -knot, knot) for knot in _KNOTS])
    refined = np.einsum("ktdb,kt->tdb", ramps, weights.slopes)
    inverse_prob = 1 + np.exp(-np.clip(refined, -_KNOTS[-1], _KNOTS[-1]))

    log_odds /= 1 + np.exp(ramps[-1])
    mixer_gradient = gates.transpose(0, 2, 1) @ log_odds
    slope_gradient = np.einsum("ktdb,tdb->kt", ramps, 1 - 1 / inverse_prob) / 4
    for param, gradient in zip(weights, (mixer_gradient, slope_gradient)):
        param += np.clip(_LEARNING_RATE * gradient, -_LARGEST_STEP, _LARGEST_STEP)

    # Padding has zero log-odds, so subtract the exactly four bits that each padding digit added.
    return np.log2(inverse_prob).sum(axis=(1, 2)) - 4.0 * (~is_digit).sum(axis=1)
