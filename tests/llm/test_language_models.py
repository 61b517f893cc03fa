"""Tests for the context-mixing and unigram models against bit-by-bit and plain Python references."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from casemill.llm import context_mixing
from casemill.llm.context_mixing import (
    ContextMixingModel,
    Predictors,
    compute_code_lengths,
    build_huffman_code,
)
from casemill.llm.unigram import compute_unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_from_texts,
    evaluate_on_texts,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> ContextMixingModel:
    texts = [prose(seed, 200) for seed in range(400)]
    return ContextMixingModel.fit(
        make_docs_from_texts(spark, [*texts, None, ""]).repartition(3)
    )


def reference_code_length(model: ContextMixingModel, text: str) -> float:
    """Return the code length in bits, predicting P(bit = 1) before reading each bit, like a decoder."""
    code, context_slots, packed_odds, gates = model.predictors.value
    odds = packed_odds.view(np.int8).reshape(-1, 16, 4) / 12
    mixer, slopes = (weights[:, 0].astype(float) for weights in model.start)
    digits = [int(d) for byte in text.encode() + b"\xff" for d in code[byte] if d < 16]
    knots, total_bits, history = np.array([1, 3, 16]), 0.0, 0
    for block_start in range(0, len(digits), context_mixing.BLOCK_DIGITS):
        mixer_step = np.zeros_like(mixer)
        slope_step = np.zeros_like(slopes)
        for digit in digits[block_start : block_start + context_mixing.BLOCK_DIGITS]:
            contexts = [
                history % 16**order + 16**order for order in context_mixing.ORDERS
            ]
            slots = context_slots[contexts]
            for bit_pos in range(4):
                prefix_with_one = (digit >> 4 - bit_pos << 1 | 1) << 3 - bit_pos
                inputs = odds[slots, prefix_with_one, bit_pos]
                ramps = np.clip(
                    inputs @ mixer[:, gates[slots[-1]], bit_pos], -knots, knots
                )
                p_mixed, p_refined = 1 / (
                    1 + np.exp(-np.clip([ramps[-1], ramps @ slopes], -16, 16))
                )
                bit = digit >> 3 - bit_pos & 1
                total_bits -= math.log2(p_refined if bit else 1 - p_refined)
                mixer_step[:, gates[slots[-1]], bit_pos] += (bit - p_mixed) * inputs
                slope_step += (bit - p_refined) * ramps / 4
            history = history % 16**7 * 16 + digit
        mixer += np.clip(0.002 * mixer_step, -0.1, 0.1)
        slopes += np.clip(0.002 * slope_step, -0.1, 0.1)
    return total_bits


def test_batched_code_lengths_match_bit_by_bit_reference(spark, model):
    texts = [prose(1000 + size, size) for size in (1, 30, 150, 400)] + [
        "",
        "🧊 ABC " * 60,
    ]
    actual = [row["bits"] for row in evaluate_on_texts(spark, texts * 6, model.score)]
    assert actual == pytest.approx(
        [reference_code_length(model, text) for text in texts] * 6, rel=1e-3
    )
    assert actual[: len(texts)] * 6 == actual


@pytest.mark.parametrize("length", [100, 100_000])
def test_contexts_have_exact_counts_without_slot_collisions(spark, length):
    # Use random text, which has many more distinct contexts than prose.
    rng = random.Random(3)
    alphabet = [chr(code_point) for code_point in range(256)]
    texts = ["".join(rng.choices(alphabet, k=length)) for _ in range(4)]
    predictors = Predictors(
        *ContextMixingModel.fit(make_docs_from_texts(spark, texts)).predictors.value
    )
    first_bit_counts = defaultdict(lambda: [0, 0])
    for text in texts:
        digits = predictors.code[list(text.encode() + b"\xff")]
        history = 0
        for digit in digits[digits < 16].tolist():
            for order in context_mixing.ORDERS:
                first_bit_counts[history % 16**order + 16**order][digit >> 3] += 1
            history = history % 16**7 * 16 + digit

    assert len(predictors.gates) == len(first_bit_counts) + 1
    slots = predictors.slots[list(first_bit_counts)]
    odds = predictors.odds.view(np.int8).reshape(-1, 16, 4)
    assert (
        len(np.unique(slots))
        == np.count_nonzero(predictors.slots)
        == len(first_bit_counts)
    )
    zeros, ones = np.array(list(first_bit_counts.values())).T
    expected = np.clip(12 * np.log((ones + 0.4) / (zeros + 0.4)), -127, 127)
    assert np.abs(odds[slots, 8, 0] - expected).max() < 0.501
    assert not odds[0].any() and predictors.gates[0] == 0


def test_held_out_prose_scores_below_character_entropy_and_reversed_text(spark, model):
    text = prose(2000, 2000)
    char_probs = np.array(list(Counter(text).values())) / len(text)
    prose_score, reversed_score, empty_score, null_score = evaluate_on_texts(
        spark, [text, text[::-1], "", None], model.score
    )
    assert (
        prose_score["bits_per_byte"] < 0.6 * -(char_probs * np.log2(char_probs)).sum()
    )
    assert reversed_score["bits_per_byte"] > 1.5 * prose_score["bits_per_byte"]
    assert prose_score["log10_probability"] == pytest.approx(
        -prose_score["bits"] * math.log10(2)
    )
    assert empty_score == null_score and empty_score["bits"] > 0


def test_weights_adapt_to_out_of_distribution_text(model, monkeypatch):
    args = (
        Predictors(*model.predictors.value),
        model.start,
        pa.array([prose(1, 3000)[::-1]]),
    )
    adaptive_bits = compute_code_lengths(*args)
    monkeypatch.setattr(context_mixing, "_LEARNING_RATE", 0.0)
    assert adaptive_bits < 0.8 * compute_code_lengths(*args)


def test_initial_weights_are_trained_on_long_texts(spark):
    texts = [prose(seed, 4000) for seed in range(24)]
    assert min(map(len, texts)) > 16 << 10
    fitted = ContextMixingModel.fit(make_docs_from_texts(spark, texts))
    untrained_weights = ContextMixingModel.fit(make_docs_from_texts(spark, [])).start
    predictors = Predictors(*fitted.predictors.value)
    held_out = pa.array([prose(seed, 30) for seed in range(100, 200)])
    trained_bits = compute_code_lengths(predictors, fitted.start, held_out).sum()
    assert (
        trained_bits
        < 0.95 * compute_code_lengths(predictors, untrained_weights, held_out).sum()
    )


def test_duplicate_texts_do_not_inflate_long_context_weights(spark):
    # Random text can only be predicted from a long context if a duplicate leaks into the counts.
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghijklmno", k=500)) for _ in range(200)]
    fitted = ContextMixingModel.fit(make_docs_from_texts(spark, texts * 100))
    assert np.abs(fitted.start.mixer[-1, 0, 2]).max() < 0.03


def test_initial_weights_are_independent_of_partitioning(spark, model):
    texts = ["", None, *[prose(seed, 200) for seed in reversed(range(400))]]
    refitted = ContextMixingModel.fit(make_docs_from_texts(spark, texts).repartition(5))
    assert all(map(np.array_equal, refitted.start, model.start))


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = ContextMixingModel.fit(make_docs_from_texts(spark, []))
    scores = evaluate_on_texts(spark, EDGE_CASE_TEXTS, untrained.score)
    assert [row["bits_per_byte"] for row in scores] == [8.0] * len(EDGE_CASE_TEXTS)
    assert evaluate_on_texts(spark, [], untrained.score) == []


def test_word_model_ignores_case_and_whitespace(spark):
    word_model = ContextMixingModel.fit(
        make_docs_from_texts(spark, [prose(1, 500), None]), as_words=True
    )
    normalized, unnormalized, blank, null = evaluate_on_texts(
        spark, ["ta ne", " TA\n\tNe ", " ", None], word_model.score
    )
    assert normalized == unnormalized != blank == null


def test_huffman_code_is_complete_and_shorter_for_frequent_bytes():
    lengths = (build_huffman_code(10**6 // np.arange(1, 257) ** 2) < 16).sum(axis=1)
    assert (16.0**-lengths).sum() == 1 and lengths[0] == 1 < lengths[-1]


def reference_unigram_scores(texts: list, training_texts: list) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                )
            ),
        )
        for tokens in map(tokenize, texts)
    ]


@pytest.mark.parametrize(
    ("broadcast_bytes", "folds"), [(0, 3), (2000, 3), (10**6, 3), (2000, 1)]
)
def test_unigram_scores_match_reference_for_any_broadcast_size(
    spark, broadcast_bytes, folds
):
    texts = [
        *EDGE_CASE_TEXTS,
        " A É a é\n",
        "x" * 5000,
        "x" * 5000,
        *[prose(n, 90) for n in range(30)],
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "ONE unseen")]
    docs = with_conflicting_columns(documents(spark, rows))
    scores = compute_unigram_scores(
        docs, col("doc_id") % folds > 0, ["text"], broadcast_bytes
    ).collect()
    training_texts = [text for doc_id, text in rows if (doc_id or 0) % folds]
    assert len(scores) == len(rows)
    assert [row[1:] for row in scores] == reference_unigram_scores(
        [row.text for row in scores], training_texts
    )
