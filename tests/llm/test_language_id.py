"""Tests for language identification on held-out texts in synthetic languages."""

import math
import random
import re

import numpy as np
import pytest

from casemill.errors import ConfigError
from casemill.llm.language_id import (
    MAX_LANGUAGES,
    LanguageIdModel,
    codewords,
    compute_decoding_losses,
)
from tests.llm.corpus import (
    documents,
    evaluate_on_texts,
    prose,
    with_conflicting_columns,
)

SYLLABLES = [c + v for c in "bdklmnrst" for v in "aeiou"]
LANGUAGES = {
    f"l{n}": " ".join(random.Random(n).sample(SYLLABLES, 12)) for n in range(7)
}
LANGUAGES["greek"] = "κα λη με ρα σου το"


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdModel:
    """Fit a model on imbalanced data: the first language has 10x the texts and is downsampled."""
    labels = [*LANGUAGES] * 30 + ["l0"] * 270
    rows = [(n, prose(n, 80, LANGUAGES[lang]), lang) for n, lang in enumerate(labels)]
    rows += [
        (None, None, "silent"),
        (None, "123", "silent"),
        (None, "unlabelled", None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    return LanguageIdModel.fit(docs, documents_per_language=50)


@pytest.mark.parametrize(("words", "accuracy"), [(40, 1.0), (4, 0.9)])
def test_classifies_held_out_texts_case_insensitively(spark, model, words, accuracy):
    labels = [*LANGUAGES] * 25
    texts = [
        prose(10_000 + n, words, LANGUAGES[lang]).upper()
        for n, lang in enumerate(labels)
    ]
    predictions = evaluate_on_texts(spark, texts, model.predict)
    assert (
        np.mean([row["lang_pred"] == lang for row, lang in zip(predictions, labels)])
        >= accuracy
    )
    assert all(0 < row["score"] <= 1 for row in predictions)


def test_scores_full_text_and_flags_even_mix_as_ambiguous(spark, model):
    l1_text, l2_text = (prose(1, 20_000, LANGUAGES[lang]) for lang in ("l1", "l2"))
    texts = [
        l1_text[:9000],
        f"{l1_text[:9000]} {l2_text[:9000]}",
        f"{l1_text[:9000]} {l2_text * 12}",
        l1_text[:9000],
    ]
    pure, mixed, mostly_l2, repeated = evaluate_on_texts(spark, texts, model.predict)
    assert (pure["lang_pred"], pure["is_ambiguous"]) == (
        "l1",
        False,
    ) and pure == repeated
    assert mixed["is_ambiguous"] and mixed["score"] < pure["score"]
    assert mostly_l2["lang_pred"] == "l2"


def test_texts_without_letters_are_undetermined(spark, model):
    *no_letters, unseen_script = evaluate_on_texts(
        spark, [None, "", " 12 + 🧊 ", "漢"], model.predict
    )
    assert no_letters == [{"lang_pred": "und", "score": 0.0, "is_ambiguous": True}] * 3
    assert unseen_script["lang_pred"] in LANGUAGES and unseen_script["is_ambiguous"]
    assert evaluate_on_texts(spark, [], model.predict) == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "only", "one")], "one")]
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    (prediction,) = evaluate_on_texts(
        spark, ["text"], LanguageIdModel.fit(documents(spark, rows)).predict
    )
    assert prediction["lang_pred"] == expected


def reference_ngram_buckets(text: str) -> list[int]:
    symbols = re.sub(rb"[^a-z\x80-\xff]+", b" ", f"{text.lower()} ".encode())
    values = bytes(symbol - 32 for symbol in symbols)
    return [
        (int.from_bytes(values[max(end - n, 0) : end]) + n) * 0x9E3779B1 % 2**32 >> 16
        for end in range(1, len(values) + 1)
        for n in (2, 3, 4)
    ]


def reference_prediction(model: LanguageIdModel, text: str) -> dict:
    buckets = reference_ngram_buckets(text)
    margins = [
        sum(map(float, row[buckets])) / (len(buckets) + 12) for row in model.weights
    ]
    margins = [max(-1, min(margin, 1)) for margin in margins]
    losses = sorted(
        (
            sum(
                weight * math.exp(-bit * m)
                for weight, bit, m in zip(weights, codeword, margins)
            ),
            lang,
        )
        for lang, codeword, weights in zip(
            model.languages, model.codewords, model.reliability
        )
    )
    (best_loss, lang), (second_loss, _) = losses[:2]
    score = pytest.approx(
        1 / sum(math.exp(4 * (best_loss - loss)) for loss, _ in losses), abs=1e-4
    )
    return {
        "lang_pred": lang,
        "score": score,
        "is_ambiguous": best_loss > 0.75 * second_loss,
    }


def test_predictions_match_python_reference(spark, model):
    texts = [
        prose(n, 1 + n % 30, syllables)
        for n, syllables in enumerate(LANGUAGES.values())
    ]
    texts += [f"{a} -- 12 {b.upper()}!" for a in texts for b in texts] + [" a", "é🧊 x"]
    assert evaluate_on_texts(spark, texts, model.predict) == [
        reference_prediction(model, t) for t in texts
    ]


def test_fit_deduplicates_training_texts(spark):
    rows = [
        (n, prose(n, 80, LANGUAGES[lang]), lang)
        for n, lang in enumerate(["l1", "l2"] * 40)
    ]
    docs = documents(spark, rows).select("text", "lang")
    notice_exprs = ["'All rights reserved'", "'l1'"]
    baseline_model, duplicates_model = (
        LanguageIdModel.fit(
            docs.union(spark.range(copies).selectExpr(*notice_exprs)), 30
        )
        for copies in (1, 3_000_000)
    )
    assert np.array_equal(baseline_model.weights, duplicates_model.weights)
    held_out = [prose(1000 + n, 30, LANGUAGES["l1"]) for n in range(30)]
    assert {
        row["lang_pred"]
        for row in evaluate_on_texts(spark, held_out, duplicates_model.predict)
    } == {"l1"}


def test_tie_resolves_to_first_language(spark):
    tied_model = LanguageIdModel(
        ["B", "a"], codewords(2), np.zeros((1, 1 << 16)), np.ones((2, 1))
    )
    expected = {"lang_pred": "B", "score": 0.5, "is_ambiguous": True}
    assert evaluate_on_texts(spark, ["text"], tied_model.predict) == [expected]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ConfigError):
        LanguageIdModel.fit(
            documents(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )


@pytest.mark.parametrize(("languages", "wrong_bits"), [(4, 1), (5, 3), (40, 3)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    code = codewords(languages)
    margins = code.copy()
    margins[:, :wrong_bits] *= -9
    uniform_weights = np.full(code.shape, 1 / code.shape[1])
    assert compute_decoding_losses(margins, code, uniform_weights).argmin(
        axis=1
    ).tolist() == list(range(languages))


def test_decoding_ignores_unreliable_bits():
    code = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[0.5, -1.0]])
    assert compute_decoding_losses(margins, code, np.full((2, 2), 0.5)).argmin() == 1
    assert (
        compute_decoding_losses(margins, code, np.array([[1, 0], [0.5, 0.5]])).argmin()
        == 0
    )
