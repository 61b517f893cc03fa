"""Tests for text statistics and robust covariance against plain Python and NumPy references."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from casemill.llm.quality import QualityRules, compute_text_statistics
from casemill.llm.robust_covariance import (
    RobustCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from casemill.storage import materialize
from tests.event_log import measured
from tests.llm import quality_by_numpy
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_table,
    documents,
    make_docs_from_texts,
    prose,
    collect_records,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "#|",
        "🧊",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "<c> ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += EDGE_CASE_TEXTS
    stats = collect_records(
        compute_text_statistics(
            with_conflicting_columns(make_docs_from_texts(spark, texts)), ["doc_id"]
        )
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in stats] == [
        reference_counts(text) for text in texts
    ]


def test_chi_square_quantiles_match_tabulated_values():
    quantiles = [chi_square_quantile(0.975, dof) for dof in (1, 2, 5, 6)]
    assert quantiles == pytest.approx([5.024, 7.378, 12.833, 14.449], abs=0.002)


def distances_by_sorting(points: np.ndarray, support_fraction: float) -> np.ndarray:
    n_features = points.shape[1]
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )
    distances = ((points - np.median(points, axis=0)) ** 2).sum(axis=1)
    for _ in range(50):
        nearest = points[np.argsort(distances)[: int(support_fraction * len(points))]]
        centered = points - nearest.mean(axis=0)
        inv_cov = np.linalg.inv(np.cov(nearest.T))
        distances = (
            np.einsum("ni,ij,nj->n", centered, inv_cov, centered) / consistency_factor
        )
    return distances


def test_robust_distances_detect_clustered_outliers(spark, monkeypatch):
    """The outliers are within the range of each feature and violate only their correlation."""
    monkeypatch.setattr("casemill.operators.groups.BROADCAST_ROWS", 0)
    rng = np.random.default_rng(4)
    inliers = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 2400)
    contaminated = np.vstack([inliers, rng.normal([1.6, -1.6], 0.1, (600, 2))])
    shifted = rng.normal([6, 3], [1.0, 0.5], (1000, 2))
    x, y = np.vstack([contaminated, shifted]).T
    groups = ["tilted"] * len(contaminated) + ["shifted"] * len(shifted)
    table = pa.table({"doc_id": range(len(x)), "x": x, "y": y, "g": groups})
    points_df = spark.createDataFrame(table).selectExpr(
        "*", "1D AS weight", "1D AS precision"
    )

    estimator = RobustCovariance(
        dict.fromkeys("xy", lit(0.0)), prior_rows=1, tolerance=0.02
    )
    scored_df = estimator.distances(materialize(points_df, "points"), "g")
    actual = collect_sorted_table(scored_df)["distance"].to_numpy()
    expected = np.concatenate(
        [
            distances_by_sorting(group_points, 0.6)
            for group_points in (contaminated, shifted)
        ]
    )
    assert np.median(abs(np.sqrt(actual) - np.sqrt(expected))) < 0.08

    threshold = chi_square_quantile(0.999, 2)
    centered = contaminated - contaminated.mean(axis=0)
    classical_distances = np.einsum(
        "ni,ij,nj->n", centered, np.linalg.inv(np.cov(contaminated.T)), centered
    )
    assert (actual[2400:3000] > threshold).all() and (
        classical_distances[2400:] < threshold
    ).all()
    assert (np.delete(actual, np.s_[2400:3000]) > threshold).mean() < 0.01


def test_drops_low_quality_docs_and_keeps_docs_typical_of_their_source(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed, 120).replace(" ", "|| ")

    good_rows = [(prose(n, 60 + n), "xx", "web") for n in range(500)]
    good_rows += [(make_table_text(n), "xx", "tables") for n in range(250)]
    good_rows += [(prose(1, 80), None, None), (prose(2, 30_000), "rare", "web")]
    good_rows += [(f"Same line.\n{prose(3, 60)}\nSame line.", "xx", "web")]
    bad_texts = [
        make_table_text(99),
        prose(4, 90).upper(),
        prose(5, 90).replace(" ", "$$$ "),
        prose(6, 49),
    ]
    bad_texts += [*EDGE_CASE_TEXTS, prose(7, 40) * 2]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*good_rows, *[(text, "xx", "web") for text in bad_texts]]
        )
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, *good_rows[1])])
    )

    filtered_df = QualityRules().apply(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_table(filtered_df)["doc_id"].to_pylist() == [
        0,
        *range(len(good_rows)),
        None,
    ]


def make_sentences(seed: int, period_ratio: float, capital_ratio: float) -> str:
    """Generate 300 words, with the given fractions ending in a period and starting with a capital."""
    rng, words = random.Random(seed), prose(seed, 300).replace(".", "").split()
    period_indices, capital_indices = (
        rng.sample(range(300), round(300 * ratio))
        for ratio in (period_ratio, capital_ratio)
    )
    words = [
        word.title() if i in capital_indices else word for i, word in enumerate(words)
    ]
    return " ".join(word + "." * (i in period_indices) for i, word in enumerate(words))


def test_drops_correlation_outliers_and_duplicates_do_not_bias_fit(spark):
    """Period and capital ratios each range from 5% to 25% of words, but are tightly correlated."""
    rng = random.Random(5)
    ratios = [rng.uniform(0.05, 0.25) for _ in range(300)]
    typical = [
        make_sentences(n, x, x + rng.uniform(-0.01, 0.01)) for n, x in enumerate(ratios)
    ]
    near_duplicates = [
        typical[0].replace(" ta ", f" {prose(n, 1).strip('.')} ", 1) for n in range(300)
    ]
    inliers = [
        *typical,
        *near_duplicates,
        *[typical[0]] * 300,
        make_sentences(301, 0.1, 0.1),
    ]
    outliers = [make_sentences(302, 0.1, 0.2), make_sentences(303, 0.2, 0.1)]
    verdicts = collect_sorted_table(
        QualityRules().verdicts(make_docs_from_texts(spark, inliers + outliers))
    )
    assert verdicts["kept"].to_pylist() == [True] * len(inliers) + [False] * 2
    assert not any(verdicts["base_failed"].to_pylist())


def test_verdicts_with_default_settings_match_numpy_reference(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    group_key = concat("lang", "source").alias("group")
    counts = collect_sorted_table(
        compute_text_statistics(docs, ["doc_id", group_key])
    ).to_pandas()
    counts = counts.query("n_words >= 50 and 2 * n_repeat_words <= n_words")
    counts = counts.drop_duplicates(["group", "family"])
    verdicts = collect_sorted_table(
        QualityRules().verdicts(docs.where(docs.doc_id.isin(counts.doc_id.tolist())))
    )
    expected_distances = quality_by_numpy.reference_distances(counts)
    is_kept = expected_distances <= chi_square_quantile(QualityRules().coverage, 6)
    assert (
        verdicts["kept"].to_pylist() == is_kept.tolist() and 0.8 < is_kept.mean() < 0.98
    )
    assert (
        np.median(abs(verdicts["distance"].to_numpy() - np.sqrt(expected_distances)))
        < 0.08
    )


def test_logs_when_fit_does_not_converge(spark, caplog):
    points_df = spark.range(50).selectExpr(
        "pow(id, 3) x", "0 g", "1D weight", "1D precision"
    )
    RobustCovariance({"x": lit(0.0)}, max_steps=1).distances(points_df, "g")
    assert "not settled in 1 steps" in caplog.text


def test_fit_iterations_have_bounded_plan_size(spark, tmp_path):
    """Plan size matters even for small inputs: the driver rebuilds the plan after every shuffle."""
    docs = make_docs_from_texts(spark, [prose(n, 60 + n) for n in range(30)])
    with measured(spark, tmp_path) as metrics:
        QualityRules().verdicts(docs)
    assert 0 < metrics.longest_plan < 75_000
