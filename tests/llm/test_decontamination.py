"""Tests for benchmark decontamination.

Checks latent retrieval against exact linear algebra, and leak detection on a synthetic corpus
with injected benchmark items.
"""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from casemill.llm import passages
from casemill.llm.cell_index import CellIndex, find_nearest_cells, normalize_rows
from casemill.llm.decontamination import Decontamination
from casemill.llm.item_search import MAX_ANSWER_GAP, MatchThresholds, lcs_length
from casemill.llm.latent_space import LatentSpace, Vocabulary, latent_directions
from casemill.llm.phrase_index import PhraseIndex, PhraseHashes
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_from_texts,
    prose,
    collect_records,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [prose(5000 + n, 14 + n % 60) for n in range(240)]


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string, solution string", rows)


def make_contaminated_text(seed: int, passage: str) -> str:
    return f"{prose(seed, seed % 90)} {passage} {prose(-seed - 1000, seed % 70)}"


def perturb_text(seed: int, text: str) -> str:
    """Replace every fifth word, insert a few extra words, and change case and punctuation."""
    filler = iter(prose(9000 + seed, 200).split())
    words = [
        next(filler) if i % 5 == 2 else word for i, word in enumerate(text.split())
    ]
    words = [f"“{w}” {next(filler)}" if i % 9 == 4 else w for i, w in enumerate(words)]
    return ", ".join(words).upper()


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where documents 0-239 contain the item with their ID, perturbed if odd."""
    leaks = [
        make_contaminated_text(n, perturb_text(n, text) if n % 2 else text)
        for n, text in enumerate(BENCHMARK_ITEMS)
    ]
    return make_docs_from_texts(
        spark, [*leaks, *[prose(n, 300) for n in range(300, 500)], *EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 32 << 10])
def test_detects_verbatim_and_perturbed_items_without_false_positives(
    spark, corpus, block_bytes
):
    items = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    detector = Decontamination(items, block_bytes=block_bytes)
    verdicts = collect_records(detector.verdicts(corpus))
    leaks = verdicts[: len(BENCHMARK_ITEMS)]
    clean = verdicts[len(BENCHMARK_ITEMS) :]
    assert all(
        (row["item_id"], row["overlap"]) == (row["doc_id"], 1) for row in leaks[::2]
    )
    assert np.mean([row["item_id"] == row["doc_id"] for row in leaks[1::2]]) >= 0.95
    assert len(clean) == 200 + len(EDGE_CASE_TEXTS) and not any(
        row["contaminated"] for row in clean
    )


def test_retrieval_recall_against_exhaustive_search(spark, corpus):
    items = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    docs = corpus.where("doc_id % 2 = 1 AND doc_id < 48")
    retrieved = set(
        collect_tuples(Decontamination(items).matches(docs).select("doc_id", "item_id"))
    )
    baseline = Decontamination(items, thresholds=MatchThresholds(cosine=-np.inf))
    exhaustive = set(collect_tuples(baseline.matches(docs).select("doc_id", "item_id")))
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(exhaustive) > 20


def test_retrieval_recall_with_latent_space_fitted_on_small_sample(spark, corpus):
    """Check only perturbed items, since verbatim quotes are detected without the latent space."""
    items = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    is_perturbed = "doc_id % 2 = 1 AND doc_id < 240"
    sampled_df = (
        Decontamination(items, sample_documents=10).matches(corpus).where(is_perturbed)
    )
    baseline = Decontamination(items, thresholds=MatchThresholds(cosine=-np.inf))
    baseline_df = baseline.matches(corpus.where(is_perturbed).repartition(4))
    retrieved, exhaustive = (
        set(collect_tuples(df.select("doc_id", "item_id")))
        for df in (sampled_df, baseline_df)
    )
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(exhaustive) > 100


@pytest.mark.parametrize(
    "thresholds", [MatchThresholds(), MatchThresholds(cosine=np.inf)]
)
def test_detects_partial_quotes_at_every_offset_regardless_of_cosine(spark, thresholds):
    words = prose(8000, 70).split()
    filler = [f"name{n}" for n in range(48)]
    cases = list(
        product((12, 13, 19), range(32), range(passages.STRIDE_WORDS), (0, 20))
    )
    texts = [
        " ".join(filler[:before] + words[start : start + length] + filler[:after])
        for length, start, before, after in cases
    ]
    items = benchmark(spark, [*enumerate(BENCHMARK_ITEMS), (-1, " ".join(words))])
    matches = Decontamination(items, thresholds=thresholds).matches(
        make_docs_from_texts(spark, texts)
    )
    expected = [(n, -1) for n, (length, *_) in enumerate(cases) if length >= 13]
    assert_same_rows(matches.select("doc_id", "item_id"), expected)


def test_quotes_do_not_cross_document_or_item_boundaries(spark):
    words = [f"word{n}" for n in range(128)]
    items = benchmark(spark, [(1, " ".join(words[:64])), (2, " ".join(words[64:]))])
    doc_words = [["other"] * 24 + words[:8], words[8:16], words[56:72], words[64:77]]
    matches = Decontamination(items).matches(
        make_docs_from_texts(spark, map(" ".join, doc_words)).coalesce(1)
    )
    assert_same_rows(matches.select("doc_id", "item_id"), [(3, 2)])


def test_partial_question_match_requires_answer(spark):
    question = "which river flows through both vienna and budapest before it reaches the black sea"
    partial_question = "what river flows past both vienna and budapest into that sea"
    rows = [
        (1, question, "the Danube"),
        (1, question, "the Danube"),
        (2, None),
        (None, ""),
    ]
    detector = Decontamination(benchmark(spark, rows), answer="solution")
    texts = {
        1: f"{partial_question}? The Danube.",
        2: f"{partial_question}? The Rhine.",
    }
    texts[None] = f"{prose(1, 40_000)} {question}"
    rows = [(n, make_contaminated_text(3, text)) for n, text in texts.items()] * 2 + [
        (None, None)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = detector.apply(docs)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id"), [(2,), (2,), (None,)])


def test_detects_item_surrounded_by_repeated_word(spark, corpus):
    texts = [
        f"{'spam ' * offset}{BENCHMARK_ITEMS[0]} {'spam ' * 40}"
        for offset in range(20, 36)
    ]
    docs = corpus.union(documents(spark, [(-1, text) for text in texts]))
    verdicts = (
        Decontamination(benchmark(spark, enumerate(BENCHMARK_ITEMS)))
        .verdicts(docs)
        .where("doc_id = -1")
    )
    assert_same_rows(verdicts.select("item_id"), [(0,)] * len(texts))


def test_detects_short_items_among_rare_words(spark, corpus):
    """A 6-9 word item contributes little TF-IDF weight to a passage of otherwise unique words."""
    items = [prose(7000 + n, 6 + n % 4) for n in range(120)]
    unique_filler = [
        " ".join(f"name{n}x{i}" for i in range(32 + n % 16))
        for n in range(len(items) + 1)
    ]
    leaks = [
        (-1 - n, f"{unique_filler[n]} {item} {unique_filler[n + 1]}")
        for n, item in enumerate(items)
    ]
    detector = Decontamination(benchmark(spark, enumerate(items)))
    matches = detector.matches(corpus.union(documents(spark, leaks))).where(
        "overlap = 1"
    )
    assert_same_rows(
        matches.select("doc_id", "item_id"), [(-1 - n, n) for n in range(len(items))]
    )


def test_widely_scattered_words_do_not_match_short_item(spark):
    item = "name the largest moon of the planet saturn"
    texts = [" then ".join(item.split()), " then and then again ".join(item.split())]
    verdicts = Decontamination(benchmark(spark, [(1, item)])).verdicts(
        make_docs_from_texts(spark, texts)
    )
    assert_same_rows(verdicts.select("doc_id", "contaminated"), [(0, True), (1, False)])


SHORT_BENCHMARK_ITEMS = [
    (1, "Hexafluorophosphate?", None),
    (2, "Define photosynthesis", None),
    (3, "Capital of Liechtenstein?", "Vaduz"),
    (4, "Largest moon of Saturn?", None),
    (5, "Who wrote Pride and Prejudice?", "Jane Austen"),
    (6, "水的化学式是什么", None),
]


def test_detects_very_short_items_verbatim_at_every_offset(spark, corpus):
    leaks, clean = [], []
    for (item_id, item, answer), offset in product(
        SHORT_BENCHMARK_ITEMS, range(passages.STRIDE_WORDS + 1)
    ):
        suffix = prose(offset, 40 * (offset % 2))
        leaks.append(
            (
                -item_id,
                f"{prose(item_id, offset)} {item.upper()} {answer or ''} {suffix}",
            )
        )
    for _, item, answer in SHORT_BENCHMARK_ITEMS[1:5]:
        words = item.split()
        near_misses = [
            " then ".join(words),
            " ".join(words[::-1]),
            " ".join(words[:-1]),
            words[-1],
        ]
        clean += [(-9, f"{text} {answer or ''}") for text in near_misses]
    docs = corpus.where("doc_id >= 400").union(
        documents(spark, leaks + clean).coalesce(1)
    )
    matches = Decontamination(
        benchmark(spark, SHORT_BENCHMARK_ITEMS), answer="solution"
    ).matches(docs)
    expected = [(doc_id, -doc_id, 1, True) for doc_id, _ in leaks]
    assert_same_rows(
        matches.select("doc_id", "item_id", "overlap", "has_answer"), expected
    )


def test_common_question_match_requires_nearby_answer(spark):
    gap = "um " * MAX_ANSWER_GAP
    texts = [
        f"Who is he? {suffix}"
        for suffix in ("Isambard Brunel", f"{gap} Isambard Brunel")
    ]
    texts += ["Who is he, who is he, who is he: Isambard Brunel. Who is he?"]
    texts += [
        f"Who is he? {suffix}"
        for suffix in (f"{gap} um Isambard Brunel", "Isambard", "")
    ]
    texts += ["Isambard Brunel"]
    detector = Decontamination(
        benchmark(spark, [(1, "Who is he?", "Isambard Brunel")]), "solution"
    )
    verdicts = collect_records(
        detector.verdicts(make_docs_from_texts(spark, texts).coalesce(1))
    )
    actual = [(row["contaminated"], row["n_undecided"]) for row in verdicts]
    assert actual == [(True, 0)] * 3 + [(False, 1)] * 3 + [(False, 0)]


def test_common_word_items_are_reported_without_dropping_documents(spark, caplog):
    """The long words in the third item are common only in this corpus."""
    texts = [f"{prose(n, 20)} of the Terms Conditions 1 2 3 4 5 6" for n in range(600)]
    docs = make_docs_from_texts(spark, [*texts, "the terms of Hexafluorophosphate"])
    items = [
        "the",
        "of the",
        "terms & conditions",
        "1 2 3 4 5 6",
        "of hexafluorophosphate",
        "none",
    ]
    detector = Decontamination(benchmark(spark, enumerate(items)))
    expected_report = [
        (0, 0, 601),
        (1, 0, 600),
        (2, 0, 600),
        (3, 0, 600),
        (4, 1, 0),
        (5, 0, 0),
    ]
    assert_same_rows(detector.item_report(docs), expected_report)
    assert (
        detector.apply(docs).count() == 600 and "such as [0, 1, 2, 3, 5]" in caplog.text
    )


def test_breaks_ties_by_lowest_item_id(spark):
    items = benchmark(
        spark,
        [
            (9, BENCHMARK_ITEMS[0]),
            (4, BENCHMARK_ITEMS[1]),
            (7, BENCHMARK_ITEMS[1]),
            (2, BENCHMARK_ITEMS[2] + " more"),
        ],
    )
    verdicts = Decontamination(items).verdicts(
        make_docs_from_texts(spark, [" ".join(BENCHMARK_ITEMS[:3])])
    )
    assert_same_rows(verdicts.select("n_items", "item_id", "overlap"), [(4, 4, 1)])


def test_phrase_index_matches_brute_force_ngram_search():
    rng = random.Random(11)
    items, texts = (
        [rng.choices("ab", k=rng.randrange(length_limit)) for _ in range(30)]
        for length_limit in (8, 25)
    )

    def iter_ngrams(word_lists, get_lengths):
        offsets = np.cumsum([0, *map(len, word_lists)]).tolist()
        for offset, words in zip(offsets, word_lists):
            for length in get_lengths(words):
                for i in range(len(words) - length + 1):
                    yield offset + i, words[i : i + length]

    item_ngrams = [
        ngram
        for ngram in iter_ngrams(items, lambda words: [min(len(words), 4)])
        if ngram[1]
    ]
    pairs = product(iter_ngrams(texts, lambda words: range(1, 5)), item_ngrams)
    item_passages, text_passages = (
        passages.cut_passages(pa.array(map(" ".join, x))) for x in (items, texts)
    )
    matches = PhraseIndex.of(item_passages, 4).find(PhraseHashes.of(text_passages))
    assert_same_rows(
        matches.T.tolist(), [(a, b) for (a, left), (b, right) in pairs if left == right]
    )


def test_cell_index_recall_is_at_least_90_percent(spark, corpus):
    distractors = [prose(20_000 + n, 14 + n % 60) for n in range(4000)]
    detector = Decontamination(
        benchmark(spark, enumerate(BENCHMARK_ITEMS + distractors))
    )
    (index,) = detector.indexes(corpus)
    cells = index.cells
    single_cell = cells._replace(
        centres=cells.centres[:1], bounds=cells.bounds[[0, -1]]
    )
    texts = pa.array(
        make_contaminated_text(n, perturb_text(n, text))
        for n, text in enumerate(BENCHMARK_ITEMS)
    )
    retrieved, exhaustive = (
        {
            (n, match["item_id"])
            for n, doc_matches in enumerate(results.to_pylist())
            for match in doc_matches
        }
        for results in (
            index.search(texts),
            index._replace(cells=single_cell).search(texts),
        )
    )
    assert len(cells.centres) > 1000 and sorted(cells.numbers) == list(
        range(len(index.norms))
    )
    assert retrieved <= exhaustive and len(retrieved) >= 0.9 * len(exhaustive)
    assert sum(doc_id == item_id for doc_id, item_id in retrieved) >= 0.95 * len(
        BENCHMARK_ITEMS
    )


def test_comparisons_scale_with_square_root_of_index_size():
    def mean_comparisons(n_vectors: int) -> float:
        vectors = normalize_rows(
            np.random.default_rng(n_vectors).normal(size=(n_vectors, 24))
        )
        cells = CellIndex.fit(
            vectors[100:],
            16,
            lambda centroids: find_nearest_cells(centroids, vectors[100:], 1)[:, 0],
        )
        return cells.comparisons(vectors[:100]).mean()

    assert mean_comparisons(16_100) < 4.6 * mean_comparisons(1_100)


def test_empty_benchmark_flags_no_documents(spark):
    docs = make_docs_from_texts(spark, ["some text", None])
    verdicts = Decontamination(benchmark(spark, [])).verdicts(docs)
    assert_same_rows(verdicts.select("contaminated", "n_items"), [(False, 0)] * 2)


def test_tokenization_ignores_case_and_punctuation_and_splits_ideographs():
    batch = passages.cut_passages(
        pa.array(["Él «dijo»—OK", "", "él dijo ok", "漢字。漢"])
    )
    punctuated, empty, plain, chinese = (
        row[row > 0].tolist() for row in batch.strides[batch.firsts]
    )
    assert punctuated == plain and len(set(punctuated)) == 3 and empty == []
    assert len(chinese) == 3 and chinese[0] == chinese[2] != chinese[1]


def test_distributed_decomposition_approximates_truncated_svd(spark):
    texts = [prose(seed, 100) for seed in range(60)]
    docs = (
        make_docs_from_texts(spark, texts).withColumn("weight", lit(1.0)).repartition(3)
    )
    passage_freqs = passages.PassageFrequencies.of(docs)
    batch = passages.cut_passages(pa.array(texts))
    idf = passage_freqs.idf()
    n_passages = passage_freqs.passages
    terms = batch.terms()
    distinct_terms = np.union1d(terms, 0)
    term_freqs = (terms[:, :, None] == distinct_terms).sum(axis=1)
    assert n_passages == len(terms)
    doc_freqs = (term_freqs > 0).sum(axis=0)[1:]
    assert idf[distinct_terms[1:]] == pytest.approx(
        np.log1p((n_passages + 1) / (doc_freqs + 1))
    )

    vocabulary = Vocabulary.of(batch, idf)
    directions = latent_directions(docs, vocabulary, 20, 1)
    tfidf = term_freqs * idf[distinct_terms]
    dot_products = vocabulary.products(terms[1:], terms[:-1])
    assert dot_products == pytest.approx((tfidf[1:] * tfidf[:-1]).sum(axis=1), abs=1e-6)
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    optimal_energy = (np.linalg.svd(tfidf, compute_uv=False)[:20] ** 2).sum()
    assert (
        0.9 * optimal_energy
        < ((tfidf @ directions) ** 2).sum()
        <= optimal_energy * 1.001
    )

    latent = normalize_rows(
        LatentSpace.around(vocabulary, directions, 200).project(batch)
    )
    errors = latent @ latent.T - tfidf @ tfidf.T
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.9 / 200**0.5


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(10)
    for _ in range(300):
        a, b = (rng.choices(range(5), k=rng.randrange(40)) for _ in range(2))
        lengths = [0] * (len(b) + 1)
        for a_term in a:
            prev_row = lengths[:]
            for j, b_term in enumerate(b, 1):
                lengths[j] = max(
                    prev_row[j], lengths[j - 1], prev_row[j - 1] + (a_term == b_term)
                )
        assert lcs_length(a, b) == lengths[-1]


def test_latent_space_is_fitted_on_all_documents(spark):
    """The decomposition is exact with so few terms, so omitting a document would be detected."""
    item = prose(1, 14)
    texts = [prose(seed, 10 + seed % 60) for seed in range(1200)]
    docs = make_docs_from_texts(spark, texts)
    (index,) = Decontamination(benchmark(spark, [(0, item)]), rank=4).indexes(docs)
    vocabulary = index.space.vocabulary

    def mean_gram_matrix(input_texts: list[str]) -> np.ndarray:
        terms = passages.cut_passages(pa.array(input_texts)).terms()
        tfidf = np.zeros((len(terms), len(index.space.vectors)))
        indices = np.arange(len(terms))[:, None], vocabulary.columns[terms]
        np.add.at(
            tfidf, indices, vocabulary.idf[terms] / vocabulary.norms(terms)[:, None]
        )
        tfidf[:, 0] = 0
        return tfidf.T @ tfidf / len(terms)

    expected = np.linalg.eigh(
        mean_gram_matrix([item]) + mean_gram_matrix(texts)
    ).eigenvectors[:, :-5:-1]
    assert abs(expected.T @ index.space.vectors[:, :4]) == pytest.approx(
        np.eye(4), abs=0.01
    )
