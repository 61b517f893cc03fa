"""Test the corpus queries on the sample tables against pure-Python reference implementations."""

import hashlib
import html
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from casemill.llm import queries
from casemill.llm.secret_scan import BASE_RULES
from tests.helpers import read_records
from tests.llm import test_pii, test_secret_scan
from tests.llm.corpus import collect_records
from tests.llm.test_language_models import reference_unigram_scores
from tests.llm.test_quality import COUNT_COLUMNS, reference_counts
from tests.llm.test_simhash import (
    distance,
    fingerprint_in_python,
    reference_connected_components,
)


@pytest.fixture(scope="module")
def docs(sample_folder) -> list[dict]:
    return sorted(
        read_records(sample_folder, "documents"), key=lambda doc: doc["doc_id"]
    )


@pytest.fixture
def run(spark, sample_folder, docs):
    """Return a function that runs a job and pairs each document with its output row."""
    return lambda job: list(
        zip(docs, collect_records(job(spark, sample_folder)), strict=True)
    )


def assign_fold(doc: dict, num_folds: int) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % num_folds


@pytest.mark.parametrize(
    ("job", "find"),
    [
        (queries.personal_data, test_pii.spans_by_regex),
        (
            queries.secrets,
            lambda text: test_secret_scan.reference_spans(text, BASE_RULES),
        ),
    ],
)
def test_span_reports_match_reference(run, job, find):
    for doc, row in run(job):
        spans = find(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["spans"] == serialized
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        counts = {
            name[2:]: count for name, count in row.items() if name.startswith("n_")
        }
        assert counts == {
            kind: sum(span[0] == kind for span in spans) for kind in counts
        }


def test_source_mix_is_within_one_document_of_each_target(run):
    rows = [row for _, row in run(queries.source_mix)]
    for source in {row["source"] for row in rows}:
        source_rows = [row for row in rows if row["source"] == source]
        assert source_rows[0]["source_size"] == sum(row["size"] for row in source_rows)
        deviation = abs(
            sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        )
        assert deviation < max(row["size"] for row in source_rows)


def test_quality_verdicts_match_labels(run, sample_folder):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(sample_folder, "labels")
    }
    label_matches = []
    for doc, row in run(queries.quality_verdicts):
        counts = reference_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[-1] > counts[0])
        if doc["doc_id"] in labels and not row["base_failed"]:
            label_matches.append(row["kept"] == labels[doc["doc_id"]])
    assert np.mean(label_matches) >= 0.99


def test_language_detection_accuracy_on_held_out_fold(run):
    results = run(queries.languages)
    assert all(row["held_out"] == (assign_fold(doc, 3) == 1) for doc, row in results)
    assert (
        np.mean([r["lang_pred"] == doc["lang"] for doc, r in results if r["held_out"]])
        >= 0.99
    )


def test_main_texts_extracts_article_content(spark, sample_folder):
    rows_by_id = {
        row.page_id: row for row in queries.main_texts(spark, sample_folder).collect()
    }
    for page in read_records(sample_folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        assert rows_by_id[page["page_id"]][1:] == (page["url"], text, len(text))


def test_model_scores_match_reference(run, docs):
    results = run(queries.model_scores)
    train_texts = [doc["text"] for doc in docs if assign_fold(doc, 7) != 2]
    columns = ("n_tokens", "n_known", "train_tokens", "base_score")
    expected = reference_unigram_scores([doc["text"] for doc in docs], train_texts)
    assert [tuple(row[name] for name in columns) for _, row in results] == expected
    assert (
        np.median([row["bits_per_byte"] for _, row in results if row["held_out"]]) < 2.5
    )


def test_near_duplicates_match_reference(run):
    results = run(queries.near_duplicates)
    hashes = {doc["doc_id"]: fingerprint_in_python(doc["text"]) for doc, _ in results}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if distance(hashes[a], hashes[b]) <= 4
    ]
    components = reference_connected_components(hashes, edges)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in hashes.items()
    ]
    assert [tuple(row.values()) for _, row in results] == expected


def test_benchmark_leaks_counts_contained_items(run, sample_folder):
    items = [item["text"] for item in read_records(sample_folder, "benchmark")]
    for doc, row in run(queries.benchmark_leaks):
        assert row["n_items"] == sum(item in doc["text"] for item in items)
