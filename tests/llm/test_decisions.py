"""Tests that per-document decisions apply correctly when there are too many to broadcast.

All texts and credentials are synthetic.
"""

import pytest

from casemill.llm.documents import prepare_decision_join, key_columns, exclude_documents
from casemill.llm.secret_scan import SecretScanner
from casemill.llm.simhash import NearDuplicateDetector
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns

CLEAN_DOCS = [(n, prose(n, 60)) for n in range(1, 40)]


@pytest.fixture(params=[10**6, 0], ids=["behind_a_bloom_filter", "all_shuffled"])
def too_many_to_broadcast(request, monkeypatch, set_conf):
    monkeypatch.setattr("casemill.operators.groups.BROADCAST_ROWS", 0)
    monkeypatch.setattr("casemill.operators.joins.BLOOM_KEYS", request.param)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def assert_remaining_docs(spark, transform, extra_rows, expected):
    docs = with_conflicting_columns(documents(spark, CLEAN_DOCS + extra_rows))
    result = transform(docs)
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text"), CLEAN_DOCS + expected)


def test_join_input_is_prefiltered_to_matching_documents(spark, monkeypatch):
    monkeypatch.setattr("casemill.operators.groups.BROADCAST_ROWS", 2)
    docs = documents(spark, CLEAN_DOCS)
    split = prepare_decision_join(
        docs, docs.where("doc_id % 10 = 0").select(*key_columns()), "named"
    )
    assert_same_rows(split.concerned.select("doc_id"), [(10,), (20,), (30,)])
    assert split.others.count() == len(CLEAN_DOCS) - 3


def test_drops_rejected_documents(spark, too_many_to_broadcast):
    def drop_junk(docs):
        return exclude_documents(
            docs, docs.where("text = 'junk' OR text IS NULL").select(*key_columns())
        )

    extra_rows = [
        (1, "junk"),
        (None, "junk"),
        (None, "fine"),
        (None, "fine"),
        (50, None),
    ]
    assert_remaining_docs(spark, drop_junk, extra_rows, [(None, "fine")] * 2)


def test_keeps_one_document_per_duplicate_group(spark, too_many_to_broadcast):
    duplicates = [
        CLEAN_DOCS[0],
        (50, CLEAN_DOCS[1][1]),
        (None, CLEAN_DOCS[2][1].upper()),
    ]
    assert_remaining_docs(spark, NearDuplicateDetector().apply, duplicates, [])


def test_masks_secrets_in_candidate_and_non_candidate_documents(
    spark, too_many_to_broadcast
):
    extra_rows = [
        (None, "token=made-up-credential"),
        (50, f"key {'ab' * 8}"),
        (51, None),
    ] * 2
    masked = [(None, "token=[SECRET]"), (50, "key [SECRET]"), (51, None)] * 2
    assert_remaining_docs(spark, SecretScanner().redact, extra_rows, masked)
