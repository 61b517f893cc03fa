"""Tests for weighted fair queueing against a single-queue simulation in plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from casemill.llm.mixing import Mixture, assign_round_robin_weights
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpus import documents, collect_records, with_conflicting_columns


def make_doc_row(doc_id: int | None, source: str | None, n_words: int) -> tuple:
    return doc_id, "w " * n_words, None, source


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = documents(
        spark,
        [make_doc_row(1, source, 1) for source in ["b", None, "🧊", "B", "￿", "b"]],
    )
    expected = [("B", 1.0), ("b", 2.0), ("￿", 3.0), ("🧊", 1.0), (None, 2.0)]
    assert_same_rows(assign_round_robin_weights(docs), expected)


def test_mix_order_matches_single_queue_simulation(spark, set_conf, monkeypatch):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("casemill.operators.groups.BROADCAST_ROWS", 0)
    rng = random.Random(2)
    weights = {"hot": 1, "cold": 3, None: 4}
    budget = 4000
    sources = [*weights, "hot", "hot"]
    doc_specs = {n: (rng.choice(sources), rng.randint(1, 30)) for n in range(400)}
    docs = documents(
        spark, [make_doc_row(n, *spec) for n, spec in doc_specs.items()]
    ).repartition(5)
    sort_keys = dict(
        collect_tuples(
            docs.select("doc_id", xxhash64(lit(7), "doc_id", xxhash64("text")))
        )
    )

    queue, words_by_source = [], Counter()
    for epoch in range(3):
        for doc_id in sorted(doc_specs, key=sort_keys.get):
            source, size = doc_specs[doc_id]
            words_by_source[source] += size
            queue.append(
                (
                    words_by_source[source] / (weights[source] * 500),
                    sort_keys[doc_id],
                    doc_id,
                    epoch,
                )
            )
    expected, total_words = [], 0
    for position, (_, _, doc_id, epoch) in enumerate(sorted(queue), 1):
        if (total_words := total_words + doc_specs[doc_id][1]) <= budget:
            expected.append((doc_id, position, epoch))

    mixture = Mixture(
        make_df(spark, "source string, weight int", weights.items()), budget, seed=7
    )
    mixed_df = mixture.apply(with_conflicting_columns(docs))
    assert mixed_df.columns == [
        *with_conflicting_columns(docs).columns,
        "mix_position",
        "mix_epoch",
    ]
    assert_same_rows(mixed_df.select("doc_id", "mix_position", "mix_epoch"), expected)


def test_unused_budget_of_small_sources_is_redistributed_iteratively(spark):
    """Source c cannot fill its half of the budget; b then cannot fill its share of the remainder."""
    sources = ["a"] * 84 + ["b"] * 15 + ["c"]
    docs = documents(
        spark, [make_doc_row(n, source, 10) for n, source in enumerate(sources)]
    )
    usage = collect_records(Mixture(assign_round_robin_weights(docs)).usage(docs))
    targets = {"a": 520, "b": 450, "c": 30}
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(targets)
    assert {
        s: sum(row["taken"] for row in usage if row["source"] == s) for s in "abc"
    } == targets
    assert all(row["taken"] == 10 * row["copies"] <= 30 for row in usage)


def test_usage_includes_every_edge_case_row(spark):
    rows = [
        make_doc_row(1, "a", 5),
        make_doc_row(1, "a", 5),
        make_doc_row(None, "a", 2),
        make_doc_row(2, "unweighted", 9),
    ]
    rows += [
        (3, None, None, "a"),
        make_doc_row(4, None, 0),
        make_doc_row(5, "a", 60_000),
    ]
    weights = make_df(
        spark, "source string, weight int", [("a", 1), ("a", None), (None, 1)]
    )
    usage = Mixture(weights, budget=60_012).usage(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [(1, 5, 5), (1, 5, 5), (None, 2, 2), (2, 9, 0), (3, 0, 0), (4, 0, 0)]
    assert_same_rows(
        usage.select("doc_id", "size", "taken"), [*expected, (5, 60_000, 60_000)]
    )


def test_duplicate_rows_are_queued_individually(spark, monkeypatch):
    monkeypatch.setattr("casemill.llm.mixing.COPIES_PER_RUN", 7)
    rows = [make_doc_row(None, "a", 10)] * 100 + [
        make_doc_row(n // 2, None, 10) for n in range(1, 101)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixture = Mixture(assign_round_robin_weights(docs))
    usage = collect_records(mixture.usage(docs))
    mixed_rows = collect_records(mixture.apply(docs.repartition(3)))
    copies_by_doc_id = Counter()
    for row in usage:
        copies_by_doc_id[row["doc_id"]] += row["copies"]
    assert len(usage) == len(rows) and max(row["copies"] for row in usage) <= 3
    assert (
        abs(10 * copies_by_doc_id[None] - 2000 / 3) < 10
        and copies_by_doc_id.total() == 200
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == copies_by_doc_id
    assert sorted(row["mix_position"] for row in mixed_rows) == list(range(1, 201))
    assert {(row["text"], row["places"]) for row in mixed_rows} == {
        ("w " * 10, "places")
    }
