"""Test SimHash fingerprints and anchor-point edges against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from casemill.llm import anchor_points
from casemill.llm.forest import UnionFind
from casemill.llm.simhash import NearDuplicateDetector, simhash
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    prose,
    with_conflicting_columns,
)


def fingerprint_in_python(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            small, large = sorted((groups[a], groups[b]), key=len)
            large |= small
            groups.update(dict.fromkeys(small, large))
    min_nodes = {
        key: min(group) for key, group in {id(g): g for g in groups.values()}.items()
    }
    return {node: min_nodes[id(group)] for node, group in groups.items()}


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "A b C", "a b c d e", "É É É É", prose(1, 500)]
    actual = [value % 2**64 for value in evaluate_on_texts(spark, texts, simhash)]
    assert actual == [fingerprint_in_python(text) for text in texts]


def flip_random_bits(
    rng: random.Random, value: int, num_bits: int, positions=range(64)
) -> int:
    unsigned = value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))
    return (unsigned + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_finds_all_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(8)
    centers = [0, -1, *[rng.getrandbits(63) for _ in range(1500)]]
    pairs = [
        (center, flip_random_bits(rng, center, 1 + n % 6))
        for n, center in enumerate(centers)
    ]
    values_df = make_df(
        spark, "value bigint", [(value,) for pair in pairs for value in pair]
    )
    edges = collect_tuples(anchor_points.build_spanning_edges(values_df, max_distance))
    close_pairs = [pair for pair in pairs if distance(*pair) <= max_distance]
    assert set(map(frozenset, edges)) == set(map(frozenset, close_pairs))


def test_dense_cluster_is_split_and_yields_far_fewer_edges_than_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(anchor_points, "TILE_RESIDENTS", 16)
    monkeypatch.setattr(anchor_points, "LANE_VISITORS", 64)
    monkeypatch.setattr(anchor_points, "FOREST_LINKS", 100)
    rng = random.Random(9)
    cluster = {
        flip_random_bits(rng, 12345, rng.randint(1, 5), range(0, 64, 5))
        for _ in range(1500)
    }
    values = cluster | {
        flip_random_bits(rng, 12345, rng.randint(3, 7), range(32)) for _ in range(300)
    }
    edges = collect_tuples(
        anchor_points.build_spanning_edges(
            make_df(spark, "value bigint", zip(values)), 4
        )
    )
    close_pairs = [pair for pair in combinations(values, 2) if distance(*pair) <= 4]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs)
    assert len(edges) < len(close_pairs) / 5


def test_dense_cluster_edge_count_grows_linearly_with_many_batches_per_task(
    spark, set_conf
):
    """All values within Hamming distance 3 of a center are connected through that center."""
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bit_flips = [bits for count in range(4) for bits in combinations(range(63), count)]
    edges_per_value = []
    for size in (3_000, 30_000):
        sampled_flips = random.Random(1).sample(bit_flips, size)
        values = {0, *[sum(1 << bit for bit in bits) for bits in sampled_flips]}
        values_df = make_df(spark, "value bigint", zip(values)).coalesce(num_partitions)
        edges = collect_tuples(anchor_points.build_spanning_edges(values_df, 4))
        assert set(reference_connected_components(values, edges).values()) == {0}
        edges_per_value.append(len(edges) / len(values))
    assert (
        max(edges_per_value) < num_partitions
        and edges_per_value[1] < 1.5 * edges_per_value[0]
    )


def test_union_find_matches_reference_components():
    edge_batches = np.random.default_rng(3).integers(-300, 300, (10, 2, 30))
    union_find = UnionFind()
    for a, b in edge_batches:
        union_find.unite(union_find.roots(a), union_find.roots(b))
    expected = reference_connected_components(
        range(-300, 300), np.hstack(edge_batches).T.tolist()
    )
    assert dict(zip(*union_find.links())) == {
        n: root for n, root in expected.items() if n != root
    }


def test_near_duplicate_groups_are_transitive(spark):
    words = prose(2, 1200).split()
    texts = [" ".join(words[offset : offset + 600]) for offset in range(0, 300, 5)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[prose(3, 40)] * 200,
        *[prose(n, 60) for n in range(10, 40)],
    ]
    hashes = dict(enumerate(map(fingerprint_in_python, texts)))
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if distance(hashes[a], hashes[b]) <= 4
    ]
    expected = reference_connected_components(hashes, edges)
    assert any(
        distance(hashes[node], hashes[root]) > 4 for node, root in expected.items()
    )
    groups_df = NearDuplicateDetector().groups(documents(spark, enumerate(texts)))
    assert_same_rows(groups_df.select("doc_id", "component_id"), list(expected.items()))


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [
        (5, text_a, "x"),
        (5, text_a, "x"),
        (7, text_a.upper()),
        (None, text_a),
        (5, text_b, "y"),
    ]
    rows += [(None, text_c), (None, text_c), (8, None), (9, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = NearDuplicateDetector().apply(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (5, text_a, "x"),
        (5, text_b, "y"),
        (None, text_c, None),
        (8, None, None),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "lang"), expected)
