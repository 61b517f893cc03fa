"""Test the Walsh-Hadamard transform, nearest-centroid search and codebooks against brute force."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from casemill.errors import ConfigError
from casemill.llm import queries
from casemill.llm.vector_codes import Codebooks
from casemill.llm.walsh_hadamard import nearest_entries, padded_length, transform
from tests.helpers import assert_same_rows, read_records, collect_tuples
from tests.llm.embeddings import INVALID_EMBEDDINGS, make_embedding_df, make_vector_df


def reference_kmeans(
    vectors: np.ndarray, initial_centroids: np.ndarray, parts: int, rounds: int
) -> tuple:
    """Run brute-force k-means per subspace; return codebooks, codes and squared errors."""
    subvectors, codebooks = (
        np.array(np.split(rows, parts, axis=1)) for rows in (vectors, initial_centroids)
    )
    for iteration in range(rounds + 1):
        distances = np.square(subvectors[:, :, None] - codebooks[:, None]).sum(axis=3)
        assignments = distances.argmin(axis=2)
        for part, cluster in np.ndindex(codebooks.shape[:2]):
            if iteration < rounds and len(
                members := subvectors[part, assignments[part] == cluster]
            ):
                codebooks[part, cluster] = members.sum(axis=0) // len(members)
    return codebooks, assignments.T.tolist(), distances.min(axis=2).sum(axis=0).tolist()


@pytest.mark.parametrize("size", [1, 2, 4, 8, 32])
def test_basis_is_orthogonal_and_in_sequency_order(size):
    basis = transform(np.eye(size, dtype=int))
    assert (basis @ basis.T == size * np.eye(size)).all() and basis.dtype == np.int64
    assert (np.diff(basis) != 0).sum(axis=1).tolist() == list(range(size))


@pytest.mark.parametrize("length", [1, 3, 5, 8, 12])
@pytest.mark.parametrize("size", [2, 1 << 26])
def test_nearest_entries_matches_brute_force_and_breaks_ties_by_index(length, size):
    rng = np.random.default_rng(length)
    vectors, centroids = (
        rng.integers(-size, size, (count, length)) for count in (500, 16)
    )
    centroids[9] = centroids[4]
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    indexes, errors = nearest_entries(vectors, centroids)
    assert (indexes == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    assert length <= padded_length(length) < 2 * length


def test_job_matches_reference_kmeans_on_edge_case_rows(spark, sample_folder, tmp_path):
    records = sorted(
        read_records(sample_folder, "embeddings"), key=lambda row: row["vec_id"]
    )
    rows = [(row["vec_id"], row["label"] or None, row["embedding"]) for row in records]
    rows += [rows[3]] * 200 + [(None, 4, rows[50][2])]
    invalid_rows = [(-n, 1, vector) for n, vector in enumerate(INVALID_EMBEDDINGS, 1)]
    df = make_embedding_df(spark, invalid_rows + rows[::-1])
    df.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))

    vectors = np.floor(4096 * np.array([vector for *_, vector in rows])).astype(int)
    codebooks, codes, errors = reference_kmeans(
        vectors, vectors[:16], parts=8, rounds=6
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    error_by_label = Counter()
    for (_, label, _), error in zip(rows, errors):
        error_by_label[label] += error
    expected = [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, label, _), code, error in zip(rows, codes, errors)
    ]
    assert_same_rows(queries.vector_codes(spark, str(tmp_path)), expected)


def test_reported_error_equals_reconstruction_error(spark):
    rng = np.random.default_rng(2)
    rows = [(n, 0, rng.integers(-50, 50, n % 8).tolist()) for n in range(40)] + [
        (40, 0, None)
    ]
    df = make_vector_df(spark, rows)
    codebooks = Codebooks.fit(df, parts=3, entries=5, rounds=1)
    encoded_df = df.select("vector", codebooks.encode("vector").alias("coded"))
    results = collect_tuples(
        encoded_df.select("vector", codebooks.decode("coded.code"), "coded.error")
    )
    assert codebooks.entries.shape == (3, 5, 3) and results.pop() == (None, None, None)
    for vector, decoded, error in results:
        assert np.square(np.pad(vector, (0, 9 - len(vector))) - decoded).sum() == error


def test_encoding_is_lossless_with_fewer_rows_than_centroids(spark):
    df = make_vector_df(spark, [(7, 0, [1, -2]), (3, 0, [5, 5]), (9, 0, [5, -2])])
    codebooks = Codebooks.fit(df, parts=2, rounds=1)
    encoded_df = df.select("vec_id", codebooks.encode("vector").alias("is")).select(
        "vec_id", "is.*"
    )
    assert_same_rows(encoded_df, [(3, b"\0\0", 0), (7, b"\1\1", 0), (9, b"\0\1", 0)])


def test_job_returns_empty_result_without_valid_rows(spark, tmp_path):
    make_embedding_df(spark, [(1, 1, None)]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.vector_codes(spark, str(tmp_path)).collect() == []


def test_all_null_vectors_encode_to_null(spark):
    df = make_vector_df(spark, [(1, 0, None), (2, None, None)])
    codebooks = Codebooks.fit(df)
    encoded_df = df.select(codebooks.encode("vector").alias("coded"))
    assert (
        collect_tuples(encoded_df.select("coded", codebooks.decode("coded.code")))
        == [(None, None)] * 2
    )


def test_oversized_codebook_or_integer_overflow_raises(spark):
    df = make_vector_df(spark, [(0, 0, [1 << 40])])
    with pytest.raises(ConfigError):
        Codebooks.fit(df, entries=257)
    with pytest.raises(PythonException, match="overflow"):
        df.select(Codebooks(np.zeros((1, 1, 1), int)).encode("vector")).collect()
