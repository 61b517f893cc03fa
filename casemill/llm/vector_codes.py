"""Product quantisation of integer vectors, using one byte per subvector.

Each vector is split into ``parts`` contiguous subvectors of equal length, and each subvector is
encoded as the index of the nearest centroid in its codebook. The codebooks are trained on all rows
with Lloyd's algorithm (k-means). In each iteration, every task assigns its rows to centroids and
computes partial sums, so only codebook-sized aggregates are shuffled and collected. Assignment uses
``walsh_hadamard.nearest_entries`` and only the means are rounded, so the result does not depend on
partitioning or hardware.

Vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``. Ties resolve
to the lowest index. Duplicate rows each contribute to the means and are each encoded. Null vectors
are ignored during training and encode to null. Empty input produces empty codebooks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    isnotnull,
    size,
    zeroifnull,
)

from casemill.errors import ConfigError
from casemill.llm.vectors import as_matrix
from casemill.llm.walsh_hadamard import nearest_entries, padded_length
from casemill.operators.joins import semi_join

# A centroid index must fit in one byte.
MAX_CODEBOOK_SIZE = 256

_ENCODED_TYPE = pa.struct({"code": pa.binary(), "error": pa.int64()})


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape (parts, centroids, subvector length)."""

    entries: np.ndarray

    @classmethod
    def fit(
        cls, vectors_df: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
    ) -> Codebooks:
        """Train on all rows of a materialised table with ``vec_id`` and integer ``vector`` columns.

        Centroids are initialised from the vectors with the smallest ids (nulls last), using the
        minimum vector for duplicate ids. Fewer distinct ids than ``entries`` yield fewer centroids.
        Each iteration updates a centroid to the floored mean of its assigned subvectors. Centroids
        of empty clusters are left unchanged.
        """
        if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_SIZE:
            raise ConfigError(
                f"Codes need at least one part, and 1 to {MAX_CODEBOOK_SIZE} entries"
            )
        vectors_df = vectors_df.select("vec_id", "vector").where(isnotnull("vector"))
        max_dim = vectors_df.agg(zeroifnull(F.max(size("vector")))).first()[0]
        subvector_dim = max(math.ceil(max_dim / parts), 1)
        seeds = as_matrix(
            _select_seed_vectors(vectors_df, entries), parts * subvector_dim
        )
        codebooks = cls(seeds.reshape(len(seeds), parts, subvector_dim).swapaxes(0, 1))
        for _ in range(rounds if len(seeds) else 0):
            codebooks = codebooks._refined(vectors_df)
        return codebooks

    def encode(self, vector: Column | str) -> Column:
        """Return a struct of ``code`` (one byte per subvector) and squared reconstruction ``error``.

        The job fails if a vector is longer than the padded training vectors, or if its distances
        could overflow 64 bits.
        """
        entries = self.entries

        def encode_batch(vectors: pa.Array) -> pa.Array:
            if vectors.null_count == len(vectors):
                return pa.nulls(len(vectors), _ENCODED_TYPE)
            _, indexes, errors = _assign_nearest_entries(entries, vectors)
            codes = pa.array(
                map(bytes, indexes.T.astype(np.uint8, order="C")), pa.binary()
            )
            columns = [codes, pa.array(errors.sum(axis=0))]
            return pa.StructArray.from_arrays(
                columns, ["code", "error"], mask=vectors.is_null()
            )

        return arrow_udf(encode_batch, "code binary, error long")(vector)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the padded vector from a code. Null codes decode to null."""
        entries = self.entries

        def decode_batch(codes: pa.Array) -> pa.Array:
            if codes.null_count == len(codes):
                return pa.nulls(len(codes), pa.list_(pa.int64()))
            parts, _, subvector_dim = entries.shape
            indexes = np.frombuffer(
                b"".join(codes.fill_null(bytes(parts)).to_pylist()), np.uint8
            )
            values = entries[np.arange(parts), indexes.reshape(-1, parts)].ravel()
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * parts * subvector_dim
            return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

        return arrow_udf(decode_batch, "array<long>")(code)

    def sha256(self) -> str:
        """Fingerprint the codebooks by hashing all components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def _refined(self, vectors_df: DataFrame) -> Codebooks:
        entries = self.entries
        # The last axis holds each centroid's component sums, followed by its assignment count.
        shape = (*entries.shape[:2], entries.shape[2] + 1)

        def sum_per_entry(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, np.int64)
            for batch in batches:
                subvectors, indexes, _ = _assign_nearest_entries(
                    entries, batch["vector"]
                )
                for part_totals, values, assignments in zip(
                    totals, subvectors, indexes
                ):
                    np.add.at(part_totals[:, :-1], assignments, values)
                    part_totals[:, -1] += np.bincount(
                        assignments, minlength=len(part_totals)
                    )
            nonzero_cells = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": nonzero_cells, "total": totals.ravel()[nonzero_cells]}
            )

        partial_sums_df = vectors_df.select("vector").mapInArrow(
            sum_per_entry, "cell long, total long"
        )
        cell_totals = (
            partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = np.zeros(shape, np.int64)
        totals.ravel()[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
        sums, counts = totals[..., :-1], totals[..., -1:]
        return Codebooks(np.where(counts > 0, sums // np.maximum(counts, 1), entries))


def _select_seed_vectors(vectors_df: DataFrame, num_seeds: int) -> pa.Array:
    seed_ids_df = (
        vectors_df.select("vec_id")
        .distinct()
        .orderBy(asc_nulls_last("vec_id"))
        .limit(num_seeds)
    )
    seeds_df = (
        semi_join(vectors_df, broadcast(seed_ids_df))
        .groupBy("vec_id")
        .agg(F.min("vector"))
    )
    return seeds_df.toArrow().sort_by("vec_id").column(1).combine_chunks()


def _assign_nearest_entries(
    entries: np.ndarray, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return subvectors, nearest centroid indexes and squared distances, by part and vector."""
    parts, num_entries, subvector_dim = entries.shape
    if (
        not num_entries
        or vectors.value_lengths().fill_null(0).to_numpy().max() > parts * subvector_dim
    ):
        raise ValueError("The codebooks were fitted on no vectors, or on shorter ones")
    subvectors = (
        as_matrix(vectors, parts * subvector_dim)
        .reshape(-1, parts, subvector_dim)
        .swapaxes(0, 1)
    )
    value_range = int(max(subvectors.max(), entries.max(), 0)) - int(
        min(subvectors.min(), entries.min(), 0)
    )
    if (
        value_range**2 * subvector_dim * max(padded_length(subvector_dim), parts)
        >= np.iinfo(np.int64).max
    ):
        raise OverflowError("Distances could overflow 64 bits; scale the vectors down")
    indexes, errors = zip(*map(nearest_entries, subvectors, entries))
    return subvectors, np.array(indexes), np.array(errors)
