"""Group near-duplicate documents by SimHash fingerprint.

Fingerprints are deduplicated first, so a large group of exact copies costs a single graph node.
Distinct fingerprints are linked via anchor points, and each connected component forms a group.

Null texts and texts without words have fingerprint zero, which is linked like any other. A group's
leader is the row with the smallest ``doc_id``, with nulls last. Repeated rows count as duplicates
of each other. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from casemill.llm.anchor_points import build_spanning_edges
from casemill.llm.batches import map_texts, iter_slices
from casemill.llm.documents import (
    KEY_COLUMNS,
    prepare_decision_join,
    key_join_condition,
    key_columns,
)
from casemill.operators.components import connected_components, aggregate_components
from casemill.operators.groups import join_salted
from casemill.storage import materialize

SEED = 42

# Maximum number of hashes unpacked into bits at once, to bound memory use.
_VOTE_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words (or the whole text, if
    shorter) is joined with spaces and hashed with XXH64. A bit is set if it is set in more than
    half of the hashes.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(doc, shingle_words) for doc in encoded], pa.int64()
        )

    return map_texts(text, fingerprint_batch, "long")


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Link documents whose fingerprints are within a Hamming distance of ``max_distance``."""

    shingle_words: int = 4
    max_distance: int = 4

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's key columns, ``fingerprint``, ``component_id`` and ``is_leader``."""
        fingerprint = simhash("text", self.shingle_words).alias("node")
        fingerprints = materialize(
            docs.select(*key_columns(), fingerprint), "fingerprints"
        )
        sort_key = struct(isnull("doc_id").alias("is_unnamed"), *KEY_COLUMNS)
        nodes = materialize(
            fingerprints.groupBy("node").agg(F.min(sort_key).alias("first")), "distinct"
        )

        components = connected_components(
            build_spanning_edges(nodes.select("node"), self.max_distance)
        )
        component_leaders = aggregate_components(
            components.join(nodes, "node"), {"leader": F.min("first")}
        )
        leaders = nodes.join(component_leaders.drop("first"), "node", "left").select(
            "node", coalesce("leader", "first").alias("leader")
        )
        return join_salted(fingerprints, leaders, "node", "doc_id").select(
            *KEY_COLUMNS,
            col("node").alias("fingerprint"),
            col("leader.doc_id").alias("component_id"),
            (sort_key == col("leader")).alias("is_leader"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping exactly one leader row per group with all its columns."""
        key_counts = self.groups(docs).groupBy(*KEY_COLUMNS, "is_leader").count()
        dup_keys = key_counts.where(~col("is_leader") | (col("count") > 1))
        dup_keys, docs, unaffected_docs = prepare_decision_join(
            docs, dup_keys, "surplus"
        )
        # Only leaders that occur more than once need their text shuffled.
        dup_leaders = docs.join(
            dup_keys,
            key_join_condition(docs, dup_keys) & dup_keys["is_leader"],
            "left_semi",
        )
        unique_leaders = docs.join(
            dup_keys, key_join_condition(docs, dup_keys), "left_anti"
        )
        return unique_leaders.union(unaffected_docs).union(
            dup_leaders.dropDuplicates(["doc_id", "text"])
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_slice in iter_slices(len(hashes), _VOTE_BATCH):
        bits = np.unpackbits(hashes[batch_slice].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
