"""Helpers for joining decisions back to documents while avoiding a shuffle of their text.

Operators work on narrow rows that identify a document by ``doc_id`` and ``text_hash``. Rows that
match on both are the same document, so a null or reused id never conflates different texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from casemill.operators import groups, joins
from casemill.storage import materialize

KEY_COLUMNS = ("doc_id", "text_hash")


class DecisionJoinInputs(NamedTuple):
    """Materialized decision ``rows``, the documents to join, and those that can skip the join."""

    rows: DataFrame
    concerned: DataFrame
    others: DataFrame


def key_columns() -> list[Column]:
    """Return the expressions that compute ``KEY_COLUMNS`` from a documents DataFrame."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def materialize_with_broadcast_hint(df: DataFrame, label: str) -> DataFrame:
    """Materialize narrow rows, adding a broadcast hint only if the row count is small enough."""
    materialized_df = materialize(df, label)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= groups.BROADCAST_ROWS
        else materialized_df
    )


def prepare_decision_join(
    docs: DataFrame, decisions_df: DataFrame, label: str, doc_id: Column | None = None
) -> DecisionJoinInputs:
    """Materialize ``decisions_df``, whose first column is a ``doc_id``, for a low-shuffle join.

    Small inputs are broadcast. For larger ones, a fixed-size Bloom filter lets documents with no
    matching decision skip the join. All texts are shuffled only if its capacity is exceeded.
    """
    materialized_df = materialize(decisions_df, label)
    empty_df = docs.where(lit(False))
    if (count := materialized_df.count()) <= groups.BROADCAST_ROWS:
        return DecisionJoinInputs(broadcast(materialized_df), docs, empty_df)
    if count > joins.BLOOM_KEYS:
        return DecisionJoinInputs(materialized_df, docs, empty_df)
    doc_id = docs["doc_id"] if doc_id is None else doc_id
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        docs, doc_id, materialized_df.select(materialized_df[0])
    )
    # Re-alias the columns to avoid an ambiguous self-join with the Bloom filter's input.
    return DecisionJoinInputs(
        materialized_df.toDF(*materialized_df.columns), candidates_df, unmatched_df
    )


def key_join_condition(docs: DataFrame, keys_df: DataFrame) -> Column:
    """Return the join condition on ``doc_id`` (null-safe) and the text hash."""
    same_text = xxhash64(docs["text"]) == keys_df["text_hash"]
    return docs["doc_id"].eqNullSafe(keys_df["doc_id"]) & same_text


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``excluded_df``, preserving all columns."""
    keys_df, candidates_df, unmatched_df = prepare_decision_join(
        docs, excluded_df.select(*KEY_COLUMNS), "unwanted"
    )
    return candidates_df.join(
        keys_df, key_join_condition(candidates_df, keys_df), "left_anti"
    ).union(unmatched_df)
