"""Null-safe joins and DataFrame comparisons.

None of these forces a broadcast of an unbounded table. Spark broadcasts a side that it measures
to be small, and otherwise shuffles both sides and splits skewed partitions adaptively.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Bloom filter size in 64-bit words. The false positive rate is about 1% at ten million keys.
BLOOM_WORDS = 1 << 21

# Above this many keys, the false positive rate exceeds a third and the filter is not worthwhile.
BLOOM_KEYS = 50_000_000


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from the left side.

    Keys listed in ``never_null`` use plain equality, which lets Spark reuse existing partitioning.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key) == col(right_key) if key in never_null else equal_null(key, right_key)
        for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns (null-safe semi join)."""
    return join_null_safe(rows, keys_df, keys_df.columns, "left_semi")


def not_matching(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Drop the rows that match ``unwanted`` on all of its columns (null-safe anti join)."""
    return join_null_safe(rows, unwanted, unwanted.columns, "left_anti")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus some false positives.

    This drops most of the wide, non-matching rows ahead of an exact join, without shuffling them.
    """
    return split_by_bloom_filter(rows, col(key), keys_df.select(key))[0]


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``key`` in ``keys_df``.

    ``keys_df`` must have a single column of the same type as ``key``. ``rows`` is not shuffled:
    a blocked Bloom filter of at most ``BLOOM_WORDS`` rows is broadcast, regardless of key count.
    """
    word, mask = _bloom_word_and_mask(keys_df[0])
    bloom_df = broadcast(
        keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word, mask = _bloom_word_and_mask(key)
    might_contain = (word == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def lookup_join(rows: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left join ``lookup_df``, yielding one row per match, or null lookup columns if none match.

    Non-key columns present on both sides get the suffixes ``_x`` and ``_y``.
    """
    shared_columns = (set(rows.columns) & set(lookup_df.columns)) - {on}
    if shared_columns:
        rows = rows.withColumnsRenamed({name: f"{name}_x" for name in shared_columns})
        lookup_df = lookup_df.withColumnsRenamed(
            {name: f"{name}_y" for name in shared_columns}
        )
    return join_null_safe(rows, lookup_df, [on], "left")


def lookup_replace(
    rows: DataFrame, lookup_df: DataFrame, on: str, replacement: str
) -> DataFrame:
    """Replace ``on`` with the lookup's ``replacement`` column. Unmatched values become null."""
    return (
        lookup_join(rows, lookup_df, on)
        .withColumn(on, col(replacement))
        .drop(replacement)
    )


def compare_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs, flagged with ``in_before`` and ``in_after``."""
    union_df = before_df.withColumn("_after", lit(False)).unionByName(
        after_df.withColumn("_after", lit(True))
    )
    return union_df.groupBy(*after_df.columns).agg(
        (~bool_and("_after")).alias("in_before"), bool_or("_after").alias("in_after")
    )


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of the inputs, flagged as in ``compare_rows``."""
    return compare_rows(before_df, after_df).where(col("in_before") != col("in_after"))


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its four bits in that word."""
    key_hash = xxhash64(key)
    shifts = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52, 58)
    ]
    bits = [call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts]
    return pmod(key_hash, lit(BLOOM_WORDS)), reduce(lambda a, b: a.bitwiseOR(b), bits)
