"""Build range predicates from a DataFrame of keys to enable Parquet data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit

from casemill.operators.joins import semi_join

# Maximum number of keys to collect to the driver. Above this, no range predicate is built.
MAX_KEYS = 100_000

# Maximum number of ranges in a predicate. More would make query planning too slow.
MAX_RANGES = 256

# Number of leading bytes used to estimate the distance between two string keys.
_KEY_PREFIX_BYTES = 64


class KeyFilter(NamedTuple):
    """A ``condition`` matching all target keys, plus the ``keys`` if it allows false positives."""

    condition: Column
    keys: DataFrame | None

    @property
    def is_exact(self) -> bool:
        return self.keys is None

    def select(self, df: DataFrame) -> DataFrame:
        """Return only the rows with a target key, using a semi join to drop false positives."""
        df = df.where(self.condition)
        return df if self.is_exact else semi_join(df, self.keys)


def build_key_filter(keys_df: DataFrame, num_ranges: int = MAX_RANGES) -> KeyFilter:
    """Build a filter from the single integer or string column of ``keys_df``. Null is a valid key.

    The predicate is exact for up to ``MAX_RANGES`` keys. Larger key sets are grouped into
    ``num_ranges`` ranges, split at the widest gaps. Duplicate keys are allowed, and are
    deduplicated with a shuffle only if there are more than ``MAX_KEYS`` rows.
    """
    (column,) = keys_df.columns
    collected_keys = keys_df.limit(MAX_KEYS + 1).toArrow()[column]
    if len(collected_keys) > MAX_KEYS:
        keys_df = keys_df.distinct()
        collected_keys = keys_df.limit(MAX_KEYS + 1).toArrow()[column]
    if len(collected_keys) > MAX_KEYS:
        return KeyFilter(lit(True), keys_df)
    collected_keys = collected_keys.unique()
    values = sorted(collected_keys.drop_null().to_pylist())
    ordinals = [_prefix_to_int(value) for value in values]
    is_exact = len(values) <= MAX_RANGES
    num_gaps = min(len(values) if is_exact else num_ranges, MAX_RANGES) - 1
    split_points = nlargest(
        num_gaps, range(1, len(values)), key=lambda i: ordinals[i] - ordinals[i - 1]
    )
    index_ranges = pairwise([0, *sorted(split_points), len(values)])
    ranges = [
        (_sql_literal(values[a]), _sql_literal(values[b - 1]))
        for a, b in index_ranges
        if a < b
    ]
    condition = (
        expr(_build_range_predicate(f"`{column}`", ranges)) if ranges else lit(False)
    )
    if collected_keys.null_count:
        condition |= isnull(column)
    if is_exact:
        return KeyFilter(condition, None)
    return KeyFilter(
        condition,
        keys_df.sparkSession.createDataFrame(pa.table({column: collected_keys})),
    )


def _prefix_to_int(value: int | str) -> int:
    if isinstance(value, int):
        return value
    return int.from_bytes(
        value.encode()[:_KEY_PREFIX_BYTES].ljust(_KEY_PREFIX_BYTES, b"\0")
    )


def _sql_literal(value: int | str) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        str(value) if isinstance(value, int) else f"string(X'{value.encode().hex()}')"
    )


def _build_range_predicate(column: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate for the sorted ranges, nested as a binary search to limit comparisons."""

    def exclude_gaps(subranges: Sequence[tuple[str, str]]) -> str:
        if len(subranges) == 1:
            return ""
        low = subranges[: len(subranges) // 2]
        high = subranges[len(subranges) // 2 :]
        below_gap = f"{column} <= {low[-1][1]}"
        above_gap = f"{column} >= {high[0][0]}"
        return (
            f" AND ({below_gap}{exclude_gaps(low)} OR {above_gap}{exclude_gaps(high)})"
        )

    return f"{column} >= {ranges[0][0]} AND {column} <= {ranges[-1][1]}{exclude_gaps(ranges)}"
