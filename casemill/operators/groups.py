"""Per-key operations that tolerate heavily skewed keys.

A window partitioned by key would send all rows of a hot key to one task. These operators instead
aggregate each key with partial aggregation and attach the results with a salted join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    max_by,
    min_by,
    pmod,
    shiftright,
    when,
)

from casemill.operators.joins import join_null_safe

# Maximum number of tasks across which a single key is distributed.
NUM_SALT_BUCKETS = 8192

# Each run of 2**10 positions shares a salt, so a typical key with adjacent rows needs few salts.
SALT_LOCALITY_BITS = 10

# Broadcast threshold for narrow tables, applied only when a count has confirmed the table's size.
BROADCAST_ROWS = 200_000


def first_non_null(column: str, position: str) -> Column:
    """Return an aggregate expression for the non-null value at the lowest position."""
    return min_by(column, when(isnotnull(column), col(position)))


def last_non_null(column: str, position: str) -> Column:
    """Return an aggregate expression for the non-null value at the highest position."""
    return max_by(column, when(isnotnull(column), col(position)))


def any_non_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is non-null. The columns must have the same type."""
    return isnotnull(coalesce(*columns))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Column | str,
    lookup_df: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add per-group aggregates to each row as columns. Null keys also form a group.

    ``spread_by`` must be deterministic and vary within a large group. It is hashed to salt each
    row, and a group's result is replicated only to the salts that occur in that group: once for a
    small group and at most ``NUM_SALT_BUCKETS`` times for the largest.

    ``lookup_df`` must have one row per key, and its columns are added to the result. Unmatched
    groups are dropped unless ``how`` is ``"left"``.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), NUM_SALT_BUCKETS))
    aggregated_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    if lookup_df is not None:
        aggregated_df = aggregated_df.join(lookup_df, list(keys), how)
    replicated_df = aggregated_df.withColumn("_salt", explode("_salt"))
    return join_null_safe(
        salted_df, replicated_df, ["_salt", *keys], never_null=["_salt"]
    ).drop("_salt")


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of any size with unique keys, using salting. Null keys never match."""
    return with_group_aggregates(df, [key], {}, spread_by, lookup_df, how)


def join_broadcast_or_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    max_lookup_rows: int,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``max_lookup_rows`` is small enough, otherwise ``join_salted``."""
    if max_lookup_rows <= BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    return join_salted(df, lookup_df, key, spread_by, how)


@dataclass(frozen=True)
class GroupSpec:
    """A grouping of rows by ``key``, ordered by the integer ``position`` column.

    If ``inside`` is set, groups are also partitioned by that column, which must have a bounded
    number of rows per value (a worksheet, for example). If ``only`` is set to a DataFrame of
    distinct keys, all other groups are dropped.
    """

    key: str
    position: str
    inside: str | None = None
    only: DataFrame | None = None

    def attach(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add per-group aggregates to each row as columns."""
        if not aggregates and self.only is None:
            return df
        if self.inside is None:
            position_bucket = shiftright(self.position, SALT_LOCALITY_BITS)
            return with_group_aggregates(
                df, [self.key], aggregates, position_bucket, self.only
            )
        window = Window.partitionBy(self.inside, self.key)
        df = df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        return (
            df
            if self.only is None
            else join_salted(df, self.only, self.key, self.inside)
        )


def _first_value_aggregates(
    group_spec: GroupSpec, columns: Sequence[str]
) -> dict[str, Column]:
    return {
        f"_first_{column}": first_non_null(column, group_spec.position)
        for column in columns
    }


def _fill_expressions(
    group_spec: GroupSpec, columns: Sequence[str]
) -> dict[str, Column]:
    has_key = isnotnull(group_spec.key)
    return {c: coalesce(c, when(has_key, col(f"_first_{c}"))) for c in columns}


def fill_within_key(
    df: DataFrame, group_spec: GroupSpec, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the column's first non-null value for the key, even from a later row.

    Rows with a null key are neither filled nor used to fill other rows.
    """
    enriched_df = group_spec.attach(df, _first_value_aggregates(group_spec, columns))
    return enriched_df.withColumns(_fill_expressions(group_spec, columns)).select(
        *df.columns
    )


def keep_detail_or_placeholder(
    df: DataFrame,
    group_spec: GroupSpec,
    is_detail: Column,
    complete: Sequence[str] = (),
) -> DataFrame:
    """Keep all detail rows, plus the first row of each key that has none, so no key is dropped.

    The latter are flagged with ``is_placeholder``. Null keys form a single group. The columns in
    ``complete`` are first filled as in ``fill_within_key``, within the same shuffle.
    """
    aggregates = {
        "_has_detail": bool_or(is_detail),
        "_start": F.min(group_spec.position),
        **_first_value_aggregates(group_spec, complete),
    }
    is_placeholder = ~col("_has_detail") & (col(group_spec.position) == col("_start"))
    return (
        group_spec.attach(df, aggregates)
        .where(is_detail | is_placeholder)
        .withColumns(
            {
                "is_placeholder": ~col("_has_detail"),
                **_fill_expressions(group_spec, complete),
            }
        )
        .select(*df.columns, "is_placeholder")
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given sort order."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_column``.

    Spark also applies the limit map-side, so only a few rows of a hot key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)
