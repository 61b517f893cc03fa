"""Aggregations that concatenate a group's values into one string, in a deterministic order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from casemill.storage import materialize

# Groups with at most this many rows are aggregated directly with collect_list.
MAX_COLLECTED_ROWS = 1024


def concat_group_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], separator: str
) -> DataFrame:
    """Concatenate all values of each string column per group, including duplicates.

    The output strings are aligned and ordered by the first column. They are built from a single
    sorted array, which is as large as all of them combined and so grows with the group.
    """
    collected_df = df.groupBy(*keys).agg(collect_list(struct(*columns)).alias("_rows"))
    concat_exprs = [
        array_join(f"_rows.{column}", separator).alias(column) for column in columns
    ]
    return collected_df.withColumn("_rows", sort_array("_rows")).select(
        *keys, *concat_exprs
    )


def summarize_cases(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    joined: Sequence[str],
    greatest: Sequence[str] = (),
    tie_breakers: Mapping[str, str] | None = None,
    separator: str = " | ",
) -> DataFrame:
    """Aggregate string columns into one row per group of non-null ``keys``.

    Each ``joined`` column concatenates its distinct values in order of first appearance by
    ``order_column``. Where lookup joins have fanned out a row, ``tie_breakers`` maps each lookup
    column to the entry ID column that orders it. Each ``greatest`` column holds its lexicographic
    maximum. Nulls are ignored, and a column with no values is null.

    To handle skew, the input is materialized and split by group size. Small groups are collected
    in a single shuffle. Large groups are first deduplicated in a shuffle by value, which spreads
    them across partitions, so the data collected for each is no larger than its output.
    """
    keys = list(keys)
    tie_columns = {c: tie for c, tie in (tie_breakers or {}).items() if c in joined}
    required_columns = dict.fromkeys(
        [*keys, order_column, *tie_columns.values(), *joined, *greatest]
    )
    df = materialize(df.dropna(subset=keys).select(*required_columns), "case-rows")
    group_sizes_df = df.groupBy(*keys).agg(count("*").alias("_size"))
    skewed_keys_df = materialize(
        group_sizes_df.where(col("_size") > MAX_COLLECTED_ROWS).drop("_size"),
        "large-cases",
    )
    summary_args = keys, order_column, joined, greatest, tie_columns, separator
    small_groups_df = _summarize_with_collect_list(
        df.join(skewed_keys_df, keys, "left_anti"), *summary_args
    )
    return small_groups_df.union(
        _summarize_with_preaggregation(
            df.join(skewed_keys_df, keys, "left_semi"), *summary_args
        )
    )


def _summarize_with_collect_list(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    joined: Sequence[str],
    greatest: Sequence[str],
    tie_columns: Mapping[str, str],
    separator: str,
) -> DataFrame:
    group_rows = col("_rows")

    def concat_distinct(column: str) -> Column:
        sort_columns = (
            [order_column, tie_columns[column]]
            if column in tie_columns
            else [order_column]
        )
        sort_keys = [
            group_rows[name].alias(f"_rank_{n}") for n, name in enumerate(sort_columns)
        ]
        sorted_values = sort_array(
            arrays_zip(*sort_keys, group_rows[column].alias("_value"))
        )["_value"]
        concatenated = array_join(array_distinct(sorted_values), separator)
        # Skip the sort when the column has at most one distinct value.
        min_value = array_min(group_rows[column])
        max_value = array_max(group_rows[column])
        return (
            when(min_value != max_value, concatenated)
            .otherwise(max_value)
            .alias(column)
        )

    row_struct = struct(*[column for column in df.columns if column not in keys])
    return (
        df.groupBy(*keys)
        .agg(collect_list(row_struct).alias("_rows"))
        .select(
            *keys,
            *map(concat_distinct, joined),
            *[array_max(group_rows[c]).alias(c) for c in greatest],
        )
    )


def _summarize_with_preaggregation(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    joined: Sequence[str],
    greatest: Sequence[str],
    tie_columns: Mapping[str, str],
    separator: str,
) -> DataFrame:
    columns = [*joined, *greatest]

    def build_entry(column: str) -> Column:
        tie_breaker = col(tie_columns[column]) if column in tie_columns else lit(None)
        return struct(
            lit(columns.index(column)).alias("_column"),
            tie_breaker.cast("long").alias("_tie"),
            col(column).alias("_value"),
        )

    def get_distinct_values(column: str) -> Column:
        column_entries = F.filter(
            "_listed", lambda entry: entry["_column"] == columns.index(column)
        )
        return array_distinct(column_entries["_value"])

    def get_max_value(column: str) -> Column:
        return F.max(when(col("_column") == columns.index(column), col("_value")))

    should_collect = (col("_column") < len(joined)) & isnotnull("_value")
    entries = collect_list(
        when(should_collect, struct(order_column, "_tie", "_column", "_value"))
    )
    return (
        df.select(*keys, order_column, inline(array(*map(build_entry, columns))))
        .groupBy(*keys, "_column", "_tie", "_value")
        .agg(F.min(order_column).alias(order_column))
        .groupBy(*keys)
        .agg(
            sort_array(entries).alias("_listed"),
            *[get_max_value(c).alias(c) for c in greatest],
        )
        .withColumns({column: get_distinct_values(column) for column in joined})
        .withColumns(
            {c: when(array_size(c) > 0, array_join(c, separator)) for c in joined}
        )
        .select(*keys, *columns)
    )
