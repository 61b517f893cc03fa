"""Table profiling: value counts per column and row counts per key and per stage.

Exact distinct counts group by the value first, so skewed values are pre-aggregated map-side.
Functions that take ``by`` compute their metrics separately for each group of those columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8 percent.
SKETCH_BITS = 14


def total(values: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def aggregate_per_label(
    df: DataFrame,
    labels: Sequence[str],
    label_column: str,
    build_metrics: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per label with the aggregates ``build_metrics(label)``, in a single pass.

    Without ``by``, every label gets a row even if the input is empty.
    """
    label_structs = [
        struct(
            lit(label).alias(label_column),
            *[metric.alias(name) for name, metric in build_metrics(label).items()],
        )
        for label in labels
    ]
    aggregated_df = df.groupBy(*by).agg(array(*label_structs).alias("_entries"))
    return aggregated_df.select(*by, inline("_entries"))


def cells(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` to ``id_columns``, ``column_name`` and ``value``, dropping nulls."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "value").dropna(
        subset=["value"]
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count exact ``non_null_values`` and ``distinct_values``, omitting all-null columns."""
    value_counts_df = (
        cells(df, by, columns).groupBy(*by, "column_name", "value").count()
    )
    return value_counts_df.groupBy(*by, "column_name").agg(
        F.sum("count").alias("non_null_values"), count("*").alias("distinct_values")
    )


def sketch_columns(
    df: DataFrame, columns: Sequence[str], period_column: str
) -> DataFrame:
    """Compute exact ``non_null_values`` and ``approx_distinct`` per column and period.

    The table is scanned once and only sketches are shuffled. An extra ``all`` period holds the
    union of each column's sketches.
    """

    def build_metrics(column: str) -> dict[str, Column]:
        # Hash first, because the sketch ignores empty strings.
        value_hash = when(isnotnull(column), xxhash64(column))
        return {
            "filled": count(column),
            "sketch": hll_sketch_agg(value_hash, SKETCH_BITS),
        }

    return (
        aggregate_per_label(
            df, columns, "column_name", build_metrics, by=[period_column]
        )
        .withColumn(period_column, explode(array(period_column, lit("all"))))
        .groupBy("column_name", period_column)
        .agg(
            F.sum("filled").alias("non_null_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def count_rows_per_key(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row ``count`` for each non-null key."""
    return df.dropna(subset=[key]).groupBy(*by, key).count()


def key_multiplicity(
    df: DataFrame,
    key: str,
    stage_column: str,
    stages: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``keys``, ``mean_rows``, ``max_rows`` and ``keys_with_several`` for each stage."""

    def build_metrics(stage: str) -> dict[str, Column]:
        rows_per_key = when(col(stage_column) == stage, col("count"))
        return {
            "keys": count(rows_per_key),
            "mean_rows": avg(rows_per_key),
            "max_rows": F.max(rows_per_key),
            "keys_with_several": count_if(rows_per_key > 1),
        }

    return aggregate_per_label(
        count_rows_per_key(df, key, [*by, stage_column]),
        stages,
        stage_column,
        build_metrics,
        by,
    )


def key_coverage(
    df: DataFrame, key: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute non-null ``keys``, ``keys_with_value`` and ``percent_covered`` for each column."""
    coverage_df = (
        df.dropna(subset=[key])
        .groupBy(*by, key)
        .agg(*[bool_or(isnotnull(column)).alias(column) for column in columns])
    )

    def build_metrics(column: str) -> dict[str, Column]:
        key_count = count("*")
        covered_count = count_if(column)
        return {
            "keys": key_count,
            "keys_with_value": covered_count,
            "percent_covered": try_divide(covered_count * 100.0, key_count),
        }

    return aggregate_per_label(coverage_df, columns, "column_name", build_metrics, by)


def blank_flag(column: str) -> str:
    """Return the name of the null flag that ``with_null_flags`` adds for ``column``."""
    return f"_blank_{column}"


def with_null_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null flag per column, so the original nulls can be identified after a fill."""
    return df.withColumns({blank_flag(column): isnull(column) for column in columns})


def count_filled_nulls(
    filled_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each column's nulls before and after a fill, using flags from ``with_null_flags``."""

    def build_metrics(column: str) -> dict[str, Column]:
        row_count = count("*")
        non_null_count = count(column)
        nulls_before = count_if(blank_flag(column))
        return {
            "rows_seen": row_count,
            "nulls_before": nulls_before,
            "nulls_after": row_count - non_null_count,
            "cells_filled": nulls_before - (row_count - non_null_count),
            "rows_populated": non_null_count,
        }

    return aggregate_per_label(filled_df, columns, "column_name", build_metrics, by)


def stage_counts(
    stages: Mapping[str, DataFrame], key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each stage's ``row_count``, ``row_change`` from the previous stage, and ``keys``."""
    stage_names = list(stages)
    tagged_dfs = [
        stages[s].select(*by, lit(i).alias("_no"), key)
        for i, s in enumerate(stage_names)
    ]
    key_counts_df = (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy(*by, "_no", key).count()
    )
    stage_filters = [col("_no") == i for i in range(len(stage_names))]
    row_counts = [total(when(in_stage, col("count"))) for in_stage in stage_filters]

    def build_metrics(stage: str) -> dict[str, Column]:
        index = stage_names.index(stage)
        return {
            "stage_no": lit(index + 1),
            "row_count": row_counts[index],
            "row_change": row_counts[index]
            - (row_counts[index - 1] if index else lit(None)),
            "keys": count_if(stage_filters[index] & isnotnull(key)),
        }

    metrics_df = aggregate_per_label(
        key_counts_df, stage_names, "stage", build_metrics, by
    )
    return metrics_df.select(
        *by, "stage_no", "stage", "row_count", "row_change", "keys"
    )
