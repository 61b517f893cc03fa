"""Ranking and percentile operators that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from casemill.storage import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33


def preview(
    df: DataFrame, order_column: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows by the unique ``order_column``.

    A 1-based ``rank_column`` replaces ``order_column`` in the result.
    """
    other_columns = [column for column in df.columns if column != order_column]
    top_df = df.orderBy(order_column).limit(limit)
    collected_df = top_df.agg(
        sort_array(collect_list(struct(order_column, *other_columns))).alias("_rows")
    )
    indexed_df = collected_df.select(posexplode("_rows").alias("_index", "_row"))
    return indexed_df.select((col("_index") + 1).alias(rank_column), "_row.*").drop(
        order_column
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Sort by ``order_by`` and prepend consecutive 1-based row numbers as ``rank_column``.

    Each range partition numbers its own rows, and only the partition sizes are collected to
    compute offsets. The result stays sorted, so files written from it are sorted too. ``df`` is
    read twice, because the sort samples it first.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    row_counts = [
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    ]
    offsets = from_json(
        lit(json.dumps(list(accumulate(row_counts, initial=1)))), "array<bigint>"
    )
    row_number = get(offsets, partition_id) + col("_id") % (1 << _ROW_BITS)
    return sorted_df.select(row_number.alias(rank_column), *df.columns)


def summarize_distribution(
    df: DataFrame, key: str, value_column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean`` and exact percentiles per key.

    ``value_column`` holds integers. Each ``name: percent`` in ``percentiles`` yields the smallest
    value that is greater than or equal to at least that percentage of the non-null values. The
    computation uses a histogram, so it suits values with a limited range.
    """
    histogram_df = df.groupBy(key, value_column).count()
    frequency = when(isnotnull(value_column), col("count")).otherwise(0)
    key_window = Window.partitionBy(key)
    cumulative_df = histogram_df.withColumns(
        {
            "_so_far": F.sum(frequency).over(key_window.orderBy(value_column)),
            "_all": F.sum(frequency).over(key_window),
        }
    )
    conditions = {
        name: col("_so_far") * 100 >= col("_all") * p for name, p in percentiles.items()
    }
    return cumulative_df.groupBy(key).agg(
        F.sum("count").alias("row_count"),
        F.sum(frequency).alias("value_count"),
        try_divide(F.sum(frequency * col(value_column)), F.sum(frequency)).alias(
            "mean"
        ),
        *[
            F.min(when(condition, col(value_column))).alias(name)
            for name, condition in conditions.items()
        ],
    )
