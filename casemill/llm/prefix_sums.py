"""Distributed running totals (prefix sums) for tables or groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from casemill.operators.joins import join_null_safe
from casemill.storage import materialize


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total for each of ``sum_exprs``, grouped by the ``within`` columns.

    Range partitioning spreads a large group across many partitions. Each partition is summed
    independently, so the cross-partition scan only processes one row per partition and group.
    ``order_by`` must be unique within each group for the result to be deterministic.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_keys = [*within, "_range"]

    offset_window = Window.partitionBy(*within).orderBy("_range")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    offsets_df = subtotals_df.select(
        *partition_keys,
        *[
            zeroifnull(F.sum(name).over(offset_window)).alias(f"_{name}")
            for name in sum_exprs
        ],
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = partitioned_df.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in sum_exprs.items()}
    )
    return join_null_safe(
        local_sums_df, offsets_df, partition_keys, never_null=["_range"]
    ).select(
        *df.columns, *[(col(name) + col(f"_{name}")).alias(name) for name in sum_exprs]
    )
