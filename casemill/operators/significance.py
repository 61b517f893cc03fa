"""Exact tests for 2x2 contingency tables and false discovery rate (FDR) correction."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, least, shiftright

from casemill.operators.ranking import number_rows
from casemill.tasks import register_pickle_by_value

# Ranks are split into blocks of 2**14, so each window partition holds either a single block or
# one row per block.
RANK_BITS = 14


def enrichment_p_value(total: str, drawn: str, marked: str, both: str) -> Column:
    """Compute the one-sided Fisher exact test p-value from four non-null count columns.

    This is the probability that a sample of ``drawn`` out of ``total`` items contains at least
    ``both`` of the ``marked`` items.
    """

    def compute_p_values(*counts: pa.Array) -> pa.Array:
        return pa.array(
            map(upper_tail, *[column.to_pylist() for column in counts]), pa.float64()
        )

    register_pickle_by_value(sys.modules[__name__])
    return arrow_udf(compute_p_values, "double")(total, drawn, marked, both)


def upper_tail(total: int, drawn: int, marked: int, both: int) -> float:
    """Compute the hypergeometric upper-tail probability from the ratios of consecutive terms.

    Unlike log-factorials, this stays accurate for counts in the billions. By Bernstein's
    inequality, the truncated terms sum to less than the smallest positive double.
    """
    mean = drawn * marked // max(total, 1)
    half_width = 40 * math.isqrt(mean) + 600
    lower_bound = max(0, drawn + marked - total, mean - half_width)
    hits = np.arange(lower_bound, min(drawn, marked, mean + half_width), dtype=float)
    ratios = (
        (drawn - hits)
        * (marked - hits)
        / ((hits + 1) * (total - drawn - marked + hits + 1))
    )
    log_terms = np.append(0, np.cumsum(np.log(ratios)))
    terms = np.exp(log_terms - log_terms.max())
    return min(terms[max(both - lower_bound, 0) :].sum() / terms.sum(), 1.0)


def with_q_values(tests_df: DataFrame, p_value_column: str = "p_value") -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment over all rows of a materialized table."""
    rank = col("_rank")
    ranked_df = (
        number_rows(
            tests_df, [p_value_column, *tests_df.drop(p_value_column).columns], "_rank"
        )
        .withColumn("_scaled", col(p_value_column) * (tests_df.count() / rank))
        .withColumn("_block", shiftright(rank, RANK_BITS))
    )
    later_blocks_window = Window.orderBy(desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_min_df = ranked_df.groupBy("_block").agg(F.min("_scaled").alias("_least"))
    block_min_df = block_min_df.select(
        "_block", F.min("_least").over(later_blocks_window).alias("_carried")
    )
    running_min = F.min("_scaled").over(
        Window.partitionBy("_block").orderBy(rank.desc())
    )
    q_value = least(running_min, "_carried").alias("q_value")
    return ranked_df.join(block_min_df, "_block").select(*tests_df.columns, q_value)
