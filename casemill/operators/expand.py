"""Explode delimited string columns into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
)

from casemill.functions.text import split_items


def explode_aligned(
    df: DataFrame, columns: Sequence[str], separator: str = ";"
) -> DataFrame:
    """Explode delimited ``columns`` into one row per list position, with a 1-based ``item_no``.

    Items are zipped by position across all ``columns``. Shorter lists are padded with their last
    item and single values are repeated: ``a;b;c`` and ``x;y`` yield (a, x), (b, y) and (c, y).
    """
    array_columns = {column: f"_items_{column}" for column in columns}
    sizes = {
        column: array_size(array_column)
        for column, array_column in array_columns.items()
    }
    one = lit(1)
    empty_string = lit("")
    item_no = col("item_no")
    item_exprs = {
        c: element_at(array_columns[c], least(item_no, sizes[c])) for c in columns
    }
    return (
        df.withColumns(
            {array_columns[c]: split_items(col(c), separator) for c in columns}
        )
        .withColumn("item_no", explode(sequence(one, greatest(one, *sizes.values()))))
        .withColumns(
            {c: coalesce(nullif(item_exprs[c], empty_string), c) for c in columns}
        )
        .drop(*array_columns.values())
    )
