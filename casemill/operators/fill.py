"""Forward fill for sheets in which a blank cell inherits the value above it.

A window partitioned by sheet would process a long sheet in a single task. Long sheets are
therefore split into blocks of consecutive positions and filled with a prefix scan:

1. Forward-fill each block independently.
2. Aggregate each block into one summary row holding its last non-null values.
3. Forward-fill the summaries, recursively in blocks if there are many, to get each block's
   carry-in: the last non-null values from the preceding blocks.
4. Fill the nulls remaining after step 1 with the carry-in values.

The input rows are shuffled once, and no window partition is larger than a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    last,
    lit,
    shiftright,
    struct,
    when,
)

from casemill.operators.groups import last_non_null
from casemill.operators.joins import join_null_safe

# A block covers 2**14 positions, and a block of summaries covers 2**20 blocks.
BLOCK_BITS = (14, 20)

# Maximum number of long sheets to track by name. Above this, all sheets are split into blocks.
MAX_LISTED_SHEETS = 256

_BLOCK = "_block"


@dataclass(frozen=True)
class SheetOrder:
    """Row ordering by a ``sheet`` column and a unique integer ``position`` column, both non-null.

    ``block_bits`` is the log2 block size at each level of the scan. ``()`` assumes that every
    sheet fits in one task, and ``None`` infers the block sizes from the data. ``long_sheets`` lists
    the sheets to split, or is ``None`` to split all of them. Both settings affect only performance.
    """

    sheet: str
    position: str
    block_bits: tuple[int, ...] | None = None
    long_sheets: tuple | None = None

    def fitted(self, rows: DataFrame) -> SheetOrder:
        """Infer block settings from the sheet sizes if unset, at the cost of a two-column scan."""
        if self.block_bits is not None:
            return self
        block_id = shiftright(self.position, BLOCK_BITS[0])
        long_sheets = (
            rows.groupBy(self.sheet)
            .agg(
                count("*").alias("_rows"),
                (F.max(block_id) - F.min(block_id)).alias("_blocks"),
            )
            .where(col("_rows") > 1 << BLOCK_BITS[0])
            .take(MAX_LISTED_SHEETS + 1)
        )
        if not long_sheets:
            return replace(self, block_bits=())
        if len(long_sheets) > MAX_LISTED_SHEETS:
            return replace(self, block_bits=BLOCK_BITS)
        max_summaries = max(
            min(sheet["_rows"], sheet["_blocks"]) for sheet in long_sheets
        )
        return replace(
            self,
            block_bits=(
                BLOCK_BITS if max_summaries > 1 << BLOCK_BITS[1] else BLOCK_BITS[:1]
            ),
            long_sheets=tuple(sheet[self.sheet] for sheet in long_sheets),
        )


def forward_fill(
    rows: DataFrame, columns: Sequence[str], order: SheetOrder
) -> DataFrame:
    """Replace nulls with the last preceding non-null value in the sheet, with no lookback limit."""
    order = order.fitted(rows)
    return _fill(_with_block_id(rows, order), columns, order).drop(_BLOCK)


def forward_fill_within_key(
    rows: DataFrame, key: str, columns: Sequence[str], order: SheetOrder
) -> DataFrame:
    """Forward-fill ``key``, then forward-fill ``columns`` within each key."""
    order = order.fitted(rows)
    keyed_df = _fill(_with_block_id(rows, order), [key], order)
    return _fill(keyed_df, columns, order, within=[key]).drop(_BLOCK)


def forward_fill_sections(
    rows: DataFrame,
    heading_column: str,
    wanted: str,
    order: SheetOrder,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Forward-fill ``heading_column`` and filter to the rows where it equals ``wanted``.

    The ``before`` columns are filled from all preceding rows, and the ``after`` columns only from
    preceding rows that match the filter. With ``keep_others``, non-matching rows are retained
    with their ``after`` columns unchanged.
    """
    order = order.fitted(rows)
    columns = rows.columns
    pre_filter_columns = [heading_column, *before]
    is_selected = col(heading_column) == wanted
    blocked_df = _with_block_id(rows, order)
    running_window = _preceding_window(
        _block_keys(order), order.position, Window.currentRow
    )

    filled_df = blocked_df.withColumns(
        {c: last(c, True).over(running_window) for c in pre_filter_columns}
    )
    fill_exprs = {
        c: last(when(is_selected, col(c)), True).over(running_window) for c in after
    }
    if order.block_bits:
        carry_df = _compute_section_carry_in(
            blocked_df.where(_is_split_sheet(order)),
            pre_filter_columns,
            is_selected,
            after,
            order,
        )
        filled_df = _join_carried_values(
            filled_df, carry_df, [*pre_filter_columns, *after], order, _BLOCK
        )
        filled_df = filled_df.withColumns(
            {c: coalesce(c, _carry_column_name(c)) for c in pre_filter_columns}
        )
        fill_exprs = {
            c: coalesce(expr, _carry_column_name(c)) for c, expr in fill_exprs.items()
        }
    if keep_others:
        fill_exprs = {
            c: when(is_selected, expr).otherwise(col(c))
            for c, expr in fill_exprs.items()
        }
    else:
        filled_df = filled_df.where(is_selected)
    return filled_df.withColumns(fill_exprs).select(*columns)


def with_run_starts(
    rows: DataFrame, columns: Sequence[str], order: SheetOrder, name: str
) -> DataFrame:
    """Add a column ``name`` with the start position of each row's run.

    A run is a sequence of consecutive rows in a sheet with equal values in ``columns``.
    """
    order = order.fitted(rows)
    block_keys = _block_keys(order)
    value_columns = ["_values"]
    blocked_df = _with_block_id(rows, order).withColumn("_values", struct(*columns))
    previous = lag("_values").over(
        Window.partitionBy(*block_keys).orderBy(order.position)
    )
    if order.block_bits:
        summaries_df = _last_values_per_block(
            blocked_df.where(_is_split_sheet(order)),
            block_keys,
            value_columns,
            order.position,
        )
        blocked_df = _join_carried_values(
            blocked_df,
            _carry_across_blocks(summaries_df, value_columns, order),
            value_columns,
            order,
            _BLOCK,
        )
        previous = coalesce(previous, _carry_column_name("_values"))
    run_start = when(~previous.eqNullSafe(col("_values")), col(order.position))
    return _fill(blocked_df.withColumn(name, run_start), [name], order).select(
        *rows.columns, name
    )


def _carry_column_name(column: str) -> str:
    return f"_above_{column}"


def _preceding_window(
    partition_keys: Sequence[str], position: str, end: int
) -> WindowSpec:
    window = Window.partitionBy(*partition_keys).orderBy(position)
    return window.rowsBetween(Window.unboundedPreceding, end)


def _is_split_sheet(order: SheetOrder) -> Column:
    return col(order.sheet).isin(*order.long_sheets) if order.long_sheets else lit(True)


def _with_block_id(rows: DataFrame, order: SheetOrder) -> DataFrame:
    """Add a block id column if splitting is enabled. An unsplit sheet is a single block."""
    if not order.block_bits:
        return rows
    block_id = shiftright(order.position, order.block_bits[0])
    return rows.withColumn(_BLOCK, when(_is_split_sheet(order), block_id).otherwise(0))


def _block_keys(order: SheetOrder, within: Sequence[str] = ()) -> list[str]:
    return (
        [order.sheet, *within, _BLOCK] if order.block_bits else [order.sheet, *within]
    )


def _fill(
    blocked_df: DataFrame,
    columns: Sequence[str],
    order: SheetOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    block_keys = _block_keys(order, within)
    running_window = _preceding_window(block_keys, order.position, Window.currentRow)
    filled_df = blocked_df.withColumns(
        {c: last(c, True).over(running_window) for c in columns}
    )
    if not order.block_bits or not columns:
        return filled_df
    summaries_df = _last_values_per_block(
        blocked_df.where(_is_split_sheet(order)), block_keys, columns, order.position
    )
    carry_df = _carry_across_blocks(summaries_df, columns, order, within)
    return (
        _join_carried_values(filled_df, carry_df, columns, order, _BLOCK, within)
        .withColumns({c: coalesce(c, _carry_column_name(c)) for c in columns})
        .drop(*map(_carry_column_name, columns))
    )


def _last_values_per_block(
    rows: DataFrame, block: Sequence[str], columns: Sequence[str], position: str
) -> DataFrame:
    return rows.groupBy(*block).agg(
        *[last_non_null(c, position).alias(c) for c in columns]
    )


def _join_carried_values(
    rows: DataFrame,
    carry_df: DataFrame,
    columns: Sequence[str],
    order: SheetOrder,
    block: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join each block's carry-in values to its rows, reusing the window's partitioning."""
    join_keys = [order.sheet, *within, block]
    carry_values_df = carry_df.select(*join_keys, *map(_carry_column_name, columns))
    return join_null_safe(
        rows, carry_values_df, join_keys, "left", never_null=[order.sheet, block]
    )


def _carry_across_blocks(
    summaries_df: DataFrame,
    columns: Sequence[str],
    order: SheetOrder,
    within: Sequence[str] = (),
    block: str = _BLOCK,
    level: int = 1,
) -> DataFrame:
    """Add ``_above_<column>`` to each summary: the last non-null value from preceding blocks."""
    partition_keys = [order.sheet, *within]
    if level == len(order.block_bits):
        preceding_window = _preceding_window(partition_keys, block, -1)
        return summaries_df.withColumns(
            {
                _carry_column_name(c): last(c, True).over(preceding_window)
                for c in columns
            }
        )
    parent_block = f"{_BLOCK}_{level}"
    summaries_df = summaries_df.withColumn(
        parent_block, shiftright(block, order.block_bits[level])
    )
    parent_summaries_df = _last_values_per_block(
        summaries_df, [*partition_keys, parent_block], columns, block
    )
    carry_df = _carry_across_blocks(
        parent_summaries_df, columns, order, within, parent_block, level + 1
    )
    preceding_window = _preceding_window([*partition_keys, parent_block], block, -1)
    return _join_carried_values(
        summaries_df, carry_df, columns, order, parent_block, within
    ).withColumns(
        {
            _carry_column_name(c): coalesce(
                last(c, True).over(preceding_window), _carry_column_name(c)
            )
            for c in columns
        }
    )


def _compute_section_carry_in(
    blocked_df: DataFrame,
    pre_filter_columns: Sequence[str],
    is_selected: Column,
    after: Sequence[str],
    order: SheetOrder,
) -> DataFrame:
    """Compute each block's carry-in values for ``forward_fill_sections``.

    The heading column is ``pre_filter_columns[0]``. Whether the rows before a block's first heading
    are selected depends on earlier blocks, so their last values are tracked separately and merged
    once the carried-in heading is known.
    """
    heading_column = pre_filter_columns[0]
    block_keys = _block_keys(order)
    leading_columns = {c: f"_leading_{c}" for c in after}
    if after:
        running_window = _preceding_window(
            block_keys, order.position, Window.currentRow
        )
        blocked_df = (
            blocked_df.withColumn(
                heading_column, last(heading_column, True).over(running_window)
            )
            .withColumns(
                {
                    leading_columns[c]: when(isnull(heading_column), col(c))
                    for c in after
                }
            )
            .withColumns({c: when(is_selected, col(c)) for c in after})
        )
    summaries_df = _last_values_per_block(
        blocked_df,
        block_keys,
        [*pre_filter_columns, *after, *leading_columns.values()],
        order.position,
    )
    carry_df = _carry_across_blocks(summaries_df, pre_filter_columns, order)
    if not after:
        return carry_df
    resolved_df = carry_df.withColumn(
        heading_column, col(_carry_column_name(heading_column))
    ).withColumns(
        {c: coalesce(c, when(is_selected, col(leading_columns[c]))) for c in after}
    )
    return _carry_across_blocks(resolved_df, after, order)
