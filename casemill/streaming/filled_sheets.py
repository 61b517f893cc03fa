"""Incrementally maintained forward fill of sheet rows, with support for out-of-order inserts."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from casemill.operators.fill import SheetOrder
from casemill.operators.profile import blank_flag, with_null_flags
from casemill.plans.sheets import REGISTER_ORDER
from casemill.register import PATIENT_ID
from casemill.sinks.stored import NO_VERSION, StoredTable
from casemill.storage import materialize_measured

# Each sheet is stored and indexed in blocks of 2**10 positions.
BLOCK_BITS = 10


def is_original_value(column: str) -> Column:
    """Return whether a stored cell came from the source rather than from the forward fill."""
    return ~col(blank_flag(column))


class ForwardFilledSheets:
    """Stores rows with the string ``columns`` in ``folder``, with ``fill`` applied.

    ``fill`` must preserve every row and forward-fill the columns named in ``barriers``, which
    include the patient ID. A new non-null value can only affect the following rows up to the next
    stored row that meets its column's barrier condition. Each batch refills only those ranges,
    using the preceding row as the seed. If ``fill`` treats the ``selected`` rows differently, both
    the last selected and the last unselected row are seeds.

    Three tables are maintained: all rows by block, a per-block summary that determines which
    blocks a batch must read, and the selected rows in ``by_patient``. A batch does one lookup in
    each of the first two and only writes to the third. New and updated rows record their version
    in ``changed_in``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        fill: Callable[[DataFrame, SheetOrder], DataFrame],
        barriers: Mapping[str, Column],
        selected: Column | None = None,
        order: SheetOrder = REGISTER_ORDER,
    ):
        self.columns = columns
        self.fill = fill
        self.barriers = barriers
        self.order = order
        self.selected = lit(True) if selected is None else selected.eqNullSafe(True)
        self.place = [order.sheet, order.position]
        self._block = [order.sheet, "block"]

        def open_table(
            name: str, fields: list[str], keys: list[str], sort_key: str
        ) -> StoredTable:
            path = posixpath.join(folder, name)
            return StoredTable(spark, path, ", ".join(fields), keys, sorted_by=sort_key)

        row_ddl = [f"{c} bigint" for c in [*self.place, "changed_in"]]
        row_ddl += [f"{column} string" for column in columns]
        meta_ddl = ["block bigint", "previous_patient string", "was_selected boolean"]
        meta_ddl += [f"{blank_flag(column)} boolean" for column in barriers]
        summary_ddl = [
            f"{c} bigint" for c in [*self._block, *[f"barrier_{c}" for c in barriers]]
        ]
        summary_ddl += ["has_selected boolean", "has_other boolean"]
        self._rows = open_table(
            "sheet_rows", row_ddl + meta_ddl, ["block", order.position], "block"
        )
        self._blocks = open_table("blocks", summary_ddl, self._block, order.sheet)
        self.by_patient = open_table(
            "patient_rows", row_ddl, [PATIENT_ID, order.position], PATIENT_ID
        )

    def add(self, batch_df: DataFrame, version: int | None = None) -> None:
        """Merge a batch of new rows, ignoring any that are already stored."""
        self._catch_up()
        current_version = self._rows.version
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        key_cols = [col(column).cast("long") for column in self.place]
        new_df = with_null_flags(
            batch_df.select(*key_cols, *self.columns), list(self.barriers)
        )
        new_df = new_df.withColumn("block", shiftright(self.order.position, BLOCK_BITS))
        if current_version == NO_VERSION:
            filled_df = self.fill(new_df, self.order)
            context_df = None
        else:
            ranges_df = self._stretches(self._with_neighbours(new_df))
            context_df = materialize_measured(ranges_df, "refill")
            filled_df = self._refilled(context_df)
        self._rows.upsert(filled_df.withColumn("changed_in", lit(version)), version)
        self._catch_up(context_df)

    def _with_neighbours(self, new_df: DataFrame) -> DataFrame:
        """Union the new rows with every stored version of the rows in the blocks to read.

        In addition to the block flags, ``_opens_<column>`` is true for a new non-null value and
        false for a stored barrier. The values are packed into one ``_row`` struct, which is cheap
        to pass through later steps.
        """
        blocks_df = materialize_measured(self._blocks_to_read(new_df), "blocks")
        df = self._rows.look_up_states(blocks_df).unionByName(
            new_df, allowMissingColumns=True
        )
        is_new = isnull("changed_in")
        open_flags = [
            when(is_new & is_original_value(c), True)
            .when(~is_new & barrier, False)
            .alias(f"_opens_{c}")
            for c, barrier in self.barriers.items()
        ]
        row_struct = struct(*self.columns, *map(blank_flag, self.barriers)).alias(
            "_row"
        )
        is_selected = self.selected.alias("_selected")
        packed_df = df.select(
            *self.place, "block", "changed_in", is_selected, *open_flags, row_struct
        )
        return packed_df.join(blocks_df, self._block)

    def _blocks_to_read(self, new_df: DataFrame) -> DataFrame:
        """Return the blocks that contain rows to refill or their seed rows.

        ``open_<column>`` is true if a new value in an earlier block has not reached a barrier yet.
        """
        sheet = self.order.sheet
        touched_df = new_df.groupBy(*self._block).agg(
            lit(True).alias("is_touched"),
            *[
                self._last(is_original_value(c)).alias(f"written_{c}")
                for c in self.barriers
            ],
        )
        summaries_df = self._blocks.look_up(new_df)
        preceding = Window.partitionBy(sheet).orderBy("block")
        preceding = preceding.rangeBetween(Window.unboundedPreceding, -1)

        def is_open(column: str) -> Column:
            written, barrier = (
                F.max(f"{k}_{column}").over(preceding) for k in ("written", "barrier")
            )
            return coalesce(written >= barrier, isnotnull(written))

        flags = {f"open_{column}": is_open(column) for column in self.barriers}
        presence_cols = ("has_selected", "has_other")
        seed_blocks = [
            F.max(when(col(c), col("block"))).over(preceding) for c in presence_cols
        ]
        return (
            summaries_df.unionByName(touched_df, allowMissingColumns=True)
            .withColumns({**flags, "wanted": array("block", *seed_blocks)})
            .where(greatest("is_touched", *flags))
            .select(sheet, *flags, posexplode("wanted").alias("rank", "block"))
            .where(isnotnull("block"))
            .groupBy(*self._block)
            .agg(
                *[bool_or(col(flag) & (col("rank") == 0)).alias(flag) for flag in flags]
            )
        )

    def _stretches(self, df: DataFrame) -> DataFrame:
        """Return the current ``_refill`` and ``_seed`` rows and each block's last barrier rows.

        Together these rows are also enough to recompute the block summaries.
        """
        position = col(self.order.position)
        is_new = isnull("changed_in")
        needs_refill = col("_refill")
        is_selected = col("_selected")
        window = Window.partitionBy(*self._block).orderBy(position, desc("changed_in"))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def is_open(column: str) -> Column:
            return coalesce(
                last(f"_opens_{column}", True).over(running_window), f"open_{column}"
            )

        def is_last_barrier(column: str) -> Column:
            return position == self._last(
                ~needs_refill & ~col(f"_opens_{column}")
            ).over(full_window)

        def is_last_match(predicate: str) -> Column:
            """Return whether no later row matches ``predicate`` before the next row to refill."""
            next_is_refill = expr(
                f"lead(if(_refill OR {predicate}, _refill, NULL)) IGNORE NULLS"
            )
            return coalesce(next_is_refill.over(window), lit(True))

        is_last_selected = when(is_selected, is_last_match("_selected"))
        flags = {
            "_seed": ~needs_refill
            & is_last_selected.otherwise(is_last_match("NOT _selected")),
            "_is_last_barrier": greatest(
                lit(False), *map(is_last_barrier, self.barriers)
            ),
        }
        previous_values = {
            "_before": struct(*self.barriers),
            "previous_patient": col(PATIENT_ID),
            "was_selected": self.selected,
        }
        return (
            df.withColumn("_is_repeat", lag(position).over(window).eqNullSafe(position))
            .where(~col("_is_repeat"))
            .withColumn("_refill", greatest(is_new, *map(is_open, self.barriers)))
            .withColumns(flags)
            .where("_refill OR _seed OR _is_last_barrier")
            .select(*self.place, "block", "changed_in", "_row.*", "_refill", "_seed")
            .withColumns(
                {name: when(~is_new, value) for name, value in previous_values.items()}
            )
        )

    def _refilled(self, context_df: DataFrame) -> DataFrame:
        """Rerun the fill from the seed rows and return the rows that are new or changed."""
        needs_refill = col("_refill")
        originals = {
            c: when(~needs_refill | is_original_value(c), col(c)) for c in self.barriers
        }
        filled_df = self.fill(
            context_df.where("_refill OR _seed").withColumns(originals), self.order
        )
        return filled_df.where(
            needs_refill & ~struct(*self.barriers).eqNullSafe(col("_before"))
        )

    def _catch_up(self, context_df: DataFrame | None = None) -> None:
        """Sync the two derived tables with the row table, which is at most one version ahead.

        ``context_df`` holds the refill ranges of the changed blocks. It is unavailable when
        recovering from an interrupted run.
        """
        version = self._rows.version
        if (applied_version := self._blocks.version) < version:
            df = self._rows.changes(applied_version)
            if context_df is not None:
                unchanged_df = context_df.join(df, self.order.position, "left_anti")
                df = df.unionByName(unchanged_df.select(*df.columns))
            elif applied_version != NO_VERSION:
                df = self._rows.look_up(df)
            self._blocks.upsert(self._block_summaries(df), version)
        if (applied_version := self.by_patient.version) < version:
            changes_df = self._rows.changes(applied_version)
            stale_df = changes_df.where("was_selected").withColumn(
                PATIENT_ID, col("previous_patient")
            )
            self.by_patient.upsert(changes_df.where(self.selected), version, stale_df)

    def _block_summaries(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._block).agg(
            *[
                self._last(barrier).alias(f"barrier_{c}")
                for c, barrier in self.barriers.items()
            ],
            bool_or(self.selected).alias("has_selected"),
            bool_or(~self.selected).alias("has_other"),
        )

    def _last(self, condition: Column) -> Column:
        """Return an aggregate for the position of the last row that matches ``condition``."""
        return F.max(when(condition, col(self.order.position)))
