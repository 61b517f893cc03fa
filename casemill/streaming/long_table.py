"""A long table updated incrementally from batches of new and late-arriving sheet rows."""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from casemill.operators.columns import require_columns
from casemill.operators.fill import SheetOrder
from casemill.operators.groups import any_non_null
from casemill.operators.recode import ClassRules
from casemill.plans.long_table import LongTable, get_allowed_patients
from casemill.register import PATIENT_ID, TEST_TYPE
from casemill.sinks.stored import NO_VERSION, StoredTable
from casemill.storage import materialize, materialize_measured
from casemill.streaming.filled_sheets import ForwardFilledSheets, is_original_value
from casemill.streaming.runner import start_stream


class IncrementalLongTable:
    """Maintains the long table of all rows received so far, stored in ``folder``.

    A late row may change the test type or patient ID of the rows after it, and therefore the first
    values and placeholders of patients anywhere in the table. Long-table rows are thus keyed by
    their source sheet row, and a merge rebuilds the output of each sheet row it can affect.

    All patient-level values derive from a few "deciding" rows: the patient's first row, the first
    with a variant, and the first with a value for each field. These are stored in a separate
    table. Unless a change affects them, a merge reads none of the patient's other stored rows, so
    a control sample that appears in every batch does not trigger a scan of its full history. The
    allow list is persisted with the first batch, and later batches look up only their own patients
    in it. The rules, allow list and settings must not change for the lifetime of the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ClassRules,
        allow_list: DataFrame | None = None,
        settings: LongTable = LongTable(),
    ):
        self.folder, self.settings = folder, settings
        self.rules, self.allow_list = rules, allow_list
        self._position = settings.order.position
        is_exome = col(TEST_TYPE) == settings.test_type
        # A new test type also affects which patient ID is forward-filled, so its barrier requires
        # original values in both columns.
        has_own_id = is_exome & is_original_value(PATIENT_ID)
        barriers = {
            TEST_TYPE: has_own_id & is_original_value(TEST_TYPE),
            PATIENT_ID: has_own_id,
        }
        self._sheets = ForwardFilledSheets(
            spark,
            folder,
            settings.columns,
            self._fill,
            barriers,
            is_exome,
            settings.order,
        )
        fields = [
            f"{self._position} bigint",
            *[f"{column} string" for column in settings.columns],
        ]

        def open_table(
            name: str, key: str, sorted_by: str | None = None
        ) -> StoredTable:
            path = posixpath.join(folder, name)
            return StoredTable(spark, path, ", ".join(fields), [key], sorted_by)

        self._deciding = open_table("deciding_rows", PATIENT_ID, sorted_by=PATIENT_ID)
        self._rows = open_table("long_table", self._position)
        self._allowed = StoredTable(
            spark,
            posixpath.join(folder, "allowed"),
            f"{PATIENT_ID} string",
            [PATIENT_ID],
            PATIENT_ID,
        )

    def start(
        self, sheet_rows_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch of sheet rows."""
        return start_stream(
            sheet_rows_df, self.folder, lambda df, _: self.merge(df), interval
        )

    def merge(self, batch_df: DataFrame) -> int:
        """Merge a batch of sheet rows and return the new table version.

        Merging is idempotent, and an interrupted merge is completed by the next one.
        """
        settings = self.settings
        applied_version = self._rows.version
        require_columns(batch_df, settings.columns, "the delivery")
        cleaned_df = settings.clean(batch_df)
        if applied_version != NO_VERSION:
            # Merging into existing rows takes several passes, and the source may be large.
            cleaned_df = materialize(cleaned_df, "delivery")
        self._sheets.add(cleaned_df)

        exome_table = self._sheets.by_patient
        version = exome_table.version
        if applied_version == NO_VERSION:
            source_df = exome_table.read()
            patients_df = None
            stale_df = None
            self._deciding.replace(self._deciding_rows(source_df), version)
        else:
            changes_df = exome_table.changes(applied_version)
            patients_df = materialize_measured(
                self._changed_patients(changes_df, applied_version), "patients"
            )
            source_df = materialize_measured(
                self._affected(patients_df, applied_version), "affected-rows"
            )
            unchanged_df = source_df.where(
                ~(col("changed_in") > applied_version).eqNullSafe(True)
            )
            stale_df = unchanged_df.union(changes_df).select(self._position)
            self._deciding.upsert(self._deciding_rows(source_df), version, patients_df)
        variants_df = settings.keep_variants(
            source_df, self._allowed_among(patients_df)
        )
        long_df = settings.expand(settings.standardize(variants_df, self.rules))
        self._rows.upsert(long_df, version, stale_df)
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Return the long table as of ``version``, defaulting to the latest."""
        return self.settings.distinct(self._rows.read(version))

    def _fill(self, df: DataFrame, order: SheetOrder) -> DataFrame:
        return replace(self.settings, order=order).select_exome(df, keep_others=True)

    def _allowed_among(self, patients_df: DataFrame | None) -> DataFrame | None:
        """Return the allow list entries for the given patients, or all entries if ``None``."""
        if self.allow_list is None:
            return None
        if self._allowed.version == NO_VERSION:
            self._allowed.replace(get_allowed_patients(self.allow_list))
        return (
            self._allowed.read()
            if patients_df is None
            else self._allowed.look_up(patients_df)
        )

    def _changed_patients(
        self, changes_df: DataFrame, applied_version: int
    ) -> DataFrame:
        """Return each changed patient with their previous ``deciding`` rows.

        ``reaches`` is true if a change affects one of those rows.
        """
        is_change = col("_change")
        position = col(self._position)
        deciding_df = self._deciding.look_up(changes_df, applied_version)
        combined_df = deciding_df.withColumn("_change", lit(False)).unionByName(
            changes_df.select(*deciding_df.columns, lit(True).alias("_change"))
        )
        affected_flags = [
            F.min(when(criterion & is_change, position))
            == F.min(when(criterion, position))
            for criterion in self._criteria()
        ]
        return combined_df.groupBy(PATIENT_ID).agg(
            collect_list(when(~is_change, struct(*deciding_df.columns))).alias(
                "deciding"
            ),
            (greatest(*affected_flags) & bool_or(~is_change)).alias("reaches"),
        )

    def _affected(self, patients_df: DataFrame, applied_version: int) -> DataFrame:
        """Return the exome rows to rebuild after ``applied_version``, plus their dependencies."""
        exome_table = self._sheets.by_patient
        history_df = exome_table.look_up(patients_df.where("reaches")).where(
            col("changed_in") <= applied_version
        )
        deciding_df = patients_df.where("NOT reaches").select(inline("deciding"))
        rebuild_df = exome_table.current_changes(applied_version).union(history_df)
        return rebuild_df.unionByName(deciding_df, allowMissingColumns=True)

    def _deciding_rows(self, df: DataFrame) -> DataFrame:
        row_struct = struct(self._position, *self.settings.columns)
        position = col(self._position)
        match_positions = {
            f"_at_{i}": when(cond, position) for i, cond in enumerate(self._criteria())
        }
        # Build the struct up front so each row is copied whole, not rebuilt for every criterion.
        packed_df = df.withColumns({"_row": row_struct, **match_positions})
        first_rows = array_compact(array(*[min_by("_row", c) for c in match_positions]))
        grouped_df = packed_df.groupBy(PATIENT_ID).agg(
            array_distinct(first_rows).alias("rows")
        )
        return grouped_df.select(inline("rows"))

    def _criteria(self) -> list[Column]:
        """Return the conditions whose first match for each patient is a deciding row."""
        has_variant = any_non_null(self.settings.variant_columns)
        return [lit(True), has_variant, *map(isnotnull, self.settings.patient_fields)]
