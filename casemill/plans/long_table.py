"""Build the long table (one row per exome patient and variant) from manually maintained case sheets.

The result depends on the order of the stages:

1. clean the cells;
2. forward-fill the test type, filter to exome rows, and forward-fill the patient ID;
3. fill null patient fields with the patient's first non-null value;
4. keep the variant rows, plus a placeholder for each patient without any;
5. standardize the variant classification;
6. filter to the patients on the allow list;
7. explode semicolon-delimited lists and deduplicate the rows.

Stages 3, 4 and 6 operate per patient and share one aggregation and one join.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from casemill.functions.text import strip_text
from casemill.operators.columns import (
    absent,
    get_existing_columns,
    select_existing_columns,
    require_columns,
)
from casemill.operators.expand import explode_aligned
from casemill.operators.fill import SheetOrder, forward_fill, forward_fill_sections
from casemill.operators.groups import (
    GroupSpec,
    any_non_null,
    fill_within_key,
    keep_detail_or_placeholder,
)
from casemill.operators.recode import ClassRules, classify
from casemill.plans.rules import CLASS_EVIDENCE_COLUMNS
from casemill.plans.sheets import REGISTER_ORDER, clean_cells
from casemill.register import (
    CLASSIFICATION,
    EXOME,
    LONG_TABLE_COLUMNS,
    PATIENT_ID,
    PATIENT_FIELDS,
    TEST_TYPE,
    VARIANT_COLUMNS,
)

log = logging.getLogger(__name__)

# Callback that takes a stage's name and output and returns the DataFrame to pass downstream.
StageHook = Callable[[str, DataFrame], DataFrame]


def get_allowed_patients(allow_list: DataFrame) -> DataFrame:
    """Return the distinct, trimmed patient IDs in an allow list."""
    require_columns(allow_list, [PATIENT_ID], "the allow list")
    return (
        allow_list.dropna(subset=[PATIENT_ID])
        .select(strip_text(PATIENT_ID).alias(PATIENT_ID))
        .distinct()
    )


@dataclass(frozen=True)
class LongTable:
    """Settings for the long-table pipeline, with a method for each stage.

    Only the patient ID is required; a stage is skipped if its column is missing.

    Attributes:
        test_type: the test type to keep.
        strip_cells: trim whitespace from the cells.
        fill_patient_numbers: forward-fill missing patient IDs.
        placeholders: keep a row for each patient without a variant.
        fill_key_first: forward-fill patient IDs before filtering by test type. Otherwise an exome
            row under a patient entered for another test is assigned to the previous patient.
        patient_fields: the columns to fill with the patient's first non-null value.
        variant_columns: a row is a variant row if any of these columns is non-null.
        order: the columns that define the row order.
        per_sheet: process each sheet independently; only suitable for sheets of bounded size.
    """

    test_type: str = EXOME
    strip_cells: bool = True
    fill_patient_numbers: bool = True
    placeholders: bool = True
    fill_key_first: bool = False
    patient_fields: tuple[str, ...] = PATIENT_FIELDS
    variant_columns: tuple[str, ...] = VARIANT_COLUMNS
    order: SheetOrder = REGISTER_ORDER
    per_sheet: bool = False

    @property
    def columns(self) -> list[str]:
        """The output columns, assuming all of them exist in the input."""
        configured_columns = [
            PATIENT_ID,
            TEST_TYPE,
            *self.patient_fields,
            *self.variant_columns,
        ]
        standard_columns = [
            column for column in LONG_TABLE_COLUMNS if column in configured_columns
        ]
        return list(dict.fromkeys([*standard_columns, *configured_columns]))

    def build(
        self, sheets: DataFrame, rules: ClassRules, allow_list: DataFrame | None = None
    ) -> DataFrame:
        """Run all stages. Without an allow list all patients are kept; an empty one keeps none."""
        return self.distinct(self.expanded_rows(sheets, rules, allow_list))

    def expanded_rows(
        self,
        sheets: DataFrame,
        rules: ClassRules,
        allow_list: DataFrame | None = None,
        on_stage: StageHook = lambda stage, df: df,
    ) -> DataFrame:
        """Run all stages except deduplication, retaining each row's lineage columns."""
        exome_df = on_stage("exome", self.exome_rows(sheets))
        filtered_df = on_stage("kept", self.keep_variants(exome_df, allow_list))
        return on_stage("expanded", self.expand(self.standardize(filtered_df, rules)))

    def clean(self, sheets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Select the ordering columns, the cleaned long-table columns and those in ``keep``."""
        order_columns = [self.order.position, self.order.sheet]
        require_columns(sheets, [*order_columns, PATIENT_ID], "the case sheets")
        if missing_columns := absent(sheets, self.columns):
            log.warning(
                "Skipping the stages of absent columns: %s", ", ".join(missing_columns)
            )
        columns = get_existing_columns(sheets, self.columns)
        projected_df = sheets.select(*order_columns, *columns, *keep)
        return clean_cells(
            projected_df, columns, self.variant_columns, self.strip_cells
        )

    def select_exome(
        self, cleaned_df: DataFrame, keep_others: bool = False
    ) -> DataFrame:
        """Forward-fill the test type and patient ID, and filter to the configured test type."""
        id_columns = [PATIENT_ID] if self.fill_patient_numbers else []
        if TEST_TYPE not in cleaned_df.columns:
            return forward_fill(cleaned_df, id_columns, self.order)
        fill_before, fill_after = (
            (id_columns, []) if self.fill_key_first else ([], id_columns)
        )
        return forward_fill_sections(
            cleaned_df,
            TEST_TYPE,
            self.test_type,
            self.order,
            fill_before,
            fill_after,
            keep_others,
        )

    def exome_rows(self, sheets: DataFrame) -> DataFrame:
        """Clean the sheets and select the exome rows (stages 1 and 2)."""
        return self.select_exome(self.clean(sheets))

    def complete_patients(self, exome_df: DataFrame) -> DataFrame:
        """Fill null patient fields with the patient's first non-null value from any sheet."""
        return fill_within_key(
            exome_df,
            self._patients(),
            get_existing_columns(exome_df, self.patient_fields),
        )

    def keep_variants(
        self,
        exome_df: DataFrame,
        allow_list: DataFrame | None = None,
        keep_condition: Column | None = None,
    ) -> DataFrame:
        """Fill the allow-listed patients' fields and keep their variant rows or a placeholder.

        Rows matching ``keep_condition`` are kept even without a variant, as are all rows if the
        input has no variant columns.
        """
        variant_columns = get_existing_columns(exome_df, self.variant_columns)
        row_filter = any_non_null(variant_columns) if variant_columns else lit(True)
        if keep_condition is not None:
            row_filter = row_filter | keep_condition
        group_spec = self._patients(allow_list)
        fill_columns = get_existing_columns(exome_df, self.patient_fields)
        if self.placeholders:
            return keep_detail_or_placeholder(
                exome_df, group_spec, row_filter, complete=fill_columns
            )
        filled_df = fill_within_key(exome_df, group_spec, fill_columns)
        return filled_df.where(row_filter).withColumn("is_placeholder", lit(False))

    def standardize(self, df: DataFrame, rules: ClassRules) -> DataFrame:
        """Standardize classifications by whole-cell match; lists of classes are left unchanged."""
        if CLASSIFICATION not in df.columns:
            return df
        return classify(
            df, CLASSIFICATION, rules, get_existing_columns(df, CLASS_EVIDENCE_COLUMNS)
        )

    def expand(self, df: DataFrame) -> DataFrame:
        """Explode semicolon-delimited lists in any column into one row per list position."""
        return explode_aligned(df, get_existing_columns(df, self.columns))

    def distinct(
        self,
        expanded_df: DataFrame,
        keep: tuple[str, ...] = (),
        with_place: bool = False,
    ) -> DataFrame:
        """Select the output columns and those in ``keep``, and deduplicate the rows.

        ``with_place`` adds a unique sort key, ``place``, that gives the natural row order:
        variant rows before placeholders, each in sheet order and then in list order.
        """
        sheet_keys = [self.order.sheet] if self.per_sheet else []
        columns = [*sheet_keys, *self.columns, *keep]
        if not with_place:
            return select_existing_columns(expanded_df, columns).distinct()
        sort_key = struct("is_placeholder", self.order.position, "item_no")
        return expanded_df.groupBy(*get_existing_columns(expanded_df, columns)).agg(
            F.min(sort_key).alias("place")
        )

    def _patients(self, allow_list: DataFrame | None = None) -> GroupSpec:
        return GroupSpec(
            PATIENT_ID,
            self.order.position,
            inside=self.order.sheet if self.per_sheet else None,
            only=None if allow_list is None else get_allowed_patients(allow_list),
        )


def get_classified_variants(sheets: DataFrame, rules: ClassRules) -> DataFrame:
    """Return the variant rows of all test types, with standardized classifications."""
    has_variant = any_non_null(VARIANT_COLUMNS)
    cleaned_df = clean_cells(sheets.where(has_variant), VARIANT_COLUMNS)
    # Filter again, since cleaning may have set all of a row's variant columns to null.
    return classify(cleaned_df, CLASSIFICATION, rules, CLASS_EVIDENCE_COLUMNS).where(
        has_variant
    )
