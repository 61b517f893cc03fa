"""Migrate the manually maintained sheets into normalised case and finding tables.

In a sheet, a case is implicit: a maximal run of consecutive rows with the same patient ID and
test type after forward filling. The migration turns it into one row, keyed by its first ``row_id``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, shiftright

from casemill.functions.dates import parse_date
from casemill.operators.columns import require_columns
from casemill.operators.expand import explode_aligned
from casemill.operators.fill import SheetOrder, forward_fill, with_run_starts
from casemill.operators.groups import (
    SALT_LOCALITY_BITS,
    any_non_null,
    with_group_aggregates,
)
from casemill.operators.ranking import number_rows
from casemill.operators.recode import ClassRules, classify
from casemill.plans.rules import CLASS_EVIDENCE_COLUMNS
from casemill.plans.sheets import REGISTER_ORDER, clean_cells
from casemill.register import (
    CLASSIFICATION,
    PATIENT_ID,
    ROW_ID,
    REPORT_DATE,
    SHEET_ID,
    TEST_TYPE,
    VARIANT_COLUMNS,
)
from casemill.sinks.stored import StoredTable
from casemill.sources.tables import SCHEMAS
from casemill.storage import materialize

_CASE_FIELDS = (
    f"case_id bigint, {SHEET_ID} bigint, {PATIENT_ID} string, {TEST_TYPE} string, case_no bigint, "
    f"eingang date, {REPORT_DATE} date, row_count bigint, findings bigint"
)


class CaseTables:
    """Three stored tables in ``folder``, linked by ``case_id``.

    ``cases`` holds the cases with a patient ID, and ``findings`` their distinct variants with
    standardised classes. ``quarantine`` holds the raw sheet rows of all other cases.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def define_table(name: str, schema: str) -> StoredTable:
            return StoredTable(spark, posixpath.join(folder, name), schema, ["case_id"])

        variant_fields = ", ".join(f"{column} string" for column in VARIANT_COLUMNS)
        self.cases = define_table("cases", _CASE_FIELDS)
        self.findings = define_table("findings", f"case_id bigint, {variant_fields}")
        self.quarantine = define_table(
            "quarantine", f"case_id bigint, {SCHEMAS['case_rows']}"
        )

    def migrate(
        self,
        sheets_df: DataFrame,
        rules: ClassRules,
        order: SheetOrder = REGISTER_ORDER,
    ) -> DataFrame:
        """Overwrite the three tables and return all cases; quarantined ones have no ``case_no``.

        Each table is replaced atomically, so an interrupted run can be recovered by rerunning it.
        """
        case_rows_df = materialize(_assign_case_ids(sheets_df, order), "case-rows")
        classified_df = classify(
            case_rows_df.where(any_non_null(VARIANT_COLUMNS)),
            CLASSIFICATION,
            rules,
            CLASS_EVIDENCE_COLUMNS,
        )
        findings_df = explode_aligned(classified_df, VARIANT_COLUMNS)
        findings_df = findings_df.select(
            "case_id", PATIENT_ID, *VARIANT_COLUMNS
        ).distinct()
        findings_df = materialize(findings_df, "findings")

        cases_df = case_rows_df.groupBy("case_id", SHEET_ID, PATIENT_ID, TEST_TYPE).agg(
            F.min(parse_date(col("eingang"))).alias("eingang"),
            F.max(col(REPORT_DATE).cast("date")).alias(REPORT_DATE),
            count("*").alias("row_count"),
        )
        finding_counts_df = findings_df.groupBy("case_id").agg(
            count("*").alias("findings")
        )
        cases_df = materialize(
            cases_df.join(finding_counts_df, "case_id", "left").fillna(0, "findings"),
            "cases",
        )

        has_patient_id = (col(PATIENT_ID) != "").eqNullSafe(True)
        quarantined_ids_df = case_rows_df.where(~has_patient_id).select(
            ROW_ID, "case_id"
        )
        self.quarantine.replace(
            sheets_df.drop("case_id").join(quarantined_ids_df, ROW_ID)
        )
        self.findings.replace(findings_df.where(has_patient_id))
        self.cases.replace(_assign_case_numbers(cases_df.where(has_patient_id)))
        return self.cases.read().unionByName(
            cases_df.where(~has_patient_id), allowMissingColumns=True
        )


def _assign_case_ids(sheets_df: DataFrame, order: SheetOrder) -> DataFrame:
    fill_columns = [PATIENT_ID, TEST_TYPE, "eingang"]
    columns = [*fill_columns, REPORT_DATE, *VARIANT_COLUMNS]
    require_columns(sheets_df, [SHEET_ID, ROW_ID, *columns], "the case sheets")
    order = order.fitted(sheets_df)
    cleaned_df = clean_cells(sheets_df.select(SHEET_ID, ROW_ID, *columns), columns)
    filled_df = forward_fill(cleaned_df, fill_columns, order)
    # Materialize when sheets are split into blocks, because each step then reads its input twice.
    filled_df = materialize(filled_df, "filled") if order.block_bits else filled_df
    return with_run_starts(filled_df, [PATIENT_ID, TEST_TYPE], order, "case_id")


def _assign_case_numbers(cases_df: DataFrame) -> DataFrame:
    """Number each patient's cases by intake date, without sorting a skewed key in one task."""
    ranked_df = number_rows(
        cases_df, [PATIENT_ID, asc_nulls_last("eingang"), "case_id"], "rank"
    )
    salt = shiftright("rank", SALT_LOCALITY_BITS)
    ranked_df = with_group_aggregates(
        ranked_df, [PATIENT_ID], {"first_rank": F.min("rank")}, salt
    )
    return ranked_df.withColumn("case_no", col("rank") - col("first_rank") + 1)
