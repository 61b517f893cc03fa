"""Stages, alternative summaries and export of the cohort of completed in-house exome cases."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from casemill.plans.cohort import Cohort, fill_cohort_columns
from casemill.plans.rules import Lookups
from casemill.queries.inputs import Inputs, Run
from casemill.register import CLASSIFICATION, PATIENT_ID, ROW_ID, TEST_TYPE
from casemill.storage import new_temp_path

RECODED_COLUMNS = (
    "geschlecht",
    PATIENT_ID,
    "eingang",
    TEST_TYPE,
    "sub_panel",
    "einsender",
    "befunder",
    "datatransfer",
    "gen",
    CLASSIFICATION,
    "outcome",
)


def fill_down_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill all cohort columns, where a blank cell means "same as above"."""
    return fill_cohort_columns(Inputs(spark, folder).sheets)


def recode_case_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each filled row's sender, reporter, sharing flag, gene, class and outcome."""
    inputs = Inputs(spark, folder)
    cohort = Cohort(inputs.rules)
    return cohort.recode(cohort.fill(inputs.sheets)).select(ROW_ID, *RECODED_COLUMNS)


def attach_curated_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Join the sender's site and the curated sub-panel name onto each recoded row."""
    inputs = Inputs(spark, folder)
    cohort = inputs.cohort
    return cohort.attach_lookups(cohort.recode(cohort.fill(inputs.sheets))).select(
        ROW_ID, "site_entry_id", "panel_entry_id", *RECODED_COLUMNS, "standort"
    )


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per completed in-house exome case."""
    inputs = Inputs(spark, folder)
    return inputs.cohort.summary(inputs.sheets)


def cohort_summary_within_case(spark: SparkSession, folder: str) -> DataFrame:
    """Build the summary, forward-filling within each patient so no values leak between cases."""
    inputs = Inputs(spark, folder)
    return replace(inputs.cohort, fill_within_case=True).summary(inputs.sheets)


def cohort_summary_missing_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Build the summary with both lookup tables missing, which emits a warning for each."""
    inputs = Inputs(spark, folder)
    missing_paths = new_temp_path(spark, "sender-sites"), new_temp_path(
        spark, "subpanel-names"
    )
    return Cohort(inputs.rules, Lookups.read(spark, *missing_paths)).summary(
        inputs.sheets
    )


def cohort_sorted_export(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Rank the summary by sex and patient, write it to CSV files in that order and return it."""
    inputs = Inputs(spark, folder)
    return inputs.cohort.export_sorted(
        inputs.sheets, run.snapshot(spark, "cohort", "csv")
    )
