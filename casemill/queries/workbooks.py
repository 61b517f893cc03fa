"""Jobs that process XLSX workbooks submitted by other sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.plans import workbook_inputs
from casemill.plans.long_table import LongTable
from casemill.plans.site_variants import store_merged_variants
from casemill.plans.transfer import Transfer
from casemill.plans.workbook_jobs import (
    CaseWorkbookStore,
    build_cohort_from_workbooks,
    is_kind,
)
from casemill.plans.workbook_runs import WorkbookRuns
from casemill.queries.inputs import Inputs, Run
from casemill.queries.reports import run_transfer
from casemill.register import PATIENT_ID, REPORT_DATE
from casemill.sinks.snapshots import report_findings


def scan_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell of every readable workbook as a string, with its file, position and header."""
    workbooks = Inputs(spark, folder).workbooks()
    report_findings(workbooks.unreadable(), "Unreadable workbooks")
    return workbooks.cells()


def resolve_workbook_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each long-table column to its source header, if any, in every case workbook."""
    inputs = Inputs(spark, folder)
    return workbook_inputs.header_resolutions(
        inputs.workbooks("cases"), inputs.headers("long")
    )


def validate_case_workbooks(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Validate each case workbook's headers and write a quarantine list of rejected workbooks."""
    inputs = Inputs(spark, folder)
    case_workbooks = inputs.workbooks("cases")
    long_aliases = inputs.headers("long")
    rejected_df = workbook_inputs.rejected(
        case_workbooks, long_aliases.get(PATIENT_ID, [])
    )
    quarantine = run.snapshot(spark, "quarantine", "csv")
    report_findings(rejected_df, "Quarantined case workbooks", quarantine.path)
    return workbook_inputs.validate(
        case_workbooks, long_aliases, inputs.headers("cohort")
    )


def load_case_workbooks(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Load the case workbooks into one stored table with standard column names and return it."""
    inputs = Inputs(spark, folder)
    store = CaseWorkbookStore(
        spark, run.place(spark, "case-workbooks"), inputs.headers("long")
    )
    store.load(inputs.workbooks("cases"))
    return store.rows.read()


def scan_sender_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries from every version of the sender lookup, with typed columns."""
    return workbook_inputs.sender_entries(Inputs(spark, folder).workbooks("senders"))


def allow_keys_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient IDs approved for export in the allow-list workbooks."""
    inputs = Inputs(spark, folder)
    patient_id_aliases = inputs.headers("allow").get(PATIENT_ID, [])
    return workbook_inputs.allow_keys(inputs.workbooks("allow"), patient_id_aliases)


def long_table_from_workbooks(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Build a separate long table for each case workbook and write each to its own XLSX file."""
    runs, allow_list_df = _load_runs_and_allow_list(Inputs(spark, folder))
    return runs.export(allow_list_df, run.snapshot(spark, "long_table", "xlsx"))


def workbook_run_report(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Report stage counts, fill counts, coverage, column profile and rows per patient by workbook."""
    runs, allow_list_df = _load_runs_and_allow_list(Inputs(spark, folder))
    return runs.write_report(allow_list_df, run.snapshot(spark, "run_report", "csv"))


def merge_site_variants(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Merge the register and all case workbooks into one stored record per patient and variant."""
    inputs = Inputs(spark, folder)
    config = LongTable(patient_fields=(REPORT_DATE,))
    rules = inputs.class_rules
    site_runs = WorkbookRuns.of(
        inputs.workbooks("cases"), inputs.headers("long"), rules, config
    )
    register_df = config.build(inputs.sheets, rules)
    return store_merged_variants(
        register_df, site_runs.long_tables(), run.place(spark, "variants")
    )


def report_transfer_from_workbooks(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Run the report transfer with sheets and lookups read from workbooks, and return the log."""
    inputs = Inputs(spark, folder)
    workbooks = inputs.workbooks("cases", "senders", "subpanels")
    cohort, sheets_df = build_cohort_from_workbooks(
        workbooks, inputs.headers("cohort"), inputs.rules
    )
    return run_transfer(Transfer(cohort), sheets_df, inputs.listing, run).per_patient


def _load_runs_and_allow_list(inputs: Inputs) -> tuple[WorkbookRuns, DataFrame]:
    workbooks = inputs.workbooks("cases", "allow")
    case_workbooks = workbooks.where(is_kind("cases"))
    allow_workbooks = workbooks.where(is_kind("allow"))
    allow_list_df = workbook_inputs.allow_entries(
        allow_workbooks, inputs.headers("allow").get(PATIENT_ID, [])
    )
    return (
        WorkbookRuns.of(case_workbooks, inputs.headers("long"), inputs.class_rules),
        allow_list_df,
    )
