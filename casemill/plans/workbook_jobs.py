"""Jobs that run directly on the workbooks submitted by sites.

They take unpacked ``Workbooks`` whose ``kind`` metadata is ``cases``, ``allow``, ``senders`` or
``subpanels``. Invalid workbooks are reported and never fail a run.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from casemill.operators.columns import HeaderAliases
from casemill.operators.joins import semi_join
from casemill.plans.cohort import INTAKE_CUTOFF, Cohort
from casemill.plans.reports import ReportShare
from casemill.plans.rules import Rules
from casemill.plans.sheets import WORKBOOK_ORDER
from casemill.plans.transfer import Transfer, TransferLogs
from casemill.plans.workbook_inputs import (
    accept_case_workbooks,
    complete_workbooks,
    latest_lookups,
    read_cohort_sheets,
    read_lookup_workbooks,
    rejection,
)
from casemill.register import COHORT_COLUMNS, LONG_TABLE_COLUMNS, PATIENT_ID
from casemill.sinks.stored import StoredTable
from casemill.sources.workbooks import Workbooks
from casemill.storage import materialize


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


class CaseWorkbookStore:
    """Stores case workbooks of any layout in one table with the long table's column names.

    ``rows`` holds the sheet rows. ``receipts`` is the load log, with each workbook's ``status``
    (``loaded`` or a quarantine reason), ``error``, ``rows_loaded`` and distinct ``patient_numbers``.
    """

    def __init__(self, spark: SparkSession, folder: str, choices: HeaderAliases):
        self.choices = choices
        columns_ddl = ", ".join(f"{column} string" for column in LONG_TABLE_COLUMNS)
        self.rows = StoredTable(
            spark,
            posixpath.join(folder, "rows"),
            f"path string, row_no bigint, {columns_ddl}",
            keys=["path", "row_no"],
        )
        self.receipts = StoredTable(
            spark,
            posixpath.join(folder, "receipts"),
            "path string, status string, error string, rows_loaded bigint, patient_numbers bigint",
            keys=["path"],
        )

    def load(self, workbooks: Workbooks) -> None:
        """Load the workbooks' rows, replacing any existing rows for the same paths."""
        accepted = accept_case_workbooks(workbooks, self.choices)
        rows = accepted.rows({c: self.choices.get(c, []) for c in LONG_TABLE_COLUMNS})
        metadata = workbooks.facts()
        self.rows.merge(semi_join(self.rows.read(), metadata.select("path")), rows)

        status = coalesce(rejection(self.choices.get(PATIENT_ID, [])), lit("loaded"))
        counts = rows.groupBy("path").agg(
            count("*").alias("rows_loaded"),
            count_distinct(PATIENT_ID).alias("patient_numbers"),
        )
        load_log = metadata.select("path", status.alias("status"), "error")
        self.receipts.upsert(load_log.join(counts, "path", "left").fillna(0))

    def quarantined(self) -> DataFrame:
        """Return the workbooks that failed to load, with the reasons."""
        load_log = self.receipts.read()
        return load_log.where(col("status") != "loaded").select(
            "path", "status", "error"
        )


def build_cohort_from_workbooks(
    workbooks: Workbooks, choices: HeaderAliases, rules: Rules
) -> tuple[Cohort, DataFrame]:
    """Return a cohort using the latest lookups, and the sheets of all complete case workbooks.

    Each workbook is one sheet. Those that are unreadable or lack a required header are reported.
    """
    lookups = latest_lookups(
        workbooks.where(is_kind("senders")), workbooks.where(is_kind("subpanels"))
    )
    complete = complete_workbooks(
        workbooks.where(is_kind("cases")), choices, "case workbooks"
    )
    sheets = complete.rows(
        {column: choices.get(column, []) for column in COHORT_COLUMNS}
    )
    return Cohort(rules, lookups, order=WORKBOOK_ORDER), sheets


@dataclass(frozen=True)
class TransferInputPaths:
    """Input paths for a transfer: XLSX ``cases``, the report ``share`` and two XLSX lookups."""

    cases: str
    share: str
    senders: str | None = None
    subpanels: str | None = None


def run_transfer_from_files(
    paths: TransferInputPaths,
    choices: HeaderAliases,
    rules: Rules,
    destination: str,
    logs: TransferLogs,
    cutoff: str = INTAKE_CUTOFF,
) -> DataFrame:
    """Run the transfer from files on disk and return the outcome for each cohort case.

    Missing case sheets fail the job. A missing lookup or share only triggers a warning.
    """
    spark = rules.recode_rules.sparkSession
    sheets = materialize(read_cohort_sheets(spark, paths.cases, choices), "sheets")
    cohort = Cohort(rules, read_lookup_workbooks(spark, paths.senders, paths.subpanels))
    share = ReportShare(root=paths.share, location=paths.share)
    transfer = Transfer(cohort, share, cutoff)
    result = transfer.run(sheets, share.scan(spark), destination, logs)
    return transfer.case_outcomes(sheets, result.copies)
