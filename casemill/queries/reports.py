"""Jobs that catalog the report file share and transfer reports to a study folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.plans import report_audits
from casemill.plans.reports import ReportShare
from casemill.plans.transfer import Journal, Transfer, TransferLogs, TransferResult
from casemill.queries.inputs import Inputs, Run
from casemill.register import PATIENT_ID

MANIFEST_COLUMNS = ("path", PATIENT_ID, "latest_eingang", "size_bytes")


def report_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid PDF reports on the share, with the patient ID parsed from the folder name."""
    catalog_df = ReportShare().catalog(Inputs(spark, folder).listing)
    return catalog_df.select(
        col("path").alias("value"),
        "subfolder_and_file",
        "subfolder",
        "file",
        PATIENT_ID,
    )


def mirror_report_files(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Copy every cataloged report to a new directory and return the result of each copy."""
    share = ReportShare()
    return share.copy(
        share.sources(Inputs(spark, folder).listing), run.place(spark, "mirror")
    )


def transfer_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports that the transfer would copy (dry run)."""
    inputs = Inputs(spark, folder)
    return inputs.transfer.manifest(inputs.sheets, inputs.listing).select(
        *MANIFEST_COLUMNS
    )


def report_transfer(spark: SparkSession, folder: str, run: Run = Run()) -> DataFrame:
    """Run the second main job: copy recent cohort patients' reports, then write and return the log."""
    inputs = Inputs(spark, folder)
    return run_transfer(inputs.transfer, inputs.sheets, inputs.listing, run).per_patient


def transfer_log_per_file(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Run the transfer with only the per-file log, which scales to any file count per patient."""
    inputs = Inputs(spark, folder)
    result = run_transfer(
        inputs.transfer, inputs.sheets, inputs.listing, run, per_patient=False
    )
    return result.per_file


def verify_study_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the study folder with the manifest, flagging missing, changed and extra files."""
    inputs = Inputs(spark, folder)
    return report_audits.verify_study_folder(
        inputs.transfer, inputs.sheets, inputs.listing, inputs.table("study_files")
    )


def report_transfer_resume(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Resume the transfer, skipping reports that the journal records as already copied."""
    inputs = Inputs(spark, folder)
    return inputs.transfer.resume(
        inputs.sheets,
        inputs.listing,
        run.place(spark, "study"),
        Journal(spark, run.place(spark, "journal")),
        earlier_attempts=inputs.table("copy_attempts"),
        run_time=run.time,
    )


def run_transfer(
    transfer: Transfer,
    sheets_df: DataFrame,
    listing_df: DataFrame,
    run: Run,
    per_patient: bool = True,
) -> TransferResult:
    """Run a transfer, writing to the run's ``study`` and ``logs`` directories."""
    spark = sheets_df.sparkSession
    logs = TransferLogs(
        run.place(spark, "logs"), run.time.date(), per_patient=per_patient
    )
    return transfer.run(sheets_df, listing_df, run.place(spark, "study"), logs)
