"""Streaming jobs. Each processes all available input and then reads back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.queries.inputs import Inputs, Run
from casemill.queries.reports import MANIFEST_COLUMNS
from casemill.streaming.long_table import IncrementalLongTable
from casemill.streaming.manifest import IncrementalManifest
from casemill.streaming.reports import ContinuousTransfer, CopyStatus, DailyReportCounts
from casemill.streaming.workbooks import WorkbookIngestion


def stream_long_table(spark: SparkSession, folder: str, run: Run = Run()) -> DataFrame:
    """Maintain the allow-listed long table from a stream of possibly out-of-order sheet rows."""
    inputs = Inputs(spark, folder)
    state_dir = run.place(spark, "streamed-long-table")
    table = IncrementalLongTable(
        spark, state_dir, inputs.class_rules, inputs.allow_list
    )
    table.start(inputs.stream("case_rows")).awaitTermination()
    return table.read()


def stream_workbook_intake(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Ingest a stream of case workbooks and return each one's load result or rejection reason."""
    inputs = Inputs(spark, folder)
    ingestion = WorkbookIngestion(
        spark, run.place(spark, "intake"), inputs.headers("long")
    )
    ingestion.start(inputs.stream("workbooks")).awaitTermination()
    return ingestion.store.receipts.read().drop("error")


def stream_report_transfer(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Copy recent patients' reports from a file stream and return per-patient totals."""
    inputs = Inputs(spark, folder)
    study_dir = run.place(spark, "study")
    transfer = ContinuousTransfer(
        spark, run.place(spark, "transfer"), inputs.transfer, study_dir
    )
    transfer.start(inputs.sheets, inputs.stream("report_files")).awaitTermination()
    return transfer.table.read()


def stream_transfer_manifest(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Maintain the transfer manifest from streams of sheet rows and report files."""
    inputs = Inputs(spark, folder)
    manifest = IncrementalManifest(spark, run.place(spark, "manifest"), inputs.transfer)
    manifest.start(
        inputs.stream("case_rows"), inputs.stream("report_files")
    ).awaitTermination()
    return manifest.read().select(*MANIFEST_COLUMNS)


def stream_report_arrivals(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Count the files and valid reports arriving on the share per day, from a file stream."""
    daily_counts = DailyReportCounts(spark, run.place(spark, "arrivals"))
    daily_counts.start(Inputs(spark, folder).stream("report_files")).awaitTermination()
    return daily_counts.table.read()


def stream_copy_status(spark: SparkSession, folder: str, run: Run = Run()) -> DataFrame:
    """Return the latest copy status of each file from a stream of journal entries."""
    status = CopyStatus(spark, run.place(spark, "copy-status"))
    status.start(Inputs(spark, folder).stream("copy_attempts")).awaitTermination()
    return status.table.read()
