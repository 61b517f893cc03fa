"""The report transfer: copy recent cohort patients' reports to a study folder and log it."""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
    xxhash64,
)

from casemill.functions.dates import DATE_FORMAT, utc_time
from casemill.functions.text import format_bool
from casemill.operators.groups import join_salted, with_group_aggregates
from casemill.operators.profile import total
from casemill.operators.summarize import concat_group_values
from casemill.plans.cohort import CASE_KEYS, INTAKE_CUTOFF, Cohort
from casemill.plans.reports import ReportShare
from casemill.register import PATIENT_ID
from casemill.sinks.snapshots import Snapshot, report_findings, write_snapshot
from casemill.sources.tables import SCHEMAS, create_empty_table, read_table
from casemill.storage import Location, materialize

PER_FILE_PREFIX = "transfer_log_per_file"
PER_PATIENT_PREFIX = "transfer_log"


@dataclass(frozen=True)
class TransferLogs:
    """Daily log settings. The ``per_patient`` log, whose cell size is unbounded, is optional."""

    folder: str
    run_date: date = field(default_factory=lambda: utc_time().date())
    overwrite: bool = False
    per_patient: bool = True

    def snapshot(self, prefix: str) -> Snapshot:
        start_of_day = datetime.combine(self.run_date, time())
        return Snapshot(
            self.folder, prefix, "csv", start_of_day, self.overwrite, DATE_FORMAT
        )


@dataclass(frozen=True)
class TransferResult:
    """The outcome of every copy with its size and digest, and the logs that were written."""

    copies: DataFrame
    per_file: DataFrame
    per_patient: DataFrame | None


@dataclass(frozen=True)
class Transfer:
    """Transfers the reports of ``cohort`` patients with an intake on or after ``cutoff``.

    The sharing flag in the sheets is ignored. Methods take the case ``sheets`` and a file
    ``listing`` of the share with ``path``, ``modified_at`` and ``size_bytes``.
    """

    cohort: Cohort
    share: ReportShare = ReportShare()
    cutoff: str = INTAKE_CUTOFF

    def manifest(self, sheets: DataFrame, listing: DataFrame) -> DataFrame:
        """List the reports to transfer, each with its patient's ``latest_eingang`` (a dry run)."""
        return self.reports_of(self.cohort.patients(sheets, self.cutoff), listing)

    def reports(self, listing: DataFrame) -> DataFrame:
        """Return the report catalog, projected to the manifest columns."""
        return self.share.catalog(listing).select(
            "path", PATIENT_ID, "size_bytes", "modified_at"
        )

    def reports_of(self, patients: DataFrame, listing: DataFrame) -> DataFrame:
        """Return the reports of ``patients``, which must have one row per patient."""
        return join_salted(
            self.reports(listing), patients, PATIENT_ID, spread_by="path"
        )

    def run(
        self,
        sheets: DataFrame,
        listing: DataFrame,
        destination: str,
        logs: TransferLogs,
    ) -> TransferResult:
        """Copy the reports in the manifest and write the daily logs as CSV.

        Failed copies are logged and trigger a warning. The per-file log is written first, so it is
        complete even if a patient has too many files for one cell of the per-patient log.
        """
        file_log = logs.snapshot(PER_FILE_PREFIX)
        patient_log = logs.snapshot(PER_PATIENT_PREFIX)
        file_log.check_free(sheets.sparkSession)
        manifest = self.manifest(sheets, listing).select("path", PATIENT_ID)
        copies = self.share.copy_wanted(manifest, listing, destination)
        per_file = build_per_file_log(copies, file_log.stamp)
        per_patient = None
        write_snapshot(per_file.orderBy(PATIENT_ID, "path"), file_log, null_text="NULL")
        report_findings(
            copies.where("NOT copied").select("path", "error_text"), "Failed copies"
        )
        if logs.per_patient:
            per_patient = materialize(
                build_per_patient_log(copies, patient_log.stamp), "transfer-log"
            )
            write_snapshot(
                per_patient.orderBy(PATIENT_ID), patient_log, null_text="NULL"
            )
        return TransferResult(copies, per_file, per_patient)

    def case_outcomes(self, sheets: DataFrame, copies: DataFrame) -> DataFrame:
        """Return each cohort case with its patient's ``is_recent`` flag and copy totals."""
        detail_columns = ["eingang", "standort", "sub_panel"]
        is_recent = {
            "is_recent": bool_or(col("eingang") >= self.cutoff).eqNullSafe(True)
        }
        copy_totals = copies.groupBy(PATIENT_ID).agg(
            count_if("copied").alias("reports_copied"),
            total("bytes_written").alias("bytes_copied"),
        )
        cases = self.cohort.cases(sheets, detail_columns)
        return (
            with_group_aggregates(
                cases, [PATIENT_ID], is_recent, CASE_KEYS[0], copy_totals, "left"
            )
            .select(
                *CASE_KEYS,
                *detail_columns,
                "is_recent",
                "reports_copied",
                "bytes_copied",
            )
            .fillna(0)
        )

    def resume(
        self,
        sheets: DataFrame,
        listing: DataFrame,
        destination: str,
        journal: Journal,
        earlier_attempts: DataFrame | None = None,
        run_time: datetime | None = None,
    ) -> DataFrame:
        """Copy only the manifest's reports that were never copied or have changed since.

        A report is skipped if ``journal`` or ``earlier_attempts`` has a success at or after its
        modification time. Returns each report with its number of ``earlier_attempts`` and a
        ``status``: ``skipped``, ``copied`` or ``failed``. Copy tasks append to ``journal``
        incrementally, so an interruption loses at most the last few attempts of each task.
        """
        attempts = journal.read()
        if earlier_attempts is not None:
            attempts = attempts.unionByName(earlier_attempts)
        history = attempts.groupBy("path").agg(
            count_distinct("attempt_id").alias("earlier_attempts"),
            F.max(when(col("succeeded"), col("attempted_at"))).alias("succeeded_at"),
        )
        is_up_to_date = (col("succeeded_at") >= col("modified_at")).eqNullSafe(True)
        manifest = materialize(
            self.manifest(sheets, listing)
            .join(history, "path", "left")
            .select(
                "path",
                PATIENT_ID,
                "modified_at",
                "earlier_attempts",
                is_up_to_date.alias("done"),
            )
            .fillna({"earlier_attempts": 0}),
            "due",
        )
        pending, run_path = journal.open_run(
            manifest.where("NOT done"), utc_time(run_time)
        )
        copies = self.share.copy_wanted(pending, listing, destination, run_path)

        output_columns = ["path", PATIENT_ID, "earlier_attempts"]
        status = when(col("copied"), "copied").otherwise("failed")
        skipped = manifest.where("done").select(
            *output_columns, lit("skipped").alias("status")
        )
        return skipped.unionByName(
            copies.select(*output_columns, status.alias("status"))
        )


def build_per_file_log(copies: DataFrame, run_date: str) -> DataFrame:
    """Build a log with one row per file: its target path, copy status and any error."""
    transferred = col("copied").alias("transfered")
    log_df = copies.select("path", PATIENT_ID, "target", transferred, "error_text")
    return log_df.withColumn("date_tranfered", lit(run_date))


def build_per_patient_log(copies: DataFrame, run_date: str) -> DataFrame:
    """Build a log with one row per patient: sorted paths and their copy statuses in that order."""
    formatted = copies.withColumns(
        {"value": col("path"), "transfered": format_bool(col("copied"))}
    )
    log_df = concat_group_values(formatted, [PATIENT_ID], ["value", "transfered"], "; ")
    return log_df.withColumn("date_tranfered", lit(run_date))


@dataclass(frozen=True)
class Journal:
    """A Parquet journal of copy attempts, with one subfolder of ``path`` per run."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all recorded attempts. Retried tasks may have written duplicates."""
        run_glob = posixpath.join(self.path, "run-*")
        schema = SCHEMAS["copy_attempts"]
        if not Location(self.spark, run_glob).has_matches():
            return create_empty_table(self.spark, schema)
        attempts = read_table(self.spark, run_glob, f"{schema}, copied boolean")
        return attempts.withColumn("succeeded", coalesce("succeeded", "copied")).drop(
            "copied"
        )

    def open_run(self, files: DataFrame, run_time: datetime) -> tuple[DataFrame, str]:
        """Return ``files`` with an attempt ID and timestamp, and the run's journal folder.

        The timestamp is never earlier than the file's modification time, even with clock skew.
        """
        run_id = f"run-{uuid.uuid4().hex}"
        started_at = lit(run_time.isoformat()).cast("timestamp_ntz")
        attempt_columns = {
            "attempt_id": xxhash64(lit(run_id), "path"),
            "attempted_at": greatest(started_at, "modified_at"),
        }
        return files.withColumns(attempt_columns), posixpath.join(self.path, run_id)
