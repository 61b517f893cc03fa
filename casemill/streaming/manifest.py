"""A transfer manifest updated incrementally from streams of sheet rows and report files."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from casemill.errors import ConfigError
from casemill.operators.fill import forward_fill
from casemill.operators.groups import join_salted
from casemill.plans.cohort import SELECTION_COLUMNS
from casemill.plans.transfer import Transfer
from casemill.register import PATIENT_ID
from casemill.sinks.stored import NO_VERSION, StoredTable
from casemill.storage import materialize_measured
from casemill.streaming.filled_sheets import ForwardFilledSheets, is_original_value
from casemill.streaming.runner import start_stream

_REPORT_SCHEMA = f"path string, {PATIENT_ID} string, size_bytes bigint"


class IncrementalManifest:
    """Maintains the reports due for transfer given all input so far, stored in ``folder``.

    A file may arrive long before or after the rows that qualify its patient as recent, and a late
    row may remove a patient from the cohort. Each batch therefore re-evaluates the patients whose
    rows or files changed. A recent patient is stored with the row of their latest intake. Their
    other rows are read only if that row changes, and their other files only if that intake does.
    """

    def __init__(self, spark: SparkSession, folder: str, transfer: Transfer):
        if transfer.cohort.fill_within_case:
            raise ConfigError(
                "A maintained manifest supports only the plain fill from above"
            )
        self.folder, self.transfer = folder, transfer
        self._sheets = ForwardFilledSheets(
            spark,
            folder,
            SELECTION_COLUMNS,
            lambda df, order: forward_fill(df, SELECTION_COLUMNS, order),
            {column: is_original_value(column) for column in SELECTION_COLUMNS},
            order=transfer.cohort.order,
        )

        def open_table(name: str, schema: str, *extra_keys: str) -> StoredTable:
            path = posixpath.join(folder, name)
            return StoredTable(
                spark, path, schema, [PATIENT_ID, *extra_keys], sorted_by=PATIENT_ID
            )

        self._position = transfer.cohort.order.position
        patient_schema = (
            f"{PATIENT_ID} string, latest_eingang string, {self._position} bigint"
        )
        self._patients = open_table("recent_patients", patient_schema)
        self._reports = open_table("reports", _REPORT_SCHEMA, "path")
        self._manifest = open_table(
            "manifest", f"{_REPORT_SCHEMA}, latest_eingang string", "path"
        )

    def start(
        self, sheet_rows_df: DataFrame, files_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Union both streams into one query, so that their batches are applied sequentially."""
        rows_df = sheet_rows_df.select(*self._sheets.place, *SELECTION_COLUMNS)
        combined_df = rows_df.unionByName(
            self.transfer.reports(files_df), allowMissingColumns=True
        )
        return start_stream(combined_df, self.folder, self._apply, interval)

    def read(self) -> DataFrame:
        return self._manifest.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, versioning tables by batch ID so a replay skips completed steps."""
        batch_df = materialize_measured(batch_df, "batch")
        self._sheets.add(batch_df.where(isnull("path")), batch_id)
        self._reports.upsert(batch_df.where(isnotnull("path")), batch_id)

        if (applied_version := self._manifest.version) == NO_VERSION:
            intakes_df = self._intakes(self._sheets.by_patient.read())
            self._patients.replace(self._latest(intakes_df), batch_id)
            manifest_df = join_salted(
                self._reports.read(), self._patients.read(), PATIENT_ID, "path"
            )
            self._manifest.replace(manifest_df, batch_id)
            return
        new_files_df = self._reports.changes(applied_version)
        patients_df = materialize_measured(
            self._decided_again(new_files_df, applied_version), "patients"
        )
        recent_df = patients_df.where(isnotnull("latest_eingang"))
        self._patients.upsert(recent_df, batch_id, outdated=patients_df)

        intake_changed_df = patients_df.where(
            ~equal_null("latest_eingang", "earlier_eingang")
        )
        affected_files_df = materialize_measured(
            self._reports.look_up(intake_changed_df), "files"
        )
        files_df = affected_files_df.unionByName(
            new_files_df.join(intake_changed_df, PATIENT_ID, "left_anti")
        )
        self._manifest.upsert(
            join_salted(files_df, recent_df, PATIENT_ID, "path"),
            batch_id,
            affected_files_df,
        )

    def _decided_again(
        self, new_files_df: DataFrame, applied_version: int
    ) -> DataFrame:
        """Return the changed patients who are or were recent, with their ``earlier_eingang``."""
        rows_table = self._sheets.by_patient
        join_keys = [PATIENT_ID, self._position]
        changes_df = rows_table.changes(applied_version)
        changed_ids_df = changes_df.select(PATIENT_ID).union(
            new_files_df.select(PATIENT_ID)
        )
        previous_df = materialize_measured(
            self._patients.look_up(changed_ids_df, applied_version), "recent"
        )
        history_df = rows_table.look_up(
            previous_df.join(changes_df, join_keys, "left_semi")
        )
        intakes_df = self._intakes(
            history_df.union(rows_table.current_changes(applied_version))
        )
        intakes_df = intakes_df.unionByName(
            previous_df.join(changes_df, join_keys, "left_anti")
        )
        earlier_df = previous_df.select(
            PATIENT_ID, col("latest_eingang").alias("earlier_eingang")
        )
        combined_df = intakes_df.unionByName(earlier_df, allowMissingColumns=True)
        return self._latest(
            combined_df, F.max("earlier_eingang").alias("earlier_eingang")
        )

    def _intakes(self, df: DataFrame) -> DataFrame:
        """Return the patient ID, intake and position of rows that qualify a patient as recent."""
        recent_df = df.where(col("eingang") >= self.transfer.cutoff)
        intake = col("eingang").alias("latest_eingang")
        return self.transfer.cohort.qualifying_rows(recent_df).select(
            PATIENT_ID, intake, self._position
        )

    def _latest(self, intakes_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        latest = F.max(struct("latest_eingang", self._position)).alias("latest")
        return (
            intakes_df.groupBy(PATIENT_ID)
            .agg(latest, *extra_aggs)
            .select("*", "latest.*")
            .drop("latest")
        )
