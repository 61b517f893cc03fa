"""Streaming jobs over the report share and its copy journal. Each maintains a stored ``table``."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from casemill.operators.profile import total
from casemill.plans.reports import ReportShare
from casemill.plans.transfer import Transfer
from casemill.register import PATIENT_ID
from casemill.sinks.stored import StoredTable
from casemill.storage import materialize
from casemill.streaming.runner import start_stream


class DailyReportCounts:
    """Counts files and valid reports by modification date, even when they arrive late."""

    SCHEMA = (
        "arrival_day date, file_count bigint, reports bigint, unreadable_reports bigint, "
        "report_bytes bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, share: ReportShare = ReportShare()
    ):
        self.folder, self.share = folder, share
        path = posixpath.join(folder, "days")
        self.table = StoredTable(spark, path, self.SCHEMA, ["arrival_day"])

    def start(self, files_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        is_report = col("is_report")
        daily_df = (
            files_df.withColumn("is_report", self.share.is_report())
            .groupBy(col("modified_at").cast("date").alias("arrival_day"))
            .agg(
                count("*").alias("file_count"),
                count_if(is_report).alias("reports"),
                count_if(is_report & isnull("file_content")).alias(
                    "unreadable_reports"
                ),
                total(when(is_report, col("size_bytes"))).alias("report_bytes"),
            )
        )
        return start_stream(
            daily_df, self.folder, lambda df, _: self.table.upsert(df), interval
        )


class CopyStatus:
    """Tracks each file's latest copy status from a journal with late and duplicate entries."""

    SCHEMA = (
        "path string, attempts bigint, failures bigint, last_attempt_at timestamp_ntz, "
        "status string, last_error string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = StoredTable(
            spark, posixpath.join(folder, "status"), self.SCHEMA, ["path"]
        )

    def start(
        self, attempts_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        latest = F.max(struct("attempted_at", "attempt_id", "succeeded", "error_text"))
        succeeded = latest["succeeded"]
        status = (
            when(succeeded, "copied")
            .when(~succeeded, "failed")
            .otherwise("interrupted")
        )
        status_df = (
            _drop_local_duplicates(attempts_df, "attempt_id")
            .dropDuplicates(["attempt_id"])
            .groupBy("path")
            .agg(
                count("*").alias("attempts"),
                count_if(~col("succeeded")).alias("failures"),
                latest["attempted_at"].alias("last_attempt_at"),
                status.alias("status"),
                latest["error_text"].alias("last_error"),
            )
        )
        return start_stream(
            status_df, self.folder, lambda df, _: self.table.upsert(df), interval
        )


class ContinuousTransfer:
    """Copies recent patients' reports as they arrive and maintains running totals per patient."""

    SCHEMA = (
        f"{PATIENT_ID} string, files_copied bigint, files_failed bigint, bytes_copied bigint, "
        "latest_report_at timestamp_ntz"
    )

    def __init__(
        self, spark: SparkSession, folder: str, transfer: Transfer, destination: str
    ):
        self.folder = folder
        self.transfer = transfer
        self.destination = destination
        self.table = StoredTable(
            spark, posixpath.join(folder, "tally"), self.SCHEMA, [PATIENT_ID]
        )

    def start(
        self, sheets_df: DataFrame, files_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Select the patients once from the static ``sheets_df``, then stream ``files_df``."""
        recent_df = self.transfer.cohort.patients(
            sheets_df, self.transfer.cutoff
        ).select(PATIENT_ID)
        recent_df, share = (
            materialize(recent_df, "recent-patients"),
            self.transfer.share,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.version < batch_id:
                reports_df = self.transfer.reports_of(recent_df, batch_df)
                self._add_to_tally(
                    share.copy_wanted(reports_df, batch_df, self.destination), batch_id
                )

        return start_stream(files_df, self.folder, process_batch, interval)

    def _add_to_tally(self, copies_df: DataFrame, batch_id: int) -> None:
        """Update the running totals, versioned by batch ID so that no batch is counted twice."""
        delta_df = copies_df.select(
            PATIENT_ID,
            col("copied").cast("long").alias("files_copied"),
            (~col("copied")).cast("long").alias("files_failed"),
            col("bytes_written").alias("bytes_copied"),
            col("modified_at").alias("latest_report_at"),
        )
        totals_df = self.table.read().join(
            copies_df.select(PATIENT_ID).distinct(), PATIENT_ID, "left_semi"
        )
        sums = [
            total(c).alias(c) for c in ("files_copied", "files_failed", "bytes_copied")
        ]
        latest = F.max("latest_report_at").alias("latest_report_at")
        self.table.upsert(
            totals_df.unionByName(delta_df).groupBy(PATIENT_ID).agg(*sums, latest),
            batch_id,
        )


def _drop_local_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a non-null ``key`` within each Arrow batch, without a shuffle or state.

    This limits skew: streaming ``dropDuplicates`` shuffles every duplicate of a key to the same
    task, no matter how many there are.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)
