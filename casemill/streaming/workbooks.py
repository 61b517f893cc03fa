"""Streaming ingestion of the case workbooks that sites submit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casemill.operators.columns import HeaderAliases
from casemill.plans.workbook_jobs import CaseWorkbookStore, is_kind
from casemill.sources.workbooks import parse_workbooks
from casemill.streaming.runner import start_stream


class WorkbookIngestion:
    """Loads each incoming case workbook into ``store``, or quarantines it there.

    Loading overwrites a path's rows, so replaying a batch after a restart creates no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, choices: HeaderAliases):
        self.folder = folder
        self.store = CaseWorkbookStore(spark, folder, choices)

    def start(self, files_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.store.load(parse_workbooks(batch_df))

        return start_stream(
            files_df.where(is_kind("cases")), self.folder, process_batch, interval
        )
