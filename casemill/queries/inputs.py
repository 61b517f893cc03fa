"""Job inputs, loaded by name from a directory of Parquet tables, and job output locations."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.columns import HeaderAliases
from casemill.operators.recode import ClassRules
from casemill.plans.cohort import Cohort
from casemill.plans.reports import read_listing
from casemill.plans.rules import Lookups, Rules
from casemill.plans.transfer import Transfer
from casemill.plans.workbook_jobs import is_kind
from casemill.sinks.snapshots import Snapshot
from casemill.sources.tables import (
    SCHEMAS,
    read_curated_table,
    read_table,
    read_table_stream,
)
from casemill.sources.workbooks import Workbooks, header_choices, parse_workbooks
from casemill.storage import new_temp_path

# Default UTC timestamp for trial runs, fixed to keep their results reproducible.
RUN_TIME = datetime(2026, 1, 15, 6, 30)


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored in ``folder`` as ``<name>.parquet`` files or directories."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return posixpath.join(self.folder, f"{table_name}.parquet")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def curated(self, name: str) -> DataFrame:
        return read_curated_table(self.spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return read_table_stream(self.spark, self.path(name), SCHEMAS[name])

    @cached_property
    def sheets(self) -> DataFrame:
        """The case rows, read with their source schema so that jobs can validate the columns."""
        return read_table(self.spark, self.path("case_rows"))

    @cached_property
    def allow_list(self) -> DataFrame:
        return read_table(self.spark, self.path("allow_list"))

    @cached_property
    def listing(self) -> DataFrame:
        return read_listing(self.spark, self.path("report_files"))

    @cached_property
    def rules(self) -> Rules:
        return Rules.read(
            self.spark, self.path("recode_rules"), self.path("variant_rules")
        )

    @cached_property
    def class_rules(self) -> ClassRules:
        return self.rules.classes("class_long")

    @cached_property
    def cohort(self) -> Cohort:
        lookups = Lookups.read(
            self.spark, self.path("sender_sites"), self.path("subpanel_names")
        )
        return Cohort(self.rules, lookups)

    @cached_property
    def transfer(self) -> Transfer:
        return Transfer(self.cohort)

    def headers(self, rule_set: str) -> HeaderAliases:
        return self._header_choices.get(rule_set, {})

    def workbooks(self, *kinds: str) -> Workbooks:
        """Parse the workbooks of the given kinds, or all workbooks if no kind is given."""
        files_df = self.table("workbooks")
        return parse_workbooks(files_df.where(is_kind(*kinds)) if kinds else files_df)

    @cached_property
    def _header_choices(self) -> dict[str, HeaderAliases]:
        return header_choices(self.table("header_rules"))


@dataclass(frozen=True)
class Run:
    """The UTC run timestamp (``time``) and output directory (``folder``) of a job.

    Defaults to a trial run, which writes each output to a new temporary directory.
    """

    time: datetime = RUN_TIME
    folder: str | None = None

    def place(self, spark: SparkSession, name: str) -> str:
        """Return the directory path for the named output."""
        return (
            posixpath.join(self.folder, name)
            if self.folder
            else new_temp_path(spark, name)
        )

    def snapshot(
        self, spark: SparkSession, prefix: str, output_format: str
    ) -> Snapshot:
        return Snapshot(
            self.place(spark, "snapshots"), prefix, output_format, self.time
        )
