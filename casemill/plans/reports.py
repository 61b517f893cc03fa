"""Identify valid PDF reports on the file share and map them to patients."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from casemill.functions.paths import (
    YEAR_FOLDER_PATTERN,
    strip_root,
    extract_folder_year,
    is_in_year_folder,
    key_from_folder,
    relative_path,
    split_once,
)
from casemill.operators.joins import bloom_prefilter
from casemill.register import PATIENT_ID
from casemill.sinks.files import copy_files
from casemill.sources.folders import list_files
from casemill.sources.tables import (
    SCHEMAS,
    create_empty_table,
    load_optional_source,
    read_table,
)
from casemill.storage import materialize
from casemill.tasks import ensure_parallelism

log = logging.getLogger(__name__)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read the share's file listing; warn and return no rows if it is missing or empty."""
    schema = SCHEMAS["report_files"]
    listing = load_optional_source(
        lambda: read_table(spark, path, schema), "no reports will be found"
    )
    if listing is None:
        return create_empty_table(spark, schema)
    if listing.isEmpty():
        log.warning("The listing at %s is empty; no reports will be found", path)
    return listing


@dataclass(frozen=True)
class ReportShare:
    """The layout of a file share with paths like ``<root>/<year>/<patient ID>_<name>/<file>``.

    Methods operate on a listing: a table with one row per file and a unique ``path``.

    Attributes:
        root: path prefix used in the listing.
        location: where executors access that root. If ``None``, files are read from the
            listing's ``file_content`` column instead of a file system.
        suffix: file extension of a report.
        report_pattern: regex that a report's path must match below the patient folder.
        routing_slip_word: substring below the patient folder that identifies a routing slip.
        misfiled_word: substring anywhere below the year folder that identifies a misfiled report.
    """

    root: str = "/befunde"
    location: str | None = None
    suffix: str = ".pdf"
    report_pattern: str = "[Bb]efund"
    routing_slip_word: str = "Laufzettel"
    misfiled_word: str = "Falscher"

    def scan(self, spark: SparkSession) -> DataFrame:
        """List every PDF under the year folders on the file system, with its ``report_year``."""
        files_df = list_files(spark, self.location or self.root, YEAR_FOLDER_PATTERN)
        return (
            files_df.where(self.is_pdf())
            .withColumn("path", concat(lit(self.root.rstrip("/")), "path"))
            .withColumn("report_year", self.year())
        )

    def year(self) -> Column:
        """Extract the year from a file's path; null outside the year folders."""
        return extract_folder_year(col("path"), self.root)

    def is_pdf(self) -> Column:
        return col("path").endswith(self.suffix)

    def is_report(self) -> Column:
        """Check whether a file is a valid report in a patient folder; never null."""
        path = col("path")
        path_in_year = relative_path(path, self.root)
        file = split_once(path_in_year, "/")[1]
        return (
            self.is_pdf()
            & is_in_year_folder(path, self.root)
            & path_in_year.contains("/")
            & file.rlike(self.report_pattern)
            & ~file.contains(self.routing_slip_word)
            & ~path_in_year.contains(self.misfiled_word)
        )

    def patient(self) -> Column:
        """Extract the patient ID from a report's path; null for any other file."""
        folder, _ = split_once(relative_path(col("path"), self.root), "/")
        return when(self.is_report(), key_from_folder(folder))

    def catalog(self, listing: DataFrame) -> DataFrame:
        """Filter the listing to reports and add their path components and patient ID."""
        subfolder, file = split_once(col("subfolder_and_file"), "/")
        return (
            listing.where(self.is_report())
            .withColumn("subfolder_and_file", relative_path(col("path"), self.root))
            .withColumns({"subfolder": subfolder, "file": file})
            .withColumn(PATIENT_ID, key_from_folder("subfolder"))
        )

    def sources(
        self, listing: DataFrame, selected_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the input rows for ``copy``: all reports, or only those in ``selected_df``.

        ``selected_df`` should already be materialized. Unselected contents are filtered out at the
        scan. The rest are joined on path, so patients with many files cannot cause skew.
        """
        if self.location is not None:
            return (
                self.catalog(listing).select("path")
                if selected_df is None
                else selected_df
            )
        contents_df = self.catalog(listing).select("path", "file_content")
        if selected_df is None:
            return ensure_parallelism(contents_df, "path")
        candidates_df = ensure_parallelism(
            bloom_prefilter(contents_df, selected_df, "path"), "path", scan=contents_df
        )
        return candidates_df.join(selected_df, "path")

    def copy(
        self, sources_df: DataFrame, destination: str, receipts_path: str | None = None
    ) -> DataFrame:
        """Copy the files in ``sources_df`` with ``copy_files``, adding each ``target`` and result.

        Files keep their path relative to the root, so duplicate file names never collide.
        """
        manifest_df = sources_df.withColumn(
            "target", strip_root(col("path"), self.root)
        )
        results_df = copy_files(manifest_df, destination, self.location, receipts_path)
        log.info("Copied reports to %s", destination)
        return results_df

    def copy_wanted(
        self,
        selected_df: DataFrame,
        listing: DataFrame,
        destination: str,
        receipts_path: str | None = None,
    ) -> DataFrame:
        """Copy the reports at the paths in ``selected_df`` and add the copy result to each row."""
        sources_df = self.sources(listing, materialize(selected_df, "wanted"))
        return self.copy(sources_df, destination, receipts_path)
