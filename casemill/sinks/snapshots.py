"""Timestamped CSV or XLSX snapshots. Each is a directory in which every file has a header row."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemill.errors import ConfigError, OutputExistsError
from casemill.functions.dates import TIMESTAMP_FORMAT, utc_time
from casemill.sinks.workbooks import write_sharded_workbooks, write_workbooks
from casemill.storage import Location, new_temp_path, publishing

log = logging.getLogger(__name__)

FORMATS = ("xlsx", "csv")

# Maximum number of findings included in a warning; the CSV it references has the full list.
MAX_LOGGED_FINDINGS = 20

# RFC 4180 quoting that preserves whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Snapshot:
    """The output location of a run: ``<folder>/<prefix>.<UTC run time>.<format>``.

    A snapshot is published only once complete and replaces an existing one only with ``overwrite``.
    """

    folder: str
    prefix: str
    format: str = "xlsx"
    run_time: datetime = field(default_factory=utc_time)
    overwrite: bool = False
    stamp_format: str = TIMESTAMP_FORMAT

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ConfigError(
                f"Unknown output format {self.format!r}; choose from {FORMATS}"
            )

    @property
    def stamp(self) -> str:
        return utc_time(self.run_time).strftime(self.stamp_format)

    @property
    def path(self) -> str:
        return posixpath.join(self.folder, f"{self.prefix}.{self.stamp}.{self.format}")

    def check_free(self, spark: SparkSession) -> None:
        """Fail fast if the output path already exists and ``overwrite`` is not set."""
        if not self.overwrite and Location(spark, self.path).exists():
            raise OutputExistsError(f"{self.path} already exists")


def write_csv(df: DataFrame, path: str, null_text: str = "") -> None:
    """Write CSV files to a new directory. Reading them in filename order preserves sort order."""
    df.write.options(**_CSV_OPTIONS).csv(path, nullValue=null_text, emptyValue="")


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``, treating empty fields as null."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, mode="FAILFAST"
    )


def write_snapshot(df: DataFrame, snapshot: Snapshot, null_text: str = "") -> str:
    """Write ``df`` in the snapshot's format and return its path; ``null_text`` is CSV-only."""
    with publishing(df.sparkSession, snapshot.path, snapshot.overwrite) as staging_dir:
        if snapshot.format == "csv":
            write_csv(df, staging_dir, null_text)
        else:
            write_workbooks(df, staging_dir)
    log.info("Wrote %s", snapshot.path)
    return snapshot.path


def write_sharded_snapshot(
    df: DataFrame, snapshot: Snapshot, shard_key: Column
) -> DataFrame:
    """Write a snapshot of workbooks partitioned by ``shard_key`` and return one row per file."""
    with publishing(df.sparkSession, snapshot.path, snapshot.overwrite) as staging_dir:
        written_files_df = write_sharded_workbooks(df, staging_dir, shard_key)
    log.info("Wrote %s", snapshot.path)
    return written_files_df


def report_findings(
    findings_df: DataFrame, description: str, path: str | None = None
) -> None:
    """Log a warning for any findings and write them all as CSV to ``path`` or a shared temp path."""
    sample_rows = findings_df.take(MAX_LOGGED_FINDINGS)
    if sample_rows or path:
        path = path or new_temp_path(findings_df.sparkSession, "findings")
        write_csv(findings_df, path)
    if sample_rows:
        lines = "".join(
            f"\n  {' | '.join(str(value) for value in row)}" for row in sample_rows
        )
        log.warning("%s (all are listed in %s):%s", description, path, lines)
