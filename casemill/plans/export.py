"""Export the long table as a snapshot, a stored table, or workbooks sharded by year."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, substring

from casemill.operators.recode import ClassRules
from casemill.plans.long_table import LongTable
from casemill.register import PATIENT_ID, REPORT_DATE
from casemill.sinks.snapshots import Snapshot, write_sharded_snapshot, write_snapshot
from casemill.sinks.stored import StoredTable
from casemill.storage import materialize

log = logging.getLogger(__name__)

NO_ALLOW_LIST = "No allow list was applied: the table holds every patient"


@dataclass(frozen=True)
class Export:
    """Result of an export: the output ``table``, the snapshot ``path`` and run metrics.

    Exports from workbooks also include a ``run_report`` with per-workbook metrics.
    """

    table: DataFrame
    path: str
    rows_per_stage: dict[str, int]
    patients: int
    run_report: DataFrame | None = None


def export_long_table(
    sheets: DataFrame,
    rules: ClassRules,
    allow_list: DataFrame | None,
    snapshot: Snapshot,
    settings: LongTable = LongTable(),
    headers: dict[str, str] | None = None,
    in_order: bool = False,
) -> Export:
    """Build the long table for the allow-listed patients and write it as a snapshot.

    To export all patients, explicitly pass ``None`` as the allow list. ``headers`` renames columns
    in the output files, and ``in_order`` sorts the rows into their natural order at the cost of an
    extra shuffle. Row counts per stage are collected with observations. The input is counted
    separately because an observation there would block pushdown of the filter on long sheets.
    """
    snapshot.check_free(sheets.sparkSession)
    if allow_list is None:
        log.warning(NO_ALLOW_LIST)
    stages: dict[str, tuple[DataFrame, Observation]] = {}

    def observe_row_count(stage: str, df: DataFrame) -> DataFrame:
        stages[stage] = df, Observation()
        return df.observe(stages[stage][1], count("*").alias("rows"))

    expanded_df = settings.expanded_rows(sheets, rules, allow_list, observe_row_count)
    deduplicated_df = observe_row_count(
        "final", settings.distinct(expanded_df, with_place=in_order)
    )
    output_df = materialize(deduplicated_df, "long-table")
    if in_order:
        output_df = output_df.orderBy("place").drop("place")
    path = write_snapshot(output_df.withColumnsRenamed(headers or {}), snapshot)
    row_count, patient_count = output_df.agg(
        count("*"), count_distinct(PATIENT_ID)
    ).first()
    # Spark drops observed metrics when a plan turns out to be empty, so fall back to count().
    rows_per_stage = {"input": sheets.count()} | {
        stage: observation.get["rows"] if row_count else df.count()
        for stage, (df, observation) in stages.items()
    }
    log.info("Rows per stage: %s; distinct patients: %d", rows_per_stage, patient_count)
    return Export(output_df, path, rows_per_stage, patient_count)


def store_long_table(
    sheets: DataFrame, rules: ClassRules, path: str, settings: LongTable = LongTable()
) -> DataFrame:
    """Write the long table of all patients to ``path`` for downstream analyses and read it back."""
    log.warning(NO_ALLOW_LIST)
    df = settings.build(sheets, rules)
    stored_table = StoredTable(sheets.sparkSession, path, df.schema.toDDL(), df.columns)
    stored_table.replace(df)
    log.info("Stored the long table at %s", path)
    return stored_table.read()


def export_by_report_year(long_table: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Write workbooks sharded by report year (or ``undated``) and return totals per shard."""
    shard_key = coalesce(substring(REPORT_DATE, 1, 4), lit("undated"))
    workbook_stats_df = write_sharded_snapshot(
        materialize(long_table, "long-table"), snapshot, shard_key
    )
    return workbook_stats_df.groupBy("shard").agg(
        *[
            F.sum(metric).alias(metric)
            for metric in ("data_rows", "filled_cells", "text_length")
        ],
        count("*").alias("workbook_count"),
    )
