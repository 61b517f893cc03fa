"""Queries for the long table of exome patients and variants: stages, build options and exports."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemill.operators.joins import compare_rows
from casemill.operators.ranking import preview
from casemill.plans.export import (
    export_by_report_year,
    export_long_table,
    store_long_table,
)
from casemill.plans.long_table import LongTable, get_classified_variants
from casemill.plans.long_table_audits import diff_snapshots
from casemill.plans.sheets import received_before
from casemill.queries.inputs import Inputs, Run
from casemill.register import CLASSIFICATION, LONG_TABLE_COLUMNS, ROW_ID, SHEET_ID
from casemill.sinks.snapshots import read_csv, write_snapshot
from casemill.streaming.long_table import IncrementalLongTable

# Rows received before the first date form the initial load of the register; each date starts
# a new incremental batch.
BATCH_START_DATES = ("2025-01-01", "2025-07-01")


def clean_case_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sheet rows with long-table columns trimmed and nulls and dates normalized."""
    return LongTable().clean(Inputs(spark, folder).sheets)


def select_exome_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exome rows with test type and patient ID forward-filled."""
    return LongTable().exome_rows(Inputs(spark, folder).sheets)


def fill_within_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Return exome rows with null patient fields filled from the patient's first non-null value."""
    return (
        LongTable().complete_patients(select_exome_rows(spark, folder)).drop(SHEET_ID)
    )


def variant_or_placeholder_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return exome rows with a variant, plus one placeholder row per patient without variants."""
    return LongTable().keep_variants(select_exome_rows(spark, folder)).drop(SHEET_ID)


def classify_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each variant row with its raw class, standardized class and classification source."""
    inputs = Inputs(spark, folder)
    return get_classified_variants(inputs.sheets, inputs.class_rules).select(
        ROW_ID,
        "gen",
        "cdna",
        "protein",
        "written_class",
        CLASSIFICATION,
        "class_source",
    )


def expand_semicolon_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the semicolon-delimited lists in each cleaned row, aligning columns by position."""
    exploded_df = LongTable().expand(clean_case_cells(spark, folder))
    return exploded_df.select(ROW_ID, "item_no", *LONG_TABLE_COLUMNS)


def long_table(
    spark: SparkSession, folder: str, config: LongTable = LongTable()
) -> DataFrame:
    """Build the long table for all patients without writing any output."""
    inputs = Inputs(spark, folder)
    return config.build(inputs.sheets, inputs.class_rules)


def long_table_key_first(spark: SparkSession, folder: str) -> DataFrame:
    """Build the long table, forward-filling patient IDs before filtering to exome rows.

    This prevents a variant from being attributed to the previous patient.
    """
    return long_table(spark, folder, LongTable(fill_key_first=True))


def long_table_variants_only(spark: SparkSession, folder: str) -> DataFrame:
    """Build the long table without placeholder rows for patients who have no variant."""
    return long_table(spark, folder, LongTable(placeholders=False))


def long_table_export(spark: SparkSession, folder: str, run: Run = Run()) -> DataFrame:
    """Run the main job: write the allow-listed long table as a CSV snapshot and return it."""
    inputs = Inputs(spark, folder)
    snapshot = run.snapshot(spark, "long_table", "csv")
    return export_long_table(
        inputs.sheets, inputs.class_rules, inputs.allow_list, snapshot
    ).table


def long_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten rows of the exported long table in source order, placeholders last."""
    inputs = Inputs(spark, folder)
    config = LongTable()
    exploded_df = config.expanded_rows(
        inputs.sheets, inputs.class_rules, inputs.allow_list
    )
    return preview(
        config.distinct(exploded_df, with_place=True), "place", 10, "row_rank"
    )


def long_table_all_patients(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Store and return the long table without allow-list filtering, as the analysis base table."""
    inputs = Inputs(spark, folder)
    return store_long_table(
        inputs.sheets, inputs.class_rules, run.place(spark, "long-table")
    )


def export_workbook_shards(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Write the long table as XLSX workbooks sharded by report year and return write statistics."""
    snapshot = run.snapshot(spark, "long_table", "xlsx")
    return export_by_report_year(long_table(spark, folder), snapshot)


def csv_snapshot_round_trip(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Write the raw long-table columns as a CSV snapshot and read them back."""
    raw_df = Inputs(spark, folder).sheets.select(ROW_ID, *LONG_TABLE_COLUMNS)
    path = write_snapshot(raw_df, run.snapshot(spark, "case_cells", "csv"))
    return read_csv(spark, path, raw_df.schema)


def _split_into_batches(sheets_df: DataFrame) -> list[DataFrame]:
    """Split rows by received date into the initial load and subsequent incremental batches."""
    cutoff_conditions = [
        received_before(start_date) for start_date in BATCH_START_DATES
    ]
    batch_bounds = pairwise([lit(False), *cutoff_conditions, lit(True)])
    return [
        sheets_df.where(~before_start & before_end)
        for before_start, before_end in batch_bounds
    ]


def long_table_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the long-table rows added or removed since the initial load of the register."""
    inputs = Inputs(spark, folder)
    return diff_snapshots(
        _split_into_batches(inputs.sheets)[0], inputs.sheets, inputs.class_rules
    )


def long_table_upsert(spark: SparkSession, folder: str, run: Run = Run()) -> DataFrame:
    """Store the initial load, upsert each incremental batch and return the resulting long table.

    ``in_first_load`` flags the rows that were already present after the initial load.
    """
    inputs = Inputs(spark, folder)
    table = IncrementalLongTable(
        spark, run.place(spark, "merged-long-table"), inputs.class_rules
    )
    versions = [
        table.merge(batch_df) for batch_df in _split_into_batches(inputs.sheets)
    ]
    current_df = compare_rows(table.read(versions[0]), table.read()).where("in_after")
    return current_df.drop("in_after").withColumnRenamed("in_before", "in_first_load")
