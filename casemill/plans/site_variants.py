"""Merge the register and other sites' workbooks into one record per patient and variant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    translate,
    when,
)

from casemill.operators.groups import any_non_null, with_group_aggregates
from casemill.plans.variants import VARIANT_KEYS
from casemill.register import CLASSIFICATION, PATIENT_ID, REPORT_DATE, VARIANT_COLUMNS
from casemill.sinks.stored import StoredTable
from casemill.storage import materialize

RECORD_KEYS = (PATIENT_ID, *VARIANT_KEYS)


def merge_variants(register: DataFrame, site_tables: DataFrame) -> DataFrame:
    """Merge the register's long table with the workbook long tables, whose rows have a ``path``.

    Protein and class each take their latest non-null value by report date. Ties prefer the
    register, then the lexicographically smallest value. A placeholder is kept only if no source
    has a variant row for its patient. Rows without a patient ID are dropped.
    """
    records = materialize(
        _build_merged_records(register, site_tables), "variant-records"
    )
    has_variant = {"has_variant": bool_or("is_variant")}
    # Only placeholders are joined. A patient has at most one, so there is no skew to salt for.
    placeholders = (
        with_group_aggregates(
            records, [PATIENT_ID], has_variant, spread_by="is_variant"
        )
        .where(~col("is_variant") & ~col("has_variant"))
        .drop("has_variant")
    )
    return records.where("is_variant").unionByName(placeholders).drop("is_variant")


def store_merged_variants(
    register: DataFrame, site_tables: DataFrame, path: str
) -> DataFrame:
    """Write the merged variants as a new version of the table at ``path`` and read it back."""
    merged = merge_variants(register, site_tables)
    table = StoredTable(merged.sparkSession, path, merged.schema.toDDL(), RECORD_KEYS)
    table.replace(merged)
    return table.read()


def _build_merged_records(register: DataFrame, site_tables: DataFrame) -> DataFrame:
    """Aggregate the merged records, including all placeholders, in a single shuffle.

    Distinct counts would shuffle each row several times. Instead, only a workbook's first row per
    record is counted, and only the few class labels per record are collected into a set.
    """
    is_variant = any_non_null(VARIANT_COLUMNS)
    workbook_window = Window.partitionBy("path", *RECORD_KEYS, is_variant).orderBy(
        REPORT_DATE
    )
    first_path = when(row_number().over(workbook_window) == 1, col("path"))
    site_rows = site_tables.withColumn("first_path", first_path)
    combined = register.unionByName(site_rows, allowMissingColumns=True).where(
        col(PATIENT_ID) != ""
    )
    return combined.groupBy(*RECORD_KEYS, is_variant.alias("is_variant")).agg(
        _latest("protein"),
        _latest(CLASSIFICATION),
        F.max(REPORT_DATE).alias(REPORT_DATE),
        array_size(collect_set(CLASSIFICATION)).cast("long").alias("class_count"),
        bool_or(isnull("path")).alias("in_register"),
        count("first_path").alias("workbook_count"),
    )


def _latest(column: str) -> Column:
    # Complementing the digits sorts the latest date first, and "~" sorts null dates last.
    inverted_date = coalesce(
        translate(REPORT_DATE, "0123456789", "9876543210"), lit("~")
    )
    sort_key = struct(inverted_date, isnotnull("path"), col(column))
    return F.min(when(isnotnull(column), sort_key))[column].alias(column)
