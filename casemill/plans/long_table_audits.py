"""Audit metrics for each stage of the long-table job."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    isnotnull,
    lit,
    when,
)

from casemill.operators import profile
from casemill.operators.columns import select_existing_columns
from casemill.operators.fill import forward_fill, forward_fill_sections
from casemill.operators.groups import any_non_null, first_non_null, join_salted
from casemill.operators.joins import diff_rows
from casemill.operators.recode import ClassRules
from casemill.plans.long_table import LongTable, get_allowed_patients
from casemill.register import CLASSIFICATION, PATIENT_ID, PATIENT_FIELDS, TEST_TYPE
from casemill.storage import materialize

BEFORE_RECODE, AFTER_RECODE = RECODE_STAGES = ("before_recode", "after_recode")


def build_recode_stages(
    sheets: DataFrame, rules: ClassRules, settings: LongTable = LongTable()
) -> DataFrame:
    """Return distinct, unexpanded long-table rows before and after recoding, tagged by ``stage``."""
    classified_df = settings.standardize(
        settings.keep_variants(settings.exome_rows(sheets)), rules
    )
    return stack_recode_stages(classified_df, [*settings.columns, "is_placeholder"])


def stack_recode_stages(classified_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return distinct ``columns`` per ``stage``, with the raw or standardized classification."""
    stage_class = when(col("stage") == AFTER_RECODE, col(CLASSIFICATION)).otherwise(
        col("written_class")
    )
    return (
        classified_df.withColumn("stage", explode(lit(list(RECODE_STAGES))))
        .withColumn(CLASSIFICATION, stage_class)
        .select("stage", *columns)
        .distinct()
    )


def column_profile(
    stages_df: DataFrame, settings: LongTable = LongTable()
) -> DataFrame:
    """Count non-null and distinct values per column and stage of ``build_recode_stages``.

    Combinations without any values are included with zero counts.
    """
    stage_columns_df = (
        stages_df.sparkSession.range(1)
        .select(explode(lit(list(RECODE_STAGES))).alias("stage"))
        .withColumn("column_name", explode(lit(settings.columns)))
    )
    counts_df = profile.profile_columns(stages_df, settings.columns, by=["stage"])
    return stage_columns_df.join(counts_df, ["stage", "column_name"], "left").fillna(0)


def count_rows_per_patient(stages_df: DataFrame) -> DataFrame:
    """Count rows per patient and stage of ``build_recode_stages``; flag patients with a variant."""
    counts = [
        count_if(col("stage") == stage).alias(f"rows_{stage}")
        for stage in RECODE_STAGES
    ]
    has_variant = ~bool_or("is_placeholder")
    patient_rows_df = stages_df.dropna(subset=[PATIENT_ID])
    return patient_rows_df.groupBy(PATIENT_ID).agg(
        *counts, has_variant.alias("has_variant")
    )


def patient_multiplicity(stages_df: DataFrame) -> DataFrame:
    """Summarize patient counts and rows per patient for each stage of ``build_recode_stages``."""
    return profile.key_multiplicity(
        stages_df, PATIENT_ID, "stage", RECODE_STAGES
    ).withColumnsRenamed(
        {"keys": "patients", "keys_with_several": "patients_with_several"}
    )


def field_coverage(sheets: DataFrame, settings: LongTable = LongTable()) -> DataFrame:
    """Return, per patient field, the fraction of exome patients with a value in at least one row."""
    coverage_df = profile.key_coverage(
        settings.exome_rows(sheets), PATIENT_ID, PATIENT_FIELDS
    )
    return coverage_df.withColumnsRenamed(
        {"keys": "patients", "keys_with_value": "patients_with_value"}
    )


def patient_overview(sheets: DataFrame, settings: LongTable = LongTable()) -> DataFrame:
    """Return one row per exome patient with the first non-null field values and row statistics."""
    order = settings.order
    return (
        settings.exome_rows(sheets)
        .dropna(subset=[PATIENT_ID])
        .groupBy(PATIENT_ID)
        .agg(
            *[
                first_non_null(field, order.position).alias(field)
                for field in PATIENT_FIELDS
            ],
            F.min(order.position).alias("first_row_id"),
            count("*").alias("exome_rows"),
            count_distinct(order.sheet).alias("sheets"),
            count_if(any_non_null(settings.variant_columns)).alias("variant_rows"),
        )
    )


def fill_audit(sheets: DataFrame, settings: LongTable = LongTable()) -> DataFrame:
    """Count the filled and remaining nulls in each column that the job fills."""
    settings = replace(settings, order=settings.order.fitted(sheets))
    patient_columns = [PATIENT_ID, *PATIENT_FIELDS]
    flagged_df = profile.with_null_flags(
        settings.clean(sheets), [TEST_TYPE, *patient_columns]
    )
    # Only nullness matters here, so replace the values with flags to avoid shuffling strings.
    flagged_df = flagged_df.withColumns(
        {c: when(isnotnull(c), True) for c in PATIENT_FIELDS}
    )
    type_counts_df = profile.count_filled_nulls(
        forward_fill(flagged_df, [TEST_TYPE], settings.order), [TEST_TYPE]
    )
    filled_df = settings.complete_patients(settings.select_exome(flagged_df))
    return type_counts_df.union(profile.count_filled_nulls(filled_df, patient_columns))


def stage_counts(
    sheets: DataFrame,
    rules: ClassRules,
    allow_list: DataFrame,
    settings: LongTable = LongTable(),
) -> DataFrame:
    """Return exact row and patient counts after each export stage, with the row count delta."""
    cleaned_df = settings.clean(sheets)
    exome_df = settings.select_exome(cleaned_df)
    position = settings.order.position
    columns = settings.columns
    classified_df = settings.standardize(settings.keep_variants(exome_df), rules)
    classified_df = materialize(classified_df.select(position, *columns), "classed")
    matched_df = join_salted(
        classified_df, get_allowed_patients(allow_list), PATIENT_ID, spread_by=position
    )
    allowed_df = materialize(matched_df.select(*columns).distinct(), "allowed")
    expanded_df = settings.expand(allowed_df).select(*columns)
    stages = {
        "input": cleaned_df,
        "exome": exome_df,
        "variant_or_placeholder": classified_df,
        "recoded_distinct": classified_df.select(*columns).distinct(),
        "allowed": allowed_df,
        "expanded": expanded_df,
        "final": expanded_df.distinct(),
    }
    return profile.stage_counts(stages, PATIENT_ID).withColumnRenamed(
        "keys", "patients"
    )


def find_misattributed_rows(
    sheets: DataFrame, settings: LongTable = LongTable()
) -> DataFrame:
    """Find exome rows whose patient ID differs when filled before vs. after the test-type filter."""
    cleaned_df = settings.clean(sheets).select(
        settings.order.position,
        settings.order.sheet,
        col(PATIENT_ID).alias("assigned_nummer"),
        col(PATIENT_ID).alias("sheet_nummer"),
        any_non_null(settings.variant_columns).alias("has_variant"),
        TEST_TYPE,
    )
    exome_df = forward_fill_sections(
        cleaned_df,
        TEST_TYPE,
        settings.test_type,
        settings.order,
        before=["sheet_nummer"],
        after=["assigned_nummer"],
    )
    return exome_df.where(~equal_null("assigned_nummer", "sheet_nummer")).drop(
        TEST_TYPE
    )


def diff_snapshots(
    earlier_sheets: DataFrame,
    current_sheets: DataFrame,
    rules: ClassRules,
    settings: LongTable = LongTable(),
) -> DataFrame:
    """Return the long-table rows added or removed between two snapshots of the sheets."""
    earlier_df, current_df = (
        select_existing_columns(settings.expanded_rows(sheets, rules), settings.columns)
        for sheets in (earlier_sheets, current_sheets)
    )
    change_type = when(col("in_after"), "added").otherwise("removed")
    diff_df = diff_rows(earlier_df, current_df)
    return diff_df.select(change_type.alias("change_type"), *current_df.columns)
