"""Analyses of the variants in a long table.

Rows without a patient ID are excluded, and duplicate rows do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    lit,
    struct,
    when,
)

from casemill.operators.groups import top_per_key, with_group_aggregates
from casemill.register import CLASSIFICATION, PATIENT_ID, REPORT_DATE, STANDARD_CLASSES

VARIANT_KEYS = ("gen", "cdna")

# The classes that count as a diagnosis.
DIAGNOSTIC_CLASSES = ("Likely pathogenic", "Pathogenic")


def count_patients_by_gene_and_class(long_table: DataFrame) -> DataFrame:
    """Count distinct ``patients`` per gene, in total and for each standard class."""
    labels = {
        label.lower().replace(" ", "_"): label for label in reversed(STANDARD_CLASSES)
    }
    return (
        _require_patient_and_columns(long_table, "gen")
        .groupBy("gen", PATIENT_ID)
        .agg(
            *[
                bool_or(col(CLASSIFICATION) == label).alias(name)
                for name, label in labels.items()
            ]
        )
        .groupBy("gen")
        .agg(
            count("*").alias("patients"),
            *[count_if(name).alias(name) for name in labels],
        )
    )


def find_recurrent_variants(
    long_table: DataFrame, per_gene: int = 5, min_patients: int = 2
) -> DataFrame:
    """Return each gene's top DNA changes by patient count, ranked from 1."""
    recurrent = (
        _require_patient_and_columns(long_table, *VARIANT_KEYS)
        .groupBy(*VARIANT_KEYS)
        .agg(count_distinct(PATIENT_ID).alias("patients"))
        .where(col("patients") >= min_patients)
    )
    return top_per_key(
        recurrent, ["gen"], [desc("patients"), "cdna"], per_gene, "variant_rank"
    )


def find_discordant_classes(long_table: DataFrame) -> DataFrame:
    """Return variants with multiple standard classes, with their severity range and latest class.

    Undated rows sort earliest, and ties on the date go to the most severe class.
    """
    severity = col("gravity")
    class_flags = [
        bool_or(severity == rank).cast("int")
        for rank in range(1, len(STANDARD_CLASSES) + 1)
    ]
    return (
        _with_severity(long_table)
        .groupBy(*VARIANT_KEYS)
        .agg(
            sum(class_flags).alias("class_count"),
            _severity_to_class(F.min(severity)).alias("mildest_class"),
            _severity_to_class(F.max(severity)).alias("gravest_class"),
            count_distinct(PATIENT_ID).alias("patients"),
            _severity_to_class(F.max("verdict")["gravity"]).alias("latest_class"),
        )
        .where(col("class_count") > 1)
    )


def find_outdated_reports(long_table: DataFrame) -> DataFrame:
    """Return patients to recontact because a later report on any patient made their variant
    diagnostic (``upgraded``) or non-diagnostic (``downgraded``). Undated rows are ignored.
    """
    latest_per_patient = (
        _with_severity(long_table)
        .dropna(subset=[REPORT_DATE])
        .groupBy(*VARIANT_KEYS, PATIENT_ID)
        .agg(F.max("verdict").alias("own"))
    )
    was_diagnostic, is_diagnostic = (
        col(c).isin(*DIAGNOSTIC_CLASSES) for c in ("reported_class", "latest_class")
    )
    return (
        with_group_aggregates(
            latest_per_patient,
            VARIANT_KEYS,
            {"latest": F.max("own")},
            spread_by=PATIENT_ID,
        )
        .select(
            PATIENT_ID,
            *VARIANT_KEYS,
            _severity_to_class(col("own.gravity")).alias("reported_class"),
            col("own")[REPORT_DATE].alias("reported_on"),
            _severity_to_class(col("latest.gravity")).alias("latest_class"),
            col("latest")[REPORT_DATE].alias("latest_on"),
        )
        .where(
            (was_diagnostic != is_diagnostic) & (col("latest_on") > col("reported_on"))
        )
        .withColumn(
            "direction", when(is_diagnostic, "upgraded").otherwise("downgraded")
        )
    )


def _require_patient_and_columns(long_table: DataFrame, *columns: str) -> DataFrame:
    return long_table.where(col(PATIENT_ID) != "").dropna(subset=list(columns))


def _with_severity(long_table: DataFrame) -> DataFrame:
    """Keep standard classes; add ``gravity`` (1-based severity) and a date-ordered ``verdict``."""
    return (
        _require_patient_and_columns(long_table, *VARIANT_KEYS)
        .withColumn(
            "gravity", array_position(lit(list(STANDARD_CLASSES)), col(CLASSIFICATION))
        )
        .where(col("gravity") > 0)
        .withColumn("verdict", struct(REPORT_DATE, "gravity"))
    )


def _severity_to_class(severity: Column) -> Column:
    return element_at(lit(list(STANDARD_CLASSES)), severity.cast("int"))
