"""Variant, laboratory performance and patient relationship analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.plans import (
    enrichment,
    lab_metrics,
    linkage,
    patient_groups,
    segregation,
    suggestions,
    variants,
)
from casemill.plans.long_table import LongTable
from casemill.queries.inputs import Inputs
from casemill.register import REPORT_DATE

# The suggestion models are trained on rows received before this date.
TRAINING_CUTOFF = "2024-01-01"


def _load_variant_rows(
    spark: SparkSession, folder: str, *patient_fields: str
) -> DataFrame:
    """Load long-table variant rows, including duplicates, with only the given patient fields."""
    inputs = Inputs(spark, folder)
    long_table = LongTable(placeholders=False, patient_fields=patient_fields)
    return long_table.expanded_rows(inputs.sheets, inputs.class_rules)


def gene_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients per gene and standard variant class."""
    return variants.count_patients_by_gene_and_class(_load_variant_rows(spark, folder))


def recurrent_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five DNA changes per gene, ranked by patient count."""
    return variants.find_recurrent_variants(_load_variant_rows(spark, folder))


def discordant_variant_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Find variants with conflicting standard classes that need review."""
    return variants.find_discordant_classes(
        _load_variant_rows(spark, folder, REPORT_DATE)
    )


def outdated_variant_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients whose variant was later reclassified across the "likely pathogenic" cutoff."""
    return variants.find_outdated_reports(
        _load_variant_rows(spark, folder, REPORT_DATE)
    )


def gene_panel_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Test each gene for enrichment of diagnostic variants among a sub-panel's patients."""
    inputs = Inputs(spark, folder)
    subpanel_names = inputs.curated("subpanel_names")
    return enrichment.gene_panel_enrichment(
        inputs.sheets, inputs.class_rules, subpanel_names
    )


def diagnostic_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cohort's positive outcome rate by site and intake year, with subtotals."""
    inputs = Inputs(spark, folder)
    return lab_metrics.diagnostic_yield(inputs.cohort, inputs.sheets)


def report_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize days from a patient's first intake to their first report, per intake month."""
    return lab_metrics.turnaround_by_month(Inputs(spark, folder).sheets)


def approx_turnaround_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of report turnaround time per intake year."""
    return lab_metrics.turnaround_quantiles(Inputs(spark, folder).sheets)


def variant_segregation(spark: SparkSession, folder: str) -> DataFrame:
    """Count tested relatives and carriers for each index patient's exome variants."""
    return segregation.variant_segregation(Inputs(spark, folder).sheets)


def family_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group patients into families, the connected components of their index patient links."""
    return patient_groups.build_family_groups(Inputs(spark, folder).sheets)


def patient_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group patient numbers that are linked by shared accession numbers."""
    return patient_groups.build_identity_groups(Inputs(spark, folder).sheets)


def link_mistyped_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return matching and possibly matching patient number pairs, with the linkage evidence."""
    return linkage.link_patient_numbers(
        Inputs(spark, folder).sheets, keep_different=False
    )


def predict_variant_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a class for each single variant, training on previously classified variants."""
    inputs = Inputs(spark, folder)
    return suggestions.suggest_variant_classes(
        inputs.sheets, inputs.class_rules, TRAINING_CUTOFF
    )


def predict_remark_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Predict an outcome for each remark, training on earlier remarks that state one."""
    return suggestions.suggest_remark_outcomes(
        Inputs(spark, folder).sheets, TRAINING_CUTOFF
    )
