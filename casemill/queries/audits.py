"""Data-quality reports on the long table, the sheets, the rules and the report file share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.plans import long_table_audits, report_audits, rule_audits, sheet_audits
from casemill.queries.inputs import Inputs


def _load_recode_stages(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return long_table_audits.build_recode_stages(inputs.sheets, inputs.class_rules)


def long_table_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-null and distinct values per long-table column, before and after class recoding."""
    return long_table_audits.column_profile(_load_recode_stages(spark, folder))


def rows_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct long-table rows per patient, before and after class recoding."""
    return long_table_audits.count_rows_per_patient(_load_recode_stages(spark, folder))


def patient_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient count and mean and max rows per patient, before and after recoding."""
    return long_table_audits.patient_multiplicity(_load_recode_stages(spark, folder))


def patient_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exome patient coverage of accession number, remark, phenotype flag and date."""
    return long_table_audits.field_coverage(Inputs(spark, folder).sheets)


def patient_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per exome patient with their first non-null fields and variant row count."""
    return long_table_audits.patient_overview(Inputs(spark, folder).sheets)


def fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cells filled and left null by each fill step of the long-table job."""
    return long_table_audits.fill_audit(Inputs(spark, folder).sheets)


def long_table_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Track how row and patient counts change at each stage of the long-table export."""
    inputs = Inputs(spark, folder)
    return long_table_audits.stage_counts(
        inputs.sheets, inputs.class_rules, inputs.allow_list
    )


def misattributed_exome_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find exome rows assigned to the wrong patient by forward-filling numbers after filtering."""
    return long_table_audits.find_misattributed_rows(Inputs(spark, folder).sheets)


def fill_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that leak between patients when every column is forward-filled."""
    return sheet_audits.count_fill_leaks(Inputs(spark, folder).sheets)


def uneven_variant_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose semicolon-separated lists would be misaligned when exploded."""
    return sheet_audits.find_misaligned_lists(Inputs(spark, folder).sheets)


def date_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count dates per sheet by format, and those misclassified by a string cutoff comparison."""
    return sheet_audits.profile_date_cells(Inputs(spark, folder).sheets)


def repeated_case_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sheet rows per patient, each with the row ID of its first occurrence."""
    return sheet_audits.find_duplicate_rows(Inputs(spark, folder).sheets)


def patient_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients recorded with more than one sex, year of birth or accession number."""
    return sheet_audits.find_field_conflicts(Inputs(spark, folder).sheets)


def allow_list_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report exported patients, excluded patients and unknown numbers on the allow list."""
    inputs = Inputs(spark, folder)
    return sheet_audits.reconcile_allow_list(inputs.sheets, inputs.allow_list)


def approx_register_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-null and approximate distinct values per column, by year received and overall."""
    return sheet_audits.profile_register(Inputs(spark, folder).sheets)


def unmapped_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find class, sender and sub-panel spellings that no rule or lookup covers."""
    inputs = Inputs(spark, folder)
    curated_tables = map(
        inputs.curated, ["recode_rules", "sender_sites", "subpanel_names"]
    )
    return rule_audits.find_unmapped_spellings(inputs.sheets, *curated_tables)


def recode_rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Label each synonym rule as used, unused, repeated or conflicting with an earlier rule."""
    inputs = Inputs(spark, folder)
    return rule_audits.rule_usage(inputs.sheets, inputs.table("recode_rules"))


def class_rule_set_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per class spelling that the long-table and cohort jobs label differently."""
    inputs = Inputs(spark, folder)
    return rule_audits.find_class_disagreements(
        inputs.sheets, inputs.curated("recode_rules")
    )


def suggest_sender_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest curated sender by edit distance for each unknown sender spelling."""
    inputs = Inputs(spark, folder)
    rules = inputs.curated("recode_rules")
    sites = inputs.table("sender_sites")
    return rule_audits.suggest_sender_aliases(inputs.sheets, rules, sites)


def report_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the PDFs found, accepted as reports and selected for transfer per year folder."""
    inputs = Inputs(spark, folder)
    return report_audits.count_reports_by_year(
        inputs.transfer, inputs.sheets, inputs.listing
    )


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Identify cohort patients without a report and reports without a registered patient."""
    inputs = Inputs(spark, folder)
    return report_audits.reconcile_reports(
        inputs.transfer, inputs.sheets, inputs.listing
    )


def report_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find selected reports that would overwrite each other if copied into one flat folder."""
    inputs = Inputs(spark, folder)
    return report_audits.find_name_collisions(
        inputs.transfer, inputs.sheets, inputs.listing
    )


def transfers_without_sharing_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients selected for transfer although none of their rows has the data-sharing flag."""
    inputs = Inputs(spark, folder)
    return report_audits.find_unmarked_transfers(
        inputs.transfer, inputs.sheets, inputs.listing
    )


def cutoff_misjudged_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients the transfer wrongly includes or excludes by comparing dates as strings."""
    inputs = Inputs(spark, folder)
    return report_audits.find_cutoff_mismatches(
        inputs.transfer, inputs.sheets, inputs.listing
    )
