"""Test each built-in job that can be expressed in SQL against its reference query."""

import pytest

from casemill.queries import (
    analyses,
    analyses_sql,
    audits,
    audits_sql,
    cohort,
    cohort_sql,
    curation,
    curation_sql,
    long_table,
    long_table_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql, write_tables
from tests.odd_rows import make_edge_case_rows, make_edge_case_tables

SQL_BY_QUERY = {
    long_table.clean_case_cells: long_table_sql.CLEAN_CASE_CELLS,
    long_table.select_exome_rows: long_table_sql.SELECT_EXOME_ROWS,
    long_table.fill_within_patient: long_table_sql.FILL_WITHIN_PATIENT,
    long_table.variant_or_placeholder_rows: long_table_sql.VARIANT_OR_PLACEHOLDER_ROWS,
    long_table.classify_variants: long_table_sql.CLASSIFY_VARIANTS,
    long_table.expand_semicolon_lists: long_table_sql.EXPAND_SEMICOLON_LISTS,
    long_table.long_table_key_first: long_table_sql.LONG_TABLE_KEY_FIRST,
    long_table.long_table_variants_only: long_table_sql.LONG_TABLE_VARIANTS_ONLY,
    long_table.long_table_export: long_table_sql.LONG_TABLE_EXPORT,
    long_table.long_table_preview: long_table_sql.LONG_TABLE_PREVIEW,
    long_table.long_table_all_patients: long_table_sql.LONG_TABLE_ALL_PATIENTS,
    long_table.csv_snapshot_round_trip: long_table_sql.CSV_SNAPSHOT_ROUND_TRIP,
    long_table.long_table_snapshot_diff: long_table_sql.LONG_TABLE_SNAPSHOT_DIFF,
    long_table.long_table_upsert: long_table_sql.LONG_TABLE_UPSERT,
    cohort.fill_down_all_columns: cohort_sql.FILL_DOWN_ALL_COLUMNS,
    cohort.recode_case_rows: cohort_sql.RECODE_CASE_ROWS,
    cohort.attach_curated_lookups: cohort_sql.ATTACH_CURATED_LOOKUPS,
    cohort.cohort_summary: cohort_sql.COHORT_SUMMARY,
    cohort.cohort_summary_within_case: cohort_sql.COHORT_SUMMARY_WITHIN_CASE,
    cohort.cohort_summary_missing_lookups: cohort_sql.COHORT_SUMMARY_MISSING_LOOKUPS,
    cohort.cohort_sorted_export: cohort_sql.COHORT_SORTED_EXPORT,
    reports.report_catalog: reports_sql.REPORT_CATALOG,
    reports.transfer_manifest: reports_sql.TRANSFER_MANIFEST,
    reports.report_transfer: reports_sql.REPORT_TRANSFER,
    reports.report_transfer_resume: reports_sql.REPORT_TRANSFER_RESUME,
    reports.transfer_log_per_file: reports_sql.TRANSFER_LOG_PER_FILE,
    reports.verify_study_folder: reports_sql.VERIFY_STUDY_FOLDER,
    audits.long_table_column_profile: audits_sql.LONG_TABLE_COLUMN_PROFILE,
    audits.rows_per_patient: audits_sql.ROWS_PER_PATIENT,
    audits.patient_multiplicity: audits_sql.PATIENT_MULTIPLICITY,
    audits.patient_field_coverage: audits_sql.PATIENT_FIELD_COVERAGE,
    audits.patient_overview: audits_sql.PATIENT_OVERVIEW,
    audits.fill_audit: audits_sql.FILL_AUDIT,
    audits.long_table_stage_counts: audits_sql.LONG_TABLE_STAGE_COUNTS,
    audits.misattributed_exome_rows: audits_sql.MISATTRIBUTED_EXOME_ROWS,
    audits.fill_leak_audit: audits_sql.FILL_LEAK_AUDIT,
    audits.uneven_variant_lists: audits_sql.UNEVEN_VARIANT_LISTS,
    audits.date_cell_audit: audits_sql.DATE_CELL_AUDIT,
    audits.repeated_case_rows: audits_sql.REPEATED_CASE_ROWS,
    audits.patient_field_conflicts: audits_sql.PATIENT_FIELD_CONFLICTS,
    audits.allow_list_reconciliation: audits_sql.ALLOW_LIST_RECONCILIATION,
    audits.unmapped_spellings: audits_sql.UNMAPPED_SPELLINGS,
    audits.recode_rule_usage: audits_sql.RECODE_RULE_USAGE,
    audits.class_rule_set_disagreements: audits_sql.CLASS_RULE_SET_DISAGREEMENTS,
    audits.suggest_sender_aliases: audits_sql.SUGGEST_SENDER_ALIASES,
    audits.report_counts_by_year: audits_sql.REPORT_COUNTS_BY_YEAR,
    audits.report_reconciliation: audits_sql.REPORT_RECONCILIATION,
    audits.report_name_collisions: audits_sql.REPORT_NAME_COLLISIONS,
    audits.transfers_without_sharing_mark: audits_sql.TRANSFERS_WITHOUT_SHARING_MARK,
    audits.cutoff_misjudged_patients: audits_sql.CUTOFF_MISJUDGED_PATIENTS,
    analyses.gene_class_counts: analyses_sql.GENE_CLASS_COUNTS,
    analyses.recurrent_variants: analyses_sql.RECURRENT_VARIANTS,
    analyses.discordant_variant_classes: analyses_sql.DISCORDANT_VARIANT_CLASSES,
    analyses.outdated_variant_reports: analyses_sql.OUTDATED_VARIANT_REPORTS,
    analyses.diagnostic_yield: analyses_sql.DIAGNOSTIC_YIELD,
    analyses.report_turnaround: analyses_sql.REPORT_TURNAROUND,
    analyses.variant_segregation: analyses_sql.VARIANT_SEGREGATION,
    analyses.family_groups: analyses_sql.FAMILY_GROUPS,
    analyses.patient_identity_groups: analyses_sql.PATIENT_IDENTITY_GROUPS,
    analyses.gene_panel_enrichment: analyses_sql.GENE_PANEL_ENRICHMENT,
    curation.register_case_tables: curation_sql.REGISTER_CASE_TABLES,
    curation.variant_notation_catalog: curation_sql.VARIANT_NOTATION_CATALOG,
    curation.pseudonymous_study_release: curation_sql.PSEUDONYMOUS_STUDY_RELEASE,
    streams.stream_long_table: streams_sql.STREAM_LONG_TABLE,
    streams.stream_report_transfer: streams_sql.STREAM_REPORT_TRANSFER,
    streams.stream_transfer_manifest: streams_sql.STREAM_TRANSFER_MANIFEST,
    streams.stream_report_arrivals: streams_sql.STREAM_REPORT_ARRIVALS,
    streams.stream_copy_status: streams_sql.STREAM_COPY_STATUS,
}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory, sample_folder):
    return write_tables(
        tmp_path_factory.mktemp("odd"), sample_folder, **make_edge_case_tables()
    )


@pytest.fixture(scope="module")
def long_sheet_folder(tmp_path_factory, tiny_folder):
    """Write input tables with one sheet long enough to be split into blocks."""
    tables = make_edge_case_tables() | {
        "case_rows": make_edge_case_rows(17_000, [-1], first_row_id=2**40)
    }
    return write_tables(tmp_path_factory.mktemp("long"), tiny_folder, **tables)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_matches_sql_on_sample_with_edge_cases(spark, odd_folder, job):
    assert_matches_sql(job(spark, odd_folder), SQL_BY_QUERY[job], odd_folder)


@pytest.mark.parametrize(
    "job",
    [
        long_table.long_table_export,
        cohort.cohort_summary_within_case,
        audits.misattributed_exome_rows,
        audits.fill_leak_audit,
    ],
)
def test_matches_sql_on_sheet_split_into_blocks(spark, long_sheet_folder, job):
    assert_matches_sql(
        job(spark, long_sheet_folder), SQL_BY_QUERY[job], long_sheet_folder
    )


@pytest.mark.parametrize(
    "job",
    [
        long_table.long_table_export,
        cohort.cohort_sorted_export,
        reports.report_transfer,
        audits.long_table_column_profile,
        audits.long_table_stage_counts,
        audits.patient_multiplicity,
        audits.patient_field_coverage,
        audits.fill_audit,
        audits.fill_leak_audit,
        analyses.diagnostic_yield,
        analyses.family_groups,
        analyses.gene_panel_enrichment,
        curation.register_case_tables,
        streams.stream_copy_status,
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_folder, job):
    assert_matches_sql(job(spark, empty_folder), SQL_BY_QUERY[job], empty_folder)


def test_mirrored_files_match_source_size_and_checksum(spark, odd_folder):
    copies_df = reports.mirror_report_files(spark, odd_folder)
    assert_matches_sql(
        copies_df.drop("error_text"), reports_sql.MIRRORED_FILES, odd_folder
    )
    assert copies_df.where("copied = (error_text IS NOT NULL)").isEmpty()


def test_workbook_shards_contain_all_long_table_rows(spark, odd_folder):
    shards_df = long_table.export_workbook_shards(spark, odd_folder)
    shard_sizes_df = shards_df.where("workbook_count >= 1").drop("workbook_count")
    assert_matches_sql(shard_sizes_df, long_table_sql.WORKBOOK_SHARD_SIZES, odd_folder)
