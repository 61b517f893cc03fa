"""DuckDB reference SQL for the report catalog and transfer queries."""

from casemill.queries.cohort_sql import COHORT_CTES

CATALOG_CTES = """
    in_years AS (
        SELECT *, substr(path, 10, 4) AS year_folder, substr(path, 15) AS rest FROM report_files
        WHERE regexp_matches(path, '^/befunde/20[0-9][0-9]/')),
    in_folders AS (
        SELECT *, split_part(rest, '/', 1) AS subfolder, substr(rest, strpos(rest, '/') + 1) AS file
        FROM in_years
        WHERE ends_with(rest, '.pdf') AND contains(rest, '/') AND NOT contains(rest, 'Falscher')),
    catalogued AS (
        SELECT *, regexp_replace(subfolder, '[_| ].+', '', 's') AS blutbuch_nummer FROM in_folders
        WHERE regexp_matches(file, '[Bb]efund') AND NOT contains(file, 'Laufzettel'))"""

MANIFEST_CTES = f"""{COHORT_CTES}, {CATALOG_CTES},
    recent AS (
        SELECT blutbuch_nummer, max(eingang) AS latest_eingang FROM summary
        GROUP BY blutbuch_nummer HAVING max(eingang) >= '2022-01-01'),
    manifest AS (SELECT * FROM catalogued JOIN recent USING (blutbuch_nummer))"""

REPORT_CATALOG = f"""
    WITH {CATALOG_CTES}
    SELECT path AS value, rest AS subfolder_and_file, subfolder, file, blutbuch_nummer
    FROM catalogued"""

MIRRORED_FILES = f"""
    WITH {CATALOG_CTES}
    SELECT path, substr(path, 10) AS target, file_content IS NOT NULL AS copied,
        octet_length(file_content) AS bytes_written, sha256(file_content) AS sha256
    FROM catalogued"""

TRANSFER_MANIFEST = f"""
    WITH {MANIFEST_CTES} SELECT path, blutbuch_nummer, latest_eingang, size_bytes FROM manifest"""

REPORT_TRANSFER = f"""
    WITH {MANIFEST_CTES}
    SELECT blutbuch_nummer, string_agg(path, '; ' ORDER BY path) AS value,
        string_agg(if(file_content IS NULL, 'False', 'True'), '; ' ORDER BY path) AS transfered,
        '2026-01-15' AS date_tranfered
    FROM manifest GROUP BY blutbuch_nummer"""

REPORT_TRANSFER_RESUME = f"""
    WITH {MANIFEST_CTES}
    SELECT path, blutbuch_nummer, count(DISTINCT attempt_id) AS earlier_attempts,
        CASE WHEN bool_or(succeeded AND attempted_at >= modified_at) THEN 'skipped'
             WHEN bool_or(file_content IS NULL) THEN 'failed' ELSE 'copied' END AS status
    FROM manifest LEFT JOIN copy_attempts USING (path) GROUP BY path, blutbuch_nummer"""

TRANSFER_LOG_PER_FILE = f"""
    WITH {MANIFEST_CTES}
    SELECT path, blutbuch_nummer, substr(path, 10) AS target,
        file_content IS NOT NULL AS transfered,
        if(file_content IS NULL, 'OSError: the file could not be read', NULL) AS error_text,
        '2026-01-15' AS date_tranfered
    FROM manifest"""

VERIFY_STUDY_FOLDER = f"""
    WITH {MANIFEST_CTES},
    copies AS (SELECT '/befunde/' || path AS path, size_bytes, sha256 FROM study_files),
    copied_reports AS (
        WITH {CATALOG_CTES.replace("report_files", "copies")}
        SELECT path, blutbuch_nummer FROM catalogued)
    SELECT substr(path, 10) AS path,
        coalesce(manifest.blutbuch_nummer, copied_reports.blutbuch_nummer) AS blutbuch_nummer,
        CASE WHEN manifest.path IS NULL THEN CASE
                WHEN copied_reports.path IS NULL THEN 'stray'
                WHEN copied_reports.blutbuch_nummer IN (SELECT blutbuch_nummer FROM recent)
                    THEN 'not_on_share'
                ELSE 'outside_cohort' END
            WHEN copies.path IS NULL THEN 'missing'
            WHEN file_content IS NULL THEN 'unverified'
            WHEN copies.size_bytes <> octet_length(file_content)
                OR lower(copies.sha256) <> sha256(file_content) THEN 'changed'
            WHEN copies.sha256 IS NULL THEN 'unverified'
            ELSE 'ok' END AS status
    FROM manifest FULL JOIN copies USING (path) LEFT JOIN copied_reports USING (path)"""
