"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from casemill.queries.long_table_sql import LONG_TABLE_EXPORT
from casemill.queries.reports_sql import CATALOG_CTES, MANIFEST_CTES, TRANSFER_MANIFEST

STREAM_LONG_TABLE = LONG_TABLE_EXPORT
STREAM_TRANSFER_MANIFEST = TRANSFER_MANIFEST

STREAM_REPORT_TRANSFER = f"""
    WITH {MANIFEST_CTES}
    SELECT blutbuch_nummer, count(file_content) AS files_copied,
        count(*) - count(file_content) AS files_failed,
        coalesce(sum(octet_length(file_content)), 0)::BIGINT AS bytes_copied,
        max(modified_at) AS latest_report_at
    FROM manifest GROUP BY blutbuch_nummer"""

STREAM_REPORT_ARRIVALS = f"""
    WITH {CATALOG_CTES},
    files AS (SELECT *, path IN (SELECT path FROM catalogued) AS is_report FROM report_files)
    SELECT modified_at::DATE AS arrival_day, count(*) AS file_count,
        count(*) FILTER (is_report) AS reports,
        count(*) FILTER (is_report AND file_content IS NULL) AS unreadable_reports,
        coalesce(sum(size_bytes) FILTER (is_report), 0)::BIGINT AS report_bytes
    FROM files GROUP BY arrival_day"""

STREAM_COPY_STATUS = """
    SELECT path, count(*) OVER file AS attempts,
        count(*) FILTER (NOT succeeded) OVER file AS failures, attempted_at AS last_attempt_at,
        CASE succeeded WHEN true THEN 'copied' WHEN false THEN 'failed' ELSE 'interrupted' END
            AS status,
        error_text AS last_error
    FROM (SELECT DISTINCT * FROM copy_attempts)
    WINDOW file AS (PARTITION BY path)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY attempted_at DESC, attempt_id DESC) = 1"""
