"""DuckDB SQL equivalents of the cohort queries."""

from casemill.queries.long_table_sql import (
    FORWARD_FILL_WINDOW,
    standard_class_sql,
    synonym,
)
from casemill.register import COHORT_COLUMNS


def _forward_fill_sql(window: str, table: str) -> str:
    columns = ", ".join(
        f"last_value({c} IGNORE NULLS) {window} AS {c}" for c in COHORT_COLUMNS
    )
    return f"SELECT row_id, sheet_id, {columns} FROM {table}"


def _concat_values_sql(column: str) -> str:
    order_by = "row_id, site_entry_id, panel_entry_id"
    non_null_values = (
        f"list({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL)"
    )
    return f"{non_null_values} AS {column}"


def _concat_distinct_sql(column: str) -> str:
    distinct = f"list_filter({column}, lambda value, place: list_position({column}, value) = place)"
    return f"array_to_string({distinct}, ' | ') AS {column}"


PATIENT_FILLED_ROWS = f"""(
    SELECT * REPLACE (last_value(blutbuch_nummer IGNORE NULLS) {FORWARD_FILL_WINDOW} AS blutbuch_nummer)
    FROM case_rows)"""

_FILL_ACROSS_CASES = _forward_fill_sql(FORWARD_FILL_WINDOW, "case_rows")
_FILL_WITHIN_CASE = _forward_fill_sql(
    FORWARD_FILL_WINDOW.replace("sheet_id", "sheet_id, blutbuch_nummer"),
    PATIENT_FILLED_ROWS,
)

_WITH_LOOKUPS = """
    SELECT row_id, sites.entry_id AS site_entry_id, panels.entry_id AS panel_entry_id,
        recoded.* EXCLUDE (row_id) REPLACE (replacement AS sub_panel), standort
    FROM recoded
    LEFT JOIN sender_sites sites ON recoded.einsender IS NOT DISTINCT FROM sites.einsender
    LEFT JOIN subpanel_names panels ON recoded.sub_panel IS NOT DISTINCT FROM panels.sub_panel"""

_WITHOUT_LOOKUPS = """
    SELECT *, 0 AS site_entry_id, 0 AS panel_entry_id, NULL::VARCHAR AS standort FROM recoded"""

_LIST_COLUMNS = (
    "einsender sub_panel standort datatransfer befunder gen klassifizierung".split()
)


def build_cohort_ctes(
    fill: str = _FILL_ACROSS_CASES, lookups: str = _WITH_LOOKUPS
) -> str:
    return f"""
    filled AS ({fill}),
    recoded AS (
        SELECT row_id, geschlecht, blutbuch_nummer, eingang, panel_oder_segregation, sub_panel,
            coalesce({synonym("sender", "einsender")}, einsender) AS einsender,
            coalesce({synonym("reporter", "befunder")}, befunder) AS befunder,
            CASE WHEN datatransfer IN ('X', 'x') THEN 'yes' ELSE 'no' END AS datatransfer,
            nullif(coalesce({synonym("gene", "gen")}, gen), '') AS gen,
            {standard_class_sql("class_cohort")} AS klassifizierung,
            CASE WHEN bemerkung IS NULL THEN if(filled.gen IS NULL, 'in_process', 'positiv')
                 WHEN regexp_matches(bemerkung, 'negativ|neagiv|neagtiv') THEN 'negativ'
                 WHEN regexp_matches(bemerkung, 'positiv|Deletion COL4A4') THEN 'positiv'
                 ELSE bemerkung END AS outcome
        FROM filled),
    attached AS ({lookups}),
    qualifying AS (
        SELECT * FROM attached
        WHERE panel_oder_segregation = 'Exom/Nephro' AND contains(einsender, 'Auréval')
            AND NOT coalesce(contains(standort, 'Other'), false) AND outcome <> 'in_process'
            AND geschlecht IS NOT NULL AND blutbuch_nummer IS NOT NULL),
    gathered AS (
        SELECT geschlecht, blutbuch_nummer, max(eingang) AS eingang, max(outcome) AS outcome,
            {", ".join(map(_concat_values_sql, _LIST_COLUMNS))}
        FROM qualifying GROUP BY geschlecht, blutbuch_nummer),
    summary AS (
        SELECT geschlecht, blutbuch_nummer, einsender, eingang, sub_panel, standort, datatransfer,
            befunder, gen, outcome, klassifizierung,
            len(string_split(sub_panel, '; ')) AS panels_requested_count,
            if(contains(sub_panel, '; '), 'multiple', 'single') AS panels_requested
        FROM (SELECT * REPLACE ({", ".join(map(_concat_distinct_sql, _LIST_COLUMNS))}) FROM gathered))"""


COHORT_CTES = build_cohort_ctes()

FILL_DOWN_ALL_COLUMNS = _FILL_ACROSS_CASES
RECODE_CASE_ROWS = f"WITH {COHORT_CTES} SELECT * FROM recoded"
ATTACH_CURATED_LOOKUPS = f"WITH {COHORT_CTES} SELECT * FROM attached"
COHORT_SUMMARY = f"WITH {COHORT_CTES} SELECT * FROM summary"
COHORT_SUMMARY_WITHIN_CASE = (
    f"WITH {build_cohort_ctes(fill=_FILL_WITHIN_CASE)} SELECT * FROM summary"
)

COHORT_SUMMARY_MISSING_LOOKUPS = f"""
    WITH {build_cohort_ctes(lookups=_WITHOUT_LOOKUPS)} SELECT * FROM summary"""

COHORT_SORTED_EXPORT = f"""
    WITH {COHORT_CTES}
    SELECT row_number() OVER (ORDER BY geschlecht, blutbuch_nummer) AS row_rank, * FROM summary"""
