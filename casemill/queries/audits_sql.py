"""DuckDB SQL equivalents of the data-quality reports."""

from collections.abc import Iterable

from casemill.queries.cohort_sql import COHORT_CTES, PATIENT_FILLED_ROWS
from casemill.queries.long_table_sql import (
    FORWARD_FILL_WINDOW,
    HAS_VARIANT,
    LONG_TABLE_CTES,
    LONG_TABLE_SELECT_LIST,
    parse_date_sql,
    explode_lists_sql,
    items,
    strip_sql,
    synonym,
)
from casemill.queries.reports_sql import MANIFEST_CTES
from casemill.register import (
    COHORT_COLUMNS,
    LONG_TABLE_COLUMNS,
    PATIENT_FIELDS,
    TEXT_COLUMNS,
)


def _all(selects: Iterable[str]) -> str:
    return " UNION ALL ".join(selects)


_STAGES = ("before_recode", "after_recode")

_RECODING_STEPS = f"""{LONG_TABLE_CTES},
    before_recode AS (SELECT DISTINCT {LONG_TABLE_SELECT_LIST} FROM kept),
    after_recode AS (SELECT DISTINCT {LONG_TABLE_SELECT_LIST} FROM classed)"""

PATIENT_ROW_STEPS = f"""{LONG_TABLE_CTES},
    patient_rows AS (
        SELECT * FROM case_rows JOIN (
            SELECT row_id, last_value(blutbuch_nummer IGNORE NULLS) {FORWARD_FILL_WINDOW} AS patient FROM cleaned
        ) USING (row_id) WHERE patient <> '')"""

LONG_TABLE_COLUMN_PROFILE = f"WITH {_RECODING_STEPS} " + _all(
    f"""SELECT '{stage}' AS stage, '{column}' AS column_name, count({column}) AS non_null_values,
        count(DISTINCT {column}) AS distinct_values FROM {stage}"""
    for stage in _STAGES
    for column in LONG_TABLE_COLUMNS
)

ROWS_PER_PATIENT = f"""
    WITH {_RECODING_STEPS}
    SELECT * FROM (
        SELECT blutbuch_nummer, count(*) AS rows_before_recode FROM before_recode GROUP BY ALL
    ) JOIN (
        SELECT blutbuch_nummer, count(*) AS rows_after_recode, bool_or({HAS_VARIANT}) AS has_variant
        FROM after_recode GROUP BY ALL
    ) USING (blutbuch_nummer)"""

PATIENT_MULTIPLICITY = f"WITH {_RECODING_STEPS} " + _all(
    f"""SELECT '{stage}' AS stage, count(*) AS patients, avg(n) AS mean_rows, max(n) AS max_rows,
        count(*) FILTER (n > 1) AS patients_with_several
    FROM (SELECT count(*) AS n FROM {stage} WHERE blutbuch_nummer IS NOT NULL
          GROUP BY blutbuch_nummer)"""
    for stage in _STAGES
)

PATIENT_FIELD_COVERAGE = f"WITH {LONG_TABLE_CTES} " + _all(
    f"""SELECT '{column}' AS column_name, count(DISTINCT blutbuch_nummer) AS patients,
        count(DISTINCT blutbuch_nummer) FILTER ({column} IS NOT NULL) AS patients_with_value,
        100 * patients_with_value / nullif(patients, 0) AS percent_covered FROM exome"""
    for column in PATIENT_FIELDS
)

PATIENT_OVERVIEW = f"""
    WITH {LONG_TABLE_CTES}
    SELECT blutbuch_nummer, {", ".join(f"arg_min({c}, row_id) AS {c}" for c in PATIENT_FIELDS)},
        min(row_id) AS first_row_id, count(*) AS exome_rows, count(DISTINCT sheet_id) AS sheets,
        count(*) FILTER ({HAS_VARIANT}) AS variant_rows
    FROM exome WHERE blutbuch_nummer IS NOT NULL GROUP BY blutbuch_nummer"""

_FILLED_IN = {
    "panel_oder_segregation": "typed",
    "blutbuch_nummer": "exome",
    **dict.fromkeys(PATIENT_FIELDS, "completed"),
}

FILL_AUDIT = f"WITH {LONG_TABLE_CTES} " + _all(
    f"""SELECT '{column}' AS column_name, count(*) AS rows_seen,
        count(*) - count(cleaned.{column}) AS nulls_before,
        count(*) - count({cte}.{column}) AS nulls_after,
        nulls_before - nulls_after AS cells_filled, rows_seen - nulls_after AS rows_populated
    FROM {cte} JOIN cleaned USING (row_id)""" for column, cte in _FILLED_IN.items()
)

_STAGE_ROWS = {
    "input": "cleaned",
    "exome": "exome",
    "variant_or_placeholder": "kept",
    "recoded_distinct": "after_recode",
    "allowed": "distinct_allowed",
    "expanded": f"({explode_lists_sql('distinct_allowed')})",
    "final": f"(SELECT DISTINCT {LONG_TABLE_SELECT_LIST} FROM exported)",
}
_STAGE_COUNTS = _all(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count,
        count(DISTINCT blutbuch_nummer) AS patients FROM {relation}"""
    for stage_no, (stage, relation) in enumerate(_STAGE_ROWS.items(), 1)
)

LONG_TABLE_STAGE_COUNTS = f"""
    WITH {_RECODING_STEPS}, distinct_allowed AS (SELECT DISTINCT {LONG_TABLE_SELECT_LIST} FROM allowed)
    SELECT stage_no, stage, row_count,
        row_count - lag(row_count) OVER (ORDER BY stage_no) AS row_change, patients
    FROM ({_STAGE_COUNTS})"""

MISATTRIBUTED_EXOME_ROWS = f"""
    WITH {LONG_TABLE_CTES}
    SELECT row_id, sheet_id, blutbuch_nummer AS assigned_nummer, sheet_nummer,
        {HAS_VARIANT} AS has_variant
    FROM exome JOIN (
        SELECT row_id, last_value(blutbuch_nummer IGNORE NULLS) {FORWARD_FILL_WINDOW} AS sheet_nummer FROM cleaned
    ) USING (row_id)
    WHERE blutbuch_nummer IS DISTINCT FROM sheet_nummer"""

FILL_LEAK_AUDIT = f"WITH keyed AS {PATIENT_FILLED_ROWS} " + _all(
    f"""SELECT '{column}' AS column_name, count(*) AS cells_filled,
        count(*) FILTER (patient IS DISTINCT FROM blutbuch_nummer) AS cells_leaked,
        count(DISTINCT patient) FILTER (patient IS DISTINCT FROM blutbuch_nummer)
            AS patients_affected
    FROM (
        SELECT blutbuch_nummer AS patient, {column} IS NULL AS blank,
            max(row_id) FILTER ({column} IS NOT NULL) {FORWARD_FILL_WINDOW} AS source
        FROM keyed
    ) JOIN keyed ON row_id = source WHERE blank"""
    for column in COHORT_COLUMNS
    if column != "blutbuch_nummer"
)


def _item_count_sql(column: str) -> str:
    return f"if({column} IS NULL, 0, len({items(column)}))::INT"


UNEVEN_VARIANT_LISTS = f"""
    WITH {LONG_TABLE_CTES},
    counted AS (
        SELECT row_id, sheet_id, {_item_count_sql("gen")} AS gen_items,
            {_item_count_sql("cdna")} AS cdna_items, {_item_count_sql("protein")} AS protein_items,
            {_item_count_sql("klassifizierung")} AS class_items
        FROM cleaned),
    listed AS (SELECT *, [gen_items, cdna_items, protein_items, class_items] AS sizes FROM counted)
    SELECT * EXCLUDE (sizes) FROM listed
    WHERE len(list_filter(sizes, lambda size: size > 1 AND size < list_max(sizes))) > 0
        OR (cdna_items > 0 AND protein_items > 0 AND cdna_items <> protein_items)"""

DATE_CELL_AUDIT = f"""
    WITH dates AS (
        SELECT sheet_id, column_name, {strip_sql("cell")} AS text, {parse_date_sql("text")} AS day,
            cell >= '2022-01-01' AS as_text, coalesce(day >= DATE '2022-01-01', false) AS as_day
        FROM case_rows UNPIVOT (cell FOR column_name IN (eingang, befunddatum)))
    SELECT sheet_id, column_name,
        count(day) FILTER (contains(text, '-')) AS iso_cells,
        count(day) FILTER (NOT contains(text, '-')) AS day_first_cells,
        count(*) - count(day) AS unreadable_cells,
        count(*) FILTER (as_text AND NOT as_day) AS wrongly_passed,
        count(*) FILTER (as_day AND NOT as_text) AS wrongly_failed
    FROM dates GROUP BY ALL"""

REPEATED_CASE_ROWS = f"""
    WITH written AS (
        SELECT * REPLACE (last_value(blutbuch_nummer IGNORE NULLS) {FORWARD_FILL_WINDOW} AS blutbuch_nummer)
        FROM case_rows WHERE coalesce({", ".join(TEXT_COLUMNS)}) IS NOT NULL)
    SELECT row_id, min(row_id) OVER equal AS first_row_id, blutbuch_nummer,
        count(*) OVER equal AS occurrences
    FROM written WINDOW equal AS (PARTITION BY {", ".join(TEXT_COLUMNS)})
    QUALIFY row_id > first_row_id"""

PATIENT_FIELD_CONFLICTS = f"""
    WITH {PATIENT_ROW_STEPS},
    stated AS (
        SELECT patient, row_id, column_name, {strip_sql("cell")} AS text
        FROM patient_rows UNPIVOT (cell FOR column_name IN (geschlecht, geburtsjahr, af_nummer)))
    SELECT patient AS blutbuch_nummer, column_name, count(DISTINCT text) AS distinct_values,
        arg_min(text, row_id) AS first_value, arg_max(text, row_id) AS last_value
    FROM stated WHERE text NOT IN ('', 'nan') GROUP BY ALL HAVING distinct_values > 1"""

ALLOW_LIST_RECONCILIATION = f"""
    WITH {LONG_TABLE_CTES},
    listed AS (
        SELECT {strip_sql("blutbuch_nummer")} AS number, count(*) AS entries FROM allow_list
        GROUP BY ALL),
    tested AS (SELECT blutbuch_nummer AS number, count(*) AS tests FROM exome GROUP BY ALL)
    SELECT number AS blutbuch_nummer, coalesce(entries, 0) AS list_entries,
        coalesce(tests, 0) AS exome_rows,
        CASE WHEN entries > 0 AND tests > 0 THEN 'exported' WHEN tests > 0 THEN 'not_listed'
             WHEN number IN (SELECT cleaned.blutbuch_nummer FROM cleaned) THEN 'no_exome'
             ELSE 'unknown' END AS status
    FROM listed FULL JOIN tested USING (number) WHERE number IS NOT NULL"""

EXACT_REGISTER_PROFILE = _all(
    f"""SELECT '{column}' AS column_name, coalesce(year(received_at)::VARCHAR, 'all') AS period,
        count({column}) AS non_null_values, count(DISTINCT {column}) AS distinct_values
    FROM case_rows GROUP BY ROLLUP (year(received_at))"""
    for column in TEXT_COLUMNS
)

UNMAPPED_SPELLINGS = f"""
    WITH {LONG_TABLE_CTES}, {COHORT_CTES},
    uncovered AS (
        SELECT 'klassifizierung' AS column_name, written_class AS spelling, row_id FROM classified
        WHERE class_source = 'unmatched' AND written_class NOT IN (
            SELECT output_value FROM recode_rules WHERE rule_set = 'class_long')
        UNION ALL SELECT 'einsender', einsender, row_id
        FROM recoded ANTI JOIN sender_sites USING (einsender)
        UNION ALL SELECT 'sub_panel', sub_panel, row_id
        FROM recoded ANTI JOIN subpanel_names USING (sub_panel))
    SELECT column_name, spelling, count(*) AS row_count, min(row_id) AS first_row_id
    FROM uncovered WHERE spelling IS NOT NULL GROUP BY ALL"""

RECODE_RULE_USAGE = """
    WITH written AS (
        SELECT rule_set, input_value, count(*) AS cells FROM (
            SELECT klassifizierung AS class_long, klassifizierung AS class_cohort,
                einsender AS sender, befunder AS reporter, gen AS gene FROM case_rows
        ) UNPIVOT (input_value FOR rule_set IN (class_long, class_cohort, sender, reporter, gene))
        GROUP BY ALL)
    SELECT rule_id, rule_set, input_value, coalesce(cells, 0) AS matching_cells,
        CASE WHEN rule_id = min(rule_id) OVER same THEN if(cells > 0, 'used', 'unused')
             WHEN output_value = arg_min(output_value, rule_id) OVER same THEN 'repeated'
             ELSE 'conflicting' END AS status
    FROM recode_rules LEFT JOIN written USING (rule_set, input_value)
    WINDOW same AS (PARTITION BY rule_set, input_value)"""

CLASS_RULE_SET_DISAGREEMENTS = f"""
    WITH {LONG_TABLE_CTES},
    labelled AS (
        SELECT klassifizierung AS spelling, sheet_id,
            coalesce({synonym("class_long", "klassifizierung")}, klassifizierung) AS long_label,
            coalesce({synonym("class_cohort", "klassifizierung")}, klassifizierung) AS cohort_label
        FROM cleaned)
    SELECT spelling, long_label, cohort_label, count(*) AS row_count,
        count(DISTINCT sheet_id) AS sheets
    FROM labelled WHERE long_label <> cohort_label GROUP BY ALL"""


def _remap_to_ascii_sql(expr: str) -> str:
    """Remap characters to a per-pair ASCII alphabet, as DuckDB measures edit distance in bytes."""
    chars = f"string_split({expr}, '')"
    ascii_chars = (
        f"list_transform({chars}, lambda letter: chr(list_position(alphabet, letter)))"
    )
    return f"if({expr} = '', '', array_to_string({ascii_chars}, ''))"


SUGGEST_SENDER_ALIASES = f"""
    WITH unknown_senders AS (
        SELECT einsender AS spelling, count(*) AS row_count
        FROM case_rows ANTI JOIN sender_sites USING (einsender)
        WHERE einsender IS NOT NULL AND einsender NOT IN (
            SELECT input_value FROM recode_rules WHERE rule_set = 'sender')
        GROUP BY ALL),
    pairs AS (
        SELECT spelling, einsender,
            list_distinct(string_split(spelling || einsender, '')) AS alphabet
        FROM unknown_senders JOIN sender_sites ON abs(length(spelling) - length(einsender)) <= 2),
    nearest AS (
        SELECT spelling, einsender AS suggestion, levenshtein(
            {_remap_to_ascii_sql("spelling")}, {_remap_to_ascii_sql("einsender")}
        )::INT AS distance
        FROM pairs WHERE distance <= 2
        QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, suggestion) = 1)
    SELECT * FROM unknown_senders LEFT JOIN nearest USING (spelling)"""

REPORT_COUNTS_BY_YEAR = f"""
    WITH {MANIFEST_CTES}
    SELECT in_years.year_folder::INT AS report_year,
        count(*) FILTER (ends_with(path, '.pdf')) AS pdf_files,
        count(catalogued.rest) AS catalogued_files, count(manifest.rest) AS selected_files,
        coalesce(sum(manifest.size_bytes), 0)::BIGINT AS selected_bytes
    FROM in_years LEFT JOIN catalogued USING (path) LEFT JOIN manifest USING (path) GROUP BY ALL"""

REPORT_RECONCILIATION = f"""
    WITH {MANIFEST_CTES},
    members AS (SELECT DISTINCT blutbuch_nummer, true AS in_cohort FROM summary)
    SELECT blutbuch_nummer, count(path) AS reports, max(modified_at) AS latest_report_at,
        CASE WHEN in_cohort THEN if(count(path) > 0, 'matched', 'report_missing')
             WHEN blutbuch_nummer IN (SELECT case_rows.blutbuch_nummer FROM case_rows)
                THEN 'outside_cohort'
             ELSE 'unknown_patient' END AS status
    FROM (SELECT * FROM members FULL JOIN catalogued USING (blutbuch_nummer))
    GROUP BY blutbuch_nummer, in_cohort"""

REPORT_NAME_COLLISIONS = f"""
    WITH {MANIFEST_CTES}
    SELECT string_split(path, '/')[-1] AS file_name, count(*) AS file_count,
        count(DISTINCT blutbuch_nummer) AS patients,
        count(DISTINCT file_content) AS distinct_contents
    FROM manifest GROUP BY ALL HAVING count(*) > 1"""

TRANSFERS_WITHOUT_SHARING_MARK = f"""
    WITH {MANIFEST_CTES}, ticked AS (SELECT * FROM {PATIENT_FILLED_ROWS} WHERE datatransfer IN ('X', 'x'))
    SELECT blutbuch_nummer, count(*) AS due_reports, sum(size_bytes)::BIGINT AS due_bytes
    FROM manifest ANTI JOIN ticked USING (blutbuch_nummer) GROUP BY ALL"""

CUTOFF_MISJUDGED_PATIENTS = f"""
    WITH {MANIFEST_CTES},
    judged AS (
        SELECT blutbuch_nummer, max(eingang) AS latest_eingang,
            max({parse_date_sql(strip_sql("eingang"))}) AS latest_intake,
            blutbuch_nummer IN (SELECT recent.blutbuch_nummer FROM recent) AS selected
        FROM qualifying GROUP BY blutbuch_nummer)
    SELECT blutbuch_nummer, latest_eingang, latest_intake,
        if(selected, 'wrongly_selected', 'wrongly_left_out') AS verdict, count(path) AS reports
    FROM judged LEFT JOIN catalogued USING (blutbuch_nummer)
    WHERE selected <> coalesce(latest_intake >= DATE '2022-01-01', false) GROUP BY ALL"""
