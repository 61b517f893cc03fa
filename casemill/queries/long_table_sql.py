"""DuckDB reference SQL for the long-table queries, using simple windows not tuned for scale.

Constants ending in ``_CTES`` are common table expressions reused by other statements.
"""

from casemill.register import LONG_TABLE_COLUMNS, PATIENT_FIELDS, VARIANT_COLUMNS

LONG_TABLE_SELECT_LIST = ", ".join(LONG_TABLE_COLUMNS)
HAS_VARIANT = f"coalesce({', '.join(VARIANT_COLUMNS)}) IS NOT NULL"
FORWARD_FILL_WINDOW = (
    "OVER (PARTITION BY sheet_id ORDER BY row_id ROWS UNBOUNDED PRECEDING)"
)

_WHITESPACE_PATTERN = r"[\pZ\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_date_sql(expr: str) -> str:
    time_pattern = r"( ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{6})?)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '[1-9]\d\d\d-\d\d-\d\d{time_pattern}')
            THEN try_cast(left({expr}, 10) AS DATE)
        WHEN regexp_full_match({expr}, '\d\d?\.\d\d?\.[1-9]\d\d\d')
            THEN try_strptime({expr}, '%d.%m.%Y')::DATE END"""


def synonym(rule_set: str, expr: str) -> str:
    return f"""(SELECT arg_min(output_value, rule_id) FROM recode_rules
        WHERE rule_set = '{rule_set}' AND input_value = {expr})"""


FALLBACK_CLASS = """(SELECT arg_min(output_value, rule_id) FROM variant_rules
    WHERE (match_column = 'cdna' AND list_contains(match_values, cdna))
       OR (match_column = 'gen' AND list_contains(match_values, gen)))"""


def standard_class_sql(rule_set: str) -> str:
    return f"coalesce({synonym(rule_set, 'klassifizierung')}, klassifizierung, {FALLBACK_CLASS})"


def items(column: str) -> str:
    trimmed_items = f"list_transform(string_split({column}, ';'), lambda piece: {strip_sql('piece')})"
    non_empty_items = f"list_filter({trimmed_items}, lambda item: item <> '')"
    return f"if(contains({column}, ';') AND len({non_empty_items}) > 0, {non_empty_items}, [{column}])"


def explode_lists_sql(table: str) -> str:
    list_exprs = ", ".join(f"{items(c)} AS {c}" for c in LONG_TABLE_COLUMNS)
    max_length = f"greatest({', '.join(f'len({c})' for c in LONG_TABLE_COLUMNS)})"
    item_exprs = ", ".join(
        f"{c}[least(item_no, len({c}))] AS {c}" for c in LONG_TABLE_COLUMNS
    )
    return f"""SELECT * REPLACE ({item_exprs}) FROM (
        SELECT *, unnest(generate_series(1, {max_length}))::INT AS item_no
        FROM (SELECT * REPLACE ({list_exprs}) FROM {table}))"""


def _cleaned(column: str) -> str:
    trimmed = strip_sql(column)
    if column == "befunddatum":
        return f"({parse_date_sql(trimmed)})::VARCHAR"
    null_tokens = (
        "'', 'nan', 'NaN', 'null', 'NULL'" if column in VARIANT_COLUMNS else "'nan'"
    )
    return f"CASE WHEN {trimmed} NOT IN ({null_tokens}) THEN {trimmed} END"


def _fill_within_patient_sql(column: str) -> str:
    first_non_null = f"arg_min({column}, row_id) OVER (PARTITION BY blutbuch_nummer)"
    return f"coalesce({column}, CASE WHEN blutbuch_nummer IS NOT NULL THEN {first_non_null} END)"


_LONG_CLASS = standard_class_sql("class_long")


def build_long_table_ctes(
    source_table: str = "case_rows", class_expr: str = _LONG_CLASS
) -> str:
    return f"""
    cleaned AS (
        SELECT row_id, sheet_id, {", ".join(f"{_cleaned(c)} AS {c}" for c in LONG_TABLE_COLUMNS)}
        FROM {source_table}),
    typed AS (
        SELECT * REPLACE (
            last_value(panel_oder_segregation IGNORE NULLS) {FORWARD_FILL_WINDOW} AS panel_oder_segregation)
        FROM cleaned),
    exome AS (
        SELECT * REPLACE (last_value(blutbuch_nummer IGNORE NULLS) {FORWARD_FILL_WINDOW} AS blutbuch_nummer)
        FROM typed WHERE panel_oder_segregation = 'Exom/Nephro'),
    completed AS (
        SELECT * EXCLUDE (sheet_id)
            REPLACE ({", ".join(f"{_fill_within_patient_sql(c)} AS {c}" for c in PATIENT_FIELDS)})
        FROM exome),
    kept AS (
        SELECT *, NOT ({HAS_VARIANT}) AS is_placeholder FROM completed
        WINDOW patient AS (PARTITION BY blutbuch_nummer)
        QUALIFY {HAS_VARIANT}
            OR (NOT bool_or({HAS_VARIANT}) OVER patient AND row_id = min(row_id) OVER patient)),
    classed AS (SELECT * REPLACE ({class_expr} AS klassifizierung) FROM kept),
    all_patients AS (SELECT DISTINCT {LONG_TABLE_SELECT_LIST} FROM ({explode_lists_sql("classed")})),
    allowed AS (
        SELECT * FROM classed
        WHERE blutbuch_nummer IN (SELECT {strip_sql("blutbuch_nummer")} FROM allow_list)),
    exported AS ({explode_lists_sql("allowed")}),
    classified AS (
        SELECT row_id, gen, cdna, protein, klassifizierung AS written_class,
            {class_expr} AS klassifizierung,
            CASE WHEN {synonym("class_long", "klassifizierung")} IS NOT NULL THEN 'synonym'
                 WHEN cleaned.klassifizierung IS NOT NULL THEN 'unmatched'
                 WHEN {FALLBACK_CLASS} IS NOT NULL THEN 'fallback'
                 ELSE 'none' END AS class_source
        FROM cleaned WHERE {HAS_VARIANT})"""


LONG_TABLE_CTES = build_long_table_ctes()

CLEAN_CASE_CELLS = f"WITH {LONG_TABLE_CTES} SELECT * FROM cleaned"
SELECT_EXOME_ROWS = f"WITH {LONG_TABLE_CTES} SELECT * FROM exome"
FILL_WITHIN_PATIENT = f"WITH {LONG_TABLE_CTES} SELECT * FROM completed"
VARIANT_OR_PLACEHOLDER_ROWS = f"WITH {LONG_TABLE_CTES} SELECT * FROM kept"
CLASSIFY_VARIANTS = f"WITH {LONG_TABLE_CTES} SELECT * FROM classified"
LONG_TABLE_ALL_PATIENTS = f"WITH {LONG_TABLE_CTES} SELECT * FROM all_patients"
LONG_TABLE_VARIANTS_ONLY = f"{LONG_TABLE_ALL_PATIENTS} WHERE {HAS_VARIANT}"
LONG_TABLE_EXPORT = (
    f"WITH {LONG_TABLE_CTES} SELECT DISTINCT {LONG_TABLE_SELECT_LIST} FROM exported"
)

EXPAND_SEMICOLON_LISTS = f"""
    WITH {LONG_TABLE_CTES} SELECT row_id, item_no, {LONG_TABLE_SELECT_LIST} FROM ({explode_lists_sql("cleaned")})"""

_KEY_FIRST_ROWS = f"""(SELECT * REPLACE (
    last_value({_cleaned("blutbuch_nummer")} IGNORE NULLS) {FORWARD_FILL_WINDOW} AS blutbuch_nummer)
    FROM case_rows)"""

LONG_TABLE_KEY_FIRST = (
    f"WITH {build_long_table_ctes(_KEY_FIRST_ROWS)} SELECT * FROM all_patients"
)

LONG_TABLE_PREVIEW = f"""
    WITH {LONG_TABLE_CTES},
    placed AS (
        SELECT *, row_number() OVER (ORDER BY is_placeholder, row_id, item_no) AS place
        FROM exported)
    SELECT (row_number() OVER (ORDER BY min(place)))::INT AS row_rank, {LONG_TABLE_SELECT_LIST}
    FROM placed GROUP BY {LONG_TABLE_SELECT_LIST} ORDER BY row_rank LIMIT 10"""

CSV_SNAPSHOT_ROUND_TRIP = f"""
    SELECT row_id, {", ".join(f"nullif({c}, '') AS {c}" for c in LONG_TABLE_COLUMNS)}
    FROM case_rows"""

_EARLIER_ROWS = "(SELECT * FROM case_rows WHERE received_at < TIMESTAMP '2025-01-01')"
_SNAPSHOT_CTES = f"""
    earlier AS (WITH {build_long_table_ctes(_EARLIER_ROWS)} SELECT * FROM all_patients),
    today AS ({LONG_TABLE_ALL_PATIENTS})"""

LONG_TABLE_SNAPSHOT_DIFF = f"""
    WITH {_SNAPSHOT_CTES}
    SELECT 'added' AS change_type, * FROM (FROM today EXCEPT FROM earlier)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT FROM today)"""

LONG_TABLE_UPSERT = f"""
    WITH {_SNAPSHOT_CTES}
    SELECT *, false AS in_first_load FROM (FROM today EXCEPT FROM earlier)
    UNION ALL SELECT *, true FROM (FROM today INTERSECT FROM earlier)"""

_LENGTH_EXPRESSIONS = [
    f"coalesce(length({column}), 0)" for column in LONG_TABLE_COLUMNS
]

WORKBOOK_SHARD_SIZES = f"""
    WITH {LONG_TABLE_CTES}
    SELECT coalesce(left(befunddatum, 4), 'undated') AS shard, count(*) AS data_rows,
        sum({" + ".join(f"sign({length})" for length in _LENGTH_EXPRESSIONS)})::BIGINT AS filled_cells,
        sum({" + ".join(_LENGTH_EXPRESSIONS)})::BIGINT AS text_length
    FROM all_patients GROUP BY shard"""
