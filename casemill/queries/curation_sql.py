"""DuckDB SQL equivalents of the case table, the variant catalog and the dry-run release."""

from casemill.queries.curation import DRY_RUN_SECRET
from casemill.queries.long_table_sql import (
    FORWARD_FILL_WINDOW,
    HAS_VARIANT,
    LONG_TABLE_CTES,
    parse_date_sql,
    explode_lists_sql,
    standard_class_sql,
    strip_sql,
)

REGISTER_CASE_TABLES = f"""
    WITH {LONG_TABLE_CTES},
    intakes AS (SELECT row_id, nullif({strip_sql("eingang")}, 'nan') AS eingang FROM case_rows),
    handed_down AS (
        SELECT * REPLACE (
            last_value(eingang IGNORE NULLS) {FORWARD_FILL_WINDOW} AS eingang,
            last_value(blutbuch_nummer IGNORE NULLS) {FORWARD_FILL_WINDOW} AS blutbuch_nummer,
            last_value(panel_oder_segregation IGNORE NULLS) {FORWARD_FILL_WINDOW} AS panel_oder_segregation,
            {standard_class_sql("class_long")} AS klassifizierung)
        FROM cleaned JOIN intakes USING (row_id)),
    starts AS (
        SELECT *, row_number() OVER sheet = 1
            OR (lag(blutbuch_nummer) OVER sheet IS DISTINCT FROM blutbuch_nummer)
            OR (lag(panel_oder_segregation) OVER sheet IS DISTINCT FROM panel_oder_segregation)
            AS is_start
        FROM handed_down WINDOW sheet AS (PARTITION BY sheet_id ORDER BY row_id)),
    members AS (SELECT *, max(if(is_start, row_id, NULL)) {FORWARD_FILL_WINDOW} AS case_id FROM starts),
    found AS (
        SELECT DISTINCT case_id, gen, cdna, protein, klassifizierung
        FROM ({explode_lists_sql("members")}) WHERE {HAS_VARIANT}),
    cases AS (
        SELECT case_id, sheet_id, blutbuch_nummer, panel_oder_segregation,
            min({parse_date_sql("eingang")}) AS intake, max(befunddatum)::DATE AS reported,
            count(*) AS row_count
        FROM members GROUP BY ALL)
    SELECT case_id, sheet_id, blutbuch_nummer, panel_oder_segregation,
        CASE WHEN blutbuch_nummer <> '' THEN row_number() OVER (
            PARTITION BY blutbuch_nummer ORDER BY intake NULLS LAST, case_id) END AS case_no,
        intake AS eingang, reported AS befunddatum, row_count,
        (SELECT count(*) FROM found WHERE found.case_id = cases.case_id) AS findings
    FROM cases"""

_POSITION_PATTERN = "[0-9]{1,9}([+-][0-9]{1,9})?"


def _position(prefix: str, expr: str) -> str:
    return f"""regexp_extract({expr}, '^[0-9]+')::INT AS {prefix}_pos,
        if(regexp_full_match({expr}, '[0-9]+'), '0', regexp_extract({expr}, '[+-].*'))::INT
            AS {prefix}_offset"""


VARIANT_NOTATION_CATALOG = rf"""
    WITH {LONG_TABLE_CTES},
    written AS (
        SELECT DISTINCT gen, cdna, protein,
            CASE WHEN right(cdna, 4) IN (' het', ' hom') THEN right(cdna, 3) END AS zygosity,
            if(zygosity IS NULL, cdna, left(cdna, -4)) AS rest
        FROM all_patients WHERE cdna IS NOT NULL),
    readable AS (
        SELECT *, CASE WHEN regexp_full_match(rest,
                'c\.{_POSITION_PATTERN}(_{_POSITION_PATTERN})?([ACGT]>[ACGT]|(del|dup)[ACGT]*|(ins|delins)[ACGT]+)')
                THEN rest[3:] END AS change,
            string_split(regexp_extract(change, '[0-9_+-]+'), '_') AS places
        FROM written)
    SELECT gen, cdna, protein, zygosity,
        CASE WHEN change IS NULL THEN 'unparsed' WHEN contains(change, '>') THEN 'substitution'
            ELSE regexp_extract(change, '[a-z]+') END AS change_type,
        {_position("start", "places[1]")}, {_position("end", "places[-1]")},
        CASE WHEN change_type NOT IN ('del', 'dup') THEN regexp_extract(change, '[ACGT]+$') END
            AS new_bases,
        try_cast(regexp_extract(protein, '^p\.[A-Za-z]{{3}}([0-9]+)', 1) AS DOUBLE)
            = ceil(start_pos / 3) AS codon_matches
    FROM readable"""


def _hmac_padded_key_sql(pad: int) -> str:
    key = DRY_RUN_SECRET.encode().ljust(64, b"\0")
    return f"unhex('{bytes(byte ^ pad for byte in key).hex()}')"


PSEUDONYMOUS_STUDY_RELEASE = f"""
    WITH {LONG_TABLE_CTES},
    judged AS (
        SELECT *, CASE
            WHEN gen IS NOT NULL
                AND count(DISTINCT blutbuch_nummer) OVER (PARTITION BY gen) < 5 THEN 'gene'
            WHEN cdna IS NOT NULL
                AND count(DISTINCT blutbuch_nummer) OVER (PARTITION BY gen, cdna) < 5 THEN 'variant'
            ELSE 'none' END AS masked
        FROM exported WHERE blutbuch_nummer <> '')
    SELECT DISTINCT
        sha256({_hmac_padded_key_sql(0x5C)}
            || unhex(sha256({_hmac_padded_key_sql(0x36)} || encode(blutbuch_nummer)))) AS pseudonym,
        year(befunddatum::DATE)::INT AS report_year,
        if(masked = 'gene', NULL, gen) AS gen, if(masked = 'none', cdna, NULL) AS cdna,
        if(klassifizierung NOT IN ('Risk factor', 'VUS', 'Likely pathogenic', 'Pathogenic'),
            'Other', klassifizierung) AS klassifizierung,
        masked
    FROM judged"""
