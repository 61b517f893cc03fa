"""DuckDB SQL equivalents of the analyses that have an exact result."""

from casemill.queries.audits_sql import PATIENT_ROW_STEPS
from casemill.queries.cohort_sql import COHORT_CTES
from casemill.queries.long_table_sql import (
    FORWARD_FILL_WINDOW,
    LONG_TABLE_CTES,
    parse_date_sql,
    explode_lists_sql,
    strip_sql,
)

_VARIANT_CTES = f"""{LONG_TABLE_CTES},
    genes AS (SELECT * FROM all_patients WHERE gen IS NOT NULL AND blutbuch_nummer <> '')"""


def _count_patients_sql(label: str) -> str:
    return f"count(DISTINCT blutbuch_nummer) FILTER (klassifizierung = '{label}')"


GENE_CLASS_COUNTS = f"""
    WITH {_VARIANT_CTES}
    SELECT gen, count(DISTINCT blutbuch_nummer) AS patients,
        {_count_patients_sql("Pathogenic")} AS pathogenic,
        {_count_patients_sql("Likely pathogenic")} AS likely_pathogenic,
        {_count_patients_sql("VUS")} AS vus, {_count_patients_sql("Risk factor")} AS risk_factor
    FROM genes GROUP BY gen"""

RECURRENT_VARIANTS = f"""
    WITH {_VARIANT_CTES},
    counted AS (
        SELECT gen, cdna, count(DISTINCT blutbuch_nummer) AS patients FROM genes
        WHERE cdna IS NOT NULL GROUP BY ALL HAVING patients > 1)
    SELECT *,
        (row_number() OVER (PARTITION BY gen ORDER BY patients DESC, cdna))::INT AS variant_rank
    FROM counted QUALIFY variant_rank <= 5"""

_SEVERITY_CTES = f"""{_VARIANT_CTES},
    graded AS (
        SELECT *, list_position(
            ['Risk factor', 'VUS', 'Likely pathogenic', 'Pathogenic'], klassifizierung) AS gravity
        FROM genes WHERE cdna IS NOT NULL AND gravity > 0)"""

OUTDATED_VARIANT_REPORTS = f"""
    WITH {_SEVERITY_CTES},
    own AS (
        SELECT DISTINCT ON (gen, cdna, blutbuch_nummer) * FROM graded
        ORDER BY befunddatum DESC NULLS LAST, gravity DESC),
    latest AS (
        SELECT DISTINCT ON (gen, cdna) * FROM graded
        ORDER BY befunddatum DESC NULLS LAST, gravity DESC)
    SELECT own.blutbuch_nummer, gen, cdna, own.klassifizierung AS reported_class,
        own.befunddatum AS reported_on, latest.klassifizierung AS latest_class,
        latest.befunddatum AS latest_on,
        if(latest.gravity > 2, 'upgraded', 'downgraded') AS direction
    FROM own JOIN latest USING (gen, cdna)
    WHERE latest.befunddatum > own.befunddatum AND (latest.gravity > 2) <> (own.gravity > 2)"""

DISCORDANT_VARIANT_CLASSES = f"""
    WITH {_SEVERITY_CTES}
    SELECT gen, cdna, count(DISTINCT gravity)::INT AS class_count,
        arg_min(klassifizierung, gravity) AS mildest_class,
        arg_max(klassifizierung, gravity) AS gravest_class,
        count(DISTINCT blutbuch_nummer) AS patients,
        first(klassifizierung ORDER BY befunddatum DESC NULLS LAST, gravity DESC) AS latest_class
    FROM graded GROUP BY gen, cdna HAVING class_count > 1"""

DIAGNOSTIC_YIELD = f"""
    WITH {COHORT_CTES},
    cases AS (SELECT *, year({parse_date_sql(strip_sql("eingang"))})::INT AS intake_year FROM summary)
    SELECT ['site_year', 'site', NULL, 'all'][grouping(standort, intake_year) + 1] AS grain,
        standort, intake_year, count(*) AS case_count,
        count(*) FILTER (outcome = 'positiv') AS positive_cases,
        count(*) FILTER (outcome = 'negativ') AS negative_cases,
        positive_cases / nullif(case_count, 0) AS positive_share
    FROM cases GROUP BY ROLLUP (standort, intake_year)"""

PATIENT_TURNAROUNDS = f"""
    WITH {PATIENT_ROW_STEPS},
    earliest AS (
        SELECT min({parse_date_sql(strip_sql("eingang"))}) AS intake,
            min({parse_date_sql(strip_sql("befunddatum"))}) AS report
        FROM patient_rows GROUP BY patient)
    SELECT intake, CASE WHEN report >= intake THEN (report - intake)::INT END AS days
    FROM earliest WHERE intake IS NOT NULL"""

REPORT_TURNAROUND = f"""
    SELECT strftime(intake, '%Y-%m') AS intake_month, count(*) AS patients,
        count(days) AS reported_patients, avg(days) AS mean_days,
        list(days ORDER BY days NULLS LAST)[(count(days) * 50 + 99) // 100] AS median_days,
        list(days ORDER BY days NULLS LAST)[(count(days) * 90 + 99) // 100] AS p90_days
    FROM ({PATIENT_TURNAROUNDS}) GROUP BY intake_month"""

# Label each patient number in links(a, b) with the smallest number in its connected component.
_CONNECTED_COMPONENTS_CTES = """
    edges AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
    reach(number, origin) AS (
        SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
        UNION SELECT b, origin FROM reach JOIN edges ON a = number WHERE b > origin),
    smallest AS (SELECT number, min(origin) AS origin FROM reach GROUP BY number)"""

FAMILY_GROUPS = f"""
    WITH RECURSIVE links AS (
        SELECT {strip_sql("blutbuch_nummer")} AS a, {strip_sql("index_nummer")} AS b FROM case_rows
        WHERE regexp_matches(a, '[0-9]') AND regexp_matches(b, '[0-9]')),
    {_CONNECTED_COMPONENTS_CTES}
    SELECT number AS blutbuch_nummer, origin AS family_id,
        count(*) OVER (PARTITION BY origin) AS family_size
    FROM smallest"""

PATIENT_IDENTITY_GROUPS = f"""
    WITH RECURSIVE holders AS (
        SELECT DISTINCT
            {strip_sql("blutbuch_nummer")} AS number, {strip_sql("af_nummer")} AS accession
        FROM case_rows
        WHERE regexp_matches(number, '[0-9]') AND regexp_full_match(accession, '[0-9]+')),
    links AS (
        SELECT number AS a, lag(number) OVER (PARTITION BY accession ORDER BY number) AS b
        FROM holders),
    {_CONNECTED_COMPONENTS_CTES},
    sizes AS (
        SELECT origin, count(DISTINCT number) AS group_size, count(DISTINCT accession) AS accessions
        FROM smallest JOIN holders USING (number) GROUP BY origin)
    SELECT number AS blutbuch_nummer, origin AS group_id, group_size, accessions
    FROM smallest JOIN sizes USING (origin)"""

VARIANT_SEGREGATION = f"""
    WITH {LONG_TABLE_CTES},
    numbered AS (
        SELECT * REPLACE (last_value(blutbuch_nummer IGNORE NULLS) {FORWARD_FILL_WINDOW} AS blutbuch_nummer)
        FROM typed),
    tests AS (
        SELECT *, blutbuch_nummer AS unsplit_number FROM numbered
        WHERE regexp_matches(blutbuch_nummer, '[0-9]')),
    links AS (
        SELECT DISTINCT {strip_sql("index_nummer")} AS patient, tests.blutbuch_nummer AS tested
        FROM tests JOIN case_rows USING (row_id)
        WHERE tests.panel_oder_segregation = 'Segregation' AND patient <> tested),
    findings AS (
        SELECT DISTINCT panel_oder_segregation AS test, unsplit_number AS blutbuch_nummer, gen,
            regexp_replace(cdna, ' (het|hom)$', '') AS cdna
        FROM ({explode_lists_sql("tests")}) WHERE gen IS NOT NULL AND cdna IS NOT NULL)
    SELECT own.blutbuch_nummer, own.gen, own.cdna, count(*) AS relatives_tested,
        count(theirs.gen) AS carriers
    FROM findings own JOIN links ON patient = own.blutbuch_nummer
    LEFT JOIN findings theirs ON theirs.test = 'Segregation' AND theirs.blutbuch_nummer = tested
        AND theirs.gen = own.gen AND theirs.cdna = own.cdna
    WHERE own.test = 'Exom/Nephro' GROUP BY ALL"""

# Probability that exactly ``hits`` carriers are in the panel: the probability that only the
# first ``hits`` carriers are, multiplied by the binomial coefficient.
_HYPERGEOMETRIC_PMF = """exp(list_sum(list_transform(range(gene_carriers), lambda n: ln(
    if(n < hits, (panel_patients - n) * (gene_carriers - n) / (n + 1),
        all_patients - panel_patients - n + hits) / (all_patients - n)))))"""

GENE_PANEL_ENRICHMENT = f"""
    WITH {LONG_TABLE_CTES},
    pieces AS (
        SELECT exome.blutbuch_nummer, unnest(string_split(replacement, '; ')) AS panel
        FROM exome JOIN case_rows USING (row_id) JOIN subpanel_names USING (sub_panel)),
    referred AS (
        SELECT DISTINCT * FROM pieces
        WHERE panel <> '' AND blutbuch_nummer <> '' AND NOT contains(blutbuch_nummer, ';')),
    carried AS (
        SELECT DISTINCT blutbuch_nummer, gen
        FROM all_patients SEMI JOIN referred USING (blutbuch_nummer)
        WHERE gen IS NOT NULL AND klassifizierung IN ('Pathogenic', 'Likely pathogenic')),
    counted AS (
        SELECT p.panel AS sub_panel, g.gen,
            (SELECT count(DISTINCT blutbuch_nummer) FROM referred) AS all_patients,
            panel_patients, gene_carriers,
            (SELECT count(*) FROM referred JOIN carried USING (blutbuch_nummer)
                WHERE referred.panel = p.panel AND carried.gen = g.gen) AS panel_carriers
        FROM (SELECT panel, count(*) AS panel_patients FROM referred GROUP BY panel) p,
            (SELECT gen, count(*) AS gene_carriers FROM carried GROUP BY gen) g),
    tested AS (
        SELECT *, least(1, list_sum(list_transform(
            generate_series(panel_carriers, least(panel_patients, gene_carriers)),
            lambda hits: {_HYPERGEOMETRIC_PMF}))) AS p_value
        FROM counted),
    scaled AS (
        SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS q_value
        FROM tested)
    SELECT * REPLACE (min(q_value) OVER (ORDER BY p_value DESC) AS q_value) FROM scaled"""
