"""Test audits and analyses on a small register against hand-computed expected rows."""

from datetime import date, datetime

import pytest

from casemill.queries import analyses, audits, long_table
from tests.helpers import DEFAULT_TIMESTAMP, assert_same_rows, case_rows, write_tables

_ = None
EXOME, SEGREGATION = "Exom/Nephro", "Segregation"
NORTH, SOUTH = "Nord Auréval", "Süd Auréval"

# All patients, senders and findings are synthetic test data. Row IDs start at 1.
COLUMNS = (
    "blutbuch_nummer panel_oder_segregation gen cdna klassifizierung befunddatum af_nummer "
    "eingang geschlecht einsender bemerkung datatransfer index_nummer protein"
)
SHEET_ROWS = [
    (
        "A1",
        EXOME,
        "G",
        "c.1",
        "3",
        "2022-03-11",
        "11",
        "2022-03-01",
        "w",
        NORTH,
        "positiv",
        "x",
    ),
    (_, _, "G", "c.1", "VUS"),
    ("B2", _, "G", "c.1", "5", "5.4.2023", "11", "5.3.2019", "m"),
    ("C3", SEGREGATION, "G", "c.1 het", _, _, "33", _, "w", _, _, _, "A1"),
    (
        _,
        EXOME,
        "H",
        "c.2;c.3;c.4",
        "odd",
        _,
        _,
        _,
        "m",
        "Nort Auréval",
        _,
        _,
        _,
        "p.2;p.3",
    ),
    ("D4", _, _, _, _, _, _, "05.03.2023", "w", SOUTH, "negativ"),
    ("E5", SEGREGATION, _, _, _, "2022-03-31", _, "2022-03-01", _, _, _, _, "A1"),
    ("A1", _, "G", "c.1", "VUS"),
]
LATE_ROW_ID = 6
FILE_CONTENTS = {
    "2022/A1_x/Befund.pdf": b"a",
    "2023/B2_y/Befund.pdf": b"bb",
    "2023/D4_z/Befund.pdf": b"d",
    "2023/Z9/Befund.pdf": b"z",
    "2023/E5/Befund 2.pdf": b"e",
    "2023/E5/Laufzettel.pdf": b"",
}

B2_FIELDS = ("B2", "11", EXOME, _, _, "2023-04-05")
D4_ROW = ("D4", _, EXOME, "negativ", _, _, _, _, _, _)
ALL_NULL_COLUMNS = ("geburtsjahr", "sub_panel", "klinik", "befunder")

EXPECTED = {
    audits.long_table_stage_counts: [
        (1, "input", 8, _, 5),
        (2, "exome", 5, -3, 3),
        (3, "variant_or_placeholder", 5, 0, 3),
        (4, "recoded_distinct", 4, -1, 3),
        (5, "allowed", 2, -2, 1),
        (6, "expanded", 4, 2, 1),
        (7, "final", 4, 0, 1),
    ],
    audits.long_table_column_profile: [
        (stage, column, *counts)
        for column, stage_counts in {
            "blutbuch_nummer": [(5, 3), (4, 3)],
            "af_nummer": [(4, 1), (3, 1)],
            "panel_oder_segregation": [(5, 1), (4, 1)],
            "bemerkung": [(3, 2), (2, 2)],
            "variant_explains_phenotype": [(0, 0), (0, 0)],
            "befunddatum": [(4, 2), (3, 2)],
            "gen": [(4, 2), (3, 2)],
            "cdna": [(4, 2), (3, 2)],
            "protein": [(1, 1), (1, 1)],
            "klassifizierung": [(4, 4), (3, 3)],
        }.items()
        for stage, counts in zip(("before_recode", "after_recode"), stage_counts)
    ],
    audits.rows_per_patient: [
        ("A1", 2, 1, True),
        ("B2", 2, 2, True),
        ("D4", 1, 1, False),
    ],
    audits.patient_multiplicity: [
        ("before_recode", 3, 5 / 3, 2, 2),
        ("after_recode", 3, 4 / 3, 2, 1),
    ],
    audits.patient_field_coverage: [
        *[
            (column, 3, 2, 200 / 3)
            for column in ("af_nummer", "bemerkung", "befunddatum")
        ],
        ("variant_explains_phenotype", 3, 0, 0.0),
    ],
    audits.fill_audit: [
        ("panel_oder_segregation", 8, 4, 0, 4, 8),
        ("blutbuch_nummer", 5, 2, 0, 2, 5),
        ("af_nummer", 5, 3, 1, 2, 4),
        ("bemerkung", 5, 3, 2, 1, 3),
        ("variant_explains_phenotype", 5, 5, 5, 0, 0),
        ("befunddatum", 5, 3, 1, 2, 4),
    ],
    audits.patient_overview: [
        ("A1", "11", "positiv", _, "2022-03-11", 1, 2, 1, 2),
        ("B2", "11", _, _, "2023-04-05", 3, 2, 1, 2),
        ("D4", _, "negativ", _, _, 6, 1, 1, 0),
    ],
    audits.misattributed_exome_rows: [(5, 1, "B2", "C3", True)],
    audits.fill_leak_audit: [
        *[(column, 0, 0, 0) for column in ALL_NULL_COLUMNS],
        ("panel_oder_segregation", 4, 3, 3),
        ("gen", 2, 2, 2),
        ("cdna", 2, 2, 2),
        ("klassifizierung", 3, 3, 3),
        ("befunddatum", 5, 4, 3),
        ("af_nummer", 5, 3, 3),
        ("eingang", 4, 3, 2),
        ("geschlecht", 3, 2, 2),
        ("einsender", 5, 4, 4),
        ("bemerkung", 6, 5, 4),
        ("datatransfer", 7, 5, 4),
        ("index_nummer", 3, 2, 2),
        ("protein", 3, 3, 3),
    ],
    audits.uneven_variant_lists: [(5, 1, 1, 3, 2, 1)],
    audits.date_cell_audit: [
        (1, "eingang", 2, 2, 0, 1, 1),
        (1, "befunddatum", 2, 1, 0, 0, 0),
    ],
    audits.repeated_case_rows: [(8, 2, "A1", 2)],
    audits.patient_field_conflicts: [("C3", "geschlecht", 2, "w", "m")],
    audits.allow_list_reconciliation: [
        ("A1", 0, 2, "not_listed"),
        ("B2", 2, 2, "exported"),
        ("C3", 1, 0, "no_exome"),
        ("D4", 0, 1, "not_listed"),
        ("Z9", 1, 0, "unknown"),
    ],
    audits.unmapped_spellings: [
        ("klassifizierung", "odd", 1, 5),
        ("einsender", "Nort Auréval", 1, 5),
    ],
    audits.recode_rule_usage: [
        (1, "class_long", "3", 1, "used"),
        (2, "class_long", "5", 1, "used"),
        (3, "class_long", "5", 1, "conflicting"),
        (4, "class_long", "3", 1, "repeated"),
        (5, "class_cohort", "3", 1, "used"),
        (6, "gene", "K", 0, "unused"),
    ],
    audits.class_rule_set_disagreements: [("5", "Pathogenic", "5", 1, 1)],
    audits.suggest_sender_aliases: [("Nort Auréval", 1, NORTH, 1)],
    audits.report_counts_by_year: [(2022, 1, 1, 1, 1), (2023, 5, 4, 1, 2)],
    audits.report_reconciliation: [
        *[(patient, 1, DEFAULT_TIMESTAMP, "matched") for patient in ("A1", "B2", "D4")],
        ("C3", 0, _, "report_missing"),
        ("E5", 1, DEFAULT_TIMESTAMP, "outside_cohort"),
        ("Z9", 1, DEFAULT_TIMESTAMP, "unknown_patient"),
    ],
    audits.report_name_collisions: [("Befund.pdf", 2, 2, 2)],
    audits.transfers_without_sharing_mark: [("B2", 1, 2)],
    audits.cutoff_misjudged_patients: [
        ("B2", "5.3.2019", date(2019, 3, 5), "wrongly_selected", 1),
        ("C3", "5.3.2019", date(2019, 3, 5), "wrongly_selected", 0),
        ("D4", "05.03.2023", date(2023, 3, 5), "wrongly_left_out", 1),
    ],
    analyses.gene_class_counts: [("G", 2, 1, 0, 1, 0), ("H", 1, 0, 0, 0, 0)],
    analyses.recurrent_variants: [("G", "c.1", 2, 1)],
    analyses.discordant_variant_classes: [
        ("G", "c.1", 2, "VUS", "Pathogenic", 2, "Pathogenic")
    ],
    analyses.outdated_variant_reports: [
        ("A1", "G", "c.1", "VUS", "2022-03-11", "Pathogenic", "2023-04-05", "upgraded")
    ],
    analyses.diagnostic_yield: [
        ("site_year", "North", 2022, 1, 1, 0, 1.0),
        ("site_year", "North", 2019, 1, 1, 0, 1.0),
        ("site_year", _, 2019, 1, 1, 0, 1.0),
        ("site_year", "South", 2023, 1, 0, 1, 0.0),
        ("site", "North", _, 2, 2, 0, 1.0),
        ("site", _, _, 1, 1, 0, 1.0),
        ("site", "South", _, 1, 0, 1, 0.0),
        ("all", _, _, 4, 3, 1, 0.75),
    ],
    analyses.report_turnaround: [
        ("2019-03", 1, 1, 1492.0, 1492, 1492),
        ("2022-03", 2, 2, 20.0, 10, 30),
        ("2023-03", 1, 0, _, _, _),
    ],
    analyses.variant_segregation: [("A1", "G", "c.1", 2, 1)],
    analyses.family_groups: [(patient, "A1", 3) for patient in ("A1", "C3", "E5")],
    analyses.patient_identity_groups: [
        (patient, "A1", 2, 1) for patient in ("A1", "B2")
    ],
    long_table.long_table_preview: [
        (1, *B2_FIELDS, "G", "c.1", _, "Pathogenic"),
        (2, *B2_FIELDS, "H", "c.2", "p.2", "odd"),
        (3, *B2_FIELDS, "H", "c.3", "p.3", "odd"),
        (4, *B2_FIELDS, "H", "c.4", "p.3", "odd"),
    ],
    long_table.long_table_snapshot_diff: [("added", *D4_ROW)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rows = case_rows(COLUMNS, SHEET_ROWS)
    rows[LATE_ROW_ID - 1]["received_at"] = datetime(2025, 2, 1)
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        case_rows=rows,
        allow_list=zip(["B2", " B2", "C3", "Z9"]),
        recode_rules=[
            (1, "class_long", "3", "VUS"),
            (2, "class_long", "5", "Pathogenic"),
            (3, "class_long", "5", "VUS"),
            (4, "class_long", "3", "VUS"),
            (5, "class_cohort", "3", "VUS"),
            (6, "gene", "K", "G"),
        ],
        sender_sites=[(1, NORTH, "North"), (2, SOUTH, "South")],
        report_files=[
            (f"/befunde/{p}", DEFAULT_TIMESTAMP, len(data), data)
            for p, data in FILE_CONTENTS.items()
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, folder, job):
    assert_same_rows(job(spark, folder), EXPECTED[job])
