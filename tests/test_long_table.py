"""Test the long-table job on a hand-written sheet with manually computed expected results."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from casemill import cli
from casemill.errors import (
    ConfigError,
    MissingColumnsError,
    MissingInputError,
    UnreadableInputError,
)
from casemill.operators.recode import (
    ClassRules,
    build_fallback_table,
    build_synonym_table,
)
from casemill.plans.config import export_from_config, load_config, parse_config
from casemill.plans.export import export_long_table, store_long_table
from casemill.plans.long_table import LongTable
from casemill.register import PATIENT_ID, TEST_TYPE
from casemill.sinks.snapshots import Snapshot
from casemill.sources.tables import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    case_rows,
    read_csv_rows,
    read_file_tree,
    make_df,
    write_tables,
)
from tests.xlsx_files import get_grid_rows, read_grid, workbook

EXAMPLE_CONFIG = Path(__file__).parents[1] / "examples" / "long_table.json"

_ = None
EXOME = "Exom/Nephro"

# The patients and findings are synthetic test data.
COLUMNS = (
    "blutbuch_nummer af_nummer panel_oder_segregation gen cdna protein klassifizierung "
    "bemerkung variant_explains_phenotype befunddatum"
)
SHEET_ROWS = [
    ("K-00", "AF0", _, "G0", _, _, "Klasse V"),
    (_, _, EXOME, "G9", _, _, "Klasse I"),
    (_, "AF9"),
    (
        " K-01 ",
        _,
        _,
        "G1",
        "c.1A>G",
        "p.A1G",
        "Klasse IV",
        "positiv",
        "yes",
        "2023-03-05 00:00:00",
    ),
    (_, "AF1", _, "G1", "c.1A>G", "p.A1G", "Klasse 4"),
    (
        _,
        "AF2",
        _,
        "G2",
        "c.2C>T; c.3G>A;c.4T>C",
        "p.B2; p.C3",
        "Klasse III",
        _,
        _,
        "offen",
    ),
    ("K-02", "AF3", "Segregation", "G3"),
    (_, _, _, "G4"),
    (_, _, EXOME, "G5", "c.1889T>C"),
    ("K-03",),
    (_, "AF4", _, " null ", " ", _, _, "negativ", _, "1.4.2023"),
    ("K-04", "AF5", _, "G6", "c.5del;c.5del;", ";", "Klasse V; Klasse V", " "),
]
FIRST_VALUES = (EXOME, "positiv", "yes", "2023-03-05")
MISATTRIBUTED_ROW = ("K-01", "AF1", *FIRST_VALUES, "G5", "c.1889T>C", _, "Risk factor")
OTHER_ROWS = [
    ("K-01", "AF1", *FIRST_VALUES, "G1", "c.1A>G", "p.A1G", "Likely pathogenic"),
    ("K-01", "AF2", *FIRST_VALUES, "G2", "c.2C>T", "p.B2", "VUS"),
    ("K-01", "AF2", *FIRST_VALUES, "G2", "c.3G>A", "p.C3", "VUS"),
    ("K-01", "AF2", *FIRST_VALUES, "G2", "c.4T>C", "p.C3", "VUS"),
    ("K-04", "AF5", EXOME, "", _, _, "G6", "c.5del", ";", "Klasse V"),
    ("K-03", "AF4", EXOME, "negativ", _, "2023-04-01", _, _, _, _),
]
PATIENT_ALLOWLIST = [" K-01", "K-03", "K-03", "K-04", _, "K-99"]
EXPECTED_EXPORT_ROWS = [*OTHER_ROWS[:4], MISATTRIBUTED_ROW, *OTHER_ROWS[4:]]


@pytest.fixture(scope="module")
def sheets(spark):
    return make_df(spark, SCHEMAS["case_rows"], case_rows(COLUMNS, SHEET_ROWS)[::-1])


@pytest.fixture(scope="module")
def rules(spark):
    return ClassRules(
        build_synonym_table(
            spark,
            [(["Klasse III"], "VUS"), (["Klasse IV", "Klasse 4"], "Likely pathogenic")]
            + [(["Klasse V"], "Pathogenic")],
        ),
        build_fallback_table(spark, [("cdna", ["c.1889T>C"], "Risk factor")]),
    )


def write_config(folder: Path, paths: dict, **overrides) -> str:
    config = json.loads(EXAMPLE_CONFIG.read_text("utf-8")) | overrides
    defaults = {
        "output_directory": str(folder / "out"),
        "output_filename_prefix": "long",
    }
    defaults["allow_list"] = None
    config["file_paths"] = defaults | {key: str(path) for key, path in paths.items()}
    (folder / "job.json").write_text(json.dumps(config, ensure_ascii=False), "utf-8")
    return str(folder / "job.json")


def test_export_writes_allowed_patients_and_counts_rows_per_stage(
    spark, sheets, rules, tmp_path
):
    allow_list = make_df(spark, f"{PATIENT_ID} string", zip(PATIENT_ALLOWLIST))
    snapshot = Snapshot(str(tmp_path), "long", "csv", datetime(2026, 1, 2, 3, 4, 5))
    export = export_long_table(sheets, rules, allow_list, snapshot)

    assert_same_rows(export.table, EXPECTED_EXPORT_ROWS)
    assert export.rows_per_stage == {
        "input": 12,
        "exome": 9,
        "kept": 6,
        "expanded": 9,
        "final": 7,
    }
    assert export.patients == 3
    written_rows = read_csv_rows(tmp_path / "long.2026-01-02_03-04-05.csv")
    assert_same_rows(
        written_rows, [[cell or "" for cell in row] for row in EXPECTED_EXPORT_ROWS]
    )


def test_fill_key_first_assigns_variants_to_correct_patient(sheets, rules):
    reattributed_rows = [
        ("K-00", "AF9", EXOME, _, _, _, "G9", _, _, "Klasse I"),
        ("K-02", _, EXOME, _, _, _, *MISATTRIBUTED_ROW[6:]),
    ]
    assert_same_rows(
        LongTable(fill_key_first=True).build(sheets, rules),
        reattributed_rows + OTHER_ROWS,
    )


def test_flags_disable_strip_fill_and_placeholder_stages(sheets, rules):
    settings = LongTable(
        strip_cells=False, fill_patient_numbers=False, placeholders=False
    )
    df = settings.build(
        sheets.select("sheet_id", "row_id", PATIENT_ID, TEST_TYPE, "gen"), rules
    )
    null_key_rows = [(_, EXOME, gene) for gene in ("G9", "G1", "G2", "G5", " null ")]
    assert_same_rows(
        df, [*null_key_rows, (" K-01 ", EXOME, "G1"), ("K-04", EXOME, "G6")]
    )


def test_store_skips_stages_for_missing_columns_and_is_idempotent(
    sheets, rules, tmp_path, caplog
):
    for _run in range(2):
        df = store_long_table(
            sheets.select("sheet_id", "row_id", PATIENT_ID), rules, str(tmp_path)
        )
        assert_same_rows(df, [(f"K-0{number}",) for number in range(5)])
    assert "absent columns: af_nummer" in caplog.text and "No allow list" in caplog.text


def test_missing_patient_id_column_raises(sheets, rules):
    with pytest.raises(MissingColumnsError, match=PATIENT_ID):
        LongTable().build(sheets.drop(PATIENT_ID), rules)


def test_cli_reads_and_writes_xlsx_end_to_end(spark, tmp_path):
    headers = [
        "Blutbuch-Nummer",
        "AF-Nummer (MEDAT)",
        "Panel / Segregation",
        "Gen...16",
        "cDNA",
    ]
    headers += "Protein Klassifizierung Bemerkung variant_explains_phenotype Befunddatum".split()
    paths = {
        "input_excel_file": tmp_path / "cases.xlsx",
        "allow_list": tmp_path / "allow.xlsx",
    }
    paths["input_excel_file"].write_bytes(workbook(headers, *SHEET_ROWS))
    paths["allow_list"].write_bytes(workbook(["Blutbuch Nr"], *zip(PATIENT_ALLOWLIST)))
    mapping = json.loads(EXAMPLE_CONFIG.read_text("utf-8"))["column_mapping"]
    mapping |= {"AF-Nummer (MEDAT)": "AF_Nummer_MEDAT", "cDNA": "cDNA"}

    assert (
        cli.main(["long-table", write_config(tmp_path, paths, column_mapping=mapping)])
        == 0
    )
    snapshot_dir, report_dir = sorted((tmp_path / "out").iterdir())
    (content,) = read_file_tree(snapshot_dir).values()
    columns, rows = get_grid_rows(
        read_grid(content), {name: [name] for name in mapping.values()}
    )
    assert columns == list(mapping.values())
    assert [[*row.values()] for row in rows] == [
        [cell or _ for cell in row] for row in EXPECTED_EXPORT_ROWS
    ]

    metrics = {tuple(row[2:5]): row[5] for row in read_csv_rows(report_dir / "figures")}
    assert len(metrics) == 111 and metrics["final", "", "row_count"] == "7.0"
    assert metrics["", PATIENT_ID, "cells_filled"] == "4.0"
    (layout,) = [row[1:] for row in read_csv_rows(report_dir / "workbooks")]
    assert layout == ["12", "10", "", "Gen...16"]


def test_workbooks_matching_glob_are_never_silently_skipped(spark, tmp_path):
    for name, patient_id in (("a.xlsx", "K-1"), ("_b.xlsx", "K-2")):
        (tmp_path / name).write_bytes(workbook(["Blutbuch-Nummer"], [patient_id]))
    config_path = write_config(tmp_path, {"input_excel_file": tmp_path / "*.xlsx"})
    assert_same_rows(
        export_from_config(spark, config_path, "csv").table, [("K-1",), ("K-2",)]
    )
    (tmp_path / "c.xlsx").touch()
    with pytest.raises(UnreadableInputError, match="c.xlsx"):
        export_from_config(spark, config_path)


@pytest.mark.parametrize(
    ("replacement", "message"),
    [({"allowlist": "a.xlsx"}, "unknown keys"), ({}, "set it to null")],
)
def test_misspelled_or_missing_allow_list_key_raises(replacement, message):
    config = json.loads(EXAMPLE_CONFIG.read_text("utf-8"))
    del config["file_paths"]["allow_list"]
    config["file_paths"] |= replacement
    with pytest.raises(ConfigError, match=message):
        parse_config(config)


@pytest.mark.parametrize("ending", ["xlsx", "parquet"])
@pytest.mark.parametrize(
    ("name", "error"),
    [("missing", MissingInputError), ("damaged", UnreadableInputError)],
)
def test_missing_or_corrupt_allow_list_raises_without_exporting(
    spark, tmp_path, name, error, ending
):
    allow_list = f"{name}.{ending}"
    write_tables(tmp_path, case_rows=case_rows(COLUMNS, SHEET_ROWS))
    # Simulate a corrupt file by writing plain text.
    (tmp_path / f"damaged.{ending}").write_text("Nummer;Gen")
    paths = {
        "input_table": tmp_path / "case_rows.parquet",
        "allow_list": tmp_path / allow_list,
    }
    with pytest.raises(error, match=allow_list):
        export_from_config(spark, write_config(tmp_path, paths))
    assert not (tmp_path / "out").exists()


def test_unsupported_fallback_rules_are_logged_and_skipped(spark, tmp_path, caplog):
    unsupported = {
        "condition": "missing_klassifizierung_and_protein_equals",
        "output_value": "VUS",
    }
    supported = unsupported | {
        "condition": "missing_klassifizierung_and_gen_equals",
        "gen_value": "groß",
    }
    path = write_config(
        tmp_path, {"input_table": "x"}, special_variant_rules=[unsupported, supported]
    )
    assert load_config(spark, path).fallback_rules == [("gen", ["groß"], "VUS")]
    assert "protein_equals" in caplog.text


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "No configuration file"),
        (b"{", "Malformed"),
        (b"\xff", "Malformed"),
        (b"[]", "expected an object"),
        (b'{"file_paths": {}}', "'klassifizierung_mapping' is missing"),
        (b'{"file_paths": []}', "must be of type dict"),
    ],
)
def test_invalid_config_raises_descriptive_error(spark, tmp_path, content, message):
    path = tmp_path / "job.json"
    if content is not None:
        path.write_bytes(content)
    with pytest.raises(ConfigError, match=message):
        load_config(spark, str(path))
    assert cli.main(["long-table", str(path)]) == 1
