"""Test the workbook jobs against a plain Python reference implementation on the same files."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest

from casemill.operators.recode import (
    ClassRules,
    build_fallback_table,
    build_synonym_table,
)
from casemill.plans.site_variants import merge_variants
from casemill.plans.workbook_jobs import CaseWorkbookStore
from casemill.plans.workbook_runs import WorkbookRuns
from casemill.queries import audits_sql, long_table_sql, reports_sql, streams, workbooks
from casemill.queries.inputs import RUN_TIME, Inputs, Run
from casemill.register import (
    CLASSIFICATION,
    LONG_TABLE_COLUMNS,
    PATIENT_ID,
    TEST_TYPE,
    VARIANT_COLUMNS,
)
from casemill.sinks.snapshots import Snapshot
from casemill.sources.workbooks import parse_workbooks
from tests.event_log import measured
from tests.helpers import (
    DEFAULT_TIMESTAMP,
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    make_df,
    read_records,
    run_sql,
    write_tables,
)
from tests.xlsx_files import get_grid_headers, get_grid_rows, read_grid, workbook

FILE_SCHEMA = "path string, file_content binary"


@pytest.fixture(scope="module")
def files(sample_folder) -> list[dict]:
    records = read_records(sample_folder, "workbooks")
    return [record | {"grid": read_grid(record["file_content"])} for record in records]


@pytest.fixture(scope="module")
def headers(sample_folder) -> dict:
    aliases = {"long": dict.fromkeys(LONG_TABLE_COLUMNS, ()), "cohort": {}, "allow": {}}
    for rule in sorted(
        read_records(sample_folder, "header_rules"), key=lambda r: r["rule_id"]
    ):
        targets = aliases[rule["rule_set"]]
        column = rule["target_column"]
        targets[column] = [*targets.get(column, ()), rule["header_text"]]
    return aliases


def get_readable_grids(files, kind: str) -> list[tuple[str, dict]]:
    return [
        (f["path"], f["grid"])
        for f in files
        if f["kind"] == kind and f["grid"] is not None
    ]


def accepted(files, headers) -> list[tuple[str, list[str], list[dict]]]:
    tables = [
        (path, *get_grid_rows(grid, headers["long"]))
        for path, grid in get_readable_grids(files, "cases")
    ]
    return [
        (path, present_cols, rows)
        for path, present_cols, rows in tables
        if PATIENT_ID in present_cols
    ]


def allow_entries(files, headers) -> list[tuple[str, str]]:
    return [
        (row[PATIENT_ID].strip(), path)
        for path, grid in get_readable_grids(files, "allow")
        for row in get_grid_rows(grid, headers["allow"])[1]
        if row[PATIENT_ID] is not None
    ]


def test_scan_workbook_cells(spark, sample_folder, files, caplog):
    expected = [
        (file["path"], row, column, header_names[column], text)
        for file in files
        if file["grid"] and (header_names := get_grid_headers(file["grid"]))
        for (row, column), text in file["grid"].items()
        if row > 1
    ]
    assert_same_rows(workbooks.scan_workbook_cells(spark, sample_folder), expected)
    assert all(file["path"] in caplog.text for file in files if file["grid"] is None)


def test_resolve_workbook_headers(spark, sample_folder, files, headers):
    expected = []
    for path, grid in get_readable_grids(files, "cases"):
        header_positions = {
            name: column for column, name in get_grid_headers(grid).items()
        }
        for column, aliases in headers["long"].items():
            header = next(
                (header for header in aliases if header in header_positions), None
            )
            resolution = {None: "missing", aliases[0]: "exact"}.get(header, "fallback")
            expected.append(
                (path, column, header, header_positions.get(header), resolution)
            )
    assert_same_rows(workbooks.resolve_workbook_headers(spark, sample_folder), expected)


def test_validation_and_streaming_ingestion(
    spark, sample_folder, files, headers, tmp_path
):
    unreadable_paths = [
        f["path"] for f in files if f["kind"] == "cases" and f["grid"] is None
    ]
    expected_checks = [(path, "unreadable", None, None) for path in unreadable_paths]
    expected_intake = [(path, "unreadable", 0, 0) for path in unreadable_paths]
    for path, grid in get_readable_grids(files, "cases"):
        present_cols, rows = get_grid_rows(grid, headers["cohort"])
        missing_count = len(headers["cohort"]) - len(present_cols)
        if PATIENT_ID in present_cols:
            expected_checks.append(
                (
                    path,
                    "incomplete" if missing_count else "complete",
                    missing_count,
                    len(rows),
                )
            )
            expected_intake.append(
                (path, "loaded", len(rows), len({r[PATIENT_ID] for r in rows} - {None}))
            )
        else:
            expected_checks.append(
                (path, "no_patient_column", missing_count, len(rows))
            )
            expected_intake.append((path, "no_patient_column", 0, 0))
    run = Run(folder=str(tmp_path))
    assert_same_rows(
        workbooks.validate_case_workbooks(spark, sample_folder, run), expected_checks
    )
    quarantined = [
        row[:2] for row in read_csv_rows(run.snapshot(spark, "quarantine", "csv").path)
    ]
    assert quarantined
    assert_same_rows(
        quarantined, [row[:2] for row in expected_checks if "complete" not in row[1]]
    )
    assert_same_rows(
        streams.stream_workbook_intake(spark, sample_folder), expected_intake
    )


def test_load_case_workbooks(spark, sample_folder, files, headers):
    expected = [
        (path, row_no, *row.values())
        for path, _, rows in accepted(files, headers)
        for row_no, row in enumerate(rows, 2)
    ]
    assert_same_rows(workbooks.load_case_workbooks(spark, sample_folder), expected)


def test_reloading_workbook_replaces_its_rows(spark, tmp_path):
    store = CaseWorkbookStore(spark, str(tmp_path), {PATIENT_ID: ["Nr"]})
    first_batch = {
        path: workbook(["Nr"], ["1"], ["2"]) for path in ("kept", "edited", "spoilt")
    }
    second_batch = {
        "edited": workbook(["Nr"], ["3"]),
        "spoilt": workbook(["Number"], ["1"]),
    }
    for batch in (first_batch, second_batch):
        store.load(parse_workbooks(make_df(spark, FILE_SCHEMA, batch.items())))
    assert_same_rows(
        store.rows.read().select("path", "row_no", PATIENT_ID),
        [("kept", 2, "1"), ("kept", 3, "2"), ("edited", 2, "3")],
    )
    assert_same_rows(store.quarantined(), [("spoilt", "no_patient_column", None)])


def test_allow_keys_from_workbooks(spark, sample_folder, files, headers):
    entries = allow_entries(files, headers)
    cell_counts = Counter(key for key, _ in entries)
    file_counts = Counter(key for key, _ in set(entries))
    expected = [(key, cell_counts[key], file_counts[key]) for key in cell_counts]
    assert_same_rows(
        workbooks.allow_keys_from_workbooks(spark, sample_folder), expected
    )


def test_sender_lookups_cast_invalid_values_to_null(spark, tmp_path):
    content = workbook(
        ["Gültig ab", "Einsender", "Kostenstelle", "Notiz"],
        [" 5.3.2023 ", " A ", "0815"],
        [],
        ["31.02.2023", "B", "12.5"],
        [None, None, "9" * 19],
        [None, None, None, "only a note"],
    )
    folder = write_tables(
        tmp_path, workbooks=[("p", "senders", DEFAULT_TIMESTAMP, content)]
    )
    assert_same_rows(
        workbooks.scan_sender_lookups(spark, folder),
        [("p", 2, " A ", None, 815, date(2023, 3, 5)), ("p", 4, "B", None, None, None)]
        + [("p", row_no, None, None, None, None) for row_no in (5, 6)],
    )


def test_missing_sender_lookup_warns_and_returns_no_rows(spark, tmp_path, caplog):
    lookup_df = workbooks.scan_sender_lookups(spark, write_tables(tmp_path))
    assert lookup_df.isEmpty() and len(lookup_df.columns) == 6
    assert "no readable sender lookup" in caplog.text


@pytest.fixture(scope="module")
def single_runs(
    sample_folder, files, headers, tmp_path_factory
) -> list[tuple[str, list, str]]:
    """Return (path, columns, input folder) per accepted workbook, with only its rows as input."""
    rules = {
        name: read_records(sample_folder, name)
        for name in ("recode_rules", "variant_rules")
    }
    allow_list = [(key,) for key, _ in allow_entries(files, headers)]
    runs = []
    for path, present_cols, rows in accepted(files, headers):
        defaults = {} if TEST_TYPE in present_cols else {TEST_TYPE: "Exom/Nephro"}
        defaults |= (
            {} if set(present_cols) & set(VARIANT_COLUMNS) else {CLASSIFICATION: "any"}
        )
        sheet_rows = [
            row | defaults | {"row_id": row_id, "sheet_id": 1}
            for row_id, row in enumerate(rows)
        ]
        tables = (rules if CLASSIFICATION in present_cols else {}) | {
            "case_rows": sheet_rows,
            "allow_list": allow_list,
        }
        runs.append(
            (path, present_cols, write_tables(tmp_path_factory.mktemp("run"), **tables))
        )
    return runs


def long_tables(single_runs, query: str) -> list[tuple]:
    all_rows = []
    for path, present_cols, folder in single_runs:
        columns, rows = run_sql(query, folder)
        all_rows += {
            (path, *[v if c in present_cols else None for c, v in zip(columns, r)])
            for r in rows
        }
    return all_rows


def test_long_table_from_workbooks(spark, sample_folder, single_runs):
    expected = long_tables(single_runs, long_table_sql.LONG_TABLE_EXPORT)
    assert_same_rows(
        workbooks.long_table_from_workbooks(spark, sample_folder), expected
    )


def test_run_report_matches_per_workbook_audits(spark, sample_folder, single_runs):
    """Compare one workbook per column layout, sampling empty workbooks separately."""
    report = workbooks.workbook_run_report(spark, sample_folder).collect()
    assert {row.path for row in report} == {path for path, _, _ in single_runs}
    empty_paths = {
        r.path
        for r in report
        if (r.stage, r.measure, r.figure) == ("input", "row_count", 0)
    }
    runs_by_layout = {(run[0] in empty_paths, *run[1]): run for run in single_runs}
    for path, present_cols, folder in runs_by_layout.values():
        expected = []
        for section in {row.section for row in report}:
            columns, rows = run_sql(getattr(audits_sql, section.upper()), folder)
            for metrics in (dict(zip(columns, row)) for row in rows):
                labels = metrics.pop("stage", ""), metrics.pop("column_name", "")
                metrics.pop("stage_no", None)
                if labels[1] in ("", *present_cols):
                    expected += [
                        (path, section, *labels, *metric) for metric in metrics.items()
                    ]
        assert len(expected) == 111 or len(present_cols) < 10
        assert_same_rows([row for row in report if row.path == path], expected)


def test_run_report_matches_hand_computed_metrics(spark, tmp_path):
    columns = [PATIENT_ID, TEST_TYPE, "gen", CLASSIFICATION, "bemerkung"]
    content = workbook(
        columns,
        ["A", "Exom/Nephro", "G1; G2", "Klasse V"],
        [None, None, "G1; G2", "Pathogenic", "note"],
        [None, None, "G1", "Pathogenic"],
        ["X", "Panel", "G9"],
        ["B", "Exom/Nephro"],
        ["B"],
        ["C", None, "G3"],
    )
    stages = "input exome variant_or_placeholder recoded_distinct allowed expanded final".split()
    stage_counts = zip(
        [7, 6, 5, 4, 3, 4, 3], [None, -1, -1, -1, -1, 1, -1], [4, 3, 3, 3, 2, 2, 2]
    )
    fill_counts = {
        TEST_TYPE: (7, 4, 0, 4, 7),
        PATIENT_ID: (6, 2, 0, 2, 6),
        "bemerkung": (6, 5, 3, 2, 3),
    }
    profiles = {
        "before_recode": [(5, 3), (5, 1), (4, 3), (3, 2), (3, 1)],
        "after_recode": [(4, 3), (4, 1), (3, 3), (2, 1), (2, 1)],
    }
    sections = {
        "long_table_stage_counts row_count row_change patients": {
            (stage, ""): metrics for stage, metrics in zip(stages, stage_counts)
        },
        "fill_audit rows_seen nulls_before nulls_after cells_filled rows_populated": {
            ("", column): metrics for column, metrics in fill_counts.items()
        },
        "patient_field_coverage patients patients_with_value percent_covered": {
            ("", "bemerkung"): (3, 1, 100 / 3)
        },
        "long_table_column_profile non_null_values distinct_values": {
            (stage, column): metrics
            for stage, profile in profiles.items()
            for column, metrics in zip(columns, profile)
        },
        "patient_multiplicity patients mean_rows max_rows patients_with_several": {
            ("before_recode", ""): (3, 5 / 3, 3, 1),
            ("after_recode", ""): (3, 4 / 3, 2, 1),
        },
    }
    expected = [
        ("book", section_spec.split()[0], *labels, measure, value)
        for section_spec, rows in sections.items()
        for labels, metrics in rows.items()
        for measure, value in zip(section_spec.split()[1:], metrics, strict=True)
    ]

    synonyms = build_synonym_table(spark, [(["Klasse V"], "Pathogenic")])
    rules = ClassRules(synonyms, build_fallback_table(spark, []))
    cases = parse_workbooks(make_df(spark, FILE_SCHEMA, [("book", content)]))
    runs = WorkbookRuns.of(cases, {column: [column] for column in columns}, rules)
    allow_list_df = make_df(spark, f"{PATIENT_ID} string", ["A", "B"])
    assert_same_rows(
        runs.write_report(allow_list_df, Snapshot(str(tmp_path), "report", "csv")),
        expected,
    )


def test_merged_records_count_all_sources(spark, sample_folder, single_runs):
    register_rows = run_sql(long_table_sql.LONG_TABLE_ALL_PATIENTS, sample_folder)[1]
    rows = long_tables(single_runs, long_table_sql.LONG_TABLE_ALL_PATIENTS)
    rows += [(None, *row) for row in register_rows]
    patients_with_variants = {row[1] for row in rows if row[7:] != (None,) * 4}
    sources = defaultdict(set)
    for path, patient, *_, gene, cdna, protein, classification in rows:
        if patient and (
            patient not in patients_with_variants
            or {gene, cdna, protein, classification} != {None}
        ):
            sources[patient, gene, cdna].add(path)
    expected = [
        (*key, None in paths, len(paths - {None})) for key, paths in sources.items()
    ]
    merged_df = workbooks.merge_site_variants(spark, sample_folder)
    source_counts_df = merged_df.select(
        PATIENT_ID, "gen", "cdna", "in_register", "workbook_count"
    )
    assert_same_rows(source_counts_df, expected)


def test_merge_prefers_latest_report_then_register_then_min_value(spark):
    _ = None
    schema = ", ".join(
        f"{c} string" for c in (PATIENT_ID, *VARIANT_COLUMNS, "befunddatum")
    )
    register_rows = [
        ("A", "G", "c", "p.z", "VUS", "2021-05-01"),
        ("B",),
        ("C", _, _, _, _, "2020-01-01"),
    ]
    site_rows = [
        ("one", "A", "G", "c", "p.a", _, "2021-05-01"),
        ("one", "A", "G", "c", _, "Pathogenic", "2022-01-01"),
        ("two", "A", "G", "c", _, "Benign", "2022-01-01"),
        ("two", "A", "G", "c", "p.undated", "Aged"),
        ("two", "B", _, _, "p.only"),
        ("two", "", "G"),
        ("two", _, "G"),
    ]
    input_dfs = make_df(spark, schema, register_rows), make_df(
        spark, f"path string, {schema}", site_rows
    )
    assert_same_rows(
        merge_variants(*input_dfs),
        [
            ("A", "G", "c", "p.z", "Benign", "2022-01-01", 4, True, 2),
            ("B", _, _, "p.only", _, _, 0, False, 1),
            ("C", _, _, _, _, "2020-01-01", 0, True, 0),
        ],
    )


def test_merge_counts_exclude_duplicates_and_dropped_placeholders(spark):
    _ = None
    schema = ", ".join(
        f"{c} string" for c in (PATIENT_ID, *VARIANT_COLUMNS, "befunddatum")
    )
    register = make_df(spark, schema, [("A",), ("B",), (_, "G")] * 2)
    sites = [
        ("one", "A"),
        ("one", "A", _, _, _, "VUS", "2021-05-01"),
        ("one", "A", _, _, _, "VUS", "2022-01-01"),
        ("two", "A"),
        ("two", "B"),
        (_, "C", "G"),
    ]
    sites = make_df(spark, f"path string, {schema}", sites * 2)
    assert_same_rows(
        merge_variants(register, sites),
        [
            ("A", _, _, _, "VUS", "2022-01-01", 1, False, 1),
            ("B", _, _, _, _, _, 0, True, 1),
            ("C", "G", _, _, _, _, 0, True, 0),
        ],
    )
    assert merge_variants(register.limit(0), sites.limit(0)).isEmpty()


def test_merge_shuffles_each_variant_row_once(spark, set_conf, tmp_path):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    schema = ", ".join(
        f"{c} string" for c in (PATIENT_ID, *VARIANT_COLUMNS, "befunddatum")
    )
    variants = [(f"P{n % 5}", "G", f"c.{n}", "p", "VUS") for n in range(2000)]
    register_df = make_df(spark, schema, variants)
    sites_df = make_df(spark, f"path string, {schema}", [("one", "P0"), ("one", "Q")])
    with measured(spark, tmp_path) as metrics:
        assert merge_variants(register_df, sites_df).toArrow().num_rows == 2001
    assert metrics.rows_shuffled < 2200


def test_export_writes_only_columns_present_in_each_workbook(
    spark, sample_folder, tmp_path
):
    content_by_path = {
        "/a/bare.xlsx": workbook(["Note", "Nr"], ["x", "1"], ["y"], [None, "2"]),
        "/b/bare.xlsx": workbook(
            ["Nr", "cDNA"], ["1"], [None, "c.832T>A"], ["2"], ["2"]
        ),
        f"file:/{'long/' * 60}other.xlsx": workbook(["Nr", "Test"], ["1", "Panel"]),
        "/b/keyless.xlsx": workbook(["Note"], ["x"]),
    }
    header_aliases = {
        PATIENT_ID: ["Nr"],
        TEST_TYPE: ["Test"],
        "bemerkung": ["Note"],
        "cdna": ["cDNA"],
    }
    snapshot = Snapshot(str(tmp_path), "long", run_time=RUN_TIME)
    cases = parse_workbooks(make_df(spark, FILE_SCHEMA, content_by_path.items()))
    rules = Inputs(spark, sample_folder).class_rules
    exported_df = WorkbookRuns.of(cases, header_aliases, rules).export(None, snapshot)

    assert exported_df.dropna(how="all", subset=[TEST_TYPE, CLASSIFICATION]).isEmpty()
    assert Path(snapshot.path).name == "long.2026-01-15_06-30-00.xlsx"
    cells_by_path = {
        path: list(read_grid(Path(snapshot.path, file).read_bytes()).values())
        for path, file, _ in read_csv_rows(Path(snapshot.path, "manifest"))
        if re.fullmatch(r"\w+-xlsx-[0-9a-f]{64}\.long\.2026-01-15_06-30-00\.xlsx", file)
    }
    assert [cells_by_path.get(path) for path in content_by_path] == [
        [PATIENT_ID, "bemerkung", "1", "x", "1", "y", "2"],
        [PATIENT_ID, "cdna", "1", "c.832T>A", "2"],
        [PATIENT_ID, TEST_TYPE],
        None,
    ]


def test_report_transfer_from_workbooks(spark, sample_folder, files, headers, tmp_path):
    """The transfer log matches the SQL result for the same sheets and latest sender lookup."""
    sheet_rows = []
    for sheet_id, (_, grid) in enumerate(get_readable_grids(files, "cases")):
        present_cols, rows = get_grid_rows(grid, headers["cohort"])
        if len(present_cols) == len(headers["cohort"]):
            indexed_rows = enumerate(rows, len(sheet_rows))
            sheet_rows += [
                row | {"sheet_id": sheet_id, "row_id": row_id}
                for row_id, row in indexed_rows
            ]
    modified_at: dict[str, datetime] = {
        file["path"]: file["modified_at"] for file in files
    }
    site_rows = []
    for path, grid in sorted(
        get_readable_grids(files, "senders"), key=lambda f: (modified_at[f[0]], f[0])
    ):
        present_cols, rows = get_grid_rows(
            grid, {"einsender": ["Einsender"], "standort": ["Standort"]}
        )
        if len(present_cols) == 2:
            site_rows = [
                row | {"entry_id": entry_id} for entry_id, row in enumerate(rows)
            ]
    table_names = ("recode_rules", "variant_rules", "report_files")
    other_tables = {name: read_records(sample_folder, name) for name in table_names}
    tables_folder = write_tables(
        tmp_path, case_rows=sheet_rows, sender_sites=site_rows, **other_tables
    )

    transfer_log_df = workbooks.report_transfer_from_workbooks(spark, sample_folder)
    assert not transfer_log_df.isEmpty()
    assert_matches_sql(transfer_log_df, reports_sql.REPORT_TRANSFER, tables_folder)
