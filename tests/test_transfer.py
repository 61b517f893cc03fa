"""Tests for cohort selection and report transfer using a handwritten sheet and a small file share."""

import hashlib
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, count, isnotnull, lit, when

from casemill import cli, task_files
from casemill.errors import MissingColumnsError, MissingInputError, OutputExistsError
from casemill.plans.report_audits import verify_study_folder
from casemill.plans.reports import ReportShare, read_listing
from casemill.plans.rules import Lookups
from casemill.plans.transfer import Journal, TransferLogs
from casemill.plans.workbook_jobs import TransferInputPaths, run_transfer_from_files
from casemill.queries.inputs import Inputs
from casemill.register import COHORT_COLUMNS, PATIENT_ID
from casemill.sinks.files import copy_files
from casemill.sinks.snapshots import Snapshot
from casemill.sources.tables import SCHEMAS
from tests.helpers import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    case_rows,
    read_csv_parts,
    read_csv_rows,
    read_file_tree,
    make_df,
    collect_tuples,
    write_tables,
)
from tests.xlsx_files import workbook

_ = None

# All patients, senders and findings are synthetic test data.
COLUMNS = (
    "blutbuch_nummer geschlecht eingang einsender panel_oder_segregation sub_panel datatransfer "
    "befunder bemerkung gen klassifizierung"
)
SHEET_ROWS = [
    ("B-01", "w", "2022-02-01", "Alpha Auréval", "Exom/Nephro", "sp1", _, "R1"),
    ("B-02", "m", "2021-12-30", "Alpha", _, "sp2", _, "R1", _, "G1", "Klasse V"),
    (_, _, "2022-01-01", _, _, "sp1", "x", "R2", "neagtiv", "G2", "Klasse III"),
    ("B-03", "w", "2021-06-01", "Alpha Auréval", _, "sp3", _, _, "positiv"),
    ("B-04", "m", "2023-01-01", "Beta Auréval"),
    ("B-05", "m", _, "Gamma Praxis"),
]
EXPECTED_SUMMARY = [
    "m,B-02,Alpha Auréval,2022-01-01,P2 | P1,North,no | yes,R1 | R2,G1 | G2,positiv,"
    "Pathogenic | VUS,1,single",
    "w,B-03,Alpha Auréval,2021-06-01,P3; P4,North,yes,R2,G2,positiv,VUS,2,multiple",
]

DUE_REPORTS = [
    "2022/B-02 y/alt/Endbefund.pdf",
    "2022/B-02_x/Befund_a.pdf",
    "2023/B-02_q/Befund_a.pdf",
]
OTHER_REPORTS = {"2021/B-03_z/Befund.pdf": "B-03", "2023/B-02_/Befund.pdf": "B-02_"}
NON_REPORT_PATHS = [
    "2022/B-02_x/Befund_Laufzettel.pdf",
    "2022/B-02_Falscher/Befund.pdf",
    "2022/B-02_x/BEFUND.pdf",
    "2022/Befund.pdf",
    "1999/B-02_x/Befund.pdf",
    "2022/B-02_x/Befund.txt",
]
FILE_CONTENTS = {
    name: name.encode() for name in [*DUE_REPORTS, *OTHER_REPORTS, *NON_REPORT_PATHS]
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    """Return inputs whose file listing has `DUE_REPORTS[0]` as an unreadable file."""
    listed_files = FILE_CONTENTS | {DUE_REPORTS[0]: None}
    folder = write_tables(
        tmp_path_factory.mktemp("register"),
        case_rows=case_rows(COLUMNS, SHEET_ROWS),
        recode_rules=[
            (1, "sender", "Alpha", "Alpha Auréval"),
            (2, "class_cohort", "Klasse V", "Pathogenic"),
            (3, "class_cohort", "Klasse III", "VUS"),
        ],
        header_rules=[
            (n, "cohort", column, column) for n, column in enumerate(COHORT_COLUMNS)
        ],
        sender_sites=[(1, "Alpha Auréval", "North"), (2, "Beta Auréval", "Other")],
        subpanel_names=[(1, "sp1", "P1"), (2, "sp2", "P2"), (3, "sp3", "P3; P4")],
        report_files=[
            (f"/befunde/{name}", DEFAULT_TIMESTAMP, 1, data)
            for name, data in listed_files.items()
        ],
    )
    return Inputs(spark, folder)


def test_summary_is_written_in_order(inputs, tmp_path):
    snapshot = Snapshot(str(tmp_path), "cohort", "csv")
    inputs.cohort.export_sorted(inputs.sheets, snapshot)
    written_rows = [
        ",".join(row) for part in read_csv_parts(snapshot.path) for row in part[1:]
    ]
    assert written_rows == [
        f"{rank},{row}" for rank, row in enumerate(EXPECTED_SUMMARY, 1)
    ]


def test_all_cohort_columns_are_required(inputs):
    with pytest.raises(MissingColumnsError, match="geburtsjahr, klinik"):
        inputs.transfer.manifest(
            inputs.sheets.drop("klinik", "geburtsjahr"), inputs.listing
        )


def test_catalog_keeps_only_valid_reports(inputs):
    catalog_df = ReportShare().catalog(inputs.listing).select("path", PATIENT_ID)
    expected = dict.fromkeys(DUE_REPORTS, "B-02") | OTHER_REPORTS
    assert_same_rows(
        catalog_df,
        [(f"/befunde/{name}", patient_id) for name, patient_id in expected.items()],
    )


def test_missing_listing_and_lookups_only_warn(spark, tmp_path, caplog):
    catalog_df = ReportShare().catalog(read_listing(spark, f"{tmp_path}/listing"))
    assert catalog_df.select("path", PATIENT_ID).isEmpty()
    assert Lookups.read(spark, f"{tmp_path}/sites", f"{tmp_path}/panels") == Lookups()
    assert all(
        f"{tmp_path}/{name}" in caplog.text for name in ("listing", "sites", "panels")
    )


def test_failed_copy_is_logged_and_other_files_are_copied(inputs, tmp_path, caplog):
    logs = TransferLogs(f"{tmp_path}/logs", date(2026, 3, 4))
    args = inputs.sheets, inputs.listing, f"{tmp_path}/study", logs
    log_df = inputs.transfer.run(*args).per_patient

    paths = "; ".join(f"/befunde/{name}" for name in DUE_REPORTS)
    expected_row = ["B-02", paths, "False; True; True", "2026-03-04"]
    assert_same_rows(log_df, [expected_row])
    assert read_csv_parts(tmp_path / "logs" / "transfer_log.2026-03-04.csv") == [
        [log_df.columns, expected_row]
    ]
    assert read_file_tree(tmp_path / "study") == {
        name: FILE_CONTENTS[name] for name in DUE_REPORTS[1:]
    }
    assert DUE_REPORTS[0] in caplog.text
    with pytest.raises(OutputExistsError):
        inputs.transfer.run(*args)


def test_per_file_log_is_written_when_per_patient_log_fails(inputs, tmp_path):
    logs = TransferLogs(f"{tmp_path}/logs", date(2026, 3, 4))
    (tmp_path / "logs" / "transfer_log.2026-03-04.csv").mkdir(parents=True)
    with pytest.raises(OutputExistsError):
        inputs.transfer.run(inputs.sheets, inputs.listing, f"{tmp_path}/study", logs)
    rows = read_csv_rows(tmp_path / "logs" / "transfer_log_per_file.2026-03-04.csv")
    outcomes = [(row[2], row[3], row[4] == "NULL") for row in rows]
    assert outcomes == [
        (DUE_REPORTS[0], "false", False),
        (DUE_REPORTS[1], "true", True),
        (DUE_REPORTS[2], "true", True),
    ]


def test_resume_skips_journaled_copies_after_interruption(
    spark, inputs, tmp_path, monkeypatch
):
    study_dir = tmp_path / "study"
    original_store = task_files.store
    readable_df = inputs.listing.where(isnotnull("file_content"))
    args = (
        inputs.sheets,
        readable_df,
        str(study_dir),
        Journal(spark, f"{tmp_path}/journal"),
    )

    def fail_on_second_file(filesystem, path, chunks):
        if any(study_dir.rglob("*.pdf")):
            raise RuntimeError("made-up stop")
        return original_store(filesystem, path, chunks)

    def copy_in_order(manifest, *folders):
        return copy_files(
            manifest.repartition(1).sortWithinPartitions("path"), *folders
        )

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="made-up stop"
    ):
        patcher.setattr("casemill.sinks.files.FILES_PER_RECEIPT", 1)
        patcher.setattr("casemill.plans.reports.copy_files", copy_in_order)
        patcher.setattr(task_files, "store", fail_on_second_file)
        inputs.transfer.resume(*args)
    assert list(read_file_tree(study_dir)) == [DUE_REPORTS[1]]

    # Modify the completed copy. If resume re-read it, it would detect the change and overwrite it.
    (study_dir / DUE_REPORTS[1]).write_bytes(b"left alone")
    resumed_rows = sorted(collect_tuples(inputs.transfer.resume(*args)))
    assert [row[2:] for row in resumed_rows] == [(1, "skipped"), (0, "copied")]
    assert read_file_tree(study_dir) == {
        DUE_REPORTS[1]: b"left alone",
        DUE_REPORTS[2]: FILE_CONTENTS[DUE_REPORTS[2]],
    }


@pytest.mark.parametrize(
    ("size_error", "digest", "status"),
    [
        (0, "right", "ok"),
        (1, None, "changed"),
        (0, "00", "changed"),
        (0, None, "unverified"),
    ],
)
def test_study_folder_is_verified_against_manifest(
    spark, inputs, size_error, digest, status
):
    content = FILE_CONTENTS[DUE_REPORTS[1]]
    digest = (
        hashlib.sha256(content).hexdigest().upper() if digest == "right" else digest
    )
    other_files = {
        DUE_REPORTS[0]: ("B-02", "unverified"),
        "2024/B-02/Befund (2).pdf": ("B-02", "not_on_share"),
        "2021/B-03_z/Befund.pdf": ("B-03", "outside_cohort"),
        f"{DUE_REPORTS[2]}.part": (None, "stray"),
    }
    copied_files = [
        (DUE_REPORTS[1], DEFAULT_TIMESTAMP, len(content) + size_error, digest)
    ]
    copied_files += [(path, DEFAULT_TIMESTAMP, 1, "00") for path in other_files]
    study_files_df = make_df(spark, SCHEMAS["study_files"], copied_files)
    expected = other_files | {
        DUE_REPORTS[1]: ("B-02", status),
        DUE_REPORTS[2]: ("B-02", "missing"),
    }
    result_df = verify_study_folder(
        inputs.transfer, inputs.sheets, inputs.listing, study_files_df
    )
    assert_same_rows(result_df, [(path, *fields) for path, fields in expected.items()])


def test_resume_copies_only_failed_and_changed_files(spark, inputs, tmp_path):
    journal = Journal(spark, f"{tmp_path}/journal")

    def resume(listing_df, destination: str) -> list[tuple]:
        study_dir = f"{tmp_path}/{destination}"
        result_df = inputs.transfer.resume(
            inputs.sheets, listing_df, study_dir, journal
        )
        return [row[2:] for row in sorted(collect_tuples(result_df))]

    assert resume(inputs.listing, "first") == [
        (0, "failed"),
        (0, "copied"),
        (0, "copied"),
    ]
    future_timestamp = lit(datetime(2999, 1, 1).isoformat()).cast("timestamp_ntz")
    modified_at = when(
        col("path").endswith(DUE_REPORTS[2]), future_timestamp
    ).otherwise(col("modified_at"))
    updated_listing_df = inputs.listing.withColumn("modified_at", modified_at)
    assert resume(updated_listing_df, "second") == [
        (1, "failed"),
        (1, "skipped"),
        (1, "copied"),
    ]
    assert list(read_file_tree(tmp_path / "second")) == [DUE_REPORTS[2]]
    outcomes_df = (
        journal.read().groupBy("succeeded").agg(count("*"), count("error_text"))
    )
    assert_same_rows(outcomes_df, [(True, 3, 0), (False, 2, 2)])


@pytest.fixture
def on_disk(tmp_path) -> TransferInputPaths:
    """Write the file share, one valid and two invalid case workbooks, and the lookups to disk.

    The sender lookup excludes a different site than the one in the `inputs` fixture.
    """
    headers = [
        *COLUMNS.split(),
        *[c for c in COHORT_COLUMNS if c not in COLUMNS.split()],
    ]
    sites = [["Alpha Auréval", "Other"], ["Beta Auréval", "West"]]
    files = {f"share/{name}": content for name, content in FILE_CONTENTS.items()} | {
        "share/2023/B-04/_Befund.pdf": b"four",
        "cases/_register.xlsx": workbook(headers, *SHEET_ROWS),
        "cases/partial.xlsx": workbook(
            [h for h in headers if h != "bemerkung"], SHEET_ROWS[1]
        ),
        "cases/empty.xlsx": b"",
        "sites.xlsx": workbook(["Einsender", "Standort"], *sites),
        "panels.xlsx": workbook(["Sub_panel", "replace"], ["sp3", "Third"]),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    names = ("cases", "share", "sites.xlsx", "panels.xlsx")
    return TransferInputPaths(*[f"{tmp_path}/{name}" for name in names])


def test_transfer_runs_from_raw_files(inputs, on_disk, tmp_path, caplog):
    logs = TransferLogs(f"{tmp_path}/logs")
    args = inputs.headers("cohort"), inputs.rules, f"{tmp_path}/study", logs
    cases_df = run_transfer_from_files(on_disk, *args)
    assert_same_rows(
        cases_df, [("m", "B-04", "2023-01-01", "West", "Third", True, 1, 4)]
    )
    assert (
        "partial.xlsx | no header for bemerkung" in caplog.text
        and "empty.xlsx" in caplog.text
    )
    with pytest.raises(MissingInputError, match="nowhere"):
        run_transfer_from_files(
            TransferInputPaths(f"{tmp_path}/nowhere", on_disk.share), *args
        )


def test_cli_accepts_workbooks_for_sheets_and_lookups(
    inputs, on_disk, tmp_path, caplog
):
    folders = [inputs.folder, f"{tmp_path}/study", f"{tmp_path}/logs"]
    source_args = ["--workbooks", f"{on_disk.cases}/*.xlsx", "--share", on_disk.share]
    lookup_args = [
        "--sender-lookup",
        on_disk.senders,
        "--subpanel-lookup",
        f"{tmp_path}/lost.xlsx",
    ]
    assert cli.main(["transfer", *folders, *source_args, *lookup_args]) == 0
    assert read_file_tree(tmp_path / "study") == {"2023/B-04/_Befund.pdf": b"four"}
    assert "lost.xlsx" in caplog.text and "no header for bemerkung" in caplog.text


def test_named_job_writes_to_destination_with_current_date(inputs, tmp_path):
    command = ["run", "reports.transfer_log_per_file", inputs.folder]
    start_date = datetime.now(timezone.utc).date()
    assert cli.main(command) == 1
    assert cli.main([*command, "--destination", str(tmp_path)]) == 0
    assert read_file_tree(tmp_path / "study") == {
        name: FILE_CONTENTS[name] for name in DUE_REPORTS[1:]
    }
    (log_path,) = (tmp_path / "logs").iterdir()
    log_date = date.fromisoformat(log_path.name.split(".")[1])
    assert start_date <= log_date <= datetime.now(timezone.utc).date()


@pytest.mark.parametrize("options", [[], ["--resume"]])
def test_cli_transfers_from_directory_tree(inputs, on_disk, tmp_path, options):
    folders = [inputs.folder, f"{tmp_path}/study", f"{tmp_path}/logs"]
    assert cli.main(["transfer", *folders, "--share", on_disk.share, *options]) == 0
    assert read_file_tree(tmp_path / "study") == {
        name: FILE_CONTENTS[name] for name in DUE_REPORTS
    }


def test_cli_saves_named_job_result(inputs, tmp_path):
    output_args = ["--output", str(tmp_path), "--format", "csv"]
    assert cli.main(["run", "reports.report_catalog", inputs.folder, *output_args]) == 0
    (snapshot,) = tmp_path.glob("report_catalog.*.csv")
    assert sum(len(part) - 1 for part in read_csv_parts(snapshot)) == len(
        DUE_REPORTS
    ) + len(OTHER_REPORTS)
    with pytest.raises(SystemExit):
        cli.main(["run", "reports.unknown", inputs.folder])
