"""Tests that streaming and incremental results match batch results, including after failures."""

import random
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, format_string, when
from pyspark.sql.types import StructType

from casemill.operators.fill import forward_fill
from casemill.plans.long_table import LongTable
from casemill.plans.sheets import REGISTER_ORDER
from casemill.queries import long_table_sql, streams_sql
from casemill.queries.inputs import Inputs
from casemill.queries.reports import MANIFEST_COLUMNS
from casemill.register import PATIENT_ID
from casemill.sinks.stored import StoredTable
from casemill.sources.tables import SCHEMAS, read_table_stream
from casemill.storage import materialize
from casemill.streaming.filled_sheets import ForwardFilledSheets, is_original_value
from casemill.streaming.long_table import IncrementalLongTable
from casemill.streaming.manifest import IncrementalManifest
from casemill.streaming.reports import ContinuousTransfer, CopyStatus, DailyReportCounts
from casemill.streaming.workbooks import WorkbookIngestion
from tests.event_log import measured
from tests.helpers import (
    DEFAULT_TIMESTAMP,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    case_rows,
    make_df,
    read_records,
    collect_tuples,
    write_tables,
)
from tests.odd_rows import make_edge_case_tables
from tests.xlsx_files import workbook

EDGE_CASE_TABLES = make_edge_case_tables()


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    return Inputs(
        spark, write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)
    )


class StreamInputDir:
    """Input directory for a file stream. Each `deliver` call adds one Parquet file."""

    def __init__(self, spark, parent_dir: Path, table_name: str):
        self.folder = parent_dir / f"{table_name}-inbox"
        self.schema = SCHEMAS[table_name]
        self.folder.mkdir()
        self.stream = read_table_stream(
            spark, str(self.folder), self.schema, files_per_batch=1
        )

    def deliver(self, rows) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), self.folder / file_name)


@contextmanager
def stopping_after_writing(table_name: str):
    """Inject a failure right after a new version of the table is written, and assert it is raised."""
    original_write = StoredTable._write

    def write_then_fail(table, *args):
        original_write(table, *args)
        if table.path.endswith(table_name):
            raise InterruptedError("made-up stop")

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="made-up stop"
    )
    with patch.object(StoredTable, "_write", write_then_fail), expect_failure:
        yield


def test_late_rows_reassign_variants_and_remove_placeholders(spark, inputs, tmp_path):
    def make_batch(rows_by_id: dict):
        columns = "blutbuch_nummer panel_oder_segregation gen bemerkung"
        rows = [
            case_rows(columns, [row], first_row_id=row_id)[0]
            for row_id, row in rows_by_id.items()
        ]
        return make_df(spark, SCHEMAS["case_rows"], rows)

    def read_result():
        return table.read().select(PATIENT_ID, "gen", "bemerkung")

    table = IncrementalLongTable(spark, str(tmp_path), inputs.class_rules)
    table.merge(
        make_batch(
            {
                10: ("A", "Exom/Nephro"),
                20: ("X", "Segregation"),
                30: (None, None, "G1"),
                40: ("B", "Exom/Nephro"),
                50: (None, None, "G2", "note"),
            }
        )
    )
    assert_same_rows(read_result(), [("A", None, None), ("B", "G2", "note")])

    late_df = make_batch({25: (None, "Exom/Nephro"), 45: ("C",)})
    with stopping_after_writing("sheet_rows"):
        table.merge(late_df)
    table.merge(late_df)
    assert_same_rows(
        read_result(), [("A", "G1", None), ("B", None, None), ("C", "G2", "note")]
    )
    assert len(pq.read_table(tmp_path / "sheet_rows" / "delta-0000000002")) == 0

    # If a merge fails just before its last table write, merging a different batch completes it.
    with stopping_after_writing("deciding_rows"):
        table.merge(make_batch({47: ("D",)}))
    table.merge(make_batch({49: ("A",)}))
    placeholders = [(patient, None, None) for patient in "BCD"]
    assert_same_rows(
        read_result(), [("A", "G1", "note"), ("A", "G2", "note"), *placeholders]
    )


def test_late_row_recomputes_only_affected_range(spark, inputs, tmp_path, monkeypatch):
    """Each case has five rows, and the sheet starts with many rows that have no patient ID."""
    columns = "blutbuch_nummer panel_oder_segregation gen"
    materialized = {}
    cases = [(f"P{n}", ("Exom/Nephro", "Panel")[n % 2], "G") for n in range(1000)]
    cells = [(None, "Exom/Nephro", "G")] * 500
    cells += [
        row for first_row in cases for row in (first_row, *[(None, None, "H")] * 4)
    ]
    rows = [row | {"row_id": 10 * row["row_id"]} for row in case_rows(columns, cells)]
    table = IncrementalLongTable(spark, str(tmp_path), inputs.class_rules)
    table.merge(make_df(spark, SCHEMAS["case_rows"], rows))

    def spy_materialize(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    def merge_and_count(row_id: int, *cells: str | None) -> tuple[int, int]:
        """Merge one row, assert few seed rows are used, and return (refilled, rebuilt) row counts."""
        table.merge(
            make_df(spark, SCHEMAS["case_rows"], case_rows(columns, [cells], 1, row_id))
        )
        assert materialized["refill"].where("_seed").count() <= 6
        return (
            materialized["refill"].where("_refill").count(),
            materialized["affected-rows"].count(),
        )

    for module in ("filled_sheets", "long_table"):
        monkeypatch.setattr(
            f"casemill.streaming.{module}.materialize_measured", spy_materialize
        )

    # Eight rows precede the next exome patient. Three move to NEW, and P0's first row is also read.
    assert merge_and_count(5035, "NEW") == (8, 4)
    # A row inside a case of another test type affects no patient, not even the null patient ID.
    assert merge_and_count(5075, None, None, "J") == (1, 0)
    assert materialized["blocks"].count() <= 2
    affected_df = (
        table.read().where(col(PATIENT_ID).isin("P0", "NEW")).select(PATIENT_ID, "gen")
    )
    assert_same_rows(affected_df, [("P0", "G"), ("P0", "H"), ("NEW", "H")])


def test_merge_materializes_only_required_rows_of_block(
    spark, inputs, tmp_path, monkeypatch
):
    """The block has 500 single-row cases, and each late row is inserted between two of them."""
    columns = "blutbuch_nummer panel_oder_segregation gen"
    materialized = {}
    cells = [(f"P{n}", "Exom/Nephro", "G") for n in range(500)]
    rows = [
        row | {"row_id": 2 * row["row_id"]} for row in case_rows(columns, cells, 1, 0)
    ]
    table = IncrementalLongTable(spark, str(tmp_path), inputs.class_rules)
    table.merge(make_df(spark, SCHEMAS["case_rows"], rows))

    def spy_materialize(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(
        "casemill.streaming.filled_sheets.materialize_measured", spy_materialize
    )
    for row_id in (101, 301):
        late_rows = case_rows(columns, [(None, None, "H")], 1, row_id)
        table.merge(make_df(spark, SCHEMAS["case_rows"], late_rows))
        assert_same_rows(
            materialized["refill"].select("row_id"), [(row_id - 1,), (row_id,), (998,)]
        )
    assert_same_rows(
        table.read().where("gen = 'H'").select(PATIENT_ID), [("P50",), ("P150",)]
    )


def test_unchanged_refilled_block_still_propagates_patient_id(spark, inputs, tmp_path):
    def merge_rows(rows_by_id: dict) -> None:
        columns = "blutbuch_nummer panel_oder_segregation gen"
        rows = [
            case_rows(columns, [row], first_row_id=row_id)[0]
            for row_id, row in rows_by_id.items()
        ]
        table.merge(make_df(spark, SCHEMAS["case_rows"], rows))

    table = IncrementalLongTable(spark, str(tmp_path), inputs.class_rules)
    merge_rows({10: ("A", "Exom/Nephro"), 1030: ("B",), 2050: ("X", "Panel")})
    merge_rows({20: (None, "Exom/Nephro")})
    merge_rows({3100: (None, "Exom/Nephro", "G")})
    assert_same_rows(table.read().select(PATIENT_ID, "gen"), [("A", None), ("B", "G")])


def test_patient_with_many_rows_is_rebuilt_only_when_first_values_change(
    spark, inputs, tmp_path
):
    def merge_and_count_rebuilt(row_id: int, rows: list) -> int:
        columns = "blutbuch_nummer panel_oder_segregation gen bemerkung"
        original_keep_variants = LongTable.keep_variants
        with patch.object(LongTable, "keep_variants", autospec=True) as spy:
            spy.side_effect = original_keep_variants
            table.merge(
                make_df(
                    spark, SCHEMAS["case_rows"], case_rows(columns, rows, 1, row_id)
                )
            )
        return spy.call_args.args[1].count()

    table = IncrementalLongTable(spark, str(tmp_path), inputs.class_rules)
    control = ("QK", "Exom/Nephro")
    assert (
        merge_and_count_rebuilt(
            100, [(*control, "G1", "old"), *[(*control, "G2")] * 49]
        )
        == 50
    )
    assert merge_and_count_rebuilt(200, [(None, None, "G3")]) == 2
    assert table.read().where("gen = 'G3'").first().bemerkung == "old"
    assert merge_and_count_rebuilt(1, [(*control, None, "new")]) == 52
    expected = [("G1", "old"), ("G2", "new"), ("G3", "new")]
    assert_same_rows(table.read().select("gen", "bemerkung"), expected)


def register(spark, num_cases: int):
    """Generate synthetic cases with five rows and one report each.

    The data is skewed: sheet 1 and the control sample each hold 10% of the cases.
    """
    case_id = floor(col("id") / 5)
    is_first_row = col("id") % 5 == 0
    patient_id = when(case_id % 10 == 3, "QK").otherwise(
        format_string("P%07d", case_id)
    )
    case_fields = {
        PATIENT_ID: patient_id,
        "eingang": format_string("2023-%07d", case_id),
    }
    case_fields |= {"geschlecht": "w", "einsender": "Test Auréval", "bemerkung": "ok"}
    case_fields |= {"panel_oder_segregation": "Exom/Nephro"}
    columns = {
        "row_id": col("id") * 2,
        "sheet_id": when(case_id % 10 == 7, 1).otherwise(floor(case_id / 50) + 2),
        "gen": format_string("G%d", col("id") % 7),
        "path": when(
            is_first_row,
            format_string("/befunde/2023/%s/Befund%d.pdf", patient_id, case_id),
        ),
        **{name: when(is_first_row, value) for name, value in case_fields.items()},
    }
    return spark.range(0, 5 * num_cases, numPartitions=2).withColumns(columns)


def test_merge_scan_size_is_independent_of_history_size(spark, inputs, tmp_path):
    """The batch has 18 new cases, including control samples, and ten widely spaced late rows.

    The allow list contains every patient, so it grows with the history.
    """

    def measure_merge(num_cases: int):
        df = register(spark, num_cases).to(StructType.fromDDL(SCHEMAS["case_rows"]))
        is_late = (col("row_id") >= 10 * (num_cases - 18)) | (
            col("row_id") % num_cases == 510
        )
        allow_list = materialize(df.select(PATIENT_ID), "allow-list")
        table = IncrementalLongTable(
            spark, str(tmp_path / str(num_cases)), inputs.class_rules, allow_list
        )
        table.merge(df.where(~is_late))
        batch_df = materialize(df.where(is_late), "delivery")
        with measured(spark, tmp_path) as metrics:
            table.merge(batch_df)
        assert batch_df.count() == 100
        return metrics

    small = measure_merge(4_000)
    large = measure_merge(40_000)
    assert large.rows_read < 1.25 * small.rows_read and large.jobs <= 26


def test_merge_scans_batch_source_once(spark, inputs, tmp_path):
    """The batch is ten of 50,000 source rows, selected by a filter with no Parquet pushdown."""
    df = register(spark, 10_000).to(StructType.fromDDL(SCHEMAS["case_rows"]))
    source_df = materialize(df, "source")
    table = IncrementalLongTable(spark, str(tmp_path / "table"), inputs.class_rules)
    table.merge(source_df.where("row_id < 100"))
    with measured(spark, tmp_path) as metrics:
        table.merge(source_df.where("row_id % 10000 = 100"))
    assert 50_000 <= metrics.rows_read < 100_000


def test_merge_handles_duplicates_missing_patient_ids_and_empty_batches(
    spark, inputs, tmp_path
):
    columns = "blutbuch_nummer panel_oder_segregation gen"
    initial_rows = case_rows(columns, [("A", "Exom/Nephro")], 1, 10)
    late_rows = case_rows(columns, [(None, "Exom/Nephro", "G1"), ()], 1, 1)
    late_rows += case_rows(columns, [(" nan", None, " G2 "), (" ",)], 1, 11)
    table = IncrementalLongTable(spark, str(tmp_path), inputs.class_rules)
    for rows in (initial_rows, late_rows + late_rows + initial_rows, []):
        table.merge(make_df(spark, SCHEMAS["case_rows"], rows))
    assert_same_rows(
        table.read().select(PATIENT_ID, "gen"), [(None, "G1"), ("A", "G2"), ("", None)]
    )


def make_sparse_sheets(num_rows: int) -> list[dict]:
    """Generate many short, sparse sheets with shared patients, so late rows cause many updates."""
    rng = random.Random(1)

    def random_cell(fill_rate: float, *values: str) -> str | None:
        return rng.choice(values) if rng.random() < fill_rate else None

    return [
        {
            "row_id": row_id,
            "sheet_id": (sheet_id := rng.randrange(num_rows // 15)),
            PATIENT_ID: random_cell(0.25, *[f"P{sheet_id // 3}-{i}" for i in range(4)]),
            "panel_oder_segregation": random_cell(
                0.3, "Exom/Nephro", "Exom/Nephro", "Panel"
            ),
            "af_nummer": random_cell(0.1, str(row_id)),
            "bemerkung": random_cell(0.15, f"{row_id}; more"),
            "gen": random_cell(0.15, f"G{row_id}"),
        }
        for row_id in rng.sample(range(10**6), num_rows)
    ]


def test_allow_list_applies_to_later_batches(spark, inputs, tmp_path):
    allow_list = make_df(
        spark, f"{PATIENT_ID} string", [(" A\t",), ("C",), ("C",), (None,)]
    )
    columns = "blutbuch_nummer panel_oder_segregation gen"
    for first_row_id, patients in ((10, ["A", "B"]), (20, ["C", "D", "A"])):
        cells = [(patient, "Exom/Nephro", f"G{first_row_id}") for patient in patients]
        table = IncrementalLongTable(
            spark, str(tmp_path), inputs.class_rules, allow_list
        )
        table.merge(
            make_df(
                spark, SCHEMAS["case_rows"], case_rows(columns, cells, 1, first_row_id)
            )
        )
    expected = [("A", "G10"), ("A", "G20"), ("C", "G20")]
    assert_same_rows(table.read().select(PATIENT_ID, "gen"), expected)


def test_long_table_matches_sql_after_each_batch(spark, inputs, tmp_path, monkeypatch):
    """Each sheet has four small blocks, so changes propagate both within and across blocks."""
    monkeypatch.setattr("casemill.streaming.filled_sheets.BLOCK_BITS", 18)
    # Disable the small-table optimization to exercise the query plans used for a large register.
    monkeypatch.setattr("casemill.storage.ONE_TASK_BYTES", 0)
    input_dir = StreamInputDir(spark, tmp_path, "case_rows")
    ingested_rows = []
    all_rows = make_sparse_sheets(6000)
    for batch_id, rows in enumerate(
        [all_rows[:3000], all_rows[3000:5700], all_rows[5700:]]
    ):
        input_dir.deliver(rows)
        ingested_rows += rows
        table = IncrementalLongTable(spark, str(tmp_path), inputs.class_rules)
        table.start(input_dir.stream).awaitTermination()
        snapshot_dir = write_tables(
            tmp_path / f"seen-{batch_id}",
            **EDGE_CASE_TABLES | {"case_rows": ingested_rows},
        )
        assert_matches_sql(
            table.read(), long_table_sql.LONG_TABLE_ALL_PATIENTS, snapshot_dir
        )


def test_forward_fill_with_per_column_boundaries_spans_many_blocks(spark, tmp_path):
    """Two long sheets with a sparse gene column receive a few late rows, including duplicates."""
    columns = [PATIENT_ID, "gen"]
    schema = SCHEMAS["case_rows"]
    rows = [row | {"sheet_id": n % 2} for n, row in enumerate(make_sparse_sheets(2000))]
    rows = [
        row if n % 10 == 0 or n >= 1900 else row | {"gen": None}
        for n, row in enumerate(rows)
    ]

    def fill(df, order):
        return forward_fill(df, columns, order)

    sheets = ForwardFilledSheets(
        spark, str(tmp_path), columns, fill, {c: is_original_value(c) for c in columns}
    )
    for batch in (rows[:1900], rows[1880:]):
        sheets.add(make_df(spark, schema, batch))
    expected_df = fill(make_df(spark, schema, rows), REGISTER_ORDER).select(
        "row_id", *columns
    )
    assert_same_rows(
        sheets.by_patient.read().select("row_id", *columns), collect_tuples(expected_df)
    )


def test_manifest_updates_from_both_streams(spark, inputs, tmp_path):
    def make_sheet_row(row_id: int, *cells) -> list[dict]:
        columns = "blutbuch_nummer eingang geschlecht einsender panel_oder_segregation bemerkung"
        return case_rows(columns, [cells], first_row_id=row_id)

    def report_path(patient: str, year: int = 2023) -> str:
        return f"/befunde/{year}/{patient}/Befund.pdf"

    rows_dir = StreamInputDir(spark, tmp_path, "case_rows")
    files_dir = StreamInputDir(spark, tmp_path, "report_files")
    manifest = IncrementalManifest(spark, str(tmp_path), inputs.transfer)

    def refresh_manifest():
        manifest.start(rows_dir.stream, files_dir.stream).awaitTermination()
        return manifest.read().select(*MANIFEST_COLUMNS)

    first_row = make_sheet_row(
        10, "A", "2023", "w", "Test Auréval", "Exom/Nephro", "ok"
    )
    rows_dir.deliver(first_row + make_sheet_row(20, "B"))
    files_dir.deliver(
        [(report_path(patient), DEFAULT_TIMESTAMP, 1) for patient in "BC"]
    )
    assert_same_rows(refresh_manifest(), [(report_path("B"), "B", "2023", 1)])

    # B is forward-filled with an earlier intake date and drops out. C's row arrives after its
    # file, and A's file arrives after its row.
    rows_dir.deliver(make_sheet_row(15, "D", "2019") + make_sheet_row(30, "C", "2024"))
    files_dir.deliver([(report_path("A"), DEFAULT_TIMESTAMP, 2)])
    with stopping_after_writing("reports"):
        refresh_manifest()
    assert_same_rows(
        refresh_manifest(),
        [(report_path("A"), "A", "2023", 2), (report_path("C"), "C", "2024", 1)],
    )


def test_manifest_matches_sql_after_each_batch(spark, tiny_folder, tmp_path):
    tables = {
        name: read_records(tiny_folder, name) for name in ("case_rows", "report_files")
    }
    input_dirs = {name: StreamInputDir(spark, tmp_path, name) for name in tables}
    ingested_rows = {
        name: [] if name in tables else read_records(tiny_folder, name)
        for name in SCHEMAS
    }
    manifest = IncrementalManifest(
        spark, str(tmp_path), Inputs(spark, tiny_folder).transfer
    )
    for batch_id in range(3):
        for name, rows in tables.items():
            input_dirs[name].deliver(rows[batch_id::3])
            ingested_rows[name] += rows[batch_id::3]
        manifest.start(
            *[input_dir.stream for input_dir in input_dirs.values()]
        ).awaitTermination()
        snapshot_dir = write_tables(tmp_path / f"seen-{batch_id}", **ingested_rows)
        manifest_df = manifest.read().select(*MANIFEST_COLUMNS)
        assert_matches_sql(
            manifest_df, streams_sql.STREAM_TRANSFER_MANIFEST, snapshot_dir
        )


def run_with_restart(
    input_dir: StreamInputDir, rows: list, start_query, table_name: str
) -> None:
    """Process every other row, then the rest in a batch that fails and is replayed on restart."""
    input_dir.deliver(rows[::2])
    start_query().awaitTermination()
    input_dir.deliver(rows[1::2])
    with stopping_after_writing(table_name):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_copy_status_deduplicates_attempts_across_batches(spark, inputs, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "copy_attempts")
    status = CopyStatus(spark, str(tmp_path))
    attempts = (
        EDGE_CASE_TABLES["copy_attempts"] + EDGE_CASE_TABLES["copy_attempts"][1:60]
    )
    run_with_restart(
        input_dir, attempts, lambda: status.start(input_dir.stream), "status"
    )
    assert_matches_sql(
        status.table.read(), streams_sql.STREAM_COPY_STATUS, inputs.folder
    )
    # Expect two state stores: one for attempt IDs and one for files.
    assert len(list(tmp_path.glob("checkpoint/state/[0-9]"))) == 2


def test_workbook_ingestion_is_exactly_once_after_restart(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "workbooks")
    ingestion = WorkbookIngestion(spark, str(tmp_path), {PATIENT_ID: ["Nr"]})
    contents = [
        workbook(["Nr"], ["1"]),
        workbook(["Nr"], ["2"], ["3"]),
        None,
        workbook(["No"]),
    ]
    files = [
        (name, "cases", DEFAULT_TIMESTAMP, content)
        for name, content in zip("abcd", contents)
    ]
    run_with_restart(
        input_dir, files, lambda: ingestion.start(input_dir.stream), "rows"
    )
    rows_df = ingestion.store.rows.read().select("path", PATIENT_ID)
    assert_same_rows(rows_df, [("a", "1"), ("b", "2"), ("b", "3")])
    statuses = ["loaded", "loaded", "unreadable", "no_patient_column"]
    status_df = ingestion.store.receipts.read().select("path", "status")
    assert_same_rows(status_df, list(zip("abcd", statuses)))


def test_late_files_are_counted_by_event_date(spark, inputs, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "report_files")
    daily_counts = DailyReportCounts(spark, str(tmp_path))
    run_with_restart(
        input_dir,
        EDGE_CASE_TABLES["report_files"],
        lambda: daily_counts.start(input_dir.stream),
        "days",
    )
    assert_matches_sql(
        daily_counts.table.read(), streams_sql.STREAM_REPORT_ARRIVALS, inputs.folder
    )


def test_replayed_batch_is_counted_once(spark, inputs, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "report_files")
    transfer = ContinuousTransfer(
        spark, str(tmp_path), inputs.transfer, f"{tmp_path}/study"
    )
    run_with_restart(
        input_dir,
        EDGE_CASE_TABLES["report_files"],
        lambda: transfer.start(inputs.sheets, input_dir.stream),
        "tally",
    )
    assert not transfer.table.read().isEmpty()
    assert_matches_sql(
        transfer.table.read(), streams_sql.STREAM_REPORT_TRANSFER, inputs.folder
    )
