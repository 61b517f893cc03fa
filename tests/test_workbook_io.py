"""Tests for parsing handcrafted workbooks and for write/read round trips."""

import tracemalloc

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from casemill.sinks.workbooks import (
    write_named_workbooks,
    write_sharded_workbooks,
    write_workbooks,
)
from casemill.sources.workbooks import read_workbooks, parse_workbooks
from casemill.sources.xlsx import read_pages
from tests.helpers import assert_same_rows, read_file_tree, make_df, collect_tuples
from tests.xlsx_files import build_workbook, read_grid, build_text_row, workbook

SHARED_STRINGS_XML = (
    "<si><r><t>a </t></r><r><t>b</t></r><rPh><t>sound</t></rPh></si><si><t>NA</t></si>"
)


def read_first_sheet(content: bytes) -> tuple[list, list]:
    (page,) = read_pages(content, page_rows=10, held_rows=10)
    return page["headers"], page["rows"]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', "a b"),
        ('<c t="s"><v>1</v></c>', None),
        ('<c t="inlineStr"><is><t> nan</t></is></c>', " nan"),
        ('<c t="inlineStr"><is><t>a_x000D__x005F_x0041_</t></is></c>', "a\r_x0041_"),
        ('<c t="str"><f>A1</f><v>007</v></c>', "007"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#REF!</v></c>', None),
        ("<c><v>4000374960.0</v></c>", "4000374960"),
        ("<c><v>1.2E3</v></c>", "1200"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ('<c s="3"><v>2.5</v></c>', "2.5"),
        ('<c s="1"><v>44781.572916666664</v></c>', "2022-08-08 13:45:00"),
        ('<c s="2"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="2"><v>61</v></c>', "1900-03-01 00:00:00"),
        ('<c s="2"><v>4000374960</v></c>', None),
        ('<c t="d"><v>2023-03-05T10:00:00Z</v></c>', "2023-03-05 10:00:00"),
        ('<c s="1"/>', None),
    ],
)
def test_cells_are_converted_to_strings(cell, text):
    _, rows = read_first_sheet(
        build_workbook(f'<row r="2">{cell}<c><v>1</v></c></row>', SHARED_STRINGS_XML)
    )
    assert rows == [[text, "1"]]


def test_supports_1904_date_system():
    content = build_workbook('<row r="2"><c s="1"><v>1.5</v></c></row>', from_1904=True)
    assert read_first_sheet(content) == ([], [["1904-01-02 12:00:00"]])


def test_handles_irregular_headers_blank_rows_and_corrupt_files(spark):
    sparse_workbook = build_workbook(
        build_text_row("A", None, "A", "NA", "A")
        + '<row r="3"><c r="B3"><v>1</v></c><c r="C3"><v>2</v></c><c r="D3"><v>3</v></c></row>'
        + '<row r="700"><c r="E700"><v>4</v></c><c r="AB700"><v>5</v></c></row>'
        + build_text_row("null", "")
    )
    # The corrupt files are synthetic test data.
    corrupt_files = {
        "null": None,
        "empty": b"",
        "cut": sparse_workbook[:-40],
        "xml": build_workbook("<row>"),
    }
    files = [
        ("sparse", sparse_workbook),
        ("headers", workbook(["A"])),
        *corrupt_files.items(),
    ]
    workbooks = parse_workbooks(
        make_df(spark, "path string, file_content binary", files)
    )

    assert {path for path, _ in collect_tuples(workbooks.unreadable())} == set(
        corrupt_files
    )
    assert_same_rows(
        workbooks.cells().drop("path"),
        [(3, 2, "Unnamed: 1", "1"), (3, 3, "A.1", "2"), (3, 4, "NA", "3")]
        + [(700, 5, "A.2", "4"), (700, 28, "Unnamed: 27", "5")],
    )
    assert_same_rows(
        workbooks.rows({"second": ["B", "A.1", "A"], "none": []}),
        [
            ("sparse", row_no, "2" if row_no == 3 else None, None)
            for row_no in range(2, 701)
        ],
    )


def test_sharded_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        " a ",
        "<&>\"'",
        "a\r\nb\tc",
        "\x00\x1f",
        "_x0041_",
        "_x0041\x01",
        "=1+1",
        "007",
        "🧊",
    ]
    rows = [
        ("a/b" if i else "c", str(i), text) for i, text in enumerate([None, *texts * 5])
    ]
    df = make_df(spark, "shard string, no string, text string", rows)
    written_files_df = write_sharded_workbooks(
        df, str(tmp_path), col("shard"), rows_per_workbook=16
    )

    shard_counts_df = written_files_df.groupBy("shard").agg(
        count("*"), F.sum("data_rows")
    )
    assert_same_rows(shard_counts_df, [("a/b", 3, 45), ("c", 1, 1)])
    assert set(read_file_tree(tmp_path)) == {
        file for (file,) in collect_tuples(written_files_df.select("file"))
    }
    workbooks = read_workbooks(spark, f"{tmp_path}/*.xlsx")
    assert_same_rows(
        workbooks.rows({c: [c] for c in df.columns}).select(*df.columns), rows
    )


def test_rows_over_sheet_limit_roll_over_to_new_files(spark, tmp_path):
    rows = [("full", ["n"], [str(i)]) for i in range(6)] + [
        ("full", ["n"]),
        ("sub/none", ["n"]),
    ]
    df = make_df(spark, "name string, headers array<string>, cells array<string>", rows)
    for _ in range(2):
        write_named_workbooks(df, str(tmp_path), "cells", max_data_rows=3)
        cells_by_file = {
            name: [*read_grid(data).values()]
            for name, data in read_file_tree(tmp_path).items()
        }
        assert cells_by_file == {
            "full.xlsx": [*"n012"],
            "full.2.xlsx": [*"n345"],
            "sub/none.xlsx": ["n"],
        }


def test_oversized_cell_is_written_untruncated_and_logged(spark, tmp_path, caplog):
    write_workbooks(make_df(spark, "remark string", [("x" * 40_000,)]), str(tmp_path))
    (content,) = read_file_tree(tmp_path).values()
    assert read_grid(content)[2, 1] == "x" * 40_000
    assert "1 cells" in caplog.text and "32767" in caplog.text


def test_small_numbers_are_formatted_without_scientific_notation():
    assert read_first_sheet(
        build_workbook(build_text_row("h") + "<row><c><v>1E-5</v></c></row>")
    )[1] == [["0.00001"]]


def test_peak_memory_is_independent_of_row_count():
    def measure_peak_bytes(num_rows: int) -> int:
        content = build_workbook(build_text_row("some cell") * num_rows)
        tracemalloc.start()
        rows_read = sum(len(page["rows"]) for page in read_pages(content, 64, 500))
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert rows_read == num_rows - 1
        return peak

    assert measure_peak_bytes(32_000) < 1.2 * measure_peak_bytes(4_000)


def test_pages_flushed_early_get_headers_or_are_dropped_on_later_error(
    spark, monkeypatch
):
    """Two of the sheets are deliberately corrupted near the end."""
    monkeypatch.setattr("casemill.sources.workbooks.PAGE_ROWS", 4)
    monkeypatch.setattr("casemill.sources.workbooks.BATCH_ROWS", 10)
    rows_xml = build_text_row("h") + "".join(
        build_text_row(str(n) if n % 9 else None) for n in range(2, 3000)
    )
    suffixes = {
        "whole": "",
        "cut off": "<row><c>",
        "disordered": '<row r="9"><c><v>1</v></c></row>',
    }
    files = [
        (path, build_workbook(rows_xml + suffix)) for path, suffix in suffixes.items()
    ]
    workbooks = parse_workbooks(
        make_df(spark, "path string, file_content binary", files)
    )
    expected = [("whole", n, str(n) if n % 9 else None) for n in range(2, 3000)]
    assert_same_rows(workbooks.rows({"cell": ["h"]}), expected)
    metadata_df = workbooks.facts().select("path", "data_rows", isnull("error"))
    expected_corrupt = [(path, None, False) for path in ("cut off", "disordered")]
    assert_same_rows(metadata_df, [("whole", 2998, True), *expected_corrupt])
