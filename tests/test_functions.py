"""Test column expressions against plain Python and hand-picked edge cases."""

import hashlib
import sys
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from casemill.functions import dates, labels, paths, text
from tests.helpers import make_df, collect_tuples


def evaluate_expression(spark, expression, values) -> list:
    df = make_df(spark, "value string", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(expression(col("value"))))]


def assert_maps_values(spark, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


def test_whitespace_chars_match_python_isspace():
    whitespace = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    assert list(text.WHITESPACE_CHARS) == whitespace


def test_strip_text_removes_leading_and_trailing_whitespace(spark):
    padded = [
        value for char in text.WHITESPACE_CHARS for value in (f"{char}a", f"a{char}")
    ]
    unchanged = {value: value for value in ["~", "\x7f", "ü", "a b", "", None]}
    assert_maps_values(
        spark,
        lambda _: text.strip_text("value"),
        dict.fromkeys(padded, "a") | unchanged,
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("ab🧊;; \n\x1c\x85\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}"),
        min_size=40,
    )
)
def test_strip_and_split_match_python(spark, values):
    def reference_split(value):
        items = [item.strip() for item in value.split(";") if item.strip()]
        return (items or [""]) if ";" in value else None

    stripped = evaluate_expression(spark, lambda _: text.strip_text("value"), values)
    assert stripped == [value.strip() for value in values]
    assert evaluate_expression(spark, text.split_items, values) == [
        reference_split(value) for value in values
    ]


def test_normalize_date_parses_only_supported_formats(spark):
    rejected = [
        "31.02.2023",
        "4.5.21",
        "2023-3-5",
        "2023-03-05\n",
        "2023-03-05 24:00:00",
    ]
    rejected += [
        "2023-03-05 10:00",
        "2023-03-05 10:00:00.123",
        "0999-12-31",
        "1.13.2023",
        "",
        None,
    ]
    accepted = {
        "2023-03-05": "2023-03-05",
        "2024-02-29 23:59:59.999999": "2024-02-29",
        "5.3.2023": "2023-03-05",
        "01.01.1000": "1000-01-01",
        "1582-10-10 00:00:00": "1582-10-10",
    }
    assert_maps_values(spark, dates.normalize_date, accepted | dict.fromkeys(rejected))


def test_run_timestamps_are_converted_to_utc():
    local_time = datetime(2026, 1, 1, 0, 30, tzinfo=timezone(timedelta(hours=1)))
    assert dates.utc_time(local_time) == datetime(2025, 12, 31, 23, 30)


def test_key_from_folder_truncates_only_at_non_trailing_delimiter(spark):
    expected = {
        "A_x": "A",
        "A x_y": "A",
        "A|x": "A",
        "A_": "A_",
        "_A": "",
        "A__": "A",
        "A_\n": "A",
    }
    assert_maps_values(spark, paths.key_from_folder, expected)


def test_extract_folder_year_matches_only_year_folders_directly_under_root(spark):
    expected = {
        "/r+/2000/a": 2000,
        "/r+/2099/": 2099,
        "/r+/1999/a": None,
        "/rr/2020/a": None,
    }
    assert_maps_values(
        spark, lambda path: paths.extract_folder_year(path, "/r+/"), expected
    )


def test_flat_name_combines_sanitized_basename_and_path_hash(spark):
    prefixes = {"/a b/Fälle.xlsx": "F-lle-xlsx", "file:/a/../b": "b", "": ""}
    prefixes["/" + "n" * 300] = "n" * 48
    digests = {path: hashlib.sha256(path.encode()).hexdigest() for path in prefixes}
    assert_maps_values(
        spark,
        paths.flat_name,
        {path: f"{prefixes[path]}-{digests[path]}" for path in prefixes},
    )


def test_derive_outcome_prioritizes_negative_keywords_and_falls_back_to_gene(spark):
    cases = [
        (None, "G", "positiv"),
        (None, None, "in_process"),
        ("positiv, Mutter neagiv", None, "negativ"),
        ("Deletion COL4A4", None, "positiv"),
        ("Positiv", "G", "Positiv"),
        ("", "G", ""),
    ]
    df = make_df(spark, "remark string, gene string", cases)
    outcome = labels.derive_outcome(col("remark"), col("gene"))
    assert collect_tuples(df.select("*", outcome)) == cases


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ('a","b":"', None),
        (None, None),
    ]
    digests = collect_tuples(
        make_df(spark, "a string, b string", pairs * 2).select(text.fingerprint("ab"))
    )
    assert len(set(digests)) == len(pairs)
