"""Shared case sheet preprocessing: row ordering, cell cleaning and patient ID assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from casemill.functions.dates import normalize_date
from casemill.functions.text import nullify_tokens, strip_text
from casemill.operators.fill import SheetOrder, forward_fill
from casemill.register import PATIENT_ID, ROW_ID, REPORT_DATE, SHEET_ID, VARIANT_COLUMNS

REGISTER_ORDER = SheetOrder(SHEET_ID, ROW_ID)

# A worksheet has a fixed row limit, so workbook rows don't need to be split into blocks.
WORKBOOK_ORDER = SheetOrder("path", "row_no", block_bits=())

# Strings treated as null in any column, and in the variant columns.
NULL_TOKENS = ("nan",)
VARIANT_NULL_TOKENS = ("", "nan", "NaN", "null", "NULL")


def received_before(day: str) -> Column:
    """Return whether a row was received before the start of ``day`` (``yyyy-MM-dd``)."""
    return col("received_at") < lit(day).cast("timestamp_ntz")


def strip_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing whitespace from ``columns``."""
    return df.withColumns({column: strip_text(column) for column in columns})


def clean_cells(
    df: DataFrame,
    columns: Sequence[str],
    variant_columns: Sequence[str] = VARIANT_COLUMNS,
    strip: bool = True,
) -> DataFrame:
    """Strip whitespace, convert null tokens to null and format the report date as ``yyyy-MM-dd``.

    Outside the variant columns, a whitespace-only cell becomes an empty string rather than null.
    """

    def clean_column(column: str) -> Column:
        if column == REPORT_DATE:
            return normalize_date(col(column))
        null_tokens = VARIANT_NULL_TOKENS if column in variant_columns else NULL_TOKENS
        return nullify_tokens(col(column), null_tokens)

    stripped = strip_cells(df, columns) if strip else df
    return stripped.withColumns({column: clean_column(column) for column in columns})


def patient_rows(
    sheets: DataFrame, columns: Sequence[str], order: SheetOrder = REGISTER_ORDER
) -> DataFrame:
    """Return rows of all test types with their patient ID and stripped, unfilled ``columns``.

    The patient ID is cleaned and forward-filled; rows that still have none are dropped.
    """
    projected = sheets.select(order.sheet, order.position, PATIENT_ID, *columns)
    filled = forward_fill(clean_cells(projected, [PATIENT_ID]), [PATIENT_ID], order)
    return strip_cells(filled.where(col(PATIENT_ID) != ""), columns)
