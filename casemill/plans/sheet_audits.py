"""Data quality checks on the case sheets, for the people who maintain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
    year,
)

from casemill.functions.dates import DAY_FIRST_PATTERN, parse_date
from casemill.functions.text import fingerprint, split_items
from casemill.operators.fill import SheetOrder, forward_fill
from casemill.operators.groups import (
    SALT_LOCALITY_BITS,
    any_non_null,
    with_group_aggregates,
)
from casemill.operators.profile import cells, aggregate_per_label, sketch_columns, total
from casemill.plans.cohort import INTAKE_CUTOFF
from casemill.plans.long_table import LongTable
from casemill.plans.sheets import REGISTER_ORDER, clean_cells, patient_rows, strip_cells
from casemill.register import (
    COHORT_COLUMNS,
    PATIENT_ID,
    ROW_ID,
    REPORT_DATE,
    SHEET_ID,
    TEXT_COLUMNS,
    VARIANT_COLUMNS,
)


def count_fill_leaks(
    sheets: DataFrame, order: SheetOrder = REGISTER_ORDER
) -> DataFrame:
    """Count forward-filled cells per cohort column, and those filled from another patient.

    To trace the source of a fill, each non-null cell propagates its patient ID, not its value.
    """
    order = order.fitted(sheets)
    columns = [column for column in COHORT_COLUMNS if column != PATIENT_ID]
    owner_columns = {column: f"_owner_{column}" for column in columns}
    non_null_flags = sheets.select(
        order.sheet, order.position, PATIENT_ID, *columns
    ).withColumns({column: isnotnull(column) for column in columns})
    # A row without a patient ID can also be the source of a fill, so it needs a non-null tag.
    tag = col("_tag")
    tagged = forward_fill(non_null_flags, [PATIENT_ID], order).withColumn(
        "_tag", coalesce(concat(lit("="), PATIENT_ID), lit(""))
    )
    with_owners = tagged.withColumns(
        {owner_columns[c]: when(col(c), tag) for c in columns}
    )
    filled = forward_fill(with_owners, list(owner_columns.values()), order)
    per_patient = filled.groupBy(PATIENT_ID).agg(
        *[
            (count(owner_columns[c]) - count_if(c)).alias(f"_filled_{c}")
            for c in columns
        ],
        *[
            count_if(col(owner_columns[c]) != tag).alias(f"_leaked_{c}")
            for c in columns
        ],
    )

    def build_metrics(column: str) -> dict[str, Column]:
        leaked = col(f"_leaked_{column}")
        return {
            "cells_filled": total(f"_filled_{column}"),
            "cells_leaked": total(leaked),
            "patients_affected": count(when(leaked > 0, col(PATIENT_ID))),
        }

    return aggregate_per_label(per_patient, columns, "column_name", build_metrics)


def find_misaligned_lists(sheets: DataFrame) -> DataFrame:
    """Return rows with misaligned variant lists, with the item count of each variant column.

    A row is misaligned if a list is shorter than the longest, or DNA and protein counts differ.
    """
    count_columns = dict(
        zip(
            VARIANT_COLUMNS, ["gen_items", "cdna_items", "protein_items", "class_items"]
        )
    )

    def count_items(column: str) -> Column:
        scalar_count = isnotnull(column).cast("int")
        return coalesce(array_size(split_items(col(column))), scalar_count).alias(
            count_columns[column]
        )

    with_lists = sheets.where(concat_ws("", *VARIANT_COLUMNS).contains(";"))
    # Wrap the counts in a generator so they are evaluated once, not for each use in the filter.
    sizes = inline(array(struct(*map(count_items, count_columns))))
    item_counts = clean_cells(with_lists, VARIANT_COLUMNS).select(
        ROW_ID, SHEET_ID, sizes
    )
    min_list_size = least(*[when(col(n) > 1, col(n)) for n in count_columns.values()])
    has_cdna_and_protein = least("cdna_items", "protein_items") > 0
    return item_counts.where(
        (min_list_size < greatest(*count_columns.values()))
        | (has_cdna_and_protein & (col("cdna_items") != col("protein_items")))
    )


def profile_date_cells(sheets: DataFrame, cutoff: str = INTAKE_CUTOFF) -> DataFrame:
    """Count date formats, and errors from comparing to ``cutoff`` as text, per sheet and column."""
    value = col("value")
    passes_as_text = col("_passes_as_text")
    date_cells = cells(sheets, [SHEET_ID], ["eingang", REPORT_DATE]).withColumn(
        "_passes_as_text", value >= cutoff
    )
    parsed = strip_cells(date_cells, ["value"]).withColumns(
        {"_day": parse_date(value), "_day_first": value.rlike(DAY_FIRST_PATTERN)}
    )
    is_parseable = isnotnull("_day")
    passes_as_date = is_parseable & (col("_day") >= lit(cutoff).cast("date"))
    return parsed.groupBy(SHEET_ID, "column_name").agg(
        count_if(is_parseable & ~col("_day_first")).alias("iso_cells"),
        count_if(is_parseable & col("_day_first")).alias("day_first_cells"),
        count_if(~is_parseable).alias("unreadable_cells"),
        count_if(passes_as_text & ~passes_as_date).alias("wrongly_passed"),
        count_if(passes_as_date & ~passes_as_text).alias("wrongly_failed"),
    )


def find_duplicate_rows(
    sheets: DataFrame, order: SheetOrder = REGISTER_ORDER
) -> DataFrame:
    """Return exact duplicates of an earlier row of the same patient, across all sheets.

    Each includes the ``first_row_id`` and the number of ``occurrences``. Blank rows are ignored.
    """
    content_fingerprint = fingerprint(
        [column for column in TEXT_COLUMNS if column != PATIENT_ID]
    )
    non_blank = sheets.where(any_non_null(TEXT_COLUMNS)).select(
        order.sheet, order.position, PATIENT_ID, content_fingerprint.alias("_content")
    )
    grouped = with_group_aggregates(
        forward_fill(non_blank, [PATIENT_ID], order.fitted(sheets)),
        ["_content", PATIENT_ID],
        {"first_row_id": F.min(order.position), "occurrences": count("*")},
        spread_by=shiftright(order.position, SALT_LOCALITY_BITS),
    )
    is_duplicate = (col("occurrences") > 1) & (
        col(order.position) > col("first_row_id")
    )
    return grouped.where(is_duplicate).select(
        order.position, "first_row_id", PATIENT_ID, "occurrences"
    )


def find_field_conflicts(
    sheets: DataFrame, order: SheetOrder = REGISTER_ORDER
) -> DataFrame:
    """Return each patient's conflicting values for sex, year of birth or accession number."""
    columns = ["geschlecht", "geburtsjahr", "af_nummer"]
    return (
        cells(
            patient_rows(sheets, columns, order), [PATIENT_ID, order.position], columns
        )
        .where(~col("value").isin("", "nan"))
        .groupBy(PATIENT_ID, "column_name", "value")
        .agg(
            F.min(order.position).alias("_first"), F.max(order.position).alias("_last")
        )
        .groupBy(PATIENT_ID, "column_name")
        .agg(
            count("*").alias("distinct_values"),
            min_by("value", "_first").alias("first_value"),
            max_by("value", "_last").alias("last_value"),
        )
        .where(col("distinct_values") > 1)
    )


def reconcile_allow_list(
    sheets: DataFrame, allow_list: DataFrame, settings: LongTable = LongTable()
) -> DataFrame:
    """Return each allow-listed or exome patient ID with its count in both and a ``status``.

    The status is ``exported`` if in both, ``not_listed`` if only an exome patient, ``no_exome`` if
    listed and registered for another test, and otherwise ``unknown``.
    """
    cleaned = settings.clean(sheets)
    ids_by_source = (
        strip_cells(allow_list, [PATIENT_ID])
        .select(PATIENT_ID, lit("list").alias("seen_in"))
        .union(settings.select_exome(cleaned).select(PATIENT_ID, lit("exome")))
        .union(cleaned.select(PATIENT_ID, lit("sheets")))
    )
    list_count, exome_count, sheet_count = (
        count_if(col("seen_in") == source) for source in ("list", "exome", "sheets")
    )
    status = (
        when(list_count == 0, "not_listed")
        .when(exome_count > 0, "exported")
        .when(sheet_count > 0, "no_exome")
        .otherwise("unknown")
    )
    return (
        ids_by_source.dropna(subset=[PATIENT_ID])
        .groupBy(PATIENT_ID)
        .agg(
            list_count.alias("list_entries"),
            exome_count.alias("exome_rows"),
            status.alias("status"),
        )
        .where("list_entries > 0 OR exome_rows > 0")
    )


def profile_register(sheets: DataFrame) -> DataFrame:
    """Count non-null and approximate distinct values per column and ``period`` (year or ``all``)."""
    by_year = sheets.withColumn("period", year("received_at").cast("string"))
    return sketch_columns(by_year, TEXT_COLUMNS, "period")
