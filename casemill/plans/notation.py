"""Reading hand-written DNA changes, such as ``c.88+1_90del het``, into structured variants.

Structured variants can be sorted along a gene and compared with public catalogs. Three bases make
a codon, so a protein change at any other codon points to a typing error in one of the two cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    isnotnull,
    lit,
    nullif,
    nvl2,
    regexp_extract,
    when,
    zeroifnull,
)

from casemill.sinks.snapshots import Snapshot, write_snapshot
from casemill.sinks.stored import StoredTable

RAW_VARIANT_COLUMNS = ("gen", "cdna", "protein")

_POSITION_PATTERN = "([0-9]{1,9})([+-][0-9]{1,9})?"
_CHANGE_PATTERN = "[ACGT]>[ACGT]|(?:del|dup)[ACGT]*|(?:del)?ins[ACGT]+"
_ZYGOSITY_PATTERN = " (het|hom)"
_NOTATION_PATTERN = rf"\Ac\.{_POSITION_PATTERN}(?:_{_POSITION_PATTERN})?({_CHANGE_PATTERN})(?:{_ZYGOSITY_PATTERN})?\z"


def parse_variants(long_table: DataFrame) -> DataFrame:
    """Parse each distinct (gene, DNA change, protein change) row with a non-null DNA change.

    Invalid notation gets the ``change_type`` ``unparsed`` and null positions and bases.
    """

    def extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
        return nullif(regexp_extract(text, pattern, group), lit(""))

    group_names = ("start", "start_by", "end", "end_by", "change")
    capture_groups = {
        name: extract_or_null("cdna", _NOTATION_PATTERN, i)
        for i, name in enumerate(group_names, 1)
    }
    start, start_offset, end, end_offset = (
        col(name).cast("int") for name in group_names[:4]
    )
    substitution_type = when(col("change").contains(">"), "substitution")
    # Compare codon numbers as strings so that long values cannot overflow.
    codon = extract_or_null("protein", r"\Ap\.[A-Za-z]{3}0*([0-9]+)")
    parsed_columns = {
        "zygosity": extract_or_null("cdna", rf"{_ZYGOSITY_PATTERN}\z"),
        "change_type": coalesce(
            substitution_type, extract_or_null("change", "([a-z]+)"), lit("unparsed")
        ),
        "start_pos": start,
        "start_offset": when(isnotnull(start), zeroifnull(start_offset)),
        "end_pos": coalesce(end, start),
        "end_offset": when(
            isnotnull(start), zeroifnull(nvl2(end, end_offset, start_offset))
        ),
        "new_bases": extract_or_null("change", "(?:>|ins)(.+)"),
        "codon_matches": codon == ceil(start / 3).cast("string"),
    }
    variants_df = (
        long_table.where(isnotnull("cdna")).select(*RAW_VARIANT_COLUMNS).distinct()
    )
    return (
        variants_df.withColumns(capture_groups)
        .withColumns(parsed_columns)
        .drop(*group_names)
    )


def store_catalog(
    long_table: DataFrame, path: str, review_snapshot: Snapshot
) -> DataFrame:
    """Write parsed variants to ``path``, and suspect ones to ``review_snapshot`` with a ``reason``."""
    spark = long_table.sparkSession
    parsed_df = parse_variants(long_table)
    review_snapshot.check_free(spark)
    catalog = StoredTable(spark, path, parsed_df.schema.toDDL(), RAW_VARIANT_COLUMNS)
    catalog.replace(parsed_df)
    reason = when(col("change_type") == "unparsed", "unreadable notation").when(
        ~col("codon_matches"), "protein change at another codon"
    )
    flagged_df = (
        catalog.read()
        .select(*RAW_VARIANT_COLUMNS, reason.alias("reason"))
        .dropna(subset="reason")
    )
    write_snapshot(flagged_df, review_snapshot)
    return catalog.read()
