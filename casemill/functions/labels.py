"""Column expressions that derive categorical labels from a row's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from casemill.functions.text import contains_any

# Case outcome labels.
POSITIVE = "positiv"
NEGATIVE = "negativ"
PENDING = "in_process"

# Keywords in a remark that indicate an outcome, including common typos.
NEGATIVE_KEYWORDS = ("negativ", "neagiv", "neagtiv")
POSITIVE_KEYWORDS = ("positiv", "Deletion COL4A4")

# Values that mark a yes/no cell as checked.
CHECK_MARKS = ("X", "x")


def recode_flag(flag: Column, check_marks: Sequence[str] = CHECK_MARKS) -> Column:
    """Return ``yes`` for a checked cell and ``no`` for anything else, including null."""
    return when(flag.isin(*check_marks), "yes").otherwise("no")


def parse_outcome(
    remark: Column,
    negative_keywords: Sequence[str] = NEGATIVE_KEYWORDS,
    positive_keywords: Sequence[str] = POSITIVE_KEYWORDS,
) -> Column:
    """Parse the outcome from a remark; null if no keyword matches.

    Negative keywords take precedence over positive ones.
    """
    is_negative = contains_any(remark, negative_keywords)
    is_positive = contains_any(remark, positive_keywords)
    return when(is_negative, NEGATIVE).when(is_positive, POSITIVE)


def derive_outcome(
    remark: Column,
    gene: Column,
    negative_keywords: Sequence[str] = NEGATIVE_KEYWORDS,
    positive_keywords: Sequence[str] = POSITIVE_KEYWORDS,
) -> Column:
    """Return the outcome parsed from the remark, falling back to the raw remark.

    If the remark is null, the case is positive when it has a gene and pending otherwise.
    """
    default_outcome = when(gene.isNotNull(), POSITIVE).otherwise(PENDING)
    return coalesce(
        parse_outcome(remark, negative_keywords, positive_keywords),
        remark,
        default_outcome,
    )


def label_multiplicity(count: Column) -> Column:
    """Return ``multiple`` if the count is greater than one, otherwise ``single``."""
    return when(count > 1, "multiple").otherwise("single")
