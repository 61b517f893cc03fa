"""Column expressions for cleaning and parsing manually entered text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    initcap,
    lit,
    regexp_count,
    sha2,
    split,
    struct,
    to_json,
    unhex,
    when,
)

# Unicode whitespace and the four ASCII separators. Spark's trim() only removes plain spaces.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(column_name: str) -> Column:
    """Trim all leading and trailing whitespace from the named column.

    Trimming by a set of characters is slow, so it is skipped if both ends are visible ASCII.
    """
    quoted = f"`{column_name.replace('`', '``')}`"
    last_byte = f"substring(binary({quoted}), -1, 1)"
    is_trimmed = f"{quoted} >= '!' AND {quoted} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return when(expr(is_trimmed), col(quoted)).otherwise(
        btrim(quoted, lit(WHITESPACE_CHARS))
    )


def nullify_tokens(text: Column, null_tokens: Sequence[str]) -> Column:
    """Replace the given missing-value placeholders with null."""
    return when(~text.isin(*null_tokens), text)


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords as a case-sensitive substring."""
    return reduce(or_, [text.contains(keyword) for keyword in keywords])


def split_items(text: Column, separator: str = ";") -> Column:
    """Split a string on a single-character separator into trimmed, non-empty items.

    Returns null if the string is null or has no separator, and ``[""]`` if it has only separators.
    """
    escaped_sep = re.escape(separator)
    # The lookbehind keeps matching linear on long runs of whitespace.
    split_pattern = f"(?<![{WHITESPACE_CHARS}])[{WHITESPACE_CHARS}]*{escaped_sep}[{WHITESPACE_CHARS}{escaped_sep}]*"
    items = split(btrim(text, lit(WHITESPACE_CHARS + separator)), split_pattern)
    return when(text.contains(separator), items)


def count_items(text: Column | str, separator: str) -> Column:
    """Return the number of ``separator`` occurrences plus one; null for null input."""
    return regexp_count(text, lit(re.escape(separator))).cast("long") + 1


def format_bool(flag: Column) -> Column:
    """Format a boolean as the string ``True`` or ``False``."""
    return initcap(flag.cast("string"))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a SHA-256 digest of the columns, to compare wide rows without shuffling them.

    The digest distinguishes nulls from empty strings and is sensitive to column boundaries.
    """
    return unhex(sha2(to_json(struct(*columns)), 256))
