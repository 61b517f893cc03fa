"""Column validation, selection and renaming for DataFrames with varying schemas."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from casemill.errors import MissingColumnsError

log = logging.getLogger(__name__)

# Maps each target column name to its candidate source headers, in order of preference.
HeaderAliases = Mapping[str, Sequence[str]]


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    existing = set(df.columns)
    return [column for column in columns if column in existing]


def absent(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that are missing from ``df``, in the order given."""
    existing = set(df.columns)
    return [column for column in columns if column not in existing]


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise ``MissingColumnsError`` listing all missing columns, if there are any."""
    if missing := absent(df, columns):
        raise MissingColumnsError(
            f"Required columns missing from {source_name}: {', '.join(missing)}"
        )


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the order given."""
    return df.select(*get_existing_columns(df, columns))


def select_and_rename(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a ``{name: header}`` mapping. All headers must exist.

    Columns are selected by position because headers may contain dots or differ only in case.
    """
    require_columns(df, headers.values(), "the table")
    source_columns = df.columns
    positional_df = df.toDF(*[f"_{index}" for index in range(len(source_columns))])
    selected_df = positional_df.select(
        *[f"_{source_columns.index(header)}" for header in headers.values()]
    )
    return selected_df.toDF(*headers)


def resolve_columns(df: DataFrame, aliases: HeaderAliases) -> DataFrame:
    """Select each column from its first matching alias, and warn about columns with no match."""
    matches = {
        name: get_existing_columns(df, headers) for name, headers in aliases.items()
    }
    if not any(matches.values()):
        raise MissingColumnsError(f"None of the expected headers is among {df.columns}")
    if missing := [name for name, headers in matches.items() if not headers]:
        log.warning("No header found for: %s", ", ".join(missing))
    return select_and_rename(
        df, {name: headers[0] for name, headers in matches.items() if headers}
    )
