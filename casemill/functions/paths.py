"""Column expressions for paths of the form ``<root>/<year>/<patient folder>/<file>``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    instr,
    left,
    lit,
    regexp_replace,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

# Patterns for a year folder name and for the folder name suffix after the patient number.
YEAR_FOLDER_PATTERN = "20[0-9][0-9]"
KEY_SUFFIX_PATTERN = "(?s)[_| ].+"


def is_in_year_folder(path: Column, root: str) -> Column:
    """Check whether a path is inside a year folder directly under ``root``."""
    return path.rlike(f"^{re.escape(root.rstrip('/'))}/{YEAR_FOLDER_PATTERN}/")


def strip_root(path: Column, root: str) -> Column:
    """Remove the ``root`` prefix and the following slash from a path under ``root``."""
    return substr(path, lit(len(root.rstrip("/")) + 2))


def extract_folder_year(path: Column, root: str) -> Column:
    """Extract the year folder as an integer; null if the path is not in a year folder."""
    year = substring(strip_root(path, root), 1, 4)
    return when(is_in_year_folder(path, root), year).cast("int")


def relative_path(path: Column, root: str) -> Column:
    """Return the path relative to its year folder. Assumes the path is inside one."""
    return strip_root(path, f"{root.rstrip('/')}/yyyy")


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split at the first separator into a prefix and a suffix, which is null if not found."""
    suffix = substr(text, instr(text, separator) + len(separator))
    return substring_index(text, separator, 1), when(text.contains(separator), suffix)


def key_from_folder(folder: Column | str) -> Column:
    """Extract the patient key from a folder name.

    Truncates at the first underscore, pipe or space that is followed by another character.
    """
    return regexp_replace(folder, KEY_SUFFIX_PATTERN, "")


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def flat_name(path: Column) -> Column:
    """Build a file name that is unique to the path and valid on any file system.

    The name is a readable slug of the original file name followed by the path's SHA-256 digest.
    """
    slug = regexp_replace(left(file_name(path), lit(48)), "[^A-Za-z0-9]+", "-")
    return concat_ws("-", slug, sha2(path, 256))
