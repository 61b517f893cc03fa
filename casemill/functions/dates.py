"""Column expressions for dates that were entered manually or exported from date cells."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring, when

# Supported input formats: 2023-03-05, optionally with a time of day, and 5.3.2023.
YEAR_FIRST_PATTERN = (
    r"^[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?)?\z"
)
DAY_FIRST_PATTERN = r"^(\d\d?)\.(\d\d?)\.([1-9]\d{3})\z"

# Formats for the run time in file names and logs.
TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
DATE_FORMAT = "%Y-%m-%d"


def parse_date(text: Column) -> Column:
    """Parse a string as a date; null unless it is a valid date fully matching a supported format."""
    year_first = when(text.rlike(YEAR_FIRST_PATTERN), substring(text, 1, 10)).when(
        text.rlike(DAY_FIRST_PATTERN),
        regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1"),
    )
    return year_first.try_cast("date")


def normalize_date(text: Column) -> Column:
    """Normalize a date string to ``yyyy-MM-dd``; null if it is not a valid date."""
    return parse_date(text).cast("string")


def utc_time(moment: datetime | None = None) -> datetime:
    """Return ``moment`` (default: now) as a naive UTC datetime. Naive input is treated as UTC."""
    moment = moment or datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )
