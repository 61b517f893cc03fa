"""Readers for required, optional, curated and streaming Parquet inputs."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from casemill.errors import MissingInputError, UnreadableInputError
from casemill.register import TEXT_COLUMNS
from casemill.storage import Location

log = logging.getLogger(__name__)

SCHEMAS = {
    "case_rows": "row_id bigint, sheet_id bigint, received_at timestamp_ntz, "
    + ", ".join(f"{column} string" for column in TEXT_COLUMNS),
    "workbooks": "path string, kind string, modified_at timestamp_ntz, file_content binary",
    "allow_list": "blutbuch_nummer string, material string, listed_at timestamp_ntz",
    "report_files": "path string, modified_at timestamp_ntz, size_bytes bigint, "
    "file_content binary",
    "copy_attempts": "attempt_id bigint, path string, attempted_at timestamp_ntz, "
    "succeeded boolean, error_text string",
    "study_files": "path string, modified_at timestamp_ntz, size_bytes bigint, sha256 string",
    "sender_sites": "entry_id bigint, einsender string, standort string",
    "subpanel_names": "entry_id bigint, sub_panel string, replacement string",
    "recode_rules": "rule_id bigint, rule_set string, input_value string, output_value string",
    "variant_rules": "rule_id bigint, match_column string, match_values array<string>, "
    "output_value string",
    "header_rules": "rule_id bigint, rule_set string, target_column string, header_text string",
}

# Maximum on-disk size at which a curated table is broadcast.
CURATED_BROADCAST_BYTES = 4 << 20


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a required Parquet table, inferring the schema from its files if none is given."""
    if not Location(spark, path).has_matches():
        raise MissingInputError(f"No table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except (AnalysisException, Py4JJavaError) as error:
        raise UnreadableInputError(f"Cannot read the table at {path}") from error


def read_curated_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a rules or lookup table, adding a broadcast hint if it is small on disk.

    A small table is also coalesced to one partition so that grouping it needs no shuffle. Larger
    tables use the default join strategy.
    """
    df = read_table(spark, path, schema)
    if Location(spark, path).size() > CURATED_BROADCAST_BYTES:
        return df
    return broadcast(df.coalesce(1))


def load_optional_source(
    loader: Callable[[], DataFrame], fallback_message: str
) -> DataFrame | None:
    """Load an optional input, or log a warning and return ``None`` if it is missing."""
    try:
        return loader()
    except MissingInputError as error:
        log.warning("%s; %s", error, fallback_message)
        return None


def create_empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or a growing folder as a stream, regardless of file age."""
    if not Location(spark, path).exists():
        raise MissingInputError(f"No table at {path}")
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))
