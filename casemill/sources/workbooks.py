"""Read XLSX workbooks in parallel, with every cell as a string.

Python only parses the files. Header naming, header matching and cell selection are Spark
expressions over each workbook's own header array, so they need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.errors import ConfigError
from casemill.operators.columns import HeaderAliases
from casemill.sources import xlsx
from casemill.sources.folders import find_files, read_files
from casemill.storage import materialize
from casemill.tasks import register_pickle_by_value, ensure_parallelism

# Sheet rows per page, and the approximate number of rows a Python worker buffers at a time.
PAGE_ROWS = 256
BATCH_ROWS = 20_000

# Header rules are built into the query plan, so they count as configuration and must stay small.
MAX_HEADER_RULES = 10_000

_PAGE_SCHEMA = (
    "error string, headers array<string>, data_rows bigint, first_row bigint, "
    "rows array<array<string>>"
)


def header_choices(header_rules_df: DataFrame) -> dict[str, dict[str, list[str]]]:
    """Collect the header aliases for each rule set and target column, ordered by ``rule_id``."""
    rules = header_rules_df.take(MAX_HEADER_RULES + 1)
    if len(rules) > MAX_HEADER_RULES:
        raise ConfigError(f"More than {MAX_HEADER_RULES} header rules")
    aliases_by_rule_set: dict[str, dict[str, list[str]]] = {}
    for rule in sorted(rules, key=lambda rule: rule.rule_id):
        aliases = aliases_by_rule_set.setdefault(rule.rule_set, {})
        aliases.setdefault(rule.target_column, []).append(rule.header_text)
    return aliases_by_rule_set


def header_position(headers: Sequence[str]) -> Column:
    """Return the 1-based position of the first of ``headers`` found in a workbook, or null."""
    candidates = array(*[lit(header) for header in headers])
    first_match = get(array_intersect(candidates, "headers"), 0)
    return array_position("headers", first_match).cast("int")


def has_header(headers: Sequence[str]) -> Column:
    """Return whether a workbook has any of ``headers``."""
    return isnotnull(header_position(headers))


def present_columns(aliases: HeaderAliases) -> Column:
    """Return the column names in ``aliases`` that have a matching workbook header, in order."""
    matched_names = [
        when(has_header(headers), name) for name, headers in aliases.items()
    ]
    return array_compact(array(*matched_names).cast("array<string>"))


def missing_columns(aliases: HeaderAliases) -> Column:
    """Return the column names in ``aliases`` that have no matching workbook header, in order."""
    return array_except(array(*map(lit, aliases)), present_columns(aliases))


@dataclass(frozen=True)
class Workbooks:
    """Parsed workbooks, stored as pages of consecutive sheet rows.

    Every page carries its workbook's metadata (``facts``): the input columns, such as ``path``,
    plus ``error`` (null if it is readable), ``headers`` and the number of ``data_rows``.
    """

    pages: DataFrame

    def where(self, condition: Column) -> Workbooks:
        """Filter workbooks by a condition on their metadata."""
        return Workbooks(self.pages.where(condition))

    def with_facts(self, facts: dict[str, Column]) -> Workbooks:
        """Add metadata columns derived from the existing ones."""
        return Workbooks(self.pages.withColumns(facts))

    def facts(self) -> DataFrame:
        """Return one metadata row per workbook, including unreadable ones."""
        return self.pages.where(col("first_row") == 2).drop("first_row", "rows")

    def unreadable(self) -> DataFrame:
        """Return the ``path`` and ``error`` of each workbook that could not be read."""
        return self.facts().where(isnotnull("error")).select("path", "error")

    def cells(self) -> DataFrame:
        """Return one row per non-null data cell, with its position and header."""
        index = col("_index")
        return (
            self._sheet_rows(self.pages)
            .select("*", posexplode("_cells").alias("_index", "cell_text"))
            .where(isnotnull("cell_text"))
            .select(
                "path",
                "row_no",
                (index + 1).alias("col_no"),
                coalesce(get("headers", index), _default_header_name(index)).alias(
                    "header_text"
                ),
                "cell_text",
            )
        )

    def rows(
        self, aliases: HeaderAliases, facts: Sequence[str] = (), keep_blank: bool = True
    ) -> DataFrame:
        """Return ``path``, ``row_no`` and one column per entry in ``aliases``, matched by header.

        A column is null for workbooks that have none of its headers.
        """
        index_columns = {
            f"_at_{name}": header_position(headers) - 1
            for name, headers in aliases.items()
        }
        rows_df = self._sheet_rows(self.pages.withColumns(index_columns))
        if not keep_blank:
            rows_df = rows_df.where(array_size("_cells") > 0)
        value_columns = {name: get("_cells", col(f"_at_{name}")) for name in aliases}
        return rows_df.withColumns(value_columns).select(
            "path", "row_no", *facts, *aliases
        )

    @staticmethod
    def _sheet_rows(pages_df: DataFrame) -> DataFrame:
        rows_df = pages_df.select("*", posexplode("rows").alias("_offset", "_cells"))
        return rows_df.withColumn("row_no", col("first_row") + col("_offset"))


def read_workbooks(spark: SparkSession, path: str) -> Workbooks:
    """Read workbooks from a file, a folder tree or a glob pattern."""
    return parse_workbooks(read_files(find_files(spark, path)))


def parse_workbooks(files_df: DataFrame) -> Workbooks:
    """Parse the first sheet of each ``file_content`` once, setting ``error`` for unreadable files.

    Large sheets are streamed page by page. If a sheet later turns out to be corrupt, all of its
    rows are discarded.
    """
    passthrough_schema = files_df.drop("file_content").schema
    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(_PAGE_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(schema)
    read_pages = xlsx.read_pages

    def parse_file(file: dict) -> Iterator[dict]:
        try:
            if (content := file.pop("file_content")) is None:
                raise OSError("the file has no content")
            yield from (
                file | page for page in read_pages(content, PAGE_ROWS, BATCH_ROWS)
            )
        except MemoryError:
            raise
        except Exception as error:
            yield {
                **file,
                "error": f"{type(error).__name__}: {error}",
                "first_row": 2,
                "rows": [],
            }

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, buffer_size = [], 0
        for batch in batches:
            for page in (
                page for file in batch.to_pylist() for page in parse_file(file)
            ):
                pages.append(page)
                buffer_size += len(page["rows"]) + 1
                if buffer_size >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(pages, arrow_schema)
                    pages, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    register_pickle_by_value(xlsx)
    pages_df = ensure_parallelism(files_df, "path").mapInArrow(parse_partition, schema)
    normalized_df = pages_df.withColumn(
        "headers", transform("headers", _unique_header_name)
    )
    return Workbooks(_backfill_page_metadata(materialize(normalized_df, "workbooks")))


def _backfill_page_metadata(pages_df: DataFrame) -> DataFrame:
    """Backfill metadata on pages emitted mid-parse, or drop them if their sheet failed to parse."""
    needs_backfill = isnull("data_rows") & isnull("error")
    if not pages_df.where(needs_backfill).count():
        return pages_df
    metadata_columns = ["headers", "data_rows"]
    metadata_df = (
        Workbooks(pages_df)
        .facts()
        .where(col("data_rows") >= BATCH_ROWS)
        .select("path", *metadata_columns)
    )
    backfilled_df = (
        pages_df.where(needs_backfill)
        .drop(*metadata_columns)
        .join(metadata_df.dropDuplicates(["path"]), "path")
    )
    return pages_df.where(~needs_backfill).unionByName(backfilled_df)


def _default_header_name(index: Column) -> Column:
    return concat(lit("Unnamed: "), index.cast("string"))


def _unique_header_name(header: Column, index: Column) -> Column:
    """Suffix duplicate headers with ``.1``, ``.2``, etc. and name blank headers by position."""
    prior_count = index - array_size(array_remove(F.slice("headers", 1, index), header))
    suffix = when(
        prior_count > 0, concat(lit("."), prior_count.cast("string"))
    ).otherwise("")
    return coalesce(concat(header, suffix), _default_header_name(index))
