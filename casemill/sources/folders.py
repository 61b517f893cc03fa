"""List and read the files of a folder tree in parallel.

Spark's file sources keep the entire listing on the driver, and they skip empty files and names
that start with an underscore. This module lists folders on executors and returns a DataFrame.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from casemill import task_files
from casemill.errors import MissingInputError
from casemill.sources.tables import create_empty_table
from casemill.storage import Location, materialize
from casemill.tasks import (
    range_partition_and_sort,
    repartition_by_size,
    register_pickle_by_value,
)

log = logging.getLogger(__name__)

# After this many entries under one folder, its unvisited subfolders are redistributed across tasks.
DRIVER_LISTING_LIMIT = 2_000

_ENTRIES_PER_BATCH = 10_000
_ENTRY_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_folder", pa.bool_()),
        ("inode", pa.int64()),
        ("modified_at", pa.timestamp("us")),
        ("size_bytes", pa.int64()),
    ]
)
_ENTRY_SPARK_SCHEMA = from_arrow_schema(_ENTRY_ARROW_SCHEMA, prefer_timestamp_ntz=True)
_CONTENT_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("file_content", pa.binary()),
    ]
)

# Matches one glob wildcard; a [...] character class or {...} alternation is a single token.
_GLOB_WILDCARD_RE = re.compile(r"([*?]|\[[^]]+\]|\{[^}]*\})")


def list_files(
    spark: SparkSession,
    root: str,
    top_folder_regex: str = ".*",
    entry_limit: int = DRIVER_LISTING_LIMIT,
) -> DataFrame:
    """List the ``path``, ``modified_at`` and ``size_bytes`` of files in subfolders of ``root``.

    ``top_folder_regex`` selects the top-level folders to descend into. Paths are relative to the
    root and start with ``/``. A missing or empty root logs a warning and returns no rows.
    """
    location = Location(spark, root)
    matching_paths = [
        f"/{name}" for name in location.names() if re.fullmatch(top_folder_regex, name)
    ]
    start_paths = [
        path for path in matching_paths if Location(spark, root + path).is_folder()
    ]
    if not start_paths:
        log.warning("No folders to list in %s", root)
        return create_empty_table(spark, _ENTRY_SPARK_SCHEMA).drop("is_folder", "inode")
    return _list_files_recursive(spark, location.qualified(), start_paths, entry_limit)


def find_files(spark: SparkSession, path: str) -> DataFrame:
    """List the qualified ``path`` and ``size_bytes`` of a file, folder tree or glob's matches.

    Hidden and empty files are included. A path that exists is never interpreted as a glob.
    """
    location = Location(spark, path)
    root, segments = location.qualified(), []
    if not location.exists():
        if not location.has_matches():
            raise MissingInputError(f"No file at {path}")
        split_index = root.rindex("/", 0, _GLOB_WILDCARD_RE.search(root).start())
        root, segments = root[:split_index], [
            _glob_segment_to_regex(segment)
            for segment in root[split_index + 1 :].split("/")
        ]
    elif not location.is_folder():
        return spark.createDataFrame(
            pa.table({"path": [root], "size_bytes": [location.size()]})
        )

    file_regex = "".join(f"/{segment}" for segment in segments) + "(/.*)?"
    folder_regex = (
        "".join(f"(/{segment}" for segment in segments)
        + "(/.*)?"
        + ")?" * len(segments)
    )
    files_df = _list_files_recursive(
        spark, root, [""], DRIVER_LISTING_LIMIT, folder_regex
    ).where(_path_matches(file_regex))
    return files_df.select(concat(lit(root), "path").alias("path"), "size_bytes")


def read_files(paths_df: DataFrame, bytes_per_task: int = 16 << 20) -> DataFrame:
    """Read ``modified_at`` and ``file_content`` for each qualified ``path``; null if unreadable.

    Files are partitioned by ``size_bytes`` into tasks of about ``bytes_per_task``, which is small
    enough for the same task to parse them as well.
    """
    open_folder = task_files.open_folder
    read_chunks = task_files.read_chunks

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            fs, path = open_folder(file["path"])
            with suppress(OSError):
                file["file_content"] = b"".join(read_chunks(fs, path))
                file["modified_at"] = fs.get_file_info(path).mtime_ns // 1000
            yield pa.RecordBatch.from_pylist([file], _CONTENT_ARROW_SCHEMA)

    register_pickle_by_value(task_files)
    partitioned_df = repartition_by_size(paths_df, "path", bytes_per_task).select(
        "path"
    )
    return partitioned_df.mapInArrow(
        read_partition,
        from_arrow_schema(_CONTENT_ARROW_SCHEMA, prefer_timestamp_ntz=True),
    )


def _glob_segment_to_regex(step: str) -> str:
    """Translate one path segment of a glob pattern to a regular expression."""

    def translate_token(token: str) -> str:
        if not _GLOB_WILDCARD_RE.fullmatch(token):
            return re.escape(token)
        if token[0] == "{":
            return f"({'|'.join(map(_glob_segment_to_regex, token[1:-1].split(',')))})"
        return {"*": "[^/]*", "?": "[^/]"}.get(token) or token.replace("[!", "[^", 1)

    return "".join(map(translate_token, _GLOB_WILDCARD_RE.split(step)))


def _path_matches(pattern: str) -> Column:
    return col("path").rlike(rf"(?s)^{pattern}\z")


def _list_files_recursive(
    spark: SparkSession,
    root: str,
    start_paths: list[str],
    entry_limit: int,
    folder_regex: str = ".*",
) -> DataFrame:
    register_pickle_by_value(task_files)
    start_table = pa.table(
        {"path": start_paths, "inode": pa.nulls(len(start_paths), pa.int64())}
    )
    pending_df = spark.createDataFrame(start_table)
    listing_dfs = []
    for depth in count():
        # List the few top-level folders non-recursively to distribute their subfolders across tasks.
        walker = _make_folder_walker(root, entry_limit if depth else 1)
        # Visit folders in inode order for disk locality, or by path if the store has no inodes.
        partitioned_df = range_partition_and_sort(
            pending_df.select("inode", "path"), "inode", "path"
        )
        entries_df = materialize(
            partitioned_df.mapInArrow(walker, _ENTRY_SPARK_SCHEMA), "listing"
        )
        listing_dfs.append(entries_df)
        pending_df = entries_df.where(col("is_folder") & _path_matches(folder_regex))
        if pending_df.isEmpty():
            break
    return (
        reduce(DataFrame.union, listing_dfs)
        .where(~col("is_folder"))
        .drop("is_folder", "inode")
    )


def _make_folder_walker(root: str, entry_limit: int):
    open_folder = task_files.open_folder
    walk = task_files.walk

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_folder(root)
        start_paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry
            for path in start_paths
            for entry in walk(fs, base_path, path, entry_limit)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_ARROW_SCHEMA)

    return walk_folders
