"""Parallel writers that export DataFrames of any size as XLSX workbooks of text cells.

Each writer returns one row per ``file`` with the statistics from ``xlsx.write_sheet``. Rows are
streamed and roll over to ``<name>.2.xlsx`` at the worksheet row limit. Cells that exceed the length
limit of spreadsheet applications are logged with a warning but never truncated.
Files are published atomically, and a retried task writes to the same file names.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    format_string,
    lit,
    max_by,
    pmod,
    regexp_replace,
    spark_partition_id,
    url_decode,
    url_encode,
    xxhash64,
)

from casemill import task_files
from casemill.sinks import xlsx
from casemill.sources.xlsx import MAX_ROWS
from casemill.storage import Location, materialize
from casemill.tasks import register_pickle_by_value

log = logging.getLogger(__name__)

MAX_DATA_ROWS = MAX_ROWS - 1

# Target rows per workbook in a shard, small enough to open quickly and keep tasks balanced.
ROWS_PER_WORKBOOK = 50_000

_WRITE_STATS_SCHEMA = (
    "name string, file string, data_rows bigint, filled_cells bigint, text_length bigint, "
    "overlong_cells bigint"
)


def write_workbooks(df: DataFrame, folder: str) -> DataFrame:
    """Write one workbook per partition. Reading them in name order preserves the sort order."""
    name = format_string("part-%05d", spark_partition_id()).alias("name")
    headers = lit(df.columns).alias("headers")
    stats_df = _write_consecutive_groups(df.select(name, headers, _cells(df)), folder)
    if not stats_df.isEmpty():
        return stats_df
    null_cells = lit(None).cast("array<string>").alias("cells")
    placeholder_df = df.sparkSession.range(1, numPartitions=1)
    return _write_consecutive_groups(
        placeholder_df.select(name, headers, null_cells), folder
    )


def write_sharded_workbooks(
    df: DataFrame,
    folder: str,
    shard: Column,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Write workbooks named ``<shard>-<part>.xlsx``; the result includes each file's ``shard``.

    ``shard`` must be a non-null string. Rows are counted per shard first, and large shards are
    split by row hash so that multiple tasks can write them. The input is scanned twice.
    """
    rows_df = df.select(shard.alias("shard"), _cells(df))
    part_counts_df = rows_df.groupBy("shard").agg(
        ceil(count("*") / rows_per_workbook).alias("parts")
    )
    part_index = pmod(xxhash64("cells"), col("parts"))
    named_df = rows_df.join(materialize(part_counts_df, "shards"), "shard").select(
        format_string("%s-%05d", url_encode("shard"), part_index).alias("name"),
        lit(df.columns).alias("headers"),
        "cells",
    )
    stats_df = write_named_workbooks(named_df, folder, order="cells")
    return stats_df.withColumn(
        "shard", url_decode(regexp_replace("name", r"-\d+$", ""))
    )


def write_named_workbooks(
    df: DataFrame, folder: str, order: str, max_data_rows: int = MAX_DATA_ROWS
) -> DataFrame:
    """Write the rows for each ``name``, sorted by ``order``, to ``<folder>/<name>.xlsx``.

    ``headers`` and ``cells`` are string arrays. A row with null ``cells`` is a placeholder that
    only ensures its workbook is created.
    """
    sorted_df = df.repartition("name").sortWithinPartitions("name", order)
    return _write_consecutive_groups(
        sorted_df.select("name", "headers", "cells"), folder, max_data_rows
    )


def _cells(df: DataFrame) -> Column:
    string_columns = [df[index].cast("string") for index in range(len(df.columns))]
    return array(*string_columns).alias("cells")


def _write_consecutive_groups(
    df: DataFrame, folder: str, max_data_rows: int = MAX_DATA_ROWS
) -> DataFrame:
    """Write each group of rows that share a name; a group must be contiguous in one partition."""
    destination = Location(df.sparkSession, folder)
    destination.make_folder()
    root = destination.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = task_files.open_folder(root)
        records = chain.from_iterable(
            zip(
                batch["name"].to_pylist(),
                batch["headers"],
                batch["cells"].to_numpy(False),
            )
            for batch in batches
        )
        file_stats = []
        for name, group in groupby(records, key=lambda record: record[0]):
            for part_no, (_, headers, first_row) in enumerate(group, 1):
                remaining_rows = (cells for _, _, cells in group)
                data_rows = (
                    cells
                    for cells in chain([first_row], remaining_rows)
                    if cells is not None
                )
                file_name = f"{name}.xlsx" if part_no == 1 else f"{name}.{part_no}.xlsx"
                with task_files.whole_file(
                    fs, task_files.safe_join(base_path, file_name)
                ) as stream:
                    stats = xlsx.write_sheet(
                        stream, headers.as_py(), islice(data_rows, max_data_rows)
                    )
                file_stats.append({"name": name, "file": file_name, **stats})
        if file_stats:
            yield pa.RecordBatch.from_pylist(file_stats)

    register_pickle_by_value(task_files, xlsx)
    stats_df = materialize(
        df.mapInArrow(write_partition, _WRITE_STATS_SCHEMA), "written-workbooks"
    )
    overlong_count, worst_file = stats_df.agg(
        F.sum("overlong_cells"), max_by("file", "overlong_cells")
    ).first()
    if overlong_count:
        log.warning(
            "%d cells, most of them in %s, have more than the %d characters that spreadsheet "
            "programs accept; they were written whole, but CSV suits this table better",
            overlong_count,
            worst_file,
            xlsx.MAX_CELL_CHARS,
        )
    return stats_df
