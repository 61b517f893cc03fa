"""Parallel copying of the files listed in a manifest."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill import task_files
from casemill.storage import Location, materialize
from casemill.tasks import repartition_by_size, register_pickle_by_value

_OUTCOME_FIELDS = (
    "copied boolean, bytes_written bigint, sha256 string, error_text string"
)

# Target bytes per task, reduced when needed to give each core several tasks.
BYTES_PER_TASK = 256 << 20
TASKS_PER_CORE = 4

# Maximum number of files a task copies before flushing its results to the copy log.
FILES_PER_RECEIPT = 200


def copy_files(
    manifest_df: DataFrame,
    destination: str,
    source: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Copy each row's file to ``<destination>/<target>`` and return the result for every row.

    If ``source`` is set, files are read from ``<source>/<target>`` and tasks are balanced by
    ``size_bytes``. Otherwise the bytes come from the ``file_content`` column. Other columns are
    preserved, and ``copied``, ``bytes_written``, ``sha256`` and ``error_text`` are added. A failed
    copy is recorded and does not stop the others.

    Each file is written atomically, and existing files with identical content are skipped.
    The copy runs eagerly in this call, not when the result is read. If ``log_dir`` is set,
    tasks also write their results there incrementally as Parquet, so progress is recorded even
    if the job never finishes.
    """
    spark = manifest_df.sparkSession
    metadata_df = manifest_df.drop("file_content")
    schema = StructType(
        metadata_df.schema.fields + StructType.fromDDL(_OUTCOME_FIELDS).fields
    )
    arrow_schema = to_arrow_schema(schema)
    destination = Location(spark, destination).qualified()
    log_dir = log_dir and Location(spark, log_dir).qualified()
    if source is not None:
        source = Location(spark, source).qualified()
        manifest_df = repartition_by_size(
            metadata_df, "target", BYTES_PER_TASK, TASKS_PER_CORE
        )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dest_fs, dest_root = task_files.open_folder(destination)
        source_fs, source_root = (
            task_files.open_folder(source) if source else (None, None)
        )

        def read_source_chunks(row: dict) -> Iterable[bytes]:
            if source_fs is None:
                return [row["file_content"]]
            return task_files.read_chunks(
                source_fs, task_files.safe_join(source_root, row["target"])
            )

        def copy_file(row: dict) -> dict:
            try:
                if source_fs is None and row["file_content"] is None:
                    raise OSError("the file could not be read")
                dest_path = task_files.safe_join(dest_root, row["target"])
                size, digest = task_files.store(
                    dest_fs, dest_path, lambda: read_source_chunks(row)
                )
            except (OSError, ValueError) as error:
                return {
                    **row,
                    "copied": False,
                    "error_text": f"{type(error).__name__}: {error}",
                }
            return {**row, "copied": True, "bytes_written": size, "sha256": digest}

        for batch in batches:
            for offset in range(0, len(batch), FILES_PER_RECEIPT):
                rows = batch[offset : offset + FILES_PER_RECEIPT].to_pylist()
                results = pa.RecordBatch.from_pylist(
                    [copy_file(row) for row in rows], arrow_schema
                )
                if log_dir:
                    write_copy_log(results)
                yield results

    def write_copy_log(results: pa.RecordBatch) -> None:
        log_fs, log_root = task_files.open_folder(log_dir)
        with task_files.whole_file(
            log_fs, f"{log_root}/{uuid.uuid4().hex}.parquet"
        ) as stream:
            pq.write_table(pa.table(results), stream)

    register_pickle_by_value(task_files)
    return materialize(manifest_df.mapInArrow(copy_partition, schema), "copies")
