"""Count tokens per document in flat token files that have no index.

Each file is a single array of little-endian token ids, with an end-of-document id after each
document. Files are split into fixed-size blocks regardless of document boundaries. A task reads a
block and finds its separators with one vectorised comparison. A prefix scan over one summary row
per block then gives each block the number of preceding documents and the start offset of its first
document. Documents can therefore span any number of blocks, and large files are read in parallel.

Two consecutive separators delimit an empty document. Tokens after a file's last separator form an
unterminated document, and the bytes of a truncated final token are ignored. An empty file has no
documents. Duplicate paths are read once and null paths are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from casemill import task_files
from casemill.errors import ConfigError
from casemill.storage import materialize
from casemill.task_files import open_folder
from casemill.tasks import register_pickle_by_value

_BLOCKS_PER_TASK = 8
_SCAN_SCHEMA = "path string, first long, file_tokens long, ends array<int>"


@dataclass(frozen=True)
class TokenFileFormat:
    """Layout of a flat token file: the ``separator`` id and the number of bytes per token id."""

    separator: int
    token_bytes: int = 2
    block_tokens: int = 1 << 23

    def __post_init__(self) -> None:
        if (
            self.token_bytes not in (1, 2, 4, 8)
            or not 0 <= self.separator < 256**self.token_bytes
        ):
            raise ConfigError(
                f"{self.separator} is no token id of {self.token_bytes} bytes"
            )

    def documents(self, files: DataFrame) -> DataFrame:
        """Return one row per document, given a file listing with ``path`` and ``size_bytes``.

        Paths must include a URI scheme, as in ``file:/data/0.bin`` or ``s3a://bucket/0.bin``. The
        output columns are ``path``, ``doc_index`` (zero-based within the file), ``first_token``,
        ``n_tokens`` (excluding the separator) and ``is_terminated``.
        """
        blocks = materialize(self._scanned(files), "separators")

        preceding = Window.partitionBy("path").orderBy("first")
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        last_end = col("first") + try_element_at("ends", lit(-1))
        summaries = blocks.select(
            "path", "first", size("ends").alias("n"), last_end.alias("end")
        )
        block_offsets = summaries.select(
            "path",
            "first",
            zeroifnull(F.sum("n").over(preceding)).alias("documents_before"),
            zeroifnull(F.max("end").over(preceding) + 1).alias("open_since"),
        )

        def build_document(end: Column, index: Column) -> Column:
            start = coalesce(col("first") + get("ends", index - 1) + 1, "open_since")
            return struct(
                (col("documents_before") + index).alias("doc_index"),
                start.alias("first_token"),
                (col("first") + end - start).alias("n_tokens"),
                (col("first") + end < col("file_tokens")).alias("is_terminated"),
            )

        joined = blocks.join(block_offsets, ["path", "first"])
        return joined.select("path", inline(transform("ends", build_document)))

    def _scanned(self, files: DataFrame) -> DataFrame:
        """Return one row per block with the block-relative offsets at which documents end."""
        file_tokens = expr(f"max(size_bytes) div {self.token_bytes}").alias(
            "file_tokens"
        )
        file_sizes = (
            files.groupBy("path")
            .agg(file_tokens)
            .where("path IS NOT NULL AND file_tokens > 0")
        )
        block_starts = sequence(lit(0), col("file_tokens") - 1, lit(self.block_tokens))
        blocks = file_sizes.select(
            "path", explode(block_starts).alias("first"), "file_tokens"
        )
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, blocks.count() // _BLOCKS_PER_TASK)

        register_pickle_by_value(task_files)
        scan = partial(
            _scan, self.separator, np.dtype(f"<u{self.token_bytes}"), self.block_tokens
        )
        return blocks.repartition(num_partitions, "path", "first").mapInArrow(
            scan, _SCAN_SCHEMA
        )


def _scan(
    separator: int,
    token_type: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            remaining = block["file_tokens"] - block["first"]
            num_tokens = min(remaining, block_tokens)
            token_bytes = token_type.itemsize
            fs, path = open_folder(block["path"])
            with fs.open_input_file(path) as file:
                data = file.read_at(
                    num_tokens * token_bytes, block["first"] * token_bytes
                )
            if len(data) < num_tokens * token_bytes:
                raise OSError(f"{block['path']} is shorter than its listed size")
            tokens = np.frombuffer(data, token_type)
            ends = np.flatnonzero(tokens == separator)
            if num_tokens == remaining and tokens[-1] != separator:
                ends = np.append(ends, remaining)
            yield batch[i : i + 1].append_column(
                "ends", pa.array([ends], pa.list_(pa.int32()))
            )
