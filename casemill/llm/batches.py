"""Helpers for running NumPy and Arrow code on texts in size-bounded chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Bytes per Arrow batch sent to the Python worker, and per chunk processed by NumPy.
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 256 << 10

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Array elements per row when partial sums are shuffled.
_SEGMENT_CELLS = 1 << 14
_SEGMENT_SCHEMA = "start long, cells binary"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    Spark's default suits short rows. With documents, a task holds several 64 MB copies off-heap.
    Jobs call this once at startup; operators never modify the session config.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive whole texts, each at most ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // chunk_bytes)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield the texts for each slice of ``iter_chunk_slices``, with nulls as empty strings."""
    return (
        texts[chunk_slice].fill_null("")
        for chunk_slice in iter_chunk_slices(texts, chunk_bytes)
    )


def iter_slices(length: int, step: int = 4 * CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``step`` elements, to keep intermediates small for very long texts."""
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func``, which returns one value per text, to each chunk from ``iter_chunks``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return arrow_udf(process_batch, return_type)(text)


def to_terminated_bytes(
    texts: pa.Array, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by ``terminator``, and start offsets."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    content = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    return np.insert(content, offsets[1:], terminator), offsets[:-1] + np.arange(
        len(texts)
    )


def pack_histories(
    symbols: np.ndarray, starts: np.ndarray, symbol_bits: int
) -> np.ndarray:
    """Pack each symbol and its predecessors in the same text into 32 bits.

    The most recent symbol occupies the lowest bits.
    """
    packed, window_size = symbols.astype(np.uint32), 1
    while window_size * symbol_bits < 32:
        packed[window_size:] |= packed[:-window_size] << window_size * symbol_bits
        window_size *= 2
    for prefix_len in range(1, window_size):
        prefix_ends = starts + prefix_len - 1
        packed[prefix_ends[prefix_ends < len(packed)]] &= (
            1 << prefix_len * symbol_bits
        ) - 1
    return packed


def sum_over_tasks(
    df: DataFrame,
    update_func: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Aggregate a DataFrame with a ``text`` column into a summed array of fixed ``shape``.

    Each task calls ``update_func(partial_sum, chunk)`` on its own array. The partial sums are
    split into segments, which are shuffled and summed in parallel, so only the final sum is
    collected to the driver.
    """

    def serialize_segment(start: int, segment: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "cells": [segment.tobytes()]})

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape, dtype)
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                update_func(partial_sum, batch[chunk_slice])
        for start in range(0, partial_sum.size, _SEGMENT_CELLS):
            if (segment := partial_sum.ravel()[start : start + _SEGMENT_CELLS]).any():
                yield serialize_segment(start, segment)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, segment in _iter_segments(batch, dtype):
                sums[start] = sums.get(start, 0) + segment
        yield from (
            serialize_segment(start, segment) for start, segment in sums.items()
        )

    merged_df = (
        df.mapInArrow(accumulate, _SEGMENT_SCHEMA)
        .repartition("start")
        .mapInArrow(merge, _SEGMENT_SCHEMA)
    )
    result = np.zeros(shape, dtype)
    for start, segment in _iter_segments(merged_df.toArrow(), dtype):
        result.ravel()[start : start + len(segment)] = segment
    return result


def _iter_segments(
    batch: pa.RecordBatch | pa.Table, dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    for start, segment in zip(batch["start"], batch["cells"]):
        yield start.as_py(), np.frombuffer(segment.as_buffer(), dtype)
