"""Helpers for starting streaming queries whose micro-batches update stored tables."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; without one it stops once
    all available input is processed. On restart it resumes from its checkpoint and may replay the
    last batch.

    These jobs accept arbitrarily late data, so there is no watermark to expire their state. Unless
    the session configures another provider, state is kept in RocksDB so it need not fit in memory.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", posixpath.join(folder, "checkpoint"))
        .trigger(**trigger)
    )
    with _default_to_rocksdb(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Temporarily default the state store to RocksDB; a query copies the setting when it starts."""
    was_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if was_unset:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
