"""Helpers for the few steps that run Python on executors: workbook and file handling."""

from __future__ import annotations

import math
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, pmod, xxhash64, zeroifnull

from casemill.storage import materialize

# Opening a file takes about as long as transferring this many bytes.
FILE_OPEN_COST_BYTES = 64 << 10

# Files are bin-packed in hash buckets of about this many, so no window partition holds them all.
FILES_PER_BUCKET = 1 << 17


def register_pickle_by_value(*modules: ModuleType) -> None:
    """Pickle these modules by value, so they do not need to be installed on executors."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def ensure_parallelism(
    df: DataFrame, key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by ``key`` if it, or its source ``scan``, has fewer partitions than cores.

    Unpacking or copying files costs far more than their size suggests. A large scan already has a
    partition per core, so its file contents are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(num_cores, key) if num_partitions < num_cores else df


def range_partition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``df`` by ``keys``, with at least one partition per core, and sort each one.

    Once a directory tree no longer fits in the page cache, random access costs a disk read per
    directory, whereas adjacent directories share blocks and I/O requests.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, df.rdd.getNumPartitions())
    return df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)


def repartition_by_size(
    files_df: DataFrame, key: str, task_bytes: int, tasks_per_core: int = 1
) -> DataFrame:
    """Bin-pack file metadata rows by ``size_bytes`` into tasks of about ``task_bytes``.

    The largest files are assigned first. The task count scales with the total size, so retrying a
    lost task is always cheap. No task reaches twice ``task_bytes`` unless it holds a single file.
    A small job is still split into about ``tasks_per_core`` tasks per core. Files of unknown size
    are treated as empty.
    """
    files_df = materialize(files_df, "files")
    num_buckets = files_df.count() // FILES_PER_BUCKET + 1
    bucket = pmod(xxhash64(key), lit(num_buckets))
    size = zeroifnull("size_bytes") if "size_bytes" in files_df.columns else lit(0)
    cost = least(size + FILE_OPEN_COST_BYTES, lit(task_bytes))
    bucket_costs_df = files_df.groupBy(bucket).agg(F.sum(cost).alias("cost"))
    max_bucket_cost = bucket_costs_df.agg(F.max("cost")).first()[0] or 1

    min_tasks = files_df.sparkSession.sparkContext.defaultParallelism * tasks_per_core
    target_cost = min(task_bytes, math.ceil(max_bucket_cost * num_buckets / min_tasks))
    largest_first = Window.partitionBy(bucket).orderBy(cost.desc(), key)
    offset = (
        F.sum(cost).over(largest_first.rowsBetween(Window.unboundedPreceding, 0)) - cost
    )
    assigned_df = files_df.withColumn(
        "_task", (floor(offset / target_cost) * num_buckets + bucket).cast("int")
    )
    return assigned_df.repartitionById(
        num_buckets * math.ceil(max_bucket_cost / target_cost), "_task"
    ).drop("_task")
