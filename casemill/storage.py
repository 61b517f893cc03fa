"""Shared storage helpers: temporary tables that survive executor loss, and atomic output writes.

Paths are resolved by the session's Hadoop file systems, so they behave the same here as in
``spark.read``. Nothing in this module deletes data.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemill.errors import ConfigError, OutputExistsError

# Inputs up to this total size are not worth a shuffle: Spark would coalesce it to one task anyway.
ONE_TASK_BYTES = 1 << 20


class Location:
    """A file or directory on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the path with scheme and authority, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether the path, interpreted as a glob pattern, matches anything."""
        return bool(self._fs.globStatus(self._path))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, target: str) -> None:
        if not self._fs.rename(self._path, Location(self._spark, target)._path):
            raise OSError(f"Could not rename {self.qualified()} to {target}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casemill-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return posixpath.join(
        get_checkpoint_dir(spark), "casemill", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet under the checkpoint directory and read it back.

    Losing an executor then repeats neither the computation nor its side effects, readers get
    column pruning, and the planner sees the table's actual size when deciding whether to
    broadcast it.
    """
    path = new_temp_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but coalesce a small result; see ``read_parquet_coalesced``."""
    path = new_temp_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return read_parquet_coalesced(df.sparkSession, df.schema, path)


def read_parquet_coalesced(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet directories, as a single partition if they total at most ``ONE_TASK_BYTES``.

    Spark can group, sort and number the rows of a single partition without a shuffle, which saves
    the job that each shuffle costs. Larger inputs are read in parallel.
    """
    df = spark.read.schema(schema).parquet(*paths)
    total_bytes = sum(Location(spark, path).size() for path in paths)
    return df.coalesce(1) if total_bytes <= ONE_TASK_BYTES else df


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage, preserving partitions and their row order."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def publishing(
    spark: SparkSession, target: str, replace: bool = False
) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` once the block succeeds.

    An existing target raises ``OutputExistsError`` unless ``replace`` is set, in which case it is
    kept as a backup with the suffix ``.replaced-<id>``.
    """
    target_location = Location(spark, target)
    if not replace and target_location.exists():
        raise OutputExistsError(f"{target} already exists")
    attempt_id = uuid.uuid4().hex
    staging_path = posixpath.join(
        posixpath.dirname(target.rstrip("/")), f".staging-{attempt_id}"
    )
    yield staging_path
    if target_location.exists():
        if not replace:
            raise OutputExistsError(f"{target} was written by another run meanwhile")
        target_location.rename(f"{target.rstrip('/')}.replaced-{attempt_id}")
    Location(spark, staging_path).rename(target)
