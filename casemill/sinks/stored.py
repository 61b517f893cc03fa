"""Versioned, merge-on-read Parquet tables with one folder per version.

A ``full-<version>`` folder holds a snapshot and a ``delta-<version>`` folder only the changed keys.
When too many deltas accumulate, they are compacted into a single delta (``folded``), or into a new
snapshot (``merged``) if they are large relative to the current one. Folders are published
atomically and are immutable, so an interrupted update leaves the table unchanged and readers of
earlier versions are unaffected. Concurrent writers are not supported.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit

from casemill.operators.joins import diff_rows, not_matching
from casemill.operators.key_ranges import build_key_filter
from casemill.sources.tables import create_empty_table
from casemill.storage import Location, publishing, read_parquet_coalesced

# The version of a table that has never been written.
NO_VERSION = -1

# Number of deltas that triggers compaction, which keeps reads cheap.
MAX_DELTAS = 24

# Compaction rewrites the snapshot only when the deltas reach this fraction of its size.
_COMPACTION_RATIO = 0.25

# Keep row groups and pages small so that Parquet's min/max statistics can skip more data.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 256,
}

# Planning one more range predicate takes about as long as reading this many bytes.
_BYTES_PER_RANGE = 64 << 10

_DELTA_FIELDS = ", _version bigint, _deleted boolean"


class StoredTable:
    """A versioned table at ``path`` with an explicit ``schema``, upserted by ``keys``.

    A few rows may share a key. If ``sorted_by`` names one of the keys, files are sorted and
    snapshots range-partitioned by that column, so ``look_up`` can skip most non-matching data.

    Write methods take the version to create, which defaults to the next one. Writing an existing
    version is a no-op, so updates with an explicit version are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
        max_deltas: int = MAX_DELTAS,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.sorted_by = sorted_by
        self.max_deltas = max_deltas

    @property
    def version(self) -> int:
        return max((version for version, _ in self._history()), default=NO_VERSION)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        snapshot, deltas = self._chain(version)
        if not deltas:
            return self._read(snapshot)
        changes_df = self._read(deltas, _DELTA_FIELDS)
        unchanged_df = not_matching(self._read(snapshot), changes_df.select(*self.keys))
        return unchanged_df.unionByName(_drop_tombstones(self._latest(changes_df)))

    def look_up(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose ``sorted_by`` value is in ``keys_df``, which may have duplicates."""
        df = self._written(keys_df, version)
        return _drop_tombstones(self._latest(df) if self._chain(version)[1] else df)

    def look_up_states(self, keys_df: DataFrame) -> DataFrame:
        """Like ``look_up``, but skip the shuffle that drops rows superseded since compaction.

        Use this when the caller sorts the rows anyway and can identify the latest from their values.
        """
        return _drop_tombstones(self._written(keys_df))

    def changes(self, since_version: int) -> DataFrame:
        """Return every row that was written or marked as outdated after ``since_version``."""
        updates = self._updates(since_version)
        changes_df = self._read(
            [self._folder(kind, version) for version, kind in updates]
        )
        for version, kind in updates:
            if kind == "full":
                changes_df = changes_df.union(self.read(version - 1))
        return changes_df

    def current_changes(self, since_version: int) -> DataFrame:
        """Return the rows upserted after ``since_version`` that are still in the table."""
        folders = [
            self._folder(kind, version)
            for version, kind in self._updates(since_version)
        ]
        changes_df = self._read(folders, _DELTA_FIELDS)
        return _drop_tombstones(
            self._latest(changes_df) if len(folders) > 1 else changes_df
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        if (version := self._version_to_write(version)) is not None:
            self._write("full", version, self._conformed(df))

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        outdated: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows whose key is in ``df`` or ``outdated``.

        Writing the delta does not require reading any stored data.
        """
        if self.version == NO_VERSION:
            self.replace(df, version)
            return
        changes_df = self._conformed(df).withColumn("_deleted", lit(False))
        if outdated is not None:
            changes_df = changes_df.union(
                self._conformed(outdated).withColumn("_deleted", lit(True))
            )
        self._write_delta(changes_df, version)

    def merge(
        self, outdated: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Like ``upsert``, but write only the diff; needs unique keys and full ``outdated`` rows."""
        if self.version == NO_VERSION:
            self.replace(df, version)
        else:
            changes_df = diff_rows(outdated, self._conformed(df)).drop("in_after")
            self._write_delta(
                changes_df.withColumnRenamed("in_before", "_deleted"), version
            )

    def _written(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        (snapshot, deltas), keys_df = self._chain(version), keys_df.select(
            self.sorted_by
        )
        key_filter = build_key_filter(
            keys_df, self._size(snapshot) // _BYTES_PER_RANGE + 1
        )
        return key_filter.select(self._read(snapshot + deltas, _DELTA_FIELDS))

    def _write_delta(self, changes_df: DataFrame, version: int | None) -> None:
        if (version := self._version_to_write(version)) is not None:
            self._write(
                "delta", version, changes_df.selectExpr("*", f"{version}L AS _version")
            )
            self._compact(version)

    def _compact(self, version: int) -> None:
        snapshot, deltas = self._chain(version)
        if len(deltas) < self.max_deltas:
            return
        if self._size(deltas) >= _COMPACTION_RATIO * self._size(snapshot):
            self._write("merged", version, self.read())
        else:
            self._write(
                "folded", version, self._latest(self._read(deltas, _DELTA_FIELDS))
            )

    def _latest(self, df: DataFrame) -> DataFrame:
        """Keep the latest version of each key. Snapshot rows have a null version and rank last."""
        rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(desc_nulls_last("_version"))
        )
        return df.withColumn("_age", rank).where("_age = 1").drop("_age")

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(create_empty_table(self.spark, self.schema).schema)

    def _size(self, folders: Sequence[str]) -> int:
        return sum(Location(self.spark, folder).size() for folder in folders)

    def _folder(self, kind: str, version: int) -> str:
        return posixpath.join(self.path, f"{kind}-{version:010d}")

    def _history(self) -> list[tuple[int, str]]:
        """Return the version and kind of every folder, in write order."""
        name_parts = [
            name.partition("-") for name in Location(self.spark, self.path).names()
        ]
        kinds = ("delta", "folded", "full", "merged")
        return sorted(
            (int(version), kind) for kind, _, version in name_parts if kind in kinds
        )

    def _updates(self, since_version: int) -> list[tuple[int, str]]:
        return [
            (v, kind)
            for v, kind in self._history()
            if v > since_version and kind in ("full", "delta")
        ]

    def _chain(self, max_version: int | None) -> tuple[list[str], list[str]]:
        """Return the latest snapshot folder, if any, and the delta folders written after it."""
        snapshot, deltas = [], []
        for version, kind in self._history():
            if max_version is not None and version > max_version:
                break
            folder = self._folder(kind, version)
            if kind in ("full", "merged"):
                snapshot, deltas = [folder], []
            else:
                deltas = [*deltas, folder] if kind == "delta" else [folder]
        return snapshot, deltas

    def _version_to_write(self, version: int | None) -> int | None:
        latest_version = self.version
        if version is None:
            return latest_version + 1
        return version if version > latest_version else None

    def _read(self, folders: Sequence[str], extra_fields: str = "") -> DataFrame:
        if not folders:
            return create_empty_table(self.spark, self.schema + extra_fields)
        return read_parquet_coalesced(self.spark, self.schema + extra_fields, *folders)

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        if self.sorted_by:
            sort_columns = list(dict.fromkeys([self.sorted_by, *self.keys]))
            # Skip the shuffle for deltas: a key lookup reads only one page per delta file.
            df = df if kind == "delta" else df.repartitionByRange(*sort_columns)
            df = df.sortWithinPartitions(*sort_columns)
        with publishing(self.spark, self._folder(kind, version)) as staging_path:
            df.write.options(
                **_DATA_SKIPPING_OPTIONS if self.sorted_by else {}
            ).parquet(staging_path)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where("_deleted IS NOT TRUE").drop("_version", "_deleted")
