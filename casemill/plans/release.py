"""Publish de-identified findings for external researchers.

Patient IDs are replaced with keyed pseudonyms, which are stable across releases but cannot be
brute-forced without the secret. Free text and full dates are dropped. Rare genes and variants are
masked because they alone could re-identify a patient.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    isnotnull,
    sha2,
    struct,
    unhex,
    when,
)

from casemill.errors import ConfigError
from casemill.operators.groups import join_salted
from casemill.register import CLASSIFICATION, PATIENT_ID, REPORT_DATE, STANDARD_CLASSES
from casemill.sinks.snapshots import Snapshot, write_snapshot
from casemill.sinks.stored import StoredTable
from casemill.storage import Location, materialize

# The block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonym_keys(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that maps every released pseudonym to its patient ID."""
    return StoredTable(
        spark, path, f"pseudonym string, {PATIENT_ID} string", ["pseudonym"]
    )


@dataclass(frozen=True)
class StudyRelease:
    """Publishes releases pseudonymized with ``secret``.

    Genes and variants found in fewer than ``min_patients`` patients are masked.
    """

    secret: str = field(repr=False)
    min_patients: int = 5

    def __post_init__(self) -> None:
        if not self.secret:
            raise ConfigError("A release needs a secret")

    def publish(
        self, long_table: DataFrame, snapshot: Snapshot, keys_path: str
    ) -> DataFrame:
        """Write the release as a snapshot and return it. Rows without a patient ID are dropped.

        The pseudonyms are first upserted into ``pseudonym_keys`` at ``keys_path``, which must be
        outside the snapshot's folder.
        """
        spark = long_table.sparkSession
        keys_dir, release_dir = (
            f"{Location(spark, p).qualified()}/" for p in (keys_path, snapshot.folder)
        )
        if keys_dir.startswith(release_dir):
            raise ConfigError(
                "The pseudonyms' keys must be kept apart from the releases"
            )
        snapshot.check_free(spark)

        findings_df = _generalize_findings(long_table).withColumn(
            "pseudonym", self._pseudonym(spark)
        )
        findings_df = materialize(findings_df, "coarsened")
        release_df = materialize(self._masked(findings_df), "release")
        pseudonym_keys(spark, keys_path).upsert(
            findings_df.select("pseudonym", PATIENT_ID).distinct()
        )
        write_snapshot(release_df, snapshot)
        return release_df

    def _pseudonym(self, spark: SparkSession) -> Column:
        """Compute the HMAC-SHA-256 of the patient ID.

        The key is passed as a scalar subquery because a literal would leak into query plans and logs.
        """
        key = self.secret.encode()
        key = hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key

        def hash_with_key(pad: int, message: Column) -> Column:
            padded_key = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
            key_subquery = spark.createDataFrame(
                pa.table({"key": [padded_key]})
            ).scalar()
            return sha2(concat(key_subquery, message), 256)

        return hash_with_key(
            _OUTER_PAD, unhex(hash_with_key(_INNER_PAD, col(PATIENT_ID).cast("binary")))
        )

    def _masked(self, df: DataFrame) -> DataFrame:
        df = flagged_df = df.withColumn("variant", struct("gen", "cdna"))
        for column in ("gen", "variant"):
            is_rare = count_distinct(PATIENT_ID) < self.min_patients
            rarity_df = df.groupBy(column).agg(is_rare.alias(f"is_rare_{column}"))
            flagged_df = join_salted(flagged_df, rarity_df, column, PATIENT_ID, "left")
        mask_level = (
            when(col("is_rare_gen"), "gene")
            .when(isnotnull("cdna") & col("is_rare_variant"), "variant")
            .otherwise("none")
        )
        return flagged_df.select(
            "pseudonym",
            "report_year",
            when(mask_level != "gene", col("gen")).alias("gen"),
            when(mask_level == "none", col("cdna")).alias("cdna"),
            CLASSIFICATION,
            mask_level.alias("masked"),
        ).distinct()


def _generalize_findings(long_table: DataFrame) -> DataFrame:
    """Return distinct findings with report dates reduced to the year.

    Non-standard classifications may contain free text, so they are replaced with ``Other``.
    """
    year = F.year(col(REPORT_DATE).cast("date")).alias("report_year")
    label = when(~col(CLASSIFICATION).isin(*STANDARD_CLASSES), "Other").otherwise(
        col(CLASSIFICATION)
    )
    patient_rows_df = long_table.where(col(PATIENT_ID) != "")
    return patient_rows_df.select(
        PATIENT_ID, year, "gen", "cdna", label.alias(CLASSIFICATION)
    ).distinct()
