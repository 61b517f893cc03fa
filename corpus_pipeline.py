"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its
output is materialized as Parquet before the next stage reads it. All stages except the last
preserve the input columns, including any extra ones. Every stage returns an empty DataFrame for
empty input and processes long texts without truncation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from casemill.llm.batches import limit_arrow_batch_size
from casemill.llm.decontamination import Decontamination
from casemill.llm.mixing import Mixture, assign_round_robin_weights
from casemill.llm.quality import QualityRules
from casemill.llm.queries import table
from casemill.llm.secret_scan import MASK, SecretScanner
from casemill.llm.simhash import NearDuplicateDetector
from casemill.session import build_session
from casemill.storage import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source.

    Duplicate rows are either all kept or all dropped. Very long texts are scored on the same
    ratios as any other text.
    """
    return QualityRules().apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest ID in each group.

    Null texts and texts with no words count as duplicates of each other. All shingles are used,
    regardless of text length.
    """
    limit_arrow_batch_size(spark)
    return NearDuplicateDetector(shingle_words=4, max_distance=4).apply(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item at any position, regardless of length.

    Null and empty texts never match, and items made up of only a few common words do not cause
    any drops. Duplicate rows are either all kept or all dropped.
    """
    return Decontamination(table(spark, sf_dir, "benchmark")).apply(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the masked rows.

    Other rows, including those with null or empty text, are unchanged. Duplicate rows are
    preserved, and long texts are scanned in full.
    """
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return SecretScanner().redact(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's total word count, using round-robin source weights of 1, 2 and 3.

    Each document appears up to three times, with ``mix_position`` and ``mix_epoch`` columns added.
    Documents with no words are excluded, and long documents are never truncated. Duplicate rows
    are sampled independently. The null source is assigned its weight last.
    """
    return Mixture(assign_round_robin_weights(docs)).apply(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table and return the training mix."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the mix, as Parquet files in reading order"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).orderBy("mix_position").write.parquet(
        arguments.output
    )
