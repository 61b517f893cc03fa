"""Corpus jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Every job except
hard negative mining returns one row per document, page or valid embedding.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from casemill.errors import ConfigError, MissingInputError
from casemill.llm.batches import limit_arrow_batch_size
from casemill.llm.context_mixing import ContextMixingModel
from casemill.llm.decontamination import Decontamination
from casemill.llm.hard_negatives import HardNegativeMiner
from casemill.llm.html_examples import generate_example_pages
from casemill.llm.html_extraction import MainTextExtractor
from casemill.llm.language_id import LanguageIdModel
from casemill.llm.mixing import Mixture, assign_round_robin_weights
from casemill.llm.pii import BASE_KINDS, pii_spans
from casemill.llm.quality import QualityRules
from casemill.llm.secret_scan import BASE_RULES, SecretScanner
from casemill.llm.sentence_pieces import SentencePieceTokenizer
from casemill.llm.simhash import NearDuplicateDetector
from casemill.llm.unigram import compute_unigram_scores
from casemill.llm.vector_codes import Codebooks
from casemill.llm.vectors import quantize_embeddings
from casemill.operators.groups import with_group_aggregates
from casemill.sources.tables import read_table
from casemill.storage import materialize

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for a corpus job and apply ``limit_arrow_batch_size`` to the session."""
    limit_arrow_batch_size(spark)
    return read_table(spark, f"{folder}/{name}.parquet")


def resolve_tokenizer_file(filename: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in a local ``folder`` (default: ``$TOKENIZER_DIR``)."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ConfigError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    if not (path := Path(folder, filename)).is_file():
        raise MissingInputError(f"No vocabulary at {path}")
    return path


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""
    docs = table(spark, folder, "documents")
    return _build_span_report(
        docs.select("doc_id", pii_spans("text").alias("spans")), BASE_KINDS
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words used per document in a mixture with round-robin source weights 1, 2, 3."""
    docs = table(spark, folder, "documents")
    return Mixture(assign_round_robin_weights(docs)).usage(docs)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, quality verdict and in-group Mahalanobis distance."""
    verdicts_df = QualityRules().verdicts(table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    distance = F.round("distance", 4).alias("distance")
    return verdicts_df.select("doc_id", *count_cols, "base_failed", "kept", distance)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the labelled data."""
    docs = table(spark, folder, "documents")
    held_out = _is_in_fold(1, folds=3)
    model = LanguageIdModel.fit(docs.where(~held_out))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("is")
    )
    return predictions_df.select("doc_id", "held_out", "is.*")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extractor = MainTextExtractor.fit(generate_example_pages(spark))
    pages = table(spark, folder, "pages")
    extracted_df = pages.select(
        "page_id", "url", extractor.main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the base kinds."""
    spans_df = SecretScanner().spans(table(spark, folder, "documents"))
    return _build_span_report(spans_df, [rule.kind for rule in BASE_RULES])


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus.

    ``score`` comes from the context-mixing model and ``base_score`` from the word unigram model.
    Both models use the same sequence of lowercased words.
    """
    docs = table(spark, folder, "documents")
    held_out = _is_in_fold(2, folds=7)
    context_mixing_score = ContextMixingModel.fit(
        docs.where(~held_out), as_words=True
    ).score("text")
    passthrough_cols = [
        "doc_id",
        held_out.alias("held_out"),
        context_mixing_score.alias("mixed"),
    ]
    return compute_unigram_scores(docs, ~held_out, passthrough_cols).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        col("mixed.log10_probability").alias("score"),
        "mixed.bits_per_byte",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate cluster."""
    clusters_df = NearDuplicateDetector().groups(table(spark, folder, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination, with evidence for the closest match."""
    detector = Decontamination(table(spark, folder, "benchmark"))
    return detector.verdicts(table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine five hard negatives for each of five positives, for every hundredth embedding."""
    return training_triples(table(spark, folder, "embeddings"))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine triples as in ``hard_negatives`` from any embeddings, quantized in steps of 1/256."""
    return HardNegativeMiner().mine(
        quantize_embeddings(embeddings, 256), col("vec_id") % 100 == 0
    )


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its IDs and decoded text."""
    tokenizer = SentencePieceTokenizer(
        resolve_tokenizer_file(SENTENCEPIECE_MODEL_FILE, tokenizers).read_bytes()
    )
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = tokenizer.round_trip("text", _compute_digests, schema).alias("digests")
    return (
        table(spark, folder, "documents")
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's 8-byte code, its squared error and the total error for its label."""
    vectors = materialize(
        quantize_embeddings(table(spark, folder, "embeddings"), 4096), "vectors"
    )
    codebooks = Codebooks.fit(vectors, parts=8, entries=16, rounds=6)
    encoded_df = vectors.select(
        "vec_id", "label", codebooks.encode("vector").alias("coded")
    )
    encoded_df = materialize(encoded_df, "codes")
    label_aggs = {"label_error": F.sum("coded.error")}
    return with_group_aggregates(encoded_df, ["label"], label_aggs, "vec_id").select(
        "vec_id",
        lower(F.hex("coded.code")).alias("code"),
        "coded.error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def _compute_digests(ids: pa.Array, decoded: pa.Array) -> pa.Array:
    """Return the token count and SHA-256 of the IDs (little-endian uint32) and the decoded text."""
    packed_ids = [row.values.to_numpy().astype("<u4") for row in ids]
    columns = {
        "n_tokens": [len(row) for row in packed_ids],
        "ids_sha256": [hashlib.sha256(row).hexdigest() for row in packed_ids],
        "decoded_sha256": [
            hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded
        ],
    }
    return pa.record_batch(columns).to_struct_array()


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32; null IDs never match."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
