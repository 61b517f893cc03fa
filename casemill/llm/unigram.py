"""An exact word unigram model with add-one smoothing, the baseline for richer language models.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Only the most frequent words,
up to a fixed byte budget, are broadcast for map-side lookup. The remaining words are scored with a
join, which is not skewed because the hot keys are handled by the broadcast.

Each text is tokenized into words, with ASCII letters lowercased, followed by one end token. A null
text has only the end token. Every row, including duplicates, is counted and scored separately.
With no training rows, every token has probability one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from casemill.llm.batches import iter_chunk_slices, limit_arrow_batch_size, map_texts
from casemill.storage import materialize

# Words are never empty, so the empty string can represent the end token.
_END_TOKEN = ""

_CHUNK_BYTES = 8 << 20
_MAX_COMMON_TOKEN_BYTES = 1024
_BYTES_PER_ENTRY = 12


def compute_unigram_scores(
    docs: DataFrame,
    is_training: Column,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Score each ``text`` using token counts from the rows where ``is_training`` is true.

    Return ``keep_cols`` plus ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and ``unigram_score``. The score is the sum of ``log10((count + 1) / (N + V + 1))``, where
    ``N`` is the number of training tokens and ``V`` is the training vocabulary size.
    """
    limit_arrow_batch_size(docs.sparkSession)
    flagged = docs.select(
        "text", coalesce(is_training, lit(False)).alias("is_training")
    )
    partial_counts = flagged.mapInArrow(
        _count_tokens, "token string, uses long, count long"
    )
    sums = [F.sum(name).alias(name) for name in ("uses", "count")]
    vocabulary = materialize(partial_counts.groupBy("token").agg(*sums), "vocabulary")

    buckets = _compute_frequency_histogram(vocabulary)
    train_tokens = sum(row.tokens for row in buckets)
    vocab_size = sum(row.kinds for row in buckets)
    cumulative_sizes = accumulate(row.size for row in buckets)
    cutoffs = [
        row.fewest_uses
        for row, size in zip(buckets, cumulative_sizes)
        if size <= broadcast_bytes
    ]
    is_common = (col("uses") >= min(cutoffs, default=math.inf)) & _is_short_token()
    common_vocab = (
        vocabulary.where(is_common).select("token", "count").toArrow().combine_chunks()
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(common_vocab)

    common_scores = map_texts(
        "text",
        lambda texts: _score_common_tokens(broadcast_vocab.value, texts),
        "n_tokens long, n_known long, log_counts double, rare array<string>",
        _CHUNK_BYTES,
    )
    # Materialize so the generated row ids stay stable for the join below.
    scored = docs.select(
        struct(*keep_cols).alias("kept"), common_scores.alias("common")
    )
    scored_with_ids = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_scores = (
        scored_with_ids.select("row", explode("common.rare").alias("token"))
        .join(vocabulary.where(~is_common & (col("count") > 0)), "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_known"),
            F.sum(log10(col("count") + 1)).alias("log_counts"),
        )
    )

    def sum_common_and_rare(name: str) -> Column:
        return col("common")[name] + zeroifnull(name)

    log_normalizer = col("common.n_tokens") * math.log10(train_tokens + vocab_size + 1)
    return scored_with_ids.join(rare_scores, "row", "left").select(
        "kept.*",
        "common.n_tokens",
        sum_common_and_rare("n_known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (sum_common_and_rare("log_counts") - log_normalizer).alias("unigram_score"),
    )


def _is_short_token() -> Column:
    return octet_length("token") <= _MAX_COMMON_TOKEN_BYTES


def _compute_frequency_histogram(vocabulary: DataFrame) -> list[Row]:
    """Collect totals per log-frequency bucket (four per doubling, at most 256), highest first."""
    entry_bytes = when(
        _is_short_token(), octet_length("token") + _BYTES_PER_ENTRY
    ).otherwise(0)
    buckets = vocabulary.groupBy(floor(4 * log2("uses"))).agg(
        F.min("uses").alias("fewest_uses"),
        F.sum(entry_bytes).alias("size"),
        F.sum("count").alias("tokens"),
        count_if(col("count") > 0).alias("kinds"),
    )
    return sorted(buckets.collect(), key=lambda row: -row.fewest_uses)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens in order, along with the index of each token's source text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    # A trailing space makes the split emit the end token; an empty text already splits into it.
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar(_END_TOKEN, texts.type)
    suffix = pc.if_else(pc.equal(trimmed, empty), empty, space)
    tokens = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, suffix, empty)
    )
    return tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            tokens, doc_indices = _tokenize(batch["text"][chunk_slice])
            encoded = tokens.dictionary_encode()
            token_ids = encoded.indices.to_numpy()
            vocab_size = len(encoded.dictionary)
            in_training = batch["is_training"][chunk_slice].to_numpy(
                zero_copy_only=False
            )[doc_indices]
            yield pa.record_batch(
                {
                    "token": encoded.dictionary,
                    "uses": np.bincount(token_ids, minlength=vocab_size),
                    "count": np.bincount(token_ids[in_training], minlength=vocab_size),
                }
            )


def _score_common_tokens(common_vocab: pa.Table, texts: pa.Array) -> pa.Array:
    tokens, doc_indices = _tokenize(texts)
    vocab_indices = pc.index_in(tokens, common_vocab["token"]).fill_null(-1).to_numpy()
    counts = np.append(common_vocab["count"].to_numpy(), 0)
    is_rare = vocab_indices < 0
    rare_ends = np.cumsum(np.bincount(doc_indices[is_rare], minlength=len(texts)))
    rare_offsets = pa.array(np.append(0, rare_ends), pa.int32())
    columns = {
        "n_tokens": np.bincount(doc_indices),
        "n_known": np.bincount(
            doc_indices[(counts > 0)[vocab_indices]], minlength=len(texts)
        ),
        "log_counts": np.bincount(doc_indices, np.log10(counts + 1)[vocab_indices]),
        "rare": pa.ListArray.from_arrays(rare_offsets, tokens.filter(is_rare)),
    }
    return pa.record_batch(columns).to_struct_array()
