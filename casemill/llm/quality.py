"""Quality filtering: two fixed rules, then robust outlier detection per language and source.

A document fails the fixed rules if it is too short or too repetitive. The remaining documents are
represented by a few transformed text statistics, and are rejected if their Mahalanobis distance
from the minimum covariance determinant (MCD) estimate for their language and source is too large.
Outlier thresholds are therefore learned from the majority of each group, with no hand-tuned
variances. Everything is implemented as DataFrame or SQL expressions.

Three corrections are fitted to the corpus first, to avoid biasing the estimator:

- Ratios have higher sampling variance in short texts. Below the median length, the squared
  distance is scaled down in proportion to the length.
- A ratio that is usually zero has no variance among the inliers, so a single symbol would make a
  document an outlier. Exact zeros therefore get a smoothing variance based on the ratio's typical
  small nonzero value.
- Duplicates would dominate the estimate. Likely duplicates are down-weighted to a total weight of 1.

Null and empty texts have no words and fail the fixed rules; long texts are not truncated. A null
language or source is treated as a regular group value. Duplicate rows get the same verdict, and a
corpus of identical documents has no outliers. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    asin,
    col,
    count_if,
    flatten,
    get,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from casemill.llm.documents import key_columns, exclude_documents
from casemill.llm.expressions import WORD_PATTERN, null_to_empty, words
from casemill.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    weighted_percentiles,
)
from casemill.operators.groups import with_group_aggregates
from casemill.storage import materialize

# Characters that are rare in prose and common in markup, menus and spam.
SYMBOL_PATTERN = "[#*$%&|<>]"

# Maps each ratio feature to the count column that is divided by the word count.
SHARE_COUNT_COLUMNS = {
    "non_letter_share": "n_non_letter_words",
    "capital_share": "n_capital_words",
    "symbol_share": "n_symbol_words",
    "dup_line_share": "n_dup_lines",
    "repeat_share": "n_repeat_words",
}

# Maximum ratio used to fit the smoothing variance; larger values don't represent harmless noise.
OCCASIONAL_SHARE = 0.1

# Prior strength: the number of rows at which a fit has the same weight as its broader prior.
PRIOR_ROWS = 20.0

_WORD_TAIL_PATTERN = r"[^\x20\x09-\x0D]*"
_NON_LETTER_PATTERN = r"[^\x20\x09-\x0D\p{L}\p{M}]"


def compute_text_statistics(
    docs: DataFrame, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Return ``passthrough_cols`` and the counts used by the quality rules, without a shuffle.

    ``word_chars`` counts the code points in words, and ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by any trigram that occurs
    at least twice. Three more columns count the words containing a non-letter, capital or symbol.
    ``family`` is a hash of the word count and the lexicographically first and last trigrams, so it
    is the same for exact duplicates and most near duplicates.
    """
    text = null_to_empty("text")
    tokenized_df = docs.select(
        struct(*passthrough_cols).alias("kept"),
        words("text").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_extract_all(
            text, lit(_NON_LETTER_PATTERN + _WORD_TAIL_PATTERN), 0
        ).alias("tails"),
        regexp_count(text, lit(r"\p{Lu}" + _WORD_TAIL_PATTERN)).alias(
            "n_capital_words"
        ),
    )
    word_suffixes = array_join("tails", " ")
    count_exprs = {
        "n_words": size("words"),
        "word_chars": F.length(array_join("words", "")),
        "n_symbols": regexp_count(word_suffixes, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_non_letter_words": size("tails"),
        "n_capital_words": col("n_capital_words"),
        "n_symbol_words": regexp_count(
            word_suffixes, lit(SYMBOL_PATTERN + _WORD_TAIL_PATTERN)
        ),
    }
    min_max_trigrams = [
        try_element_at("windows", lit(index)).dropFields("at") for index in (1, -1)
    ]
    return tokenized_df.withColumn("windows", _sorted_trigrams(col("words"))).select(
        "kept.*",
        *[expr.cast("long").alias(name) for name, expr in count_exprs.items()],
        xxhash64(size("words"), *min_max_trigrams).alias("family"),
    )


@dataclass(frozen=True)
class QualityRules:
    """Document quality filter with fixed thresholds and a per-group outlier cutoff.

    ``coverage`` is the fraction of a normally distributed group that falls within the cutoff. Real
    text statistics have heavier tails, so it must be much closer to 1 than the target retention rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 1 - 1e-6
    by: Sequence[str] = ("lang", "source")

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, text statistics, ``base_failed``, ``kept`` and ``distance``.

        The texts are scanned once. The estimates are fitted on all rows that pass the fixed rules.
        """
        group_key = struct(*self.by).alias("group")
        stats_df = materialize(
            compute_text_statistics(docs, [*key_columns(), group_key]), "statistics"
        )
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        base_failed = (n_words < self.min_words) | is_repetitive

        duplicate_count_agg = {"copies": count_if(~base_failed)}
        weighted_df = with_group_aggregates(
            stats_df, ["group", "family"], duplicate_count_agg, "doc_id"
        )
        weighted_df = weighted_df.withColumn(
            "weight", when(base_failed, 0).otherwise(1 / col("copies"))
        )
        features_df, smoothing_variances = _build_features(
            materialize(weighted_df, "weighted")
        )
        scored_df = RobustCovariance(
            smoothing_variances, prior_rows=PRIOR_ROWS
        ).distances(features_df, "group")
        cutoff = chi_square_quantile(self.coverage, len(smoothing_variances))
        return scored_df.select(
            *stats_df.drop("group").columns,
            base_failed.alias("base_failed"),
            (~base_failed & (col("distance") <= cutoff)).alias("kept"),
            sqrt(F.abs("distance")).alias("distance"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass the quality rules, preserving all columns."""
        return exclude_documents(docs, self.verdicts(docs).where(~col("kept")))


def _sorted_trigrams(tokens: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(tokens) - 2, lit(0))
    shifted_tokens = [
        F.slice(tokens, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("at")
    return sort_array(arrays_zip(*shifted_tokens, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    def matches_at(trigram: Column, index: Column) -> Column:
        other = get(trigrams, index)
        # Adjacent sorted trigrams usually share a first word, so compare in reverse to short-circuit.
        return (trigram.c == other.c) & (trigram.b == other.b) & (trigram.a == other.a)

    repeated_trigrams = F.filter(
        trigrams,
        lambda trigram, i: matches_at(trigram, i - 1) | matches_at(trigram, i + 1),
    )
    covered_positions = transform(
        repeated_trigrams, lambda trigram: sequence(trigram.at, trigram.at + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _build_features(stats_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Add the feature columns and ``precision``; also return each feature's smoothing variance.

    The arcsine square root transform makes a ratio's variance depend on text length, not its mean.
    The prior for a ratio's scale corresponds to a single word in a text of median length.
    """
    length = greatest("n_words", lit(1))
    weight = col("weight")
    median_length = (
        stats_df.agg(weighted_percentiles(length, weight, 0.5, step=1)).first()[0] or 1
    )
    ratios = {
        name: col(count_col) / length for name, count_col in SHARE_COUNT_COLUMNS.items()
    }
    features_df = stats_df.withColumns(
        {
            "precision": least(length / median_length, lit(1.0)),
            "word_length": log(greatest("word_chars", length) / length),
            **{name: asin(sqrt(ratio)) for name, ratio in ratios.items()},
        }
    )

    def estimate_scale(name: str) -> Column:
        sample_weight = when(
            (ratios[name] > 0) & (ratios[name] <= OCCASIONAL_SHARE), weight
        )
        median = weighted_percentiles(col(name) * sqrt("precision"), sample_weight, 0.5)
        weighted_sum = (
            zeroifnull(F.sum(sample_weight) * median) + PRIOR_ROWS / median_length**0.5
        )
        return weighted_sum / (zeroifnull(F.sum(sample_weight)) + PRIOR_ROWS)

    scales = dict(zip(ratios, features_df.agg(*map(estimate_scale, ratios)).first()))
    smoothing_variances = {
        name: ratios[name].isin(0, 1).cast("int") * scales[name] ** 2 for name in ratios
    }
    return features_df, {"word_length": lit(0.0), **smoothing_variances}
