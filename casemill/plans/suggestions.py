"""Predictions from models trained on the register, for curators to review where no rule applies.

Both models train only on rows received before a cutoff, so later rows serve as a holdout set.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    try_element_at,
    when,
    zip_with,
)

from casemill.functions.labels import (
    NEGATIVE,
    NEGATIVE_KEYWORDS,
    POSITIVE,
    POSITIVE_KEYWORDS,
    parse_outcome,
)
from casemill.operators.groups import with_group_aggregates
from casemill.operators.recode import ClassRules
from casemill.plans.long_table import get_classified_variants
from casemill.plans.sheets import received_before
from casemill.register import CLASSIFICATION, ROW_ID, STANDARD_CLASSES
from casemill.storage import materialize

# Patterns that infer a variant's consequence from its notation: (consequence, column, pattern).
CONSEQUENCE_PATTERNS = (
    ("frameshift", "protein", "fs"),
    ("stop", "protein", r"Ter|\*"),
    ("silent", "protein", "="),
    ("splice", "cdna", r"\d[+-]\d"),
    ("indel", "cdna", "del|dup|ins"),
    ("missense", "protein", r"[A-Z][a-z]{2}\d+[A-Z][a-z]{2}"),
)

# Weight of the per-consequence prior, as a pseudocount of the variant's own classifications.
CONSEQUENCE_WEIGHT = 1.0

# Number of hash buckets for remark tokens, which bounds the model size.
WORD_BUCKETS = 1 << 16


def suggest_variant_classes(
    sheets: DataFrame, rules: ClassRules, train_before: str
) -> DataFrame:
    """Return a ``predicted_class`` and its ``confidence`` for each row with a single DNA change.

    A variant's training class counts are smoothed with a prior from all variants with the same
    consequence. Variants that were never classified fall back to the prior alone.
    """
    consequence = coalesce(
        *[
            when(col(column).rlike(pattern), name)
            for name, column, pattern in CONSEQUENCE_PATTERNS
        ],
        lit("other"),
    )
    known_class = when(col(CLASSIFICATION).isin(*STANDARD_CLASSES), col(CLASSIFICATION))
    variants = get_classified_variants(sheets, rules).where(~col("cdna").contains(";"))
    variants = materialize(
        variants.select(
            ROW_ID,
            known_class.alias("known_class"),
            (known_class.isNotNull() & received_before(train_before)).alias(
                "is_training"
            ),
            consequence.alias("consequence"),
            # Notes after the first space, such as the zygosity, are not part of the variant key.
            substring_index("gen", " ", 1).alias("gene"),
            substring_index("cdna", " ", 1).alias("change"),
        ),
        "variants",
    )
    class_counts = array(
        *[
            count_if(col("is_training") & (col("known_class") == c))
            for c in STANDARD_CLASSES
        ]
    )
    priors = _smoothed_class_probabilities(
        dict(variants.groupBy("consequence").agg(class_counts).collect())
    )
    if priors is None:
        weights = lit(None).cast("array<double>")
    else:
        variants = with_group_aggregates(
            variants, ["gene", "change"], {"own": class_counts}, spread_by=ROW_ID
        )
        weights = zip_with(
            "own", priors, lambda count, prior: count + CONSEQUENCE_WEIGHT * prior
        )

    max_weight = array_max("weights")
    best_index = array_position("weights", max_weight).cast("int")
    total_weight = aggregate("weights", lit(0.0), lambda acc, weight: acc + weight)
    return variants.withColumn("weights", weights).select(
        ROW_ID,
        "known_class",
        "is_training",
        try_element_at(lit(list(STANDARD_CLASSES)), best_index).alias(
            "predicted_class"
        ),
        (max_weight / total_weight).alias("confidence"),
    )


def _smoothed_class_probabilities(class_counts: dict[str, list[int]]) -> Column | None:
    """Return smoothed class probabilities given a row's consequence; ``None`` without labels."""
    totals = [sum(counts) for counts in zip(*class_counts.values())]
    if not any(totals):
        return None
    probabilities = [
        [
            (count + total / sum(totals)) / (sum(counts) + 1)
            for count, total in zip(counts, totals)
        ]
        for counts in class_counts.values()
    ]
    return map_from_arrays(lit(list(class_counts)), lit(probabilities))[
        col("consequence")
    ]


def suggest_remark_outcomes(sheets: DataFrame, train_before: str) -> DataFrame:
    """Return a ``predicted_outcome`` and ``positive_score`` for each remark, using naive Bayes.

    Labels are derived from the outcome keywords, which are removed from the text to prevent label
    leakage. Training takes one pass, and scoring needs no shuffle.
    """
    known_outcome = parse_outcome(col("bemerkung"))
    text = regexp_replace(
        "bemerkung", "|".join(NEGATIVE_KEYWORDS + POSITIVE_KEYWORDS), ""
    )
    words = array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0))
    remarks = sheets.dropna(subset=["bemerkung"]).select(
        ROW_ID,
        known_outcome.alias("known_outcome"),
        (known_outcome.isNotNull() & received_before(train_before)).alias(
            "is_training"
        ),
        (known_outcome == POSITIVE).cast("double").alias("label"),
        words.alias("words"),
    )
    labels = remarks.where("is_training").agg(collect_set("label")).first()[0]
    if len(labels) == 2:
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS
        )
        featurized = hashing_tf.transform(remarks)
        model = NaiveBayes(predictionCol="", rawPredictionCol="").fit(
            featurized.where("is_training")
        )
        remarks = model.transform(featurized)
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit(labels[0] if labels else None).cast("double")
    is_positive = col("positive_score") >= 0.5
    return remarks.withColumn("positive_score", score).select(
        ROW_ID,
        "known_outcome",
        "is_training",
        when(is_positive, POSITIVE)
        .when(~is_positive, NEGATIVE)
        .alias("predicted_outcome"),
        "positive_score",
    )
