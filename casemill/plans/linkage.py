"""Probabilistic record linkage of patient IDs that are written differently.

IDs are issued sequentially, so most similar IDs belong to different people. Following Fellegi and
Sunter (JASA 1969), each pair is scored in bits: the prior log odds that its type of difference is
a typo, plus a match weight for each attribute (``fact``) on which the two IDs agree or disagree.
Agreement on a rare value has a higher weight than agreement on a common one.

In a large register every ID has dozens of similar IDs. Unless all pairs are requested, those whose
score upper bound is below the review threshold are pruned in the join and never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    pmod,
    regexp_replace,
    regexp_substr,
    struct,
    upper,
    when,
    zeroifnull,
)

from casemill.functions.text import split_items
from casemill.operators.components import connected_components, aggregate_components
from casemill.operators.fill import forward_fill
from casemill.operators.groups import join_salted, with_group_aggregates
from casemill.operators.profile import cells
from casemill.operators.similarity import join_similar_codes, explode_typos
from casemill.plans.patient_groups import is_patient_number
from casemill.plans.sheets import REGISTER_ORDER
from casemill.register import PATIENT_ID, ROW_ID, SHEET_ID
from casemill.storage import materialize

# Prior log2 odds that two IDs belong to the same person, by type of difference.
PRIOR_BITS = {
    "formatting": 8.0,
    "dropped": -3.0,
    "swapped": -7.5,
    "off_by_one": -14.0,
    "wrong_digit": -17.0,
}

# m-probabilities: how often two records of the same person agree on an attribute present in both.
AGREEMENT_RATES = {
    "birth_year": 0.97,
    "sex": 0.98,
    "sender": 0.3,
    "variant": 0.2,
    "accession": 0.4,
}

# Probability that a typo collides with an existing ID, which then has a second birth year.
COLLISION_RATE = 0.8

# Match probability thresholds for automatic linking and for manual review.
LINK_PROBABILITY = 0.9
REVIEW_PROBABILITY = 0.25

# Tolerance for rounding error when comparing a score upper bound with the threshold.
_ROUNDING_TOLERANCE_BITS = 1e-6

_PAIR = ["number", "other"]
_VALUE = ["fact", "value"]


class _BaseRates(NamedTuple):
    """ID counts per attribute, and the probability that either ID in a pair covers multiple people."""

    stated_by: dict[str, int]
    either_shared: float

    @classmethod
    def among(cls, ids_df: DataFrame) -> _BaseRates:
        count_exprs = [count_if(col(fact) > 0) for fact in AGREEMENT_RATES]
        collision_count, total, *attribute_counts = ids_df.agg(
            count_if(col("birth_year") > 1), count("*"), *count_exprs
        ).first()
        return cls(
            dict(zip(AGREEMENT_RATES, attribute_counts)),
            1 - (1 - (collision_count + 1) / (total + 1)) ** 2,
        )

    def above_chance(self, fact: str) -> Column:
        """Return the likelihood ratio of agreement for a match vs. a non-match, floored at 1."""
        ratio = AGREEMENT_RATES[fact] * self.stated_by[fact] / col(f"holders_{fact}")
        return greatest(ratio, lit(1.0))

    def collision_bits(self, has_collision: Column) -> Column:
        ratio = when(has_collision, COLLISION_RATE / self.either_shared)
        return log2(ratio.otherwise(1 - COLLISION_RATE))


def link_patient_numbers(sheets: DataFrame, keep_different: bool = True) -> DataFrame:
    """Return one row per pair of similar patient IDs, with the match evidence and a ``decision``.

    ``same_person`` pairs get a ``person_id``, the person's most frequent ID. ``misfiled_rows``
    means the IDs match but one also covers someone with a different birth year, so its rows must
    be reassigned manually. The other decisions are ``doubtful`` and ``different``. Nearly all
    pairs are ``different``; ``keep_different=False`` omits them and returns all other pairs.
    """
    attributes_df = materialize(_count_attribute_values(sheets), "patient-facts")
    ids_df = materialize(_summarize_patient_numbers(attributes_df), "patient-numbers")
    shared_df = materialize(_find_shared_values(attributes_df), "shared-values")
    base_rates = _BaseRates.among(ids_df)
    upper_bounds_df = (
        None
        if keep_different
        else _compute_evidence_upper_bounds(ids_df, shared_df, base_rates)
    )
    pairs_df = materialize(
        _generate_candidate_pairs(ids_df, upper_bounds_df), "candidate-pairs"
    )
    classified_df = _classify_pairs(
        pairs_df, ids_df, _compute_agreements(pairs_df, shared_df), base_rates
    )
    if not keep_different:
        classified_df = classified_df.where(col("decision") != "different")
    classified_df = materialize(classified_df, "decided-pairs")

    is_same_person = col("decision") == "same_person"
    components_df = connected_components(
        classified_df.where(is_same_person).select(*_PAIR)
    )
    person_ids_df = aggregate_components(
        components_df.join(ids_df.select(col("number").alias("node"), "usage"), "node"),
        {"person_id": F.min("usage")["number"]},
    )
    return (
        classified_df.join(
            person_ids_df.select(col("node").alias("number"), "person_id"),
            "number",
            "left",
        )
        .withColumn("person_id", when(is_same_person, col("person_id")))
        .withColumnsRenamed({"number": PATIENT_ID, "other": "matched_nummer"})
    )


def _count_attribute_values(sheets: DataFrame) -> DataFrame:
    """Count rows per raw patient ID, attribute (``fact``) and ``value``.

    Rows under a cell that lists multiple IDs are counted once for each ID.
    """
    attribute_exprs = {
        "birth_year": regexp_substr("geburtsjahr", lit(r"(19|20)\d\d")),
        "sex": regexp_substr(lower("geschlecht"), lit(r"\b[mwd]")),
        "sender": regexp_substr(
            regexp_replace(lower("einsender"), r"\P{L}", ""), lit("^(?!nan$|null$).+")
        ),
        "variant": regexp_substr("cdna", lit(r"c\.[\w+*>-]+")),
        "accession": regexp_substr("af_nummer", lit(r"\d{4,}")),
        "row": lit(""),
    }
    extracted_df = sheets.withColumns(attribute_exprs).select(
        SHEET_ID, ROW_ID, PATIENT_ID, *attribute_exprs
    )
    exploded_id = explode(coalesce(split_items(col(PATIENT_ID)), array(PATIENT_ID)))
    filled_df = forward_fill(extracted_df, [PATIENT_ID], REGISTER_ORDER)
    valid_df = filled_df.withColumn(PATIENT_ID, exploded_id).where(
        is_patient_number(PATIENT_ID)
    )
    unpivoted_df = cells(valid_df, [PATIENT_ID], list(attribute_exprs)).toDF(
        "number", "fact", "value"
    )
    return unpivoted_df.groupBy("number", "fact", "value").count()


def _summarize_patient_numbers(attributes_df: DataFrame) -> DataFrame:
    """Return each ID with its normalized ``code`` and its distinct value count per attribute.

    ``usage`` is a sort key that orders IDs by descending row count, then by ascending length.
    """
    row_count = F.sum(when(col("fact") == "row", col("count")))
    sort_key = struct(
        (-row_count).alias("rows"), length("number").alias("length"), "number"
    )
    return attributes_df.groupBy("number").agg(
        regexp_replace(upper("number"), r"[^\p{L}\p{N}]", "").alias("code"),
        sort_key.alias("usage"),
        *[count_if(col("fact") == fact).alias(fact) for fact in AGREEMENT_RATES],
    )


def _find_shared_values(attributes_df: DataFrame) -> DataFrame:
    """Return each ID's values that also occur for other IDs, with their frequency in ``holders``.

    A salted join handles the skew from common values.
    """
    values_df = attributes_df.where(col("fact") != "row").select("number", *_VALUE)
    frequencies_df = with_group_aggregates(
        values_df, _VALUE, {"holders": count("*")}, "number"
    )
    return frequencies_df.where(col("holders") > 1)


def _min_frequency_aggregates() -> list[Column]:
    """Build one aggregate per attribute that counts the IDs with its rarest value."""
    return [
        F.min(when(col("fact") == fact, col("holders"))).alias(f"holders_{fact}")
        for fact in AGREEMENT_RATES
    ]


def _compute_evidence_upper_bounds(
    ids_df: DataFrame, shared_df: DataFrame, base_rates: _BaseRates
) -> DataFrame:
    """Return one fixed-size row per ID with upper bounds on its contribution to a pair's score.

    ``best_<fact>`` is the weight of the ID's rarest shared value, and ``marks_<fact>`` is a 64-bit
    hash bitmask of its shared values. Weights are rounded up to the nearest quarter bit.
    """
    hash_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash("value"), lit(64))
    )
    bitmasks = {
        f"marks_{f}": bit_or(when(col("fact") == f, hash_bit)) for f in AGREEMENT_RATES
    }
    value_stats_df = shared_df.groupBy("number").agg(
        *_min_frequency_aggregates(),
        *[bitmask.alias(name) for name, bitmask in bitmasks.items()],
    )
    weights = {
        f"best_{fact}": log2(base_rates.above_chance(fact)) for fact in AGREEMENT_RATES
    }
    weights["collision"] = base_rates.collision_bits(col("birth_year") > 1)
    return ids_df.join(value_stats_df, "number", "left").select(
        "number",
        *[zeroifnull(name).alias(name) for name in bitmasks],
        *[
            (ceil(weight * 4) / 4).cast("float").alias(name)
            for name, weight in weights.items()
        ],
    )


def _may_reach_review_threshold() -> Column:
    """Check whether the score upper bound of a ``join_similar_codes`` pair reaches the review threshold.

    Uses the bounds from ``_compute_evidence_upper_bounds``, so pairs that fail are safe to prune.
    """
    edit_type = col("edit")
    substitution_prior = max(PRIOR_BITS["off_by_one"], PRIOR_BITS["wrong_digit"])
    prior = when(edit_type == "lowered", substitution_prior).when(
        edit_type == "swapped", PRIOR_BITS["swapped"]
    )
    upper_bound = prior.otherwise(PRIOR_BITS["dropped"]) + greatest(
        "collision", "other_collision"
    )
    for fact, rate in AGREEMENT_RATES.items():
        bitmask = col(f"marks_{fact}")
        other_bitmask = col(f"other_marks_{fact}")
        max_weight = least(f"best_{fact}", f"other_best_{fact}")
        upper_bound += (
            when(bitmask.bitwiseAND(other_bitmask) != 0, max_weight)
            .when((bitmask != 0) & (other_bitmask != 0), math.log2(1 - rate))
            .otherwise(0.0)
        )
    return (
        upper_bound
        >= math.log2(REVIEW_PROBABILITY / (1 - REVIEW_PROBABILITY))
        - _ROUNDING_TOLERANCE_BITS
    )


def _generate_candidate_pairs(
    ids_df: DataFrame, upper_bounds_df: DataFrame | None
) -> DataFrame:
    """Pair each ID with the canonical ID for its code, and pair canonical IDs one typo apart.

    This avoids all-pairs comparison within a group. If ``upper_bounds_df`` is given, typo pairs
    that are guaranteed to be ``different`` are pruned.
    """
    canonical_agg = {"main": F.min("usage")["number"]}
    spellings_df = materialize(
        with_group_aggregates(ids_df, ["code"], canonical_agg, "number"), "spellings"
    )
    is_canonical = col("number") == col("main")
    formatting_pairs_df = spellings_df.where(~is_canonical).select(
        "number", "main", lit("formatting")
    )

    codes_df = spellings_df.where(is_canonical).select("code", "usage")
    if upper_bounds_df is None:
        typos_df = explode_typos(codes_df, "code")
    else:
        code_bounds_df = (
            spellings_df.where(is_canonical)
            .select("number", "code")
            .join(upper_bounds_df, "number")
        )
        similar_df = join_similar_codes(
            materialize(code_bounds_df.drop("number"), "best-cases"), "code"
        )
        candidates_df = (
            similar_df.where(_may_reach_review_threshold())
            .select("code", "other_code")
            .distinct()
        )
        typos_df = explode_typos(materialize(candidates_df, "open-pairs"), "code")
        typos_df = typos_df.where(col("slipped") == col("other_code")).join(
            codes_df, "code"
        )
    typo_pairs_df = typos_df.join(
        codes_df.toDF("slipped", "other_usage"), "slipped"
    ).select(
        greatest("usage", "other_usage")["number"],
        least("usage", "other_usage")["number"],
        "slip",
    )
    return formatting_pairs_df.union(typo_pairs_df).toDF(*_PAIR, "difference")


def _compute_agreements(pairs_df: DataFrame, shared_df: DataFrame) -> DataFrame:
    """Return, per pair and attribute, the frequency of the rarest value the two IDs share.

    Only the less frequent ID is expanded to its values. The other is checked with a semi join, so
    a control sample with many values and many pairs does not cause join fan-out.
    """
    other_values_df = shared_df.select(col("number").alias("other"), *_VALUE)
    matches_df = pairs_df.join(shared_df, "number").join(
        other_values_df, ["other", *_VALUE], "left_semi"
    )
    return matches_df.groupBy(*_PAIR).agg(*_min_frequency_aggregates())


def _attribute_agrees(fact: str) -> Column:
    return isnotnull(f"holders_{fact}")


def _attribute_disagrees(fact: str) -> Column:
    """Check whether both IDs have values for the attribute but none in common."""
    return ~_attribute_agrees(fact) & (least(fact, f"other_{fact}") > 0)


def _list_attributes_where(predicate: Callable[[str], Column]) -> Column:
    return concat_ws(", ", *[when(predicate(fact), fact) for fact in AGREEMENT_RATES])


def _is_typo() -> Column:
    return col("difference") != "formatting"


def _has_identity_collision() -> Column:
    return greatest("birth_year", "other_birth_year") > 1


def _match_probability(base_rates: _BaseRates) -> Column:
    """Compute a pair's match probability, weighting the evidence by its base rate across all IDs."""
    priors = map_from_arrays(lit(list(PRIOR_BITS)), lit(list(PRIOR_BITS.values())))
    log_odds = priors[col("difference")]
    for fact, rate in AGREEMENT_RATES.items():
        match_ratio = base_rates.above_chance(fact)
        ratio = (
            when(_attribute_agrees(fact), match_ratio)
            .when(_attribute_disagrees(fact), 1 - rate)
            .otherwise(1.0)
        )
        log_odds += log2(ratio)
    log_odds += when(
        _is_typo(), base_rates.collision_bits(_has_identity_collision())
    ).otherwise(0.0)
    return 1 / (1 + F.pow(2.0, -log_odds))


def _classify_pairs(
    pairs_df: DataFrame,
    ids_df: DataFrame,
    agreements_df: DataFrame,
    base_rates: _BaseRates,
) -> DataFrame:
    is_match = col("probability") >= LINK_PROBABILITY
    decision = (
        when(is_match & _is_typo() & _has_identity_collision(), "misfiled_rows")
        .when(is_match, "same_person")
        .when(col("probability") >= REVIEW_PROBABILITY, "doubtful")
        .otherwise("different")
    )
    value_counts_df = ids_df.select("number", *AGREEMENT_RATES)
    other_value_counts_df = value_counts_df.toDF(
        "other", *[f"other_{fact}" for fact in AGREEMENT_RATES]
    )
    return (
        join_salted(pairs_df, other_value_counts_df, "other", spread_by="number")
        .join(agreements_df, _PAIR, "left")
        .join(value_counts_df, "number")
        .withColumn("probability", _match_probability(base_rates))
        .select(
            *_PAIR,
            "difference",
            _list_attributes_where(_attribute_agrees).alias("agrees_on"),
            _list_attributes_where(_attribute_disagrees).alias("differs_on"),
            "probability",
            decision.alias("decision"),
        )
    )
