"""Audits that help curators validate the rules and lookup tables against the sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from casemill.operators.joins import not_matching
from casemill.operators.profile import cells
from casemill.operators.recode import recode
from casemill.operators.similarity import find_nearest_spelling
from casemill.plans.cohort import fill_cohort_columns
from casemill.plans.rules import RULE_SET_COLUMNS, get_synonyms
from casemill.plans.sheets import clean_cells
from casemill.register import CLASSIFICATION, ROW_ID, SHEET_ID


def find_unmapped_spellings(
    sheets: DataFrame,
    recode_rules: DataFrame,
    sender_sites: DataFrame,
    subpanel_names: DataFrame,
) -> DataFrame:
    """Find class, sender and sub-panel spellings that match no rule or lookup, with row counts.

    Classes are preprocessed as in the long-table job, senders and sub-panels as in the cohort job.
    """
    lookup_columns = ["einsender", "sub_panel"]
    filled_df = fill_cohort_columns(sheets, lookup_columns)
    recoded_df = recode(filled_df, "einsender", get_synonyms(recode_rules, "sender"))
    values_df = cells(recoded_df, [ROW_ID], lookup_columns).union(
        cells(clean_cells(sheets, [CLASSIFICATION]), [ROW_ID], [CLASSIFICATION])
    )
    spellings_df = values_df.groupBy("column_name", col("value").alias("spelling")).agg(
        count("*").alias("row_count"), F.min(ROW_ID).alias("first_row_id")
    )
    class_synonyms_df = get_synonyms(recode_rules, "class_long")
    mapped_dfs = [
        class_synonyms_df.select(
            lit(CLASSIFICATION), explode(array("input_value", "output_value"))
        ),
        sender_sites.select(lit("einsender"), "einsender"),
        subpanel_names.select(lit("sub_panel"), "sub_panel"),
    ]
    return reduce(
        not_matching,
        [df.toDF("column_name", "spelling") for df in mapped_dfs],
        spellings_df,
    )


def rule_usage(sheets: DataFrame, recode_rules: DataFrame) -> DataFrame:
    """Return each synonym rule with its count of ``matching_cells`` in the raw data and a ``status``.

    The rule with the lowest ``rule_id`` for an input takes precedence and is ``used`` or ``unused``.
    Later rules for that input are ``repeated`` if they have the same output, else ``conflicting``.
    """
    key_columns = ["rule_set", "input_value"]
    by_rule_set_df = sheets.select(
        *[col(c).alias(name) for name, c in RULE_SET_COLUMNS.items()]
    )
    raw_values_df = cells(by_rule_set_df, [], list(RULE_SET_COLUMNS)).toDF(*key_columns)
    counts_df = raw_values_df.groupBy(*key_columns).count()
    candidate_rules_df = recode_rules.select(
        *key_columns, struct("rule_id", "output_value").alias("_rule")
    )
    input_stats_df = (
        counts_df.unionByName(candidate_rules_df, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("matching_cells"), F.min("_rule").alias("_winner"))
        .fillna({"matching_cells": 0})
    )
    has_precedence = col("rule_id") == col("_winner.rule_id")
    status = (
        when(has_precedence & (col("matching_cells") > 0), "used")
        .when(has_precedence, "unused")
        .when(col("output_value") == col("_winner.output_value"), "repeated")
        .otherwise("conflicting")
    )
    return input_stats_df.join(recode_rules, key_columns).select(
        "rule_id", *key_columns, "matching_cells", status.alias("status")
    )


def find_class_disagreements(sheets: DataFrame, recode_rules: DataFrame) -> DataFrame:
    """Find class spellings that the long table and cohort recode differently, with usage counts."""
    spellings_df = (
        clean_cells(sheets, [CLASSIFICATION])
        .dropna(subset=[CLASSIFICATION])
        .groupBy(col(CLASSIFICATION).alias("spelling"))
        .agg(count("*").alias("row_count"), count_distinct(SHEET_ID).alias("sheets"))
    )
    labeled_df = spellings_df
    for rule_set, label_column in [
        ("class_long", "long_label"),
        ("class_cohort", "cohort_label"),
    ]:
        labeled_df = recode(
            labeled_df,
            "spelling",
            get_synonyms(recode_rules, rule_set),
            into=label_column,
        )
    return labeled_df.where(col("long_label") != col("cohort_label")).select(
        "spelling", "long_label", "cohort_label", "row_count", "sheets"
    )


def suggest_sender_aliases(
    sheets: DataFrame,
    recode_rules: DataFrame,
    sender_sites: DataFrame,
    max_distance: int = 2,
) -> DataFrame:
    """Return unmapped sender spellings with row counts and the closest curated sender.

    The suggestion is null if no curated sender is within ``max_distance``.
    """
    curated_df = sender_sites.select(col("einsender").alias("spelling"))
    aliases_df = get_synonyms(recode_rules, "sender").select(
        col("input_value").alias("spelling")
    )
    spellings_df = (
        sheets.dropna(subset=["einsender"])
        .groupBy(col("einsender").alias("spelling"))
        .agg(count("*").alias("row_count"))
    )
    unmapped_df = not_matching(not_matching(spellings_df, aliases_df), curated_df)
    nearest_df = find_nearest_spelling(
        unmapped_df.select("spelling"), curated_df, max_distance
    )
    return unmapped_df.join(nearest_df, "spelling", "left")
