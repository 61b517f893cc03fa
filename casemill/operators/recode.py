"""Recode values using curator-maintained rule tables.

Rules match whole values exactly and are applied once; if several match, the lowest ``rule_id``
takes precedence. Rule tables are joined rather than compiled into the query plan, so they can be
of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

_RULE_ID = ("rule_id", pa.int64())
_OUTPUT = ("output_value", pa.string())
_SYNONYM_SCHEMA = pa.schema([_RULE_ID, ("input_value", pa.string()), _OUTPUT])
_FALLBACK_SCHEMA = pa.schema(
    [
        _RULE_ID,
        ("match_column", pa.string()),
        ("match_values", pa.list_(pa.string())),
        _OUTPUT,
    ]
)


@dataclass(frozen=True)
class ClassRules:
    """Rule tables for classification.

    Attributes:
        synonyms: (rule_id, input_value, output_value) rules that standardise a raw class.
        fallbacks: (rule_id, match_column, match_values, output_value) rules that derive a
            missing class.
    """

    synonyms: DataFrame
    fallbacks: DataFrame


def _build_rule_table(
    spark: SparkSession, rules: Iterable[tuple], schema: pa.Schema
) -> DataFrame:
    records = [
        dict(zip(schema.names, (rule_id, *rule))) for rule_id, rule in enumerate(rules)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def build_synonym_table(
    spark: SparkSession, groups: Iterable[tuple[Sequence[str], str]]
) -> DataFrame:
    """Build synonym rules from ``(spellings, label)`` pairs, in order of precedence."""
    rules = [(spelling, label) for spellings, label in groups for spelling in spellings]
    return _build_rule_table(spark, rules, _SYNONYM_SCHEMA)


def build_fallback_table(
    spark: SparkSession, rules: Iterable[tuple[str, Sequence[str], str]]
) -> DataFrame:
    """Build fallback rules from ``(column, values, label)`` triples, in order of precedence."""
    return _build_rule_table(spark, rules, _FALLBACK_SCHEMA)


def with_matching_rule(
    df: DataFrame, column: str, synonyms_df: DataFrame, rule_column: str
) -> DataFrame:
    """Add the rule matching ``column`` as a ``rule_column`` struct (rule_id, output_value).

    The struct is null if no rule matches.
    """
    deduplicated_rules_df = synonyms_df.groupBy(col("input_value").alias("_input")).agg(
        F.min(struct("rule_id", "output_value")).alias(rule_column)
    )
    return df.join(deduplicated_rules_df, col(column) == col("_input"), "left").drop(
        "_input"
    )


def recode(
    df: DataFrame, column: str, synonyms_df: DataFrame, into: str | None = None
) -> DataFrame:
    """Replace values that match a rule, leaving unmatched values and nulls unchanged."""
    recoded_value = coalesce("_rule.output_value", column)
    matched_df = with_matching_rule(df, column, synonyms_df, "_rule")
    return matched_df.withColumn(into or column, recoded_value).drop("_rule")


def classify(
    df: DataFrame, column: str, rules: ClassRules, evidence_columns: Sequence[str]
) -> DataFrame:
    """Standardise the class in ``column``, or derive a missing one from ``evidence_columns``.

    Fallback rules for other columns are ignored. Adds ``written_class``, the original value,
    and ``class_source``: ``synonym``, ``unmatched``, ``fallback`` or ``none``.
    """
    matched_df = with_matching_rule(df, column, rules.synonyms, "_synonym")
    fallback_columns = [f"_fallback_{name}" for name in evidence_columns]
    for name, fallback_column in zip(evidence_columns, fallback_columns):
        fallback_rules_df = rules.fallbacks.where(
            col("match_column") == name
        ).withColumn("input_value", explode("match_values"))
        matched_df = with_matching_rule(
            matched_df, name, fallback_rules_df, fallback_column
        )

    null_rule = lit(None).cast(matched_df.schema["_synonym"].dataType)
    fallback_value = least(null_rule, *(fallback_columns or [null_rule]))[
        "output_value"
    ]
    class_source = (
        when(isnotnull("_synonym"), "synonym")
        .when(isnotnull(column), "unmatched")
        .when(isnotnull(fallback_value), "fallback")
        .otherwise("none")
    )
    return matched_df.withColumns(
        {
            column: coalesce("_synonym.output_value", column, fallback_value),
            "written_class": col(column),
            "class_source": class_source,
        }
    ).drop("_synonym", *fallback_columns)
