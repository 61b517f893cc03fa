"""Curated rules and lookup tables used by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.operators.recode import ClassRules
from casemill.sources.tables import SCHEMAS, load_optional_source, read_curated_table

# Maps each synonym rule set to the sheet column it applies to.
RULE_SET_COLUMNS = {
    "class_long": "klassifizierung",
    "class_cohort": "klassifizierung",
    "sender": "einsender",
    "reporter": "befunder",
    "gene": "gen",
}

# Columns from which a missing classification can be derived.
CLASS_EVIDENCE_COLUMNS = ("cdna", "gen")


@dataclass(frozen=True)
class Rules:
    """Synonyms for all rule sets, and fallback rules for unclassified variants."""

    recode_rules: DataFrame
    variant_rules: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, recode_rules_path: str, variant_rules_path: str
    ) -> Rules:
        """Read both rule tables, failing if either is missing."""
        return cls(
            read_curated_table(spark, recode_rules_path, SCHEMAS["recode_rules"]),
            read_curated_table(spark, variant_rules_path, SCHEMAS["variant_rules"]),
        )

    def synonyms(self, rule_set: str) -> DataFrame:
        return get_synonyms(self.recode_rules, rule_set)

    def classes(self, rule_set: str) -> ClassRules:
        return ClassRules(self.synonyms(rule_set), self.variant_rules)


def get_synonyms(recode_rules: DataFrame, rule_set: str) -> DataFrame:
    """Return the synonym rules for ``rule_set``."""
    return recode_rules.where(col("rule_set") == rule_set)


@dataclass(frozen=True)
class Lookups:
    """Optional lookup tables ``sender_sites`` (entry_id, einsender, standort) and
    ``subpanel_names`` (entry_id, sub_panel, replacement). A lookup that is ``None`` is skipped.
    """

    sender_sites: DataFrame | None = None
    subpanel_names: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, sender_sites_path: str, subpanel_names_path: str
    ) -> Lookups:
        """Read both lookup tables, logging a warning for each one that is missing."""
        return cls(
            load_optional_source(
                lambda: read_curated_table(
                    spark, sender_sites_path, SCHEMAS["sender_sites"]
                ),
                "senders get no site, so no site is excluded",
            ),
            load_optional_source(
                lambda: read_curated_table(
                    spark, subpanel_names_path, SCHEMAS["subpanel_names"]
                ),
                "sub-panels keep their spellings",
            ),
        )
