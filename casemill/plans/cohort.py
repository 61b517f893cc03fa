"""Build the cohort of completed exome cases from in-house senders.

Cell values are used without cleaning. Columns are forward-filled and recoded, the curated lookups
add sites and sub-panel names, and the qualifying rows are aggregated by sex and patient.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casemill.functions.labels import (
    PENDING,
    derive_outcome,
    label_multiplicity,
    recode_flag,
)
from casemill.functions.text import count_items, nullify_tokens
from casemill.operators.columns import require_columns
from casemill.operators.fill import SheetOrder, forward_fill, forward_fill_within_key
from casemill.operators.joins import lookup_join, lookup_replace
from casemill.operators.ranking import number_rows
from casemill.operators.recode import classify, recode
from casemill.operators.summarize import summarize_cases
from casemill.plans.rules import CLASS_EVIDENCE_COLUMNS, Lookups, Rules
from casemill.plans.sheets import REGISTER_ORDER
from casemill.register import (
    CLASSIFICATION,
    COHORT_COLUMNS,
    EXOME,
    PATIENT_ID,
    TEST_TYPE,
)
from casemill.sinks.snapshots import Snapshot, write_snapshot
from casemill.storage import materialize

CASE_KEYS = ("geschlecht", PATIENT_ID)

SUMMARY_COLUMNS = (
    "einsender",
    "eingang",
    "sub_panel",
    "standort",
    "datatransfer",
    "befunder",
    "gen",
    "outcome",
    CLASSIFICATION,
)

# Aggregated to their lexicographic maximum; the other summary columns list every distinct value.
MAX_AGG_COLUMNS = ("eingang", "outcome")

# The columns that determine a patient's cohort membership and intake date.
SELECTION_COLUMNS = (*CASE_KEYS, TEST_TYPE, "einsender", "bemerkung", "gen", "eingang")

# Patients with an intake on or after this date count as recent. Compared as a string.
INTAKE_CUTOFF = "2022-01-01"


@dataclass(frozen=True)
class Cohort:
    """The cohort definition, with a method for each pipeline step.

    Attributes:
        rules: synonyms for sender, reporter, gene and class, and the class fallbacks.
        lookups: the curated sites and sub-panel names.
        test_type: the test type to keep.
        in_house_word: the substring that identifies an in-house sender.
        excluded_site_word: the substring that identifies an external site.
        fill_within_case: forward-fill nulls only within the same patient. Otherwise a null takes
            the preceding value even if it belongs to the previous patient.
        order: the columns that define the row order.
    """

    rules: Rules
    lookups: Lookups = Lookups()
    test_type: str = EXOME
    in_house_word: str = "Auréval"
    excluded_site_word: str = "Other"
    fill_within_case: bool = False
    order: SheetOrder = REGISTER_ORDER

    def summary(self, sheets_df: DataFrame) -> DataFrame:
        """Return one row per sex and patient, with the number of sub-panels requested.

        Sub-panels are counted separately only if they share a cell, delimited by ``"; "``.
        """
        return (
            self.cases(sheets_df)
            .withColumn("panels_requested_count", count_items("sub_panel", "; "))
            .withColumn(
                "panels_requested", label_multiplicity(col("panels_requested_count"))
            )
        )

    def export_sorted(self, sheets_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Write the summary sorted and numbered by sex and patient; CSV output keeps that order."""
        ranked_df = number_rows(
            materialize(self.summary(sheets_df), "summary"), CASE_KEYS, "row_rank"
        )
        write_snapshot(ranked_df, snapshot)
        return ranked_df

    def cases(
        self, sheets_df: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS
    ) -> DataFrame:
        """Return one row per sex and patient with the given summary columns."""
        cohort_df = self.select(self.attach_lookups(self.recode(self.fill(sheets_df))))
        return summarize_cases(
            cohort_df,
            CASE_KEYS,
            self.order.position,
            joined=[column for column in columns if column not in MAX_AGG_COLUMNS],
            greatest=[column for column in columns if column in MAX_AGG_COLUMNS],
            tie_breakers={"standort": "site_entry_id", "sub_panel": "panel_entry_id"},
        ).select(*CASE_KEYS, *columns)

    def patients(self, sheets_df: DataFrame, cutoff: str | None = None) -> DataFrame:
        """Return each patient's ``latest_eingang``, keeping only those on or after any cutoff."""
        return self.patients_of_filled(self.fill(sheets_df, SELECTION_COLUMNS), cutoff)

    def patients_of_filled(
        self, filled_df: DataFrame, cutoff: str | None = None
    ) -> DataFrame:
        """Like ``patients``, for rows whose ``SELECTION_COLUMNS`` are already forward-filled."""
        if cutoff is not None:
            filled_df = filled_df.where(col("eingang") >= cutoff)
        latest_intake = F.max("eingang").alias("latest_eingang")
        return self.qualifying_rows(filled_df).groupBy(PATIENT_ID).agg(latest_intake)

    def qualifying_rows(self, filled_df: DataFrame) -> DataFrame:
        """Filter forward-filled rows to the cohort, recoding only what the filter needs."""
        return self.select(self._attach_sites(self._with_sender_and_outcome(filled_df)))

    def fill(
        self, sheets_df: DataFrame, columns: Sequence[str] = COHORT_COLUMNS
    ) -> DataFrame:
        """Return the ordering columns and the forward-filled ``columns``."""
        return fill_cohort_columns(
            sheets_df, columns, self.order, self.fill_within_case
        )

    def recode(self, filled_df: DataFrame) -> DataFrame:
        """Standardise sender, reporter, data transfer flag, class and gene, and add ``outcome``.

        Outcome and class are derived from the raw gene value, so the gene is recoded last.
        """
        df = self._with_sender_and_outcome(filled_df)
        df = classify(
            df,
            CLASSIFICATION,
            self.rules.classes("class_cohort"),
            CLASS_EVIDENCE_COLUMNS,
        )
        df = recode(df, "befunder", self.rules.synonyms("reporter"))
        df = recode(df, "gen", self.rules.synonyms("gene"))
        return df.withColumns(
            {
                "gen": nullify_tokens(col("gen"), [""]),
                "datatransfer": recode_flag(col("datatransfer")),
            }
        )

    def attach_lookups(self, recoded_df: DataFrame) -> DataFrame:
        """Add the sender's site and replace the sub-panel with its curated name.

        Duplicate lookup keys fan out the row; ``site_entry_id`` and ``panel_entry_id``
        distinguish the copies.
        """
        df = self._attach_sites(recoded_df)
        panel_names_df = self.lookups.subpanel_names
        if panel_names_df is None:
            return df.withColumn("panel_entry_id", lit(None).cast("long"))
        panel_names_df = panel_names_df.withColumnRenamed("entry_id", "panel_entry_id")
        return lookup_replace(df, panel_names_df, "sub_panel", "replacement")

    def select(self, df: DataFrame) -> DataFrame:
        """Keep completed in-house rows of the configured test type with a sex and a patient ID."""
        is_external_site = col("standort").contains(self.excluded_site_word)
        return df.dropna(subset=list(CASE_KEYS)).where(
            (col(TEST_TYPE) == self.test_type)
            & col("einsender").contains(self.in_house_word)
            & ~is_external_site.eqNullSafe(True)
            & (col("outcome") != PENDING)
        )

    def _with_sender_and_outcome(self, filled_df: DataFrame) -> DataFrame:
        df = filled_df.withColumn(
            "outcome", derive_outcome(col("bemerkung"), col("gen"))
        )
        return recode(df, "einsender", self.rules.synonyms("sender"))

    def _attach_sites(self, df: DataFrame) -> DataFrame:
        sites_df = self.lookups.sender_sites
        if sites_df is None:
            null_value = lit(None)
            return df.withColumns(
                {
                    "site_entry_id": null_value.cast("long"),
                    "standort": null_value.cast("string"),
                }
            )
        return lookup_join(
            df, sites_df.withColumnRenamed("entry_id", "site_entry_id"), "einsender"
        )


def fill_cohort_columns(
    sheets_df: DataFrame,
    columns: Sequence[str] = COHORT_COLUMNS,
    order: SheetOrder = REGISTER_ORDER,
    within_case: bool = False,
) -> DataFrame:
    """Validate that the sheets have all cohort columns, then forward-fill ``columns``."""
    require_columns(
        sheets_df, [order.position, order.sheet, *COHORT_COLUMNS], "the case sheets"
    )
    df = sheets_df.select(order.position, order.sheet, *columns)
    if within_case:
        return forward_fill_within_key(
            df, PATIENT_ID, [c for c in columns if c != PATIENT_ID], order
        )
    return forward_fill(df, columns, order)
