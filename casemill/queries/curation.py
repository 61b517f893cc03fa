"""Jobs that convert the register into structured tables or an external data release."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from casemill.errors import ConfigError
from casemill.plans.case_tables import CaseTables
from casemill.plans.long_table import LongTable
from casemill.plans.notation import store_catalog
from casemill.plans.release import StudyRelease
from casemill.queries.inputs import Inputs, Run
from casemill.register import REPORT_DATE

# Fixed secret that makes dry runs reproducible. It provides no security.
DRY_RUN_SECRET = "study-2026"

SECRET_ENV_VAR = "CASEMILL_RELEASE_SECRET"


def register_case_tables(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Migrate the sheets into persisted case and finding tables, and return all cases."""
    inputs = Inputs(spark, folder)
    tables = CaseTables(spark, run.place(spark, "case-tables"))
    return tables.migrate(inputs.sheets, inputs.class_rules)


def variant_notation_catalog(
    spark: SparkSession, folder: str, run: Run = Run()
) -> DataFrame:
    """Write the parsed exome variants to a catalog and export suspect entries for review."""
    inputs = Inputs(spark, folder)
    long_table = LongTable(placeholders=False, patient_fields=())
    variants_df = long_table.expanded_rows(inputs.sheets, inputs.class_rules)
    review_snapshot = run.snapshot(spark, "variants_to_review", "csv")
    return store_catalog(
        variants_df, run.place(spark, "variant-catalog"), review_snapshot
    )


def pseudonymous_study_release(
    spark: SparkSession,
    folder: str,
    run: Run = Run(),
    secret: str | None = None,
    min_patients: int = 5,
) -> DataFrame:
    """Publish pseudonymized findings for allow-listed patients, with rare variants masked.

    If ``secret`` is not given, it is read from ``CASEMILL_RELEASE_SECRET``, except in dry runs.
    """
    if not (
        secret := secret
        or (os.environ.get(SECRET_ENV_VAR) if run.folder else DRY_RUN_SECRET)
    ):
        raise ConfigError(
            f"Set {SECRET_ENV_VAR} to the secret of the study's pseudonyms"
        )
    inputs = Inputs(spark, folder)
    long_table = LongTable(patient_fields=(REPORT_DATE,))
    findings_df = long_table.expanded_rows(
        inputs.sheets, inputs.class_rules, inputs.allow_list
    )
    snapshot = run.snapshot(spark, "study_release", "csv")
    keys_path = run.place(spark, "pseudonym-keys")
    return StudyRelease(secret, min_patients).publish(findings_df, snapshot, keys_path)
