"""Segregation analysis: check whether an index patient's exome variants occur in tested relatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    regexp_replace,
    struct,
)

from casemill.operators.expand import explode_aligned
from casemill.operators.fill import forward_fill
from casemill.operators.groups import join_salted
from casemill.plans.patient_groups import is_patient_number
from casemill.plans.sheets import REGISTER_ORDER, clean_cells
from casemill.plans.variants import VARIANT_KEYS
from casemill.register import (
    EXOME,
    PATIENT_ID,
    ROW_ID,
    SEGREGATION,
    SHEET_ID,
    TEST_TYPE,
)
from casemill.storage import materialize

# Optional zygosity suffix of a DNA change. Ignored when matching, as a relative's zygosity may differ.
ZYGOSITY_PATTERN = r" (het|hom)\z"


def variant_segregation(sheets: DataFrame) -> DataFrame:
    """Count ``relatives_tested`` and ``carriers`` per exome variant of patients with tested relatives.

    A relative is anyone whose segregation row references the patient as its index. Links are
    directed and non-transitive, and duplicate rows do not affect the result.
    """
    test_rows_df = materialize(_select_test_rows(sheets), "test-rows")
    is_link = (col(TEST_TYPE) == SEGREGATION) & (col("index_nummer") != col(PATIENT_ID))
    links_df = test_rows_df.where(is_link).select(
        _test_key(EXOME, "index_nummer").alias("index"),
        _test_key(SEGREGATION, PATIENT_ID).alias("relative"),
    )
    links_df = materialize(links_df.distinct(), "links")
    findings_df = (
        explode_aligned(test_rows_df.dropna(subset=list(VARIANT_KEYS)), VARIANT_KEYS)
        .withColumn("cdna", regexp_replace("cdna", ZYGOSITY_PATTERN, ""))
        .select(_test_key(col(TEST_TYPE), PATIENT_ID).alias("test"), *VARIANT_KEYS)
    )
    findings_df = materialize(findings_df.distinct(), "findings")

    relative_counts_df = links_df.groupBy(col("index").alias("test")).agg(
        count("*").alias("relatives_tested")
    )
    carriers_by_variant = _find_shared_variants(links_df, findings_df).groupBy(
        col("index").alias("test"), *VARIANT_KEYS
    )
    return (
        join_salted(findings_df, relative_counts_df, "test", struct(*VARIANT_KEYS))
        .join(
            carriers_by_variant.agg(count("*").alias("carriers")),
            ["test", *VARIANT_KEYS],
            "left",
        )
        .select(
            col("test.patient").alias(PATIENT_ID),
            *VARIANT_KEYS,
            "relatives_tested",
            "carriers",
        )
        .fillna(0)
    )


def _test_key(test_type: Column | str, patient_column: str) -> Column:
    return struct(lit(test_type).alias("type"), col(patient_column).alias("patient"))


def _select_test_rows(sheets: DataFrame) -> DataFrame:
    columns = [PATIENT_ID, TEST_TYPE, "index_nummer", *VARIANT_KEYS]
    cleaned_df = clean_cells(sheets.select(SHEET_ID, ROW_ID, *columns), columns)
    filled_df = forward_fill(
        cleaned_df, [PATIENT_ID, TEST_TYPE], REGISTER_ORDER
    ).select(*columns)
    return filled_df.where(
        is_patient_number(PATIENT_ID) & col(TEST_TYPE).isin(EXOME, SEGREGATION)
    )


def _find_shared_variants(links_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Return one row per link and variant shared by the index patient and the relative.

    The side with fewer variants is expanded and semi-joined against the other. This avoids a row
    explosion when a control sample has both many variants and many links.
    """
    variant_counts_df = findings_df.groupBy("test").count()
    for side, other_side in (("index", "relative"), ("relative", "index")):
        links_df = join_salted(
            links_df, variant_counts_df.toDF(side, f"{side}_variants"), side, other_side
        )
    sides = [
        struct(col(f"{side}_variants").alias("variants"), col(side).alias("test"))
        for side in ("index", "relative")
    ]
    ordered_links_df = links_df.select(
        "index",
        least(*sides)["test"].alias("test"),
        greatest(*sides)["test"].alias("probed"),
    )
    candidates_df = join_salted(
        materialize(ordered_links_df, "ordered-links"), findings_df, "test", "probed"
    )
    lookup_df = findings_df.withColumnRenamed("test", "probed")
    return candidates_df.join(lookup_df, ["probed", *VARIANT_KEYS], "left_semi")
