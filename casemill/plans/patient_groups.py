"""Group patient IDs into connected components by family links or shared samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from casemill.operators.components import connected_components, aggregate_components
from casemill.operators.groups import with_group_aggregates
from casemill.plans.sheets import strip_cells
from casemill.register import PATIENT_ID
from casemill.storage import materialize


def is_patient_number(column: str) -> Column:
    """Check whether the value contains a digit, which excludes labels such as ``Index``."""
    return col(column).rlike("[0-9]")


def build_family_groups(sheets: DataFrame) -> DataFrame:
    """Return each patient linked to a relative, with the family's minimum patient ID and size."""
    edge_columns = [PATIENT_ID, "index_nummer"]
    edges_df = sheets.select(*edge_columns).where(
        is_patient_number(edge_columns[0]) & is_patient_number(edge_columns[1])
    )
    families_df = aggregate_components(
        connected_components(strip_cells(edges_df, edge_columns)),
        {"family_id": F.min("node"), "family_size": count("*")},
    )
    return families_df.withColumnRenamed("node", PATIENT_ID)


def build_identity_groups(sheets: DataFrame) -> DataFrame:
    """Group patient IDs that share accession numbers, which suggests typos or sample mix-ups.

    Patients with the same accession number are linked to their minimum ID rather than pairwise,
    so a high-frequency accession number adds only one edge per patient.
    """
    id_columns = [PATIENT_ID, "af_nummer"]
    accessions_df = (
        strip_cells(sheets.select(*id_columns).dropna(), id_columns)
        .where(is_patient_number(PATIENT_ID) & col("af_nummer").rlike(r"^[0-9]+\z"))
        .distinct()
    )
    accessions_df = materialize(
        with_group_aggregates(
            accessions_df,
            ["af_nummer"],
            {"first_holder": F.min(PATIENT_ID)},
            PATIENT_ID,
        ),
        "holders",
    )
    # Count each accession number only for its minimum patient ID, so it counts once per group.
    counts_df = (
        accessions_df.where(col(PATIENT_ID) == col("first_holder"))
        .groupBy(PATIENT_ID)
        .count()
    )
    components_df = connected_components(
        accessions_df.select(PATIENT_ID, "first_holder")
    )
    groups_df = aggregate_components(
        components_df.join(
            counts_df.withColumnRenamed(PATIENT_ID, "node"), "node", "left"
        ),
        {
            "group_id": F.min("node"),
            "group_size": count("*"),
            "accessions": F.sum("count"),
        },
    )
    return groups_df.drop("count").withColumnRenamed("node", PATIENT_ID)
