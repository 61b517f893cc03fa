"""Test which genes are enriched for diagnostic variants among patients referred for a sub-panel.

A gene that is enriched in a sub-panel but not part of it is a candidate for inclusion. Every
(sub-panel, gene) pair is tested, so p-values are adjusted to control the false discovery rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    split,
    struct,
    zeroifnull,
)

from casemill.errors import ConfigError
from casemill.operators.recode import ClassRules
from casemill.operators.significance import enrichment_p_value, with_q_values
from casemill.plans.long_table import LongTable
from casemill.plans.variants import DIAGNOSTIC_CLASSES
from casemill.register import CLASSIFICATION, PATIENT_ID
from casemill.storage import materialize

# The sub-panel list is sent to every task, so lookups that exceed this limit are rejected.
MAX_PANELS = 100_000

_COUNT_COLUMNS = ("all_patients", "panel_patients", "gene_carriers", "panel_carriers")


def gene_panel_enrichment(
    sheets: DataFrame, rules: ClassRules, panel_lookup: DataFrame
) -> DataFrame:
    """Return the four patient counts, ``p_value`` and ``q_value`` for each sub-panel and gene.

    ``panel_lookup`` maps each raw ``sub_panel`` to its ``replacement``. Only exome patients with a
    single ID and a known sub-panel are included. A carrier has a diagnostic variant in the gene.
    """
    settings = LongTable(placeholders=False, patient_fields=())
    exome_df = materialize(
        settings.select_exome(settings.clean(sheets, ("sub_panel",))), "exome"
    )
    variants_df = settings.expand(
        settings.standardize(settings.keep_variants(exome_df), rules)
    )
    patient_genes_df = variants_df.where(
        col(CLASSIFICATION).isin(*DIAGNOSTIC_CLASSES)
    ).select(PATIENT_ID, "gen")

    patients_df = materialize(_panels_per_patient(exome_df, panel_lookup), "panels")
    carriers_df = materialize(
        patient_genes_df.dropna().distinct().join(patients_df, PATIENT_ID), "carriers"
    )
    exploded_panel = explode("panels").alias("sub_panel")
    panel_sizes_df = patients_df.select(exploded_panel).groupBy("sub_panel").count()
    panel_sizes_df = materialize(
        panel_sizes_df.withColumnRenamed("count", "panel_patients"), "panel-sizes"
    )
    if panel_sizes_df.count() > MAX_PANELS:
        raise ConfigError(f"The lookup names more than {MAX_PANELS} sub-panels")

    pair_keys = ["sub_panel", "gen"]
    pair_counts_df = (
        carriers_df.select("gen", exploded_panel)
        .groupBy(*pair_keys)
        .agg(count("*").alias("both"))
    )
    p_values_df = (
        carriers_df.groupBy("gen")
        .agg(count("*").alias("gene_carriers"))
        .withColumn(
            "panels",
            panel_sizes_df.agg(collect_list(struct(*panel_sizes_df.columns))).scalar(),
        )
        .select("gen", "gene_carriers", inline("panels"))
        .join(pair_counts_df, pair_keys, "left")
        .withColumn("panel_carriers", zeroifnull("both"))
        .withColumn("all_patients", lit(patients_df.count()).cast("long"))
        .select(
            *pair_keys,
            *_COUNT_COLUMNS,
            enrichment_p_value(*_COUNT_COLUMNS).alias("p_value"),
        )
    )
    return with_q_values(materialize(p_values_df, "tests"))


def _panels_per_patient(exome_df: DataFrame, panel_lookup: DataFrame) -> DataFrame:
    panels_df = panel_lookup.select(
        "sub_panel", explode(split("replacement", "; ")).alias("panel")
    )
    return (
        exome_df.where((col(PATIENT_ID) != "") & ~col(PATIENT_ID).contains(";"))
        .join(panels_df.where(col("panel") != ""), "sub_panel")
        .groupBy(PATIENT_ID)
        .agg(collect_set("panel").alias("panels"))
    )
