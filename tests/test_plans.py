"""Test the physical plan properties that the jobs rely on to scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from casemill.operators.fill import BLOCK_BITS
from casemill.operators.joins import semi_join
from casemill.plans import export
from casemill.plans.long_table import LongTable
from casemill.plans.sheets import REGISTER_ORDER
from casemill.plans.transfer import Transfer
from casemill.queries.inputs import Inputs
from casemill.queries.long_table import classify_variants
from casemill.sinks.snapshots import Snapshot
from casemill.storage import materialize

BLOCKED_SHEET_ORDER = replace(
    REGISTER_ORDER, block_bits=BLOCK_BITS[:1], long_sheets=(1,)
)

FORBIDDEN_PLAN_NODES = [
    "Python",
    "Arrow",
    "SinglePartition",
    "CartesianProduct",
    "NestedLoop",
]


@pytest.fixture
def inputs(spark, tiny_folder, set_conf) -> Inputs:
    """Disable AQE and auto-broadcast to mimic large inputs, where only curated tables are broadcast."""
    set_conf(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return Inputs(spark, tiny_folder)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    keys = re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    return [sorted(set(re.findall(r"(\w+)#\d+", key))) for key in keys]


def test_long_table_avoids_python_udfs_and_shuffles_sheet_rows_once(inputs, plan_of):
    plan = plan_of(
        LongTable(order=BLOCKED_SHEET_ORDER).build(inputs.sheets, inputs.class_rules)
    )
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]
    assert len(re.findall(r"ReadSchema: .*bemerkung", plan)) == 1
    assert "EqualTo(sheet_id,1)" in plan
    assert ["_salt", "blutbuch_nummer"] in extract_shuffle_keys(plan)
    assert "windowspecdefinition(blutbuch_nummer" not in plan


def test_export_pushes_down_long_sheet_filter(inputs, plan_of, tmp_path, monkeypatch):
    def run_export(name: str, settings: LongTable) -> dict[str, int]:
        args = (
            inputs.class_rules,
            inputs.allow_list,
            Snapshot(str(tmp_path), name, "csv"),
        )
        return export.export_long_table(inputs.sheets, *args, settings).rows_per_stage

    def check_pushdown_and_materialize(df, label):
        assert "EqualTo(sheet_id,1)" in plan_of(df)
        return materialize(df, label)

    baseline_counts = run_export("uncut", LongTable())
    monkeypatch.setattr(export, "materialize", check_pushdown_and_materialize)
    assert run_export("cut", LongTable(order=BLOCKED_SHEET_ORDER)) == baseline_counts


def test_file_contents_are_filtered_by_manifest_before_shuffle(inputs, capsys):
    manifest_df = inputs.transfer.manifest(inputs.sheets, inputs.listing)
    inputs.transfer.share.sources(
        inputs.listing, materialize(manifest_df, "wanted")
    ).explain()
    nodes = capsys.readouterr().out.splitlines()
    scan_index = next(
        i
        for i, node in enumerate(nodes)
        if "FileScan" in node and "file_content" in node
    )
    nodes_above_scan = [
        node for node in nodes[:scan_index] if "Join" in node or "Exchange" in node
    ]
    assert (
        "BroadcastHashJoin" in nodes_above_scan[-1]
        and "LeftSemi" in nodes_above_scan[-1]
    )
    assert all(
        "hashpartitioning(path#" in node
        for node in nodes_above_scan
        if "Exchange" in node
    )


def test_cohort_avoids_python_udfs_and_shuffles_on_lookup_keys(inputs, plan_of):
    cohort = replace(inputs.cohort, order=BLOCKED_SHEET_ORDER)
    plan = plan_of(cohort.attach_lookups(cohort.recode(cohort.fill(inputs.sheets))))
    assert all(
        {"einsender", "gen", "sub_panel"}.isdisjoint(keys)
        for keys in extract_shuffle_keys(plan)
    )
    plan += plan_of(cohort.summary(inputs.sheets))
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


def test_manifest_prunes_file_content_and_unused_columns(inputs, plan_of):
    transfer = Transfer(replace(inputs.cohort, order=BLOCKED_SHEET_ORDER))
    plan = plan_of(transfer.manifest(inputs.sheets, inputs.listing))
    assert not [
        token
        for token in [*FORBIDDEN_PLAN_NODES, "file_content", "klinik", "cdna"]
        if token in plan
    ]


def test_aqe_splits_skewed_semi_join(spark, set_conf, plan_of):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 10 == 0, col("id").cast("string")).otherwise("hot")
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    matched_df = semi_join(df, df.select("key").distinct())
    assert matched_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(matched_df)


def test_clean_and_expand_codegen_stays_within_jit_method_size_limit(inputs, capsys):
    """The JVM interprets methods over 8000 bytes instead of JIT-compiling them, which is several times slower."""
    LongTable().expand(LongTable().clean(inputs.sheets)).explain("codegen")
    classify_variants(inputs.spark, inputs.folder).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000
