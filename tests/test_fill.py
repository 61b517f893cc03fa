"""Test forward fill against a sequential reference implementation across block configurations."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from casemill.operators import fill
from casemill.operators.fill import (
    SheetOrder,
    forward_fill,
    forward_fill_within_key,
    forward_fill_sections,
)
from tests.helpers import assert_same_rows, make_df

SCHEMA = "sheet bigint, pos bigint, heading string, key string, value string"

SHEET_ORDERS = {
    "whole sheets": SheetOrder("sheet", "pos", ()),
    "some sheets in blocks": SheetOrder("sheet", "pos", (3,), long_sheets=(0, 2, 4)),
    "blocks of blocks": SheetOrder("sheet", "pos", (3, 3)),
}
parametrize_orders = pytest.mark.parametrize(
    "order", SHEET_ORDERS.values(), ids=SHEET_ORDERS
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate interleaved sheets, from dense to mostly null, sorted by position with large gaps."""
    rng = random.Random(1)
    position = -3000
    generated_rows = []
    for _ in range(3000):
        position += rng.choices([1, 9, 2**50], [300, 30, 1])[0]
        sheet = (position // 24 + rng.randrange(2)) % 5

        def random_cell(*values):
            return rng.choice(values) if rng.random() < 0.6 / 3**sheet else None

        generated_rows.append(
            (
                sheet,
                position,
                random_cell("yes", "no"),
                random_cell("", "a", "b"),
                random_cell(str(position)),
            )
        )
    return generated_rows


@pytest.fixture(scope="module")
def table(spark, rows):
    return make_df(spark, SCHEMA, random.Random(2).sample(rows, len(rows)))


def reference_forward_fill(
    rows, column_index: int, scope=lambda row: row[0]
) -> list[tuple]:
    last_values, filled_rows = {}, []
    for row in rows:
        if row[column_index] is not None:
            last_values[scope(row)] = row[column_index]
        filled_rows.append(
            (*row[:column_index], last_values.get(scope(row)), *row[column_index + 1 :])
        )
    return filled_rows


@parametrize_orders
def test_forward_fill(table, rows, order):
    assert_same_rows(
        forward_fill(table, ["key", "value"], order),
        reference_forward_fill(reference_forward_fill(rows, 3), 4),
    )


@parametrize_orders
def test_forward_fill_within_key(table, rows, order):
    expected = reference_forward_fill(
        reference_forward_fill(rows, 3), 4, scope=lambda row: (row[0], row[3])
    )
    assert_same_rows(forward_fill_within_key(table, "key", ["value"], order), expected)


@parametrize_orders
def test_forward_fill_sections(table, rows, order):
    selected = [
        row
        for row in reference_forward_fill(reference_forward_fill(rows, 2), 3)
        if row[2] == "yes"
    ]
    result = forward_fill_sections(
        table, "heading", "yes", order, before=["key"], after=["value"]
    )
    assert_same_rows(result, reference_forward_fill(selected, 4))


def test_forward_fill_sections_keeps_other_rows_with_unfilled_values(table, rows):
    with_headings = reference_forward_fill(rows, 2)
    selected = reference_forward_fill(
        [row for row in with_headings if row[2] == "yes"], 4
    )
    order = SHEET_ORDERS["some sheets in blocks"]
    result = forward_fill_sections(
        table, "heading", "yes", order, after=["value"], keep_others=True
    )
    assert_same_rows(
        result, selected + [row for row in with_headings if row[2] != "yes"]
    )


def test_block_config_is_derived_from_sheet_sizes(spark, monkeypatch):
    monkeypatch.setattr(fill, "BLOCK_BITS", (2, 3))
    monkeypatch.setattr(fill, "MAX_LISTED_SHEETS", 1)

    def fit_block_config(positions):
        order = SheetOrder("sheet", "pos").fitted(
            make_df(spark, "sheet bigint, pos bigint", positions)
        )
        return order.block_bits, order.long_sheets

    assert fit_block_config([(1, 0), (1, 2**60), (2, 1)]) == ((), None)
    assert fit_block_config([(2, -1), *[(1, pos) for pos in range(20)]]) == ((2,), (1,))
    assert fit_block_config([(1, pos * 1000) for pos in range(20)]) == ((2, 3), (1,))
    assert fit_block_config([(pos % 2, pos) for pos in range(20)]) == ((2, 3), None)


def test_long_sheet_is_distributed_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    sheet_df = spark.range(40_000).select(
        lit(1).alias("sheet"),
        col("id").alias("pos"),
        when(col("id") == 0, "top").alias("v"),
    )
    filled_df = forward_fill(sheet_df, ["v"], SheetOrder("sheet", "pos", (8,))).where(
        "v = 'top'"
    )
    partition_sizes = [
        size for _, size in filled_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000
