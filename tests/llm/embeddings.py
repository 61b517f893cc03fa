"""Helpers for building small test DataFrames of synthetic vectors."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names the vector operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "is_anchor shard block windows rank score anchor_id code error cell coded _salt".split()

INVALID_EMBEDDINGS = [
    None,
    [0.5, None],
    [float("nan"), 0.5],
    [0.5, float("inf")],
    [float("-inf")],
]


def make_vector_df(spark, rows, label_type=pa.int32()) -> DataFrame:
    """Build a DataFrame from (vec_id, label, integer vector) tuples, plus conflicting columns."""
    return _make_df(spark, rows, {"label": label_type, "vector": pa.list_(pa.int64())})


def make_embedding_df(spark, rows) -> DataFrame:
    """Like ``make_vector_df``, but with a float ``embedding`` and a dummy string ``vector``."""
    df = _make_df(
        spark, rows, {"label": pa.int32(), "embedding": pa.list_(pa.float32())}
    )
    return df.withColumn("vector", lit("vector"))


def _make_df(spark, rows, fields) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), **fields})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
