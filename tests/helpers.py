"""Helpers for building small test tables and comparing results regardless of row order."""

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from casemill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

DEFAULT_TIMESTAMP = datetime(2023, 6, 1)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts; missing trailing fields and keys become null."""
    arrow_schema = pa.schema(
        [(n, ARROW_TYPES[t]) for n, t in map(str.split, schema.split(","))]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def case_rows(
    columns: str, rows, sheet_id: int = 1, first_row_id: int = 1
) -> list[dict]:
    """Build records for one sheet with the given columns and sequential row IDs."""
    return [
        {"row_id": row_id, "sheet_id": sheet_id, "received_at": DEFAULT_TIMESTAMP}
        | dict(zip(columns.split(), row))
        for row_id, row in enumerate(rows, first_row_id)
    ]


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def write_tables(folder: Path, base: str | None = None, **rows) -> str:
    """Write all tables as Parquet, appending ``rows`` by table name to any data from ``base``."""
    folder.mkdir(exist_ok=True)
    for table, schema in SCHEMAS.items():
        records = (read_records(base, table) if base else []) + list(
            rows.get(table, [])
        )
        pq.write_table(make_arrow_table(schema, records), folder / f"{table}.parquet")
    return str(folder)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(result: DataFrame | list, expected) -> None:
    def to_multiset(rows) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
        )

    actual = to_multiset(
        collect_tuples(result) if isinstance(result, DataFrame) else result
    )
    unexpected = actual - to_multiset(expected)
    missing = to_multiset(expected) - actual
    assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    columns, expected = run_sql(sql, folder)
    assert result.columns == columns
    assert_same_rows(result, expected)


def read_file_tree(folder: Path | str) -> dict[str, bytes]:
    """Recursively read all files under ``folder`` into a dict keyed by relative path."""
    file_paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}


def read_csv_rows(folder: Path | str) -> list[list[str]]:
    """Return the rows of all CSV files in ``folder``, excluding headers."""
    return [row for part in read_csv_parts(folder) for row in part[1:]]


def read_csv_parts(folder: Path | str) -> list[list[list[str]]]:
    """Return the rows of each CSV file in ``folder`` in filename order, without using Spark."""
    parts = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    return parts
