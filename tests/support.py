"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.odd_data import SCHEMAS, arrow_table
from tests.plain_records import identity


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing columns are null."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(statement).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as tuples, replacing struct values with their canonical JSON keys."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return [
        tuple(identity(v) if isinstance(v, dict) else v for v in row) for row in rows
    ]


def data_files(folder: str) -> dict[Path, int]:
    """Map each Parquet file under a local directory to its modification time."""
    files = Path(folder.removeprefix("file:")).rglob("*.parquet")
    return {file: file.stat().st_mtime_ns for file in files}


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, allowing floating-point error caused by summation order."""
    actual = sorted(collect_tuples(actual), key=_sort_key)
    expected = sorted(collect_tuples(expected), key=_sort_key)
    if len(actual) != len(expected) or not all(map(_close, actual, expected)):
        assert actual == expected


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _sort_key(row: tuple) -> list:
    return [
        (v is not None, float(f"{v:.8g}") if isinstance(v, float) else v) for v in row
    ]


def _close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        a == b
        or isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-9)
        for a, b in zip(left, right)
    )
