"""Helpers for writing test tables, running reference SQL and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.schemas import TABLES


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet part file to each named table in ``data_dir``. Missing columns are written as null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])), part_file
        )
    return str(data_dir)


def table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def _normalize_value(value):
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, list | tuple):
        return value
    return tuple(_normalize_value(item) for item in value)


def _normalize_and_sort(rows: Iterable) -> list[tuple]:
    def floats_last_key(row: tuple):
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(map(_normalize_value, rows), key=floats_last_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        _normalize_and_sort(r.collect() if isinstance(r, DataFrame) else r)
        for r in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=1e-9)
            )
            assert a == b or is_close, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the reference query's result."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected.to_pylist())


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
