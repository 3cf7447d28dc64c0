"""Shared test helpers for querying archives with DuckDB, comparing results and creating small DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchmart.definitions import with_shared_views

ARCHIVE_TABLES = "match_results player_stats standings stadiums feed_lines dashboard_slices team_aliases".split()
ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}
SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def open_duckdb(archive: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for table in ARCHIVE_TABLES:
        path = Path(archive) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def query_duckdb(archive: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared views, and return its rows."""
    return open_duckdb(archive).sql(with_shared_views(sql)).fetchall()


def create_arrow_table(columns: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from rows and a mapping of column names to Spark type names."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, schema: Mapping[str, str] | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid starting a Python worker."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(create_arrow_table(schema, rows))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Doubles only break ties, as their last digits may differ."""

    def sort_key(row: tuple) -> list:
        exact_values = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            [
                (is_not_null, type(value).__name__, value)
                for is_not_null, value in exact_values
            ],
            repr(row),
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows in a deterministic order, optionally selecting the given column expressions."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that rows match in any order, including duplicates. Doubles match to nine digits and NaN equals NaN."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    expected = connection.sql(sql)
    types = [
        SPARK_TYPE_NAMES.get(str(data_type).lower(), str(data_type).lower())
        for data_type in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"got {df.dtypes}, expected {expected.types}"
    assert_same_rows(df.collect(), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
