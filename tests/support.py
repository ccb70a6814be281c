"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cointide.sources.tables import SCHEMAS, literal_table

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Stop(Exception):
    """Raised to simulate the process being killed."""


def inject_failure(target: type, method: str) -> AbstractContextManager:
    return mock.patch.object(target, method, side_effect=Stop)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def price_row(
    symbol: str,
    date_text: str | None,
    close_text: str | None,
    loaded_at: str = "2031-01-01",
) -> tuple:
    """Build a raw price row whose open, high and low equal its close."""
    return (
        symbol,
        date_text,
        *[close_text] * 4,
        "1",
        "USD",
        datetime.fromisoformat(loaded_at),
    )


def interest_row(
    term: str, period: str | None, value: str | None, exported_at: str = "2031-01-01"
) -> tuple:
    return (term, period, value, datetime.fromisoformat(exported_at))


def raw_prices(spark: SparkSession, *rows: tuple) -> DataFrame:
    return literal_table(
        spark, [price_row(*row) for row in rows], SCHEMAS["price_rows"]
    )


def raw_interest(spark: SparkSession, *rows: tuple) -> DataFrame:
    return literal_table(
        spark, [interest_row(*row) for row in rows], SCHEMAS["search_interest"]
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_tree(root: Path, files: Mapping[str, str]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(sql, data_dir)
    types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} instead of {types}"
    assert_rows(result, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            ("float" if isinstance(value, float) else str(value)) for value in row
        ]
        floats = [value + 0.0 for value in row if isinstance(value, float)]
        return exact_values, [f"{value:.5e}" for value in floats], floats

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
