"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_column_type(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    return column.cast(pa.string()) if pa.types.is_large_string(column.type) else column


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    """Convert to a list, casting temporal values to integers as Python's max year is 9999."""
    if pa.types.is_temporal(column.type):
        column = column.cast(
            pa.int32() if pa.types.is_date32(column.type) else pa.int64()
        )
    return column.to_pylist()


def _rows(table: pa.Table) -> list[tuple[tuple, tuple]]:
    """Return rows as (non-float values, float values) pairs in a deterministic order."""
    exact_columns = [
        _to_comparable_values(c)
        for c in table.columns
        if not pa.types.is_floating(c.type)
    ]
    float_columns = [
        c.to_pylist() for c in table.columns if pa.types.is_floating(c.type)
    ]
    rows = zip(
        zip(*exact_columns), zip(*float_columns) if float_columns else [()] * len(table)
    )
    return sorted(rows, key=repr)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalize_column_type(c).type for c in actual.columns] == [
        _normalize_column_type(c).type for c in expected.columns
    ]
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    actual_keys = Counter(key for key, _ in actual_rows)
    expected_keys = Counter(key for key, _ in expected_rows)
    unexpected = list(actual_keys - expected_keys)[:3]
    missing = list(expected_keys - actual_keys)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"
    for (key, values), (_, expected_values) in zip(actual_rows, expected_rows):
        assert values == expected_values or values == pytest.approx(
            expected_values, rel=1e-9
        ), key


def frame(spark: SparkSession, rows: Iterable[tuple | dict], schema: str) -> DataFrame:
    """Create a DataFrame from a single Arrow table so that reading it starts no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return [tuple(row.values()) for row in table.to_pylist()]


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "STRING"
) -> dict:
    """Evaluate the expression on a ``value`` column and map each input to its result."""
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(tuples(df.select("value", expression.alias("result"))))
