"""Helpers for building test inputs and comparing results."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from troyline.sources.store import StoredTable
from troyline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def april(day: int) -> date:
    """Return the given day of April 2002 (April 1 is a Monday). Out-of-range days roll over into other months."""
    return date(2002, 3, 31) + timedelta(day)


def april_timestamp(day: int, minute: int = 0) -> datetime:
    """Return the timestamp ``minute`` minutes after 09:00 on ``april(day)``."""
    return datetime(2002, 3, 31, 9) + timedelta(day, minutes=minute)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema string."""
    fields = [column.split() for column in schema.split(", ")]
    records = [
        dict(zip([name for name, _ in fields], row, strict=True)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields]),
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each named input table as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = [tuple(row) for row in rows.select(*columns or "*").collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    actual, expected = [
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    ]
    for name in sorted(actual.column_names, key=lambda name: name not in exact_cols):
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=name
        )
        if name in exact_cols:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )
        else:
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-12,
                1e-9,
                False,
                name,
            )


@contextmanager
def stopped_during_write(table: str, label: str | None = None) -> Iterator[None]:
    """Inject a failure between writing and committing the files of ``table``, and expect the block to raise it."""
    original_write_with = StoredTable.write_with

    def patched_write_with(self, writer, write_label=None):
        def write_then_fail(output_dir):
            writer(output_dir)
            raise InterruptedError("stopped for the test")

        should_fail = self.path.endswith(f"/{table}") and label in (None, write_label)
        return original_write_with(
            self, write_then_fail if should_fail else writer, write_label
        )

    with patch.object(StoredTable, "write_with", patched_write_with), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
