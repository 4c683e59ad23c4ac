"""Helpers for comparing Spark results with DuckDB results and with each other, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chequered.operators.skew import (
    BROADCAST_ROWS_CONF,
    HOT_KEY_ROWS_CONF,
    get_shuffle_partitions,
)

TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(statement))


def _normalize_types(table: pa.Table | DataFrame) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us", "UTC")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that floating-point error cannot reorder them."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )

    def sort_key(row: tuple) -> list[str]:
        return [
            (
                f"{row[index] + 0:.6g}"
                if isinstance(row[index], float)
                else repr(row[index])
            )
            for index in column_order
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- differs from --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, optionally sorted by the ``order_by`` columns."""
    return [
        row[column] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def force_large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths by lowering the hot-key threshold and disabling broadcast joins."""
    conf_overrides = {
        HOT_KEY_ROWS_CONF: 3,
        BROADCAST_ROWS_CONF: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
    }
    original_partitions = get_shuffle_partitions(spark)
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
