"""Conform DataFrames with differing columns and types to a common schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructType

from chequered.functions.columns import quote_identifier
from chequered.functions.numbers import finite_or_null, parse_double
from chequered.schemas import KEY_COLUMNS


def has_columns(rows: DataFrame, *columns: str) -> bool:
    """Return whether the DataFrame contains all of ``columns``."""
    return set(columns) <= set(rows.columns)


def get_numeric_columns(rows: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def get_measure_columns(rows: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, excluding key columns."""
    return get_numeric_columns(rows, KEY_COLUMNS | set(exclude))


def as_number(rows: DataFrame, column: str) -> Column:
    """Cast a string, boolean or numeric column to double. Invalid and non-finite values become null."""
    return (
        parse_double(column)
        if isinstance(rows.schema[column].dataType, StringType)
        else finite_or_null(column)
    )


def coerce_numeric(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to finite doubles, skipping columns that do not exist."""
    return rows.withColumns(
        {
            column: as_number(rows, column)
            for column in columns
            if column in rows.columns
        }
    )


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return coerce_numeric(
        rows, [name for name, dtype in rows.dtypes if dtype == "double"]
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing ones with null, then append ``keep``."""
    existing_columns = set(rows.columns)
    source_exprs = {
        name: quote_identifier(name) if name in existing_columns else "NULL"
        for name in schema.names
    }
    cast_exprs = [
        f"{source_exprs[field.name]}::{field.dataType.simpleString()} AS {quote_identifier(field.name)}"
        for field in schema
    ]
    return rows.selectExpr(*cast_exprs, *map(quote_identifier, keep))


def union_tables(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Conform ``dfs`` to ``schema`` by column name and union them. Return an empty DataFrame if there are none."""
    conformed_dfs = [conform_to_schema(df, schema) for df in dfs]
    return (
        reduce(DataFrame.union, conformed_dfs)
        if conformed_dfs
        else conform_to_schema(spark.range(0), schema)
    )
