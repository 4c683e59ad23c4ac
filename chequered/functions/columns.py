"""Helpers for naming, ordering and looking up columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, map_from_arrays, struct

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """A column name as SQL spells it."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """The column itself, or the top-level column of that name, even if the name holds dots."""
    return col(quote_identifier(column)) if isinstance(column, str) else column


def nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Plain ascending sort keys that put each column's nulls after its values."""
    return [
        key for column in map(as_column, columns) for key in (column.isNull(), column)
    ]


def composite_sort_key(*columns: ColumnOrName) -> Column:
    """One value that compares the way ``columns`` do in turn."""
    return struct(
        *(
            as_column(column).alias(f"part{index}")
            for index, column in enumerate(columns)
        )
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """An array literal. Sent as one piece of JSON, it costs a single call to the JVM however long it is."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_by_key(key: ColumnOrName, table: Mapping[int, float]) -> Column:
    """The number that a small table holds for a whole-number key, or null."""
    value_type = (
        "bigint"
        if all(isinstance(value, int) for value in table.values())
        else "double"
    )
    return map_from_arrays(
        array_literal(table, "bigint"), array_literal(table.values(), value_type)
    )[as_column(key)]
