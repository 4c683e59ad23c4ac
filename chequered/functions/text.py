"""Text expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from chequered.functions.columns import ColumnOrName, as_column


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace is preserved."""
    return when(as_column(text) != "", as_column(text))


def equals_ignoring_case(text: ColumnOrName, value: str) -> Column:
    """Check whether the untrimmed text equals ``value``, ignoring ASCII case only. Null returns false."""
    return coalesce(as_column(text).rlike(rf"(?i)\A{re.escape(value)}\z"), lit(False))


def contains_ignoring_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring ASCII case only. Null returns false."""
    return coalesce(as_column(text).rlike(f"(?i){re.escape(substring)}"), lit(False))
