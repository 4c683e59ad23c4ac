"""Numeric parsing for dirty columns. Malformed and non-finite values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
)

from chequered.functions.columns import ColumnOrName, as_column

# Match ASCII decimals only. Spark's own cast also accepts "NaN", "inf", "1d" and hexadecimal floats.
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(as_column(number).cast("double")) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(number).cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a double: ``' 3 '`` and ``'3.0'`` return 3, while ``'NC'``, ``'NaN'`` and ``'1d'`` return null."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_long(text: ColumnOrName) -> Column:
    """Parse an exact 64-bit integer: ``'7.0'`` and ``'7e2'`` are accepted, while ``'12.5'`` returns null.

    The integer check inspects the digits because a double lacks the precision to distinguish large adjacent keys.
    """
    text = as_column(text)
    digits = regexp_replace(text, r"[eE].*|[^0-9]", "")
    significant_length = length(regexp_extract(digits, r"\A[0-9]*[1-9]", 0))
    scale = length(regexp_extract(text, r"\.([0-9]*)", 1)) - (
        length(digits) - significant_length
    )
    exponent = coalesce(
        regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1).try_cast("double"), lit(0.0)
    )
    decimal_as_long = when(significant_length == 0, lit(0).cast("long")).when(
        scale <= exponent, text.try_cast("decimal(38,0)").try_cast("long")
    )
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long")).when(
        parse_double(text).isNotNull(), decimal_as_long
    )


def clip(number: Column, low: float, high: float) -> Column:
    """Clip a number to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def mean_ignoring_nulls(*numbers: Column) -> Column:
    """Return the row-wise mean of the non-null ``numbers``, or null if all are null."""
    total = sum(coalesce(number, lit(0.0)) for number in numbers)
    return try_divide(total, sum(number.isNotNull().cast("int") for number in numbers))
