"""Expressions for lap times, qualifying segments and dates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    date_from_unix_date,
    floor,
    from_json,
    instr,
    substr,
    substring_index,
    unix_seconds,
    when,
)

from chequered.functions.columns import ColumnOrName, as_column
from chequered.functions.numbers import INTEGER_PATTERN, finite_or_null, parse_double

# Patterns for a JSON number and a JSON array of numbers and nulls. Possessive quantifiers prevent
# a stack overflow when matching long arrays.
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_SEGMENT_PATTERN = rf"(?:null|{JSON_NUMBER_PATTERN}){_WHITESPACE_PATTERN}"
JSON_NUMBER_LIST_PATTERN = rf"\[{_WHITESPACE_PATTERN}(?:{_SEGMENT_PATTERN}(?:,{_WHITESPACE_PATTERN}{_SEGMENT_PATTERN})*+)?\]"


def parse_lap_seconds(text: ColumnOrName) -> Column:
    """Parse ``M:SS.mmm`` or a plain number as seconds. Other formats, including ``H:MM:SS``, return null."""
    text = as_column(text)
    colon_pos = instr(text, ":")
    minutes = substring_index(text, ":", 1)
    seconds = parse_double(substr(text, colon_pos + 1))
    return when(colon_pos == 0, seconds).when(
        minutes.rlike(INTEGER_PATTERN),
        finite_or_null(minutes.try_cast("double") * 60 + seconds),
    )


def latest_segment_time(*segments: ColumnOrName) -> Column:
    """Return the last non-null segment time, even if an earlier segment was faster."""
    return coalesce(*map(as_column, reversed(segments)))


def is_segment_list(text: ColumnOrName) -> Column:
    """Check whether the text is a well-formed, possibly empty JSON array of numbers and nulls."""
    return as_column(text).rlike(
        rf"\A{_WHITESPACE_PATTERN}{JSON_NUMBER_LIST_PATTERN}{_WHITESPACE_PATTERN}\z"
    )


def best_segment_time(duration: ColumnOrName) -> Column:
    """Return the fastest time in a JSON array of segment times. A scalar time is parsed directly."""
    segments = array_remove(from_json(as_column(duration), "array<double>"), -math.inf)
    fastest = array_min(array_remove(segments, math.inf))
    return when(is_segment_list(duration), fastest).otherwise(parse_double(duration))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(as_column(timestamp)) / 86_400).cast("int")
    )
