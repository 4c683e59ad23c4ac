"""Removal of boilerplate lines repeated across a site's pages, using only DataFrame functions.

Boilerplate is detected per host: a menu on a fifth of a small site's pages is removed, while a globally common phrase
that is rare on each site is kept. Only 64-bit line hashes are counted, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chequered.functions.columns import ColumnOrName, as_column
from chequered.llm.columns import WHITESPACE, unique_column_name, join_lookup
from chequered.operators.skew import lookup_join

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 5


def _lines(text: str) -> Column:
    return split(as_column(text), "\n")


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITESPACE)))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains ``value``. Binary search keeps this cheap for long pages on large sites."""
    exponents = sequence(log2(array_size(sorted_array)).cast("int"), lit(0), lit(-1))

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    return get(sorted_array, aggregate(exponents, lit(0), advance)).eqNullSafe(value)


def find_boilerplate_lines(
    docs: DataFrame,
    host: ColumnOrName = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    text: str = "text",
) -> DataFrame:
    """Find lines that appear on more than ``ratio`` of a host's pages.

    Returns ``host``, ``line_key``, ``pages`` and ``host_pages``. A line must also appear on at least ``min_pages``
    pages, since any line would exceed the ratio on a very small site.
    """
    if ratio <= 0:
        raise ValueError("ratio must be above 0")
    pages = docs.select(
        as_column(host).alias("host"), as_column(text).alias("text")
    ).where(col("host").isNotNull())
    distinct_hashes = array_except(
        transform(_lines("text"), _line_hash), array(_line_hash(lit("")))
    )
    lines = pages.select("host", explode(distinct_hashes).alias("line_key"))
    repeated_lines = (
        lines.groupBy("host", "line_key")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    host_totals = (
        pages.groupBy("host")
        .agg(count("*").alias("host_pages"))
        .where(col("host_pages") >= min_pages)
    )
    return lookup_join(repeated_lines, host_totals, ["host"], "inner").where(
        col("pages") / col("host_pages") > ratio
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    host: ColumnOrName = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    text: str = "text",
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text``, and add ``n_lines`` and ``n_dropped_lines``.

    Boilerplate is detected by :func:`find_boilerplate_lines`. Lines are trimmed for comparison; blank lines and
    those exactly at ``ratio`` are kept. Every row counts as a page regardless of its id, even if it is a duplicate
    or has no text. Null text stays null with zero lines, a page containing only boilerplate becomes empty, and a
    page with a null host is unchanged. Texts may have any length, empty input gives an empty result, and the added
    columns overwrite any of the same name.

    A host has fewer boilerplate lines than its mean lines per page divided by ``ratio``, regardless of page count.
    They therefore fit in one array, so pages are rewritten within their rows instead of being exploded and regrouped.
    """
    boilerplate = find_boilerplate_lines(docs, host, ratio, min_pages, text)
    hashes_by_host = boilerplate.groupBy("host").agg(
        sort_array(collect_list("line_key"))
    )
    pages, boilerplate_col = join_lookup(docs, as_column(host), hashes_by_host)
    lines_col = unique_column_name(pages, "lines")
    clean_lines_col = unique_column_name(pages, "kept_lines")
    line_hashes = transform(lines_col, _line_hash)
    masked_lines = zip_with(
        lines_col,
        line_hashes,
        lambda line, line_hash: when(
            ~_sorted_array_contains(col(boilerplate_col), line_hash), line
        ),
    )
    cleaned = pages.withColumn(lines_col, _lines(text)).withColumn(
        clean_lines_col, array_compact(masked_lines)
    )
    output_columns = {
        text: array_join(clean_lines_col, "\n"),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
        "n_dropped_lines": coalesce(
            array_size(lines_col) - array_size(clean_lines_col), lit(0)
        ).cast("long"),
    }
    return cleaned.withColumns(output_columns).drop(
        boilerplate_col, lines_col, clean_lines_col
    )
