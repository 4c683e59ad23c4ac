"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    pmod,
    regexp_count,
    regexp_extract,
    trim,
    xxhash64,
)

from chequered.functions.columns import ColumnOrName, as_column
from chequered.operators.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"
URL_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
SAMPLING_BUCKETS = 1 << 48


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host from a URL, returning null if it has none."""
    return nullif(
        lower(regexp_extract(trim(as_column(url)), URL_HOST_PATTERN, 1)), lit("")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join a (key, value) ``lookup_df`` on ``join_key`` and return the result and the value column's name.

    The value is null for null or unmatched keys. The columns of ``df`` keep their names and order.
    """
    key_col = unique_column_name(df, "lookup_key")
    value_col = unique_column_name(df, "lookup_value")
    joined_df = lookup_join(
        df.withColumn(key_col, join_key), lookup_df.toDF(key_col, value_col), [key_col]
    )
    return joined_df.drop(key_col), value_col


def sample_texts(docs: DataFrame, text_col: str, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` distinct texts for model fitting. Hashing makes this independent of partitioning."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    texts = docs.select(text_or_empty(text_col).alias("text"))
    return texts.where(
        pmod(xxhash64("text"), lit(SAMPLING_BUCKETS)) < fraction * SAMPLING_BUCKETS
    ).distinct()
