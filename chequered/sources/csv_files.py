"""CSV I/O with headers. Preserves whitespace, commas, quotes and line breaks, and reads empty fields as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, every, lit, nullif, trim
from pyspark.sql.types import StructType

from chequered.functions.columns import as_column
from chequered.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_double

NON_FINITE_PATTERN = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A file with quoted line breaks cannot be split, so large tables are written as many files.
MAX_RECORDS_PER_FILE = 250_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Read a CSV file, directory or glob, as strings unless ``schema`` is given. All headers must match.

    Set ``splittable`` if no field contains a line break, so that multiple tasks can read a large file in parallel.
    """
    return spark.read.options(
        **CSV_OPTIONS, multiLine=not splittable, enforceSchema=False
    ).csv(path, schema)


def infer_numeric_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string ``columns`` whose non-empty values are all numeric: to long if all are integers, otherwise double.

    Checks every value in a single scan. NaN and infinities count as numeric and are converted to null.
    """
    if not columns:
        return df

    def build_type_checks(column: Column) -> Column:
        is_long_or_null = column.isNull() | (
            column.rlike(INTEGER_PATTERN) & column.try_cast("long").isNotNull()
        )
        return array(
            every(is_long_or_null),
            every(column.rlike(f"{DECIMAL_PATTERN}|{NON_FINITE_PATTERN}")),
        )

    type_flags = df.agg(
        *(build_type_checks(nullif(trim(as_column(name)), lit(""))) for name in columns)
    ).first()
    casts = {
        name: as_column(name).try_cast("long") if is_long else parse_double(name)
        for name, (is_long, is_numeric) in zip(columns, type_flags)
        if is_numeric is not False
    }
    return df.withColumns(casts)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write CSV files to a new directory and return its path."""
    df.write.partitionBy(*partition_by).options(
        **CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).csv(path)
    return path


def write_report(df: DataFrame, path: str) -> None:
    """Write a CSV report, overwriting the output directory."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
