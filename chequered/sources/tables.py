"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chequered.functions.columns import as_column
from chequered.sources import files

KEYED_TABLE_MARKER = "_keyed_table.json"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain (non-keyed) Parquet table, raising ``FileNotFoundError`` if it does not exist."""
    if files.exists(spark, files.join(path, KEYED_TABLE_MARKER)):
        raise ValueError(f"{path} also holds superseded rows; read it with read_table")
    return spark.read.parquet(files.require_path(spark, path, "Parquet table"))


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the standard table ``name`` in a data directory."""
    return files.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from a data directory."""
    return read_parquet(spark, get_table_path(data_dir, name))


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back with the same columns and types."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(as_column, df.columns))
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all other partitions untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)
