"""Helpers for reading file streams and starting streaming queries.

Each job checkpoints to its output directory and resumes from there on restart. Without a ``trigger_interval``,
a job processes all available data and stops; with an interval such as '1 minute' it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chequered.sources import files

# Bounds the micro-batch size, and therefore the work per task, regardless of the backlog.
MAX_FILES_PER_TRIGGER = 1000

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this block, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream files recursively from ``input_dir``, reading at most ``max_files`` per micro-batch."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, mode="FAILFAST")
    )
    # By default Spark ignores files over a week older than the newest, but late-arriving files must be processed.
    return reader.options(maxFileAge="36500d", maxFilesPerTrigger=max_files).load(
        input_dir
    )


def start_update_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent to handle replays."""
    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        trigger_interval,
    )


def start_append_stream(
    df: DataFrame, table: str, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append each micro-batch to the Parquet table ``table`` under ``output_dir`` with exactly-once semantics."""
    return _start_query(
        df.writeStream.format("parquet").option("path", files.join(output_dir, table)),
        output_dir,
        trigger_interval,
    )


def _start_query(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", files.join(output_dir, "progress")
    ).start()
