"""Streaming job that maintains each driver's form, reliability and points for the next race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chequered.operators.driver_features import DRIVER
from chequered.operators.driver_state import CAREER_STATE_SCHEMA, build_career_state
from chequered.sources import files
from chequered.sources.keyed_table import KeyedTable
from chequered.streaming.runtime import start_update_stream


def get_careers_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`start_careers_stream`, with one bounded-size state row per driver."""
    return KeyedTable(
        spark,
        files.join(output_dir, "careers"),
        CAREER_STATE_SCHEMA,
        [DRIVER],
        "latest_year",
    )


def start_careers_stream(
    entries_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges entries into each driver's career state. Entries may arrive out of order.

    The merge pre-aggregates to avoid skew: a per-key stateful function would send all rows for a hot key to one
    task. Each batch reads the table as of the previous batch ID, so replays are idempotent.
    """
    careers_table = get_careers_table(entries_df.sparkSession, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state_df = careers_table.read(
            as_of=batch_id - 1, matching=batch_df.select(DRIVER)
        )
        careers_table.upsert(build_career_state(batch_df, previous_state_df), batch_id)

    return start_update_stream(entries_df, upsert_batch, output_dir, trigger_interval)
