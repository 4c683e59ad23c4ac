"""Compute history features incrementally from saved driver state, without rereading earlier races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chequered.operators.driver_state import (
    CAREER_STATE_SCHEMA,
    CIRCUIT_STATE_SCHEMA,
    build_career_state,
    build_circuit_state,
    add_incremental_history,
)
from chequered.sources import files
from chequered.workspace import run_concurrently

CAREERS, CIRCUITS = "careers", "circuits"


def load_state(spark: SparkSession, state_dir: str) -> list[DataFrame]:
    """Load the saved career and circuit state tables."""
    return [
        spark.read.schema(schema).parquet(
            files.require_path(spark, files.join(state_dir, name), "saved driver state")
        )
        for name, schema in (
            (CAREERS, CAREER_STATE_SCHEMA),
            (CIRCUITS, CIRCUIT_STATE_SCHEMA),
        )
    ]


def save_state(
    entries: DataFrame, state_dir: str, earlier_dir: str | None = None
) -> None:
    """Save the driver state for ``entries``, merged with the previous state in ``earlier_dir`` if given.

    State size scales with drivers and their circuits, not races. Each run writes to a separate directory, so
    a failed run is safe to retry.
    """
    if state_dir == earlier_dir:
        raise ValueError("The advanced state needs a folder of its own")
    spark = entries.sparkSession
    careers, circuits = load_state(spark, earlier_dir) if earlier_dir else (None, None)
    run_concurrently(
        spark,
        lambda: build_career_state(entries, careers)
        .write.mode("overwrite")
        .parquet(files.join(state_dir, CAREERS)),
        lambda: build_circuit_state(entries, circuits)
        .write.mode("overwrite")
        .parquet(files.join(state_dir, CIRCUITS)),
    )


def extend_history(
    entries: DataFrame, state_dir: str, next_state_dir: str
) -> DataFrame:
    """Add history features to entries newer than the saved state, and save the updated state."""
    save_state(entries, next_state_dir, earlier_dir=state_dir)
    return add_incremental_history(
        entries, *load_state(entries.sparkSession, state_dir)
    )
