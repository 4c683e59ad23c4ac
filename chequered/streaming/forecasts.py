"""Streaming jobs for scoring feature rows and monitoring forecast accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from chequered.functions.numbers import is_finite
from chequered.functions.positions import round_to_position
from chequered.functions.timing import to_utc_date
from chequered.ml.models import PREDICTION, load_model
from chequered.operators.metrics import error_metric_columns
from chequered.schemas import DOUBLE, LONG, TEXT, make_schema
from chequered.sources import files
from chequered.sources.keyed_table import KeyedTable
from chequered.sources.tables import read_parquet
from chequered.streaming.runtime import start_append_stream, start_update_stream

PREDICTIONS = "predictions"
DAILY_METRICS_SCHEMA = make_schema(
    model_name=TEXT,
    scored_day=DateType(),
    n=LONG,
    mae=DOUBLE,
    rmse=DOUBLE,
    within1=DOUBLE,
    within3=DOUBLE,
)


def start_scoring_stream(
    features_df: DataFrame,
    model_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
    keys: Sequence[str] = ("entry_id",),
) -> StreamingQuery:
    """Score incoming feature rows with a saved model and append their ``prediction`` and ``predicted_position``."""
    scored_df = load_model(features_df.sparkSession, model_path).predict(features_df)
    predictions_df = scored_df.select(
        *keys, PREDICTION, round_to_position(PREDICTION).alias("predicted_position")
    )
    return start_append_stream(
        predictions_df, PREDICTIONS, output_dir, trigger_interval
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions that :func:`start_scoring_stream` has written so far."""
    return read_parquet(spark, files.join(output_dir, PREDICTIONS))


def get_daily_metrics_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`start_daily_metrics_stream`, with one row per model and UTC day."""
    keys = ["model_name", "scored_day"]
    return KeyedTable(
        spark,
        files.join(output_dir, "daily_metrics"),
        DAILY_METRICS_SCHEMA,
        keys,
        "year(scored_day)",
    )


def start_daily_metrics_stream(
    forecasts_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts daily accuracy metrics for each model.

    No watermark is set: the state is only a few sums per model and day, and late rows update the day they belong to.
    """
    daily_metrics_df = (
        forecasts_df.where(is_finite("y_true") & is_finite("y_pred"))
        .groupBy("model_name", to_utc_date("scored_at").alias("scored_day"))
        .agg(*error_metric_columns("y_true", "y_pred"))
    )
    return start_update_stream(
        daily_metrics_df,
        get_daily_metrics_table(forecasts_df.sparkSession, output_dir).upsert,
        output_dir,
        trigger_interval,
    )
