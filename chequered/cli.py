"""The command line: build the entries table, train a model, or score a saved one."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chequered.jobs import forecasting, ingest, scoring, training, tuning
from chequered.jobs.resumable_ingest import ResumableIngest
from chequered.jobs.settings import TrainingSettings
from chequered.schemas import LABEL
from chequered.session import build_session
from chequered.sources import files
from chequered.sources.feeds import FeedFolder
from chequered.sources.keyed_table import read_table
from chequered.sources.season_files import DEFAULT_SEASONS, SeasonFiles
from chequered.sources.tables import write_parquet


def _run_ingest_feeds(spark: SparkSession, options: argparse.Namespace) -> dict:
    entries = ingest.ingest_feeds(
        FeedFolder(spark, options.landed, options.multi_line),
        options.out,
        options.years,
    )
    return {"entries": ingest.entries_path(options.out), "rows": entries.count()}


def _run_ingest_seasons(spark: SparkSession, options: argparse.Namespace) -> dict:
    season_files = SeasonFiles(
        spark, options.races, options.qualifying, splittable=options.splittable
    )
    if options.resume:
        job = ResumableIngest(season_files, options.out, options.meeting_offset)
        job.ingest(options.years)
        entries = job.entries()
    else:
        entries = ingest.ingest_seasons(
            season_files, options.out, options.years, options.meeting_offset
        )
    return {"entries": ingest.entries_path(options.out), "rows": entries.count()}


def _run_train(spark: SparkSession, options: argparse.Namespace) -> dict:
    run = training.train_and_evaluate(spark, TrainingSettings.from_yaml(options.config))
    return {
        "rows": run.rows,
        "baseline_mae": run.baseline_mae,
        "cv_mae": run.cv_mae,
        **run.metrics,
    }


def _run_tune(spark: SparkSession, options: argparse.Namespace) -> dict:
    trials, run = tuning.tune_model(spark, TrainingSettings.from_yaml(options.config))
    return {"trials": [trial._asdict() for trial in trials], **run.metrics}


def _run_save_state(spark: SparkSession, options: argparse.Namespace) -> dict:
    forecasting.save_forecast_state(read_table(spark, options.entries), options.out)
    return {"state": options.out}


def _run_forecast(spark: SparkSession, options: argparse.Namespace) -> dict:
    forecasts = forecasting.forecast_races(
        options.state, options.model, read_table(spark, options.table)
    )
    path = files.join(options.out, "forecasts")
    return {"forecasts": path, "rows": write_parquet(forecasts, path).count()}


def _score(spark: SparkSession, options: argparse.Namespace) -> dict:
    return (
        scoring.score_saved_model(spark, options.model, options.table, options.target)
        .first()
        .asDict()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chequered", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    feeds = commands.add_parser(
        "ingest-feeds", help="build the entries table from landed session feeds"
    )
    feeds.add_argument(
        "--landed", required=True, help="the landing folder of the four feeds"
    )
    feeds.add_argument(
        "--years", type=int, nargs="+", help="the seasons to build (default: all)"
    )
    feeds.add_argument(
        "--multi-line",
        action="store_true",
        help="each file is one pretty-printed JSON array",
    )
    feeds.add_argument("--out", required=True, help="the output folder")
    feeds.set_defaults(job=_run_ingest_feeds)

    seasons = commands.add_parser(
        "ingest-seasons", help="build the entries table from per-season CSV files"
    )
    seasons.add_argument(
        "--races",
        required=True,
        help="a path or glob of the race files, with {year} in it",
    )
    seasons.add_argument(
        "--qualifying", required=True, help="the same for the qualifying files"
    )
    seasons.add_argument(
        "--years",
        type=int,
        nargs="+",
        default=DEFAULT_SEASONS,
        help="default: %(default)s",
    )
    seasons.add_argument(
        "--meeting-offset", type=int, default=0, help="number meetings from this plus 1"
    )
    seasons.add_argument(
        "--resume",
        action="store_true",
        help="commit each season, and skip committed ones",
    )
    seasons.add_argument(
        "--splittable",
        action="store_true",
        help="no cell holds a line break, so split large files",
    )
    seasons.add_argument("--out", required=True, help="the output folder")
    seasons.set_defaults(job=_run_ingest_seasons)

    train = commands.add_parser("train", help="train, evaluate and save a model")
    train.add_argument("--config", required=True, help="a YAML settings file")
    train.set_defaults(job=_run_train)

    tune = commands.add_parser(
        "tune",
        help="choose a model's parameters by cross-validation, then train and save it",
    )
    tune.add_argument(
        "--config", required=True, help="a YAML settings file with model.grid"
    )
    tune.set_defaults(job=_run_tune)

    state = commands.add_parser(
        "save-state", help="save what forecasts need to know of the stored entries"
    )
    state.add_argument("--entries", required=True, help="the stored entries table")
    state.add_argument("--out", required=True, help="a new folder for the state")
    state.set_defaults(job=_run_save_state)

    forecast = commands.add_parser(
        "forecast", help="predict races that have a grid but no result yet"
    )
    forecast.add_argument(
        "--state", required=True, help="the folder of the saved state"
    )
    forecast.add_argument(
        "--model", required=True, help="the folder of the saved model"
    )
    forecast.add_argument(
        "--table", required=True, help="a Parquet table of upcoming entries"
    )
    forecast.add_argument("--out", required=True, help="the output folder")
    forecast.set_defaults(job=_run_forecast)

    score = commands.add_parser(
        "score", help="measure a saved model on a stored feature table"
    )
    score.add_argument("--model", required=True, help="the folder of the saved model")
    score.add_argument(
        "--table", required=True, help="a Parquet table with the model's features"
    )
    score.add_argument("--target", default=LABEL, help="default: %(default)s")
    score.set_defaults(job=_score)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, log its progress and print the result as a single line of JSON."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chequered").setLevel(logging.INFO)
    try:
        result = options.job(build_session(options.master), options)
    except (FileNotFoundError, KeyError, ValueError) as error:
        raise SystemExit(f"chequered: {error}") from error
    print(json.dumps(result))
