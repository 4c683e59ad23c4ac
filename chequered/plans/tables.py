"""Shared query helpers for loading tables from a data directory and staging them as source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chequered.operators.feeds import Feeds
from chequered.sources.archive import land_archive
from chequered.sources.feeds import FeedFolder
from chequered.sources.season_files import SeasonFiles
from chequered.sources.tables import load_table
from chequered.workspace import map_concurrently, create_scratch_dir

FEED_TABLES = ("track_sessions", "session_results", "starting_grids", "session_drivers")
ARCHIVE_TABLES = ("archive_results", "archive_races")


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load standard tables concurrently and return them in the order given."""
    return map_concurrently(
        spark, lambda name: load_table(spark, data_dir, name), table_names
    )


def load_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Load the four session feed tables."""
    return Feeds(*load_tables(spark, data_dir, *FEED_TABLES))


def create_feed_folder(spark: SparkSession) -> FeedFolder:
    """Create an empty landing directory in scratch space."""
    return FeedFolder(spark, create_scratch_dir(spark))


def stage_feeds(spark: SparkSession, data_dir: str) -> FeedFolder:
    """Stage the four session feeds as JSON in a scratch directory."""
    return create_feed_folder(spark).land(load_feeds(spark, data_dir))


def stage_seasons(spark: SparkSession, data_dir: str) -> SeasonFiles:
    """Stage the race and qualifying rows as per-season CSV files in a scratch directory."""
    season_dfs = load_tables(spark, data_dir, "season_race_rows", "season_quali_rows")
    return SeasonFiles.land(*season_dfs, create_scratch_dir(spark))


def stage_archive(spark: SparkSession, data_dir: str) -> list[str]:
    """Stage the archive results and races as CSV in a scratch directory and return their paths."""
    return land_archive(
        *load_tables(spark, data_dir, *ARCHIVE_TABLES), create_scratch_dir(spark)
    )
