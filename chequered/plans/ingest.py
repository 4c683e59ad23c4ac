"""Queries that read, cast and join the three sources: session feeds, season files and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chequered.functions import timing
from chequered.jobs import ingest
from chequered.operators import archive, feeds, seasons, sessions
from chequered.operators.skew import broadcast_if_small
from chequered.plans.tables import (
    ARCHIVE_TABLES,
    stage_archive,
    stage_feeds,
    stage_seasons,
    load_tables,
    create_feed_folder,
    load_feeds,
)
from chequered.schemas import ARCHIVE_RESULTS, ENTRIES
from chequered.sources import files
from chequered.sources.archive import read_archive_file
from chequered.sources.csv_files import write_csv
from chequered.sources.season_files import (
    QUALIFYING,
    QUALIFYING_SEASONS,
    RACE_SEASONS,
    SeasonFiles,
)
from chequered.sources.tables import load_table
from chequered.workspace import map_concurrently, create_scratch_dir


def entries_from_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the session feeds as JSON, then build and write race entries for all years."""
    return ingest.ingest_feeds(
        stage_feeds(spark, data_dir), output_dir or create_scratch_dir(spark)
    )


def entries_from_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the season files as CSV, then build and write race entries for 2019 to 2025."""
    entries = ingest.ingest_seasons(
        stage_seasons(spark, data_dir),
        output_dir or create_scratch_dir(spark),
        RACE_SEASONS,
    )
    return entries.select(*ENTRIES.names)


def entries_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the archive as CSV, then write its labelled results joined with race details."""
    return ingest.ingest_archive(
        spark, *stage_archive(spark, data_dir), output_dir or create_scratch_dir(spark)
    )


def union_entry_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage all three sources and write the union of their entries as one table."""
    stage_fns = (stage_feeds, stage_seasons, stage_archive)
    feed_folder, season_files, archive_paths = map_concurrently(
        spark, lambda stage_fn: stage_fn(spark, data_dir), stage_fns
    )
    return ingest.ingest_all_sources(
        feed_folder,
        season_files,
        *archive_paths,
        output_dir or create_scratch_dir(spark),
    )


def scan_sessions(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    session_name: str | None = None,
    session_type: str | None = "Qualifying",
) -> DataFrame:
    """Stage the session list as JSON and read back one year's sessions, filtered by name or type."""
    feed_folder = create_feed_folder(spark).land_sessions(
        load_table(spark, data_dir, "track_sessions")
    )
    return feed_folder.sessions([year], session_name, session_type)


def scan_session_results(
    spark: SparkSession, data_dir: str, session_key: int | None = None
) -> DataFrame:
    """Stage the results feed as mixed-type JSON and read it back as strings, for one or all sessions."""
    return (
        create_feed_folder(spark)
        .land_results(load_table(spark, data_dir, "session_results"))
        .results(session_key)
    )


def scan_starting_grid(
    spark: SparkSession, data_dir: str, session_key: int | None = None
) -> DataFrame:
    """Stage the grid feed as JSON and read back grid positions for one or all sessions."""
    return (
        create_feed_folder(spark)
        .land_grids(load_table(spark, data_dir, "starting_grids"))
        .grids(session_key)
    )


def scan_drivers(
    spark: SparkSession, data_dir: str, session_key: int | None = None
) -> DataFrame:
    """Stage the drivers feed as JSON and read back names and teams for one or all sessions."""
    return (
        create_feed_folder(spark)
        .land_drivers(load_table(spark, data_dir, "session_drivers"))
        .drivers(session_key)
    )


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archive results as CSV and read back all rows with the declared schema."""
    results = load_table(spark, data_dir, "archive_results")
    results_csv = write_csv(results, files.join(create_scratch_dir(spark), "results"))
    return read_archive_file(spark, results_csv, ARCHIVE_RESULTS)


def scan_season_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the qualifying files and read back rows for the trusted seasons, with a year column added."""
    qualifying_rows = load_table(spark, data_dir, "season_quali_rows")
    return SeasonFiles.land_one(
        QUALIFYING, qualifying_rows, create_scratch_dir(spark)
    ).qualifying_lines(QUALIFYING_SEASONS)


def typed_session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged results feed to its column types, replacing invalid values with null."""
    return feeds.cast_results(scan_session_results(spark, data_dir)).drop("fetched_at")


def filter_race_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race sessions, excluding sprints."""
    return sessions.get_race_sessions(load_table(spark, data_dir, "track_sessions"))


def _get_race_results(feed_tables: feeds.Feeds) -> DataFrame:
    return feeds.get_race_results(
        feed_tables.results,
        broadcast_if_small(sessions.build_race_calendar(feed_tables.sessions)),
    )


def join_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each race result with the season, meeting, circuit and country of its race."""
    race_columns = ["year", "meeting_key", "circuit_short_name", "country_name"]
    return _get_race_results(load_feeds(spark, data_dir)).select(
        *feeds.RECORD_KEY, "position", *race_columns
    )


def join_starting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join race results with starting positions from the grid feed."""
    feed_tables = load_feeds(spark, data_dir)
    return feeds.with_grid_positions(
        _get_race_results(feed_tables), feed_tables.grids
    ).select(*feeds.RECORD_KEY, "position", "grid")


def join_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each race result with the car's best qualifying time and the qualifying session key."""
    feed_tables = load_feeds(spark, data_dir)
    joined = feeds.with_qualifying_times(
        _get_race_results(feed_tables), feed_tables.results
    )
    return joined.select(
        *feeds.RECORD_KEY, "position", "quali_session_key", "best_qual_sec"
    )


def join_driver_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each race result with the driver names and team listed for the car in that race."""
    feed_tables = load_feeds(spark, data_dir)
    joined = feeds.with_driver_details(
        _get_race_results(feed_tables), feed_tables.drivers
    )
    return joined.select(
        *feeds.RECORD_KEY, "position", "name_acronym", "team_name", "broadcast_name"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform labelled archive results to the entries schema, adding missing columns as typed nulls."""
    return archive.archive_entries(
        archive.join_archive(*load_tables(spark, data_dir, *ARCHIVE_TABLES))
    )


def sink_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entries partitioned by year, so single-season reads benefit from partition pruning."""
    return ingest.write_entries(
        load_table(spark, data_dir, "race_entries"),
        output_dir or create_scratch_dir(spark),
    )


def pick_qualifying_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the session that provides the qualifying results for each race weekend."""
    return sessions.select_qualifying_sessions(
        load_table(spark, data_dir, "track_sessions")
    )


def best_segment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the best time from each result's duration, which is a single time or a list of segment times."""
    best_time = timing.best_segment_time("duration").alias("best_qual_sec")
    return load_table(spark, data_dir, "session_results").select(
        "session_key", "driver_number", "duration", best_time
    )


def season_qualifying_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifying row's segment times in seconds, plus the time from the last segment reached."""
    segment_times = seasons.with_segment_seconds(
        load_table(spark, data_dir, "season_quali_rows")
    )
    return segment_times.select(
        "line_id", "q1_sec", "q2_sec", "q3_sec", "best_qual_sec"
    )


def assign_meeting_keys(
    spark: SparkSession, data_dir: str, offset: int = 0
) -> DataFrame:
    """Assign sequential keys to the race weekends in the season files, in order of first appearance."""
    race_rows = load_table(spark, data_dir, "season_race_rows").where(
        col("year").isin(list(RACE_SEASONS))
    )
    return seasons.number_meetings(race_rows, offset).keys
