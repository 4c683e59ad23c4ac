"""Build the entries table from landed files. Each job overwrites ``entries`` in its output directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructField, StructType

from chequered.operators.archive import archive_entries
from chequered.operators.conform import union_tables
from chequered.operators.feeds import build_entries_from_feeds
from chequered.operators.seasons import build_entries_from_lines, number_meetings
from chequered.schemas import ENTRIES, TEXT
from chequered.sources import files
from chequered.sources.archive import read_archive
from chequered.sources.feeds import FeedFolder
from chequered.sources.season_files import DEFAULT_SEASONS, SeasonFiles
from chequered.sources.tables import write_parquet
from chequered.workspace import materialize_columnar, run_concurrently

log = logging.getLogger(__name__)

ENTRIES_WITH_SOURCE_SCHEMA = StructType([StructField("source", TEXT), *ENTRIES])


def entries_path(output_dir: str) -> str:
    """Return the path of the entries table under ``output_dir``."""
    return files.join(output_dir, "entries")


def write_entries(entries: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the entries table, partitioned by year, and read it back.

    Rows are written once to a staging directory, which replaces the table only if it is complete and non-empty.
    The old table moves to ``_replaced`` in the output directory, where storage retention policies can clean it up.
    """
    spark = entries.sparkSession
    path = entries_path(output_dir)
    load_id = f"entries-{uuid.uuid4().hex}"
    staging_dir = files.create_temp_dir(
        spark, files.join(output_dir, "_staging"), load_id
    )
    staged_df = write_parquet(entries, staging_dir, partition_by=["year"])
    row_count, meeting_count = staged_df.agg(
        count("*"), count_distinct("meeting_key")
    ).first()
    if not row_count:
        raise ValueError(f"There are no entries to store; {path} is left as it was")
    if files.exists(spark, path):
        files.commit_path(spark, path, files.join(output_dir, "_replaced", load_id))
    files.commit_path(spark, staging_dir, path)
    log.info("Saved %d rows of %d meetings to %s", row_count, meeting_count, path)
    return spark.read.schema(entries.schema).parquet(path).select(*entries.columns)


def ingest_feeds(
    feeds: FeedFolder, output_dir: str, years: Collection[int] | None = None
) -> DataFrame:
    """Ingest entries from the session feeds for ``years`` (default: all)."""
    return write_entries(build_entries_from_feeds(feeds.read(years)), output_dir)


def load_season_entries(
    season_files: SeasonFiles, years: Iterable[int], meeting_offset: int = 0
) -> tuple[DataFrame, int]:
    """Parse each season file once and return the entries and the number of meeting keys assigned."""
    years = season_files.usable(years)
    race_lines, qualifying_lines = run_concurrently(
        season_files.spark,
        lambda: materialize_columnar(season_files.race_lines(years)),
        lambda: season_files.qualifying_lines(years),
    )
    meetings = number_meetings(race_lines, meeting_offset)
    return (
        build_entries_from_lines(race_lines, qualifying_lines, meetings),
        meetings.count,
    )


def ingest_seasons(
    season_files: SeasonFiles,
    output_dir: str,
    years: Iterable[int] = DEFAULT_SEASONS,
    meeting_offset: int = 0,
) -> DataFrame:
    """Ingest entries from the season files for ``years``, assigning meeting keys from ``meeting_offset`` + 1."""
    entries, _ = load_season_entries(season_files, years, meeting_offset)
    return write_entries(entries, output_dir)


def ingest_archive(
    spark: SparkSession, results_csv: str, races_csv: str, output_dir: str
) -> DataFrame:
    """Ingest labelled results and their race details from a CSV archive, preserving the archive's columns."""
    return write_parquet(
        read_archive(spark, results_csv, races_csv), entries_path(output_dir)
    )


def ingest_all_sources(
    feeds: FeedFolder,
    season_files: SeasonFiles,
    results_csv: str,
    races_csv: str,
    output_dir: str,
) -> DataFrame:
    """Write the union of all three sources, tagged by ``source``. Keys retain their source-specific numbering."""
    spark = feeds.spark
    builders = {
        "sessions": lambda: build_entries_from_feeds(feeds.read()),
        "seasons": lambda: load_season_entries(season_files, season_files.race_seasons)[
            0
        ],
        "archive": lambda: archive_entries(read_archive(spark, results_csv, races_csv)),
    }
    source_dfs = run_concurrently(spark, *builders.values())
    tagged_dfs = [
        entries.withColumn("source", lit(source))
        for source, entries in zip(builders, source_dfs)
    ]
    return write_parquet(
        union_tables(spark, tagged_dfs, ENTRIES_WITH_SOURCE_SCHEMA),
        entries_path(output_dir),
    )
