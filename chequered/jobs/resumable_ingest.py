"""Ingest season files one season at a time so that an interrupted run can be resumed."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from chequered.jobs.ingest import entries_path, load_season_entries
from chequered.operators.conform import union_tables
from chequered.schemas import ENTRIES
from chequered.sources import files
from chequered.sources.season_files import SeasonFiles
from chequered.workspace import create_small_dataframe

log = logging.getLogger(__name__)


class SeasonCommit(NamedTuple):
    """Commit record for a season: the run that wrote it and its meeting key range."""

    year: int
    run_no: int
    first_meeting_key: int
    last_meeting_key: int


class ResumableIngest:
    """Ingest job that makes a season visible only once its commit record is written.

    Progress is recovered entirely from the output directory. Committed seasons are never reprocessed,
    and partial output from an uncommitted season is overwritten.
    """

    def __init__(self, landed: SeasonFiles, output_dir: str, meeting_offset: int = 0):
        self._landed = landed
        self._spark = landed.spark
        self._output_dir = output_dir
        self._first_offset = meeting_offset
        commit_paths = files.glob_paths(self._spark, self._record_path("*"))
        self.commits = sorted(
            SeasonCommit(**files.read_json(self._spark, path)) for path in commit_paths
        )
        self._run_no = 1 + max((commit.run_no for commit in self.commits), default=0)

    def ingest(self, years: Iterable[int]) -> None:
        """Write and commit the uncommitted seasons in ``years``, in ascending order."""
        for year in self._landed.usable(
            set(years) - {commit.year for commit in self.commits}
        ):
            self.commit(self.write(year))

    def write(self, year: int) -> SeasonCommit:
        """Write a season's partition without committing it. Meeting keys continue from the last commit."""
        if self.commits and year <= self.commits[-1].year:
            raise ValueError(
                f"Season {year} cannot be numbered after season {self.commits[-1].year}"
            )
        offset = (
            self.commits[-1].last_meeting_key if self.commits else self._first_offset
        )
        entries, meeting_count = load_season_entries(self._landed, [year], offset)
        entries.drop("year").write.mode("overwrite").parquet(self._season_path(year))
        return SeasonCommit(year, self._run_no, offset + 1, offset + meeting_count)

    def commit(self, season: SeasonCommit) -> None:
        """Add a written season to the table by atomically saving its commit record."""
        files.write_json_atomic(
            self._spark, self._record_path(season.year), season._asdict()
        )
        self.commits.append(season)
        log.info(
            "Committed season %d up to meeting %d", season.year, season.last_meeting_key
        )

    def entries(self) -> DataFrame:
        """Read the entries for all committed seasons."""
        partition_paths = [self._season_path(commit.year) for commit in self.commits]
        reader = self._spark.read.schema(ENTRIES).option(
            "basePath", entries_path(self._output_dir)
        )
        return union_tables(
            self._spark,
            [reader.parquet(*partition_paths)] if partition_paths else [],
            ENTRIES,
        )

    def progress(self) -> DataFrame:
        """Return each non-empty season's commit record, with counts of all entries and those with a qualifying time."""
        non_empty_commits = [
            commit
            for commit in self.commits
            if commit.first_meeting_key <= commit.last_meeting_key
        ]
        commits_df = create_small_dataframe(
            self._spark,
            non_empty_commits,
            "year int, run_no int, first_meeting_key long, last_meeting_key long",
        )
        count_aggs = [
            count("*").alias("entry_count"),
            count("best_qual_sec").alias("timed_count"),
        ]
        return commits_df.join(
            self.entries().groupBy("year").agg(*count_aggs), "year", "left"
        ).fillna(0)

    def _season_path(self, year: int) -> str:
        return files.join(entries_path(self._output_dir), f"year={year}")

    def _record_path(self, year: int | str) -> str:
        return files.join(self._output_dir, "commits", f"{year}.json")
