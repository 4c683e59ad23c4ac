"""Read and write per-season CSV files of race and qualifying results."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    input_file_name,
    lit,
    monotonically_increasing_id,
    shiftleft,
)
from pyspark.sql.types import StructType

from chequered.functions.columns import array_literal
from chequered.operators.conform import union_tables
from chequered.schemas import SEASON_QUALIFYING_LINES, SEASON_RACE_LINES
from chequered.sources import files
from chequered.sources.csv_files import read_csv, write_csv
from chequered.workspace import map_concurrently

log = logging.getLogger(__name__)

RACE_SEASONS = range(2019, 2026)
QUALIFYING_SEASONS = range(2022, 2026)
DEFAULT_SEASONS = (2022, 2023, 2024)

# Mappings from column name to CSV header.
RACE_HEADERS = {
    "line_id": "Line",
    "track": "Track",
    "position": "Position",
    "car_no": "No",
    "team": "Team",
    "starting_grid": "Starting Grid",
    "laps": "Laps",
    "time_retired": "Time/Retired",
}
QUALIFYING_HEADERS = {
    "line_id": "Line",
    "track": "Track",
    "car_no": "No",
    "q1": "Q1",
    "q2": "Q2",
    "q3": "Q3",
}

RACES, QUALIFYING = "races", "qualifying"
HEADERS = {RACES: RACE_HEADERS, QUALIFYING: QUALIFYING_HEADERS}

# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
ROW_COUNTER_BITS = 33


@dataclass(frozen=True)
class SeasonFiles:
    """A per-season CSV source, defined by two path or glob templates containing ``{year}`` and the allowed seasons.

    Set ``splittable`` if no field contains a line break. Files without a line ID column are never split.
    """

    spark: SparkSession
    races: str
    qualifying: str
    race_seasons: Collection[int] = RACE_SEASONS
    qualifying_seasons: Collection[int] = QUALIFYING_SEASONS
    splittable: bool = False

    @classmethod
    def under(cls, spark: SparkSession, landing_dir: str) -> SeasonFiles:
        """Create a source for a landing directory containing ``races/year=YYYY/`` and ``qualifying/year=YYYY/``."""
        return cls(
            spark,
            *(
                files.join(landing_dir, dataset, "year={year}")
                for dataset in (RACES, QUALIFYING)
            ),
        )

    @classmethod
    def land(
        cls, race_df: DataFrame, qualifying_df: DataFrame, landing_dir: str
    ) -> SeasonFiles:
        """Write stored race and qualifying rows to a landing directory, e.g. for a backfill."""
        dfs = {RACES: race_df, QUALIFYING: qualifying_df}
        return map_concurrently(
            race_df.sparkSession,
            lambda dataset: cls.land_one(dataset, dfs[dataset], landing_dir),
            dfs,
        )[0]

    @classmethod
    def land_one(cls, dataset: str, df: DataFrame, landing_dir: str) -> SeasonFiles:
        """Like :meth:`land`, but write a single dataset: ``RACES`` or ``QUALIFYING``."""
        write_csv(
            df.withColumnsRenamed(HEADERS[dataset]),
            files.join(landing_dir, dataset),
            ["year"],
        )
        return cls.under(df.sparkSession, landing_dir)

    def usable(self, years: Iterable[int]) -> list[int]:
        """Return the sorted ``years`` that are configured and have a race file. Log a warning for each skipped year."""
        available_years = []
        for year in sorted(set(years)):
            if year not in self.race_seasons:
                log.warning("Season %d is skipped: it is not configured", year)
            elif not files.exists(self.spark, _format_year_path(self.races, year)):
                log.warning("Season %d is skipped: no race file has landed", year)
            else:
                available_years.append(year)
        return available_years

    def race_lines(self, years: Iterable[int]) -> DataFrame:
        """Read race rows for the available ``years``, with raw values as strings and missing columns as null."""
        return self._lines(
            self.races, self.usable(years), RACE_HEADERS, SEASON_RACE_LINES
        )

    def qualifying_lines(self, years: Iterable[int]) -> DataFrame:
        """Read qualifying rows for the ``years`` that are configured and have a qualifying file."""
        configured_years = sorted(set(years) & set(self.qualifying_seasons))
        available_years = [
            year
            for year in configured_years
            if files.exists(self.spark, _format_year_path(self.qualifying, year))
        ]
        return self._lines(
            self.qualifying,
            available_years,
            QUALIFYING_HEADERS,
            SEASON_QUALIFYING_LINES,
        )

    def _lines(
        self,
        path_template: str,
        years: list[int],
        headers: Mapping[str, str],
        schema: StructType,
    ) -> DataFrame:
        """Read each season separately and union them, since a single read would match differing headers by position."""

        def read_season(year: int) -> DataFrame:
            raw_df = read_csv(self.spark, _format_year_path(path_template, year))
            if headers["line_id"] not in raw_df.columns:
                raw_df = raw_df.withColumn(
                    headers["line_id"], _generate_line_id(raw_df)
                )
            elif self.splittable:
                raw_df = read_csv(
                    self.spark,
                    _format_year_path(path_template, year),
                    raw_df.schema,
                    splittable=True,
                )
            renamed_df = raw_df.withColumnsRenamed(
                {header: name for name, header in headers.items()}
            )
            return renamed_df.withColumn("year", lit(year))

        return union_tables(
            self.spark, map_concurrently(self.spark, read_season, years), schema
        )


def _format_year_path(path_template: str, year: int) -> str:
    return str(path_template).replace("{year}", str(year))


def _generate_line_id(df: DataFrame) -> Column:
    """Generate line IDs ordered by file name, then row position. Assumes a single task reads each file in order."""
    file_index = (
        array_position(
            array_literal(sorted(df.inputFiles()), "string"), input_file_name()
        )
        - 1
    )
    row_index = monotonically_increasing_id().bitwiseAND((1 << ROW_COUNTER_BITS) - 1)
    return shiftleft(file_index, ROW_COUNTER_BITS) + row_index + 1
