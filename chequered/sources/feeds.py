"""Read and write the session feeds as raw JSON.

A landing directory contains ``sessions/year=YYYY/``, ``session_results/``, ``starting_grids/`` and
``session_drivers/``. Each line of a file is one record or one array of records, so large files are
splittable. Set ``multi_line`` for pretty-printed files that each contain a single array.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from chequered import schemas
from chequered.functions.numbers import parse_long
from chequered.functions.timing import JSON_NUMBER_PATTERN
from chequered.operators.conform import union_tables
from chequered.operators.feeds import Feeds
from chequered.sources import files
from chequered.workspace import run_concurrently

SESSIONS = "sessions"
RESULTS = "session_results"
GRIDS = "starting_grids"
DRIVERS = "session_drivers"
SESSION_KEYS = ("session_key", "meeting_key")
SESSIONS_PER_FILE = 50_000
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Matches a number or an array of segment times, capped at the maximum number length that JSON parsers accept.
_ARRAY_ELEMENT_PATTERN = f"(?:null|{JSON_NUMBER_PATTERN})"
_UNQUOTED_VALUE_PATTERN = rf'(?=[^"]{{1,1000}}")({JSON_NUMBER_PATTERN}|\[(?:{_ARRAY_ELEMENT_PATTERN}(?:, ?{_ARRAY_ELEMENT_PATTERN})*+)?\])'


@dataclass(frozen=True)
class FeedFolder:
    """A landing directory for the JSON feeds. Reads use explicit schemas and fail fast on malformed files."""

    spark: SparkSession
    path: str
    multi_line: bool = False

    def sessions(
        self,
        years: Collection[int] | None = None,
        session_name: str | None = None,
        session_type: str | None = None,
    ) -> DataFrame:
        """Read the sessions matching all given filters. Only the partitions for ``years`` are listed and scanned.

        Non-integer keys are read as null, so downstream steps skip those sessions.
        """
        base_path = files.require_path(
            self.spark, files.join(self.path, SESSIONS), "session list"
        )
        year_globs = ["*"] if years is None else sorted(set(years))
        paths = [
            path
            for year in year_globs
            for path in files.glob_paths(
                self.spark, files.join(base_path, f"year={year}")
            )
        ]
        raw_types = {
            field.name: field.dataType for field in schemas.SESSIONS
        } | dict.fromkeys(SESSION_KEYS, schemas.TEXT)
        raw_dfs = (
            [
                self._reader(schemas.make_schema(**raw_types))
                .option("basePath", base_path)
                .json(paths)
            ]
            if paths
            else []
        )
        parsed_dfs = [
            df.withColumns({key: parse_long(key) for key in SESSION_KEYS})
            for df in raw_dfs
        ]
        sessions_df = union_tables(self.spark, parsed_dfs, schemas.SESSIONS)
        for column, value in (
            ("session_name", session_name),
            ("session_type", session_type),
        ):
            sessions_df = (
                sessions_df.where(col(column) == value) if value else sessions_df
            )
        return sessions_df

    def results(self, session_key: int | None = None) -> DataFrame:
        """Read results, optionally for one session. Mixed-type fields (number, string or array) are read as strings."""
        return self._records(RESULTS, schemas.SESSION_RESULTS, session_key)

    def grids(self, session_key: int | None = None) -> DataFrame:
        """Read starting grid positions, optionally for one session."""
        return self._records(GRIDS, schemas.STARTING_GRIDS, session_key)

    def drivers(self, session_key: int | None = None) -> DataFrame:
        """Read driver names and teams, optionally for one session."""
        return self._records(DRIVERS, schemas.SESSION_DRIVERS, session_key)

    def read(self, years: Collection[int] | None = None) -> Feeds:
        """Read all four feeds, filtering only the sessions feed by ``years``."""
        return Feeds(self.sessions(years), self.results(), self.grids(), self.drivers())

    def _reader(self, schema: StructType) -> DataFrameReader:
        return self.spark.read.schema(schema).options(
            mode="FAILFAST", multiLine=self.multi_line
        )

    def _records(
        self, feed: str, schema: StructType, session_key: int | None
    ) -> DataFrame:
        df = self._reader(schema).json(
            files.require_path(self.spark, files.join(self.path, feed), "landed feed")
        )
        return (
            df if session_key is None else df.where(col("session_key") == session_key)
        )

    def land(self, feeds: Feeds) -> FeedFolder:
        """Write stored feed tables to this landing directory, e.g. for a backfill."""
        run_concurrently(
            self.spark,
            lambda: self.land_sessions(feeds.sessions),
            lambda: self.land_results(feeds.results),
            lambda: self.land_grids(feeds.grids),
            lambda: self.land_drivers(feeds.drivers),
        )
        return self

    def land_sessions(self, sessions_df: DataFrame) -> FeedFolder:
        """Write sessions partitioned by year, with one JSON array of bounded length per file."""
        page = expr(f"monotonically_increasing_id() div {SESSIONS_PER_FILE}")
        records_df = sessions_df.select(
            "year", page.alias("page"), struct(*sessions_df.columns).alias("record")
        )
        pages_df = records_df.groupBy("year", "page").agg(
            to_json(collect_list("record"), JSON_OPTIONS).alias("value")
        )
        writer = (
            pages_df.drop("page")
            .write.partitionBy("year")
            .option("maxRecordsPerFile", 1)
        )
        writer.text(files.join(self.path, SESSIONS))
        return self

    def land_results(self, results_df: DataFrame) -> FeedFolder:
        """Write the results feed."""
        return self._land_mixed(
            RESULTS,
            results_df,
            ["position", "number_of_laps", "duration", "gap_to_leader"],
        )

    def land_grids(self, grids_df: DataFrame) -> FeedFolder:
        """Write the starting grid feed."""
        return self._land_mixed(GRIDS, grids_df, ["position"])

    def land_drivers(self, drivers_df: DataFrame) -> FeedFolder:
        """Write the feed of driver names and teams."""
        drivers_df.write.options(**JSON_OPTIONS).json(files.join(self.path, DRIVERS))
        return self

    def _land_mixed(
        self, feed: str, df: DataFrame, mixed_type_fields: Sequence[str]
    ) -> FeedFolder:
        """Write records in the source feed's format, with numbers and arrays in ``mixed_type_fields`` unquoted."""
        field_pattern = "|".join(mixed_type_fields)
        json_line = to_json(struct(*df.columns), JSON_OPTIONS)
        json_df = df.select(
            regexp_replace(
                json_line,
                f'("(?:{field_pattern})":)"{_UNQUOTED_VALUE_PATTERN}"',
                "$1$2",
            ).alias("value")
        )
        json_df.write.text(files.join(self.path, feed))
        return self
