"""Build race entries from the raw lines of per-season race and qualifying files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chequered.functions.numbers import parse_double, parse_long
from chequered.functions.positions import dnf_flag, is_valid_position
from chequered.functions.text import empty_as_null
from chequered.functions.timing import parse_lap_seconds, latest_segment_time
from chequered.operators.conform import conform_to_schema
from chequered.operators.ordered import number_rows
from chequered.operators.skew import broadcast_if_small
from chequered.schemas import ENTRIES
from chequered.workspace import materialize

SESSION_KEYS_PER_MEETING = 100
SEGMENTS = ("q1", "q2", "q3")
LINE_IDS = ("race_line_id", "quali_line_id")


class Meetings(NamedTuple):
    """The surrogate keys of a set of race weekends, and their count."""

    keys: DataFrame
    count: int


def parse_race_lines(lines: DataFrame) -> DataFrame:
    """Parse numeric columns, convert empty strings to null and add a DNF flag."""
    return lines.select(
        "line_id",
        "year",
        empty_as_null("track").alias("track"),
        parse_long("car_no").alias("driver_number"),
        empty_as_null("team").alias("team"),
        parse_double("position").alias("position"),
        parse_double("starting_grid").alias("grid"),
        parse_double("laps").alias("number_of_laps"),
        empty_as_null("time_retired").alias("time_retired"),
        dnf_flag("time_retired").alias("dnf"),
    )


def with_segment_seconds(lines: DataFrame) -> DataFrame:
    """Add each qualifying segment's time in seconds, and ``best_qual_sec`` from the last segment reached."""
    seconds_cols = {
        f"{segment}_sec": parse_lap_seconds(segment) for segment in SEGMENTS
    }
    return lines.withColumns(seconds_cols).withColumn(
        "best_qual_sec", latest_segment_time(*seconds_cols)
    )


def number_meetings(race_lines: DataFrame, offset: int = 0) -> Meetings:
    """Assign sequential meeting keys from ``offset`` + 1, ordered by year and each track's first appearance.

    The files have no race key, so line order defines the calendar. Lines without a track are grouped
    into one meeting per season.
    """
    tracks = materialize(
        race_lines.groupBy("year", empty_as_null("track").alias("track")).agg(
            F.min("line_id").alias("first_line_id")
        )
    )
    numbered_df, meeting_count = number_rows(
        tracks, ["first_line_id"], "place", season="year"
    )
    meeting_key = col("place") + offset
    race_key = (meeting_key * SESSION_KEYS_PER_MEETING).alias("session_key_race")
    return Meetings(
        numbered_df.select(meeting_key.alias("meeting_key"), race_key, *tracks.columns),
        meeting_count,
    )


def build_entries_from_lines(
    race_lines: DataFrame, qualifying_lines: DataFrame, meetings: Meetings
) -> DataFrame:
    """Left join race lines with a position from 1 to 20 to qualifying lines. Multiple matches give multiple entries.

    Both line IDs are kept after the entry columns because they order a driver's rows within a meeting.
    """
    venue = coalesce("track", lit("")).alias("venue")
    meeting_keys = broadcast_if_small(
        meetings.keys.select("year", venue, "meeting_key", "session_key_race")
    )
    qualifying_times = with_segment_seconds(qualifying_lines).select(
        "year",
        "track",
        parse_long("car_no").alias("driver_number"),
        col("line_id").alias("quali_line_id"),
        "best_qual_sec",
    )
    entries = (
        parse_race_lines(race_lines)
        .where(is_valid_position("position"))
        .select("*", venue)
        .join(meeting_keys, ["year", "venue"])
        .join(qualifying_times, ["year", "track", "driver_number"], "left")
        .withColumns({"dns": lit(0), "dsq": lit(0), "country_name": lit("")})
        .withColumnsRenamed(
            {
                "line_id": "race_line_id",
                "team": "team_name",
                "track": "circuit_short_name",
                "time_retired": "gap_to_leader",
            }
        )
    )
    return conform_to_schema(entries, ENTRIES, keep=LINE_IDS)
