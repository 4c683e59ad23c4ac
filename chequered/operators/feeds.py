"""Build race entries from the four session feeds and run data quality checks on the feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from chequered.functions.numbers import parse_double
from chequered.functions.timing import best_segment_time, is_segment_list
from chequered.operators.conform import coerce_numeric, conform_to_schema
from chequered.operators.sessions import build_race_calendar
from chequered.operators.skew import broadcast_if_small
from chequered.schemas import ENTRIES
from chequered.workspace import materialize

RECORD_KEY = ["session_key", "driver_number"]
FLAGS = ("dnf", "dns", "dsq")


class Feeds(NamedTuple):
    """The session list and the three feeds of per-driver records."""

    sessions: DataFrame
    results: DataFrame
    grids: DataFrame
    drivers: DataFrame


def record_precedence(columns: Sequence[str]) -> Column:
    """Build a struct that orders records by ``fetched_at``, so the maximum is the latest record.

    Ties are broken by the remaining non-key columns, making the result independent of arrival order.
    """
    return struct(
        "fetched_at",
        *(name for name in columns if name not in (*RECORD_KEY, "fetched_at")),
    )


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest record per session and driver, with the number of records received as ``deliveries``."""
    return (
        feed.dropna(subset=RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(
            F.max(record_precedence(feed.columns)).alias("record"),
            count("*").alias("deliveries"),
        )
        .select(*RECORD_KEY, "record.*", "deliveries")
        .select(*feed.columns, "deliveries")
    )


def deduplicate_feeds(feeds: Feeds) -> Feeds:
    """Remove duplicate and superseded records from the per-driver feeds."""
    driver_feeds = (feeds.results, feeds.grids, feeds.drivers)
    return Feeds(
        feeds.sessions,
        *(get_latest_records(feed).drop("deliveries") for feed in driver_feeds),
    )


def cast_results(results: DataFrame) -> DataFrame:
    """Cast numeric columns to double and flags to 0 or 1. Invalid values become null; the gap stays a string."""
    numeric_df = coerce_numeric(results, ["position", "number_of_laps", "duration"])
    return numeric_df.withColumns({flag: col(flag).cast("int") for flag in FLAGS})


def get_race_results(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cast the results and inner join them to the race calendar."""
    return cast_results(results).join(calendar, "session_key")


def with_grid_positions(entries: DataFrame, grids: DataFrame) -> DataFrame:
    """Add ``grid`` from the starting grid, joined on session and driver."""
    return entries.join(
        grids.select(*RECORD_KEY, parse_double("position").alias("grid")),
        RECORD_KEY,
        "left",
    )


def with_qualifying_times(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``best_qual_sec`` from the qualifying results, joined on ``quali_session_key`` and driver."""
    qualifying_df = results.select(
        col("session_key").alias("quali_session_key"),
        "driver_number",
        col("duration").alias("best_qual_sec"),
    )
    joined_df = entries.join(
        qualifying_df, ["quali_session_key", "driver_number"], "left"
    )
    return joined_df.withColumn("best_qual_sec", best_segment_time("best_qual_sec"))


def with_driver_details(entries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add each driver's team and names, joined on session and driver."""
    return entries.join(
        drivers.select(*RECORD_KEY, "team_name", "name_acronym", "broadcast_name"),
        RECORD_KEY,
        "left",
    )


def build_entries_from_feeds(
    feeds: Feeds, calendar: DataFrame | None = None
) -> DataFrame:
    """Build entries by joining each race result to its grid, qualifying and driver records.

    Results without a position are kept, and duplicate records cause join fan-out; see :func:`deduplicate_feeds`.
    Consecutive joins use different keys so that adaptive query execution can split skewed partitions in each.
    Pass a precomputed ``calendar`` to avoid rebuilding it from the sessions.
    """
    calendar = (
        broadcast_if_small(build_race_calendar(feeds.sessions))
        if calendar is None
        else calendar
    )
    return (
        get_race_results(feeds.results, calendar)
        .transform(with_grid_positions, feeds.grids)
        .transform(with_qualifying_times, feeds.results)
        .transform(with_driver_details, feeds.drivers)
        .withColumnRenamed("session_key", "session_key_race")
        .transform(conform_to_schema, ENTRIES)
    )


def with_rejection_reason(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the first ``reason`` ingestion would drop a result or null one of its fields; null for valid rows."""

    def is_unparseable(column: str) -> Column:
        return col(column).isNotNull() & parse_double(column).isNull()

    session_lookup_df = sessions.select(
        "session_key", col("meeting_key").isNotNull().alias("has_meeting")
    )
    reason = (
        when(col("has_meeting").isNull(), "unknown_session")
        .when(~col("has_meeting"), "no_meeting")
        .when(col("driver_number").isNull(), "no_driver")
        .when(is_unparseable("position"), "bad_position")
        .when(is_unparseable("number_of_laps"), "bad_laps")
        .when(is_unparseable("duration") & ~is_segment_list("duration"), "bad_duration")
    )
    return results.join(session_lookup_df, "session_key", "left").select(
        *results.columns, reason.alias("reason")
    )


def compute_feed_coverage(feeds: Feeds) -> DataFrame:
    """Count the results received per race and how many of their drivers appear in each of the other feeds.

    Each feed is reduced to its keys before joining, so duplicate records cannot cause join fan-out.
    """
    races_df = materialize(
        build_race_calendar(feeds.sessions).select("session_key", "quali_session_key")
    )
    race_feeds = {
        "results": feeds.results,
        "with_grid": feeds.grids,
        "with_names": feeds.drivers,
    }
    key_dfs = [
        feed.select(*RECORD_KEY, lit(name).alias("feed"))
        for name, feed in race_feeds.items()
    ]
    qualifying_df = feeds.results.select(
        col("session_key").alias("quali_session_key"), "driver_number"
    ).distinct()
    driver_coverage_df = (
        reduce(DataFrame.union, key_dfs)
        .join(broadcast_if_small(races_df), "session_key")
        .groupBy("quali_session_key", *RECORD_KEY)
        .agg(*(count_if(col("feed") == name).alias(name) for name in race_feeds))
        .join(
            qualifying_df.withColumn("with_qualifying", lit(1)),
            ["quali_session_key", "driver_number"],
            "left",
        )
    )
    has_result = col("driver_number").isNotNull() & (col("results") > 0)
    counts_df = driver_coverage_df.groupBy("session_key").agg(
        F.sum("results").alias("result_rows"),
        count_if(has_result).alias("drivers"),
        *(
            count_if(has_result & (col(name) > 0)).alias(name)
            for name in ("with_grid", "with_names", "with_qualifying")
        ),
    )
    return races_df.join(counts_df, "session_key", "left").fillna(
        0, counts_df.columns[1:]
    )
