"""Select race and qualifying sessions from the sessions table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, struct, xxhash64

from chequered.functions.text import contains_ignoring_case, equals_ignoring_case
from chequered.operators.ordered import top_n_per_group
from chequered.operators.skew import salted_join

RACES_PER_YEAR = 24
STUDY_YEARS = (2023, 2024)
STUDY_RACES = 23
STUDY_SEED = 42


def is_race() -> Column:
    """Check whether the session name equals 'Race', ignoring case."""
    return equals_ignoring_case("session_name", "Race")


def get_race_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions named 'Race' that have a meeting key. Sprints are excluded."""
    return sessions.where(col("meeting_key").isNotNull() & is_race())


def select_qualifying_sessions(sessions: DataFrame) -> DataFrame:
    """Select one session per meeting as the source of its qualifying results.

    Prefer the type 'Qualifying', then a name containing that word, then the highest session key. A meeting
    without a qualifying session therefore falls back to its last session, which may be the race.
    """
    priority = struct(
        equals_ignoring_case("session_type", "Qualifying").alias("by_type"),
        contains_ignoring_case("session_name", "Qualifying").alias("by_name"),
        "session_key",
        "session_name",
    )
    return (
        sessions.dropna(subset=["meeting_key", "session_key"])
        .groupBy("year", "meeting_key")
        .agg(F.max(priority).alias("chosen"))
        .select(
            "year",
            "meeting_key",
            col("chosen.session_key").alias("quali_session_key"),
            "chosen.session_name",
        )
    )


def build_race_calendar(sessions: DataFrame) -> DataFrame:
    """Return one row per race with non-null keys, including its year, location and ``quali_session_key``."""
    races = get_race_sessions(sessions).dropna(subset=["session_key", "year"])
    return salted_join(
        races.select(
            "session_key", "year", "meeting_key", "circuit_short_name", "country_name"
        ),
        select_qualifying_sessions(sessions).drop("session_name"),
        ["year", "meeting_key"],
    )


def get_first_races_per_year(
    sessions: DataFrame, count: int = RACES_PER_YEAR
) -> DataFrame:
    """Return the first ``count`` races per year, ordered by location (nulls last) and numbered in ``place``."""
    races = get_race_sessions(sessions).select(
        "session_key", "meeting_key", "year", "location"
    )
    return top_n_per_group(
        races, ["year"], [asc_nulls_last("location"), "session_key"], count
    )


def sample_exactly(df: DataFrame, key: str, count: int, seed: int) -> DataFrame:
    """Sample ``count`` rows without replacement. The result depends only on the seed and the unique ``key``."""
    return df.orderBy(xxhash64(lit(seed), key), key).limit(count)


def sample_races(
    sessions: DataFrame,
    years: Collection[int] = STUDY_YEARS,
    count: int = STUDY_RACES,
    seed: int = STUDY_SEED,
) -> DataFrame:
    """Return a deterministic sample from the first races of the given years."""
    candidates = get_first_races_per_year(sessions.where(col("year").isin(list(years))))
    return sample_exactly(candidates.drop("place"), "session_key", count, seed)
