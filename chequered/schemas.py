"""Schemas and column groups shared across the library."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT, INSTANT = StringType(), TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Canonical schema for all sources: one row per race and driver.
ENTRIES = make_schema(
    year=INT,
    meeting_key=LONG,
    session_key_race=LONG,
    driver_number=LONG,
    position=DOUBLE,
    grid=DOUBLE,
    dnf=INT,
    dns=INT,
    dsq=INT,
    number_of_laps=DOUBLE,
    duration=DOUBLE,
    gap_to_leader=TEXT,
    best_qual_sec=DOUBLE,
    team_name=TEXT,
    name_acronym=TEXT,
    broadcast_name=TEXT,
    circuit_short_name=TEXT,
    country_name=TEXT,
)
STORED_ENTRIES = StructType([StructField("entry_id", LONG), *ENTRIES.fields])

# Session feed schemas. Mixed-type fields (number, string or array) are read as strings.
SESSIONS = make_schema(
    session_key=LONG,
    meeting_key=LONG,
    year=INT,
    session_name=TEXT,
    session_type=TEXT,
    circuit_short_name=TEXT,
    country_name=TEXT,
    location=TEXT,
    date_start=INSTANT,
)
SESSION_RESULTS = make_schema(
    session_key=LONG,
    driver_number=LONG,
    position=TEXT,
    dnf=BOOLEAN,
    dns=BOOLEAN,
    dsq=BOOLEAN,
    number_of_laps=TEXT,
    duration=TEXT,
    gap_to_leader=TEXT,
    fetched_at=INSTANT,
)
STARTING_GRIDS = make_schema(
    session_key=LONG, driver_number=LONG, position=TEXT, fetched_at=INSTANT
)
SESSION_DRIVERS = make_schema(
    session_key=LONG,
    driver_number=LONG,
    name_acronym=TEXT,
    team_name=TEXT,
    broadcast_name=TEXT,
    fetched_at=INSTANT,
)

# Per-season CSV schemas. ``line_id`` increases in file order.
SEASON_RACE_LINES = make_schema(
    line_id=LONG,
    year=INT,
    track=TEXT,
    position=TEXT,
    car_no=TEXT,
    team=TEXT,
    starting_grid=TEXT,
    laps=TEXT,
    time_retired=TEXT,
)
SEASON_QUALIFYING_LINES = make_schema(
    line_id=LONG, year=INT, track=TEXT, car_no=TEXT, q1=TEXT, q2=TEXT, q3=TEXT
)

# Schemas for the two files in a CSV archive.
ARCHIVE_RESULTS = make_schema(
    result_id=LONG,
    race_id=LONG,
    driver_id=LONG,
    grid=TEXT,
    position_order=DOUBLE,
    laps=TEXT,
    time_text=TEXT,
)
ARCHIVE_RACES = make_schema(
    race_id=LONG, year=INT, round_no=INT, race_name=TEXT, time_text=TEXT
)

FORECAST_LOG = make_schema(
    forecast_id=LONG,
    model_name=TEXT,
    year=INT,
    session_key_race=LONG,
    driver_number=LONG,
    team_name=TEXT,
    grid=DOUBLE,
    y_true=DOUBLE,
    y_pred=DOUBLE,
    proba=ArrayType(DOUBLE),
    scored_at=INSTANT,
)

LABEL = "pos_num"
TEAM_FLAGS = "team_flags"

# Engineered feature columns, in model input order.
FEATURES = (
    "grid_fill",
    "grid",
    "grid_norm",
    "best_qual_sec",
    "best_qual_rank",
    "qual_rank_norm",
    "team_strength",
    "team_mean_pos_year",
    "driver_form3",
    "driver_form5",
    "driver_circuit_avg",
    "driver_season_points",
    "driver_season_rank",
    "driver_dnf_rate",
)

ENTRY_NUMERIC_COLUMNS = (
    "position",
    "grid",
    "dnf",
    "dns",
    "dsq",
    "number_of_laps",
    "duration",
    "best_qual_sec",
)

# Identifier columns for rows, events and drivers. These are never imputed.
KEY_COLUMNS = frozenset(
    {
        "entry_id",
        "result_id",
        "row_id",
        "race_line_id",
        "quali_line_id",
        "year",
        "meeting_key",
        "session_key",
        "session_key_race",
        "race_session_key",
        "race_id",
        "driver_number",
        "driver_id",
    }
)

# The label column for weekend rows, and the prefixes of their practice and qualifying features.
FINAL_POSITION = "final_position"
SESSION_PREFIXES = ("fp1_", "fp2_", "fp3_", "quali_")
