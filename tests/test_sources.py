"""Tests for reading files in the formats external tools write. All test data, including corrupt files, is synthetic."""

import json
import logging

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit, timestamp_micros

from chequered.jobs import ingest
from chequered.operators.feeds import cast_results
from chequered.schemas import TEXT, make_schema
from chequered.sources.feeds import FeedFolder
from chequered.sources.season_files import SeasonFiles
from chequered.sources.tables import read_parquet
from tests.comparison import values

RESULTS = [
    {
        "session_key": 11,
        "driver_number": 4,
        "position": 1,
        "duration": [71.5, 70.25, None],
        "unknown_field": {},
    },
    {
        "session_key": 12,
        "driver_number": 4,
        "position": 2,
        "duration": 5400.5,
        "dnf": False,
        "gap_to_leader": 1.5,
    },
    {
        "session_key": 12,
        "driver_number": 5,
        "position": "NC",
        "dnf": True,
        "gap_to_leader": "+1 LAP",
    },
    {"session_key": 13, "driver_number": 4, "position": 3},
]
FEED_FILES = {
    "sessions/year=2024": [
        {
            "session_key": 11,
            "meeting_key": 1,
            "year": 2024,
            "session_name": "Qualifying",
            "session_type": "Qualifying",
        },
        {
            "session_key": 12,
            "meeting_key": 1,
            "session_name": "Race",
            "date_start": "2024-03-02T15:00:00+00:00",
        },
        {"session_key": 13, "meeting_key": "unknown", "session_name": "Race"},
    ],
    "session_results": RESULTS,
    "starting_grids": [{"session_key": 12, "driver_number": 4, "position": 3}],
    "session_drivers": [{"session_key": 12, "driver_number": 5, "team_name": "Teal"}],
}


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def make_feed_folder(spark, root, indent=None):
    for subdir, records in FEED_FILES.items():
        write(root / subdir / "response.json", json.dumps(records, indent=indent))
    return FeedFolder(spark, str(root), multi_line=indent is not None)


@pytest.mark.parametrize("indent", [None, 2])
def test_ingests_entries_from_saved_responses(spark, tmp_path, indent):
    entries_df = ingest.ingest_feeds(
        make_feed_folder(spark, tmp_path / "landed", indent), str(tmp_path), [2024]
    )
    columns = [
        "year",
        "session_key_race",
        "position",
        "grid",
        "dnf",
        "gap_to_leader",
        "best_qual_sec",
        "team_name",
    ]
    assert entries_df.orderBy("driver_number").select(*columns).collect() == [
        (2024, 12, 2, 3, 0, "1.5", 70.25, None),
        (2024, 12, None, None, 1, "+1 LAP", None, "Teal"),
    ]


def test_feed_filters_read_only_requested_data(spark, tmp_path):
    feed_folder = make_feed_folder(spark, tmp_path)
    write(tmp_path / "sessions/year=2023/response.json", "{cut off")
    assert values(
        feed_folder.sessions([2024], session_name="Race", session_type=""),
        "session_key",
    ) == [12, 13]
    assert feed_folder.sessions([1999]).collect() == []
    assert values(cast_results(feed_folder.results(12)), "duration") == [5400.5, None]


def test_read_error_or_empty_result_does_not_overwrite_table(spark, tmp_path):
    feed_folder = make_feed_folder(spark, tmp_path / "landed")
    ingest.ingest_feeds(feed_folder, str(tmp_path))
    with pytest.raises(ValueError, match="no entries"):
        ingest.ingest_feeds(feed_folder, str(tmp_path), [1999])
    write(tmp_path / "landed/starting_grids/broken.json", '{"session_key": 12, "driver')
    with pytest.raises(Py4JJavaError, match="broken.json"):
        ingest.ingest_feeds(feed_folder, str(tmp_path))
    assert read_parquet(spark, ingest.entries_path(str(tmp_path))).count() == 2


@pytest.fixture
def season_files(spark, tmp_path):
    """Write CSV files with no line numbers, mixed headers and line endings, and one season split across two files."""
    write(
        tmp_path / "race_2021.csv",
        "No,Track,Position,Team,Laps,Time/Retired\r\n4,Quarry,1,Teal,50,1:30:00.0\r\n",
    )
    header = "Track,Position,No,Team,Starting Grid,Laps,Time/Retired,Points\n"
    first_part = (
        'Quarry,NC,5,Teal,1,3,Engine,0\nHarbour,2,4,"Teal, Ltd",PL,50,+1.5,18\n'
    )
    second_part = (
        'Forest,3,4,Teal,2,49,"spun,\nstalled",15\nQuarry,4,4,Teal,7,50,+9,12\n'
    )
    write(tmp_path / "race_2022a.csv", header + first_part)
    write(tmp_path / "race_2022b part.csv", header + second_part)
    write(tmp_path / "quali_2021.csv", "Track,No,Q1\nQuarry,4,1:00.0\n")
    write(
        tmp_path / "quali_2022.csv",
        "Track,No,Q2,Q1\nHarbour,4.0,1:11.5,1:10.0\nFOREST,4,60,60\n",
    )
    return SeasonFiles(
        spark, str(tmp_path / "race_{year}*.csv"), str(tmp_path / "quali_{year}.csv")
    )


def test_meeting_keys_follow_csv_line_order(season_files, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "chequered"):
        entries_df = ingest.ingest_seasons(
            season_files,
            str(tmp_path / "out"),
            [2022, 2021, 1950, 2023],
            meeting_offset=10,
        )
    columns = [
        "meeting_key",
        "circuit_short_name",
        "team_name",
        "grid",
        "dnf",
        "gap_to_leader",
        "best_qual_sec",
    ]
    assert entries_df.orderBy("meeting_key").select(*columns).collect() == [
        (11, "Quarry", "Teal", None, 0, "1:30:00.0", None),
        (12, "Quarry", "Teal", 7, 0, "+9", None),
        (13, "Harbour", "Teal, Ltd", None, 0, "+1.5", 71.5),
        (14, "Forest", "Teal", 2, 1, "spun,\nstalled", None),
    ]
    for message in ("1950 is skipped", "2023 is skipped", "4 rows of 4 meetings"):
        assert message in caplog.text


def test_ingest_raises_when_no_season_is_usable(season_files, tmp_path):
    with pytest.raises(ValueError, match="no entries"):
        ingest.ingest_seasons(season_files, str(tmp_path / "out"), [1950])


def test_sessions_round_trip_as_json_arrays_preserving_keys_and_timestamps(
    spark, table, tmp_path
):
    sessions = table(
        "session_key long, year int, location string",
        (2**63 - 1, 2024, ""),
        (2, 2024, "Ö\n"),
    )
    sessions = sessions.withColumn(
        "date_start", timestamp_micros(lit(1_700_000_000_123_456))
    )
    feed_folder = FeedFolder(spark, str(tmp_path)).land_sessions(sessions)
    assert sorted(feed_folder.sessions().select(*sessions.columns).collect()) == sorted(
        sessions.collect()
    )
    assert {
        type(json.loads(path.read_text()))
        for path in tmp_path.glob("sessions/year=2024/part-*")
    } == {list}


def test_only_successful_non_empty_write_overwrites_entries(spark, table, tmp_path):
    old_df, new_df = (
        table("meeting_key long, year int", (key, 2020 + key)) for key in (1, 2)
    )
    ingest.write_entries(old_df, str(tmp_path))
    with pytest.raises(Exception, match="unreadable"):
        ingest.write_entries(
            spark.range(2).selectExpr(
                "id AS year", "int(raise_error('unreadable')) AS x"
            ),
            tmp_path,
        )
    with pytest.raises(ValueError, match="no entries"):
        ingest.write_entries(new_df.limit(0), str(tmp_path))
    assert read_parquet(spark, ingest.entries_path(tmp_path)).collect() == [(1, 2021)]
    assert ingest.write_entries(new_df, str(tmp_path)).collect() == [(2, 2022)]
