"""Streaming job tests with hand-built input: corrections, late-arriving records and batch replay after a crash."""

from datetime import datetime, timedelta, timezone

import pytest

from chequered import schemas
from chequered.operators.conform import conform_to_schema
from chequered.operators.driver_state import compute_next_race_features
from chequered.operators.feeds import RECORD_KEY, Feeds
from chequered.operators.skew import find_hot_keys
from chequered.streaming import drivers
from chequered.streaming.runtime import read_file_stream

QUALIFYING, RACE = 11, 12
RECORD_SCHEMA = "session_key long, driver_number long, position string, duration string, fetched_at timestamp"


def timestamp_at(hours):
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


class StreamInputDir:
    """Input directory for a file stream source."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self.folder, self.schema = str(input_dir), schema
        self.stream = read_file_stream(spark, self.folder, schema)

    def deliver(self, df):
        conform_to_schema(df, self.schema).coalesce(1).write.mode("append").parquet(
            self.folder
        )


def simulate_crash_before_last_commit(output_dir):
    """Delete the latest checkpoint commit, as if the job crashed after writing the batch but before committing it."""
    commits_dir = output_dir / "progress" / "commits"
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def sessions(table):
    schema = "session_key long, meeting_key long, year int, session_name string"
    return conform_to_schema(
        table(schema, (QUALIFYING, 1, 2025, "Qualifying"), (RACE, 1, 2025, "Race")),
        schemas.SESSIONS,
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "results", schemas.SESSION_RESULTS)


def test_late_entries_are_merged_in_order_and_batch_replay_is_idempotent(
    spark, table, tmp_path
):
    source = StreamInputDir(spark, tmp_path / "entries", schemas.STORED_ENTRIES)
    output_dir = tmp_path / "out"
    schema = "entry_id long, driver_number long, year int, meeting_key long, position double, dnf int"

    def run_and_collect_features():
        drivers.start_careers_stream(source.stream, str(output_dir)).awaitTermination()
        return compute_next_race_features(
            drivers.get_careers_table(spark, str(output_dir)).read()
        ).collect()

    source.deliver(table(schema, (1, 4, 2025, 8, 1, 0), (2, 4, 2025, 9, None, 1)))
    assert run_and_collect_features() == [(4, 2, 1, 1, 0.5, 2025, 25)]
    source.deliver(
        table(
            schema,
            *((2 + meeting, 4, 2024, meeting, meeting, 0) for meeting in range(1, 7)),
        )
    )
    assert run_and_collect_features() == [(4, 8, 3.5, 4, 0.125, 2025, 25)]
    simulate_crash_before_last_commit(output_dir)
    assert run_and_collect_features() == [(4, 8, 3.5, 4, 0.125, 2025, 25)]
