"""Tests for failure recovery and idempotency of jobs that modify stored tables."""

import pytest

from chequered import workspace
from chequered.jobs.resumable_ingest import ResumableIngest
from chequered.plans import ingest_sql
from chequered.plans.tables import stage_seasons
from chequered.schemas import TEXT, make_schema
from tests.comparison import assert_tables_equal, run_sql

NOTE_SCHEMA = "key long, note string"


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_interrupted_ingest_resumes_without_reprocessing_or_duplicating_seasons(
    spark, tiny_dir, tmp_path
):
    season_files = stage_seasons(spark, tiny_dir)
    output_dir = str(tmp_path)
    interrupted = ResumableIngest(season_files, output_dir)
    interrupted.ingest([2019])
    interrupted.write(2020)
    committed_mtimes = get_file_mtimes(tmp_path / "entries/year=2019")

    resumed = ResumableIngest(season_files, output_dir)
    assert resumed.entries().select("year").distinct().collect() == [(2019,)]
    resumed.ingest([2019, 2020, 2021])
    assert [(commit.year, commit.run_no) for commit in resumed.commits] == [
        (2019, 1),
        (2020, 2),
        (2021, 2),
    ]
    assert get_file_mtimes(tmp_path / "entries/year=2019") == committed_mtimes
    assert_tables_equal(
        resumed.entries(),
        run_sql(f"FROM ({ingest_sql.SEASON_ENTRIES}) WHERE year <= 2021", tiny_dir),
    )

    final_mtimes = get_file_mtimes(tmp_path)
    ResumableIngest(season_files, output_dir).ingest([2019, 2020, 2021])
    assert get_file_mtimes(tmp_path) == final_mtimes
    with pytest.raises(ValueError, match="cannot be numbered"):
        resumed.write(2020)


def test_scratch_dir_is_created_under_shared_dir(spark):
    assert workspace.create_scratch_dir(spark).startswith(
        workspace.get_shared_dir(spark)
    )


def test_shared_dir_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)
