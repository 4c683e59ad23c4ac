"""DuckDB reference SQL for the test set of each end-to-end training run, with labels and baselines."""

from chequered.plans.ingest_sql import (
    FEED_ENTRIES,
    JOINED_ARCHIVE,
    MEETING_KEYS,
    SEASON_ENTRIES_WITH_LINES,
)
from chequered.plans.preparation_sql import TRAINING_TABLE
from chequered.plans.sql_parts import grid_baseline, number

_BASELINE = f"{grid_baseline('coalesce(grid, median(grid) OVER (), 10)')} AS baseline"

STORED_TEST_SET = (
    f"SELECT entry_id, pos_num, {_BASELINE} FROM ({TRAINING_TABLE}) WHERE side = 'test'"
)

FEED_TEST_SET = f"""
SELECT session_key_race, driver_number, coalesce(position, median(position) OVER ()) AS pos_num, {_BASELINE}
FROM ({FEED_ENTRIES}) QUALIFY year = 2025 AND pos_num BETWEEN 1 AND 20
"""

SEASON_FILES_TEST_SET = f"""
SELECT year, meeting_key - (SELECT count(*) FROM ({MEETING_KEYS}) WHERE year < 2022) AS meeting_key, driver_number,
       position AS pos_num, {_BASELINE}
FROM ({SEASON_ENTRIES_WITH_LINES}) WHERE year BETWEEN 2022 AND 2024
QUALIFY row_number() OVER (ORDER BY year, meeting_key, driver_number NULLS LAST, race_line_id, quali_line_id)
        > 4 * count(*) OVER () // 5
"""

ARCHIVE_TEST_SET = f"""
SELECT result_id, position_order AS pos_num, {_BASELINE}
FROM (SELECT * REPLACE ({number("grid")} AS grid) FROM ({JOINED_ARCHIVE}))
QUALIFY year = 2025 AND pos_num BETWEEN 1 AND 20
"""
