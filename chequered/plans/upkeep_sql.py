"""DuckDB reference SQL for the table maintenance and data quality queries."""

from chequered.plans.ingest_sql import (
    CHOSEN_QUALIFYING,
    FEED_ENTRIES,
    RACES,
    feed_entries,
)
from chequered.plans.sql_parts import (
    format_columns,
    finite,
    is_segment_list,
    latest_records,
    number,
)
from chequered.schemas import ENTRIES, ENTRY_NUMERIC_COLUMNS

_DOUBLES = ("position", "grid", "number_of_laps", "duration", "best_qual_sec")
FINITE_ENTRIES = f"SELECT * REPLACE ({format_columns(finite('{0}') + ' AS {0}', _DOUBLES)}) FROM race_entries"

LATEST_RESULTS = latest_records(
    "session_results",
    ["position", "dnf", "dns", "dsq", "number_of_laps", "duration", "gap_to_leader"],
)
LATEST_GRIDS = latest_records("starting_grids", ["position"])
LATEST_DRIVERS = latest_records(
    "session_drivers", ["name_acronym", "team_name", "broadcast_name"]
)

CURRENT_FEED_ENTRIES = feed_entries(
    f"({LATEST_RESULTS})", f"({LATEST_GRIDS})", f"({LATEST_DRIVERS})"
)

MERGED_ENTRIES = f"""
WITH stored AS (SELECT * EXCLUDE (entry_id) FROM ({FINITE_ENTRIES})), incoming AS ({CURRENT_FEED_ENTRIES})
SELECT *, 'kept' AS action FROM stored ANTI JOIN incoming USING (session_key_race, driver_number)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN stored USING (session_key_race, driver_number)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (session_key_race, driver_number)
"""

ENTRIES_WITH_2025_REPLACED = f"""
WITH rebuilt AS (SELECT * FROM ({FEED_ENTRIES}) WHERE year = 2025)
SELECT * EXCLUDE (entry_id) FROM ({FINITE_ENTRIES}) WHERE year <> 2025 OR NOT EXISTS (FROM rebuilt)
UNION ALL SELECT * FROM rebuilt
"""

QUARANTINED_RESULTS = f"""
SELECT r.session_key, driver_number, position, fetched_at,
       CASE WHEN s.session_key IS NULL THEN 'unknown_session'
            WHEN meeting_key IS NULL THEN 'no_meeting'
            WHEN driver_number IS NULL THEN 'no_driver'
            WHEN position IS NOT NULL AND {number("position")} IS NULL THEN 'bad_position'
            WHEN number_of_laps IS NOT NULL AND {number("number_of_laps")} IS NULL THEN 'bad_laps'
            WHEN {number("duration")} IS NULL AND NOT {is_segment_list("duration")} THEN 'bad_duration' END AS reason
FROM session_results r LEFT JOIN track_sessions s ON s.session_key = r.session_key
WHERE reason IS NOT NULL
"""


def _count_covered_drivers(feed_table: str, session_key_column: str) -> str:
    return f"""count(DISTINCT r.driver_number) FILTER (
        EXISTS (FROM {feed_table} f WHERE f.session_key = {session_key_column} AND f.driver_number = r.driver_number))"""


FEED_COVERAGE = f"""
SELECT race.session_key, quali_session_key, count(r.session_key) AS result_rows,
       count(DISTINCT r.driver_number) AS drivers,
       {_count_covered_drivers("starting_grids", "race.session_key")} AS with_grid,
       {_count_covered_drivers("session_drivers", "race.session_key")} AS with_names,
       {_count_covered_drivers("session_results", "quali_session_key")} AS with_qualifying
FROM ({RACES}) race JOIN ({CHOSEN_QUALIFYING}) USING (year, meeting_key)
LEFT JOIN session_results r ON r.session_key = race.session_key
GROUP BY race.session_key, quali_session_key
"""

DUPLICATE_KEYS = f"""
SELECT session_key_race, driver_number, count(*) AS row_count,
       count(DISTINCT row({", ".join(ENTRIES.names)})) AS versions,
       min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id
FROM ({FINITE_ENTRIES}) WHERE driver_number IS NOT NULL
GROUP BY session_key_race, driver_number HAVING count(*) > 1
"""

DATASET_SUMMARY = """
SELECT coalesce(year::VARCHAR, 'all') AS scope, count(*) AS row_count, count(DISTINCT meeting_key) AS meetings,
       count(DISTINCT driver_number) AS drivers
FROM race_entries GROUP BY ROLLUP (year)
"""

MISSING_VALUE_PROFILE = f"""
SELECT year, column_name, count(value) AS present_count, count(*) - count(value) AS missing_count,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM (SELECT year, unnest({list(ENTRY_NUMERIC_COLUMNS)}) AS column_name,
             unnest([{format_columns(finite("{0}"), ENTRY_NUMERIC_COLUMNS)}]) AS value FROM race_entries)
GROUP BY year, column_name
"""
